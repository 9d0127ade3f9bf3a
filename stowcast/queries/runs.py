"""Queries on the run history and the findings report built from it."""

from pyspark.sql import DataFrame, SparkSession

from stowcast.operators import findings, runs
from stowcast.plans.report import report
from stowcast.plans.tracking import apply_run_events, run_history
from stowcast.queries.presets import job_settings
from stowcast.sources.scratch import new_scratch_path
from stowcast.sources.tables import load_table


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "forecast_runs")


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "run_events")


def upsert_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending start and finish events into a copy of the run history and return it."""
    history = run_history(spark, new_scratch_path(spark, "runs"))
    history.replace(_load_runs(spark, data_dir))
    apply_run_events(history, _load_events(spark, data_dir))
    return history.read()


def run_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored records of the runs referenced by pending events."""
    return runs.lookup_runs(_load_runs(spark, data_dir), _load_events(spark, data_dir))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently started runs."""
    return runs.recent_runs(_load_runs(spark, data_dir))


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of the most recently finished successful training run."""
    return runs.latest_metrics(_load_runs(spark, data_dir))


def accuracy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded accuracy metrics of every successful training run."""
    return runs.accuracy_table(_load_runs(spark, data_dir))


def open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed quality checks recorded by each run."""
    return findings.open_issues(_load_runs(spark, data_dir))


def run_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analysed run's dataset size, check counts and accuracy as values and messages."""
    return findings.insights(_load_runs(spark, data_dir))


def next_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow-up actions for each analysed run."""
    return findings.next_actions(_load_runs(spark, data_dir))


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on raw shipments and the latest run metrics, and return its findings."""
    settings = job_settings(spark, data_dir, "shipment_lines")
    return report(spark, settings, runs=_load_runs(spark, data_dir)).findings
