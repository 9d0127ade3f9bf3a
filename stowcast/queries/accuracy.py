"""Queries that evaluate published predictions and baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession

from stowcast.operators import accuracy
from stowcast.operators.features import select_usable_rows
from stowcast.operators.holidays import add_season_flags, add_season_type
from stowcast.plans.accuracy import store_breakdowns, store_metrics
from stowcast.queries.presets import STANDARD, job_settings
from stowcast.schema import MEASURES, SERIES_KEYS
from stowcast.sources.tables import load_table

_PREDICTION_TABLES = {"total_qty": "qty_predictions", "total_cbm": "cbm_predictions"}


def _load_scored_rows(spark: SparkSession, data_dir: str, *targets: str) -> DataFrame:
    tables = {
        target: load_table(spark, data_dir, _PREDICTION_TABLES[target])
        for target in targets
    }
    return accuracy.stack_predictions(tables)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the overall accuracy metrics and WMAPE status for each target."""
    return store_metrics(
        _load_scored_rows(spark, data_dir, *MEASURES),
        job_settings(spark, data_dir).paths,
    )


def series_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity error metrics for each series."""
    return accuracy.compute_error_breakdown(
        _load_scored_rows(spark, data_dir, "total_qty"), *SERIES_KEYS
    )


def standard_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return both targets' errors by brand, category, warehouse and holiday season."""
    calendar = load_table(spark, data_dir, "holiday_calendar")
    scored = add_season_flags(_load_scored_rows(spark, data_dir, *MEASURES), calendar)
    return store_breakdowns(scored, MEASURES, job_settings(spark, data_dir).paths)


def peak_month_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume error by category for peak and non-peak months, without a holiday calendar."""
    scored = add_season_type(_load_scored_rows(spark, data_dir, "total_cbm"))
    return accuracy.compute_error_breakdown(scored, "category", "season_type")


def high_uncertainty_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands whose quantity forecasts are too unreliable for planning, highest error first."""
    ranked = accuracy.rank_brand_errors(_load_scored_rows(spark, data_dir, "total_qty"))
    return accuracy.uncertain_brands(ranked)


def brand_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and grade all brands by quantity error."""
    return accuracy.select_brand_grades(
        accuracy.rank_brand_errors(_load_scored_rows(spark, data_dir, "total_qty"))
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error of the last-value and rolling-mean baselines for each target."""
    usable_rows = select_usable_rows(
        load_table(spark, data_dir, "weekly_demand"), MEASURES, STANDARD.features
    )
    return accuracy.evaluate_baselines(
        usable_rows, STANDARD.features, STANDARD.validation.split_date
    )
