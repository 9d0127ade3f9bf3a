"""Queries that clean, profile and aggregate raw shipment lines."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowcast.operators import cleaning, outliers, profiles, rollups, rules
from stowcast.plans.shipment_store import ShipmentStore
from stowcast.queries.presets import job_settings
from stowcast.schema import MEASURES, SHIP_DATE, SHIPMENT_KEY, SOURCE_FILE
from stowcast.sources.tables import load_table, spread, write_and_reload

LINE_COLUMNS = ("actualshipdate", "category", "whseid", "brand", *MEASURES)
INCREMENT_START = datetime(2025, 10, 1, tzinfo=UTC)


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source file and the six core columns of each shipment line, as strings."""
    return load_table(spark, data_dir, "shipment_lines").select(
        SOURCE_FILE, *LINE_COLUMNS
    )


def type_shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse values and normalise keys. Invalid values become null; no rows are dropped."""
    return cleaning.parse_shipment_lines(load_raw_lines(spark, data_dir)).select(
        SOURCE_FILE, *SHIPMENT_KEY
    )


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, complete, non-negative shipments, each with its first source file."""
    return cleaning.clean_shipments(spread(load_raw_lines(spark, data_dir)))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and the rows dropped for each reason, per source file."""
    return cleaning.build_cleaning_audit(spread(load_raw_lines(spark, data_dir)))


def cleaning_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts that preprocessing logs: read, dropped per reason, kept and undated."""
    return cleaning.compute_cleaning_totals(
        cleaning.build_cleaning_summary(spread(load_raw_lines(spark, data_dir)))
    )


def rejected_shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of unmodified invalid lines, for senders to correct."""
    quarantine_path = job_settings(spark, data_dir).paths.table("quarantine")
    return write_and_reload(
        cleaning.find_rejected_lines(load_raw_lines(spark, data_dir)), quarantine_path
    )


def duplicate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments that appear more than once, which cleaning deduplicates."""
    return cleaning.find_duplicate_shipments(spread(load_raw_lines(spark, data_dir)))


def validate_clean_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the cleaned table's validation rules, before and after cleaning."""
    return rules.check_cleaning_stages(spread(load_raw_lines(spark, data_dir)))


def shipment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw lines: date range, distinct keys, totals and missing values."""
    return profiles.shipment_profile(load_raw_lines(spark, data_dir))


def approx_shipment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of brands, warehouses, series and shipments per month."""
    return profiles.approx_monthly_profile(load_raw_lines(spark, data_dir))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier fences for the quantity and volume of individual shipments."""
    return outliers.approx_outlier_fences(clean_shipments(spark, data_dir), MEASURES)


def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated quantity and volume totals by week, category, brand and warehouse."""
    return rollups.validated_weekly_series(
        clean_shipments(spark, data_dir), check_shipments=False
    )


def monthly_by_ship_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipped quantity and volume by calendar month."""
    return rollups.aggregate_monthly_totals(clean_shipments(spark, data_dir), SHIP_DATE)


def brand_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by shipped quantity and include their total volume."""
    return rollups.compute_brand_mix(clean_shipments(spark, data_dir))


def split_base_and_increment(
    spark: SparkSession, data_dir: str, increment_start: datetime = INCREMENT_START
) -> list[DataFrame]:
    """Split raw lines into those received before ``increment_start`` and those at or after it."""
    lines_df = load_table(spark, data_dir, "shipment_lines")
    is_late = F.col("received_at") >= F.lit(increment_start)
    return [
        lines_df.filter(condition).select(SOURCE_FILE, *LINE_COLUMNS)
        for condition in (~is_late, is_late)
    ]


def merge_late_shipments(
    spark: SparkSession, data_dir: str, increment_start: datetime = INCREMENT_START
) -> DataFrame:
    """Load the lines received before ``increment_start``, then merge in the late-arriving lines.

    Returns the merged weekly table, each row marked as inserted, updated or unchanged.
    """
    base_df, increment_df = split_base_and_increment(spark, data_dir, increment_start)
    store = ShipmentStore(spark, job_settings(spark, data_dir).paths)
    store.merge(base_df)
    return store.weekly_with_changes(store.merge(increment_df))
