"""Data quality queries on manually maintained weekly uploads and raw shipment lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowcast.functions.cells import parse_date
from stowcast.functions.dates import DAILY
from stowcast.operators import outliers, profiles, quality, rules
from stowcast.operators.cleaning import replace_null_tokens, filter_valid_lines
from stowcast.operators.quality_suite import analyze_table
from stowcast.plans.analyze import analyze
from stowcast.queries.presets import STANDARD, job_settings
from stowcast.queries.shipments import LINE_COLUMNS, clean_shipments, load_raw_lines
from stowcast.schema import MEASURES, SERIES_KEYS, SHIP_DATE, WEEK, WEEKLY_KEY
from stowcast.settings import QualitySettings
from stowcast.sources.tables import load_table, table_path

CANDIDATE_SPLITS = (date(2023, 1, 2), date(2025, 1, 1), date(2025, 3, 17))
_PAST_FEATURES = ("total_qty_lag_1", "qty_rolling_mean_4", "QTY_History", "month")
CANDIDATE_FEATURES = {
    "safe": _PAST_FEATURES,
    "risky": (*_PAST_FEATURES, "total_qty", "Total_QTY_diff_1", "qty_share"),
}


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "weekly_uploads")


def analyze_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on raw shipments and return check results for the weekly aggregates."""
    return analyze(spark, job_settings(spark, data_dir, "shipment_lines")).table(spark)


def analyze_weekly_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on an unvalidated weekly table as is and return the check results."""
    return analyze(spark, job_settings(spark, data_dir, "weekly_uploads")).table(spark)


def check_raw_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality suite on the raw shipment lines, before cleaning masks their issues."""
    raw_lines = replace_null_tokens(
        load_raw_lines(spark, data_dir).select(*LINE_COLUMNS)
    )
    quality_settings = QualitySettings(date_column="actualshipdate", weekly=False)
    analysis = analyze_table(
        raw_lines, quality_settings, STANDARD.validation.split_date
    )
    return analysis.table(spark).drop("checked_rows")


def validate_weekly_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the weekly validation rules in the uploads and the stored demand."""

    def check_table(table_name: str) -> DataFrame:
        df = spark.read.parquet(table_path(data_dir, table_name))
        violations = rules.check_weekly(df, rules.ONE_YEAR_DAYS)
        return violations.select(F.lit(table_name).alias("table_name"), "*")

    return check_table("weekly_uploads").unionByName(check_table("weekly_demand"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, columns, date range and total quantity of the uploads."""
    uploads = spark.read.parquet(table_path(data_dir, "weekly_uploads"))
    return profiles.dataset_summary(uploads, STANDARD.quality)


def summarise_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile size, date range and total quantity across four table schemas with one config."""
    table_names = ("shipment_lines", "weekly_uploads", "cbm_predictions")
    inputs = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in table_names
    }
    inputs["cleaned"] = clean_shipments(spark, data_dir)
    return profiles.summarise_tables(inputs, QualitySettings(date_column=SHIP_DATE))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the uploads."""
    return quality.missing_values(_load_uploads(spark, data_dir))


def duplicated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the uploads, by all columns and by business key (week and series)."""
    uploads = _load_uploads(spark, data_dir)

    def count_duplicates(scope: str, subset: tuple[str, ...] | None) -> DataFrame:
        return quality.duplicated_rows(uploads, subset).select(
            F.lit(scope).alias("scope"), "*"
        )

    return count_duplicates("all_columns", None).unionByName(
        count_duplicates("business_key", WEEKLY_KEY)
    )


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable ship date strings with their row counts and source file details."""
    return quality.invalid_date_texts(load_raw_lines(spark, data_dir), "actualshipdate")


def negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative values per measure in the raw shipment lines."""
    return quality.negative_values(load_raw_lines(spark, data_dir), MEASURES)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded rows whose quantity is outside the table's IQR fences."""
    quantities = _load_uploads(spark, data_dir).select(*WEEKLY_KEY, "total_qty")
    return outliers.outlier_rows(quantities, "total_qty")


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded series that have missing weeks."""
    uploads = _load_uploads(spark, data_dir)
    return quality.date_gaps(uploads, parse_date(uploads, WEEK), SERIES_KEYS)


def idle_warehouse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with no valid shipment lines per warehouse, using the daily gap check."""
    valid_lines = filter_valid_lines(load_raw_lines(spark, data_dir))
    return quality.date_gaps(valid_lines, F.col(SHIP_DATE), ["whseid"], DAILY)


def non_monday_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded rows whose week does not start on a Monday."""
    return quality.non_monday_rows(
        _load_uploads(spark, data_dir).select(*WEEKLY_KEY), WEEK
    )


def leakage_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the candidate splits and feature sets for empty train or test sets and leakage."""
    uploads = _load_uploads(spark, data_dir)
    week_start = parse_date(uploads, WEEK)
    return quality.leakage_risks(
        uploads, week_start, CANDIDATE_SPLITS, CANDIDATE_FEATURES, "total_qty"
    )
