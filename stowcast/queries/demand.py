"""Queries on the weekly demand table: totals, dimension values and a CSV round trip."""

from pyspark.sql import DataFrame, SparkSession

from stowcast.operators import rollups
from stowcast.schema import WEEKLY_SCHEMA
from stowcast.sources.scratch import new_scratch_path
from stowcast.sources.tables import export_csv, import_csv, load_table


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly demand table."""
    return load_table(spark, data_dir, "weekly_demand")


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network-wide quantity and volume by week."""
    return rollups.aggregate_weekly_totals(weekly_demand(spark, data_dir))


def warehouse_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouses by total volume handled."""
    return rollups.rank_warehouses_by_volume(weekly_demand(spark, data_dir))


def dimension_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct categories, brands and warehouses and the week range available as filters."""
    return rollups.list_dimension_values(weekly_demand(spark, data_dir))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weekly table to CSV and read it back with the weekly schema."""
    csv_dir = new_scratch_path(spark, "weekly-csv")
    export_csv(weekly_demand(spark, data_dir), csv_dir)
    return import_csv(spark, csv_dir, WEEKLY_SCHEMA)
