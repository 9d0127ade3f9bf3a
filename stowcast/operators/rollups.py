"""Demand totals by week, month, brand and warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.functions.dates import truncate_to_week, truncate_to_month
from stowcast.operators import rules
from stowcast.operators.ranking import add_row_number
from stowcast.schema import MEASURES, SERIES_KEYS, SHIP_DATE, WEEK
from stowcast.sources.scratch import materialize


def _measure_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURES]


def aggregate_by_facets(
    df: DataFrame, group_keys: Sequence[str], facets: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``group_keys`` and each of the ``facets`` in one pass, using grouping sets.

    ``facet`` names the column that a row is grouped by. The other facets are null in that row.
    """
    grouped = df.groupingSets(
        [[*group_keys, name] for name in facets], *group_keys, *facets
    )
    facet = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in facets))
    return grouped.agg(facet.alias("facet"), *aggregates)


def filter_by_facet(totals_df: DataFrame, facet: str) -> DataFrame:
    """Return the rows of :func:`aggregate_by_facets` that are grouped by the given facet."""
    return totals_df.filter(F.col("facet") == facet)


def aggregate_weekly_series(cleaned: DataFrame, *more_aggregates: Column) -> DataFrame:
    """Sum both measures per Monday-start week and series. Weeks without shipments have no row."""
    week = truncate_to_week(F.col(SHIP_DATE)).alias(WEEK)
    return cleaned.groupBy(week, *SERIES_KEYS).agg(*_measure_sums(), *more_aggregates)


def validated_weekly_series(
    cleaned: DataFrame,
    min_span_days: int = 0,
    *more_aggregates: Column,
    check_shipments: bool = True,
) -> DataFrame:
    """Materialize the weekly series, raising if it or the cleaned rows fail validation.

    Shipment-level violations are counted during the aggregation, so validation reads only the
    weekly rows and never the much larger shipment table. ``cleaned`` must already be
    deduplicated, as by :func:`~stowcast.operators.cleaning.clean_shipments`.
    """
    violation_conditions = rules.shipment_faults() if check_shipments else {}
    violation_counts = [
        F.count_if(condition).alias(name)
        for name, condition in violation_conditions.items()
    ]
    weekly_df = materialize(
        aggregate_weekly_series(cleaned, *more_aggregates, *violation_counts)
    )

    weekly_rules = rules.weekly_rules(WEEK, min_span_days)
    shipment_violations, weekly_violations = weekly_df.agg(
        F.struct(*(F.sum(name).alias(name) for name in violation_conditions)),
        F.struct(*(count.alias(name) for name, count in weekly_rules.items())),
    ).first()
    rules.raise_on_violations(shipment_violations.asDict(), "cleaned table")
    rules.raise_on_violations(weekly_violations.asDict(), "weekly table")
    return weekly_df.drop(*violation_conditions)


def aggregate_monthly_totals(
    df: DataFrame, date_column: str, *group_keys: str
) -> DataFrame:
    """Sum both measures by ``group_keys`` and the calendar month of ``date_column``."""
    month = truncate_to_month(F.col(date_column)).alias("month_start")
    return df.groupBy(*group_keys, month).agg(*_measure_sums())


def aggregate_weekly_totals(weekly_df: DataFrame) -> DataFrame:
    """Sum both measures and count the series per week."""
    return weekly_df.groupBy(WEEK).agg(
        F.count("*").alias("series_count"), *_measure_sums()
    )


def compute_brand_mix(df: DataFrame, *group_keys: str) -> DataFrame:
    """Sum both measures per brand and rank the brands by quantity within each group."""
    brands_df = df.groupBy(*group_keys, "brand").agg(*_measure_sums())
    return add_row_number(brands_df, [F.desc("total_qty"), "brand"], group_keys)


def rank_warehouses_by_volume(df: DataFrame) -> DataFrame:
    """Rank warehouses by total volume in descending order."""
    warehouses_df = df.groupBy("whseid").agg(F.sum("total_cbm").alias("total_cbm"))
    return add_row_number(warehouses_df, [F.desc("total_cbm"), "whseid"])


def list_dimension_values(weekly_df: DataFrame) -> DataFrame:
    """List each series key's distinct values in sorted order, with the table's week range."""
    values_df = weekly_df.unpivot(
        [], list(SERIES_KEYS), "dimension", "key_value"
    ).distinct()
    ranked_df = add_row_number(values_df, ["key_value"], ["dimension"])
    week_range = F.struct(
        F.min(WEEK).alias("first_week"), F.max(WEEK).alias("last_week")
    )
    return ranked_df.withColumn("span", weekly_df.agg(week_range).scalar()).select(
        "dimension", "key_value", "position", "span.*"
    )
