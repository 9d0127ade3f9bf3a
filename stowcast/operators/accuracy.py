"""Forecast accuracy, overall and by segment.

The operators take *scored* rows: week, series keys, ``target``, ``actual`` and ``predicted``.
This long format lets a single aggregation cover every target.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.functions.dates import is_week_before
from stowcast.functions.metrics import HIGH_WMAPE_THRESHOLD, error_metrics, wmape_status
from stowcast.operators.holidays import add_season_type
from stowcast.operators.ranking import add_row_number
from stowcast.operators.rollups import aggregate_by_facets
from stowcast.schema import predicted
from stowcast.settings import FeatureSettings

# Standard breakdown dimensions: each series key, plus peak versus non-peak season.
DIMENSIONS = ("brand", "category", "whseid", "season")


def stack_predictions(predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Union prediction tables, keyed by target, into long-format scored rows."""
    tables = [
        table.withColumnsRenamed(
            {target: "actual", predicted(target): "predicted"}
        ).withColumn("target", F.lit(target))
        for target, table in predictions.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def scored_error_metrics() -> list[Column]:
    """Return the MAE, RMSE, WMAPE and bias aggregate expressions for scored rows."""
    return error_metrics(F.col("actual"), F.col("predicted"))


def _segment_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.sum("actual").alias("actual_sum"),
        F.sum("predicted").alias("predicted_sum"),
        *scored_error_metrics(),
    ]


def compute_graded_accuracy(scored: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the row count, metrics and WMAPE status per group. Supports streaming input."""
    metrics = scored.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"), *scored_error_metrics()
    )
    return metrics.withColumn("wmape_status", wmape_status(F.col("wmape")))


def compute_error_breakdown(scored: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the row count, sums and metrics per group. Null keys form their own groups."""
    return scored.groupBy(*group_keys).agg(*_segment_aggregates())


def compute_dimension_breakdowns(scored: DataFrame) -> DataFrame:
    """Compute error metrics per target and segment for all ``DIMENSIONS`` in a single pass."""
    with_season = add_season_type(scored).withColumnRenamed("season_type", "season")
    metrics = aggregate_by_facets(
        with_season, ["target"], DIMENSIONS, *_segment_aggregates()
    )
    segment_columns = [
        F.col("facet").alias("dimension"),
        F.coalesce(*DIMENSIONS).alias("segment"),
    ]
    return metrics.select(
        "target",
        *segment_columns,
        *metrics.drop("target", "facet", *DIMENSIONS).columns,
    )


def rank_brand_errors(scored: DataFrame) -> DataFrame:
    """Rank brands by one target's WMAPE, worst first, adding percentage errors and a status."""
    brand_metrics = compute_error_breakdown(scored, "brand").withColumns(
        {
            "wmape_percent": F.col("wmape") * 100,
            "forecast_bias_percent": F.col("forecast_bias") * 100,
            "wmape_status": wmape_status(F.col("wmape")),
        }
    )
    return add_row_number(brand_metrics, [F.desc("wmape_percent"), "brand"])


def select_brand_grades(ranked: DataFrame) -> DataFrame:
    """Select each brand's WMAPE, status and rank from the output of :func:`rank_brand_errors`."""
    return ranked.select("brand", "wmape_percent", "wmape_status", "position")


def uncertain_brands(ranked: DataFrame) -> DataFrame:
    """Return the brands from :func:`rank_brand_errors` whose WMAPE is too high for planning."""
    return ranked.filter(F.col("wmape") >= HIGH_WMAPE_THRESHOLD).select(
        "brand",
        "row_count",
        "actual_sum",
        "predicted_sum",
        "wmape_percent",
        "forecast_bias_percent",
        "position",
    )


def evaluate_baselines(
    df: DataFrame, settings: FeatureSettings, split_date: date
) -> DataFrame:
    """Evaluate the naive (last known value) and rolling mean baselines on the holdout set.

    ``df`` is the model frame in long format. A trained model is only useful if it beats these.
    """
    baselines = [
        f"lag_{settings.horizon}",
        *(f"rolling_mean_{n}" for n in settings.windows),
    ]
    return (
        df.filter(~is_week_before(split_date))
        .unpivot(["target", "actual"], baselines, "baseline", "predicted")
        .groupBy("target", "baseline")
        .agg(F.count("*").alias("row_count"), *scored_error_metrics())
    )
