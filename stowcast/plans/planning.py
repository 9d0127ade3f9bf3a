"""Rebuild the planning and chart tables."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowcast.functions.metrics import wmape, wmape_status
from stowcast.operators import accuracy, planning, rollups
from stowcast.operators.rollups import filter_by_facet
from stowcast.operators.views import select_by_views
from stowcast.parallel import run_concurrently
from stowcast.schema import SHIP_DATE, WEEK
from stowcast.settings import Paths
from stowcast.sources.scratch import materialize
from stowcast.sources.tables import write_and_reload


def _write_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    paths: Paths,
    prefix: str,
) -> dict[str, DataFrame]:
    """Build and overwrite independent tables concurrently, and return the reloaded tables."""

    def build_and_write(name: str) -> DataFrame:
        return write_and_reload(builders[name](), paths.table(f"{prefix}_{name}"))

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in builders]
            ),
        )
    )


def refresh_planning_tables(
    weekly: DataFrame,
    quantity: DataFrame,
    volume: DataFrame,
    views: DataFrame,
    paths: Paths,
) -> DataFrame:
    """Overwrite the planning tables for all views and return one row of headline KPIs per view.

    History and predictions are each joined to the views once, and the per-view tables are built
    from the resulting subtotals. The KPIs are derived from the written tables, so the two are
    always consistent. Model accuracy is computed on all quantity predictions, ignoring view filters.
    """
    spark = weekly.sparkSession
    predictions = planning.merge_predictions(quantity, volume)
    scored = accuracy.stack_predictions({"total_qty": quantity})
    aggregations = [
        lambda: materialize(
            planning.aggregate_view_totals(
                select_by_views(weekly, views), [WEEK, "brand"]
            )
        ),
        lambda: materialize(
            planning.aggregate_view_totals(select_by_views(predictions, views))
        ),
        lambda: accuracy.rank_brand_errors(scored),
    ]
    history, forecasts, brand_errors = run_concurrently(spark, aggregations)
    history_weeks = filter_by_facet(history, WEEK)
    forecast_weeks = filter_by_facet(forecasts, WEEK)
    builders = {
        "weekly_plan": lambda: planning.weekly_plan(forecast_weeks),
        "warehouse_load": lambda: planning.warehouse_load(
            filter_by_facet(forecasts, "whseid"), views
        ),
        "top_contributors": lambda: planning.find_top_contributors(forecasts),
        "monthly_history": lambda: rollups.aggregate_monthly_totals(
            history_weeks, WEEK, "view_id"
        ),
        "brand_history": lambda: rollups.compute_brand_mix(
            filter_by_facet(history, "brand"), "view_id"
        ),
        "brand_errors": lambda: accuracy.select_brand_grades(brand_errors),
        "uncertain_brands": lambda: accuracy.uncertain_brands(brand_errors),
    }
    written_tables = _write_tables(spark, builders, paths, "planning")

    weekly_plan = written_tables["weekly_plan"]
    view_metrics = [
        views.select("view_id"),
        history_weeks.groupBy("view_id").agg(F.sum("row_count").alias("history_rows")),
        forecast_weeks.groupBy("view_id").agg(
            F.sum("row_count").alias("forecast_rows")
        ),
        planning.compute_forecast_kpis(weekly_plan, views),
        planning.compute_peak_volume_alerts(weekly_plan, views).select(
            "view_id", "peak_cbm", "capacity_status"
        ),
    ]
    headline_kpis = (
        reduce(lambda left, right: left.join(right, "view_id", "left"), view_metrics)
        .fillna(0, ["history_rows", "forecast_rows"])
        .withColumn(
            "qty_wmape", scored.agg(wmape(F.col("actual"), F.col("predicted"))).scalar()
        )
        .withColumn("wmape_status", wmape_status(F.col("qty_wmape")))
        .withColumn(
            "uncertain_brands",
            written_tables["uncertain_brands"].agg(F.count("*")).scalar(),
        )
    )
    return write_and_reload(headline_kpis, paths.table("planning_headlines"))


def store_listings(
    weekly: DataFrame,
    quantity: DataFrame,
    volume: DataFrame,
    views: DataFrame,
    paths: Paths,
) -> DataFrame:
    """Overwrite the row-numbered history and forecast listings for each view.

    Also writes and returns their manifest, which is computed from the written listings.
    """
    predictions = planning.merge_predictions(quantity, volume)
    builders = {
        "history_listing": lambda: planning.build_history_listing(
            select_by_views(weekly, views)
        ),
        "forecast_listing": lambda: planning.build_forecast_listing(
            select_by_views(predictions, views)
        ),
    }
    manifests = [
        planning.build_listing_manifest(listing, name.removesuffix("_listing"), views)
        for name, listing in _write_tables(
            weekly.sparkSession, builders, paths, "planning"
        ).items()
    ]
    return write_and_reload(
        reduce(DataFrame.unionByName, manifests), paths.table("planning_manifest")
    )


class PlanningResult(NamedTuple):
    """Summary of the planning job's output: headline KPIs per view and the listing manifest."""

    headlines: DataFrame
    manifest: DataFrame


def run_planning(
    weekly: DataFrame,
    quantity: DataFrame,
    volume: DataFrame,
    views: DataFrame,
    paths: Paths,
) -> PlanningResult:
    """Run the planning job, overwriting the planning tables and both listings for all views."""
    steps = [
        partial(step, weekly, quantity, volume, views, paths)
        for step in (refresh_planning_tables, store_listings)
    ]
    return PlanningResult(*run_concurrently(weekly.sparkSession, steps))


def export_chart_tables(
    cleaned: DataFrame, quantity: DataFrame, paths: Paths
) -> DataFrame:
    """Overwrite one table per standard chart; return their union as ``chart, label, series, quantity``.

    The two shipment charts share a single scan of the cleaned table.
    """
    totals = materialize(rollups.aggregate_monthly_totals(cleaned, SHIP_DATE, "brand"))

    def sum_quantity_by(label_column: str) -> DataFrame:
        grouped = totals.groupBy(F.col(label_column).cast("string").alias("label"))
        return grouped.agg(
            F.lit("actual").alias("series"), F.sum("total_qty").alias("quantity")
        )

    def build_actual_vs_predicted() -> DataFrame:
        comparison = planning.build_actual_vs_forecast(
            quantity, labels=("actual", "predicted")
        )
        return comparison.select(
            F.col(WEEK).cast("string").alias("label"), "series", "quantity"
        )

    builders = {
        "monthly_qty": partial(sum_quantity_by, "month_start"),
        "brand_qty": partial(sum_quantity_by, "brand"),
        "actual_vs_predicted": build_actual_vs_predicted,
    }
    charts = _write_tables(cleaned.sparkSession, builders, paths, "chart")
    labelled_charts = [
        chart.select(F.lit(name).alias("chart"), "*") for name, chart in charts.items()
    ]
    return reduce(DataFrame.unionByName, labelled_charts)
