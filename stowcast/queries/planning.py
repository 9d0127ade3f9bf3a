"""Queries that build each planner view's tables and alerts from history and predictions."""

from pyspark.sql import DataFrame, SparkSession

from stowcast.operators import planning, rollups
from stowcast.operators.views import select_by_views
from stowcast.plans import planning as planning_jobs
from stowcast.queries.demand import weekly_demand
from stowcast.queries.presets import job_settings
from stowcast.queries.shipments import clean_shipments
from stowcast.schema import WEEK
from stowcast.sources.tables import load_table


def _load_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "planner_views")


def _load_quantity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "qty_predictions")


def _load_volume_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cbm_predictions")


def _select_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_by_views(weekly_demand(spark, data_dir), _load_views(spark, data_dir))


def _select_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_by_views(
        merge_predictions(spark, data_dir), _load_views(spark, data_dir)
    )


def merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the quantity and volume predictions on week and series."""
    return planning.merge_predictions(
        _load_quantity_predictions(spark, data_dir),
        _load_volume_predictions(spark, data_dir),
    )


def monthly_by_week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each view's history by month, assigning each week to the month of its Monday."""
    return rollups.aggregate_monthly_totals(
        _select_history(spark, data_dir), WEEK, "view_id"
    )


def view_brand_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each view's brands by quantity shipped within the view's date range."""
    return rollups.compute_brand_mix(_select_history(spark, data_dir), "view_id")


def history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each view's weekly history, newest first."""
    return planning.build_history_listing(_select_history(spark, data_dir))


def forecast_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each view's predictions, ordered by week and series."""
    return planning.build_forecast_listing(_select_forecasts(spark, data_dir))


def weekly_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's actual and forecast quantity and volume per week."""
    return planning.weekly_plan(_select_forecasts(spark, data_dir))


def forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's KPIs: forecast totals, peak week and bias."""
    return planning.compute_forecast_kpis(
        weekly_plan(spark, data_dir), _load_views(spark, data_dir)
    )


def peak_volume_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's peak week by forecast volume, with its capacity status."""
    return planning.compute_peak_volume_alerts(
        weekly_plan(spark, data_dir), _load_views(spark, data_dir)
    )


def actual_vs_forecast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's weekly actual and predicted quantity in long format for charting."""
    view_predictions = select_by_views(
        _load_quantity_predictions(spark, data_dir), _load_views(spark, data_dir)
    )
    return planning.build_actual_vs_forecast(view_predictions, "view_id")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each view's warehouses by forecast volume and compare each with the view's capacity."""
    return planning.warehouse_load(
        _select_forecasts(spark, data_dir), _load_views(spark, data_dir)
    )


def warehouse_week_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse's weekly forecast volume with the standard capacity."""
    return planning.compute_weekly_warehouse_load(
        _load_volume_predictions(spark, data_dir)
    )


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's top brand by quantity, top warehouse by volume and peak demand week."""
    return planning.find_top_contributors(
        planning.aggregate_view_totals(_select_forecasts(spark, data_dir))
    )


def refresh_planning_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the planning job to write every view's tables, and return a summary per view."""
    inputs = (
        load(spark, data_dir)
        for load in (
            weekly_demand,
            _load_quantity_predictions,
            _load_volume_predictions,
            _load_views,
        )
    )
    return planning_jobs.refresh_planning_tables(
        *inputs, job_settings(spark, data_dir).paths
    )


def export_view_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the planning job and return the manifest of the history and forecast listings written."""
    inputs = (
        load(spark, data_dir)
        for load in (
            weekly_demand,
            _load_quantity_predictions,
            _load_volume_predictions,
            _load_views,
        )
    )
    return planning_jobs.run_planning(
        *inputs, job_settings(spark, data_dir).paths
    ).manifest


def export_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart job and return the stored data for the three standard charts."""
    shipments = clean_shipments(spark, data_dir)
    quantity_predictions = _load_quantity_predictions(spark, data_dir)
    return planning_jobs.export_chart_tables(
        shipments, quantity_predictions, job_settings(spark, data_dir).paths
    )
