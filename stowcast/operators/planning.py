"""Planning tables and alerts per planner view.

``selected_df`` holds merged predictions after :func:`~stowcast.operators.views.select_by_views`.
The aggregations only sum its measures, so they also accept the subtotals from
:func:`aggregate_view_totals`. KPIs are computed from the weekly plan, which has only one row per
view and week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowcast.functions.metrics import (
    DEFAULT_CAPACITY_CBM,
    capacity_status,
    forecast_bias,
    sum_or_zero,
)
from stowcast.operators.ranking import argmax_label, add_row_number
from stowcast.operators.rollups import aggregate_by_facets
from stowcast.schema import MEASURES, SERIES_KEYS, WEEK, WEEKLY_KEY, predicted

_FORECAST_QTY = predicted("total_qty")
_FORECAST_CBM = predicted("total_cbm")


def merge_predictions(quantity_df: DataFrame, volume_df: DataFrame) -> DataFrame:
    """Left join volume predictions to quantity predictions on week and series."""
    return quantity_df.select(*WEEKLY_KEY, "total_qty", _FORECAST_QTY).join(
        volume_df.select(*WEEKLY_KEY, "total_cbm", _FORECAST_CBM),
        list(WEEKLY_KEY),
        "left",
    )


def aggregate_view_totals(
    selected_df: DataFrame, facets: Sequence[str] = (WEEK, "brand", "whseid")
) -> DataFrame:
    """Count rows and sum the actual and predicted measures per view and facet value."""
    measure_columns = [
        name
        for name in selected_df.columns
        if name in (*MEASURES, *map(predicted, MEASURES))
    ]
    sums = [sum_or_zero(name).alias(name) for name in measure_columns]
    return aggregate_by_facets(
        selected_df, ["view_id"], facets, F.count("*").alias("row_count"), *sums
    )


def weekly_plan(selected_df: DataFrame) -> DataFrame:
    """Sum actual and forecast quantity and volume per view and week."""
    return selected_df.groupBy("view_id", WEEK).agg(
        sum_or_zero("total_qty").alias("actual_qty"),
        sum_or_zero(_FORECAST_QTY).alias("forecast_qty"),
        sum_or_zero("total_cbm").alias("actual_cbm"),
        sum_or_zero(_FORECAST_CBM).alias("forecast_cbm"),
    )


def compute_forecast_kpis(plan_df: DataFrame, views_df: DataFrame) -> DataFrame:
    """Compute forecast totals, peak quantity week and bias per view; null for empty views."""
    kpis_df = plan_df.groupBy("view_id").agg(
        F.sum("forecast_qty").alias("forecast_qty"),
        F.sum("forecast_cbm").alias("forecast_cbm"),
        argmax_label(WEEK, "forecast_qty").alias("peak_week"),
        forecast_bias(F.col("actual_qty"), F.col("forecast_qty")).alias(
            "forecast_bias"
        ),
    )
    return views_df.select("view_id").join(kpis_df, "view_id", "left")


def compute_peak_volume_alerts(plan_df: DataFrame, views_df: DataFrame) -> DataFrame:
    """Return each view's week of highest forecast volume and its capacity status."""
    peaks_df = plan_df.groupBy("view_id").agg(
        argmax_label(WEEK, "forecast_cbm").alias("peak_week"),
        F.max("forecast_cbm").alias("peak_cbm"),
    )
    status = capacity_status(F.col("peak_cbm"), F.col("cbm_capacity"))
    return (
        views_df.join(peaks_df, "view_id", "left")
        .fillna({"peak_cbm": 0.0})
        .select(
            "view_id",
            "peak_week",
            "peak_cbm",
            "cbm_capacity",
            status.alias("capacity_status"),
        )
    )


def warehouse_load(selected_df: DataFrame, views_df: DataFrame) -> DataFrame:
    """Rank each view's warehouses by forecast volume and compare them with the view's capacity.

    Volume is summed over the view's whole week range, so the capacity should cover the same
    range. Use :func:`compute_weekly_warehouse_load` for a per-week status.
    """
    loads_df = selected_df.groupBy("view_id", "whseid").agg(
        sum_or_zero(_FORECAST_CBM).alias("forecast_cbm")
    )
    status = capacity_status(F.col("forecast_cbm"), F.col("cbm_capacity"))
    status_df = loads_df.join(views_df, "view_id").select(
        *loads_df.columns, status.alias("capacity_status")
    )
    return add_row_number(status_df, [F.desc("forecast_cbm"), "whseid"], ["view_id"])


def compute_weekly_warehouse_load(
    volume_df: DataFrame, capacity: float = DEFAULT_CAPACITY_CBM
) -> DataFrame:
    """Sum forecast volume per warehouse and week, with capacity status and a peak week flag."""
    loads_df = volume_df.groupBy("whseid", WEEK).agg(
        F.sum(_FORECAST_CBM).alias("forecast_cbm")
    )
    peak_window = Window.partitionBy("whseid").orderBy(F.desc("forecast_cbm"), WEEK)
    return loads_df.withColumns(
        {
            "load_ratio": F.try_divide("forecast_cbm", F.lit(capacity)),
            "capacity_status": capacity_status(F.col("forecast_cbm"), F.lit(capacity)),
            "is_peak_week": F.row_number().over(peak_window) == 1,
        }
    )


def find_top_contributors(totals_df: DataFrame) -> DataFrame:
    """Find each view's top brand, top warehouse and peak week in :func:`aggregate_view_totals`."""

    def measure_for_facet(facet: str, measure: str) -> Column:
        return F.when(F.col("facet") == facet, F.col(measure))

    brand_qty = measure_for_facet("brand", _FORECAST_QTY)
    whseid_cbm = measure_for_facet("whseid", _FORECAST_CBM)
    return totals_df.groupBy("view_id").agg(
        argmax_label("brand", brand_qty).alias("top_brand"),
        F.max(brand_qty).alias("top_brand_qty"),
        argmax_label("whseid", whseid_cbm).alias("top_whseid"),
        F.max(whseid_cbm).alias("top_whseid_cbm"),
        argmax_label(WEEK, measure_for_facet(WEEK, _FORECAST_QTY)).alias("peak_week"),
    )


def build_actual_vs_forecast(
    quantity_df: DataFrame,
    *group_keys: str,
    labels: tuple[str, str] = ("actual_qty", "predicted_qty")
) -> DataFrame:
    """Unpivot weekly actual and forecast quantity into ``series, quantity`` rows for charting."""
    actual_label, forecast_label = labels
    weekly_df = quantity_df.groupBy(*group_keys, WEEK).agg(
        F.sum("total_qty").alias(actual_label),
        F.sum(_FORECAST_QTY).alias(forecast_label),
    )
    return weekly_df.unpivot(
        [*group_keys, WEEK], [actual_label, forecast_label], "series", "quantity"
    )


def _listing(selected_df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    value_columns = [name for name in selected_df.columns if name != "view_id"]
    return add_row_number(selected_df, order_by, ["view_id"]).select(
        "view_id", "position", *value_columns
    )


def build_history_listing(selected_history_df: DataFrame) -> DataFrame:
    """Number each view's weekly rows, latest week first."""
    return _listing(selected_history_df, [F.desc(WEEK), *SERIES_KEYS])


def build_forecast_listing(selected_df: DataFrame) -> DataFrame:
    """Number each view's predictions, ordered by week and series."""
    return _listing(selected_df, WEEKLY_KEY)


def build_listing_manifest(
    listing_df: DataFrame, listing_name: str, views_df: DataFrame
) -> DataFrame:
    """Return a listing's row counts, first and last key and totals per view, for reconciliation.

    Empty views have zero counts and null metrics. Measures missing from the listing are null.
    """
    row_key = F.concat_ws("|", *(F.col(key).cast("string") for key in WEEKLY_KEY))
    measures_by_alias = {
        "actual_qty": "total_qty",
        "actual_cbm": "total_cbm",
        "forecast_qty": _FORECAST_QTY,
        "forecast_cbm": _FORECAST_CBM,
    }
    null_double = F.lit(None).cast("double")
    metrics_df = listing_df.groupBy("view_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("total_cbm")).alias("rows_without_cbm"),
        F.min_by(row_key, "position").alias("first_row"),
        F.max_by(row_key, "position").alias("last_row"),
        *(
            (
                sum_or_zero(measure) if measure in listing_df.columns else null_double
            ).alias(alias)
            for alias, measure in measures_by_alias.items()
        ),
    )
    all_views_df = views_df.select("view_id", F.lit(listing_name).alias("listing"))
    return all_views_df.join(metrics_df, "view_id", "left").fillna(
        0, ["row_count", "rows_without_cbm"]
    )
