"""Aggregate expressions for forecast accuracy, and status labels for planners.

Every metric is built from sums and counts, so it supports map-side aggregation and streaming.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_NAMES = ("mae", "rmse", "wmape", "forecast_bias")

# Status thresholds: WMAPE as a fraction, and load as a fraction of capacity.
WATCH_WMAPE_THRESHOLD = 0.3
HIGH_WMAPE_THRESHOLD = 0.5
NEAR_CAPACITY_THRESHOLD = 0.85

# Default weekly warehouse capacity in cubic metres; planners can override it.
DEFAULT_CAPACITY_CBM = 25_000.0


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0.0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))


def mae(actual: Column, forecast: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(actual - forecast))


def rmse(actual: Column, forecast: Column) -> Column:
    """Compute the root mean squared error."""
    error = actual - forecast
    return F.sqrt(F.avg(error * error))


def wmape(actual: Column, forecast: Column) -> Column:
    """Compute absolute error as a fraction of absolute demand; 0.0 if there was no demand."""
    return _safe_divide(F.sum(F.abs(actual - forecast)), F.sum(F.abs(actual)))


def forecast_bias(actual: Column, forecast: Column) -> Column:
    """Compute net over-forecast as a fraction of demand; 0.0 if demand sums to zero."""
    return _safe_divide(F.sum(forecast) - F.sum(actual), F.sum(actual))


def error_metrics(
    actual: Column, forecast: Column, prefix: str | None = None
) -> list[Column]:
    """Return all four metrics, aliased as in ``METRIC_NAMES`` or as ``<prefix>_<metric>``."""
    return [
        metric(actual, forecast).alias(f"{prefix}_{name}" if prefix else name)
        for name, metric in zip(METRIC_NAMES, (mae, rmse, wmape, forecast_bias))
    ]


def wmape_status(wmape_value: Column) -> Column:
    """Map a WMAPE fraction to a forecast reliability label."""
    return (
        F.when(wmape_value.isNull(), "No threshold")
        .when(wmape_value < WATCH_WMAPE_THRESHOLD, "Stable")
        .when(wmape_value < HIGH_WMAPE_THRESHOLD, "Watch")
        .otherwise("High uncertainty")
    )


def capacity_status(load: Column, capacity: Column) -> Column:
    """Map capacity utilization to a status label; a capacity of 0 or less disables the alert."""
    utilization = F.try_divide(load, capacity)
    return (
        F.when(capacity <= 0, "No threshold")
        .when(
            F.isnan(utilization) | (utilization < NEAR_CAPACITY_THRESHOLD),
            "Within capacity",
        )
        .when(utilization < 1, "Near capacity")
        .when(utilization >= 1, "Over capacity")
    )
