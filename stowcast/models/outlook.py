"""Forecast active series beyond the end of the weekly table.

Each series is reduced to one row with an array of its most recent values. A forecast step computes
its features from that array and prepends its prediction, so later steps need no shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowcast.functions.history import build_history_features
from stowcast.functions.metrics import (
    DEFAULT_CAPACITY_CBM,
    capacity_status,
    sum_or_zero,
)
from stowcast.models.forecaster import Forecaster
from stowcast.operators.features import (
    add_date_features,
    history_columns,
    get_latest_rows,
    level_column,
)
from stowcast.schema import SERIES_KEYS, WEEK, predicted
from stowcast.sources.scratch import materialize


def _get_active_series(weekly: DataFrame, target: str, lookback: int) -> DataFrame:
    """Return the series present in the latest week with up to ``lookback`` values, newest first."""
    newest_first = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc(WEEK))
    values = F.array(
        *(F.lead(target, offset).over(newest_first) for offset in range(lookback))
    )
    return (
        get_latest_rows(weekly.select(*SERIES_KEYS, WEEK, target), lookback)
        .select(*SERIES_KEYS, WEEK, F.array_compact(values).alias("recent"))
        .filter(F.col(WEEK) == weekly.agg(F.max(WEEK)).scalar())
    )


def _forecast_step(
    series: DataFrame, calendar: DataFrame, forecaster: Forecaster
) -> DataFrame:
    """Advance each series by the model's horizon and add that week's features and forecast."""
    settings = forecaster.features
    features = build_history_features(
        lambda lag: F.get("recent", lag - settings.horizon), settings
    )
    columns = dict(zip(history_columns(forecaster.target, settings), features.values()))
    shifted = series.withColumns(
        columns | {WEEK: F.date_add(WEEK, 7 * settings.horizon)}
    )
    return forecaster.predict(add_date_features(shifted, calendar))


def forecast_ahead(
    weekly: DataFrame, calendar: DataFrame, forecaster: Forecaster
) -> DataFrame:
    """Return each active series' features and forecast for one horizon past the latest week.

    The forecast is null for series with too little history to compute all features.
    """
    series = _get_active_series(
        weekly, forecaster.target, forecaster.features.history_rows
    )
    return _forecast_step(series, calendar, forecaster).drop("recent")


def build_capacity_plan(
    weekly: DataFrame,
    calendar: DataFrame,
    volume_forecaster: Forecaster,
    capacity: float = DEFAULT_CAPACITY_CBM,
) -> DataFrame:
    """Return each warehouse's forecast and recent volume, with its status against ``capacity``."""
    target = volume_forecaster.target
    forecast = F.col(predicted(target))
    recent_volume = F.when(
        forecast.isNotNull(), F.col(level_column(target, volume_forecaster.features))
    )
    return (
        forecast_ahead(weekly, calendar, volume_forecaster)
        .groupBy("whseid", WEEK)
        .agg(
            F.count(forecast).alias("covered_series"),
            F.count_if(forecast.isNull()).alias("uncovered_series"),
            sum_or_zero(recent_volume).alias("recent_cbm"),
            sum_or_zero(forecast).alias("forecast_cbm"),
        )
        .withColumn(
            "capacity_status", capacity_status(F.col("forecast_cbm"), F.lit(capacity))
        )
    )


def recursive_forecast(
    weekly: DataFrame, calendar: DataFrame, forecaster: Forecaster, steps: int
) -> DataFrame:
    """Repeat a one-week forecast ``steps`` times, feeding each prediction back as history.

    Returns one row per step and active series with enough history, including the step's history
    features. If a step's prediction is null, all later predictions for that series are null too.
    """
    target = forecaster.target
    settings = forecaster.features
    if settings.horizon != 1 or steps < 1:
        raise ValueError(
            "A recursive forecast needs a one-week model and at least one step"
        )
    output_columns = [WEEK, *history_columns(target, settings), predicted(target)]
    lookback = settings.history_rows
    updated_history = F.slice(
        F.array_prepend("recent", F.col(predicted(target))), 1, lookback
    )

    series = _get_active_series(weekly, target, lookback).filter(
        F.size("recent") == lookback
    )
    forecasts = None
    for step in range(1, steps + 1):
        scored = materialize(_forecast_step(series, calendar, forecaster))
        step_df = scored.select(
            *SERIES_KEYS, F.lit(step).alias("step"), *output_columns
        )
        forecasts = step_df if forecasts is None else forecasts.unionByName(step_df)
        series = scored.select(*SERIES_KEYS, WEEK, updated_history.alias("recent"))
    return forecasts
