"""Validate and featurize forecast calls, each with its own history and requested weeks and series.

A call is accepted or rejected as a whole, but to avoid skew nothing is partitioned by call alone.
Rows are first aggregated by call, series and week, and windows are partitioned by call and series,
so one very large call is distributed across the cluster like many small ones.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowcast.errors import require_columns
from stowcast.functions.cells import (
    parse_date,
    finite_or_null,
    normalize_key,
    number_of,
)
from stowcast.functions.conditions import all_not_null
from stowcast.functions.dates import is_monday
from stowcast.operators.features import windowed_history
from stowcast.operators.joins import broadcast_if_small
from stowcast.schema import MEASURES, SERIES_KEYS, WEEK, WEEKLY_KEY
from stowcast.settings import FeatureSettings
from stowcast.sources.scratch import materialize

CALL_KEY = ("call_id", *WEEKLY_KEY)
_CALL_SERIES_KEY = ("call_id", *SERIES_KEYS)


def _cast_columns(df: DataFrame, *measures: str) -> DataFrame:
    """Cast the week, keys and measures. Invalid dates and invalid or non-finite numbers are null."""
    require_columns(df.columns, (*CALL_KEY, *measures), "the forecast calls")
    return df.select(
        "call_id",
        parse_date(df, WEEK).alias(WEEK),
        *(F.col(key).cast("string") for key in SERIES_KEYS),
        *(finite_or_null(number_of(df, name)).alias(name) for name in measures),
    )


def find_overlapping_requests(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested weeks and series that already appear in the same call's history."""
    aggregated = _aggregate_by_call_key(history, requests).dropna(subset=list(CALL_KEY))
    return aggregated.filter(_overlaps_history()).select(*CALL_KEY)


def _aggregate_by_call_key(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate to one row per call, week and series, with history and request row counts."""
    typed_history = _cast_columns(history, *MEASURES).withColumn(
        "is_request", F.lit(False)
    )
    typed_requests = _cast_columns(requests).withColumn("is_request", F.lit(True))
    return (
        typed_history.unionByName(typed_requests, allowMissingColumns=True)
        .withColumns({key: normalize_key(F.col(key)) for key in SERIES_KEYS})
        .groupBy(*CALL_KEY)
        .agg(
            F.count_if(~F.col("is_request")).alias("history_rows"),
            F.count_if("is_request").alias("request_rows"),
            *(F.max(name).alias(name) for name in MEASURES),
        )
    )


def _is_request() -> Column:
    return F.col("request_rows") > 0


def _overlaps_history() -> Column:
    return _is_request() & (F.col("history_rows") > 0)


def build_call_timelines(
    history: DataFrame,
    requests: DataFrame,
    settings_by_target: Mapping[str, FeatureSettings],
    placeholder: float | None = 0.0,
) -> DataFrame:
    """Combine history and requests by week per call and series, and add each target's features.

    A request's measures are unknown, but later requests in the series need them as lag inputs.
    They are imputed with ``placeholder``, and ``uses_placeholder`` flags rows whose lookback
    window includes a request. If ``placeholder`` is None, those rows are not ``covered``, so
    their call is rejected rather than forecast from an imputed value.
    """
    fill_value = F.lit(placeholder).cast("double")
    has_history = F.col("history_rows") > 0
    imputed = _aggregate_by_call_key(history, requests).withColumns(
        {
            name: F.when(has_history, F.col(name)).otherwise(fill_value)
            for name in MEASURES
        }
    )
    feature_columns = {}
    for target, settings in settings_by_target.items():
        feature_columns |= windowed_history(target, settings, _CALL_SERIES_KEY)
    max_lag = max(settings.history_rows for settings in settings_by_target.values())
    min_lag = min(settings.horizon for settings in settings_by_target.values())
    lookback_window = (
        Window.partitionBy(*_CALL_SERIES_KEY)
        .orderBy(WEEK)
        .rowsBetween(-max_lag, -min_lag)
    )
    uses_placeholder = F.count_if(_is_request()).over(lookback_window) > 0
    with_features = imputed.withColumns(
        feature_columns | {"uses_placeholder": uses_placeholder}
    )
    return with_features.withColumn("covered", all_not_null(feature_columns))


def validate_calls(timelines: DataFrame) -> DataFrame:
    """Return each call's row counts and verdict: ``accepted`` or the first rule it violates."""
    history_rows = F.col("history_rows")
    request_rows = F.col("request_rows")
    has_valid_key = all_not_null(WEEKLY_KEY) & is_monday(F.col(WEEK))
    has_valid_measures = all_not_null(MEASURES) & (F.least(*MEASURES) >= 0)
    bad_history = (history_rows > 1) | (
        (history_rows == 1) & ~(has_valid_key & has_valid_measures)
    )
    bad_request = (request_rows > 1) | ((request_rows == 1) & ~has_valid_key)
    verdict = (
        F.when((F.sum(history_rows) == 0) | F.bool_or(bad_history), "bad_history")
        .when((F.sum(request_rows) == 0) | F.bool_or(bad_request), "bad_request")
        .when(F.bool_or(_overlaps_history()), "overlap")
        .when(F.bool_or(_is_request() & ~F.col("covered")), "uncovered")
        .otherwise("accepted")
    )
    return timelines.groupBy("call_id").agg(
        F.sum(history_rows).alias("history_rows"),
        F.sum(request_rows).alias("request_rows"),
        verdict.alias("verdict"),
    )


def select_call_requests(timelines: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the request rows of the given calls, with their history features."""
    call_ids = materialize(calls.select("call_id"))
    requests = timelines.filter(_is_request()).drop(
        "history_rows", "request_rows", "covered"
    )
    return requests.join(
        broadcast_if_small(call_ids, call_ids.count()), "call_id", "left_semi"
    )
