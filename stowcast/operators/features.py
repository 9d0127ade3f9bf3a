"""Leakage-safe features and the model frame.

The history features of all targets share one window spec, so they need a single shuffle by series.
A valid weekly table has at most one row per series and week, so each window partition is bounded
by the number of weeks and high-volume series do not cause skew.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowcast.functions.conditions import all_not_null
from stowcast.functions.dates import build_calendar_features, is_week_before
from stowcast.functions.history import history_feature_names, build_history_features
from stowcast.operators.holidays import add_holiday_features
from stowcast.schema import HORIZON, MEASURES, SERIES_KEYS, WEEK, WEEKLY_COLUMNS
from stowcast.settings import FeatureSettings


def history_columns(target: str, settings: FeatureSettings) -> list[str]:
    """Return the names of a target's history features, such as ``total_qty_lag_1``."""
    return [f"{target}_{name}" for name in history_feature_names(settings)]


def naive_baseline_column(target: str, settings: FeatureSettings) -> str:
    """Return the name of the naive forecast feature: the target lagged by the horizon."""
    return f"{target}_lag_{settings.horizon}"


def level_column(target: str, settings: FeatureSettings) -> str:
    """Return the name of the longest rolling mean, which estimates a series' recent level."""
    return f"{target}_rolling_mean_{max(settings.windows)}"


def numeric_feature_names(df: DataFrame) -> list[str]:
    """Return the non-key feature names, excluding the week and that week's own measures."""
    return [name for name in df.columns if name not in WEEKLY_COLUMNS]


def add_calendar_features(df: DataFrame, date_column: str = WEEK) -> DataFrame:
    """Add year, month, quarter, ISO week and the month and year boundary flags."""
    return df.withColumns(build_calendar_features(F.col(date_column)))


def add_date_features(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add the calendar and holiday features, which depend only on the week."""
    return add_holiday_features(add_calendar_features(df), calendar_df)


@cache
def windowed_history(
    target: str, settings: FeatureSettings, keys: tuple[str, ...] = SERIES_KEYS
) -> Mapping[str, Column]:
    """Return a target's history features by column name. Lags count rows; gaps are not filled."""
    series_window = Window.partitionBy(*keys).orderBy(WEEK)
    features = build_history_features(
        lambda offset: F.lag(target, offset).over(series_window), settings
    )
    return dict(zip(history_columns(target, settings), features.values()))


def add_history_features(
    weekly_df: DataFrame, targets: Sequence[str], settings: FeatureSettings
) -> DataFrame:
    """Add each target's lags, rolling means and latest change; null where history is too short."""
    columns = {}
    for target in targets:
        columns |= windowed_history(target, settings)
    return weekly_df.withColumns(columns)


def unpivot_targets(
    features_df: DataFrame, targets: Sequence[str], settings: FeatureSettings
) -> DataFrame:
    """Unpivot to one row per input row and target, with ``actual`` and unprefixed history features.

    ``covered`` is true when all history features are non-null.
    """
    base_names = history_feature_names(settings)
    target_structs, wide_columns = [], []
    for target in targets:
        names = history_columns(target, settings)
        values = [
            F.col(name).alias(base_name) for name, base_name in zip(names, base_names)
        ]
        target_structs.append(
            F.struct(
                F.lit(target).alias("target"), F.col(target).alias("actual"), *values
            )
        )
        wide_columns += [target, *names]
    long_df = features_df.select("*", F.inline(F.array(*target_structs))).drop(
        *wide_columns
    )
    return long_df.withColumn("covered", all_not_null(base_names))


def select_usable_rows(
    weekly_df: DataFrame, targets: Sequence[str], settings: FeatureSettings
) -> DataFrame:
    """Return the model frame rows of all targets in long format, without the date features."""
    features_df = add_history_features(weekly_df, targets, settings)
    return (
        unpivot_targets(features_df, targets, settings)
        .filter("covered")
        .drop("covered")
    )


def _is_usable(target: str, settings: FeatureSettings, rows_ahead: int = 0) -> Column:
    """Check whether the row at offset ``rows_ahead`` has all of a target's history features."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(WEEK)
    divisor = F.lag(target, settings.safe_lags[1] - rows_ahead).over(series_window)
    return (F.row_number().over(series_window) + rows_ahead > settings.history_rows) & (
        divisor != 0
    )


def select_usable_weeks(
    weekly_df: DataFrame, target: str, horizon_settings: Sequence[FeatureSettings]
) -> DataFrame:
    """Return the week and horizon of each model frame row, for several horizons in one pass."""
    horizons = [
        F.when(_is_usable(target, settings), settings.horizon)
        for settings in horizon_settings
    ]
    horizons_df = weekly_df.select(WEEK, F.array(*horizons).alias("horizons"))
    return horizons_df.select(WEEK, F.explode("horizons").alias(HORIZON)).dropna()


def build_model_frame(
    weekly_df: DataFrame, calendar_df: DataFrame, target: str, settings: FeatureSettings
) -> DataFrame:
    """Build a target's training table from the weekly rows that have every feature.

    Drops the first ``settings.history_rows`` rows of each series, and any row whose relative change
    would divide by zero. ``weekly_df`` must satisfy the weekly table validation rules.
    """
    history_names = history_columns(target, settings)
    features_df = add_history_features(
        weekly_df.select(*WEEKLY_COLUMNS), [target], settings
    )
    model_df = add_date_features(
        features_df.dropna(subset=[*MEASURES, *history_names]), calendar_df
    )
    return model_df.select(
        *(name for name in model_df.columns if name not in history_names),
        *history_names,
    )


def build_model_frame_before(
    weekly_df: DataFrame,
    calendar_df: DataFrame,
    target: str,
    settings: FeatureSettings,
    cutoff_date: date,
) -> DataFrame:
    """Build the model frame for weeks before ``cutoff_date``, without sorting the later weeks.

    Features only use past rows, but Spark cannot infer that and would not push the filter below
    the window.
    """
    return build_model_frame(
        weekly_df.filter(is_week_before(cutoff_date)), calendar_df, target, settings
    )


def get_latest_rows(weekly_df: DataFrame, num_rows: int) -> DataFrame:
    """Return the latest ``num_rows`` rows per series. Spark drops older rows before the shuffle."""
    recency_window = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc(WEEK))
    ranked_df = weekly_df.withColumn("age", F.row_number().over(recency_window))
    return ranked_df.filter(F.col("age") <= num_rows).drop("age")


def build_model_frame_since(
    weekly_df: DataFrame,
    calendar_df: DataFrame,
    target: str,
    settings: FeatureSettings,
    start_date: date,
) -> DataFrame:
    """Build the model frame from ``start_date`` onward, using only the required lookback rows."""
    is_new = ~is_week_before(start_date)
    lookback_df = get_latest_rows(weekly_df.filter(~is_new), settings.history_rows)
    recent_df = lookback_df.unionByName(weekly_df.filter(is_new))
    return build_model_frame(recent_df, calendar_df, target, settings).filter(is_new)


def compute_series_readiness(
    weekly_df: DataFrame, target: str, settings: FeatureSettings, split_date: date
) -> DataFrame:
    """Return each series' week range, gaps, train/test row counts and ``can_forecast`` flag."""
    is_usable = _is_usable(target, settings)
    is_next_usable = F.least(
        *(_is_usable(measure, settings, rows_ahead=1) for measure in MEASURES)
    )
    is_train = is_week_before(split_date)
    span_weeks = F.floor(F.datediff(F.max(WEEK), F.min(WEEK)) / 7) + 1
    return (
        weekly_df.withColumns({"usable": is_usable, "next_usable": is_next_usable})
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(WEEK).alias("first_week"),
            F.max(WEEK).alias("last_week"),
            F.count("*").alias("observed_weeks"),
            (span_weeks - F.count("*")).alias("missing_weeks"),
            F.count_if(F.col("usable") & is_train).alias("train_rows"),
            F.count_if(F.col("usable") & ~is_train).alias("test_rows"),
            F.max_by("next_usable", WEEK).alias("can_forecast"),
        )
    )
