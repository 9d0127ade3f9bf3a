"""Queries that build features, model frames, splits and folds."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stowcast.functions.dates import is_week_before
from stowcast.models.encoding import (
    FEATURES_COLUMN,
    SLOT_COLUMNS,
    IndicatorEncoder,
    KeyVocabulary,
    describe_vectors,
)
from stowcast.operators import features, holidays, splits
from stowcast.operators.cleaning import clean_shipments
from stowcast.operators.rollups import aggregate_weekly_series
from stowcast.operators.rules import validate_weekly
from stowcast.plans.train import extend_model_frame, store_model_frame
from stowcast.queries.demand import weekly_demand
from stowcast.queries.presets import STANDARD, job_settings
from stowcast.queries.shipments import load_raw_lines
from stowcast.schema import MEASURES, WEEKLY_KEY
from stowcast.sources.scratch import materialize, materialize_by_column
from stowcast.sources.tables import load_table

FIRST_NEW_WEEK = date(2025, 11, 3)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holiday calendar from the data directory."""
    return load_table(spark, data_dir, "holiday_calendar")


def _build_weekly_from_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_weekly_series(clean_shipments(load_raw_lines(spark, data_dir)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features for each weekly row."""
    return features.add_calendar_features(
        weekly_demand(spark, data_dir).select(*WEEKLY_KEY)
    )


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holiday season flags, days to the nearest holiday and season type per weekly row."""
    weekly_keys = weekly_demand(spark, data_dir).select(*WEEKLY_KEY)
    calendar = holiday_calendar(spark, data_dir)
    return holidays.add_season_type(
        holidays.add_holiday_features(weekly_keys, calendar)
    )


def builtin_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holiday features per weekly row from the built-in calendar that jobs fall back on."""
    weekly_keys = weekly_demand(spark, data_dir).select(*WEEKLY_KEY)
    calendar = holidays.build_default_calendar(spark)
    return holidays.add_season_type(
        holidays.add_holiday_features(weekly_keys, calendar)
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity lags and the change between the two latest lags for each weekly row."""
    history_features = features.windowed_history("total_qty", STANDARD.features)
    lag_columns = [
        column.alias(name)
        for name, column in history_features.items()
        if "_lag_" in name
    ]
    return weekly_demand(spark, data_dir).select(*WEEKLY_KEY, "total_qty", *lag_columns)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing rolling means of quantity and volume for each weekly row."""
    weekly = weekly_demand(spark, data_dir)
    features_df = features.add_history_features(weekly, MEASURES, STANDARD.features)
    return features_df.select(
        *WEEKLY_KEY, *(name for name in features_df.columns if "_rolling_" in name)
    )


def model_frame(
    spark: SparkSession, data_dir: str, target: str = "total_qty", horizon: int = 1
) -> DataFrame:
    """Validate the weekly demand and build the model frame (training table) for one target."""
    weekly = validate_weekly(weekly_demand(spark, data_dir))
    settings = replace(STANDARD.features, horizon=horizon)
    return features.build_model_frame(
        weekly, holiday_calendar(spark, data_dir), target, settings
    )


def build_training_rows(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Build the :func:`model_frame` rows before the standard split date. All weeks are validated."""
    weekly = validate_weekly(weekly_demand(spark, data_dir))
    calendar = holiday_calendar(spark, data_dir)
    split_date = STANDARD.validation.split_date
    return features.build_model_frame_before(
        weekly, calendar, target, STANDARD.features, split_date
    )


def build_model_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build a one-week-horizon model frame per measure, validating the weekly demand only once."""
    weekly = validate_weekly(weekly_demand(spark, data_dir))
    calendar = holiday_calendar(spark, data_dir)
    settings = STANDARD.features
    return {
        name: features.build_model_frame(weekly, calendar, name, settings)
        for name in MEASURES
    }


def horizon_safe_frame(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Build the quantity model frame for a longer horizon from raw shipments; write and return it."""
    settings = job_settings(spark, data_dir).with_horizon(horizon)
    return store_model_frame(
        materialize(_build_weekly_from_shipments(spark, data_dir)),
        "total_qty",
        settings,
    )


def refresh_model_frame(
    spark: SparkSession, data_dir: str, since: date = FIRST_NEW_WEEK
) -> DataFrame:
    """Write the quantity model frame for weeks before ``since``, then add and return the new rows."""
    settings = job_settings(spark, data_dir)
    weekly = weekly_demand(spark, data_dir)
    store_model_frame(weekly.filter(is_week_before(since)), "total_qty", settings)
    return extend_model_frame(weekly, "total_qty", settings, since)


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shipped series' history length and its eligibility for training and forecasting."""
    weekly = _build_weekly_from_shipments(spark, data_dir)
    split_date = STANDARD.validation.split_date
    return features.compute_series_readiness(
        weekly, "total_qty", STANDARD.features, split_date
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training and holdout sets of each target's model frame."""
    usable_rows = features.select_usable_rows(
        weekly_demand(spark, data_dir), MEASURES, STANDARD.features
    )
    return splits.describe_split(usable_rows, MEASURES, STANDARD.validation.split_date)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each model frame row's feature vector, with one-hot encoding fit on the training set."""
    frame = materialize_by_column(model_frame(spark, data_dir))
    train_df = frame.filter(is_week_before(STANDARD.validation.split_date))
    encoder = IndicatorEncoder(
        tuple(features.numeric_feature_names(frame)), KeyVocabulary.fit(train_df)
    )
    return describe_vectors(
        encoder.transform(frame).select(*WEEKLY_KEY, *SLOT_COLUMNS, FEATURES_COLUMN)
    )


def walk_forward_folds(
    spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (1, 4)
) -> DataFrame:
    """Build the quantity model's walk-forward backtest folds for each horizon."""
    horizon_settings = [
        replace(STANDARD.features, horizon=horizon) for horizon in horizons
    ]
    usable_weeks = features.select_usable_weeks(
        weekly_demand(spark, data_dir), "total_qty", horizon_settings
    )
    validation = STANDARD.validation
    return splits.walk_forward_folds(
        usable_weeks, validation.split_date, validation.folds
    )
