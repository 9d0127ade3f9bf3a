"""Tests for training, saving and applying forecasters on a synthetic seasonal panel."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from stowcast.functions.metrics import wmape
from stowcast.models.encoding import (
    FEATURES_COLUMN,
    CategoryEncoder,
    IndicatorEncoder,
    KeyVocabulary,
)
from stowcast.operators.features import build_model_frame, numeric_feature_names
from stowcast.operators.holidays import build_default_calendar
from stowcast.schema import WEEKLY_SCHEMA
from stowcast.settings import (
    FeatureSettings,
    ModelSettings,
    Settings,
    ValidationSettings,
)
from stowcast.sources.scratch import materialize
from tests.samples import SOAP, TEA, make_seasonal_panel, week, make_weekly_rows

TARGET = "total_qty"
FORECAST = "predicted_total_qty"
SPLIT_DATE = week(70)
FAST_SETTINGS = Settings(
    validation=ValidationSettings(SPLIT_DATE, folds=2), model=ModelSettings(trees=3)
)
SHORT = FeatureSettings(lags=(1, 2), windows=(2, 4))
KEYED_SCHEMA = "category string, brand string, whseid string, x double"


@pytest.fixture(scope="module")
def calendar(spark):
    return build_default_calendar(spark)


@pytest.fixture(scope="module")
def frame(table, calendar):
    weekly_df = table(WEEKLY_SCHEMA, make_seasonal_panel(series_count=60, weeks=90))
    return materialize(
        build_model_frame(weekly_df, calendar, TARGET, FAST_SETTINGS.features)
    )


def double_target_from_week(df, start_week):
    """Double the target from ``start_week`` onward, leaving all features unchanged."""
    factor = F.when(F.col("week_start") >= start_week, 2).otherwise(1)
    return df.withColumn(TARGET, F.col(TARGET) * factor)


def test_indicator_encoder_one_hot_encodes_in_sorted_vocabulary_order(table):
    encoder = IndicatorEncoder(
        ("x",), KeyVocabulary.fit(table(KEYED_SCHEMA, [(*TEA, 0.0), (*SOAP, 0.0)]))
    )
    df = table(KEYED_SCHEMA, [(*TEA, 7.0), ("SOAP", "NEW", "W2", 8.0)])
    vectors = {
        row.x: list(row[FEATURES_COLUMN].toArray())
        for row in encoder.transform(df).collect()
    }
    assert vectors == {7: [0, 1, 0, 1, 1, 0, 7], 8: [1, 0, 0, 0, 0, 1, 8]}


def test_category_encoder_assigns_unique_codes_to_high_cardinality_and_unseen_keys(
    table,
):
    df = table(KEYED_SCHEMA, [("C", "B", f"W{n}", 1.0) for n in range(1_001)])
    encoder = CategoryEncoder(("x",), KeyVocabulary.fit(df.filter("whseid != 'W7'")))
    vectors = {
        tuple(row[FEATURES_COLUMN].toArray()) for row in encoder.transform(df).collect()
    }
    assert len(vectors) == 1_001 and {len(vector) for vector in vectors} == {5}


@pytest.fixture
def running_series(table):
    """Return four series: forecastable, with a zero denominator, too short, and discontinued."""
    return table(
        WEEKLY_SCHEMA,
        make_weekly_rows([99, 4, 8, 12, 16])
        + make_weekly_rows([4, 4, 4, 0, 4], SOAP)
        + make_weekly_rows([4, 4], ("TEA", "NEW", "W1"), start=3)
        + make_weekly_rows([4] * 4, ("TEA", "OLD", "W3")),
    )
