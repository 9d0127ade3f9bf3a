"""Tests for calendar, holiday and history features, the model frame and time-based splits."""

import random
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from stowcast.operators import features, holidays
from stowcast.schema import TABLE_SCHEMAS, WEEKLY_KEY, WEEKLY_SCHEMA
from stowcast.settings import FeatureSettings
from tests.comparison import assert_same_rows
from tests.samples import (
    SOAP,
    TEA,
    collect_sorted_rows,
    collect_sorted_values,
    week,
    make_weekly_rows,
)

CALENDAR_SCHEMA = TABLE_SCHEMAS["holiday_calendar"]
STANDARD = FeatureSettings()


@pytest.fixture
def frame_of(spark, table):
    def build_frame(rows, settings=STANDARD):
        weekly_df = table(WEEKLY_SCHEMA, rows)
        calendar_df = holidays.build_default_calendar(spark)
        return features.build_model_frame(weekly_df, calendar_df, "total_qty", settings)

    return build_frame


def make_rows_with_gaps():
    """Return rows for two series with missing and zero-demand weeks, and one too short to use."""
    rng = random.Random(11)
    return [
        (week(week_index), *series, float(rng.choice([0, *range(1, 9)])), 1.0)
        for series, row_count in [(TEA, 40), (SOAP, 25), (("TEA", "NEW", "W1"), 3)]
        for week_index in sorted(rng.sample(range(60), row_count))
    ]


@pytest.mark.parametrize(
    "horizon, lags",
    {
        0: (1, 2, 4, 8, 12),
        2: (2, 4, 8, 12),
        3: (3, 4, 8, 12),
        4: (4, 8, 12),
        12: (12, 13),
    }.items(),
)
def test_safe_lags_replace_shorter_lags_with_horizon(horizon, lags):
    assert FeatureSettings(horizon=horizon).safe_lags == lags


def test_calendar_features_at_year_boundary(table):
    dates_df = table(
        "week_start date", [(date(2024, 12, 30),), (date(2024, 2, 29),), (week(0),)]
    )
    assert [
        row[1:] for row in collect_sorted_rows(features.add_calendar_features(dates_df))
    ] == [
        (2024, 1, 1, 1, 1, 0, 0),
        (2024, 2, 1, 9, 0, 1, 0),
        (2024, 12, 4, 1, 0, 0, 1),
    ]


def test_holiday_season_spans_lead_days_through_following_week(spark, table):
    weeks_df = table(
        "week_start date", [(week(week_index),) for week_index in (1, 2, 6, 7)]
    )
    features_df = holidays.add_holiday_features(
        weeks_df, holidays.build_default_calendar(spark)
    )
    actual = collect_sorted_rows(
        features_df, "week_start", "is_tet_season", "days_to_nearest_holiday"
    )
    assert [row[1:] for row in actual] == [(0, 7), (1, 14), (1, 2), (0, 9)]


@pytest.mark.parametrize(
    "calendar",
    [
        [
            *[("tet", date(2024, 2, 10), 28)] * 2,
            ("Tet", date(2024, 2, 12), 0),
            ("mid_autumn", date(2024, 4, 1), 21),
            ("national_day", date(2024, 4, 1), -3),
            ("other", date(2024, 5, 20), -9),
        ],
        [("tet", date(2024, 2, 10), 5)],
        [],
    ],
    ids=["overlapping", "single", "empty"],
)
def test_holiday_features_match_brute_force_reference(table, calendar):
    def compute_expected_row(day):
        holiday_offsets = [
            (name, (holiday - day).days, lead_days)
            for name, holiday, lead_days in calendar
        ]
        seasons = {
            name
            for name, offset, lead_days in holiday_offsets
            if -6 <= offset <= lead_days
        }
        flags = [int(name in seasons) for name in ("tet", "mid_autumn", "national_day")]
        days_to_nearest = min(
            (abs(offset) for _, offset, _ in holiday_offsets), default=None
        )
        return (day, *flags, int(bool(seasons)), days_to_nearest)

    days = [
        date(1999, 1, 1),
        *(week(-2) + timedelta(n) for n in range(180)),
        date(2090, 1, 1),
    ]
    dates_df = table("week_start date", [(day,) for day in days])
    features_df = holidays.add_holiday_features(
        dates_df, table(CALENDAR_SCHEMA, calendar)
    )
    assert collect_sorted_rows(features_df) == [
        compute_expected_row(day) for day in days
    ]


def test_season_type_falls_back_to_peak_months(table):
    months_df = table(
        "week_start date", [(date(2024, month, 1),) for month in range(1, 13)]
    )
    peak_df = holidays.add_season_type(months_df).filter("season_type = 'peak_season'")
    assert [day.month for day in collect_sorted_values(peak_df, "week_start")] == [
        1,
        2,
        9,
        12,
    ]


@pytest.mark.parametrize(
    "settings", [STANDARD, FeatureSettings(3), FeatureSettings(2, (1,), (2,))]
)
def test_history_features_match_python_reference(table, settings):
    rows, expected = make_rows_with_gaps(), {}
    for row in rows:
        prior_values = [
            other[4] for other in rows if other[1:4] == row[1:4] and other[0] < row[0]
        ][::-1]
        lags = [
            prior_values[lag - 1] if lag <= len(prior_values) else None
            for lag in settings.safe_lags
        ]
        known_values = prior_values[settings.horizon - 1 :]
        rolling_means = [
            fmean(known_values[:size]) if size <= len(known_values) else None
            for size in settings.windows
        ]
        lag_diff = None if lags[1] is None else lags[0] - lags[1]
        expected[row[:4]] = (
            *lags,
            *rolling_means,
            lag_diff,
            lag_diff / lags[1] if lags[1] else None,
        )

    features_df = features.add_history_features(
        table(WEEKLY_SCHEMA, rows), ["total_qty"], settings
    )
    assert {row[:4]: row[6:] for row in features_df.collect()} == expected


def test_model_frame_drops_first_twelve_rows(frame_of):
    model_df = frame_of(make_weekly_rows(range(100, 120)))
    rows = collect_sorted_rows(model_df)
    assert (
        len(model_df.columns),
        len(features.numeric_feature_names(model_df)),
        len(rows),
    ) == (28, 22, 8)
    assert rows[0][0] == date(2024, 3, 25)
    assert rows[0][-10:] == (111, 110, 108, 104, 100, 109.5, 107.5, 105.5, 1, 1 / 110)


def test_model_frame_drops_row_with_zero_denominator(frame_of):
    model_df = frame_of(make_weekly_rows([5] * 13 + [0] + [5] * 3))
    assert collect_sorted_values(model_df, "week_start") == [
        week(12),
        week(13),
        week(14),
        week(16),
    ]


@pytest.mark.parametrize("horizon", [1, 2, 4])
def test_history_features_do_not_leak_within_horizon_or_across_series(table, horizon):
    def collect_feature_rows(spike_qty):
        rows = make_weekly_rows(
            [*range(1, 21), spike_qty, *range(1, 9)]
        ) + make_weekly_rows(range(1, 30), SOAP)
        features_df = features.add_history_features(
            table(WEEKLY_SCHEMA, rows),
            ["total_qty", "total_cbm"],
            FeatureSettings(horizon),
        )
        return set(collect_sorted_rows(features_df.drop("total_qty", "total_cbm")))

    changed_rows = collect_feature_rows(999) - collect_feature_rows(7)
    assert {row[1:4] for row in changed_rows} == {TEA}
    assert min(row[0] for row in changed_rows) == week(20 + horizon)


@pytest.mark.parametrize("settings", [STANDARD, FeatureSettings(4)])
def test_incremental_frame_and_usable_rows_match_full_frame(
    spark, table, frame_of, settings
):
    weekly_df = table(WEEKLY_SCHEMA, make_rows_with_gaps())
    model_df = frame_of(make_rows_with_gaps(), settings)
    calendar_df = holidays.build_default_calendar(spark)
    incremental_df = features.build_model_frame_since(
        weekly_df, calendar_df, "total_qty", settings, week(45)
    )
    assert_same_rows(incremental_df, model_df.filter(F.col("week_start") >= week(45)))

    expected_keys = collect_sorted_rows(model_df, *WEEKLY_KEY)
    assert (
        collect_sorted_rows(
            features.select_usable_rows(weekly_df, ["total_qty"], settings), *WEEKLY_KEY
        )
        == expected_keys
    )
    weeks_df = features.select_usable_weeks(weekly_df, "total_qty", [settings])
    assert collect_sorted_values(weeks_df, "week_start") == [
        key[0] for key in expected_keys
    ]


def test_series_readiness_reports_gaps_usable_rows_and_forecastability(table):
    rows = [
        *make_weekly_rows([1] * 13, ("A", "A", "A")),
        *make_weekly_rows([1], ("A", "A", "A"), start=20),
        *make_weekly_rows([1] * 12, ("B", "B", "B")),
        *make_weekly_rows([1] * 10 + [0, 1], ("C", "C", "C")),
        *make_weekly_rows([1], ("D", "D", "D")),
    ]
    readiness_df = features.compute_series_readiness(
        table(WEEKLY_SCHEMA, rows), "total_qty", STANDARD, week(20)
    )
    assert [row[5:] for row in collect_sorted_rows(readiness_df)] == [
        (14, 7, 1, 1, True),
        (12, 0, 0, 0, True),
        (12, 0, 0, 0, False),
        (1, 0, 0, 0, False),
    ]
