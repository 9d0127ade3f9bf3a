"""Tests for built-in queries with no SQL equivalent: holdout accuracy, round trips, error bounds.

The tests use a synthetic dataset with seasonal demand and a few edge-case series, lines and calls.
It starts two years before the holdouts because a model can only learn seasons in its training data.
"""

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, date, datetime
from itertools import groupby
from statistics import fmean

import numpy as np
import pytest

from stowcast.queries import forecasts, presets, runs, shipments
from stowcast.schema import TABLE_SCHEMAS
from stowcast.settings import STANDARD_PRESET, load_settings
from stowcast.sources.tables import table_path
from tests.samples import (
    collect_sorted_rows,
    run,
    make_seasonal_panel,
    week,
    make_weekly_rows,
)

START, WEEKS, SERIES = -52, 80, 24
SPLIT_DATE = date(2025, 3, 17)
OPENED_LATE = ("NEW", 'CAFÉ, "X"', "LATE")
ZERO_WEEK = ("C0", "B0", "ZERO")
WEEKLY_ROWS = [
    *make_seasonal_panel(SERIES, WEEKS, START),
    *make_weekly_rows([200] * 15, OPENED_LATE, start=WEEKS - 15),
    *make_weekly_rows([200] * 12 + [0, 200], ZERO_WEEK, start=WEEKS - 14),
    *make_weekly_rows([200] * 3, ("C0", "B0", "SHORT"), start=WEEKS - 3),
]
ROWS_BY_SERIES = {
    series: list(rows)
    for series, rows in groupby(WEEKLY_ROWS, key=lambda row: row[1:4])
}
QUANTITIES_BY_SERIES = {
    series: [row[4] for row in rows] for series, rows in ROWS_BY_SERIES.items()
}


def make_raw_line(ship_date, category, brand, whseid, qty, cbm):
    received_at = datetime(2025, 1, 1, tzinfo=UTC)
    return (
        str(ship_date),
        category,
        whseid,
        brand,
        str(qty),
        str(cbm),
        *[None] * 3,
        "a.csv",
        received_at,
    )


def get_model_frame_weeks(min_history_rows=12, divisor_lag=2):
    """Return the week start of each row expected in the model frame."""
    return [
        row[0]
        for series, rows in ROWS_BY_SERIES.items()
        for index, row in enumerate(rows)
        if index >= min_history_rows
        and QUANTITIES_BY_SERIES[series][index - divisor_lag]
    ]


HOLDOUT_ROW_COUNT = sum(
    week_start >= SPLIT_DATE for week_start in get_model_frame_weeks()
)


@pytest.fixture(scope="module")
def data(table, tmp_path_factory):
    lines = [make_raw_line(*row) for row in WEEKLY_ROWS + WEEKLY_ROWS[:99]]
    lines += [
        make_raw_line("never", *WEEKLY_ROWS[0][1:]),
        make_raw_line(week(0), None, " ", "W", -1, "12d"),
    ]
    history_rows = [
        (str(week_start), *rest)
        for week_start, *rest in WEEKLY_ROWS
        if week_start >= week(WEEKS - 12)
    ]
    request_rows = [
        (str(week(WEEKS)), *series)
        for series in list(QUANTITIES_BY_SERIES)[: SERIES + 1]
    ]
    tables = {
        "weekly_demand": WEEKLY_ROWS,
        "shipment_lines": lines,
        "holiday_calendar": [
            ("tet", date(year, 2, 1), 28) for year in (2023, 2024, 2025, 2025)
        ],
        "call_history": [(1, *row) for row in history_rows]
        + [(2, *row) for row in history_rows + history_rows[:1]],
        "call_requests": [
            (call_id, *row) for call_id in (1, 2) for row in request_rows
        ],
        "planner_views": [
            (1, "all", None, None, None, week(START), week(WEEKS), 0.0),
            (2, "none", [], None, None, week(START), week(WEEKS), 1.0),
        ],
        "forecast_runs": [run("a", metrics=json.dumps({"wmape": 0.25}))],
    }
    data_dir = str(tmp_path_factory.mktemp("data"))
    for name, rows in tables.items():
        table(TABLE_SCHEMAS[name], rows).write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.fixture(scope="module")
def started(request, spark, data):
    """Submit the selected tests' queries with few trees, concurrently to keep the cores busy."""

    def load_settings_with_few_trees(path):
        settings = load_settings(path)
        return replace(settings, model=replace(settings.model, trees=4))

    queries = vars(forecasts) | vars(runs) | vars(shipments)
    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(presets, "load_settings", load_settings_with_few_trees)
        patch.setattr(
            forecasts, "STANDARD", load_settings_with_few_trees(STANDARD_PRESET)
        )
        yield {
            name: pool.submit(queries[name[len("test_") :]], spark, data)
            for name in test_names
        }


@pytest.fixture
def result(request, started):
    """Return the result of the query that the current test is named after."""
    return started[request.node.name].result()


def assert_beats_naive_baseline(df, actual_col, last_value_col, prediction_col):
    actuals, last_values, predictions = np.array(
        collect_sorted_rows(df, actual_col, last_value_col, prediction_col)
    ).T
    assert predictions.min() >= 0
    assert abs(actuals - predictions).sum() < abs(actuals - last_values).sum()


def test_holdout_predictions(result):
    assert result.count() == HOLDOUT_ROW_COUNT
    assert_beats_naive_baseline(
        result, "total_qty", "total_qty_lag_1", "predicted_total_qty"
    )


def test_plan_from_trained_models(result):
    full_view, empty_view = sorted(result.collect())
    assert (full_view.history_rows, full_view.forecast_rows) == (
        len(WEEKLY_ROWS),
        HOLDOUT_ROW_COUNT,
    )
    assert abs(full_view.forecast_bias) < 0.05 and full_view.wmape_status == "Stable"
    assert full_view.forecast_cbm == pytest.approx(full_view.forecast_qty / 4, rel=0.05)
    assert (empty_view.forecast_rows, empty_view.forecast_qty) == (0, None)


def test_holdout_four_weeks_ahead(result):
    seasons = result.collect()
    assert sum(row.row_count for row in seasons) == sum(
        week_start >= SPLIT_DATE for week_start in get_model_frame_weeks(15, 8)
    )
    assert sum((row.wmape - row.naive_wmape) * row.actual_sum for row in seasons) < 0


def test_walk_forward_metrics(result):
    folds = sorted(result.collect())
    assert [(SPLIT_DATE - fold.cutoff_week).days for fold in folds] == [35, 28, 21, 14]
    for fold in folds:
        assert fold.train_rows == sum(
            week_start <= fold.cutoff_week for week_start in get_model_frame_weeks()
        )
        assert fold.validation_rows == SERIES and fold.rmse >= fold.mae
    assert fmean(fold.wmape for fold in folds) < fmean(
        fold.naive_wmape for fold in folds
    )


def test_model_save_load(result):
    assert (
        result.filter("predicted_before = predicted_after").count() == HOLDOUT_ROW_COUNT
    )
    assert_beats_naive_baseline(
        result, "total_cbm", "total_cbm_lag_1", "predicted_after"
    )


def test_model_key_coverage(result):
    rows = result.collect()
    assert all(row.is_known == (row.train_rows > 0) for row in rows)
    assert {row.key_value for row in rows if not row.is_known} == {*OPENED_LATE, "ZERO"}
    for dimension in ("category", "brand", "whseid"):
        dimension_rows = [row for row in rows if row.dimension == dimension]
        assert sum(row.test_rows for row in dimension_rows) == HOLDOUT_ROW_COUNT
        assert len({row.input_code for row in dimension_rows if not row.is_known}) == 1
        assert (
            len({row.input_code for row in dimension_rows})
            == sum(row.is_known for row in dimension_rows) + 1
        )


def test_rescore_late_shipments(result):
    unchanged_df = result.filter(
        "change_type = 'unchanged' AND predicted = predicted_before"
    )
    assert unchanged_df.count() == result.count() == 2 * HOLDOUT_ROW_COUNT
    assert_beats_naive_baseline(result, "actual", "lag_1", "predicted")


def test_batch_forecast(result):
    responses = result.collect()
    assert [response.call_id for response in responses] == [1] * (SERIES + 1)
    for response in responses:
        assert response.recent_qty == pytest.approx(
            fmean(QUANTITIES_BY_SERIES[response[2:5]][-12:])
        )
    for measure in ("qty", "cbm"):
        pairs = [
            (row[f"predicted_total_{measure}"], row[f"recent_{measure}"])
            for row in responses
        ]
        assert sum(abs(predicted - recent) for predicted, recent in pairs) < 0.3 * sum(
            recent for _, recent in pairs
        )


def test_next_week_capacity_plan(result):
    plan = result.collect()
    assert {row.week_start for row in plan} == {week(WEEKS)}
    assert {row.whseid for row in plan if row.uncovered_series} == {"ZERO", "SHORT"}
    forecast_cbm, recent_cbm = (
        sum(row[name] for row in plan) for name in ("forecast_cbm", "recent_cbm")
    )
    assert forecast_cbm == pytest.approx(recent_cbm, rel=0.25)


def test_recursive_forecast(result):
    steps_by_series = defaultdict(list)
    for row in result.orderBy("step").collect():
        steps_by_series[row[:3]].append(row)
    assert [row.predicted_total_qty for row in steps_by_series.pop(ZERO_WEEK)] == [
        None
    ] * 4
    assert len(steps_by_series) == SERIES + 1
    for series, rows in steps_by_series.items():
        history = list(QUANTITIES_BY_SERIES[series])
        for row in rows:
            assert row.lag_1 == history[-1]
            assert row.rolling_mean_4 == pytest.approx(fmean(history[-4:]))
            history.append(row.predicted_total_qty)


def test_train_from_shipments(result):
    metrics = result.collect()
    assert sorted(row.target for row in metrics) == ["total_cbm", "total_qty"]
    for row in metrics:
        assert (row.train_rows, row.test_rows) == (
            len(get_model_frame_weeks()) - HOLDOUT_ROW_COUNT,
            HOLDOUT_ROW_COUNT,
        )
        assert row.split_date == SPLIT_DATE and row.wmape < row.naive_wmape


def test_train_from_stored_weekly(result):
    assert result.count() == 2 * sum(
        week_start.year == 2025 for week_start in get_model_frame_weeks()
    )
    for target in ("total_qty", "total_cbm"):
        target_df = result.filter(result.target == target)
        assert_beats_naive_baseline(target_df, "actual", "lag_1", "predicted")


def test_analyze_train_report(result):
    expected_summary = (
        len(WEEKLY_ROWS),
        week(START),
        week(WEEKS - 1),
        sum(row[4] for row in WEEKLY_ROWS),
        0,
    )
    rows = result.collect()
    assert [row[1:6] for row in rows] == [expected_summary] * 2
    assert all(row.wmape < row.naive_wmape for row in rows)


def test_findings_report(result):
    findings = {row[:2]: row.amount for row in result.collect()}
    assert (findings["dataset", "rows"], findings["wmape", "target"]) == (
        len(WEEKLY_ROWS),
        0.25,
    )
    assert ("action", "compare_segments") in findings and (
        "action",
        "fix_errors",
    ) not in findings


def test_approx_outlier_fences(result):
    for fences in result.collect():
        values = np.array(
            [row[4 if fences.measure == "total_qty" else 5] for row in WEEKLY_ROWS]
        )
        is_outlier = (values < fences.lower_fence) | (values > fences.upper_fence)
        assert (fences.value_count, fences.outlier_count) == (
            len(values),
            is_outlier.sum(),
        )
        assert (values < fences.q1).mean() <= 0.25 <= (values <= fences.q1).mean()


def test_approx_shipment_profile(result):
    rows_by_month = defaultdict(list)
    for row in WEEKLY_ROWS + WEEKLY_ROWS[:99]:
        rows_by_month[row[0].replace(day=1)].append(row)
    for month, line_count, *approx_counts in result.collect():
        rows = rows_by_month.pop(month)
        column_slices = [slice(2, 3), slice(3, 4), slice(1, 4), slice(None)]
        assert line_count == len(rows)
        exact_counts = [
            len({row[column_slice] for row in rows}) for column_slice in column_slices
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)
    assert not rows_by_month
