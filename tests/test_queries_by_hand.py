"""Compare built-in queries and findings with hand-computed results on a small synthetic dataset."""

from datetime import date
from math import sqrt

import pytest
from stowcast.queries import accuracy, demand, planning
from stowcast.schema import TABLE_SCHEMAS
from stowcast.sources.tables import table_path
from tests.samples import (
    SOAP,
    TEA,
    read_json,
    collect_sorted_rows,
    week,
    make_weekly_rows,
)

# The default holdout period starts at week 63.
TABLES = {
    "weekly_demand": make_weekly_rows([4] * 11 + [16, 8, 12], start=51)
    + make_weekly_rows([20], SOAP, 64),
    "qty_predictions": [
        (week(64), *TEA, 12.0, 9.0),
        (week(64), *SOAP, 20.0, 24.0),
        (week(63), *TEA, 8.0, 9.0),
    ],
    "cbm_predictions": [(week(64), *SOAP, 5.0, 6.0), (week(63), *TEA, 2.0, 2.0)],
    "planner_views": [
        (1, "all", None, None, None, week(63), week(64), 6.5),
        (2, "tea", ["TEA"], None, None, week(64), date(2030, 1, 1), 0.0),
    ],
}


@pytest.fixture(scope="module")
def data(table, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("by-hand"))
    for table_name, rows in TABLES.items():
        table(TABLE_SCHEMAS[table_name], rows).write.parquet(
            table_path(data_dir, table_name)
        )
    return data_dir


def test_weekly_totals(spark, data):
    totals = collect_sorted_rows(demand.weekly_totals(spark, data))
    assert len(totals) == 14 and totals[-2:] == [
        (week(63), 1, 8, 2),
        (week(64), 2, 32, 8),
    ]


def test_baseline_backtest(spark, data):
    baseline_metrics = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(accuracy.baseline_backtest(spark, data))
    }
    assert len(baseline_metrics) == 8
    # For actuals of 8 and 12, lag 1 predicts 16 and 8; the four-week rolling mean predicts 7 and 8.
    assert baseline_metrics["total_qty", "lag_1"] == pytest.approx(
        (2, 6, sqrt(40), 0.6, 0.2)
    )
    assert baseline_metrics["total_qty", "rolling_mean_4"] == pytest.approx(
        (2, 2.5, sqrt(8.5), 0.25, -0.25)
    )


def test_actual_vs_forecast_long(spark, data):
    assert collect_sorted_rows(planning.actual_vs_forecast_long(spark, data)) == [
        *[(1, week(63), "actual_qty", 8), (1, week(63), "predicted_qty", 9)],
        *[(1, week(64), "actual_qty", 32), (1, week(64), "predicted_qty", 33)],
        *[(2, week(64), "actual_qty", 12), (2, week(64), "predicted_qty", 9)],
    ]


def test_warehouse_load(spark, data):
    assert collect_sorted_rows(planning.warehouse_load(spark, data)) == [
        (1, "W1", 2, "Within capacity", 2),
        (1, "W2", 6, "Near capacity", 1),
        (2, "W1", 0, "No threshold", 1),
    ]


def test_history_listing(spark, data):
    assert collect_sorted_rows(planning.history_listing(spark, data)) == [
        (1, 1, week(64), *SOAP, 20, 5),
        (1, 2, week(64), *TEA, 12, 3),
        (1, 3, week(63), *TEA, 8, 2),
        (2, 1, week(64), *TEA, 12, 3),
    ]


def test_forecast_listing(spark, data):
    assert collect_sorted_rows(planning.forecast_listing(spark, data)) == [
        (1, 1, week(63), *TEA, 8, 9, 2, 2),
        (1, 2, week(64), *SOAP, 20, 24, 5, 6),
        (1, 3, week(64), *TEA, 12, 9, None, None),
        (2, 1, week(64), *TEA, 12, 9, None, None),
    ]


def test_regression_metrics_are_written_as_json(spark, data, settings, monkeypatch):
    monkeypatch.setattr(accuracy, "job_settings", lambda *_: settings)
    accuracy.regression_metrics(spark, data)
    metrics_by_target = {
        entry["target"]: entry for entry in read_json(settings.paths.metrics_document)
    }
    assert metrics_by_target["total_cbm"]["wmape"] == pytest.approx(1 / 7)
    qty_metrics = [
        metrics_by_target["total_qty"][name]
        for name in ("mae", "rmse", "wmape", "forecast_bias")
    ]
    assert qty_metrics == pytest.approx([8 / 3, sqrt(26 / 3), 0.2, 0.05])
