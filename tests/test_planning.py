"""Tests for planner views, ranking, accuracy metrics and the planning tables."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from stowcast.functions import metrics
from stowcast.operators import accuracy, joins, planning
from stowcast.operators.ranking import add_row_number
from stowcast.operators.views import select_by_views, build_network_view
from stowcast.plans.planning import refresh_planning_tables, store_listings
from stowcast.schema import TABLE_SCHEMAS, WEEKLY_SCHEMA
from stowcast.sources.tables import read_stored_table
from tests.comparison import assert_same_rows
from tests.samples import (
    SOAP,
    TEA,
    collect_sorted_rows,
    collect_sorted_values,
    week,
    make_weekly_rows,
)

PLANNER_VIEWS_SCHEMA = TABLE_SCHEMAS["planner_views"]
QTY_PREDICTIONS_SCHEMA = TABLE_SCHEMAS["qty_predictions"]
CBM_PREDICTIONS_SCHEMA = TABLE_SCHEMAS["cbm_predictions"]


def view(
    view_id,
    categories=None,
    brands=None,
    warehouses=None,
    week_range=(0, 99),
    capacity=100.0,
):
    return (
        view_id,
        "view",
        categories,
        brands,
        warehouses,
        *map(week, week_range),
        capacity,
    )


@pytest.fixture
def predictions(table):
    """Return quantity and volume predictions with ties and unmatched keys.

    Both weeks and both brands tie on predicted quantity. One key has no volume row, and
    another has no quantity row.
    """
    qty_rows = [(week(0), *TEA, 10.0, 6.0), (week(0), *SOAP, 0.0, 4.0)]
    qty_rows += [(week(1), *TEA, 5.0, 4.0), (week(1), *SOAP, 10.0, 6.0)]
    cbm_rows = [
        (week(0), *TEA, 1.0, 20.0),
        (week(1), *TEA, 1.0, 60.0),
        (week(1), *SOAP, 1.0, 25.0),
    ]
    return table(QTY_PREDICTIONS_SCHEMA, qty_rows), table(
        CBM_PREDICTIONS_SCHEMA, [*cbm_rows, (week(2), *TEA, 1.0, 999.0)]
    )


@pytest.fixture
def views(table):
    return table(
        PLANNER_VIEWS_SCHEMA,
        [view(1), view(2, brands=[]), view(3, None, ["FOAM"], None, (0, 0), 0.0)],
    )


@pytest.fixture
def selected(predictions, views):
    return select_by_views(planning.merge_predictions(*predictions), views)


@pytest.mark.parametrize("broadcast_bytes", [10_000_000, -1])
def test_select_by_views_matches_brute_force_reference(
    table, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    key_filters = [None, [], ["A"], ["A", "A", None, "B", "c"]]
    week_ranges = [(0, 9), (4, 5), (5, 5), (9, 0)]
    view_rows = [
        view(n, *filters)
        for n, filters in enumerate(
            product(key_filters, key_filters, key_filters, week_ranges)
        )
    ]
    rows = [
        (week(n), *keys, 1.0, 1.0)
        for n in (0, 4, 5, 10)
        for keys in product("ABC", repeat=3)
    ]
    expected = [
        (view_id, *row)
        for view_id, _, *allowed_values, start_week, end_week, _ in view_rows
        for row in rows
        if start_week <= row[0] <= end_week
        and all(
            values is None or key in values
            for key, values in zip(row[1:4], allowed_values)
        )
    ]
    actual_df = select_by_views(
        table(WEEKLY_SCHEMA, rows), table(PLANNER_VIEWS_SCHEMA, view_rows)
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_network_view_selects_all_rows(table):
    weekly_df = table(
        WEEKLY_SCHEMA,
        make_weekly_rows(range(9)) + make_weekly_rows([1], SOAP, start=70),
    )
    assert_same_rows(
        select_by_views(weekly_df, build_network_view(weekly_df)).drop("view_id"),
        weekly_df,
    )


@pytest.mark.parametrize("max_broadcast_rows", [1_000, 0])
def test_row_numbers_match_python_sort_when_groups_span_partitions(
    table, many_partitions, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 9 + ["a", "z", None]), rng.randrange(9), n)
        for n in range(900)
    ]
    expected = {}
    for group in {row[0] for row in rows}:
        sort_keys = sorted((-amount, n) for name, amount, n in rows if name == group)
        expected |= {n: position for position, (_, n) in enumerate(sort_keys, 1)}

    df = table("name string, amount int, id int", rows)
    ranked_df = add_row_number(df, [F.desc("amount"), "id"], ["name"])
    assert dict(collect_sorted_rows(ranked_df, "id", "position")) == expected


def test_add_row_number_handles_empty_input(table):
    assert add_row_number(table("name string, id int"), ["id"], ["name"]).count() == 0


def test_error_metrics_match_hand_computed_values(table):
    scored_df = table(
        "y double, p double", [(100.0, 90.0), (200.0, 210.0), (300.0, 330.0)]
    )
    metrics_row = scored_df.agg(
        *metrics.error_metrics(F.col("y"), F.col("p"), prefix="test")
    ).first()
    assert metrics_row.asDict() == pytest.approx(
        {
            "test_mae": 50 / 3,
            "test_rmse": (1100 / 3) ** 0.5,
            "test_wmape": 50 / 600,
            "test_forecast_bias": 30 / 600,
        }
    )


def test_wmape_and_bias_are_zero_without_demand(table):
    scored_df = table("y double, p double", [(0.0, 1.0), (0.0, 2.0)])
    metrics_row = scored_df.agg(*metrics.error_metrics(F.col("y"), F.col("p"))).first()
    assert (metrics_row.mae, metrics_row.wmape, metrics_row.forecast_bias) == (
        1.5,
        0,
        0,
    )


def test_wmape_and_capacity_status_thresholds_are_inclusive(table):
    wmape_df = table("x double", [(None,), (0.29,), (0.3,), (0.5,)])
    status_df = wmape_df.select("x", metrics.wmape_status(F.col("x")))
    assert [row[1] for row in collect_sorted_rows(status_df)] == [
        *("No threshold", "Stable", "Watch", "High uncertainty")
    ]
    load_df = table(
        "load int, capacity int", [(5, 0), (84, 100), (85, 100), (100, 100)]
    )
    status_df = load_df.select(
        "load", metrics.capacity_status(F.col("load"), F.col("capacity"))
    )
    assert [row[1] for row in collect_sorted_rows(status_df)] == [
        *("No threshold", "Within capacity", "Near capacity", "Over capacity")
    ]


def test_dimension_breakdowns_sum_to_same_total_with_null_keys(table):
    rows = [(week(0), *TEA, 10.0, 6.0), (week(20), None, "LEAF", None, 5.0, 5.0)]
    breakdowns_df = accuracy.compute_dimension_breakdowns(
        accuracy.stack_predictions({"total_qty": table(QTY_PREDICTIONS_SCHEMA, rows)})
    )
    assert collect_sorted_rows(breakdowns_df, "dimension", "segment", "actual_sum") == [
        ("brand", "LEAF", 15),
        *[("category", None, 5), ("category", "TEA", 10)],
        *[("season", "non_peak", 5), ("season", "peak_season", 10)],
        *[("whseid", None, 5), ("whseid", "W1", 10)],
    ]


def test_unreliable_brands_require_wmape_of_at_least_50_percent_and_nonzero_demand(
    table,
):
    amounts_by_brand = {
        "A": (10.0, 5.0),
        "B": (10.0, 30.0),
        "C": (10.0, 6.0),
        "D": (0.0, 9.0),
    }
    rows = [
        (week(0), "TEA", brand, "W1", *amounts)
        for brand, amounts in amounts_by_brand.items()
    ]
    ranked_df = accuracy.rank_brand_errors(
        accuracy.stack_predictions({"total_qty": table(QTY_PREDICTIONS_SCHEMA, rows)})
    )
    assert collect_sorted_rows(
        accuracy.uncertain_brands(ranked_df), "position", "brand"
    ) == [(1, "B"), (2, "A")]


def test_kpis_and_alerts_keep_empty_views_and_break_ties_by_earliest_week(
    selected, views
):
    plan_df = planning.weekly_plan(selected)
    assert collect_sorted_rows(planning.compute_forecast_kpis(plan_df, views)) == [
        (1, 20, 105, week(0), -0.2),
        (2, None, None, None, None),
        (3, 4, 0, week(0), 0),
    ]
    assert collect_sorted_rows(planning.compute_peak_volume_alerts(plan_df, views)) == [
        (1, week(1), 85, 100, "Near capacity"),
        (2, None, 0, 100, "Within capacity"),
        (3, week(0), 0, 0, "No threshold"),
    ]


def test_top_contributors_are_selected_independently_per_dimension(selected):
    assert collect_sorted_rows(
        planning.find_top_contributors(planning.aggregate_view_totals(selected))
    ) == [
        (1, "FOAM", 10, "W1", 80, week(0)),
        (3, "FOAM", 4, "W2", 0, week(0)),
    ]


def test_each_warehouse_has_one_peak_week(table):
    volume_df = table(
        CBM_PREDICTIONS_SCHEMA,
        [(week(n), *TEA, 0.0, cbm) for n, cbm in enumerate([1.0, 9.0, 9.0])],
    )
    peak_df = planning.compute_weekly_warehouse_load(volume_df, capacity=9.0).filter(
        "is_peak_week"
    )
    assert collect_sorted_rows(peak_df) == [
        ("W1", week(1), 9, 1, "Over capacity", True)
    ]


def test_refresh_planning_tables_writes_operator_outputs(
    spark, table, predictions, views, selected, settings
):
    weekly_df = table(
        WEEKLY_SCHEMA, make_weekly_rows([1, 2, 3]) + make_weekly_rows([8], SOAP)
    )
    for _ in range(2):
        kpis_df = refresh_planning_tables(
            weekly_df, *predictions, views, settings.paths
        )

    def read_planning_table(name):
        return read_stored_table(spark, settings.paths.table(f"planning_{name}"))

    assert collect_sorted_rows(
        kpis_df, "view_id", "history_rows", "forecast_rows", "qty_wmape"
    ) == [*[(1, 4, 4, 13 / 25), (2, 0, 0, 13 / 25), (3, 1, 1, 13 / 25)]]
    assert_same_rows(read_planning_table("weekly_plan"), planning.weekly_plan(selected))
    assert_same_rows(
        read_planning_table("warehouse_load"), planning.warehouse_load(selected, views)
    )
    assert collect_sorted_rows(read_planning_table("monthly_history")) == [
        (1, week(0), 14, 3.5),
        (3, week(0), 8, 2),
    ]
    assert collect_sorted_rows(
        read_planning_table("brand_history"), "view_id", "position", "brand"
    ) == [*[(1, 1, "FOAM"), (1, 2, "LEAF"), (3, 1, "FOAM")]]
    assert collect_sorted_values(read_planning_table("uncertain_brands"), "brand") == [
        "FOAM"
    ]


def test_empty_predictions_yield_null_wmape_and_no_threshold_status(
    table, views, settings
):
    empty_dfs = (
        table(WEEKLY_SCHEMA),
        table(QTY_PREDICTIONS_SCHEMA),
        table(CBM_PREDICTIONS_SCHEMA),
    )
    kpis_df = refresh_planning_tables(*empty_dfs, views, settings.paths)
    accuracy_rows = collect_sorted_rows(
        kpis_df, "qty_wmape", "wmape_status", "uncertain_brands"
    )
    assert accuracy_rows == [(None, "No threshold", 0)] * 3


def test_store_listings_clears_stale_rows_of_removed_and_empty_views(
    spark, table, predictions, views, settings
):
    weekly_df = table(WEEKLY_SCHEMA, make_weekly_rows([4, 8]))
    first_row_key = f"{week(0)}|SOAP|FOAM|W2"
    manifest_df = store_listings(weekly_df, *predictions, views, settings.paths)
    assert collect_sorted_rows(manifest_df.filter("view_id = 3")) == [
        (3, "forecast", 1, 1, first_row_key, first_row_key, 0.0, 0.0, 4.0, 0.0),
        (3, "history", 0, 0, *[None] * 6),
    ]
    boundary_keys = collect_sorted_rows(
        manifest_df.filter("view_id = 1 AND listing = 'history'"),
        "first_row",
        "last_row",
    )
    assert boundary_keys == [(f"{week(1)}|TEA|LEAF|W1", f"{week(0)}|TEA|LEAF|W1")]

    no_match_views = table(PLANNER_VIEWS_SCHEMA, [view(1, brands=[])])
    manifest_df = store_listings(
        weekly_df, *predictions, no_match_views, settings.paths
    )
    assert collect_sorted_rows(manifest_df, "view_id", "row_count") == [(1, 0)] * 2
    for name in ("history", "forecast"):
        assert read_stored_table(
            spark, settings.paths.table(f"planning_{name}_listing")
        ).isEmpty()
