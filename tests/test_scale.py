"""Tests for the query plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from stowcast.operators import calls, cleaning, joins
from stowcast.operators.holidays import add_holiday_features
from stowcast.operators.ranking import PARTITION_ID_COLUMN, sort_with_partition_offsets
from stowcast.parallel import run_concurrently
from stowcast.queries import (
    accuracy,
    features,
    forecasts,
    planning,
    quality,
    runs,
    shipments,
)
from stowcast.schema import MEASURES, TABLE_SCHEMAS
from stowcast.settings import FeatureSettings

# Methods above this bytecode size are interpreted, not JIT-compiled, which is many times slower.
JVM_COMPILER_LIMIT = 8_000


def get_physical_plan(df) -> str:
    """Return the physical plan, excluding subquery plans."""
    return df._jdf.queryExecution().executedPlan().toString().partition("Subquery")[0]


def count_shuffles(df) -> int:
    return len(
        re.findall(r"Exchange (?:hash|range)partitioning", get_physical_plan(df))
    )


def get_max_partition_share(df, partition_col, weight=1) -> float:
    """Return the largest partition's fraction of the total row count or weight."""
    sizes = [
        row[1] for row in df.groupBy(partition_col).agg(F.sum(F.lit(weight))).collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "query",
    [
        shipments.cleaning_audit,
        quality.date_gaps,
        features.model_frame,
        features.series_readiness,
        forecasts.validate_forecast_calls,
        accuracy.baseline_backtest,
        planning.forecast_kpis,
        planning.history_listing,
        runs.run_insights,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_or_python_udf(spark, small_data, query):
    plan = get_physical_plan(query(spark, small_data))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_history_features_share_one_shuffle_and_one_window(spark, small_data):
    means_df = features.rolling_means(spark, small_data)
    assert (
        count_shuffles(means_df),
        get_physical_plan(means_df).count("Window ["),
    ) == (1, 1)


def test_cleaning_shuffles_once_and_prunes_unused_columns(spark, small_data):
    cleaned_df = cleaning.clean_shipments(shipments.load_raw_lines(spark, small_data))
    assert count_shuffles(cleaned_df) == 1
    assert "remark" not in get_physical_plan(cleaned_df)


def test_rollup_prunes_source_file_and_uses_hash_aggregate(spark, small_data):
    plan = get_physical_plan(shipments.monthly_by_ship_date(spark, small_data))
    assert "source_file" not in plan and "SortAggregate" not in plan


def test_cleaning_audit_avoids_expand_and_sort_aggregate(spark, small_data):
    plan = get_physical_plan(shipments.cleaning_audit(spark, small_data))
    assert not re.search("Expand|SortAggregate", plan)


def test_cleaning_avoids_partition_skew_for_large_series(spark, many_partitions):
    lines_df = spark.range(8_000).selectExpr(
        "'2024-01-02' AS actualshipdate",
        *(f"'HOT' AS {key}" for key in ("category", "brand", "whseid")),
        "string(if(id % 3 = 0, 0, id)) AS total_qty",
        "'1' AS total_cbm",
    )
    assert (
        get_max_partition_share(
            cleaning.clean_shipments(lines_df), F.spark_partition_id()
        )
        < 0.2
    )


def test_call_timelines_avoid_partition_skew_for_large_call(spark, many_partitions):
    history_df = spark.range(8_000).selectExpr(
        "1 AS call_id",
        "date_add(DATE '2024-01-01', int(id % 8) * 7) AS week_start",
        *(f"string(id div 8) AS {key}" for key in ("category", "brand", "whseid")),
        *(f"1.0D AS {name}" for name in MEASURES),
    )
    settings = dict.fromkeys(MEASURES, FeatureSettings())
    timelines_df = calls.build_call_timelines(history_df, history_df.limit(0), settings)
    assert (
        get_max_partition_share(
            timelines_df, F.spark_partition_id(), F.col("covered").cast("int") + 1
        )
        < 0.2
    )


def test_ranking_avoids_partition_skew_for_large_group(spark, many_partitions):
    df = spark.range(8_000).withColumn("name", F.lit("hot"))
    assert (
        get_max_partition_share(
            sort_with_partition_offsets(df, ["name", "id"]), PARTITION_ID_COLUMN
        )
        < 0.2
    )


@pytest.mark.parametrize("year, is_broadcast", [(2024, True), (224, False)])
def test_calendar_is_broadcast_unless_date_range_is_too_large(
    spark, table, year, is_broadcast
):
    holidays = [("tet", date(year, 2, 10), 28), ("tet", date(2025, 1, 29), 28)]
    weeks_df = spark.range(9).selectExpr(
        "date_add(DATE '2024-01-01', int(id) * 7) AS week_start"
    )
    features_df = add_holiday_features(
        weeks_df, table(TABLE_SCHEMAS["holiday_calendar"], holidays)
    )
    assert (
        "BroadcastHashJoin" in features_df._jdf.queryExecution().toString()
    ) == is_broadcast


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_views_are_broadcast_if_small_and_week_filter_is_pushed_down(
    spark, small_data, monkeypatch, configure, max_broadcast_rows
):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    plan = get_physical_plan(planning.actual_vs_forecast_long(spark, small_data))
    assert ("BroadcastHashJoin" in plan) == bool(max_broadcast_rows)
    assert "GreaterThanOrEqual(week_start" in plan


@pytest.mark.parametrize(
    "query",
    [
        shipments.clean_shipments,
        shipments.cleaning_audit,
        shipments.cleaning_totals,
        shipments.duplicate_shipments,
        shipments.monthly_by_ship_date,
        shipments.shipment_profile,
        shipments.approx_shipment_profile,
        shipments.validate_clean_rules,
    ],
    ids=lambda query: query.__name__,
)
def test_line_parsing_codegen_stays_below_jit_limit(
    spark, small_data, configure, capsys, query
):
    configure("spark.sql.adaptive.enabled", False)
    query(spark, small_data).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JVM_COMPILER_LIMIT


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
