"""Tests for the CLI. Most share an output folder built by running ``train`` on synthetic exports."""

import json
from pathlib import Path

import pytest

from stowcast.cli import main
from stowcast.functions.metrics import wmape
from stowcast.schema import WEEKLY_SCHEMA
from stowcast.settings import Paths, load_settings
from stowcast.sources.tables import import_csv, read_stored_table
from tests.samples import (
    LINES_SCHEMA,
    RAW_HEADER,
    TEA,
    make_shipment_line,
    read_json,
    collect_sorted_rows,
    make_seasonal_panel,
    collect_sorted_values,
    week,
    make_weekly_rows,
    write_export,
)

PANEL = make_seasonal_panel(series_count=4, weeks=45)


@pytest.fixture(scope="module")
def settings_file(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("commands")
    write_export(root / "raw" / "shipped.csv", PANEL)
    (root / "settings.toml").write_text(
        f'[paths]\nraw_folder = "{root}/raw"\noutput = "{root}/output"\n'
        f"[validation]\nsplit_date = {week(40)}\nfolds = 1\n[model]\ntrees = 2\n"
    )
    assert main(["train", "--settings", str(root / "settings.toml")]) == 0
    return str(root / "settings.toml")


@pytest.fixture
def command(settings_file):
    return lambda *args: main([*args, "--settings", settings_file])


@pytest.fixture
def trained(settings_file):
    return load_settings(settings_file)


@pytest.fixture
def stored(spark, trained):
    return lambda table_name: read_stored_table(spark, trained.paths.table(table_name))


def test_report_and_run_history_show_training_metrics(command, trained, capsys):
    expected_metrics = read_json(trained.paths.metrics_document)[0]
    assert command("report") == 0
    assert (
        f"{expected_metrics['wmape']:.2%}"
        in Path(trained.paths.findings_document).read_text()
    )

    run_id = capsys.readouterr().out.strip()
    assert command("runs", "--id", run_id) == command("metrics") == 0
    run, qty_metrics, _ = map(json.loads, capsys.readouterr().out.splitlines())
    assert (run["run_type"], qty_metrics["wmape"]) == (
        "report",
        expected_metrics["wmape"],
    )


def test_rescoring_duplicate_delivery_leaves_predictions_unchanged(
    spark, command, trained, tmp_path
):
    assert command("rescore", write_export(tmp_path / "resent.csv", PANEL[:3])) == 0
    changes = spark.read.parquet(trained.paths.table("prediction_changes")).collect()
    outcomes = {
        (row.change_type, row.predicted - row.predicted_before) for row in changes
    }
    assert outcomes == {("unchanged", 0)}


def test_outlook_starts_after_last_observed_week(command, stored):
    assert command("outlook", "--weeks", "2", "--capacity", "1") == 0
    assert (
        collect_sorted_values(stored("outlook_quantity"), "week_start")
        == [week(45)] * 4 + [week(46)] * 4
    )
    capacity_rows = collect_sorted_rows(
        stored("outlook_capacity"), "week_start", "capacity_status"
    )
    assert capacity_rows == [(week(45), "Over capacity")] * 4


def test_plan_and_charts_read_training_outputs(command, stored):
    assert command("plan", "--capacity", "1") == command("charts") == 0
    kpi_columns = ["history_rows", "forecast_rows", "capacity_status"]
    assert collect_sorted_rows(stored("planning_headlines"), *kpi_columns) == [
        (180, 20, "Over capacity")
    ]
    assert collect_sorted_values(
        stored("planning_history_listing"), "position"
    ) == list(range(1, 181))
    assert collect_sorted_values(
        stored("planning_forecast_listing"), "position"
    ) == list(range(1, 21))
    for chart_table in ("chart_monthly_qty", "chart_brand_qty"):
        assert sum(collect_sorted_values(stored(chart_table), "quantity")) == sum(
            row[4] for row in PANEL
        )


def test_export_writes_weekly_table_with_weekly_schema(spark, command, trained):
    assert command("export", "weekly") == 0
    exported_df = import_csv(spark, trained.paths.export("weekly"), WEEKLY_SCHEMA)
    assert collect_sorted_rows(exported_df) == sorted(PANEL)


@pytest.mark.parametrize(
    "header, weeks, reason",
    [(RAW_HEADER.lower(), 60, "ACTUALSHIPDATE"), (RAW_HEADER, 53, "short_span")],
)
def test_preprocess_rejects_invalid_headers_and_short_history(
    spark, tmp_path, caplog, header, weeks, reason
):
    write_export(tmp_path / "raw" / "a.csv", make_weekly_rows([1] * weeks), header)
    assert (
        main(
            ["preprocess", "--input", f"{tmp_path}/raw", "--output", f"{tmp_path}/out"]
        )
        == 1
    )
    assert reason in caplog.text and not (tmp_path / "out").exists()


def test_merge_and_follow_ingest_csv_and_parquet_idempotently(spark, table, tmp_path):
    output_dir = str(tmp_path / "output")
    feed_dir = str(tmp_path / "feed")
    delivery_path = write_export(tmp_path / "delivery.csv", make_weekly_rows([4, 8]))
    table(
        LINES_SCHEMA,
        [
            make_shipment_line(str(week(1)), qty="8", cbm="2"),
            make_shipment_line(str(week(2))),
        ],
    ).write.parquet(feed_dir)
    for _ in range(2):
        assert main(["merge", delivery_path, "--output", output_dir]) == 0
        assert main(["follow", feed_dir, "--output", output_dir]) == 0
    weekly_df = read_stored_table(spark, Paths(output=output_dir).table("weekly"))
    assert collect_sorted_rows(weekly_df) == [
        *make_weekly_rows([4, 8]),
        (week(2), *TEA, 10, 1),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ("runs", "--limit", "0"),
        ("runs", "--id", "x"),
        ("export", "../up"),
        ("export", "none"),
    ],
)
def test_invalid_arguments_return_exit_code_one(command, arguments):
    assert command(*arguments) == 1
