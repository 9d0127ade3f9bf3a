"""Tests for CSV exports, Parquet tables and scratch storage. The malformed files are synthetic."""

import json
from datetime import date
from types import SimpleNamespace

import pytest
from stowcast.schema import WEEKLY_SCHEMA
from stowcast.sources import files, tables
from stowcast.sources.scratch import (
    require_shared_path,
    new_scratch_path,
    get_checkpoint_dir,
)
from tests.comparison import assert_same_rows
from tests.samples import (
    RAW_HEADER,
    TEA,
    collect_sorted_rows,
    collect_sorted_values,
    week,
)

RAW_COLUMNS = (
    "source_file",
    "ship_date",
    "category",
    "whseid",
    "brand",
    "total_qty",
    "total_cbm",
)


def write_files(directory, contents):
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode("utf-8"))
    return str(directory)


@pytest.fixture
def exports(tmp_path):
    return write_files(
        tmp_path / "raw exports",
        {
            "a+b 100%.csv": (
                f'{RAW_HEADER}\n2024-01-02,"TEA, ""GREEN""", W1 ,N/A,1,2,3\n\nsoon,TEA\n'
            ),
            "swapped.csv": (
                "\ufeffBRAND,Total QTY, Dock Remark ,WHSEID,CATEGORY,ACTUALSHIPDATE\r\n"
                'FOAM,3,"",W2,SOAP,01/02/2024\r\nFOAM,3,wet,W2,SOAP,01/02/2024'
            ),
            "header only.csv": f"\n{RAW_HEADER}\n",
            "old.csv.bak": f"{RAW_HEADER}\n2020-01-01,OLD,W,B,1,1\n",
            "archive/old.csv": f"{RAW_HEADER}\n2020-01-01,OLD,W,B,1,1\n",
        },
    )


def test_csv_export_round_trips_and_overwrites_previous_export(spark, table, tmp_path):
    keys = [
        " padded\t",
        'say "hi", twice',
        "two\nlines",
        "back\\slash",
        "CAFÉ",
        "",
        "NULL",
        None,
    ]
    weekly_df = table(
        WEEKLY_SCHEMA, [(week(0), key, key, "W1", 0.1 + 0.2, 1e-300) for key in keys]
    )
    export_dir = str(tmp_path / "copy")
    for _ in range(2):
        tables.export_csv(weekly_df, export_dir)
    assert collect_sorted_rows(
        tables.import_csv(spark, export_dir, WEEKLY_SCHEMA)
    ) == collect_sorted_rows(weekly_df)


@pytest.mark.parametrize("read", [tables.import_csv, tables.read_table])
def test_missing_optional_table_is_read_as_empty(spark, table, tmp_path, read):
    df = read(spark, str(tmp_path / "absent"), WEEKLY_SCHEMA, optional=True)
    assert_same_rows(df, table(WEEKLY_SCHEMA))


def test_table_without_success_marker_is_rejected(spark, table, tmp_path):
    tables.write_table(table("a int", [(1,)]), str(tmp_path / "t"))
    (tmp_path / "t" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="no complete table"):
        tables.read_stored_table(spark, str(tmp_path / "t"))


def test_incremental_loads_append_and_initial_load_overwrites(spark, table, tmp_path):
    path = str(tmp_path / "t")

    def load_and_read(value, **options):
        tables.append_load(table("a int", [(value,)]), path, **options)
        return collect_sorted_values(tables.read_stored_table(spark, path), "a")

    assert [load_and_read(1), load_and_read(2), load_and_read(3, first=True)] == [
        [1],
        [1, 2],
        [3],
    ]


def test_write_json_emits_strict_json_and_overwrites_existing_file(spark, tmp_path):
    path = str(tmp_path / "deep" / "document.json")
    assert files.read_text(spark, path) is None
    files.write_text(spark, path, "older and longer than what follows " * 9)
    files.write_json(
        spark, path, {"day": date(2024, 1, 1), "ratio": float("nan"), "keys": TEA}
    )
    expected = {"day": "2024-01-01", "ratio": None, "keys": list(TEA)}
    assert json.loads(files.read_text(spark, path)) == expected


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "test") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_rejects_node_local_output_path(spark, monkeypatch):
    require_shared_path(spark, "output")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    require_shared_path(spark, "file:///mounted/everywhere")
    with pytest.raises(ValueError, match="local to each machine"):
        require_shared_path(spark, "output")
