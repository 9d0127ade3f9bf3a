"""Tests for the number of passes that training jobs make over their data, on a synthetic panel."""

from dataclasses import replace
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from stowcast.functions.dates import is_week_before
from stowcast.queries import features, forecasts
from stowcast.queries.presets import STANDARD
from stowcast.schema import WEEKLY_SCHEMA
from stowcast.sources.scratch import materialize_by_column
from tests.comparison import assert_same_rows
from tests.samples import week


def test_materialized_table_dictionary_encodes_keys_but_not_measures(table):
    rows = [(week(offset), "C", "B", "W", 1.5, 2.5) for offset in range(200)]
    weekly_df = table(WEEKLY_SCHEMA, rows).coalesce(1)
    materialized_df = materialize_by_column(weekly_df)
    (path,) = materialized_df.inputFiles()
    columns = pq.read_metadata(urlparse(path).path).row_group(0).to_dict()["columns"]
    is_dictionary_encoded = {
        column["path_in_schema"]: column["has_dictionary_page"] for column in columns
    }
    assert is_dictionary_encoded["brand"] and not is_dictionary_encoded["total_qty"]
    assert_same_rows(materialized_df, weekly_df)


@pytest.mark.parametrize(
    "query, target",
    [
        (forecasts.next_week_capacity_plan, "total_cbm"),
        (forecasts.recursive_forecast, "total_qty"),
    ],
)
def test_forecast_trains_on_all_pre_split_rows_and_pushes_down_date_filter(
    spark, small_data, monkeypatch, capsys, configure, query, target
):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    mock_materialize = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(forecasts, "materialize_by_column", mock_materialize)
    with pytest.raises(InterruptedError):
        query(spark, small_data)
    (train_df,) = mock_materialize.call_args.args
    train_df.explain()
    assert "LessThan(week_start" in capsys.readouterr().out
    model_df = features.model_frame(spark, small_data, target)
    assert_same_rows(
        train_df, model_df.filter(is_week_before(STANDARD.validation.split_date))
    )
