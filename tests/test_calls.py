"""Tests for forecast call validation and feature building, using synthetic invalid inputs."""

import pytest
from pyspark.sql import functions as F

from stowcast.operators import calls
from stowcast.schema import MEASURES, TABLE_SCHEMAS
from stowcast.settings import FeatureSettings
from tests.samples import SOAP, TEA, collect_sorted_rows, week

SHORT = dict.fromkeys(MEASURES, FeatureSettings(lags=(1, 2), windows=(2,)))


def make_history_row(week_index, qty=5.0, series=TEA):
    return (str(week(week_index)), *series, qty, 1.0)


def make_request_row(week_index, series=TEA):
    return (str(week(week_index)), *series)


HISTORY = [
    make_history_row(0, 100.0),
    make_history_row(1, 101.0),
    make_history_row(2, 102.0),
    make_history_row(3, 103.0),
]

CASES = [
    ("accepted", HISTORY, [make_request_row(4)]),
    ("accepted", HISTORY, [make_request_row(9, (" tea", "leaf\u00a0", "w1"))]),
    (
        "accepted",
        [make_history_row(n, series=(" ", "", "W")) for n in (0, 1)],
        [make_request_row(2, ("", "\t", "w"))],
    ),
    ("accepted", HISTORY, [make_request_row(4), make_request_row(5)]),
    ("bad_history", [], [make_request_row(4)]),
    ("bad_history", [*HISTORY, make_history_row(-1, -1.0)], []),
    ("bad_history", [*HISTORY, make_history_row(-1, None)], [make_request_row(4)]),
    (
        "bad_history",
        [*HISTORY, make_history_row(-1, float("nan"))],
        [make_request_row(4)],
    ),
    (
        "bad_history",
        [*HISTORY, make_history_row(-1, float("inf"))],
        [make_request_row(4)],
    ),
    (
        "bad_history",
        [*HISTORY, make_history_row(0, series=("tea", "LEAF", "W1"))],
        [make_request_row(4)],
    ),
    (
        "bad_history",
        [*HISTORY, make_history_row(0, series=(None, "LEAF", "W1"))],
        [make_request_row(4)],
    ),
    ("bad_history", [*HISTORY, ("2023-12-26", *TEA, 1.0, 1.0)], [make_request_row(4)]),
    ("bad_history", [*HISTORY, ("2023-02-30", *TEA, 1.0, 1.0)], [make_request_row(4)]),
    ("bad_request", HISTORY, []),
    ("bad_request", HISTORY, [make_request_row(3), make_request_row(3)]),
    ("bad_request", HISTORY, [("2024-01-30", *TEA)]),
    ("bad_request", HISTORY, [(None, *TEA)]),
    ("overlap", HISTORY, [make_request_row(3), make_request_row(4, SOAP)]),
    ("uncovered", HISTORY, [make_request_row(4), make_request_row(4, SOAP)]),
    ("uncovered", HISTORY, [make_request_row(-1)]),
    (
        "uncovered",
        [make_history_row(0, 0.0), make_history_row(1)],
        [make_request_row(2)],
    ),
    (
        "uncovered",
        HISTORY,
        [make_request_row(4), make_request_row(5), make_request_row(6)],
    ),
]


@pytest.fixture
def batch(table):
    def build_batch(*forecast_calls):
        return [
            table(
                TABLE_SCHEMAS[table_name],
                [
                    (call_id, *row)
                    for call_id, call in enumerate(forecast_calls)
                    for row in call[table_index]
                ],
            )
            for table_index, table_name in enumerate(["call_history", "call_requests"])
        ]

    return build_batch


def test_validate_calls_returns_first_matching_verdict(batch):
    timelines = calls.build_call_timelines(*batch(*(case[1:] for case in CASES)), SHORT)
    assert collect_sorted_rows(calls.validate_calls(timelines)) == [
        (call_id, len(history), len(requests), verdict)
        for call_id, (verdict, history, requests) in enumerate(CASES)
    ]


def test_request_features_zero_fill_earlier_requests_and_ignore_future_rows(batch):
    history, requests = batch(
        ([*HISTORY, make_history_row(8)], [make_request_row(4), make_request_row(5)]),
        ([make_history_row(3, 7.0)], []),
    )
    timelines = calls.build_call_timelines(history, requests, SHORT)
    features_df = calls.select_call_requests(timelines, requests)
    feature_columns = [
        name for name in features_df.columns if name.startswith("total_qty_")
    ]
    assert collect_sorted_rows(
        features_df, "week_start", *feature_columns, "uses_placeholder"
    ) == [
        (week(4), 103, 102, 102.5, 1, 1 / 102, False),
        (week(5), 0, 103, 51.5, -103, -1, True),
    ]


def test_dependent_request_is_uncovered_without_placeholder(batch):
    timelines = calls.build_call_timelines(
        *batch((HISTORY, [make_request_row(4), make_request_row(5)])),
        SHORT,
        placeholder=None
    )
    assert calls.validate_calls(timelines).first().verdict == "uncovered"


def test_overlapping_requests_are_deduplicated_and_scoped_to_each_call(batch):
    unnormalized_key = ("tea ", "LEAF", "W1")
    null_key = (None, "LEAF", "W1")
    history, requests = batch(
        (
            [
                make_history_row(0),
                make_history_row(0),
                make_history_row(1, series=null_key),
            ],
            [
                make_request_row(0),
                make_request_row(0, unnormalized_key),
                make_request_row(1, null_key),
            ],
        ),
        ([], [make_request_row(0)]),
    )
    assert collect_sorted_rows(calls.find_overlapping_requests(history, requests)) == [
        (0, week(0), *TEA)
    ]


def test_calls_accept_string_or_typed_columns(batch):
    history, requests = batch((HISTORY, [make_request_row(4)]))
    string_history = history.withColumns(
        {name: F.col(name).cast("string") for name in MEASURES}
    )
    typed_requests = requests.withColumn("week_start", F.to_date("week_start"))
    verdicts = calls.validate_calls(
        calls.build_call_timelines(string_history, typed_requests, SHORT)
    )
    assert verdicts.first().verdict == "accepted"
