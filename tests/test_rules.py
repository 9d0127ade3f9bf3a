"""Tests for the validation rules on cleaned and weekly tables, using synthetic violations."""

import re
from datetime import date, timedelta

import pytest

from stowcast.errors import InvalidDataError
from stowcast.operators import cleaning, rollups, rules
from stowcast.schema import TABLE_SCHEMAS, WEEKLY_SCHEMA
from tests.samples import (
    LINES_SCHEMA,
    TEA,
    make_shipment_line,
    collect_sorted_rows,
    make_weekly_rows,
)

UPLOADS_SCHEMA = TABLE_SCHEMAS["weekly_uploads"]
VALID_ROW = ("2024-01-01", *TEA, 1.0, 1.0)


def test_cleaned_rules_check_all_rows_and_first_violated_rule_stops_run(table):
    lines = [
        *[make_shipment_line("never", ("Nan", " ", "W1"))] * 2,
        make_shipment_line(qty="-1", cbm="-1"),
        make_shipment_line(qty="many"),
    ]
    assert collect_sorted_rows(
        rules.check_cleaned(cleaning.parse_shipment_lines(table(LINES_SCHEMA, lines)))
    ) == [
        (1, "null_date_or_key", 2, True),
        (2, "placeholder_key", 2, False),
        (3, "negative_measure", 1, False),
        (4, "duplicate_rows", 1, False),
    ]


def test_single_pass_check_matches_per_stage_checks(table):
    lines_df = table(
        LINES_SCHEMA,
        [
            make_shipment_line(),
            make_shipment_line(),
            make_shipment_line("never"),
            *[make_shipment_line(series=("Nan", "B", "W"))] * 2,
        ],
    )
    stages = {
        "typed": cleaning.parse_shipment_lines(lines_df),
        "cleaned": cleaning.clean_shipments(lines_df),
    }
    results_by_stage = {
        stage: collect_sorted_rows(rules.check_cleaned(df))
        for stage, df in stages.items()
    }
    expected = [
        (stage, *row) for stage, rows in results_by_stage.items() for row in rows
    ]
    assert collect_sorted_rows(rules.check_cleaning_stages(lines_df)) == sorted(
        expected
    )


def test_empty_cleaned_table_has_no_violations(table):
    results_df = rules.check_cleaned(cleaning.parse_shipment_lines(table(LINES_SCHEMA)))
    assert (
        collect_sorted_rows(results_df, "violations", "stops_run") == [(0, False)] * 4
    )


def test_placeholder_key_passes_cleaning_but_fails_validation(table):
    cleaned_df = cleaning.clean_shipments(
        table(LINES_SCHEMA, [make_shipment_line(series=("Nan", "LEAF", "W1"))])
    )
    for validate in (rules.require_cleaned, rollups.validated_weekly_series):
        with pytest.raises(InvalidDataError, match="placeholder_key"):
            validate(cleaned_df)


@pytest.mark.parametrize(
    "rule, rows",
    {
        "empty_table": [],
        "unparseable_week": [("2024-13-01", *TEA, -1.0, 1.0)],
        "not_monday": [("2024-01-02", *TEA, -1.0, 1.0)],
        "negative_measure": [VALID_ROW, ("2024-01-01", *TEA, 1.0, -1.0)],
        "duplicate_key": [("2024-01-01", None, "LEAF", "W1", 1.0, 1.0)] * 2,
        "null_key": [("2024-01-01", None, "LEAF", "W1", 1.0, 1.0)],
    }.items(),
)
def test_validate_weekly_reports_first_violated_rule(table, rule, rows):
    with pytest.raises(InvalidDataError, match=rf"{rule} \(violations: 1\)"):
        rules.validate_weekly(table(UPLOADS_SCHEMA, rows))


def test_missing_measures_pass_validation(table):
    weekly_df = table(UPLOADS_SCHEMA, [("2024-01-01", *TEA, None, float("nan"))])
    assert rules.validate_weekly(weekly_df) is weekly_df


def test_minimum_span_is_measured_in_days(table):
    weekly_df = table(WEEKLY_SCHEMA, make_weekly_rows([1] * 53))
    rules.validate_weekly(weekly_df, 364)
    with pytest.raises(InvalidDataError, match="short_span"):
        rules.validate_weekly(weekly_df, 365)


def test_empty_rollup_is_rejected(table):
    with pytest.raises(InvalidDataError, match="empty_table"):
        rollups.validated_weekly_series(
            cleaning.clean_shipments(table(LINES_SCHEMA, [make_shipment_line("never")]))
        )


def test_error_lists_missing_columns(table):
    with pytest.raises(InvalidDataError, match="brand, total_cbm"):
        rules.check_weekly(
            table(UPLOADS_SCHEMA, [VALID_ROW]).drop("brand", "total_cbm")
        )


def test_duplicate_key_count_is_exact_for_any_date_and_null_keys(table):
    dates = [
        None,
        *(date(1970, 1, 1) + timedelta(offset) for offset in range(-500, 500)),
    ]
    rows = [
        (day, *keys, 1.0, 1.0) for day in dates for keys in (TEA, (None, "LEAF", "W1"))
    ]
    duplicates = rows[::3] + rows[:40]
    results_df = rules.check_weekly(
        table(WEEKLY_SCHEMA, rows + duplicates).repartition(3)
    )
    assert dict(collect_sorted_rows(results_df, "rule_name", "violations"))[
        "duplicate_key"
    ] == len(duplicates)


def test_date_typed_weekly_check_does_not_shuffle_by_week(table, capsys):
    rules.check_weekly(table(WEEKLY_SCHEMA, make_weekly_rows([1] * 70))).explain()
    plan = capsys.readouterr().out
    (shuffle,) = re.findall(r"Exchange hashpartitioning.*", plan)
    assert "week_start" not in shuffle and "distinct" not in plan
