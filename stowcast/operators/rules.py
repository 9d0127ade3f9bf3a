"""Data quality rules that the cleaned and weekly tables must pass before downstream use.

Each check runs a single aggregation pass and returns ``position, rule_name, violations, stops_run``.
:func:`require_cleaned` and :func:`validate_weekly` are the strict variants, which raise on the
first violated rule.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.errors import InvalidDataError, require_columns
from stowcast.functions.cells import parse_date
from stowcast.functions.conditions import all_not_null, any_of
from stowcast.functions.dates import is_monday
from stowcast.operators.cleaning import rejection_reason, parse_shipment_lines
from stowcast.schema import (
    MEASURES,
    SERIES_KEYS,
    SHIP_DATE,
    SHIPMENT_KEY,
    WEEK,
    WEEKLY_COLUMNS,
)

# Strings that upstream tools produce when they serialize a null key.
PLACEHOLDER_KEYS = ("", "nan", "NaN", "NAN")

ONE_YEAR_DAYS = 365

# Each bucket spans 64 weeks, one per bit of a long.
_BITMAP_BUCKET_DAYS = 64 * 7


def _has_negative_measure() -> Column:
    return any_of(F.col(name).try_cast("double") < 0 for name in MEASURES)


@cache
def shipment_faults() -> Mapping[str, Column]:
    """Return the violation predicate for each row-level rule of the cleaned table."""
    return {
        "null_date_or_key": ~all_not_null([SHIP_DATE, *SERIES_KEYS]),
        "placeholder_key": any_of(
            F.col(name).isin(*PLACEHOLDER_KEYS) for name in SERIES_KEYS
        ),
        "negative_measure": _has_negative_measure(),
    }


def _cleaned_table_rules(row_count: Column) -> dict[str, Column]:
    """Return each cleaned-table rule's violation count over distinct rows weighted by ``row_count``."""
    row_violations = {
        name: F.when(is_invalid, row_count)
        for name, is_invalid in shipment_faults().items()
    }
    return {
        name: F.sum(count)
        for name, count in (row_violations | {"duplicate_rows": row_count - 1}).items()
    }


def check_cleaned(cleaned: DataFrame) -> DataFrame:
    """Count violations of the four rules for a cleaned shipment table."""
    require_columns(cleaned.columns, SHIPMENT_KEY, "the cleaned table")
    return count_violations(
        cleaned.groupBy(*SHIPMENT_KEY).count(), _cleaned_table_rules(F.col("count"))
    )


def check_cleaning_stages(raw_lines: DataFrame) -> DataFrame:
    """Count cleaned-table rule violations per ``stage``: after type parsing and after cleaning.

    Cleaning drops invalid lines and deduplicates the rest, so a single pass covers both stages.
    """
    row_counts = {
        "typed": F.col("count"),
        "cleaned": F.when(rejection_reason().isNull(), 1),
    }
    stage_rules = {
        stage: _cleaned_table_rules(count) for stage, count in row_counts.items()
    }
    by_stage = F.map_from_arrays(
        F.lit(list(stage_rules)),
        F.array(*map(_violation_counts_array, stage_rules.values())),
    )
    totals = (
        parse_shipment_lines(raw_lines)
        .groupBy(*SHIPMENT_KEY)
        .count()
        .agg(by_stage.alias("by_stage"))
    )
    counts = totals.select(F.explode("by_stage").alias("stage", "counts"))
    return _explode_rule_counts(counts, list(stage_rules["typed"]), "stage")


def _is_short_span(first_week: Column, last_week: Column, min_span_days: int) -> Column:
    return F.zeroifnull(F.datediff(last_week, first_week)) < min_span_days


@cache
def weekly_rules(week_column: str, min_span_days: int) -> Mapping[str, Column]:
    """Return an aggregate expression that counts violations for each weekly-table rule.

    ``week_column`` must be a date column. Keys are assumed to be unique, as they are right after
    grouping by week and series; use :func:`check_weekly` to detect duplicate keys.
    """
    week = F.col(week_column)
    return {
        "empty_table": F.count("*") == 0,
        "unparseable_week": F.count_if(week.isNull()),
        "not_monday": F.count_if(~is_monday(week)),
        "negative_measure": F.count_if(_has_negative_measure()),
        "duplicate_key": F.lit(0),
        "short_span": _is_short_span(F.min(week), F.max(week), min_span_days),
        "null_key": F.count_if(~all_not_null(SERIES_KEYS)),
    }


def check_weekly(weekly: DataFrame, min_span_days: int = 0) -> DataFrame:
    """Count violations of the seven rules for a weekly table with date or string weeks.

    Each task encodes a series' dates as one bitmap per 64-week bucket and weekday. The bitmaps
    give an exact duplicate key count without shuffling every row. Week columns of any other type
    are compared by their raw values.
    """
    require_columns(weekly.columns, WEEKLY_COLUMNS, "the weekly table")
    parsed = weekly.withColumn("parsed_week", parse_date(weekly, WEEK))
    week = F.col("parsed_week")
    epoch_day = F.unix_date("parsed_week")
    is_date_type = weekly.select(WEEK).dtypes[0][1] == "date"
    bucket_keys = (
        [F.floor(epoch_day / _BITMAP_BUCKET_DAYS), F.pmod(epoch_day, 7)]
        if is_date_type
        else [WEEK]
    )
    bit_position = (F.pmod(epoch_day, _BITMAP_BUCKET_DAYS) / 7).cast("int")
    week_bitmap = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
    )
    # Null dates set no bit. Within a group, such rows all share one key, so they count as one.
    duplicate_count = F.count("*") - F.coalesce(F.bit_count(week_bitmap), F.lit(1))

    rules = {
        **weekly_rules("parsed_week", min_span_days),
        "duplicate_key": duplicate_count,
    }
    table_level_rules = {
        "empty_table": F.count("*") == 0,
        "short_span": _is_short_span(
            F.min("first_week"), F.max("last_week"), min_span_days
        ),
    }
    bucket_stats = parsed.groupBy(*SERIES_KEYS, *bucket_keys).agg(
        F.min(week).alias("first_week"),
        F.max(week).alias("last_week"),
        *(
            count.alias(name)
            for name, count in rules.items()
            if name not in table_level_rules
        ),
    )
    return count_violations(
        bucket_stats, {name: F.sum(name) for name in rules} | table_level_rules
    )


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate each rule's violation count aggregate and return one row per rule."""
    return _explode_rule_counts(
        df.agg(_violation_counts_array(rules).alias("counts")), list(rules)
    )


def _violation_counts_array(rules: Mapping[str, Column]) -> Column:
    return F.array(*(F.zeroifnull(rule.cast("long")) for rule in rules.values()))


def _explode_rule_counts(
    counts: DataFrame, rule_names: list[str], *id_columns: str
) -> DataFrame:
    first_violated = F.array_position(
        F.transform("counts", lambda count: count > 0), True
    )
    position = F.col("pos") + 1
    return counts.select(
        *id_columns, first_violated.alias("first_broken"), F.posexplode("counts")
    ).select(
        *id_columns,
        position.alias("position"),
        F.element_at(F.lit(rule_names), position).alias("rule_name"),
        F.col("col").alias("violations"),
        (position == F.col("first_broken")).alias("stops_run"),
    )


def raise_on_violations(violations: Mapping[str, int | None], table_label: str) -> None:
    """Raise ``InvalidDataError`` for the first rule that has violations."""
    for rule, count in violations.items():
        if count:
            raise InvalidDataError(
                f"The {table_label} breaks the rule {rule} (violations: {count:d})"
            )


def _collect_violations_by_rule(check_results: DataFrame) -> dict[str, int]:
    return {row.rule_name: row.violations for row in sorted(check_results.collect())}


def require_cleaned(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned table unchanged, or raise ``InvalidDataError`` if it violates a rule."""
    raise_on_violations(
        _collect_violations_by_rule(check_cleaned(cleaned)), "cleaned table"
    )
    return cleaned


def validate_weekly(weekly: DataFrame, min_span_days: int = 0) -> DataFrame:
    """Return the weekly table unchanged, or raise ``InvalidDataError`` if it violates a rule."""
    raise_on_violations(
        _collect_violations_by_rule(check_weekly(weekly, min_span_days)), "weekly table"
    )
    return weekly
