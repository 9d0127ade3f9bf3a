"""Parse, validate and deduplicate raw shipment lines, and report on the dropped rows."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.errors import require_columns
from stowcast.functions.cells import (
    column,
    finite_or_null,
    is_string_column,
    null_if_missing,
    parse_key,
    parse_number,
    parse_ship_time,
)
from stowcast.functions.conditions import any_of
from stowcast.operators.joins import broadcast_if_small
from stowcast.schema import MEASURES, SERIES_KEYS, SHIP_DATE, SHIPMENT_KEY, SOURCE_FILE
from stowcast.sources.scratch import materialize
from stowcast.sources.tables import prefer_small_splits

REJECTION_REASONS = ("missing", "blank_key", "negative")

_RAW_DATE_COLUMN = "actualshipdate"

# Internal columns. The underscore avoids collisions with source columns like "Reason" or "Copies".
_TYPED = "_typed"
_REASON = "_reason"
_HAS_DATE = "_has_date"
_COPIES = "_copies"


def normalize_header(header: str) -> str:
    """Normalize a header: ``" Total QTY"`` to ``total_qty``, the raw date to ``ship_date``."""
    name = header.strip().lower().replace(" ", "_")
    return SHIP_DATE if name == _RAW_DATE_COLUMN else name


def normalize_headers(lines_df: DataFrame) -> DataFrame:
    """Normalize all column names."""
    return lines_df.toDF(*map(normalize_header, lines_df.columns))


def has_shipment_line_columns(headers: Iterable[str]) -> bool:
    """Return whether the headers describe shipment lines rather than weekly totals."""
    return {SHIP_DATE, *MEASURES} <= set(map(normalize_header, headers))


def replace_null_tokens(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in all string columns."""
    string_columns = [name for name in df.columns if is_string_column(df, name)]
    return df.withColumns(
        {name: null_if_missing(column(name)) for name in string_columns}
    )


@cache
def _parse_core_column(header: str, is_text_column: bool) -> Column:
    """Parse one of the six core columns and alias it to its normalized name."""
    name = normalize_header(header)
    raw_col = column(header)
    if name in SERIES_KEYS:
        value = parse_key(raw_col.cast("string"))
    elif name == SHIP_DATE:
        value = (
            parse_ship_time(raw_col)
            if is_text_column
            else raw_col.cast("timestamp_ntz")
        )
    else:
        value = (
            parse_number(raw_col)
            if is_text_column
            else finite_or_null(raw_col.try_cast("double"))
        )
    return value.alias(name)


def _with_parsed_values(lines_df: DataFrame) -> DataFrame:
    """Add a ``_TYPED`` struct of the six parsed core columns, leaving the raw columns unchanged."""
    raw_headers = {normalize_header(name): name for name in lines_df.columns}
    require_columns(raw_headers, SHIPMENT_KEY, "the shipment lines")
    headers = [raw_headers[name] for name in SHIPMENT_KEY]
    parsed = F.struct(
        *(
            _parse_core_column(header, is_string_column(lines_df, header))
            for header in headers
        )
    )
    # Catalyst inlines projected expressions into downstream filters, which would parse each value
    # several times. It does not inline generators, so a single-element explode parses only once.
    return lines_df.withColumn(_TYPED, F.explode(F.array(parsed)))


def parse_shipment_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the date and measures and normalize the keys; invalid values become null.

    Other columns are passed through under normalized names.
    """
    normalized_df = normalize_headers(lines_df)
    extra_columns = [
        column(name) for name in normalized_df.columns if name not in SHIPMENT_KEY
    ]
    return _with_parsed_values(normalized_df).select(f"{_TYPED}.*", *extra_columns)


@cache
def rejection_reason() -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies to a parsed line, or null if valid."""
    return (
        F.when(any_of(F.isnull(name) for name in SHIPMENT_KEY), "missing")
        .when(any_of(F.col(name) == "" for name in SERIES_KEYS), "blank_key")
        .when(any_of(F.col(name) < 0 for name in MEASURES), "negative")
    )


def filter_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return parsed lines with no missing, blank or negative core values. Duplicates are kept."""
    return parse_shipment_lines(lines_df).filter(rejection_reason().isNull())


def find_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw values and a rejection ``reason``."""
    original = F.struct(*map(column, lines_df.columns)).alias("original")
    return (
        _with_parsed_values(lines_df)
        .select(original, f"{_TYPED}.*")
        .filter(rejection_reason().isNotNull())
        .select("original.*", rejection_reason().alias("reason"))
    )


def _deduplicate_shipments(parsed_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per shipment, with its occurrence count in ``_COPIES``.

    Non-key columns come from the source file whose name sorts first, so the result does not
    depend on row order. Duplicates are combined map-side, and the shuffle key includes the
    timestamp and measures, so neither a heavily duplicated line nor a large series causes skew.
    """
    prefer_small_splits(parsed_df.sparkSession)
    keys = [*SHIPMENT_KEY, *extra_keys]
    extra_columns = [name for name in parsed_df.columns if name not in keys]
    extra_columns.sort(key=lambda name: name != SOURCE_FILE)
    first_record = F.min(F.struct(*map(column, extra_columns))).alias("first")
    shipments_df = parsed_df.groupBy(*keys).agg(
        first_record, F.count("*").alias(_COPIES)
    )
    return shipments_df.select(*keys, "first.*", _COPIES)


def clean_shipments(lines_df: DataFrame) -> DataFrame:
    """Return one parsed row per distinct valid shipment, including any extra columns."""
    return _deduplicate_shipments(filter_valid_lines(lines_df)).drop(_COPIES)


def build_cleaning_summary(lines_df: DataFrame) -> DataFrame:
    """Compute the cleaned shipments and the dropped-line counts in a single pass.

    Rejected lines have their values nulled, so they aggregate to one row per combination of
    reason and ``_HAS_DATE``. Read the result with :func:`extract_cleaned_shipments` and
    :func:`compute_cleaning_totals`.
    """
    parsed_df = parse_shipment_lines(lines_df)
    flagged_df = parsed_df.withColumns(
        {_REASON: rejection_reason(), _HAS_DATE: F.isnotnull(SHIP_DATE)}
    )
    masked_columns = {
        name: F.when(F.isnull(_REASON), column(name)) for name in parsed_df.columns
    }
    return _deduplicate_shipments(
        flagged_df.withColumns(masked_columns), _REASON, _HAS_DATE
    )


def extract_cleaned_shipments(summary_df: DataFrame) -> DataFrame:
    """Extract the rows that :func:`clean_shipments` would return from a cleaning summary."""
    return summary_df.filter(F.isnull(_REASON)).drop(_REASON, _HAS_DATE, _COPIES)


def _count_lines_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col(_COPIES))))


def _rejected_and_kept_counts() -> list[Column]:
    """Return aggregates over deduplicated rows: rejected lines per reason and kept shipments."""
    reason = F.col(_REASON)
    rejected_counts = (
        _count_lines_where(reason == name).alias(f"{name}_rows")
        for name in REJECTION_REASONS
    )
    return [*rejected_counts, F.count_if(reason.isNull()).alias("kept_rows")]


def _line_count_columns() -> list[Column | str]:
    """Return ``input_rows`` and its breakdown; lines neither rejected nor kept are duplicates."""
    rejected_columns = [f"{name}_rows" for name in REJECTION_REASONS]
    duplicate_count = F.col("input_rows") - sum(
        map(F.col, rejected_columns), F.col("kept_rows")
    )
    return [
        "input_rows",
        *rejected_columns,
        duplicate_count.alias("duplicate_rows"),
        "kept_rows",
    ]


def compute_cleaning_totals(summary_df: DataFrame) -> DataFrame:
    """Return one row of input, rejected, duplicate, kept and unparseable-date line counts."""
    totals_df = summary_df.agg(
        _count_lines_where(F.lit(True)).alias("input_rows"),
        *_rejected_and_kept_counts(),
        _count_lines_where(~F.col(_HAS_DATE)).alias("unparseable_dates"),
    )
    return totals_df.select(*_line_count_columns(), "unparseable_dates")


def _index_source_files(lines_df: DataFrame) -> DataFrame:
    """Return ``file, input_rows, file_number`` per source file, numbered in file name order."""
    by_file = lines_df.groupBy(F.col(SOURCE_FILE).alias("file"))
    sorted_df = by_file.agg(F.count("*").alias("input_rows")).orderBy(
        F.asc_nulls_last("file")
    )
    return materialize(
        sorted_df.withColumn("file_number", F.monotonically_increasing_id())
    )


def build_cleaning_audit(lines_df: DataFrame) -> DataFrame:
    """Count the input, rejected (by reason), duplicate and kept lines per source file.

    A shipment counts as kept in the first file, by name, that contains it. Spark uses sort
    aggregation for ``min`` over strings but hash aggregation over numbers, so the files are
    numbered first in a pass over their names only. Each line is then parsed and shuffled once.
    """
    lines_df = normalize_headers(lines_df)
    files_df = _index_source_files(lines_df)
    file_numbers_df = broadcast_if_small(
        files_df.select("file", "file_number"), files_df.count()
    )
    parsed_df = parse_shipment_lines(lines_df).select(
        *SHIPMENT_KEY, SOURCE_FILE, rejection_reason().alias(_REASON)
    )
    numbered_df = parsed_df.join(
        file_numbers_df, F.col(SOURCE_FILE).eqNullSafe(F.col("file"))
    )

    is_valid = F.isnull(_REASON)
    masked_keys = (F.when(is_valid, F.col(name)).alias(name) for name in SHIPMENT_KEY)
    rejected_file_number = F.when(~is_valid, F.col("file_number")).alias("rejected_in")
    deduplicated_df = numbered_df.groupBy(
        *masked_keys, _REASON, rejected_file_number
    ).agg(F.min("file_number").alias("file_number"), F.count("*").alias(_COPIES))
    counts_df = deduplicated_df.groupBy("file_number").agg(*_rejected_and_kept_counts())
    audit_df = files_df.join(counts_df, "file_number", "left").fillna(
        0, counts_df.columns
    )
    return audit_df.select(F.col("file").alias(SOURCE_FILE), *_line_count_columns())


def check_source_files(lines_df: DataFrame) -> DataFrame:
    """Count rows and unparseable dates per source file. Table input never has missing headers."""
    by_file = parse_shipment_lines(lines_df).groupBy(SOURCE_FILE)
    return by_file.agg(
        F.count("*").alias("data_rows"),
        F.lit("").alias("missing_headers"),
        F.count_if(F.isnull(SHIP_DATE)).alias("unparseable_dates"),
    )


def build_file_summary(
    file_checks_df: DataFrame, rejected_df: DataFrame, cleaned_df: DataFrame
) -> DataFrame:
    """Add rejected counts by reason, the duplicate count and kept totals to each file's checks.

    The metrics are aggregated from the rejected lines and cleaned shipments, so no individual
    lines are shuffled. The remainder of a file's ``data_rows`` are duplicates of kept lines.
    """
    rejected_aggs = {
        f"{name}_rows": F.count_if(F.col("reason") == name)
        for name in REJECTION_REASONS
    }
    kept_aggs = {
        "kept_rows": F.count("*"),
        "kept_qty": F.sum("total_qty"),
        "kept_cbm": F.sum("total_cbm"),
    }
    summary_df = file_checks_df
    for df, aggs in ((rejected_df, rejected_aggs), (cleaned_df, kept_aggs)):
        by_file = df.groupBy(F.col(SOURCE_FILE).alias("file"))
        metrics_df = by_file.agg(*(expr.alias(name) for name, expr in aggs.items()))
        same_file = F.col(SOURCE_FILE).eqNullSafe(F.col("file"))
        summary_df = (
            summary_df.join(metrics_df, same_file, "left")
            .drop("file")
            .fillna(0, list(aggs))
        )
    duplicate_count = F.col("data_rows") - sum(
        map(F.col, rejected_aggs), F.col("kept_rows")
    )
    return summary_df.select(
        *file_checks_df.columns,
        *rejected_aggs,
        duplicate_count.alias("duplicate_rows"),
        *kept_aggs,
    )


def find_duplicate_shipments(lines_df: DataFrame) -> DataFrame:
    """Return duplicated shipments with their occurrence count, file count, first and last file."""
    file_counts_df = (
        filter_valid_lines(lines_df).groupBy(*SHIPMENT_KEY, SOURCE_FILE).count()
    )
    return (
        file_counts_df.groupBy(*SHIPMENT_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("file_count"),
            F.min(SOURCE_FILE).alias("first_file"),
            F.max(SOURCE_FILE).alias("last_file"),
        )
        .filter(F.col("copies") > 1)
    )
