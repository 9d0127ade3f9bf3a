"""DuckDB reference SQL for the queries in :mod:`stowcast.queries.shipments`."""

KEYS = "category, brand, whseid"
SHIPMENT_COLUMNS = f"ship_date, {KEYS}, total_qty, total_cbm"

_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that replaces missing-value markers in a string expression with null."""
    null_markers = (
        "'', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan'"
    )
    return f"CASE WHEN {expr} NOT IN ({null_markers}) THEN {expr} END"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from a string expression."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if invalid."""
    trimmed = trim_sql(expr)
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) + 0 END"""


def ship_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a ship date string as a timestamp, or null if invalid."""
    trimmed = trim_sql(expr)
    date_pattern = (
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?|\d\d/\d\d/\d{4}"
    )
    formats = "'%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y'"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{date_pattern}') AND {trimmed} NOT LIKE '%0000%'
        THEN try_strptime({trimmed}, [{formats}]) END"""


_VALIDATED_LINES = f"""
SELECT *, CASE
    WHEN ship_date IS NULL OR category IS NULL OR brand IS NULL OR whseid IS NULL
        OR total_qty IS NULL OR total_cbm IS NULL THEN 'missing'
    WHEN '' IN ({KEYS}) THEN 'blank_key'
    WHEN total_qty < 0 OR total_cbm < 0 THEN 'negative' END AS reason
FROM (
    SELECT line, line.source_file, {ship_timestamp_sql("line.actualshipdate")} AS ship_date,
        upper({trim_sql(null_if_missing_sql("line.category"))}) AS category,
        upper({trim_sql(null_if_missing_sql("line.brand"))}) AS brand,
        upper({trim_sql(null_if_missing_sql("line.whseid"))}) AS whseid,
        {number("line.total_qty")} AS total_qty, {number("line.total_cbm")} AS total_cbm
    FROM shipment_lines line
)
"""

TYPED_LINES = f"SELECT source_file, {SHIPMENT_COLUMNS} FROM ({_VALIDATED_LINES})"

VALID_LINES = f"{TYPED_LINES} WHERE reason IS NULL"

CLEANED_SHIPMENTS = f"""
SELECT {SHIPMENT_COLUMNS}, min(source_file) AS source_file FROM ({VALID_LINES}) GROUP BY ALL
"""

CLEANING_AUDIT = f"""
SELECT source_file, count(*) AS input_rows,
    count(*) FILTER (reason = 'missing') AS missing_rows,
    count(*) FILTER (reason = 'blank_key') AS blank_key_rows,
    count(*) FILTER (reason = 'negative') AS negative_rows,
    count(*) FILTER (reason IS NULL AND copy_number > 1) AS duplicate_rows,
    count(*) FILTER (reason IS NULL AND copy_number = 1) AS kept_rows
FROM (
    SELECT source_file, reason,
        row_number() OVER (PARTITION BY {SHIPMENT_COLUMNS} ORDER BY source_file) AS copy_number
    FROM ({_VALIDATED_LINES})
)
GROUP BY ALL
"""

CLEANING_TOTALS = f"""
SELECT coalesce(sum(COLUMNS('.*_rows')), 0)::BIGINT,
    (SELECT count(*) FROM ({TYPED_LINES}) WHERE ship_date IS NULL) AS unparseable_dates
FROM ({CLEANING_AUDIT})
"""

REJECTED_LINES = f"""
SELECT source_file, line.actualshipdate AS actualshipdate, line.category AS category,
    line.whseid AS whseid, line.brand AS brand, line.total_qty AS total_qty,
    line.total_cbm AS total_cbm, reason
FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

DUPLICATE_SHIPMENTS = f"""
SELECT {SHIPMENT_COLUMNS}, count(*) AS copies, count(DISTINCT source_file) AS file_count,
    min(source_file) AS first_file, max(source_file) AS last_file
FROM ({VALID_LINES}) GROUP BY ALL HAVING count(*) > 1
"""


def _cleaned_rules_sql(stage: str) -> str:
    return f"""
    SELECT '{stage}', 1, 'null_date_or_key', count(*) FROM {stage}
        WHERE ship_date IS NULL OR category IS NULL OR brand IS NULL OR whseid IS NULL
    UNION ALL SELECT '{stage}', 2, 'placeholder_key', count(*) FROM {stage}
        WHERE 'NAN' IN ({KEYS}) OR '' IN ({KEYS})
    UNION ALL SELECT '{stage}', 3, 'negative_measure', count(*) FROM {stage}
        WHERE total_qty < 0 OR total_cbm < 0
    UNION ALL SELECT '{stage}', 4, 'duplicate_rows', count(*) - count(DISTINCT ({SHIPMENT_COLUMNS}))
        FROM {stage}"""


CLEAN_RULE_VIOLATIONS = f"""
WITH typed AS ({TYPED_LINES}), cleaned AS ({CLEANED_SHIPMENTS}),
counts (stage, position, rule_name, violations) AS (
    {_cleaned_rules_sql("typed")} UNION ALL {_cleaned_rules_sql("cleaned")}
)
SELECT *, violations > 0
    AND violations = sum(violations) OVER (PARTITION BY stage ORDER BY position) AS stops_run
FROM counts
"""

RAW_CELLS = f"""
SELECT {null_if_missing_sql("actualshipdate")} AS actualshipdate, {null_if_missing_sql("category")} AS category,
    {null_if_missing_sql("whseid")} AS whseid, {null_if_missing_sql("brand")} AS brand,
    {null_if_missing_sql("total_qty")} AS total_qty, {null_if_missing_sql("total_cbm")} AS total_cbm
FROM shipment_lines
"""

SHIPMENT_PROFILE = f"""
SELECT count(*) AS row_count,
    min({ship_timestamp_sql("actualshipdate")}) AS date_min, max({ship_timestamp_sql("actualshipdate")}) AS date_max,
    count(DISTINCT category) AS categories, count(DISTINCT brand) AS brands,
    count(DISTINCT whseid) AS warehouses,
    coalesce(sum({number("cells.total_qty")}), 0) AS total_qty,
    coalesce(sum({number("cells.total_cbm")}), 0) AS total_cbm,
    count(*) - count(actualshipdate) AS missing_date,
    count(*) - count(category) AS missing_category, count(*) - count(whseid) AS missing_whseid,
    count(*) - count(brand) AS missing_brand, count(*) - count(cells.total_qty) AS missing_qty,
    count(*) - count(cells.total_cbm) AS missing_cbm
FROM ({RAW_CELLS}) cells
"""

WEEKLY_SERIES = f"""
SELECT date_trunc('week', ship_date)::DATE AS week_start, {KEYS},
    sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm
FROM ({CLEANED_SHIPMENTS}) GROUP BY ALL
"""

MONTHLY_SHIPMENTS = f"""
SELECT date_trunc('month', ship_date)::DATE AS month_start,
    sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm
FROM ({CLEANED_SHIPMENTS}) GROUP BY ALL
"""

BRAND_MIX = f"""
SELECT *, row_number() OVER (ORDER BY total_qty DESC, brand) AS position
FROM (
    SELECT brand, sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm
    FROM ({CLEANED_SHIPMENTS}) GROUP BY ALL
)
"""

MERGED_WEEKLY_SERIES = f"""
SELECT date_trunc('week', ship_date)::DATE AS week_start, {KEYS},
    sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm,
    count(*) FILTER (is_new) AS new_lines,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS change_type
FROM (
    SELECT {SHIPMENT_COLUMNS}, min(line.received_at) >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AS is_new
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL GROUP BY ALL
)
GROUP BY ALL
"""
