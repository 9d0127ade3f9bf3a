"""DuckDB SQL for the queries in :mod:`stowcast.queries.quality`."""

from stowcast.queries.shipments_sql import (
    CLEANED_SHIPMENTS,
    KEYS,
    RAW_CELLS,
    VALID_LINES,
    WEEKLY_SERIES,
    number,
    null_if_missing_sql,
    ship_timestamp_sql,
)


def iso_date_sql(column: str) -> str:
    """Return SQL that parses a column as a strict yyyy-MM-dd date, yielding NULL otherwise."""
    return rf"""CASE WHEN regexp_full_match({column}::VARCHAR, '\d{{4}}-\d\d-\d\d')
        AND {column}::VARCHAR NOT LIKE '0000%' THEN try_cast({column} AS DATE) END"""


def _weekly_rows_sql(source: str) -> str:
    """Return SQL for a weekly table's six columns plus the parsed ``day``, ``qty`` and ``cbm``."""
    return f"""
    SELECT *, {iso_date_sql("date_cell")} AS day, qty_cell AS qty, cbm_cell AS cbm
    FROM (
        SELECT week_start AS date_cell, {KEYS}, if(isnan(total_qty), NULL, total_qty) AS qty_cell,
            if(isnan(total_cbm), NULL, total_cbm) AS cbm_cell
        FROM {source}
    )"""


_UPLOADS = _weekly_rows_sql("weekly_uploads")

_RAW_ROWS = f"""
SELECT actualshipdate AS date_cell, {KEYS}, total_qty AS qty_cell, total_cbm AS cbm_cell,
    ({ship_timestamp_sql("actualshipdate")})::DATE AS day,
    {number("total_qty")} AS qty, {number("total_cbm")} AS cbm
FROM ({RAW_CELLS})
"""

_OUTLIERS = """
SELECT * FROM (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (
        SELECT *, (SELECT quantile_cont(qty, 0.25) FROM checked) AS q1,
            (SELECT quantile_cont(qty, 0.75) FROM checked) AS q3
        FROM checked
    )
) WHERE q1 < q3 AND qty NOT BETWEEN lower_fence AND upper_fence
"""

_MISSING_MONDAYS = f"""
SELECT {KEYS}, day::DATE AS day FROM (
    SELECT {KEYS}, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day
    FROM checked GROUP BY {KEYS}
) WHERE isodow(day) = 1
EXCEPT SELECT {KEYS}, day FROM checked
"""


def _quality_checks_sql(source_sql: str) -> str:
    return f"""
    WITH checked AS ({source_sql}),
    counts (position, check_name, severity, issue_count, undecided) AS (
        SELECT 1, 'missing_values', 'warning', 6 * count(*) - count(date_cell) - count(category)
            - count(brand) - count(whseid) - count(qty_cell) - count(cbm_cell), false FROM checked
        UNION ALL SELECT 2, 'duplicated_rows', 'warning',
            count(*) - count(DISTINCT (date_cell, {KEYS}, qty_cell, cbm_cell)), false FROM checked
        UNION ALL SELECT 3, 'invalid_dates', 'error', count(date_cell) - count(day), false
            FROM checked
        UNION ALL SELECT 4, 'negative_values', 'error',
            count(*) FILTER (qty < 0) + count(*) FILTER (cbm < 0), false FROM checked
        UNION ALL SELECT 5, 'outliers', 'warning', (SELECT count(*) FROM ({_OUTLIERS})),
            count(qty) = 0 FROM checked
        UNION ALL SELECT 6, 'date_gaps', 'warning', (SELECT count(*) FROM ({_MISSING_MONDAYS})),
            count(day) = 0 FROM checked
        UNION ALL SELECT 7, 'train_test_leakage_risk', 'warning',
            if(min(day) < DATE '2025-03-17' AND max(day) >= DATE '2025-03-17', 0, 1), false
            FROM checked
        UNION ALL SELECT 8, 'week_start_monday', 'error', count(*) FILTER (isodow(day) <> 1), false
            FROM checked
    )
    SELECT position, check_name, if(issue_count > 0 OR undecided, severity, 'info') AS severity,
        issue_count, (SELECT count(*) FROM checked) AS checked_rows
    FROM counts"""


SHIPMENT_CHECKS = _quality_checks_sql(_weekly_rows_sql(f"({WEEKLY_SERIES})"))

UPLOAD_CHECKS = _quality_checks_sql(_UPLOADS)

RAW_LINE_CHECKS = f"SELECT * EXCLUDE (checked_rows) FROM ({_quality_checks_sql(_RAW_ROWS)}) WHERE position < 8"


def _weekly_rules_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, unnest([1, 2, 3, 4, 5, 6, 7]) AS position,
        unnest(['empty_table', 'unparseable_week', 'not_monday', 'negative_measure',
            'duplicate_key', 'short_span', 'null_key']) AS rule_name,
        unnest([
            (count(*) = 0)::BIGINT,
            count(*) - count(day),
            count(*) FILTER (isodow(day) <> 1),
            count(*) FILTER (qty < 0 OR cbm < 0),
            count(*) - count(DISTINCT (date_cell, {KEYS})),
            if(max(day) - min(day) >= 365, 0, 1),
            count(*) FILTER (category IS NULL OR brand IS NULL OR whseid IS NULL)
        ]) AS violations
    FROM ({_weekly_rows_sql(table)})"""


WEEKLY_RULE_VIOLATIONS = f"""
SELECT *, violations > 0
    AND violations = sum(violations) OVER (PARTITION BY table_name ORDER BY position) AS stops_run
FROM ({_weekly_rules_sql("weekly_uploads")} UNION ALL {_weekly_rules_sql("weekly_demand")})
"""

UPLOAD_SUMMARY = f"""
SELECT count(*) AS row_count,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE weekly_uploads)) AS column_names,
    min(day) AS date_min, max(day) AS date_max, coalesce(sum(qty), 0) AS target_sum
FROM ({_UPLOADS})
"""

MISSING_VALUES = f"""
SELECT * FROM (
    SELECT unnest(['week_start', 'category', 'brand', 'whseid', 'total_qty', 'total_cbm'])
            AS column_name,
        count(*) - unnest([count(date_cell), count(category), count(brand), count(whseid),
            count(qty), count(cbm)]) AS missing_count
    FROM ({_UPLOADS})
) WHERE missing_count > 0
"""

DUPLICATED_ROWS = f"""
SELECT *, if(issue_count > 0, 'warning', 'info') AS severity FROM (
    SELECT unnest(['all_columns', 'business_key']) AS scope,
        count(*) - unnest([count(DISTINCT (date_cell, {KEYS}, qty, cbm)),
            count(DISTINCT (date_cell, {KEYS}))]) AS issue_count
    FROM ({_UPLOADS})
)
"""

INVALID_DATES = f"""
SELECT actualshipdate AS date_text, count(*) AS row_count,
    count(DISTINCT source_file) AS file_count, min(source_file) AS first_file
FROM shipment_lines
WHERE {null_if_missing_sql("actualshipdate")} IS NOT NULL AND {ship_timestamp_sql("actualshipdate")} IS NULL
GROUP BY ALL
"""

NEGATIVE_VALUES = f"""
SELECT * FROM (
    SELECT unnest(['total_qty', 'total_cbm']) AS column_name,
        unnest([count(*) FILTER (qty < 0), count(*) FILTER (cbm < 0)]) AS negative_count
    FROM ({_RAW_ROWS})
) WHERE negative_count > 0
"""

OUTLIER_ROWS = f"""
WITH checked AS ({_UPLOADS})
SELECT date_cell AS week_start, {KEYS}, qty AS total_qty, lower_fence, upper_fence
FROM ({_OUTLIERS})
"""

DATE_GAPS = f"""
WITH checked AS ({_UPLOADS})
SELECT {KEYS}, count(*) AS missing_periods, min(day) AS first_missing_date
FROM ({_MISSING_MONDAYS}) GROUP BY ALL
"""

IDLE_WAREHOUSE_DAYS = f"""
WITH shipped AS (SELECT DISTINCT whseid, ship_date::DATE AS day FROM ({VALID_LINES}))
SELECT whseid, count(*) AS missing_periods, min(day) AS first_missing_date
FROM (
    SELECT whseid, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM shipped GROUP BY whseid
    EXCEPT FROM shipped
)
GROUP BY whseid
"""

NON_MONDAY_ROWS = f"""
SELECT day AS week_start, {KEYS}, isodow(day)::INT AS iso_weekday,
    date_trunc('week', day)::DATE AS previous_monday
FROM ({_UPLOADS}) WHERE isodow(day) <> 1
"""

LEAKAGE_RISKS = f"""
WITH checked AS ({_UPLOADS}),
sides AS (
    SELECT split_date, unnest(['safe', 'risky']) AS feature_set,
        (SELECT count(*) FROM checked WHERE day < split_date) AS train_rows,
        (SELECT count(*) FROM checked WHERE day >= split_date) AS test_rows,
        unnest(['', 'Total_QTY_diff_1,qty_share,total_qty']) AS flagged_features
    FROM unnest(['2023-01-02', '2025-01-01', '2025-03-17']::DATE[]) splits (split_date)
)
SELECT *, (least(train_rows, test_rows) = 0)::INT + (flagged_features <> '')::INT AS issue_count,
    if(issue_count > 0, 'warning', 'info') AS severity
FROM sides
"""

INPUT_SUMMARIES = f"""
SELECT 'cleaned' AS input_name, count(*) AS row_count, 'ship_date' AS date_column,
    min(ship_date) AS date_min, max(ship_date) AS date_max,
    coalesce(sum(total_qty), 0) AS target_sum
FROM ({CLEANED_SHIPMENTS})
UNION ALL
SELECT 'shipment_lines', count(*), NULL, NULL, NULL, coalesce(sum({number("total_qty")}), 0)
FROM shipment_lines
UNION ALL
SELECT 'weekly_uploads', count(*), 'week_start', min({iso_date_sql("week_start")}),
    max({iso_date_sql("week_start")}), coalesce(sum(total_qty) FILTER (NOT isnan(total_qty)), 0)
FROM weekly_uploads
UNION ALL
SELECT 'cbm_predictions', count(*), 'week_start', min(week_start), max(week_start), NULL
FROM cbm_predictions
"""
