"""DuckDB SQL for the queries in :mod:`stowcast.queries.forecasts` that do not need a model."""

from stowcast.queries.features_sql import history
from stowcast.queries.quality_sql import iso_date_sql
from stowcast.queries.shipments_sql import KEYS, trim_sql

_CALL_KEY = f"call_id, week_start, {KEYS}"
_CALL_WINDOW = f"WINDOW series AS (PARTITION BY call_id, {KEYS} ORDER BY week_start)"

_CALL_ROWS = f"""
SELECT call_id, {iso_date_sql("week_start")} AS week_start, upper({trim_sql("category")}) AS category,
    upper({trim_sql("brand")}) AS brand, upper({trim_sql("whseid")}) AS whseid,
    total_qty, total_cbm, is_request
FROM (
    SELECT {_CALL_KEY}, total_qty, total_cbm, false AS is_request FROM call_history
    UNION ALL SELECT {_CALL_KEY}, 0, 0, true FROM call_requests
)
"""

CALL_VERDICTS = f"""
SELECT call_id, count(*) FILTER (NOT is_request) AS history_rows,
    count(*) FILTER (is_request) AS request_rows,
    CASE WHEN history_rows = 0 OR bool_or(faulty AND NOT is_request) THEN 'bad_history'
        WHEN request_rows = 0 OR bool_or(faulty) THEN 'bad_request'
        WHEN count(*) > count(DISTINCT ({_CALL_KEY})) THEN 'overlap'
        WHEN bool_or(is_request AND short) THEN 'uncovered'
        ELSE 'accepted' END AS verdict
FROM (
    SELECT *,
        (isodow(week_start) = 1 AND category || brand || whseid IS NOT NULL
            AND isfinite(total_qty) AND isfinite(total_cbm) AND least(total_qty, total_cbm) >= 0
            AND count(*) OVER (PARTITION BY {_CALL_KEY}, is_request) = 1) IS NOT TRUE AS faulty,
        row_number() OVER series <= 12 OR lag(least(total_qty, total_cbm), 2) OVER series = 0
            AS short
    FROM ({_CALL_ROWS}) {_CALL_WINDOW}
)
GROUP BY call_id
"""

OVERLAPPING_REQUESTS = f"""
WITH slots AS (SELECT * FROM ({_CALL_ROWS}) WHERE COLUMNS(* EXCLUDE (total_qty, total_cbm)) NOTNULL)
SELECT {_CALL_KEY} FROM slots WHERE is_request INTERSECT SELECT {_CALL_KEY} FROM slots WHERE NOT is_request
"""


def _request_features_sql(target: str) -> str:
    return f"""
    SELECT {_CALL_KEY}, '{target}' AS target, {history(target)},
        lag_12 IS NOT NULL AND lag_2 <> 0 AS covered,
        bool_or(is_request) OVER (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) IS TRUE
            AS uses_placeholder
    FROM sound_rows {_CALL_WINDOW} QUALIFY is_request"""


REQUEST_FEATURES = f"""
WITH sound_rows AS (
    SELECT * FROM ({_CALL_ROWS}) WHERE call_id IN (
        SELECT call_id FROM ({CALL_VERDICTS}) WHERE verdict IN ('accepted', 'uncovered')
    )
)
({_request_features_sql("total_qty")}) UNION ALL ({_request_features_sql("total_cbm")})
"""
