"""DuckDB SQL for the queries in :mod:`stowcast.queries.planning`."""

from stowcast.queries.accuracy_sql import (
    OVERALL_ACCURACY,
    UNCERTAIN_BRANDS,
    WMAPE_STATUS,
)
from stowcast.queries.demand_sql import WEEKLY_DEMAND
from stowcast.queries.shipments_sql import CLEANED_SHIPMENTS, KEYS


def _select_by_views_sql(source_sql: str) -> str:
    return f"""
    SELECT view_id, candidate.* FROM ({source_sql}) candidate JOIN planner_views
    ON week_start BETWEEN week_from AND week_to
        AND (categories IS NULL OR list_contains(categories, category))
        AND (brands IS NULL OR list_contains(brands, brand))
        AND (warehouses IS NULL OR list_contains(warehouses, whseid))"""


def _capacity_status_sql(load: str, capacity: str) -> str:
    return f"""CASE WHEN {capacity} <= 0 THEN 'No threshold'
        WHEN {load} / {capacity} >= 1 THEN 'Over capacity'
        WHEN {load} / {capacity} >= 0.85 THEN 'Near capacity'
        ELSE 'Within capacity' END AS capacity_status"""


MERGED_PREDICTIONS = f"""
SELECT week_start, {KEYS}, total_qty, predicted_total_qty, total_cbm, predicted_total_cbm
FROM qty_predictions LEFT JOIN cbm_predictions USING (week_start, {KEYS})
"""

_HISTORY = _select_by_views_sql(WEEKLY_DEMAND)
_FORECASTS = _select_by_views_sql(MERGED_PREDICTIONS)

MONTHLY_HISTORY = f"""
SELECT view_id, date_trunc('month', week_start)::DATE AS month_start,
    sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm
FROM ({_HISTORY}) GROUP BY ALL
"""

VIEW_BRAND_MIX = f"""
SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY total_qty DESC, brand) AS position
FROM (
    SELECT view_id, brand, sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm
    FROM ({_HISTORY}) GROUP BY ALL
)
"""

HISTORY_LISTING = f"""
SELECT view_id,
    row_number() OVER (PARTITION BY view_id ORDER BY week_start DESC, {KEYS}) AS position,
    * EXCLUDE (view_id)
FROM ({_HISTORY})
"""

FORECAST_LISTING = f"""
SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY week_start, {KEYS}) AS position,
    * EXCLUDE (view_id)
FROM ({_FORECASTS})
"""

WEEKLY_PLAN = f"""
SELECT view_id, week_start, sum(total_qty) AS actual_qty, sum(predicted_total_qty) AS forecast_qty,
    coalesce(sum(total_cbm), 0) AS actual_cbm, coalesce(sum(predicted_total_cbm), 0) AS forecast_cbm
FROM ({_FORECASTS}) GROUP BY ALL
"""

FORECAST_KPIS = f"""
SELECT view_id, sum(weeks.forecast_qty) AS forecast_qty, sum(forecast_cbm) AS forecast_cbm,
    first(week_start ORDER BY weeks.forecast_qty DESC, week_start) AS peak_week,
    if(sum(actual_qty) = 0, 0, (sum(weeks.forecast_qty) - sum(actual_qty)) / sum(actual_qty))
        AS forecast_bias
FROM planner_views LEFT JOIN ({WEEKLY_PLAN}) weeks USING (view_id) GROUP BY view_id
"""

PEAK_VOLUME_ALERTS = f"""
SELECT *, {_capacity_status_sql("peak_cbm", "cbm_capacity")}
FROM (
    SELECT view_id, first(week_start ORDER BY forecast_cbm DESC, week_start) AS peak_week,
        coalesce(max(forecast_cbm), 0) AS peak_cbm, cbm_capacity
    FROM planner_views LEFT JOIN ({WEEKLY_PLAN}) USING (view_id) GROUP BY ALL
)
"""

ACTUAL_VS_FORECAST = f"""
SELECT view_id, week_start, unnest(['actual_qty', 'predicted_qty']) AS series,
    unnest([actual_qty, forecast_qty]) AS quantity
FROM ({WEEKLY_PLAN})
"""

WAREHOUSE_LOAD = f"""
SELECT view_id, whseid, forecast_cbm, {_capacity_status_sql("forecast_cbm", "cbm_capacity")},
    row_number() OVER (PARTITION BY view_id ORDER BY forecast_cbm DESC, whseid) AS position
FROM (
    SELECT view_id, whseid, coalesce(sum(predicted_total_cbm), 0) AS forecast_cbm
    FROM ({_FORECASTS}) GROUP BY ALL
) JOIN planner_views USING (view_id)
"""

WAREHOUSE_WEEK_CAPACITY = f"""
SELECT *, forecast_cbm / 25000 AS load_ratio, {_capacity_status_sql("forecast_cbm", "25000")},
    row_number() OVER (PARTITION BY whseid ORDER BY forecast_cbm DESC, week_start) = 1
        AS is_peak_week
FROM (
    SELECT whseid, week_start, sum(predicted_total_cbm) AS forecast_cbm
    FROM cbm_predictions GROUP BY ALL
)
"""

TOP_CONTRIBUTORS = f"""
WITH brands AS (
    SELECT view_id, brand AS top_brand, sum(predicted_total_qty) AS top_brand_qty
    FROM ({_FORECASTS}) GROUP BY view_id, brand
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY top_brand_qty DESC, brand) = 1
),
warehouses AS (
    SELECT view_id, whseid AS top_whseid, forecast_cbm AS top_whseid_cbm
    FROM ({WAREHOUSE_LOAD}) WHERE position = 1
)
SELECT * FROM brands JOIN warehouses USING (view_id)
JOIN (SELECT view_id, peak_week FROM ({FORECAST_KPIS})) USING (view_id)
"""

PLANNING_HEADLINES = f"""
SELECT view_id,
    (SELECT count(*) FROM ({_HISTORY}) own WHERE own.view_id = kpis.view_id) AS history_rows,
    (SELECT count(*) FROM ({_FORECASTS}) own WHERE own.view_id = kpis.view_id) AS forecast_rows,
    forecast_qty, forecast_cbm, kpis.peak_week, forecast_bias, peak_cbm, capacity_status,
    wmape AS qty_wmape, {WMAPE_STATUS},
    (SELECT count(*) FROM ({UNCERTAIN_BRANDS})) AS uncertain_brands
FROM (
    SELECT *, (SELECT wmape FROM ({OVERALL_ACCURACY}) WHERE target = 'total_qty') AS wmape
    FROM ({FORECAST_KPIS})
) kpis JOIN ({PEAK_VOLUME_ALERTS}) USING (view_id)
"""

CHART_ROWS = f"""
WITH cleaned AS ({CLEANED_SHIPMENTS})
SELECT 'monthly_qty' AS chart, strftime(ship_date, '%Y-%m-01') AS label, 'actual' AS series,
    sum(total_qty) AS quantity
FROM cleaned GROUP BY ALL
UNION ALL SELECT 'brand_qty', brand, 'actual', sum(total_qty) FROM cleaned GROUP BY ALL
UNION ALL SELECT 'actual_vs_predicted', week_start::VARCHAR, unnest(['actual', 'predicted']),
    unnest([sum(total_qty), sum(predicted_total_qty)])
FROM qty_predictions GROUP BY week_start
"""


def _manifest_sql(
    listing_name: str, listing_sql: str, forecast_qty: str, forecast_cbm: str
) -> str:
    row_key = f"concat_ws('|', week_start, {KEYS})"
    return f"""
    SELECT view_id, '{listing_name}' AS listing, coalesce(listed, 0) AS row_count,
        coalesce(without_cbm, 0) AS rows_without_cbm, first_row, last_row, actual_qty, actual_cbm,
        forecast_qty, forecast_cbm
    FROM planner_views LEFT JOIN (
        SELECT view_id, count(*) AS listed, count(*) - count(total_cbm) AS without_cbm,
            first({row_key} ORDER BY position) AS first_row, last({row_key} ORDER BY position) AS last_row,
            sum(coalesce(total_qty, 0)) AS actual_qty, sum(coalesce(total_cbm, 0)) AS actual_cbm,
            sum({forecast_qty}) AS forecast_qty, sum({forecast_cbm}) AS forecast_cbm
        FROM ({listing_sql}) GROUP BY view_id
    ) USING (view_id)
    """


_FORECAST_AMOUNTS = (
    "coalesce(predicted_total_qty, 0)",
    "coalesce(predicted_total_cbm, 0)",
)

LISTING_MANIFEST = f"""
{_manifest_sql("history", HISTORY_LISTING, "NULL::DOUBLE", "NULL::DOUBLE")}
UNION ALL {_manifest_sql("forecast", FORECAST_LISTING, *_FORECAST_AMOUNTS)}
"""
