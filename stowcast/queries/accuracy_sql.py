"""DuckDB reference SQL for the queries in :mod:`stowcast.queries.accuracy`."""

from stowcast.queries.features_sql import SPLIT_DATE_SQL, in_season_sql, usable_rows_sql
from stowcast.queries.shipments_sql import KEYS

SCORED_ROWS = f"""
SELECT 'total_qty' AS target, week_start, {KEYS},
    total_qty AS actual, predicted_total_qty AS predicted
FROM qty_predictions
UNION ALL SELECT 'total_cbm', week_start, {KEYS}, total_cbm, predicted_total_cbm
FROM cbm_predictions
"""

METRICS = """
    avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
    coalesce(sum(abs(actual - predicted)) / nullif(sum(abs(actual)), 0), 0) AS wmape,
    coalesce((sum(predicted) - sum(actual)) / nullif(sum(actual), 0), 0) AS forecast_bias"""

WMAPE_STATUS = """CASE WHEN wmape >= 0.5 THEN 'High uncertainty' WHEN wmape >= 0.3 THEN 'Watch'
    WHEN wmape >= 0 THEN 'Stable' ELSE 'No threshold' END AS wmape_status"""

_ACCURACY_AGGREGATES = f"""
    count(*) AS row_count, sum(actual) AS actual_sum, sum(predicted) AS predicted_sum, {METRICS}"""

OVERALL_ACCURACY = f"""
SELECT target, count(*) AS row_count, {METRICS}, {WMAPE_STATUS}
FROM ({SCORED_ROWS}) GROUP BY target
"""

SERIES_ERRORS = f"""
SELECT {KEYS}, {_ACCURACY_AGGREGATES} FROM ({SCORED_ROWS}) WHERE target = 'total_qty' GROUP BY ALL
"""

STANDARD_BREAKDOWNS = f"""
SELECT target, dimension, segment, {_ACCURACY_AGGREGATES}
FROM (
    SELECT *, unnest(['category', 'brand', 'whseid', 'season']) AS dimension,
        unnest([{KEYS}, season]) AS segment
    FROM (SELECT *, if({in_season_sql()}, 'peak_season', 'non_peak') AS season FROM ({SCORED_ROWS}))
)
GROUP BY ALL
"""

PEAK_MONTH_ERRORS = f"""
SELECT category,
    if(month(week_start) IN (1, 2, 9, 12), 'peak_season', 'non_peak') AS season_type, {_ACCURACY_AGGREGATES}
FROM ({SCORED_ROWS}) WHERE target = 'total_cbm' GROUP BY ALL
"""

_BRAND_ERRORS = f"""
SELECT *, 100 * wmape AS wmape_percent, 100 * forecast_bias AS forecast_bias_percent,
    {WMAPE_STATUS}, row_number() OVER (ORDER BY wmape DESC, brand) AS position
FROM (SELECT brand, {_ACCURACY_AGGREGATES} FROM ({SCORED_ROWS}) WHERE target = 'total_qty' GROUP BY ALL)
"""

UNCERTAIN_BRANDS = f"""
SELECT brand, row_count, actual_sum, predicted_sum, wmape_percent, forecast_bias_percent, position
FROM ({_BRAND_ERRORS}) WHERE wmape_percent >= 50
"""

BRAND_ERROR_RANKING = (
    f"SELECT brand, wmape_percent, wmape_status, position FROM ({_BRAND_ERRORS})"
)

BASELINE_ACCURACY = f"""
SELECT target, baseline, count(*) AS row_count, {METRICS}
FROM (
    SELECT target, actual,
        unnest(['lag_1', 'rolling_mean_4', 'rolling_mean_8', 'rolling_mean_12']) AS baseline,
        unnest([lag_1, rolling_mean_4, rolling_mean_8, rolling_mean_12]) AS predicted
    FROM (({usable_rows_sql("total_qty")}) UNION ALL ({usable_rows_sql("total_cbm")}))
    WHERE week_start >= {SPLIT_DATE_SQL}
)
GROUP BY ALL
"""
