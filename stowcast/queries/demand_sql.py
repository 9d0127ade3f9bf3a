"""DuckDB reference SQL for the queries in :mod:`stowcast.queries.demand`."""

WEEKLY_DEMAND = """
SELECT week_start, category, brand, whseid, total_qty, total_cbm FROM weekly_demand
"""

WEEKLY_TOTALS = """
SELECT week_start, count(*) AS series_count,
    sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm
FROM weekly_demand GROUP BY ALL
"""

WAREHOUSE_VOLUME = """
SELECT *, row_number() OVER (ORDER BY total_cbm DESC, whseid) AS position
FROM (SELECT whseid, sum(total_cbm) AS total_cbm FROM weekly_demand GROUP BY ALL)
"""

DIMENSION_DOMAINS = """
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY key_value) AS position,
    (SELECT min(week_start) FROM weekly_demand) AS first_week,
    (SELECT max(week_start) FROM weekly_demand) AS last_week
FROM (
    SELECT 'category' AS dimension, category AS key_value FROM weekly_demand
    UNION SELECT 'brand', brand FROM weekly_demand
    UNION SELECT 'whseid', whseid FROM weekly_demand
)
"""
