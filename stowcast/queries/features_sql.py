"""DuckDB reference SQL for the queries in :mod:`stowcast.queries.features`."""

from stowcast.operators.holidays import VIETNAM_HOLIDAYS
from stowcast.queries.shipments_sql import KEYS, WEEKLY_SERIES

SPLIT_DATE_SQL = "DATE '2025-03-17'"
SERIES_WINDOW = f"WINDOW series AS (PARTITION BY {KEYS} ORDER BY week_start)"

_CALENDAR_COLUMNS = """
    year(week_start)::INT AS year, month(week_start)::INT AS month,
    quarter(week_start)::INT AS quarter, weekofyear(week_start)::INT AS weekofyear,
    (day(week_start) = 1)::INT AS is_month_start, (day(week_start + 1) = 1)::INT AS is_month_end,
    (month(week_start) > 10)::INT AS is_year_end"""


def in_season_sql(holiday_filter: str = "true") -> str:
    """Return a SQL predicate for ``week_start`` falling in the season of any matching holiday."""
    return f"""EXISTS (FROM holiday_calendar
        WHERE {holiday_filter} AND holiday_date - week_start BETWEEN -6 AND pre_window_days)"""


_HOLIDAY_COLUMNS = f"""
    ({in_season_sql("holiday_name = 'tet'")})::INT AS is_tet_season,
    ({in_season_sql("holiday_name = 'mid_autumn'")})::INT AS is_mid_autumn_season,
    ({in_season_sql("holiday_name = 'national_day'")})::INT AS is_national_day,
    ({in_season_sql()})::INT AS is_holiday_season,
    (SELECT min(abs(holiday_date - week_start))::INT FROM holiday_calendar)
        AS days_to_nearest_holiday"""


def _lags_sql(target: str, lags: tuple[int, ...], prefix: str) -> str:
    return ", ".join(
        f"lag({target}, {lag}) OVER series AS {prefix}lag_{lag}" for lag in lags
    )


def _rolling_means_sql(target: str, horizon: int, prefix: str) -> str:
    means = []
    for window_size in (4, 8, 12):
        window_spec = f"(series ROWS BETWEEN {horizon + window_size - 1} PRECEDING AND {horizon} PRECEDING)"
        mean = f"if(count(*) OVER {window_spec} = {window_size}, avg({target}) OVER {window_spec}, NULL)"
        means.append(f"{mean} AS {prefix}rolling_mean_{window_size}")
    return ", ".join(means)


def _lag_change_sql(short_lag: int, long_lag: int, prefix: str) -> str:
    difference = f"({prefix}lag_{short_lag} - {prefix}lag_{long_lag})"
    return f"""{difference} AS {prefix}lag_diff_{short_lag},
        {difference} / nullif({prefix}lag_{long_lag}, 0) AS {prefix}lag_pct_change_{short_lag}"""


def history(
    target: str, lags: tuple[int, ...] = (1, 2, 4, 8, 12), prefix: str = ""
) -> str:
    """Return SQL for all history features over the ``series`` window; the first lag is the horizon."""
    parts = (
        _lags_sql(target, lags, prefix),
        _rolling_means_sql(target, lags[0], prefix),
        _lag_change_sql(*lags[:2], prefix),
    )
    return ", ".join(parts)


def usable_rows_sql(
    target: str, min_history_rows: int = 12, divisor_lag: int = 2
) -> str:
    """Return SQL for a target's model frame rows, with one-week-horizon history features."""
    return f"""
    SELECT '{target}' AS target, week_start, {KEYS}, {target} AS actual, {history(target)}
    FROM weekly_demand {SERIES_WINDOW}
    QUALIFY row_number() OVER series > {min_history_rows}
        AND lag({target}, {divisor_lag}) OVER series <> 0"""


def _model_frame_sql(source: str, lags: tuple[int, ...]) -> str:
    return f"""
    SELECT week_start, {KEYS}, total_qty, total_cbm, {_CALENDAR_COLUMNS}, {_HOLIDAY_COLUMNS},
        COLUMNS('total_qty_.*')
    FROM (SELECT *, {history("total_qty", lags, "total_qty_")} FROM {source} {SERIES_WINDOW})
    WHERE COLUMNS('total_qty_.*') IS NOT NULL"""


CALENDAR_FEATURES = f"SELECT week_start, {KEYS}, {_CALENDAR_COLUMNS} FROM weekly_demand"

HOLIDAY_FEATURES = f"""
SELECT *, if(is_holiday_season = 1, 'peak_season', 'non_peak') AS season_type
FROM (SELECT week_start, {KEYS}, {_HOLIDAY_COLUMNS} FROM weekly_demand)
"""

_BUILTIN_HOLIDAYS = ", ".join(
    f"('{name}', DATE '{day}', {pre_window_days})"
    for name, pre_window_days, days in VIETNAM_HOLIDAYS
    for day in days
)

BUILTIN_HOLIDAY_FEATURES = f"""
WITH holiday_calendar (holiday_name, holiday_date, pre_window_days) AS (VALUES {_BUILTIN_HOLIDAYS})
{HOLIDAY_FEATURES}
"""

LAG_FEATURES = f"""
SELECT week_start, {KEYS}, total_qty,
    {_lags_sql("total_qty", (1, 2, 4, 8, 12), "total_qty_")}, {_lag_change_sql(1, 2, "total_qty_")}
FROM weekly_demand {SERIES_WINDOW}
"""

ROLLING_MEANS = f"""
SELECT week_start, {KEYS},
    {_rolling_means_sql("total_qty", 1, "total_qty_")}, {_rolling_means_sql("total_cbm", 1, "total_cbm_")}
FROM weekly_demand {SERIES_WINDOW}
"""

MODEL_FRAME = _model_frame_sql("weekly_demand", (1, 2, 4, 8, 12))

THREE_WEEK_FRAME = _model_frame_sql(f"({WEEKLY_SERIES})", (3, 4, 8, 12))

ADDED_FRAME_ROWS = (
    f"SELECT * FROM ({MODEL_FRAME}) WHERE week_start >= DATE '2025-11-03'"
)

SERIES_READINESS = f"""
SELECT {KEYS}, min(week_start) AS first_week, max(week_start) AS last_week,
    count(*) AS observed_weeks, (last_week - first_week) // 7 + 1 - count(*) AS missing_weeks,
    count(*) FILTER (usable AND week_start < {SPLIT_DATE_SQL}) AS train_rows,
    count(*) FILTER (usable AND week_start >= {SPLIT_DATE_SQL}) AS test_rows,
    count(*) >= 12 AND list(least(total_qty, total_cbm) ORDER BY week_start)[-2] > 0 AS can_forecast
FROM (
    SELECT *, row_number() OVER series > 12 AND lag(total_qty, 2) OVER series <> 0 AS usable
    FROM ({WEEKLY_SERIES}) {SERIES_WINDOW}
)
GROUP BY {KEYS}
"""

TIME_SPLIT = f"""
SELECT target, if(week_start < {SPLIT_DATE_SQL}, 'train', 'test') AS side, count(*) AS row_count,
    count(DISTINCT ({KEYS})) AS series_count, min(week_start) AS first_week,
    max(week_start) AS last_week, sum(actual) AS target_sum
FROM (({usable_rows_sql("total_qty")}) UNION ALL ({usable_rows_sql("total_cbm")}))
GROUP BY ALL
"""

VECTOR_LAYOUT = f"""
WITH frame AS ({MODEL_FRAME}),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY place, spelling) - 1)::INT AS slot
    FROM (
        SELECT DISTINCT unnest([1, 2, 3]) AS place, unnest([{KEYS}]) AS spelling
        FROM frame WHERE week_start < {SPLIT_DATE_SQL}
    )
),
encoded AS (
    SELECT week_start, {KEYS},
        (SELECT slot FROM vocabulary WHERE place = 1 AND spelling = category) AS category_slot,
        (SELECT slot FROM vocabulary WHERE place = 2 AND spelling = brand) AS brand_slot,
        (SELECT slot FROM vocabulary WHERE place = 3 AND spelling = whseid) AS whseid_slot,
        [*COLUMNS(* EXCLUDE (week_start, {KEYS}, total_qty, total_cbm))] AS numbers
    FROM frame
)
SELECT * EXCLUDE (numbers), ((SELECT count(*) FROM vocabulary) + len(numbers))::INT AS vector_size,
    (list_count([category_slot, brand_slot, whseid_slot])
        + len([x FOR x IN numbers IF x <> 0]))::INT AS nonzero_count,
    list_count([category_slot, brand_slot, whseid_slot])
        + list_sum([abs(x) FOR x IN numbers]) AS absolute_sum
FROM encoded
"""


def _folds_sql(horizon: int, min_history_rows: int, divisor_lag: int) -> str:
    return f"""
    WITH frame AS ({usable_rows_sql("total_qty", min_history_rows, divisor_lag)}),
    cutoffs AS (
        SELECT week_start AS cutoff_week, week_start + {7 * horizon} AS validation_end
        FROM (SELECT DISTINCT week_start FROM frame WHERE week_start < {SPLIT_DATE_SQL})
        QUALIFY count(*) OVER () > {horizon + 20}
        ORDER BY week_start DESC LIMIT 4 OFFSET {horizon}
    )
    SELECT {horizon} AS forecast_horizon_weeks, *,
        (SELECT count(*) FROM frame WHERE week_start <= cutoff_week) AS train_rows,
        (SELECT count(*) FROM frame WHERE week_start > cutoff_week AND week_start <= validation_end)
            AS validation_rows
    FROM cutoffs"""


WALK_FORWARD_FOLDS = f"""
SELECT * FROM (({_folds_sql(1, 12, 2)}) UNION ALL ({_folds_sql(4, 15, 8)})) WHERE validation_rows > 0
"""
