"""Holiday seasons and the distance to the nearest holiday.

Matching weeks to holidays would need a range join and a nearest-neighbor join. Exploding the
calendar to one row per day turns both into an equi-join. The lookup table has 365 rows per calendar
year regardless of the number of holidays or weekly rows, and the join never fans out. It is
broadcast unless the calendar's date range is very large, for example because of a mistyped year.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowcast.functions.dates import PEAK_MONTHS
from stowcast.operators.joins import broadcast_if_small
from stowcast.schema import TABLE_SCHEMAS, WEEK
from stowcast.sources.tables import create_local_table

# A season starts ``pre_window_days`` before the holiday and ends this many days after it.
DAYS_AFTER_HOLIDAY = 6

# Holidays with a dedicated flag column, as flag column -> holiday name.
NAMED_SEASONS = {
    "is_tet_season": "tet",
    "is_mid_autumn_season": "mid_autumn",
    "is_national_day": "national_day",
}
SEASON_FLAG_COLUMNS = (*NAMED_SEASONS, "is_holiday_season")
NEAREST_HOLIDAY_COLUMN = "days_to_nearest_holiday"
HOLIDAY_FEATURES = (*SEASON_FLAG_COLUMNS, NEAREST_HOLIDAY_COLUMN)

# Holidays that affect demand in Vietnam: name, pre-holiday window in days, and 2023-2025 dates.
VIETNAM_HOLIDAYS = (
    ("new_year", 14, ("2023-01-01", "2024-01-01", "2025-01-01")),
    ("tet", 28, ("2023-01-22", "2024-02-10", "2025-01-29")),
    ("hung_kings", 14, ("2023-04-29", "2024-04-18", "2025-04-07")),
    ("reunification_day", 14, ("2023-04-30", "2024-04-30", "2025-04-30")),
    ("labor_day", 14, ("2023-05-01", "2024-05-01", "2025-05-01")),
    ("national_day", 14, ("2023-09-02", "2024-09-02", "2025-09-02")),
    ("mid_autumn", 21, ("2023-09-29", "2024-09-17", "2025-10-06")),
    ("christmas", 21, ("2023-12-25", "2024-12-25", "2025-12-25")),
)

_DAY_COLUMN = "calendar_day"


def build_default_calendar(spark: SparkSession) -> DataFrame:
    """Build the holiday calendar that jobs use when none is configured."""
    rows = [
        (name, date.fromisoformat(iso_date), pre_window_days)
        for name, pre_window_days, iso_dates in VIETNAM_HOLIDAYS
        for iso_date in iso_dates
    ]
    return create_local_table(spark, rows, TABLE_SCHEMAS["holiday_calendar"])


def _explode_season_days(calendar_df: DataFrame) -> DataFrame:
    """Explode each holiday into one row per day of its season, with its season flags."""
    holiday_date = F.col("holiday_date")
    pre_window_days = F.least(
        "pre_window_days", F.datediff(holiday_date, F.lit("0001-01-01"))
    )
    season_days = F.sequence(
        F.date_sub(holiday_date, pre_window_days),
        F.date_add(holiday_date, DAYS_AFTER_HOLIDAY),
    )
    return calendar_df.filter(F.col("pre_window_days") >= -DAYS_AFTER_HOLIDAY).select(
        F.explode(season_days).alias(_DAY_COLUMN),
        *(
            (F.col("holiday_name") == name).cast("int").alias(flag)
            for flag, name in NAMED_SEASONS.items()
        ),
        F.lit(1).alias("is_holiday_season"),
    )


def _compute_holiday_distances(calendar_df: DataFrame) -> DataFrame:
    """Return each day from one holiday through the next, with its distance to the nearer one."""
    dates_df = calendar_df.agg(
        F.sort_array(F.collect_set("holiday_date")).alias("dates")
    )
    intervals_df = dates_df.select(
        "dates", F.posexplode("dates").alias("index", "start")
    ).select("start", F.get("dates", F.col("index") + 1).alias("end"))
    min_distance = F.least(
        F.datediff(_DAY_COLUMN, "start"), F.datediff("end", _DAY_COLUMN)
    )
    days_df = intervals_df.withColumn(
        _DAY_COLUMN, F.explode(F.sequence("start", "end"))
    )
    return days_df.select(_DAY_COLUMN, min_distance.alias(NEAREST_HOLIDAY_COLUMN))


def _join_day_features(
    df: DataFrame, calendar_df: DataFrame, days_df: DataFrame, date_column: str
) -> DataFrame:
    """Left join the per-day maximum of each feature in ``days_df`` on ``date_column``."""
    max_aggs = [
        F.max(name).alias(name) for name in days_df.columns if name != _DAY_COLUMN
    ]
    epoch_day = F.unix_date("holiday_date").cast("long")
    span_days = F.max(epoch_day) - F.min(
        epoch_day - F.greatest("pre_window_days", F.lit(0))
    )
    max_lookup_rows = (
        calendar_df.agg(F.zeroifnull(span_days)).first()[0] + DAYS_AFTER_HOLIDAY + 1
    )
    lookup_df = broadcast_if_small(
        days_df.groupBy(_DAY_COLUMN).agg(*max_aggs), max_lookup_rows
    )
    joined_df = df.join(lookup_df, F.col(date_column) == F.col(_DAY_COLUMN), "left")
    return joined_df.drop(_DAY_COLUMN).fillna(0, list(SEASON_FLAG_COLUMNS))


def add_season_flags(
    df: DataFrame, calendar_df: DataFrame, date_column: str = WEEK
) -> DataFrame:
    """Add the 0/1 flags listed in ``SEASON_FLAG_COLUMNS``."""
    return _join_day_features(
        df, calendar_df, _explode_season_days(calendar_df), date_column
    )


def add_holiday_features(
    df: DataFrame, calendar_df: DataFrame, date_column: str = WEEK
) -> DataFrame:
    """Add the season flags and the days to the nearest holiday, past or future."""
    days_df = _explode_season_days(calendar_df).unionByName(
        _compute_holiday_distances(calendar_df), allowMissingColumns=True
    )
    bounds = calendar_df.agg(
        F.array(F.min("holiday_date"), F.max("holiday_date"))
    ).scalar()
    days_outside_calendar = F.greatest(
        F.datediff(bounds[0], date_column), F.datediff(date_column, bounds[1])
    )
    return _join_day_features(df, calendar_df, days_df, date_column).withColumn(
        NEAREST_HOLIDAY_COLUMN,
        F.coalesce(NEAREST_HOLIDAY_COLUMN, days_outside_calendar),
    )


def add_season_type(df: DataFrame, date_column: str = WEEK) -> DataFrame:
    """Label rows ``peak_season`` or ``non_peak`` by the holiday flag if present, else by month."""
    if "is_holiday_season" in df.columns:
        is_peak = F.col("is_holiday_season") == 1
    else:
        is_peak = F.month(date_column).isin(*PEAK_MONTHS)
    return df.withColumn(
        "season_type", F.when(is_peak, "peak_season").otherwise("non_peak")
    )
