"""Date arithmetic that does not depend on the session's time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowcast.schema import WEEK

YEAR_END_MONTHS = (11, 12)

# Months treated as peak season when no holiday calendar is available.
PEAK_MONTHS = (1, 2, 9, 12)

_REFERENCE_MONDAY = date(2001, 1, 1)


def date_literal(day: date | None) -> Column:
    """Build a date literal. ``F.lit`` rejects years before 1000, as in a mistyped ship date."""
    return F.lit(day and day.isoformat()).cast("date")


def is_week_before(cutoff: date) -> Column:
    """Return whether the row's week starts before ``cutoff``."""
    return F.col(WEEK) < date_literal(cutoff)


def truncate_to_week(date_col: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(date_col.cast("date"), "week")


def truncate_to_month(date_col: Column) -> Column:
    """Return the first day of the month of a date or timestamp."""
    return F.trunc(date_col.cast("date"), "month")


def is_monday(day: Column) -> Column:
    """Return whether the date is a Monday, or null if the date is null."""
    return F.weekday(day) == 0


def build_calendar_features(day: Column) -> dict[str, Column]:
    """Build the calendar features. ``year`` is the calendar year, ``weekofyear`` the ISO week."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "weekofyear": F.weekofyear(day),
        "is_month_start": (F.dayofmonth(day) == 1).cast("int"),
        "is_month_end": (F.last_day(day) == day).cast("int"),
        "is_year_end": F.month(day).isin(*YEAR_END_MONTHS).cast("int"),
    }


@dataclass(frozen=True)
class DayIntervalCadence:
    """A cadence with a period starting every ``step`` days, aligned to ``anchor``."""

    step: int
    anchor: date = _REFERENCE_MONDAY

    def number(self, day: Column) -> Column:
        """Return the index of the period that contains ``day``."""
        return F.floor(F.datediff(day, date_literal(self.anchor)) / self.step)

    def day(self, index: Column) -> Column:
        """Return the start date of the period with the given index."""
        return F.date_add(date_literal(self.anchor), (index * self.step).cast("int"))


@dataclass(frozen=True)
class MonthStartCadence:
    """A cadence with a period starting on the first day of every month."""

    def number(self, day: Column) -> Column:
        """Return the index of the period that contains ``day``."""
        return (F.year(day) * 12 + F.month(day) - 1).cast("long")

    def day(self, index: Column) -> Column:
        """Return the start date of the period with the given index."""
        year, month = F.floor(index / 12), index % 12 + 1
        return F.make_date(year.cast("int"), month.cast("int"), F.lit(1))


Cadence = DayIntervalCadence | MonthStartCadence


def weekly_cadence(weekday: int) -> DayIntervalCadence:
    """Return a weekly cadence starting on ``weekday``, from 0 (Monday) to 6 (Sunday)."""
    return DayIntervalCadence(7, _REFERENCE_MONDAY + timedelta(days=weekday))


DAILY = DayIntervalCadence(1)
MONDAYS = weekly_cadence(0)
MONTH_STARTS = MonthStartCadence()
