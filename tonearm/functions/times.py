"""UTC times, as Python values and as columns."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def utc(year: int, month: int = 1, day: int = 1, *clock: int) -> datetime:
    """A time in UTC; `clock` is hour, minute, second and microsecond."""
    return datetime(year, month, day, *clock, tzinfo=timezone.utc)


EPOCH = utc(1970)


def from_micros(micros: int) -> datetime:
    """The time so many microseconds after the epoch."""
    return EPOCH + timedelta(microseconds=micros)


def month_start(moment: datetime, months_later: int = 0) -> datetime:
    """Midnight on the first day of the month that lies `months_later` after the moment's."""
    year, month = divmod(moment.year * 12 + moment.month - 1 + months_later, 12)
    return utc(year, month + 1)


def sql_time(moment: datetime) -> str:
    """The time as a literal for SQL expressions."""
    return f"TIMESTAMP '{moment.isoformat()}'"


def in_time_range(
    column: str, after: datetime | None, until: datetime | None
) -> Column:
    """Whether the column lies in `(after, until]`; a missing bound is open."""
    lower = F.lit(True) if after is None else F.col(column) > after
    return lower if until is None else lower & (F.col(column) <= until)


def weekday_name(weekday: Column | str) -> Column:
    """The English name of a weekday numbered from Monday = 0."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)


def valid_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date the parts form, or null if one is missing or there is no such day."""
    return F.try_make_timestamp_ntz(
        year, month, day, F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")
