"""Date and timestamp helpers for the warehouse, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Initial watermark before the first load, and the sentinel value for missing dates.
MIN_TIMESTAMP = datetime(1900, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Passing a datetime to ``F.lit`` would use local time."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class LoadWindow:
    """The time range of a load, from ``after`` (exclusive) to ``until`` (inclusive)."""

    after: datetime
    until: datetime

    def contains(self, column: str) -> Column:
        return (F.col(column) > timestamp_ntz_literal(self.after)) & (
            F.col(column) <= timestamp_ntz_literal(self.until)
        )


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_key_if_midnight(timestamp_col: Column) -> Column:
    """Return the ``date_key`` if the timestamp is exactly midnight, otherwise null."""
    date_col = timestamp_col.cast("date")
    return F.when(date_col.cast("timestamp_ntz") == timestamp_col, date_key(date_col))


def week_of_year(date_col: Column | str) -> Column:
    """Return the week number (1-54), where week 1 contains 1 January and weeks start on Sunday."""
    jan1_offset = F.dayofweek(F.trunc(date_col, "year")) - 1
    return F.ceil((F.dayofyear(date_col) + jan1_offset) / 7).cast("int")


def month_end(year_col: str, month_col: str) -> Column:
    """Return the last day of the month, or null if the year or month is invalid."""
    is_valid = F.col(year_col).between(1, 9999) & F.col(month_col).between(1, 12)
    return F.last_day(
        F.make_date(F.when(is_valid, F.col(year_col)), month_col, F.lit(1))
    )


def days_between(start: Column, end: Column) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``, ignoring time of day."""
    return F.datediff(end.cast("date"), start.cast("date"))


def format_timestamp(timestamp_col: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Avoids ``date_format``, which shifts times in DST gaps."""
    return F.substring_index(timestamp_col.cast("string"), ".", 1)
