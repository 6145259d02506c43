"""Date and time helpers that use TIMESTAMP_NTZ so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

from stayrank.functions.common import ColumnLike, as_column

# Business time zone. It has no daylight saving time, so a fixed offset is enough.
LOCAL_ZONE = "Asia/Kolkata"
LOCAL_OFFSET = timedelta(minutes=330)

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as TIMESTAMP_NTZ."""
    return F.lit(day).cast("timestamp_ntz")


def to_timestamp_ntz(time: ColumnLike, data_type: DataType) -> Column:
    """Convert to TIMESTAMP_NTZ. Timestamps and epoch seconds become UTC; strings and NTZ values are not shifted."""
    if isinstance(data_type, TimestampType | NumericType):
        micros = F.unix_micros(as_column(time).try_cast("timestamp"))
        return start_of_day(EPOCH) + micros * F.lit(timedelta(microseconds=1))
    return as_column(time).try_cast("timestamp_ntz")


def utc_to_local(utc: ColumnLike, zone: str = LOCAL_ZONE) -> Column:
    """Convert a TIMESTAMP_NTZ from UTC to local time in ``zone``."""
    if zone == LOCAL_ZONE:
        return as_column(utc) + F.lit(LOCAL_OFFSET)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def age_in_days(time: ColumnLike, as_of: date) -> Column:
    """Return the calendar days from ``time`` to ``as_of``; negative for dates after ``as_of``."""
    return F.datediff(F.lit(as_of), as_column(time).cast("date"))


def to_year_month(day: ColumnLike) -> Column:
    """Return a date's year and month as a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def parse_stay_date(text: ColumnLike) -> Column:
    """Parse a yyyyMMdd check-in or check-out date. Return null if it is invalid or outside 2000-2099."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A20[0-9]{6}\z"), iso_date.try_cast("date"))
