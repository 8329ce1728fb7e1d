"""Time parsing at the boundary between raw text and typed facts.

Raw tables carry time three ways: ISO-8601 text in UTC, epoch milliseconds
(as numbers or text) and epoch days. Business days are calendar dates at a
fixed offset from UTC. All conversions here are plain arithmetic on epoch
values, so they do not depend on the session time zone and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lamina.config import LOCAL_OFFSET_HOURS

_MILLIS_PER_DAY = 86_400_000
_MILLIS_PER_HOUR = 3_600_000


def millis_to_instant(millis: Column) -> Column:
    """Epoch milliseconds (bigint) as a timestamp."""
    return F.timestamp_millis(millis)


def millis_text_to_instant(text: Column) -> Column:
    """Epoch milliseconds held as text; malformed text becomes NULL."""
    return F.timestamp_millis(text.try_cast("bigint"))


def iso_to_instant(text: Column) -> Column:
    """ISO-8601 text such as ``2024-03-05T08:13:42Z`` or with ``.mmm``."""
    return text.try_cast("timestamp")


def utc_wall_clock_to_instant(ntz: Column) -> Column:
    """A zone-less timestamp that holds a UTC wall clock, as an instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def local_day_of_millis(millis: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date at UTC+offset of an epoch-millisecond value."""
    shifted = millis + F.lit(offset_hours * _MILLIS_PER_HOUR)
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MILLIS_PER_DAY)).cast("int"))


def local_day_of_instant(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date at UTC+offset of a timestamp."""
    return local_day_of_millis(F.unix_millis(ts), offset_hours)


def epoch_days_to_date(text: Column) -> Column:
    """Days since 1970-01-01 (held as text) as a date."""
    return F.date_from_unix_date(text.try_cast("int"))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")
