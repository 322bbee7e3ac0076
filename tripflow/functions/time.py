"""Calendar features of a trip, computed on the zone-less wall clock.

All functions read only the calendar fields of ``timestamp_ntz`` values,
so neither the session time zone nor daylight saving can change them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
_FIRST_DAY = "0001-01-01"


def pickup_hour(ts: Column) -> Column:
    """Hour of day, 0-23."""
    return F.hour(ts).cast("bigint")


def pickup_weekday(ts: Column) -> Column:
    """Day of week with 0 = Sunday through 6 = Saturday."""
    return (F.dayofweek(ts) - 1).cast("bigint")


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Equals ``end`` truncated to the minute minus ``start`` truncated to the
    minute: 10:00:59 to 10:01:00 is 1, 10:00:00 to 10:00:59 is 0.  Built from
    the day difference plus the hour and minute fields, so it works on the
    wall clock for any year and is negative for reversed times.
    """
    days = F.date_diff(F.to_date(end), F.to_date(start)).cast("bigint")
    return (
        days * 1440
        + (F.hour(end) - F.hour(start)).cast("bigint") * 60
        + (F.minute(end) - F.minute(start)).cast("bigint")
    )


def clock_micros(ts: Column) -> Column:
    """Microseconds of the wall clock since the start of year 1, so never negative."""
    hours = F.date_diff(F.to_date(ts), F.lit(_FIRST_DAY).cast("date")).cast("bigint") * 24 + F.hour(ts)
    seconds = F.date_part(F.lit("SECOND"), ts)
    return hours * MICROS_PER_HOUR + F.minute(ts).cast("bigint") * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def hour_start(hour: Column) -> Column:
    """Wall-clock time of an hour counted from the start of year 1."""
    return F.lit(_FIRST_DAY).cast("timestamp_ntz") + F.make_dt_interval(hours=hour.cast("int"))


def wall_clock(time: dt.datetime) -> Column:
    """A zone-less time as a constant; a plain literal would be shifted between time zones."""
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")
