"""Time parts of epoch-second click times.

UTC parts use integer arithmetic on the epoch seconds, so they do not depend on
the session time zone. Other zones go through ``convert_timezone`` on a
zone-free timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Parts of the day: (name, first hour, last hour), both inclusive.
DAYPARTS = [
    ("is_before_dawn", 0, 7),
    ("is_morning", 8, 12),
    ("is_afternoon", 13, 17),
    ("is_evening", 18, 23),
]


def utc_day_index(ts: Column) -> Column:
    """Days since 1970-01-01 in UTC."""
    return F.floor(ts / SECONDS_PER_DAY).cast("int")


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day_index(ts))


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(ts, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def event_time(ts: Column) -> Column:
    """The instant of an epoch-second value, as a timestamp."""
    return F.timestamp_seconds(ts)


def wall_clock(ts: Column, tz: str) -> Column:
    """Zone-free wall-clock timestamp of epoch seconds in time zone ``tz``."""
    utc_wall = (F.to_timestamp_ntz(F.date_from_unix_date(utc_day_index(ts)).cast("string"))
                + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                     F.pmod(ts, F.lit(SECONDS_PER_DAY)).cast("decimal(18,6)")))
    if tz.upper() == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def daypart_flags(hour: Column) -> dict[str, Column]:
    return {name: hour.between(lo, hi) for name, lo, hi in DAYPARTS}
