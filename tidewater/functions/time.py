"""Wall-clock time arithmetic that never consults a time zone.

Log times are ``timestamp_ntz`` values: the wall clock as written.  Spark's
own differences of such values can pass through the session time zone, where
a daylight-saving switch adds or removes an hour.  These helpers count
seconds from the calendar fields instead, so a gap is the same in every zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to the wall-clock time ``ts``."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from wall-clock ``start`` to wall-clock ``end``."""
    return wall_clock_seconds(end) - wall_clock_seconds(start)
