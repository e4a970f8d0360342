"""Time functions: calendar buckets, anchored bounds and zone shifts.

Event times are wall-clock timestamps without zone (TIMESTAMP_NTZ), so every function here is
independent of the session time zone.  Buckets are returned as dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: Column) -> Column:
    """The Monday on or before ``ts``."""
    return F.trunc(F.to_date(ts), "week")


def month_start(ts: Column) -> Column:
    """The first day of the calendar month of ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def day_of(ts: Column) -> Column:
    """The calendar date of ``ts``."""
    return F.to_date(ts)


GRAINS = {"week": week_start, "month": month_start, "day": day_of}


def bucket_of(ts: Column, grain: str) -> Column:
    try:
        return GRAINS[grain](ts)
    except KeyError:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAINS)}") from None


def midnight(day: dt.date | Column) -> Column:
    """Midnight at the start of ``day`` as TIMESTAMP_NTZ, for comparing with event times."""
    col = F.lit(day) if isinstance(day, dt.date) else day
    return col.cast("timestamp_ntz")


def after_launch(ts: Column, launch: dt.date) -> Column:
    """Strictly after midnight of the launch date."""
    return ts > midnight(launch)


def shift_zone(ts: Column, source_zone: str, target_zone: str) -> Column:
    """Read ``ts`` as wall-clock time in ``source_zone`` and return it in ``target_zone``.

    Daylight-saving changes are applied, so the result is not monotonic in ``ts`` around a
    fall-back hour; rank on the shifted value, never on the original.
    """
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), ts)


def parse_time(value: Column) -> Column:
    """An event time that may arrive as text (``2018-09-15 00:08:16.781204`` or a bare date) as
    TIMESTAMP_NTZ, whatever the session's time zone; timestamps pass through.  Text that is no time
    gives NULL."""
    return value.try_cast("timestamp_ntz")
