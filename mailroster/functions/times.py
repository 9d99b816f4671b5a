"""Date and local timestamp arithmetic, independent of the session and system time zones."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    lit,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    when,
)

from mailroster.schemas import LOCAL_TIME


def local_time(value: date | str) -> Column:
    """Return a local timestamp literal. A date is interpreted as midnight."""
    return lit(str(value)).cast(LOCAL_TIME)


def add_months(start: date, months: int) -> date:
    """Shift a date forward or back by ``months``, clamping to the last day of the target month."""
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )


def month_start(ts_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(ts_col), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the duration from ``start`` to ``end``, rounded down to whole seconds."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def epoch_seconds(ts: Column, zone: str = "UTC") -> Column:
    """Convert a local timestamp in ``zone`` to epoch seconds.

    Timestamps in a DST gap or overlap use the UTC offset in effect before the transition.
    """
    return seconds_between(local_time("1970-01-01"), _convert_timezone(ts, zone, "UTC"))


def as_instant(ts: Column) -> Column:
    """Interpret a local timestamp as UTC and convert it to the timestamp type that watermarks require."""
    return timestamp_seconds((ts - local_time("1970-01-01")).cast("decimal(18,6)"))


def as_local_time(instant: Column) -> Column:
    """Convert an instant back to a local timestamp. This is the inverse of ``as_instant``."""
    return local_time("1970-01-01") + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        instant
    )


def classify_local_time(ts: Column, zone: str) -> Column:
    """Classify a local timestamp in ``zone`` as 'skipped' (DST gap), 'repeated' (DST overlap) or 'normal'."""
    utc_ts = _convert_timezone(ts, zone, "UTC")
    next_day = utc_ts + expr("INTERVAL 1 DAY")
    alternate_utc_ts = ts - (_convert_timezone(next_day, "UTC", zone) - next_day)
    return (
        when(_convert_timezone(utc_ts, "UTC", zone) != ts, "skipped")
        .when(
            (alternate_utc_ts != utc_ts)
            & (_convert_timezone(alternate_utc_ts, "UTC", zone) == ts),
            "repeated",
        )
        .when(ts.isNotNull(), "normal")
    )


def _convert_timezone(ts: Column, source_zone: str, target_zone: str) -> Column:
    return (
        ts
        if source_zone == target_zone
        else convert_timezone(lit(source_zone), lit(target_zone), ts)
    )
