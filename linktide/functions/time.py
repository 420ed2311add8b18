"""UTC date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return a timestamp's bucket index, counting buckets of ``width`` from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    width_micros = F.lit(to_micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def exceeds_time_gap(
    later: Column | str, earlier: Column | str, max_gap: timedelta
) -> Column:
    """Check whether ``later`` is strictly more than ``max_gap`` after ``earlier``."""
    return F.unix_micros(later) - F.unix_micros(earlier) > to_micros(max_gap)
