"""Timestamp arithmetic with microsecond precision, independent of time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bin(
    timestamp: Column, width: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the bin index of ``timestamp + offset``. Bin 0 starts at the Unix epoch."""
    if to_micros(width) <= 0:
        raise ValueError(f"a bin needs a positive width, got {width}")
    epoch_us = F.unix_micros(timestamp) + to_micros(offset)
    width_us = F.lit(to_micros(width))
    return F.call_function("div", epoch_us - F.pmod(epoch_us, width_us), width_us)
