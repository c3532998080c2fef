"""Epoch-millisecond window arithmetic.

Event time stays a ``BIGINT`` of epoch milliseconds through the jobs; window
bounds are plain integer arithmetic, aligned to the epoch, so they stay
inside whole-stage code generation and need no time-zone handling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_to(ts, size: int) -> Column:
    """Start of the epoch-aligned ``size`` ms bucket holding ``ts``."""
    ts = _c(ts)
    return ts - F.pmod(ts, F.lit(size))


def ceil_steps(delta, step: int) -> Column:
    """``ceil(delta / step)`` for a non-negative integer ``delta``."""
    delta = _c(delta)
    return F.floor((delta + F.lit(step - 1)) / F.lit(step))


def hop_starts(ts, size: int, slide: int) -> Column:
    """Array of the starts of every ``size`` ms window, one every ``slide``
    ms since the epoch, with ``start <= ts < start + size``."""
    ts = _c(ts)
    last = floor_to(ts, slide)
    first = floor_to(ts - F.lit(size), slide) + F.lit(slide)
    return F.sequence(first, last, F.lit(slide).cast("bigint"))


def millis_to_timestamp(ts) -> Column:
    return F.timestamp_millis(_c(ts))


def hour_start(ts) -> Column:
    return floor_to(ts, 3_600_000)
