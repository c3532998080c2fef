"""Event-time window aggregates: tumbling, hopping, cumulating, early firing.

All windows are epoch aligned and computed on epoch milliseconds. Rows are
expanded to their windows *before* the aggregate, so Spark's partial
(map-side) aggregation collapses them before the shuffle: a hot window or key
costs one partial row per task, not one row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.time import ceil_steps, floor_to, hop_starts


def assign_windows(df: DataFrame, ts: str, size: int, slide: int | None = None,
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add ``start``/``end`` columns; a row lies in ``size // slide`` hopping
    windows (one copy per window) or in exactly one tumbling window."""
    if slide is None or slide == size:
        ws = floor_to(ts, size)
        out = df.withColumn(start, ws)
    else:
        out = df.withColumn(start, F.explode(hop_starts(ts, size, slide)))
    return out.withColumn(end, F.col(start) + F.lit(size))


def window_aggregate(df: DataFrame, ts: str, size: int, aggs: Sequence[Column],
                     keys: Sequence[str] = (), slide: int | None = None) -> DataFrame:
    """``GROUP BY keys, window`` for tumbling (``slide=None``) or hopping
    windows. Rows with a null ``ts`` belong to no window."""
    rows = assign_windows(df.where(F.col(ts).isNotNull()), ts, size, slide)
    return rows.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def cumulate_aggregate(df: DataFrame, ts: str, step: int, max_size: int,
                       value: Column, keys: Sequence[str] = (),
                       out: str = "value") -> DataFrame:
    """Cumulating windows with a decomposable sum.

    Each period ``[k*max_size, (k+1)*max_size)`` reports at every step end
    ``period_start + step*j``; step ``j`` covers the period from its start.
    A step is reported once the period has a row at or before it, so quiet
    steps repeat the running total. Rows are first summed per step (partial
    aggregation), then each step total is copied to the later steps of its
    period (at most ``max_size // step`` copies of an aggregated row).
    """
    n_steps = max_size // step
    per_step = (df.where(F.col(ts).isNotNull())
                .withColumn("window_start", floor_to(ts, max_size))
                .withColumn("__j", F.floor((F.col(ts) - F.col("window_start"))
                                           / F.lit(step)).cast("int") + 1)
                .groupBy(*keys, "window_start", "__j")
                .agg(F.sum(value).alias("__v")))
    spread = per_step.withColumn(
        "__e", F.explode(F.sequence(F.col("__j"), F.lit(n_steps))))
    return (spread.groupBy(*keys, "window_start", "__e")
            .agg(F.sum("__v").alias(out))
            .select(*keys, "window_start",
                    (F.col("window_start") + F.col("__e") * F.lit(step))
                    .alias("window_end"), out))


def cumulate_distinct(df: DataFrame, ts: str, step: int, max_size: int,
                      member: str, keys: Sequence[str] = (),
                      out: str = "distinct") -> DataFrame:
    """Cumulating windows counting distinct non-null ``member`` values.

    A member counts in every step from the first one it appears in, so the
    job finds each member's first step per period (one aggregate keyed by
    period and member, which spreads a hot period over members), counts
    members per first step, and carries the counts forward. Rows with a
    null member still make their steps exist, with nothing added.
    """
    n_steps = max_size // step
    first = (df.where(F.col(ts).isNotNull())
             .withColumn("window_start", floor_to(ts, max_size))
             .withColumn("__j", F.floor((F.col(ts) - F.col("window_start"))
                                        / F.lit(step)).cast("int") + 1)
             .groupBy(*keys, "window_start", member)
             .agg(F.min("__j").alias("__j")))
    per_step = (first.groupBy(*keys, "window_start", "__j")
                .agg(F.count(member).alias("__n")))
    spread = per_step.withColumn(
        "__e", F.explode(F.sequence(F.col("__j"), F.lit(n_steps))))
    return (spread.groupBy(*keys, "window_start", "__e")
            .agg(F.sum("__n").alias(out))
            .select(*keys, "window_start",
                    (F.col("window_start") + F.col("__e") * F.lit(step))
                    .alias("window_end"), out))


def early_firing_counts(df: DataFrame, ts: str, size: int, interval: int,
                        keys: Sequence[str] = ()) -> DataFrame:
    """Counts of tumbling windows reported early every ``interval`` ms.

    For a window with rows, a firing at ``window_start + interval*i``
    (``i = 0 .. size/interval - 1``) reports the rows with ``ts`` at or
    before it and is left out when there are none; the final firing at
    ``window_end`` reports every row and has ``is_final`` true. Counts
    accumulate and never reset.
    """
    n_early = size // interval
    per_fire = (df.where(F.col(ts).isNotNull())
                .withColumn("window_start", floor_to(ts, size))
                # index of the first firing that sees the row (n_early: final)
                .withColumn("__i", ceil_steps(F.col(ts) - F.col("window_start"),
                                              interval).cast("int"))
                .groupBy(*keys, "window_start", "__i")
                .agg(F.count(F.lit(1)).alias("__n")))
    spread = per_fire.withColumn(
        "__f", F.explode(F.sequence(F.col("__i"), F.lit(n_early))))
    return (spread.groupBy(*keys, "window_start", "__f")
            .agg(F.sum("__n").alias("count"))
            .select(*keys, "window_start",
                    (F.col("window_start") + F.lit(size)).alias("window_end"),
                    (F.col("window_start") + F.col("__f") * F.lit(interval))
                    .alias("fire_time"),
                    "count",
                    (F.col("__f") == F.lit(n_early)).alias("is_final")))
