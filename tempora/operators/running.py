"""Keyed running state in arrival order, built on prefix aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.operators.prefix import prefix_aggregate


def weighted_quotient(sum_sw: str, sum_w: str) -> Column:
    """``sum_sw DIV sum_w`` in 64-bit integers, truncated toward zero, null
    when the weights sum to zero."""
    return F.expr(f"CASE WHEN `{sum_w}` = 0 THEN NULL ELSE `{sum_sw}` DIV `{sum_w}` END")


def expiring_count(df: DataFrame, keys: Sequence[str], seq: str, ts: str,
                   ttl: int, out: str = "count") -> DataFrame:
    """A per-key counter of rows (in ``seq`` order) that starts again at 1
    when a row comes ``ttl`` or more after the key's previous row. A row
    earlier than the previous one (a late row) never expires the counter.

    Equivalent to a keyed state with a time-to-live refreshed on every
    access, evaluated on event time so the result is repeatable. The
    previous row and the row's position are running aggregates; a second
    running maximum finds the position of the last reset.
    """
    step1 = prefix_aggregate(
        df, {"__prev": ("max", F.struct(F.col(seq).alias("s"), F.col(ts).alias("t"))),
             "__pos0": ("count", F.lit(1))},
        [seq], partition_by=keys, include_current=False)
    flagged = (step1.withColumn("__pos", F.col("__pos0") + 1)
               .withColumn("__reset", F.col("__prev").isNull()
                           | (F.col(ts) - F.col("__prev.t") >= F.lit(ttl))))
    step2 = prefix_aggregate(
        flagged, {"__last": ("max", F.when(F.col("__reset"), F.col("__pos")))},
        [seq], partition_by=keys, stats_from=df)
    return (step2.withColumn(out, (F.col("__pos") - F.col("__last") + 1).cast("bigint"))
            .drop("__prev", "__pos0", "__pos", "__reset", "__last"))
