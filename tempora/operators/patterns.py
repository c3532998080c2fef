"""Event-sequence detection per key, as joins, aggregates and running
aggregates instead of a per-key automaton.

Rows of a key are numbered in their matching order (a running count, split
for hot keys by :func:`prefix_aggregate`). Fixed-length patterns of adjacent
rows then become a group-by on ``(key, first position)`` in which every
group has at most ``n`` rows. "Followed by" finds, for each start row, the
first later row of a kind, which is a running minimum over the key's rows
in reverse order. Nothing is collected per key, so a key with a third of
all rows is spread over as many tasks as any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.operators.prefix import prefix_aggregate


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                out: str = "pos") -> DataFrame:
    """1-based position of each row within its key in ``order`` (a total
    order; its first column must be numeric)."""
    return prefix_aggregate(df, {out: ("count", F.lit(1))}, order, partition_by=keys)


def adjacent_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  condition: Column, n: int, fields: Mapping[str, Column],
                  out: str = "rows") -> DataFrame:
    """Every ``n`` adjacent rows of a key (in ``order``) that all satisfy
    ``condition``; runs overlap, so ``n + 1`` such rows in a row give two.

    Returns ``keys``, ``start`` (position of the first row) and ``out``: an
    array of ``n`` structs of ``fields`` in order. Each qualifying row is
    copied to the ``n`` starts it could belong to and grouped on
    ``(key, start)``; a group with ``n`` rows is a match.
    """
    numbered = number_rows(df, keys, order, out="__pos")
    hits = numbered.where(condition).select(
        *keys, "__pos", F.struct(F.col("__pos").alias("__p"),
                                 *[c.alias(k) for k, c in fields.items()]).alias("__r"))
    starts = hits.withColumn("start", F.explode(
        F.sequence(F.col("__pos") - F.lit(n - 1), F.col("__pos"))))
    grouped = (starts.where(F.col("start") >= 1)
               .groupBy(*keys, "start")
               .agg(F.count(F.lit(1)).alias("__n"),
                    F.sort_array(F.collect_list("__r")).alias("__rows")))
    strip = F.transform(F.col("__rows"),
                        lambda r: F.struct(*[r[k].alias(k) for k in fields]))
    return (grouped.where(F.col("__n") == n)
            .select(*keys, "start", strip.alias(out)))


def next_matching(df: DataFrame, keys: Sequence[str], time: str, tiebreak: str,
                  condition: Column, fields: Mapping[str, Column],
                  out: str = "next") -> DataFrame:
    """For each row, ``out``: the first strictly later row of its key (in
    ``(time, tiebreak)`` order) satisfying ``condition``, as a struct of
    ``fields``; null when there is none. Rows in between are skipped
    ("followed by" with relaxed contiguity)."""
    later = df.select("*", (-F.col(time)).alias("__rt"), (-F.col(tiebreak)).alias("__rs"))
    value = F.when(condition, F.struct(F.col(time).alias("__t"), F.col(tiebreak).alias("__s"),
                                       *[c.alias(k) for k, c in fields.items()]))
    found = prefix_aggregate(later, {out: ("min", value)}, ["__rt", "__rs"],
                             partition_by=keys, include_current=False)
    return found.drop("__rt", "__rs")


def streak_alarms(df: DataFrame, keys: Sequence[str], seq: str, is_fail: Column,
                  is_reset: Column, threshold: int, out: str = "streak",
                  start: Column | int = 0) -> DataFrame:
    """A per-key failure streak in ``seq`` order: a failure adds one, a
    reset sets it to zero, other rows leave it. Adds ``out`` (the streak
    after the row) and keeps every row; alarm rows are failures with
    ``out >= threshold``. ``start`` is the streak that a key enters with.

    The streak is the running failure count minus its value at the last
    reset, both running aggregates.
    """
    flagged = df.select("*", is_fail.alias("__f"), is_reset.alias("__r"))
    fails = prefix_aggregate(flagged, {"__nfail": ("sum", F.when(F.col("__f"), 1).otherwise(0))},
                             [seq], partition_by=keys)
    at_reset = prefix_aggregate(fails, {"__nreset": ("max", F.when(F.col("__r"), F.col("__nfail")))},
                                [seq], partition_by=keys, stats_from=flagged)
    return (at_reset.withColumn(out, (F.col("__nfail") - F.coalesce(F.col("__nreset"), -F.lit(start)))
                                .cast("int"))
            .withColumn("__alarm", F.col("__f") & (F.col(out) >= threshold))
            .drop("__nfail", "__nreset", "__r"))
