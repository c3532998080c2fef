"""Window frames over a whole table, with no partition key.

``SUM(x) OVER (ORDER BY ts ...)`` with no ``PARTITION BY`` is, as written, a
single-task job. These operators give the same answers on any number of
tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.operators.prefix import prefix_aggregate


def trailing_time_sum(df: DataFrame, ts: str, value: str, span: int,
                      out: str = "sum", bucket_ms: int = 60_000) -> DataFrame:
    """For every row, the sum of ``value`` over all rows with
    ``ts - span <= ts' <= ts`` (both ends included, ties included).

    Rows are summed per distinct timestamp first, so a hot instant is one
    row. Distinct timestamps are cut into ``bucket_ms`` buckets (at least
    ``span`` wide, so at most ``bucket_ms`` timestamps each); the last
    ``span`` ms of every bucket are copied into the next one, each bucket
    runs a range frame, the copies are dropped and the per-instant sums are
    joined back to the rows.
    """
    width = max(bucket_ms, span)
    per_ts = (df.where(F.col(ts).isNotNull()).groupBy(ts)
              .agg(F.sum(value).alias("__s")))
    home = F.floor(F.col(ts) / width)
    in_tail = F.pmod(F.col(ts), F.lit(width)) >= width - span
    # Each instant goes to its own bucket and, if in the last `span` ms of
    # it, also to the next one.
    spread = per_ts.select(ts, "__s", home.alias("__home"), F.explode(
        F.sequence(home, home + F.when(in_tail, 1).otherwise(0))).alias("__b"))
    w = Window.partitionBy("__b").orderBy(ts).rangeBetween(-span, 0)
    framed = (spread.withColumn(out, F.sum("__s").over(w))
              .where(F.col("__b") == F.col("__home")).select(ts, out))
    return df.where(F.col(ts).isNotNull()).join(framed, ts)


def with_previous_row(df: DataFrame, order: Sequence[str],
                      carry: Mapping[str, Column], out: str = "prev") -> DataFrame:
    """Add a struct column ``out`` holding the ``carry`` fields of the row
    just before each row in the total order ``order`` (null for the first).

    The previous row is the greatest ordering key below the row's own, a
    running maximum, so it is computed with :func:`prefix_aggregate` over
    range partitions of the ordering and needs no single-task frame. Exact
    copies of a row are adjacent, each seeing the one before it.
    """
    key = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                   *[c.alias(name) for name, c in carry.items()])
    return prefix_aggregate(df, {out: ("max", key)}, order,
                            include_current=False, split="range")


def with_previous_distinct(df: DataFrame, order: Sequence[str], carry: Mapping[str, Column],
                           out: str = "prev", chunk: int = 1_000_000) -> DataFrame:
    """:func:`with_previous_row` for rows that are equal whenever their
    ``order`` values are (copies): copies collapse to one row with a count,
    previous rows are found among distinct rows, and the copies come back:
    the first sees the previous distinct row, every later one its twin.

    Only ``order`` columns and the ``carry`` fields survive. Copies are
    regenerated in chunks of ``chunk`` spread over tasks, so a group of
    copies holding a large share of the table is not rebuilt by one task.
    """
    fields = {name: c for name, c in carry.items()}
    distinct = (df.groupBy(*order)
                .agg(*[F.first(c).alias(f"__c_{n}") for n, c in fields.items()],
                     F.count(F.lit(1)).alias("__copies")))
    renamed = {n: F.col(f"__c_{n}") for n in fields}
    prev = with_previous_row(distinct, order, renamed, out="__prev")
    self_struct = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                           *[F.col(f"__c_{n}").alias(n) for n in fields])
    # Rows with up to `chunk` copies expand where they are; larger groups
    # are cut into chunks that a shuffle spreads over tasks first.
    small = prev.where(F.col("__copies") <= chunk).withColumn("__chunk", F.lit(0).cast("bigint"))
    n_chunks = F.floor((F.col("__copies") - 1) / F.lit(chunk))
    big = (prev.where(F.col("__copies") > chunk)
           .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks)))
           .repartition(*order, "__chunk"))
    first = F.col("__chunk") * F.lit(chunk) + 1
    last = F.least(F.col("__copies"), (F.col("__chunk") + 1) * F.lit(chunk))
    copies = small.unionByName(big).withColumn("__k", F.explode(F.sequence(first, last)))
    extra = [F.col(f"__c_{n}").alias(n) for n in fields if n not in order]
    return copies.select(*order, *extra,
                         F.when(F.col("__k") == 1, F.col("__prev"))
                         .otherwise(self_struct).alias(out))
