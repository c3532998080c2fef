"""Running (prefix) aggregates over an ordering, without hot partitions.

Many event operators reduce to "an associative aggregate of every earlier
row": a running total per user, the greatest event time seen before a row
arrived (the watermark), a row's position in its key, the previous row.
Written as a plain ``Window.partitionBy(key).orderBy(...)`` frame, a key
holding a third of all rows is a third of the job in one task, and a frame
with no key at all is the whole job in one task.

``prefix_aggregate`` splits such groups. Rows of a key with more than
``rows_per_bucket`` rows are cut into buckets by range partitioning on the
ordering. Each bucket is evaluated as its own window frame;
the aggregate of all earlier buckets of the key comes from a small table of
bucket totals that is joined back. Keys below the threshold stay one bucket and cost the same
as a plain window. Only sum, count, min and max are allowed, because those
combine across buckets exactly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.session import checkpoint_root, conf_int

ROWS_PER_BUCKET_CONF = "tempora.prefix.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000

_FINAL = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
_RUNNING = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


def _combine(kind: str, prior: Column, within: Column) -> Column:
    if kind == "count":
        return F.coalesce(prior, F.lit(0)) + within
    if kind == "sum":
        return F.when(prior.isNull(), within).when(within.isNull(), prior) \
            .otherwise(prior + within)
    if kind == "min":
        return F.least(prior, within)
    return F.greatest(prior, within)


def prefix_aggregate(
    df: DataFrame,
    aggs: Mapping[str, tuple[str, Column]],
    order: Sequence[str],
    *,
    partition_by: Sequence[str] = (),
    frame: str = "rows",
    include_current: bool = True,
    rows_per_bucket: int | None = None,
    stats_from: DataFrame | None = None,
    split: str = "width",
) -> DataFrame:
    """Add one column per entry of ``aggs``: the aggregate over earlier rows.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    ``sum``, ``count``, ``min``, ``max``. Rows are ordered by ``order``
    (ascending) within ``partition_by``. With ``frame="rows"`` the frame is
    every earlier row (plus the row itself if ``include_current``); the
    ordering should then be total. With ``frame="range"`` the ordering is one
    numeric column and rows with an equal value are all in or all out of
    each other's frame.

    Finding the heavy keys takes one small action. It may count
    ``stats_from`` instead: cheaper rows with the same ``partition_by``
    columns covering ``df``'s rows. With no ``partition_by``,
    ``split="range"`` cuts the rows without counting them first.
    """
    if frame not in ("rows", "range"):
        raise ValueError("frame must be 'rows' or 'range'")
    if frame == "range" and len(order) != 1:
        raise ValueError("a range frame orders by exactly one column")
    for kind, _ in aggs.values():
        if kind not in _RUNNING:
            raise ValueError(f"unsupported prefix aggregate {kind!r}")
    spark = df.sparkSession
    rpb = rows_per_bucket or conf_int(spark, ROWS_PER_BUCKET_CONF,
                                      DEFAULT_ROWS_PER_BUCKET)
    pk = list(partition_by)

    tmp = {name: f"__pa_{i}" for i, name in enumerate(aggs)}
    d = df.select("*", *[c.alias(tmp[name]) for name, (_, c) in aggs.items()])

    # 1. Decide the buckets: one per light key, several per heavy key. Heavy
    #    keys are cut where Spark's range partitioning cuts their ordering, so
    #    a far-off value cannot leave all others in one bucket. The partition
    #    a row lands in is its bucket; as totals and frames must see the same
    #    assignment, those rows are written once to the checkpoint folder.
    def cut(rows: DataFrame, n: int) -> DataFrame:
        checkpoint_root(spark)
        return (rows.repartitionByRange(n, *pk, *order)
                .withColumn("__pa_b", F.spark_partition_id().cast("bigint"))
                .checkpoint(eager=True))

    split_rows = False
    sizing = stats_from if stats_from is not None else d
    if pk:
        heavy = (sizing.groupBy(*pk).agg(F.count(F.lit(1)).alias("__pa_n"))
                 .where(F.col("__pa_n") > rpb)
                 .select(*[F.col(k).alias(f"__pa_k{i}") for i, k in enumerate(pk)], "__pa_n"))
        n_buckets = heavy.agg(F.sum(F.ceil(F.col("__pa_n") / F.lit(rpb)))).first()[0]
        whole = F.lit(-1).cast("bigint").alias("__pa_b")
        if n_buckets:
            split_rows = True
            cond = [d[k].eqNullSafe(heavy[f"__pa_k{i}"]) for i, k in enumerate(pk)]
            columns = d.columns
            d = (d.join(heavy, cond, "left_anti").select(*columns, whole)
                 .unionByName(cut(d.join(heavy, cond, "left_semi").select(*columns), int(n_buckets))))
        else:
            d = d.select("*", whole)
    elif split == "range" or sizing.count() > rpb:
        split_rows = True
        n = conf_int(spark, "spark.sql.shuffle.partitions", 200)
        d = cut(d, n if split == "range" else max(n, math.ceil(sizing.count() / rpb)))
    else:
        d = d.withColumn("__pa_b", F.lit(0).cast("bigint"))

    bucketed = d

    # 2. The frame inside each bucket.
    w = Window.partitionBy(*pk, "__pa_b").orderBy(*order)
    end = 0 if include_current else -1
    w = (w.rowsBetween(Window.unboundedPreceding, end) if frame == "rows"
         else w.rangeBetween(Window.unboundedPreceding, end))
    d = d.select("*", *[_RUNNING[kind](F.col(tmp[name])).over(w)
                        .alias(f"{tmp[name]}_w")
                        for name, (kind, _) in aggs.items()])

    if not split_rows:
        out = d.select("*", *[F.col(f"{tmp[name]}_w").alias(name)
                              for name in aggs])
    else:
        # 3. Totals of all earlier buckets of the same key.
        src = bucketed if not pk else bucketed.where("__pa_b >= 0")
        tot = src.groupBy(*pk, "__pa_b").agg(
            *[_RUNNING[kind](F.col(tmp[name])).alias(tmp[name])
              for name, (kind, _) in aggs.items()])
        wb = (Window.partitionBy(*pk).orderBy("__pa_b")
              .rowsBetween(Window.unboundedPreceding, -1))
        prior = tot.select(
            *[F.col(k).alias(f"__pa_k{i}") for i, k in enumerate(pk)],
            F.col("__pa_b").alias("__pa_pb"),
            *[_FINAL[kind](F.col(tmp[name])).over(wb).alias(f"{tmp[name]}_p")
              for name, (kind, _) in aggs.items()])
        cond = [F.col("__pa_b") == F.col("__pa_pb")] + [
            d[k].eqNullSafe(prior[f"__pa_k{i}"]) for i, k in enumerate(pk)]
        d = d.join(prior, cond, "left")
        out = d.select("*", *[
            _combine(kind, F.col(f"{tmp[name]}_p"), F.col(f"{tmp[name]}_w"))
            .alias(name) for name, (kind, _) in aggs.items()])

    helper = [c for c in out.columns if c.startswith("__pa_")]
    return out.drop(*helper)
