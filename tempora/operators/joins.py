"""Time-bounded joins, co-groups and as-of (versioned) lookups.

``band_join`` pairs rows whose times lie within a band, with or without an
equality key. Written directly the band is a nested-loop join, or, with a
key, an all-pairs comparison inside each key. Here both sides also join on a
time bin as wide as the band: a right row lies in one bin, a left row covers
at most two, so no pair is produced twice and a hot key only meets rows of
nearby bins.

``as_of_join`` attaches to each row the latest version of a versioned table
in force at the row's time, as a running maximum over the merged time line
instead of a range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.time import floor_to
from tempora.operators.prefix import prefix_aggregate


def band_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
              lower: int, upper: int, left_keys: Sequence[str] = (),
              right_keys: Sequence[str] = ()) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal keys and
    ``left_time + lower <= right_time <= left_time + upper`` (both ends
    included). Column names of the two sides must not clash; null times and
    null keys never match.
    """
    if upper < lower:
        raise ValueError("upper must not be below lower")
    width = max(upper - lower, 1)
    lk, rk = list(left_keys), list(right_keys)
    lt, rt = F.col(left_time), F.col(right_time)
    lo_bin = F.floor((lt + F.lit(lower)) / width)
    hi_bin = F.floor((lt + F.lit(upper)) / width)
    left_b = left.withColumn("__lbin", F.explode(F.sequence(lo_bin, hi_bin)))
    right_b = right.withColumn("__rbin", F.floor(rt / width))
    cond = [F.col("__lbin") == F.col("__rbin")]
    cond += [left_b[a] == right_b[b] for a, b in zip(lk, rk)]
    cond += [rt >= lt + F.lit(lower), rt <= lt + F.lit(upper)]
    return left_b.join(right_b, cond, "inner").drop("__lbin", "__rbin")


def cogroup_windows(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    left_time: str, right_time: str, size: int,
                    key: str = "key", left_out: str = "left",
                    right_out: str = "right") -> DataFrame:
    """Co-group two streams per key and tumbling window: one row per
    (key, window) with rows on either side, holding each side's times as a
    sorted array (empty when that side has none). Rows with a null key or
    time are left out."""
    l = left.where(F.col(left_key).isNotNull() & F.col(left_time).isNotNull()) \
        .select(F.col(left_key).alias(key), F.col(left_time).alias("__t"),
                F.lit(0).alias("__side"))
    r = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()) \
        .select(F.col(right_key).alias(key), F.col(right_time).alias("__t"),
                F.lit(1).alias("__side"))
    both = l.unionByName(r).withColumn("window_start", floor_to("__t", size))
    return (both.groupBy(key, "window_start")
            .agg(F.sort_array(F.collect_list(F.when(F.col("__side") == 0, F.col("__t"))))
                 .alias(left_out),
                 F.sort_array(F.collect_list(F.when(F.col("__side") == 1, F.col("__t"))))
                 .alias(right_out))
            .select(key, "window_start",
                    (F.col("window_start") + F.lit(size)).alias("window_end"),
                    left_out, right_out))


def as_of_join(left: DataFrame, versions: DataFrame, left_time: str,
               version_time: str, version_order: Sequence[str],
               version_cols: Sequence[str], out: str = "version", keys: Sequence[str] = (),
               stats_from: DataFrame | None = None) -> DataFrame:
    """Attach to every row of ``left`` (as struct ``out``) the version in
    force at its time: the version with the greatest ``version_order``
    among those with ``version_time <= left_time``; null before the first.

    Both tables are merged on one time line and the latest version is a
    running maximum of ``struct(version_order, version_cols)`` over it, with
    rows at an equal time seeing each other, so versions starting at a row's
    exact time apply. No range join and no broadcast of the version table
    are needed, however many versions there are.

    With ``keys``, columns of both tables, a row sees the versions of its own
    keys only; a null key has no versions. ``stats_from`` may hold cheaper rows
    with the same keys, from which heavy keys are found.
    """
    for key in keys:
        versions = versions.where(F.col(key).isNotNull())
    payload = F.struct(*[F.col(c) for c in version_order],
                       *[F.col(c) for c in version_cols])
    v = versions.where(F.col(version_time).isNotNull()).select(
        *keys, F.col(version_time).alias("__t"), payload.alias("__v"),
        F.lit(True).alias("__is_version"))
    rows = left.select("*", F.col(left_time).alias("__t"),
                       F.lit(None).cast(v.schema["__v"].dataType).alias("__v"),
                       F.lit(False).alias("__is_version"))
    merged = rows.unionByName(v, allowMissingColumns=True)
    timed = merged.where(F.col("__t").isNotNull())
    latest = prefix_aggregate(timed, {out: ("max", F.col("__v"))}, ["__t"], partition_by=keys,
                              frame="range", include_current=True, stats_from=stats_from)
    untimed = rows.where(F.col("__t").isNull()).withColumn(
        out, F.lit(None).cast(v.schema["__v"].dataType))
    return (latest.where(~F.col("__is_version")).unionByName(untimed)
            .drop("__t", "__v", "__is_version"))
