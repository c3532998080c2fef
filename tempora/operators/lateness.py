"""Watermarks and late data, decided from the data rather than from timing.

A streaming engine advances its watermark as rows arrive; a row is late
when its window closed before it came. Here arrival order is an explicit
``seq`` column, and the watermark a row meets is derived from the greatest
event time among rows that arrived before it. The answer therefore does not
depend on how arrival was cut into micro-batches, and batch and streaming
runs agree.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.time import floor_to, hop_starts
from tempora.operators.prefix import prefix_aggregate
from tempora.operators.windows import assign_windows
from tempora.session import workspace
from tempora.sources.sinks import stored

#: Stands before every arrival number.
FIRST = -(1 << 63)


def max_time_before(df: DataFrame, ts: str = "timestamp", seq: str = "seq",
                    out: str = "max_before") -> DataFrame:
    """Add ``out``: the greatest non-null ``ts`` among rows with a strictly
    smaller ``seq`` (null when there is none). Rows sharing a ``seq`` do not
    see each other.

    The running maximum is taken over one row per ``seq`` (copies collapse
    in a partial aggregate first, so a group of copies never lands in one
    frame), split into ``seq`` buckets by :func:`prefix_aggregate`, and
    joined back to the rows on ``seq``.
    """
    per_seq = df.groupBy(seq).agg(F.max(ts).alias("__t"))
    marks = prefix_aggregate(per_seq, {out: ("max", F.col("__t"))}, [seq],
                             frame="range", include_current=False,
                             stats_from=df.select(seq)).drop("__t")
    return df.join(marks, seq)


def classify_lateness(window_end, watermark, allowed_lateness: int):
    """``'on_time'``, ``'late_accepted'`` or ``'too_late'`` for a row whose
    window ends at ``window_end`` when the watermark is ``watermark``.

    A window accepts rows until the watermark passes its end; with allowed
    lateness it keeps accepting (and re-firing) until the watermark passes
    ``end + lateness``. A null watermark (nothing seen yet) is on time.
    """
    e, w = F.col(window_end), F.col(watermark)
    return (F.when(w.isNull() | (e > w), F.lit("on_time"))
            .when(w < e + F.lit(allowed_lateness), F.lit("late_accepted"))
            .otherwise(F.lit("too_late")))


def window_closings(rows: DataFrame, size: int, slide: int, delay: int, lateness: int,
                    before: int | None = None, folder: str | None = None) -> DataFrame:
    """For every window that ``rows`` (``timestamp``, ``seq``) lie in: ``closed_by``, the ``seq``
    of the first row whose event time took the watermark past the window's end, and
    ``ended_by``, that of the first to take it past ``end + lateness`` (null if none did).
    ``before`` is the greatest event time that came before all of them. The table is written
    to the new folder ``folder``, or one of the workspace.

    All bounds are multiples of one step, so the rows are first summed to one per step of
    event time; what follows grows with the time that they span, not with the rows."""
    folder = folder or workspace(rows.sparkSession, "window-closings")
    step = gcd(size, slide, delay, lateness)
    arrived = F.coalesce("seq", F.lit(FIRST)).alias("seq")
    steps = (rows.where(F.col("timestamp").isNotNull()).select(floor_to("timestamp", step).alias("time"), arrived)
             .groupBy("time").agg(F.min("seq").alias("seq")))
    steps = stored(steps, f"{folder}/steps")
    windows = steps.select(F.explode(hop_starts("time", size, slide)).alias("window_start")).distinct()
    asked = windows.select("window_start", F.explode(F.array(F.lit(0), F.lit(lateness))).alias("extra")).select(
        (F.col("window_start") + size + delay + F.col("extra")).alias("time"), "window_start", "extra")
    if before is not None:
        mark = rows.sparkSession.range(1).select(F.lit(before - before % step).alias("time"), F.lit(FIRST).alias("seq"))
        steps = steps.unionByName(mark)
    line = steps.unionByName(asked, allowMissingColumns=True).withColumn("back", -F.col("time"))
    found = prefix_aggregate(line, {"reached_by": ("min", F.col("seq"))}, ["back"], frame="range")
    closings = found.where("window_start is not null").groupBy("window_start").agg(
        F.min(F.when(F.col("extra") == 0, F.col("reached_by"))).alias("closed_by"),
        F.min(F.when(F.col("extra") == lateness, F.col("reached_by"))).alias("ended_by"))
    # Read from files, it has a known size: a small one is sent to the rows, which then need no shuffle.
    return stored(closings, f"{folder}/closings")


def with_arrival(rows: DataFrame, size: int, delay: int, lateness: int, slide: int | None = None,
                 before: int | None = None, folder: str | None = None) -> DataFrame:
    """Put ``rows`` (``timestamp``, ``seq``, ...) in their windows and add ``arrival``:
    ``on_time``, ``late_accepted`` or ``too_late``, as :func:`classify_lateness` does with
    the watermark that a row met, but without working it out for each row."""
    closings = window_closings(rows.select("timestamp", "seq"), size, slide or size, delay, lateness, before, folder)
    placed = assign_windows(rows.where(F.col("timestamp").isNotNull() & F.col("seq").isNotNull()), "timestamp", size, slide)
    arrival = (F.when(F.col("closed_by").isNull() | (F.col("seq") <= F.col("closed_by")), "on_time")
               .when(F.col("ended_by").isNull() | (F.col("seq") <= F.col("ended_by")), "late_accepted").otherwise("too_late"))
    return placed.join(closings, "window_start").withColumn("arrival", arrival).drop("closed_by", "ended_by")
