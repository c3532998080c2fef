"""Late-data jobs on the click stream: watermark audit, late rows routed to
a side table, window revisions for accepted late rows, lateness reports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.time import floor_to
from tempora.operators.lateness import max_time_before, with_arrival
from tempora.operators.prefix import prefix_aggregate
from tempora.operators.topn import top_n_per_group
from tempora.session import workspace
from tempora.sources.sinks import stored
from tempora.sources.tables import read_table


def _timed_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "web_events").where(F.col("timestamp").isNotNull())


# --- watermark audit --------------------------------------------------------

def audited_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every click: the ascending watermark it met and whether it was
    late (``timestamp <= watermark``)."""
    rows = read_table(spark, sf_dir, "web_events").select("id", "seq", "timestamp")
    marked = max_time_before(rows)
    wm = F.col("max_before") - F.lit(1)
    return marked.select(
        "id", "seq", "timestamp", wm.alias("watermark"),
        F.when(F.col("timestamp").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("max_before").isNull(), F.lit(False))
        .otherwise(F.col("timestamp") <= wm).alias("is_late"))


def watermark_audit(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """The audit of :func:`audited_clicks`, written to ``target`` (a new folder of
    the workspace if there is none)."""
    return stored(audited_clicks(spark, sf_dir), target or workspace(spark, "watermark_audit"))


WATERMARK_AUDIT_SQL = """
SELECT id, seq, timestamp, m - 1 AS watermark,
       CASE WHEN timestamp IS NULL THEN NULL WHEN m IS NULL THEN false
            ELSE timestamp <= m - 1 END AS is_late
FROM (SELECT *, max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING) AS m FROM web_events)
"""


def lateness_report_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hour of event time: rows, rows behind the watermark, worst lag."""
    marked = max_time_before(_timed_clicks(spark, sf_dir).select("seq", "timestamp"))
    late = F.col("max_before").isNotNull() & (F.col("timestamp") < F.col("max_before"))
    return (marked.groupBy(floor_to("timestamp", 3_600_000).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, F.lit(1))).alias("late_rows"),
                 F.max(F.when(late, F.col("max_before") - F.col("timestamp")))
                 .alias("max_lag")))


LATENESS_REPORT_PER_HOUR_SQL = """
SELECT (timestamp // 3600000) * 3600000 AS hour_start, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE m IS NOT NULL AND timestamp < m)::BIGINT AS late_rows,
       max(m - timestamp) FILTER (WHERE m IS NOT NULL AND timestamp < m) AS max_lag
FROM (SELECT *, max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING) AS m
      FROM web_events WHERE timestamp IS NOT NULL)
GROUP BY timestamp // 3600000
"""


# --- late rows to a side output ---------------------------------------------

class SplitResult(NamedTuple):
    counts: DataFrame
    late_rows: DataFrame


def split_late_clicks(spark: SparkSession, sf_dir: str, size: int = 10_000,
                      delay: int = 0, lateness: int = 0) -> SplitResult:
    """Count clicks per user and tumbling window, routing rows whose window
    the watermark (``max_before - delay``) had already passed to a side
    output, unchanged."""
    rows = _timed_clicks(spark, sf_dir)
    marked = with_arrival(rows, size, delay, lateness)
    counts = (marked.where("arrival != 'too_late' and user is not null")
              .groupBy("user", "window_start", "window_end")
              .agg(F.count(F.lit(1)).alias("count")))
    late = marked.where("arrival = 'too_late'").select(*rows.columns)
    return SplitResult(counts, late)


def late_rows_side_output(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Clicks per user in 10 s windows, written to ``target/counts``. Rows that
    came after their window closed go unchanged to ``target/late_rows``."""
    target = target or workspace(spark, "late_rows_side_output")
    split = split_late_clicks(spark, sf_dir)
    stored(split.late_rows, f"{target}/late_rows")
    return stored(split.counts, f"{target}/counts")


LATE_ROWS_SIDE_OUTPUT_SQL = """
SELECT "user", ws AS window_start, ws + 10000 AS window_end, count(*)::BIGINT AS count
FROM (SELECT *, (timestamp // 10000) * 10000 AS ws,
             max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                                  AND 1 PRECEDING) AS m
      FROM web_events WHERE timestamp IS NOT NULL)
WHERE "user" IS NOT NULL AND (m IS NULL OR ws + 10000 > m)
GROUP BY "user", ws
"""


# --- revisions for accepted late rows ---------------------------------------

class RevisionResult(NamedTuple):
    revisions: DataFrame
    too_late: DataFrame


def window_revisions(spark: SparkSession, sf_dir: str, size: int = 20_000,
                     delay: int = 10_000, lateness: int = 20_000) -> RevisionResult:
    """Per URL and tumbling window: revision 0 with the on-time count, then
    one revision per accepted late row (in arrival order) with the count so
    far. Rows past the allowed lateness are returned apart, unchanged."""
    rows = _timed_clicks(spark, sf_dir)
    marked = with_arrival(rows, size, delay, lateness)
    key = ["url", "window_start"]
    keyed = marked.where("url is not null")
    on_time = keyed.where("arrival = 'on_time'").groupBy(*key).agg(F.count(F.lit(1)).alias("on_time"))
    late = stored(keyed.where("arrival = 'late_accepted'").select(*key, "seq"), workspace(spark, "late-clicks"))
    late = prefix_aggregate(late, {"revision": ("count", F.lit(1))}, ["seq"], partition_by=key)
    # One join serves both kinds of revision, so the counts are shuffled once: the first
    # late row of a window also brings out its revision 0.
    first = F.when(F.coalesce("revision", F.lit(1)) == 1, F.struct(F.lit(0).alias("revision"), F.col("on_time").alias("count")))
    later = F.when(F.col("revision").isNotNull(), F.struct(
        F.col("revision").cast("int").alias("revision"), (F.coalesce("on_time", F.lit(0)) + F.col("revision")).alias("count")))
    revisions = (on_time.join(late, key, "full").select(*key, F.inline(F.array_compact(F.array(first, later))))
                 .where("count is not null")
                 .select(*key, (F.col("window_start") + size).alias("window_end"), "revision", "count"))
    return RevisionResult(revisions, marked.where("arrival = 'too_late'").select(*rows.columns))


def late_data_revisions(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Views per URL in 20 s windows (10 s delay, 20 s allowed lateness),
    re-emitted once per accepted late row and written to ``target/revisions``.
    Rows past the allowed lateness go unchanged to ``target/too_late``."""
    target = target or workspace(spark, "late_data_revisions")
    result = window_revisions(spark, sf_dir)
    stored(result.too_late, f"{target}/too_late")
    return stored(result.revisions, f"{target}/revisions")


LATE_DATA_REVISIONS_SQL = """
WITH r AS (
  SELECT *, (timestamp // 20000) * 20000 AS ws, (timestamp // 20000) * 20000 + 20000 AS we,
         max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                              AND 1 PRECEDING) - 10000 AS w
  FROM web_events WHERE timestamp IS NOT NULL),
c AS (SELECT *, CASE WHEN w IS NULL OR we > w THEN 0 WHEN w < we + 20000 THEN 1 ELSE 2 END AS k
      FROM r WHERE url IS NOT NULL),
o AS (SELECT url, ws, count(*) FILTER (WHERE k = 0) AS n_on FROM c WHERE k < 2 GROUP BY url, ws)
SELECT url, ws AS window_start, ws + 20000 AS window_end, 0 AS revision, n_on::BIGINT AS count
FROM o WHERE n_on > 0
UNION ALL
SELECT c.url, c.ws, c.ws + 20000, (row_number() OVER (PARTITION BY c.url, c.ws ORDER BY c.seq))::INTEGER,
       (o.n_on + row_number() OVER (PARTITION BY c.url, c.ws ORDER BY c.seq))::BIGINT
FROM c JOIN o ON o.url = c.url AND o.ws = c.ws WHERE c.k = 1
"""


# --- rankings re-issued for accepted late rows --------------------------------

def ranking_revisions(spark: SparkSession, sf_dir: str, size: int = 10_000,
                      slide: int = 5_000, delay: int = 10_000, lateness: int = 20_000,
                      ) -> DataFrame:
    """Top-2 URLs of every sliding window, re-issued after each accepted
    late row.

    Revision 0 ranks the on-time rows; every accepted late row of a window
    (in arrival order) adds one to its URL's count and re-issues the top 2
    as the next revision. Ties rank the smaller URL first.

    Counts only grow, so with ``x`` the new (count, url) entry of revision
    ``r`` the leader is a running best of all entries, and the runner-up
    follows ``second' = second`` if ``x`` is the leader's URL, else
    ``best(second, worst(leader, x))``: a running best of per-revision
    contributions. Both are running aggregates per window, so a window with
    many late rows is spread over tasks like any other.
    """
    # Rows without a URL still move the watermark, so they are left out after it.
    clicks = with_arrival(_timed_clicks(spark, sf_dir).select("seq", "timestamp", "url"), size, delay, lateness, slide)
    key = ["window_start", "url"]
    pairs = clicks.where("url is not null")
    on_time = stored(pairs.where("arrival = 'on_time'").groupBy(*key).agg(F.count(F.lit(1)).alias("on_time")),
                     workspace(spark, "window-counts"))
    late = stored(pairs.where("arrival = 'late_accepted'").select(*key, "seq"), workspace(spark, "late-clicks"))
    # Revision of each late row within its window, and its URL's late count so far.
    counted = prefix_aggregate(late, {"revision": ("count", F.lit(1))}, ["seq"],
                               partition_by=["window_start"], stats_from=late)
    counted = prefix_aggregate(counted, {"late": ("count", F.lit(1))}, ["seq"], partition_by=key, stats_from=late)
    known = on_time.join(late.select(*key).distinct(), key, "left_semi")
    entry = F.struct((-(F.coalesce("on_time", F.lit(0)) + F.col("late"))).alias("neg"), F.col("url").alias("url"))
    later = counted.join(known, key, "left").select("window_start", "revision", entry.alias("entry"))
    # Revision 0 holds the two best on-time URLs (others can never rise into the
    # top two, since their counts stay fixed).
    best = F.struct((-F.col("on_time")).alias("neg"), F.col("url").alias("url"))
    first = (top_n_per_group(on_time, ["window_start"], [F.col("on_time").desc(), F.col("url")], 2)
             .groupBy("window_start").agg(F.lit(0).cast("bigint").alias("revision"), F.min(best).alias("entry"),
                                          F.max(F.when(F.col("rank") == 2, best)).alias("runner_up")))
    entries = stored(first.unionByName(later, allowMissingColumns=True), workspace(spark, "ranking-entries"))
    leader = prefix_aggregate(entries, {"top_before": ("min", F.col("entry"))}, ["revision"],
                              partition_by=["window_start"], include_current=False, stats_from=entries)
    beaten = F.when(F.col("top_before.url") != F.col("entry.url"), F.greatest("top_before", "entry"))
    issued = prefix_aggregate(leader.withColumn("beaten", F.coalesce("runner_up", beaten)),
                              {"second": ("min", F.col("beaten"))}, ["revision"],
                              partition_by=["window_start"], stats_from=entries)
    top = F.least("top_before", "entry")
    ranked = issued.select("window_start", "revision", F.posexplode(F.array_compact(
        F.array(top, F.col("second")))).alias("__r", "__e"))
    return ranked.select("window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                         F.col("revision").cast("int"), (F.col("__r") + 1).cast("int").alias("rank"),
                         F.col("__e.url").alias("url"), (-F.col("__e.neg")).alias("count"))


def top_urls_with_late_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top-2 URLs per 10 s window sliding by 5 s (10 s delay, 20 s allowed
    lateness), re-issued after every accepted late row."""
    return ranking_revisions(spark, sf_dir)
