"""Jobs over the click stream (``web_events``): window metrics, rankings,
frames, routing and projections.

Every job reads the table with its declared schema and returns a DataFrame;
``tempora.sources.sinks`` and ``tempora.jobs`` write any of them to a table. The ``*_SQL`` constants
state the same result in plain SQL over views named like the tables; the
test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.strings import code_points
from tempora.functions.time import floor_to
from tempora.operators.frames import trailing_time_sum, with_previous_distinct
from tempora.operators.topn import top_n, top_n_per_group
from tempora.operators.windows import (cumulate_aggregate, cumulate_distinct,
                                       early_firing_counts, window_aggregate)
from tempora.session import workspace
from tempora.sources.sinks import stored
from tempora.sources.tables import read_table


def _clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "web_events")


def _views(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _clicks(spark, sf_dir).where(
        F.col("timestamp").isNotNull() & F.col("url").isNotNull())


# --- per-URL window counts --------------------------------------------------

def url_view_count_sliding(spark: SparkSession, sf_dir: str,
                           target: str | None = None) -> DataFrame:
    """Views per URL in 10 s windows sliding every 5 s, written to ``target``
    (a new folder of the workspace if there is none)."""
    counts = window_aggregate(_views(spark, sf_dir).select("url", "timestamp"),
                              "timestamp", 10_000, [F.count(F.lit(1)).alias("count")],
                              keys=["url"], slide=5_000)
    return stored(counts.select("url", "count", "window_start", "window_end"),
                  target or workspace(spark, "url_view_count_sliding"))


URL_VIEW_COUNT_SLIDING_SQL = """
SELECT url, count(*)::BIGINT AS count, ws AS window_start, ws + 10000 AS window_end
FROM (SELECT url, (timestamp // 5000) * 5000 - k * 5000 AS ws
      FROM web_events, (VALUES (0), (1)) AS t(k)
      WHERE timestamp IS NOT NULL AND url IS NOT NULL)
GROUP BY url, ws
"""


def tumbling_view_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views per URL in 10 s tumbling windows."""
    counts = window_aggregate(_views(spark, sf_dir).select("url", "timestamp"),
                              "timestamp", 10_000, [F.count(F.lit(1)).alias("count")],
                              keys=["url"])
    return counts.select("url", "count", "window_start", "window_end")


def url_view_count_tumbling(spark: SparkSession, sf_dir: str,
                            target: str | None = None) -> DataFrame:
    """Views per URL in 10 s tumbling windows, written like the sliding ones."""
    return stored(tumbling_view_counts(spark, sf_dir), target or workspace(spark, "url_view_count_tumbling"))


URL_VIEW_COUNT_TUMBLING_SQL = """
SELECT url, count(*)::BIGINT AS count, (timestamp // 10000) * 10000 AS window_start,
       (timestamp // 10000) * 10000 + 10000 AS window_end
FROM web_events WHERE timestamp IS NOT NULL AND url IS NOT NULL
GROUP BY url, timestamp // 10000
"""


# --- whole-stream window metrics --------------------------------------------

def unique_visitors_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct users per 10 s tumbling window."""
    out = window_aggregate(_clicks(spark, sf_dir).select("user", "timestamp"),
                           "timestamp", 10_000,
                           [F.count_distinct("user").alias("visitors")])
    return out.select("window_start", "window_end", "visitors")


UNIQUE_VISITORS_PER_WINDOW_SQL = """
SELECT (timestamp // 10000) * 10000 AS window_start,
       (timestamp // 10000) * 10000 + 10000 AS window_end,
       count(DISTINCT "user")::BIGINT AS visitors
FROM web_events WHERE timestamp IS NOT NULL
GROUP BY timestamp // 10000
"""


def views_per_visitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views, distinct visitors and their ratio per 10 s window."""
    out = window_aggregate(_clicks(spark, sf_dir).select("user", "timestamp"),
                           "timestamp", 10_000,
                           [F.count(F.lit(1)).alias("views"),
                            F.count_distinct("user").alias("visitors")])
    return out.select("window_start", "window_end", "views", "visitors",
                      (F.col("views") / F.nullif(F.col("visitors"), F.lit(0)))
                      .cast("double").alias("views_per_visitor"))


VIEWS_PER_VISITOR_SQL = """
SELECT window_start, window_end, views, visitors,
       CASE WHEN visitors = 0 THEN NULL ELSE views::DOUBLE / visitors END AS views_per_visitor
FROM (SELECT (timestamp // 10000) * 10000 AS window_start,
             (timestamp // 10000) * 10000 + 10000 AS window_end,
             count(*)::BIGINT AS views, count(DISTINCT "user")::BIGINT AS visitors
      FROM web_events WHERE timestamp IS NOT NULL GROUP BY timestamp // 10000)
"""


def early_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """20 s window counts per URL fired every 5 s and once at the end."""
    out = early_firing_counts(_views(spark, sf_dir).select("url", "timestamp"),
                              "timestamp", 20_000, 5_000, keys=["url"])
    return out.select("url", "window_start", "window_end", "fire_time",
                      "count", "is_final")


EARLY_WINDOW_COUNTS_SQL = """
WITH v AS (SELECT url, timestamp, (timestamp // 20000) * 20000 AS ws
           FROM web_events WHERE timestamp IS NOT NULL AND url IS NOT NULL),
fires AS (SELECT DISTINCT url, ws, ws + k * 5000 AS fire_time, k = 4 AS is_final
          FROM v, (VALUES (0), (1), (2), (3), (4)) AS t(k))
SELECT f.url, f.ws AS window_start, f.ws + 20000 AS window_end, f.fire_time,
       count(*)::BIGINT AS count, f.is_final
FROM fires f JOIN v ON v.url = f.url AND v.ws = f.ws AND v.timestamp <= f.fire_time
GROUP BY f.url, f.ws, f.fire_time, f.is_final
"""


def tumble_sum_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of click ids per 5 s tumbling window."""
    out = window_aggregate(_clicks(spark, sf_dir).select("id", "timestamp"),
                           "timestamp", 5_000, [F.sum("id").alias("sum_id")])
    return out.select("window_start", "window_end", "sum_id")


TUMBLE_SUM_IDS_SQL = """
SELECT (timestamp // 5000) * 5000 AS window_start,
       (timestamp // 5000) * 5000 + 5000 AS window_end, sum(id)::BIGINT AS sum_id
FROM web_events WHERE timestamp IS NOT NULL GROUP BY timestamp // 5000
"""


def hop_sum_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of click ids per 2 s window sliding every 1 s."""
    out = window_aggregate(_clicks(spark, sf_dir).select("id", "timestamp"),
                           "timestamp", 2_000, [F.sum("id").alias("sum_id")],
                           slide=1_000)
    return out.select("window_start", "window_end", "sum_id")


HOP_SUM_IDS_SQL = """
SELECT ws AS window_start, ws + 2000 AS window_end, sum(id)::BIGINT AS sum_id
FROM (SELECT id, (timestamp // 1000) * 1000 - k * 1000 AS ws
      FROM web_events, (VALUES (0), (1)) AS t(k) WHERE timestamp IS NOT NULL)
GROUP BY ws
"""


def cumulate_sum_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of click ids per minute, reported cumulatively every 5 s."""
    out = cumulate_aggregate(_clicks(spark, sf_dir).select("id", "timestamp"),
                             "timestamp", 5_000, 60_000, F.col("id"), out="sum_id")
    return out.select("window_start", "window_end", "sum_id")


CUMULATE_SUM_IDS_SQL = """
WITH r AS (SELECT id, timestamp, (timestamp // 60000) * 60000 AS ws FROM web_events
           WHERE timestamp IS NOT NULL),
steps AS (SELECT DISTINCT ws, ws + j * 5000 AS we FROM r, range(1, 13) AS t(j)
          WHERE r.timestamp < ws + j * 5000)
SELECT s.ws AS window_start, s.we AS window_end, sum(r.id)::BIGINT AS sum_id
FROM steps s JOIN r ON r.ws = s.ws AND r.timestamp < s.we
GROUP BY s.ws, s.we
"""


def cumulate_unique_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct visitors so far within each minute, every 5 s."""
    out = cumulate_distinct(_clicks(spark, sf_dir).select("user", "timestamp"),
                            "timestamp", 5_000, 60_000, "user", out="visitors")
    return out.select("window_start", "window_end", "visitors")


CUMULATE_UNIQUE_VISITORS_SQL = """
WITH r AS (SELECT "user", timestamp, (timestamp // 60000) * 60000 AS ws FROM web_events
           WHERE timestamp IS NOT NULL),
steps AS (SELECT DISTINCT ws, ws + j * 5000 AS we FROM r, range(1, 13) AS t(j)
          WHERE r.timestamp < ws + j * 5000)
SELECT s.ws AS window_start, s.we AS window_end, count(DISTINCT r."user")::BIGINT AS visitors
FROM steps s JOIN r ON r.ws = s.ws AND r.timestamp < s.we
GROUP BY s.ws, s.we
"""


# --- rankings ---------------------------------------------------------------

def _sliding_url_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return window_aggregate(_views(spark, sf_dir).select("url", "timestamp"),
                            "timestamp", 10_000, [F.count(F.lit(1)).alias("count")],
                            keys=["url"], slide=5_000)


def top2_urls_sliding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two most viewed URLs of every 10 s window sliding by 5 s."""
    ranked = top_n_per_group(_sliding_url_counts(spark, sf_dir), ["window_start"],
                             [F.col("count").desc(), F.col("url").asc()], 2)
    return ranked.select("window_start", "window_end", "url", "count")


TOP2_URLS_SLIDING_SQL = """
SELECT window_start, window_end, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, url) AS rn
  FROM (""" + URL_VIEW_COUNT_SLIDING_SQL + """)) WHERE rn <= 2
"""


def top_n_urls_ranked(spark: SparkSession, sf_dir: str, n: int = 2) -> DataFrame:
    """Rank 1..n of URLs by views per sliding window, keyed by window end.

    The ranking of a window is complete once its end passes, which is when
    the streaming form emits it; in a table the ranks are simply computed
    per window end.
    """
    ranked = top_n_per_group(_sliding_url_counts(spark, sf_dir), ["window_end"],
                             [F.col("count").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "url", "count")


TOP_N_URLS_RANKED_SQL = """
SELECT window_end, rn::INTEGER AS rank, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, url) AS rn
  FROM (""" + URL_VIEW_COUNT_SLIDING_SQL + """)) WHERE rn <= 2
"""


def top2_longest_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two clicks with the longest URL (code points), ties by id, seq."""
    rows = (_clicks(spark, sf_dir).where(F.col("url").isNotNull())
            .select("id", "seq", "user", "url",
                    code_points("url").alias("url_length")))
    best = top_n(rows, [F.col("url_length").desc(), F.col("id").asc(),
                        F.col("seq").asc()], 2, rank_col="row_num")
    return best.select(F.col("row_num").cast("int"), "id", "seq", "user", "url",
                       "url_length")


TOP2_LONGEST_URLS_SQL = """
SELECT row_num::INTEGER AS row_num, id, seq, "user", url, url_length FROM (
  SELECT id, seq, "user", url, length(url)::INTEGER AS url_length,
         row_number() OVER (ORDER BY length(url) DESC, id, seq) AS row_num
  FROM web_events WHERE url IS NOT NULL) WHERE row_num <= 2
"""


def top2_users_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two most active users per 10 s window (count of non-null URLs)."""
    counts = window_aggregate(_clicks(spark, sf_dir).select("user", "url", "timestamp"),
                              "timestamp", 10_000, [F.count("url").alias("cnt")],
                              keys=["user"])
    ranked = top_n_per_group(counts, ["window_start"],
                             [F.col("cnt").desc(), F.col("user").asc_nulls_last()],
                             2, rank_col="row_num")
    return ranked.select("window_start", "window_end",
                         F.col("row_num").cast("int"), "user", "cnt")


TOP2_USERS_PER_WINDOW_SQL = """
SELECT window_start, window_end, row_num::INTEGER AS row_num, "user", cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY cnt DESC, "user" ASC NULLS LAST) AS row_num
  FROM (SELECT (timestamp // 10000) * 10000 AS window_start,
               (timestamp // 10000) * 10000 + 10000 AS window_end,
               "user", count(url)::BIGINT AS cnt
        FROM web_events WHERE timestamp IS NOT NULL
        GROUP BY timestamp // 10000, "user")) WHERE row_num <= 2
"""


def window_traffic_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per 10 s window: views, distinct visitors, the top URL and its views."""
    clicks = _clicks(spark, sf_dir).select("user", "url", "timestamp")
    totals = window_aggregate(clicks, "timestamp", 10_000,
                              [F.count(F.lit(1)).alias("views"),
                               F.count_distinct("user").alias("visitors")])
    per_url = window_aggregate(clicks.where(F.col("url").isNotNull()), "timestamp",
                               10_000, [F.count(F.lit(1)).alias("top_url_views")],
                               keys=["url"])
    top = (top_n_per_group(per_url, ["window_start"],
                           [F.col("top_url_views").desc(), F.col("url").asc()], 1)
           .select("window_start", F.col("url").alias("top_url"), "top_url_views"))
    return (totals.join(top, "window_start", "left")
            .select("window_start", "window_end", "views", "visitors",
                    "top_url", "top_url_views"))


WINDOW_TRAFFIC_SUMMARY_SQL = """
WITH w AS (SELECT (timestamp // 10000) * 10000 AS window_start, "user", url
           FROM web_events WHERE timestamp IS NOT NULL),
tot AS (SELECT window_start, count(*)::BIGINT AS views,
               count(DISTINCT "user")::BIGINT AS visitors FROM w GROUP BY window_start),
u AS (SELECT window_start, url, count(*)::BIGINT AS c,
             row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, url) AS rn
      FROM w WHERE url IS NOT NULL GROUP BY window_start, url)
SELECT tot.window_start, tot.window_start + 10000 AS window_end, views, visitors,
       u.url AS top_url, u.c AS top_url_views
FROM tot LEFT JOIN u ON u.window_start = tot.window_start AND u.rn = 1
"""


# --- approximate metrics ----------------------------------------------------

def approx_unique_visitors_per_window(spark: SparkSession, sf_dir: str,
                                      rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per 10 s window (HyperLogLog++).

    With a relative standard deviation of 1 % the 5 % error bound is five
    standard deviations wide, and each window's sketch is a fixed-size
    buffer that merges map-side, whatever the window's size.
    """
    out = window_aggregate(_clicks(spark, sf_dir).select("user", "timestamp"),
                           "timestamp", 10_000,
                           [F.approx_count_distinct("user", rsd).alias("visitors_est")])
    return out.select("window_start", "window_end", "visitors_est")


def approx_top_urls_per_hour(spark: SparkSession, sf_dir: str,
                             support: float = 0.0075) -> DataFrame:
    """Heavy-hitter URLs per hour: every URL with at least 1 % of the hour's
    views, none below 0.5 %.

    URLs can be thousands of characters long, so the first pass counts
    64-bit URL hashes per hour (partial aggregation, fixed-width keys). A
    URL can only reach ``support`` of an hour if its hash does, so the
    hashes over the threshold (at most ``1 / support`` per hour) select the
    candidate rows, which are then counted exactly by URL. The returned
    counts are exact, well inside the allowed error.
    """
    rows = (_views(spark, sf_dir)
            .select("url", floor_to("timestamp", 3_600_000).alias("window_start"),
                    F.xxhash64("url").alias("__h")))
    hour_views = rows.groupBy("window_start").agg(F.count(F.lit(1)).alias("views"))
    by_hash = rows.groupBy("window_start", "__h").agg(F.count(F.lit(1)).alias("__c"))
    candidates = (by_hash.join(hour_views, "window_start")
                  .where(F.col("__c") >= F.col("views") * F.lit(support))
                  .select("window_start", "__h"))
    exact = (rows.join(candidates, ["window_start", "__h"], "left_semi")
             .groupBy("window_start", "url").agg(F.count(F.lit(1)).alias("est_count")))
    return (exact.join(hour_views, "window_start")
            .where(F.col("est_count") >= F.col("views") * F.lit(support))
            .select("window_start",
                    (F.col("window_start") + F.lit(3_600_000)).alias("window_end"),
                    "url", "est_count", "views"))


# --- frames over the whole stream ---------------------------------------------

def over_time_frame_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of ids over the trailing 1 s of event time, ends included."""
    rows = _clicks(spark, sf_dir).select("id", "seq", "timestamp")
    out = trailing_time_sum(rows, "timestamp", "id", 1_000, out="sum_id")
    return out.select("id", "seq", "timestamp", "sum_id")


OVER_TIME_FRAME_SUM_SQL = """
SELECT id, seq, timestamp,
       sum(id) OVER (ORDER BY timestamp RANGE BETWEEN 1000 PRECEDING AND CURRENT ROW)::BIGINT AS sum_id
FROM web_events WHERE timestamp IS NOT NULL
"""


def _with_previous_click(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clicks in (timestamp, id, seq) order with the previous click. Rows
    equal in seq are copies, so copies collapse before the running maximum
    and come back afterwards."""
    rows = (_clicks(spark, sf_dir).where(F.col("timestamp").isNotNull())
            .select("id", "seq", "timestamp", code_points("url").alias("__len")))
    return with_previous_distinct(rows, ["timestamp", "id", "seq"],
                                  {"id": F.col("id"), "__len": F.col("__len")})


def over_row_frame_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each click's id plus the id of the click before it in event time."""
    rows = _with_previous_click(spark, sf_dir)
    return rows.select("id", "seq", "timestamp",
                       (F.col("id") + F.coalesce(F.col("prev.id"), F.lit(0)))
                       .alias("sum_id"))


OVER_ROW_FRAME_SUM_SQL = """
SELECT id, seq, timestamp,
       sum(id) OVER (ORDER BY timestamp, id, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)::BIGINT AS sum_id
FROM web_events WHERE timestamp IS NOT NULL
"""


def over_named_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Id sum and longest URL over each click and the one before it."""
    rows = _with_previous_click(spark, sf_dir)
    return rows.select("id", "seq", "timestamp",
                       (F.col("id") + F.coalesce(F.col("prev.id"), F.lit(0)))
                       .alias("sum_id"),
                       F.greatest(F.col("__len"), F.col("prev.__len"))
                       .cast("int").alias("max_url_length"))


OVER_NAMED_FRAME_SQL = """
SELECT id, seq, timestamp, sum(id) OVER w::BIGINT AS sum_id,
       max(length(url)) OVER w::INTEGER AS max_url_length
FROM web_events WHERE timestamp IS NOT NULL
WINDOW w AS (ORDER BY timestamp, id, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""
