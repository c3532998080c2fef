"""Streaming jobs run over a table replayed as arriving files.

Each function stages the table slice by slice in arrival (``seq``) order
under the checkpoint folder. After every slice it starts the streaming job,
which takes the slice and stops; the next start goes on from the checkpoint.
The restarts are part of every run: the result must not change because the
job stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.avro import avro_decode
from tempora.session import workspace
from tempora.sources.tables import read_table
from tempora.streaming.alarms import StreakAlarmJob
from tempora.sources.topic import CLICK_TOPIC_WIDE, TopicSink
from tempora.streaming.arrivals import arrival_source, arriving
from tempora.streaming.batches import CountBatchJob
from tempora.streaming.correlate import OrdersAndClicks, OrderViewJoinJob, ViewOrderGroupJob
from tempora.streaming.ingest import ClickIngestJob
from tempora.streaming.ordered import EventOrderJob, FailureRunJob, TrailingFrameJob, ViewsThenBuyJob
from tempora.streaming.orders import OrderStatusJob
from tempora.streaming.publish import ClickPublishJob
from tempora.streaming.revisions import EarlyCountJob, LateRevisionJob
from tempora.streaming.rules import RuleMatchJob
from tempora.streaming.topic import TopicIngestJob
from tempora.streaming.traffic import PageTrafficJob
from tempora.streaming.upsert import WeightedAvgUpsertJob
from tempora.streaming.windows import SlidingCountJob

#: Rows that a streaming job takes at once; tables of fewer still come in two slices.
ROWS_PER_SLICE = 50_000_000


def _slices(table: DataFrame) -> int:
    return max(2, -(-table.count() // ROWS_PER_SLICE))


def _replay(spark: SparkSession, table: DataFrame, order_col: str, folder: str,
            run: Callable[[str], list]) -> None:
    """Run the job once after each slice that arrives."""
    for _ in arriving(table, order_col, folder, _slices(table)):
        for q in run(arrival_source(folder)):
            q.awaitTermination()


def stream_web_events_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean click table built continuously, with a restart half way."""
    base = workspace(spark, "stream_web_events_ingest")
    job = ClickIngestJob(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, "web_events"), "seq", f"{base}/in",
            lambda src: job.start(spark, src, f"{base}/ckpt"))
    return job.result(spark)


def stream_url_view_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sliding view counts per URL on the live stream (10 s watermark)."""
    base = workspace(spark, "stream_url_view_count")
    job = SlidingCountJob(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, "web_events"), "seq", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    job.finish(spark)
    return job.result(spark)


STREAM_URL_VIEW_COUNT_SQL = """
WITH r AS (SELECT url, timestamp,
                  max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                                       AND 1 PRECEDING) AS m
           FROM web_events),
w AS (SELECT url, (timestamp // 5000) * 5000 - k * 5000 AS ws, m
      FROM r, (VALUES (0), (1)) AS t(k) WHERE timestamp IS NOT NULL AND url IS NOT NULL)
SELECT url, count(*)::BIGINT AS count, ws AS window_start, ws + 10000 AS window_end
FROM w WHERE m IS NULL OR ws + 10000 > m - 10000
GROUP BY url, ws
"""


def stream_top_urls_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two most viewed URLs of each sliding window, ranked when the window
    closes on the live stream (10 s watermark)."""
    base = workspace(spark, "stream_top_urls_ranked")
    job = SlidingCountJob(f"{base}/job", top=2)
    _replay(spark, read_table(spark, sf_dir, "web_events"), "seq", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    job.finish(spark)
    return job.result(spark)


STREAM_TOP_URLS_RANKED_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, url) AS rank
  FROM ({STREAM_URL_VIEW_COUNT_SQL})) WHERE rank <= 2
"""


def stream_failure_alarms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streak alarms on the live login stream, streaks kept across restarts."""
    base = workspace(spark, "stream_failure_alarms")
    job = StreakAlarmJob(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, "login_events"), "seq", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    return job.result(spark)


def stream_order_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paid or timed-out status of every on-time creation on the live stream."""
    base = workspace(spark, "stream_order_status")
    job = OrderStatusJob(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, "order_events"), "seq", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    job.finish(spark)
    return job.result(spark)


STREAM_ORDER_STATUS_SQL = """
WITH m AS (SELECT *, max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS mb FROM order_events),
r AS (SELECT * FROM m WHERE mb IS NULL OR timestamp >= mb - 10000),
c AS (SELECT c.orderId, c.seq AS create_seq, c.timestamp AS create_ts,
             (SELECT min([p.timestamp, p.seq]) FROM r p
              WHERE p.orderId = c.orderId AND p.eventType = 'pay'
                AND (p.timestamp > c.timestamp OR (p.timestamp = c.timestamp AND p.seq > c.seq))) AS pay
      FROM r c WHERE c.eventType = 'create')
SELECT orderId, create_seq, create_ts,
       CASE WHEN pay IS NOT NULL AND pay[1] - create_ts < 900000 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN pay IS NOT NULL AND pay[1] - create_ts < 900000 THEN pay[2] END AS pay_seq,
       CASE WHEN pay IS NOT NULL AND pay[1] - create_ts < 900000 THEN pay[1] END AS pay_ts
FROM c
"""


def stream_topic_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The click topic decoded continuously into a table."""
    base = workspace(spark, "stream_topic_ingest")
    job = TopicIngestJob(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, "topic_records"), "offset", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    return job.result(spark)


def weighted_avg_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-name weighted averages upserted from the score stream."""
    base = workspace(spark, "weighted_avg_upsert")
    job = WeightedAvgUpsertJob(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, "user_scores"), "seq", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    return job.result(spark)


def stream_rule_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actions matched against rules arriving on their own stream; both
    streams stop and restart after each slice."""
    base = workspace(spark, "stream_rule_matches")
    job = RuleMatchJob(f"{base}/job")
    rules = read_table(spark, sf_dir, "action_rules")
    actions = read_table(spark, sf_dir, "user_actions")
    slices = _slices(actions)
    for _ in zip_longest(arriving(rules, "rule_id", f"{base}/rules_in", slices),
                         arriving(actions, "seq", f"{base}/actions_in", slices)):
        job.start_rules(spark, arrival_source(f"{base}/rules_in"),
                        f"{base}/ckpt_rules").awaitTermination()
        job.start(spark, arrival_source(f"{base}/actions_in"),
                  f"{base}/ckpt_actions").awaitTermination()
    job.finish(spark)
    return job.result(spark)


def _replay_both(spark: SparkSession, sf_dir: str, base: str, job: OrdersAndClicks) -> None:
    """Run the job once after each slice of orders and clicks that arrives."""
    orders, clicks = (read_table(spark, sf_dir, t) for t in ("order_events", "web_events"))
    slices = _slices(clicks)
    for _ in zip_longest(arriving(orders, "seq", f"{base}/orders_in", slices),
                         arriving(clicks, "seq", f"{base}/clicks_in", slices)):
        job.start(spark, arrival_source(f"{base}/orders_in"), arrival_source(f"{base}/clicks_in"),
                  f"{base}/ckpt").awaitTermination()


def stream_order_view_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Created orders with the same user's clicks within 30 s, both live; rows
    more than 10 s behind their stream are left out."""
    base = workspace(spark, "stream_order_view_join")
    job = OrderViewJoinJob(f"{base}/job")
    _replay_both(spark, sf_dir, base, job)
    return job.result(spark)


_ARRIVED = """SELECT *, max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m"""

STREAM_ORDER_VIEW_JOIN_SQL = f"""
WITH o AS ({_ARRIVED} FROM order_events), v AS ({_ARRIVED} FROM web_events)
SELECT o.orderId, o.userId, o.seq AS order_seq, o.timestamp AS order_time,
       v.id AS view_id, v.seq AS view_seq, v.url, v.timestamp AS view_time
FROM o JOIN v ON o.userId = v."user" AND v.timestamp BETWEEN o.timestamp - 30000 AND o.timestamp + 30000
WHERE o.eventType = 'create' AND (o.m IS NULL OR o.timestamp >= o.m - 10000)
  AND (v.m IS NULL OR v.timestamp >= v.m - 10000)
"""


def stream_view_order_cogroup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Click and order times of each user in 5 s windows, both streams live."""
    base = workspace(spark, "stream_view_order_cogroup")
    job = ViewOrderGroupJob(f"{base}/job")
    _replay_both(spark, sf_dir, base, job)
    job.finish(spark)
    return job.result(spark)


STREAM_VIEW_ORDER_COGROUP_SQL = f"""
WITH r AS (
  SELECT "user", timestamp AS t, timestamp // 5000 * 5000 AS ws, m, true AS is_view FROM ({_ARRIVED} FROM web_events)
  UNION ALL
  SELECT userId, timestamp, timestamp // 5000 * 5000, m, false FROM ({_ARRIVED} FROM order_events))
SELECT "user", ws AS window_start, ws + 5000 AS window_end,
       coalesce(list(t ORDER BY t) FILTER (is_view), []) AS view_times,
       coalesce(list(t ORDER BY t) FILTER (NOT is_view), []) AS order_times
FROM r WHERE "user" IS NOT NULL AND t IS NOT NULL AND (m IS NULL OR ws + 5000 > m - 10000)
GROUP BY "user", ws
"""


def stream_late_data_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views per URL in 20 s windows on the live stream (10 s delay), issued again
    for each click that comes up to 20 s too late."""
    base = workspace(spark, "stream_late_data_revisions")
    job = LateRevisionJob(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, "web_events"), "seq", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    job.finish(spark)
    return job.result(spark)


def stream_early_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views per URL in 20 s windows on the live stream (10 s delay), reported
    every 5 s of event time and at the end."""
    base = workspace(spark, "stream_early_window_counts")
    job = EarlyCountJob(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, "web_events"), "seq", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    job.finish(spark)
    return job.result(spark)


STREAM_EARLY_WINDOW_COUNTS_SQL = f"""
WITH r AS (SELECT url, timestamp AS t, timestamp // 20000 * 20000 AS ws, m - 10000 AS w
           FROM ({_ARRIVED} FROM web_events) WHERE timestamp IS NOT NULL AND url IS NOT NULL),
f AS (SELECT *, ws + i * 5000 AS fire_time, i = 4 AS is_final FROM r, range(5) AS firings(i))
SELECT url, ws AS window_start, ws + 20000 AS window_end, fire_time, count(*) AS count, is_final
FROM f WHERE CASE WHEN is_final THEN w IS NULL OR w < fire_time ELSE t <= fire_time AND (w IS NULL OR w <= fire_time) END
GROUP BY url, ws, fire_time, is_final
"""


def _replay_ordered(spark: SparkSession, sf_dir: str, table: str, kind: type[EventOrderJob]) -> DataFrame:
    base = workspace(spark, kind.__name__)
    job = kind(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, table), "seq", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    job.finish(spark)
    return job.result(spark)


_IN_TIME = "(m IS NULL OR timestamp >= m - 10000)"


def stream_trailing_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each live click with the id sum of the trailing second, and the id sum and
    longest URL of it and the click before (10 s watermark)."""
    return _replay_ordered(spark, sf_dir, "web_events", TrailingFrameJob)


STREAM_TRAILING_FRAMES_SQL = f"""
WITH r AS ({_ARRIVED} FROM web_events WHERE timestamp IS NOT NULL)
SELECT id, seq, timestamp,
       (sum(id) OVER (ORDER BY timestamp RANGE BETWEEN 1000 PRECEDING AND CURRENT ROW))::BIGINT AS second_sum,
       (sum(id) OVER pair)::BIGINT AS pair_sum, (max(length(url)) OVER pair)::INTEGER AS pair_max_url_length
FROM r WHERE {_IN_TIME}
WINDOW pair AS (ORDER BY timestamp, id, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""


def stream_failed_login_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three failed logins in a row, and four within 10 s, per user in event-time
    order on the live stream (10 s watermark)."""
    return _replay_ordered(spark, sf_dir, "login_events", FailureRunJob)


STREAM_FAILED_LOGIN_RUNS_SQL = f"""
WITH r AS ({_ARRIVED} FROM login_events),
f AS (SELECT *, coalesce(eventType = 'fail', false) AS failed FROM r WHERE userId IS NOT NULL AND {_IN_TIME}),
w AS (SELECT userId, seq AS first_seq, n, list(seq) OVER s AS seqs, list(timestamp) OVER s AS times,
             list(failed) OVER s AS fails
      FROM f, (VALUES (3), (4)) AS lengths(n)
      WINDOW s AS (PARTITION BY userId, n ORDER BY timestamp, seq ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING))
SELECT userId, n, first_seq, seqs, times FROM w
WHERE len(seqs) = n AND list_bool_and(fails) AND (n = 3 OR times[4] - times[1] < 10000)
"""


def stream_views_then_buy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views followed by a buy within 10 s on the live action stream, under every
    overlap policy (10 s watermark)."""
    return _replay_ordered(spark, sf_dir, "user_actions", ViewsThenBuyJob)


def stream_page_traffic_upkeep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly views and distinct visitors per page, kept current from the live
    click stream however late a click comes."""
    base = workspace(spark, "stream_page_traffic_upkeep")
    job = PageTrafficJob(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, "web_events"), "seq", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    return job.result(spark)


STREAM_PAGE_TRAFFIC_UPKEEP_SQL = """
SELECT timestamp // 3600000 * 3600000 AS hour_start, url, count(*) AS views, count(DISTINCT "user") AS visitors
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS delivery FROM web_events WHERE timestamp IS NOT NULL)
WHERE delivery = 1 AND url IS NOT NULL GROUP BY ALL
"""


def count_batched_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score rows written in batches of six; an unfinished batch waits for the
    rows that come after the restart."""
    base = workspace(spark, "count_batched_scores")
    job = CountBatchJob(f"{base}/job")
    _replay(spark, read_table(spark, sf_dir, "user_scores"), "seq", f"{base}/in",
            lambda src: [job.start(spark, src, f"{base}/ckpt")])
    return job.result(spark)


def stream_click_publish(spark: SparkSession, sf_dir: str, topic: str = "events", servers: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Every click of the live stream published once, as an Avro message. With the
    format ``kafka`` messages go to ``servers`` and are read back from there."""
    base = workspace(spark, "stream_click_publish")
    sink = TopicSink(topic, fmt, servers, f"{base}/topic")
    job = ClickPublishJob(f"{base}/job", sink)
    _replay(spark, read_table(spark, sf_dir, "web_events"), "seq", f"{base}/in",
            lambda src: job.start(spark, src, f"{base}/ckpt"))
    if fmt == "kafka":
        table = replace(CLICK_TOPIC_WIDE, topic=topic, options={"kafka.bootstrap.servers": servers})
        messages = table.read(spark)
    else:
        messages = spark.read.format(fmt).load(sink.path)
    messages = messages.select("topic", "value").distinct()
    return messages.select(avro_decode(F.col("value"), CLICK_TOPIC_WIDE.fields)["id"].alias("id"), "topic", "value")
