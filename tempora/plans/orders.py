"""Order life-cycle jobs on ``order_events``: payment within 15 minutes of
creation (``create`` followed by ``pay``), timeouts as a side output,
hourly conversion, and paid orders joined with the buyer's recent clicks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.time import hour_start
from tempora.operators.joins import band_join
from tempora.operators.patterns import next_matching
from tempora.sources.tables import read_table

PAY_LIMIT_MS = 15 * 60 * 1000


def creations_with_payment(orders: DataFrame, limit_ms: int = PAY_LIMIT_MS) -> DataFrame:
    """Every ``create`` row with the first later ``pay`` row of its order
    (by timestamp, then seq; other rows skipped) and ``status``: ``paid``
    when that payment came less than ``limit_ms`` later, else ``timeout``."""
    rows = orders.select("orderId", "userId", "eventType", "timestamp", "seq")
    found = next_matching(rows, ["orderId"], "timestamp", "seq",
                          F.col("eventType") == F.lit("pay"), {}, out="__pay")
    creates = found.where(F.col("eventType") == F.lit("create"))
    paid = (F.col("__pay").isNotNull()
            & (F.col("__pay.__t") - F.col("timestamp") < F.lit(limit_ms)))
    return creates.select(
        "orderId", "userId", F.col("seq").alias("create_seq"),
        F.col("timestamp").alias("create_ts"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.when(paid, F.col("__pay.__s")).alias("pay_seq"),
        F.when(paid, F.col("__pay.__t")).alias("pay_ts"))


class PaymentSplit(NamedTuple):
    paid: DataFrame
    timeouts: DataFrame


def split_payments(spark: SparkSession, sf_dir: str) -> PaymentSplit:
    """Paid creations and timed-out creations, as two outputs of one plan."""
    status = creations_with_payment(read_table(spark, sf_dir, "order_events"))
    paid = status.where(F.col("status") == "paid").select(
        "orderId", "userId", "create_seq", "create_ts", "pay_seq", "pay_ts")
    timeouts = status.where(F.col("status") == "timeout").select(
        "orderId", "userId", "create_seq", "create_ts",
        (F.col("create_ts") + F.lit(PAY_LIMIT_MS)).alias("timeout_ts"))
    return PaymentSplit(paid, timeouts)


def order_paid_in_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Creations followed by a payment less than 15 minutes later."""
    return split_payments(spark, sf_dir).paid


_STATUS_SQL = """
WITH r AS (SELECT * FROM order_events),
c AS (SELECT c.orderId, c.userId, c.seq AS create_seq, c.timestamp AS create_ts,
             (SELECT min([p.timestamp, p.seq]) FROM r p
              WHERE p.orderId = c.orderId AND p.eventType = 'pay'
                AND (p.timestamp > c.timestamp OR (p.timestamp = c.timestamp AND p.seq > c.seq))) AS pay
      FROM r c WHERE c.eventType = 'create')
SELECT orderId, userId, create_seq, create_ts, pay[2] AS pay_seq, pay[1] AS pay_ts,
       pay IS NOT NULL AND pay[1] - create_ts < 900000 AS paid
FROM c
"""

ORDER_PAID_IN_TIME_SQL = ("SELECT orderId, userId, create_seq, create_ts, pay_seq, pay_ts FROM ("
                          + _STATUS_SQL + ") WHERE paid")


def order_payment_timeouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Creations not paid within 15 minutes, delivered apart from the paid
    ones with their timeout time."""
    return split_payments(spark, sf_dir).timeouts


ORDER_PAYMENT_TIMEOUTS_SQL = ("SELECT orderId, userId, create_seq, create_ts, "
                              "create_ts + 900000 AS timeout_ts FROM ("
                              + _STATUS_SQL + ") WHERE NOT paid")


def order_conversion_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hour of creation: creations, paid in time, timed out, paid share."""
    status = creations_with_payment(read_table(spark, sf_dir, "order_events"))
    paid = F.col("status") == F.lit("paid")
    return (status.groupBy(hour_start("create_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("creates"),
                 F.count(F.when(paid, F.lit(1))).alias("paid"),
                 F.count(F.when(~paid, F.lit(1))).alias("timed_out"))
            .withColumn("paid_share", (F.col("paid") / F.col("creates")).cast("double")))


ORDER_CONVERSION_PER_HOUR_SQL = """
SELECT (create_ts // 3600000) * 3600000 AS hour_start, count(*)::BIGINT AS creates,
       count(*) FILTER (WHERE paid)::BIGINT AS paid, count(*) FILTER (WHERE NOT paid)::BIGINT AS timed_out,
       (count(*) FILTER (WHERE paid))::DOUBLE / count(*) AS paid_share
FROM (""" + _STATUS_SQL + ") GROUP BY create_ts // 3600000"


def paid_orders_with_recent_views(spark: SparkSession, sf_dir: str,
                                  band_ms: int = 30_000) -> DataFrame:
    """Each creation paid in time with the buyer's clicks within 30 s of it.

    Clicks are first counted per (user, timestamp), so repeated clicks and
    busy users shrink before the band join; the join is keyed by user and a
    time bin, and creations without clicks keep a count of 0.
    """
    paid = split_payments(spark, sf_dir).paid
    clicks = (read_table(spark, sf_dir, "web_events")
              .where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy(F.col("user").alias("__u"), F.col("timestamp").alias("__vt"))
              .agg(F.count(F.lit(1)).alias("__n")))
    near = band_join(paid.where(F.col("userId").isNotNull())
                     .select("create_seq", "userId", "create_ts"),
                     clicks, "create_ts", "__vt", -band_ms, band_ms,
                     left_keys=["userId"], right_keys=["__u"])
    views = near.groupBy("create_seq").agg(F.sum("__n").alias("views"))
    return (paid.join(views, "create_seq", "left")
            .select("orderId", "userId", "create_seq", "create_ts", "pay_ts",
                    F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views")))


PAID_ORDERS_WITH_RECENT_VIEWS_SQL = """
SELECT p.orderId, p.userId, p.create_seq, p.create_ts, p.pay_ts,
       (SELECT count(*) FROM web_events w WHERE w."user" = p.userId
          AND w.timestamp BETWEEN p.create_ts - 30000 AND p.create_ts + 30000)::BIGINT AS views
FROM (""" + ORDER_PAID_IN_TIME_SQL + ") p"


def order_view_interval_join(spark: SparkSession, sf_dir: str,
                             band_ms: int = 30_000) -> DataFrame:
    """Each created order with the same user's clicks within 30 s of it."""
    orders = (read_table(spark, sf_dir, "order_events")
              .where((F.col("eventType") == F.lit("create")) & F.col("userId").isNotNull())
              .select("orderId", "userId", F.col("seq").alias("order_seq"),
                      F.col("timestamp").alias("order_time")))
    views = (read_table(spark, sf_dir, "web_events")
             .where(F.col("user").isNotNull())
             .select(F.col("user").alias("__u"), F.col("id").alias("view_id"),
                     F.col("seq").alias("view_seq"), "url",
                     F.col("timestamp").alias("view_time")))
    pairs = band_join(orders, views, "order_time", "view_time", -band_ms, band_ms,
                      left_keys=["userId"], right_keys=["__u"])
    return pairs.select("orderId", "userId", "order_seq", "order_time", "view_id",
                        "view_seq", "url", "view_time")


ORDER_VIEW_INTERVAL_JOIN_SQL = """
SELECT o.orderId, o.userId, o.seq AS order_seq, o.timestamp AS order_time, w.id AS view_id,
       w.seq AS view_seq, w.url, w.timestamp AS view_time
FROM order_events o JOIN web_events w ON w."user" = o.userId
 AND w.timestamp BETWEEN o.timestamp - 30000 AND o.timestamp + 30000
WHERE o.eventType = 'create'
"""
