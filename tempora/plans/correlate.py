"""Jobs relating two streams in time: rule changes against clicks (a band
join with no key) and clicks co-grouped with orders per user and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators.joins import band_join, cogroup_windows
from tempora.sources.tables import read_table


def rule_change_band_join(spark: SparkSession, sf_dir: str, band_ms: int = 30_000) -> DataFrame:
    """Every (rule change, click) pair with the click within 30 s of the
    change. The time bin is the only join key, so no nested loop is
    planned."""
    rules = read_table(spark, sf_dir, "action_rules").select("rule_id", "valid_from")
    clicks = (read_table(spark, sf_dir, "web_events")
              .where(F.col("timestamp").isNotNull()).select("id", "seq", "timestamp"))
    pairs = band_join(rules, clicks, "valid_from", "timestamp", -band_ms, band_ms)
    return pairs.select("rule_id", "valid_from", "id", "seq", "timestamp")


RULE_CHANGE_BAND_JOIN_SQL = """
SELECT r.rule_id, r.valid_from, w.id, w.seq, w.timestamp
FROM action_rules r JOIN web_events w
  ON w.timestamp BETWEEN r.valid_from - 30000 AND r.valid_from + 30000
"""


def view_order_cogroup(spark: SparkSession, sf_dir: str, size: int = 5_000) -> DataFrame:
    """Per user and 5 s window: the user's click times and order-event
    times, each sorted, either possibly empty."""
    clicks = read_table(spark, sf_dir, "web_events")
    orders = read_table(spark, sf_dir, "order_events")
    return cogroup_windows(clicks, orders, "user", "userId", "timestamp", "timestamp",
                           size, key="user", left_out="view_times", right_out="order_times")


VIEW_ORDER_COGROUP_SQL = """
WITH u AS (SELECT "user" AS k, timestamp AS t, 0 AS side FROM web_events
           WHERE "user" IS NOT NULL AND timestamp IS NOT NULL
           UNION ALL
           SELECT userId, timestamp, 1 FROM order_events WHERE userId IS NOT NULL AND timestamp IS NOT NULL)
SELECT k AS "user", (t // 5000) * 5000 AS window_start, (t // 5000) * 5000 + 5000 AS window_end,
       coalesce(list_sort(list(t) FILTER (WHERE side = 0)), []) AS view_times,
       coalesce(list_sort(list(t) FILTER (WHERE side = 1)), []) AS order_times
FROM u GROUP BY k, t // 5000
"""
