"""Declared schemas and scans of the event tables (bounded sources).

Every table is read with a declared schema rather than an inferred one, so
a job fails fast when a file drifts, and Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEB_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("seq", T.LongType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("seq", T.LongType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("orderId", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("seq", T.LongType()),
])

USER_ACTIONS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("seq", T.LongType()),
])

ACTION_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("action1", T.StringType()),
    T.StructField("action2", T.StringType()),
    T.StructField("valid_from", T.LongType()),
])

USER_SCORES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("seq", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("str", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STUDENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

SUBJECT_SCORES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("score", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "web_events": WEB_EVENTS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "user_actions": USER_ACTIONS,
    "action_rules": ACTION_RULES,
    "user_scores": USER_SCORES,
    "text_lines": TEXT_LINES,
    "topic_records": TOPIC_RECORDS,
    "students": STUDENTS,
    "subject_scores": SUBJECT_SCORES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names=None) -> None:
    """Expose tables as temporary views under their own names (SQL scans)."""
    for name in names or SCHEMAS:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def with_event_time(df: DataFrame, millis_col: str = "timestamp",
                    out: str = "event_time") -> DataFrame:
    """Add a UTC ``TimestampType`` column from epoch milliseconds."""
    return df.withColumn(out, F.timestamp_millis(F.col(millis_col)))
