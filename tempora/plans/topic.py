"""Jobs on the click topic: scan it as a declared table, filter it in SQL
and in expressions, and publish clicks to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.session import workspace
from tempora.sources.sinks import append_table, stored
from tempora.sources.tables import read_table
from tempora.sources.topic import CLICK_TOPIC, CLICK_TOPIC_WIDE, Decoded

_OUT = ["partition", "offset", "id", "user", "url", "ts_int"]


def decode_click_topic(spark: SparkSession, sf_dir: str, store: str | None = None) -> Decoded:
    """The recorded click topic decoded by the declared table; messages
    that do not decode are returned apart as the quarantine."""
    return CLICK_TOPIC.decode(read_table(spark, sf_dir, "topic_records"), store)


def topic_click_scan(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """One row per decodable message: partition, offset and the fields. The
    others go unchanged to ``target/quarantine``."""
    target = target or workspace(spark, "topic_click_scan")
    decoded = decode_click_topic(spark, sf_dir, f"{target}/decoded")
    stored(decoded.quarantine, f"{target}/quarantine")
    return decoded.rows.select(*_OUT)


def user_filter_query(spark: SparkSession, sf_dir: str, user: str = "qorvex-probe") -> DataFrame:
    """One user's messages, selected with SQL over the registered topic
    table (see :func:`user_filter_expressions` for the same query written
    with column expressions)."""
    CLICK_TOPIC.register(spark, read_table(spark, sf_dir, "topic_records"))
    return spark.sql(f"SELECT {', '.join('`%s`' % c for c in _OUT)} "
                     f"FROM {CLICK_TOPIC.name} WHERE `user` = :u", args={"u": user})


def user_filter_expressions(spark: SparkSession, sf_dir: str,
                            user: str = "qorvex-probe") -> DataFrame:
    """The same selection as :func:`user_filter_query`, written with column
    expressions."""
    rows = decode_click_topic(spark, sf_dir).rows
    return rows.where(F.col("user") == F.lit(user)).select(*_OUT)


def publish_clicks(clicks: DataFrame, sink: str) -> None:
    """Encode clicks as messages of the click topic and append them to a
    topic-shaped table at ``sink`` (Kafka's record columns). Columns map by
    position: id, user, url and timestamp land in id, user, url, ts_int."""
    messages = CLICK_TOPIC_WIDE.encode(clicks, ["id", "user", "url", "timestamp"])
    append_table(messages.select("key", "value", "topic"), sink)


def topic_click_insert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every click to a topic-shaped sink under the checkpoint
    folder and return the written messages decoded back."""
    sink = workspace(spark, "topic_click_insert")
    publish_clicks(read_table(spark, sf_dir, "web_events"), sink)
    written = spark.read.parquet(sink)
    back = CLICK_TOPIC_WIDE.decode(written).rows
    return back.select("id", "user", "url", "ts_int")
