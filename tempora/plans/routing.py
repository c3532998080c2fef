"""Row-level click jobs: fan-out, side-stream routing, projection to an
append sink, a named hash function, a row-time view, and file ingest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.strings import register_string_hash
from tempora.session import workspace
from tempora.sources.sinks import append_table, replace_table, write_routes
from tempora.sources.tables import WEB_EVENTS, read_table, table_path, with_event_time


def conditional_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Home-page clicks once, cart clicks twice, others dropped."""
    clicks = read_table(spark, sf_dir, "web_events")
    copies = (F.when(F.col("url") == F.lit("./home"), 1)
              .when(F.col("url") == F.lit("./cart"), 2).otherwise(0))
    return (clicks.select("id", "seq", "user", copies.alias("__n"))
            .where(F.col("__n") > 0)
            .select("id", "seq", "user",
                    F.explode(F.sequence(F.lit(1), F.col("__n"))).alias("copy")))


CONDITIONAL_FANOUT_SQL = """
SELECT id, seq, "user", 1 AS copy FROM web_events WHERE url IN ('./home', './cart')
UNION ALL SELECT id, seq, "user", 2 FROM web_events WHERE url = './cart'
"""


ROUTES = ["main", "probe", "cart"]


def route_clicks(clicks: DataFrame) -> DataFrame:
    """Tag rows with ``stream``: every row in 'main', plus a copy in the
    first matching side stream ('probe' for the crawler, else 'cart')."""
    side = (F.when(F.col("user") == F.lit("qorvex-probe"), F.lit("probe"))
            .when(F.col("url") == F.lit("./cart"), F.lit("cart")))
    return clicks.select(F.explode(F.array_compact(F.array(F.lit("main"), side)))
                         .alias("stream"), "id", "seq", "user", "url", "timestamp")


def route_side_streams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route clicks to 'main', 'probe' and 'cart', write each stream to its
    own table and return the written rows."""
    base = workspace(spark, "route_side_streams")
    routed = route_clicks(read_table(spark, sf_dir, "web_events"))
    write_routes(routed, base, ROUTES)
    return (spark.read.schema(routed.schema).parquet(base)
            .select("stream", "id", "seq", "user", "url", "timestamp"))


ROUTE_SIDE_STREAMS_SQL = """
SELECT 'main' AS stream, id, seq, "user", url, timestamp FROM web_events
UNION ALL
SELECT CASE WHEN "user" = 'qorvex-probe' THEN 'probe' ELSE 'cart' END, id, seq, "user", url, timestamp
FROM web_events WHERE "user" = 'qorvex-probe' OR url = './cart'
"""


def click_projection_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project clicks to (id, user), append them to a sink table and return
    the sink's rows."""
    sink = workspace(spark, "click_projection_append")
    append_table(read_table(spark, sf_dir, "web_events").select("id", "user"), sink)
    return spark.read.parquet(sink)


CLICK_PROJECTION_APPEND_SQL = 'SELECT id, "user" FROM web_events'


def user_hash_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every click with the 32-bit hash of its user, via the SQL function
    ``user_hash``.

    Users repeat across many clicks, so the function runs once per distinct
    user and the hashes are joined back; adaptive execution broadcasts the
    hash table when its measured size is small and otherwise sort-merge
    joins it, splitting a hot user's rows across tasks.
    """
    register_string_hash(spark, "user_hash")
    read_table(spark, sf_dir, "web_events").createOrReplaceTempView("web_events")
    return spark.sql("""
        WITH hashed AS (SELECT `user`, user_hash(`user`) AS user_hash
                        FROM (SELECT DISTINCT `user` FROM web_events))
        SELECT w.id, w.seq, w.`user`, h.user_hash
        FROM web_events w LEFT JOIN hashed h ON w.`user` = h.`user`""")


def temporary_view_scan(spark: SparkSession, sf_dir: str, view: str = "clicks") -> DataFrame:
    """Expose clicks as a view with a UTC row-time column ``ts`` and query
    it; rows without a timestamp cannot have a row time and are left out."""
    clicks = read_table(spark, sf_dir, "web_events")
    (with_event_time(clicks.where(F.col("timestamp").isNotNull()), out="ts")
     .select("id", "user", "url", "ts").createOrReplaceTempView(view))
    return spark.sql(f"SELECT id, `user`, url, ts FROM {view}")


TEMPORARY_VIEW_SCAN_SQL = """
SELECT id, "user", url, make_timestamp(timestamp * 1000) AS ts FROM web_events WHERE timestamp IS NOT NULL
"""


# --- ingest -------------------------------------------------------------------

class IngestResult(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def clean_clicks(raw: DataFrame) -> IngestResult:
    """Split raw clicks: rows without event time to quarantine; among the
    rest one row per id, the delivery with the smallest seq, with a typed
    UTC ``event_time``. Deliveries collapse in a partial aggregate, so a
    much-repeated id never gathers in one task."""
    timed = raw.where(F.col("timestamp").isNotNull())
    first = (timed.groupBy("id")
             .agg(F.min(F.struct("seq", "user", "url", "timestamp")).alias("__r"))
             .select("id", "__r.*"))
    clean = with_event_time(first).select("id", "user", "url", "timestamp",
                                          "event_time", "seq")
    return IngestResult(clean, raw.where(F.col("timestamp").isNull()))


def ingest_click_files(spark: SparkSession, source: str, target: str) -> IngestResult:
    """Read raw click Parquet with the declared schema, write the clean
    table to ``target/clean`` and rows without event time to
    ``target/quarantine``. Both writes replace their table, so a rerun gives
    the same output rather than duplicates."""
    raw = spark.read.schema(WEB_EVENTS).parquet(source)
    result = clean_clicks(raw)
    replace_table(result.clean, f"{target}/clean")
    replace_table(result.quarantine, f"{target}/quarantine")
    return IngestResult(spark.read.parquet(f"{target}/clean"),
                        spark.read.parquet(f"{target}/quarantine"))


def web_events_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the click files into a clean table and return it."""
    target = workspace(spark, "web_events_ingest")
    return ingest_click_files(spark, table_path(sf_dir, "web_events"), target).clean


WEB_EVENTS_INGEST_SQL = """
SELECT id, "user", url, timestamp, make_timestamp(timestamp * 1000) AS event_time, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
  FROM web_events WHERE timestamp IS NOT NULL) WHERE rn = 1
"""
