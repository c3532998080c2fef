"""Updating results emitted as changelogs: the top-2 of the longest URLs, and
orders joined with their payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.strings import code_points
from tempora.operators.changelog import outer_join_log
from tempora.operators.prefix import prefix_aggregate
from tempora.session import workspace
from tempora.sources.sinks import append_table, stored
from tempora.sources.tables import read_table


def running_top2(rows: DataFrame, key: Column, order: list[str]) -> DataFrame:
    """For every row (in ``order``), the best and second-best ``key`` (the
    smallest values) among earlier rows and among rows up to it.

    The running best is a running minimum. The running second best uses
    ``second(S + x) = min(second(S), max(first(S), x))``: it is the running
    minimum of ``q = max(best before the row, key)``. Two running minima,
    no sequential scan. Adds ``b1``, ``b2`` (before) and ``a1``, ``a2``
    (after).
    """
    with_key = rows.withColumn("__k", key)
    first = prefix_aggregate(with_key, {"b1": ("min", F.col("__k"))}, order,
                             include_current=False)
    q = first.withColumn("__q", F.when(F.col("b1").isNotNull(),
                                       F.greatest(F.col("b1"), F.col("__k"))))
    second = prefix_aggregate(q, {"b2": ("min", F.col("__q"))}, order,
                              include_current=False, stats_from=rows)
    return (second.withColumn("a1", F.least(F.col("b1"), F.col("__k")))
            .withColumn("a2", F.least(F.col("b2"), F.col("__q")))
            .drop("__k", "__q"))


def _changes(before: Column, after: Column, rank: int) -> Column:
    def entry(op, e):
        return F.struct(F.lit(op).alias("op"), F.lit(rank).alias("rank"), e.alias("e"))
    return (F.when(after.isNull() | before.eqNullSafe(after), F.array())
            .when(before.isNull(), F.array(entry("+I", after)))
            .otherwise(F.array(entry("-U", before), entry("+U", after))))


def top2_longest_log(clicks: DataFrame) -> DataFrame:
    """The changelog of the top-2 longest URLs (ties by id, then seq) as
    clicks arrive in ``seq`` order. Copies of a row arrive one after
    another; past the second copy they cannot change the list, so each
    ``seq`` is taken at most twice. ``change_no`` orders the changes of one
    ``seq``, copies included."""
    per_seq = (clicks.where(F.col("url").isNotNull())
               .groupBy("seq").agg(F.first("id").alias("id"),
                                   F.first(code_points("url")).alias("len"),
                                   F.count(F.lit(1)).alias("__c")))
    arrivals = per_seq.withColumn("__copy", F.explode(F.sequence(F.lit(1),
                                                                 F.least("__c", F.lit(2)))))
    key = F.struct((-F.col("len")).alias("neg_len"), F.col("id").alias("id"),
                   F.col("seq").alias("seq"))
    states = running_top2(arrivals, key, ["seq", "__copy"])
    log = states.select(
        F.col("seq").alias("cause_seq"), "__copy",
        F.posexplode(F.concat(_changes(F.col("b1"), F.col("a1"), 1),
                              _changes(F.col("b2"), F.col("a2"), 2))).alias("change_no", "c"))
    # Copies of a row share its seq: number their changes one after another
    # so the log replays in (cause_seq, change_no) order. At most two copies
    # with four changes each share a seq, so these window groups are tiny.
    w = Window.partitionBy("cause_seq").orderBy("__copy", "change_no")
    log = log.withColumn("change_no", F.row_number().over(w) - 1)
    return log.select("cause_seq", F.col("change_no").cast("int"), F.col("c.op").alias("op"),
                      F.col("c.rank").cast("int").alias("rank"), F.col("c.e.id").alias("id"),
                      F.col("c.e.seq").alias("entry_seq"),
                      (-F.col("c.e.neg_len")).cast("int").alias("url_length"))


def top2_longest_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the changelog to a sink table and return the written rows."""
    sink = workspace(spark, "top2_longest_changelog")
    append_table(top2_longest_log(read_table(spark, sf_dir, "web_events")), sink)
    return spark.read.parquet(sink)


def latest_top2(log: DataFrame, clicks: DataFrame) -> DataFrame:
    """The list that replaying ``log`` leaves: the newest entry of each rank, with
    the user and URL of its click."""
    newest = log.where(F.col("op") != "-U").groupBy(F.col("rank").alias("row_num")).agg(
        F.max_by(F.struct("id", F.col("entry_seq").alias("seq"), "url_length"), F.struct("cause_seq", "change_no")).alias("e"))
    entries = newest.select("row_num", "e.*")
    return entries.join(clicks.select("seq", "user", "url").dropDuplicates(["seq"]), "seq").select(
        "row_num", "id", "seq", "user", "url", "url_length")


def top2_longest_urls(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """The two clicks with the longest URL, kept current as a changelog in
    ``target``; returns the list that the log leaves."""
    clicks = read_table(spark, sf_dir, "web_events")
    return latest_top2(stored(top2_longest_log(clicks), target or workspace(spark, "top2_longest_urls")), clicks)


def order_payment_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The full outer join of created orders and payments, kept current as order
    events arrive. Appends the changes to a sink table and returns them."""
    events = read_table(spark, sf_dir, "order_events")
    creates, pays = (events.where(F.col("eventType") == kind).select(
        "orderId", F.col("seq").alias(f"{kind}_seq"), F.col("timestamp").alias(f"{kind}_ts")) for kind in ("create", "pay"))
    log = outer_join_log(creates, pays, "orderId", "create_seq", "pay_seq")
    sink = workspace(spark, "order_payment_changelog")
    append_table(log.select("cause_seq", "change_no", "op", "orderId", "create_seq", "create_ts", "pay_seq", "pay_ts"), sink)
    return spark.read.parquet(sink)
