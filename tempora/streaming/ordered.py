"""Live streams read in event-time order.

A row waits until the watermark has passed it: no row still to come can then sort
before it. Rows so released are final, and each job looks at them together with
the few older rows that can still meet later ones. Where a batch ends or the job
restarts makes no difference to what is emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.functions.strings import code_points
from tempora.operators.frames import trailing_time_sum, with_previous_distinct
from tempora.operators.patterns import adjacent_runs
from tempora.operators.topn import top_n_per_group
from tempora.plans.actions import LIMIT_MS, views_then_buy_by_policy
from tempora.sources.tables import LOGIN_EVENTS, USER_ACTIONS, WEB_EVENTS
from tempora.streaming.state import (ArrivalMark, VersionedTable, column_names, met_on_arrival, read_outputs,
                                     write_batch_output)

BEGINNING, END = -(1 << 62), 1 << 62


class EventOrderJob:
    """A streaming query whose subclasses see rows in event-time order.

    Rows more than `delay` ms behind the greatest event time that came before them
    are left out. Subclasses name the stream's schema, the columns they keep
    (``timestamp`` among them) and the columns they emit."""

    source: object
    kept: str
    emitted: str

    def __init__(self, base: str, delay: int = 10_000):
        self.base, self.delay = base.rstrip("/"), delay
        self.mark = ArrivalMark(f"{self.base}/state/mark")
        self.rows = VersionedTable(f"{self.base}/state/rows", self.kept)
        self.output = f"{self.base}/output"

    def pick(self, batch: DataFrame) -> DataFrame:
        """The rows and columns of a batch that the job works on."""
        raise NotImplementedError

    def emit(self, rows: DataFrame, since: int) -> DataFrame:
        """What ends in a row at or after `since`; earlier rows were released
        before and only serve as its context."""
        raise NotImplementedError

    def tail(self, rows: DataFrame, until: int) -> DataFrame:
        """The released rows that rows at or after `until` can still need."""
        raise NotImplementedError

    def _passed(self, reached: int | None) -> int:
        return BEGINNING if reached is None else reached - self.delay

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch and the rows held feed several actions; compute each once.
        batch = batch.persist()
        spark = batch.sparkSession
        before = self.mark.before(spark, batch_id)
        in_time = F.col("max_before").isNull() | (F.col("timestamp") >= F.col("max_before") - self.delay)
        new = self.pick(met_on_arrival(batch, before).where(in_time & F.col("timestamp").isNotNull()))
        held = self.rows.read_before(spark, batch_id).unionByName(new).persist()
        try:
            until = self._passed(self.mark.advance(batch, before, batch_id))
            released = held.where(F.col("timestamp") < until)
            write_batch_output(self.emit(released, self._passed(before)), self.output, batch_id)
            self.rows.write(held.where(F.col("timestamp") >= until).unionByName(self.tail(released, until)), batch_id)
        finally:
            held.unpersist()
            batch.unpersist()

    def start(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        return (spark.readStream.schema(self.source).parquet(source).writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def finish(self, spark: SparkSession) -> None:
        """End of a bounded stream: release every row still waiting."""
        last = self.rows.latest_id(spark)
        if last >= 0:
            since = self._passed(self.mark.before(spark, last + 1))
            write_batch_output(self.emit(self.rows.read(spark, last), since), self.output, last + 1)
            self.rows.write(spark.createDataFrame([], self.kept), last + 1)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_outputs(spark, self.output, self.emitted).select(*column_names(self.emitted))


class TrailingFrameJob(EventOrderJob):
    """Each click with the id sum of the trailing `span` ms, and the id sum and
    longest URL of it and the click before. Kept: the last `span` ms and the last click."""

    source = WEB_EVENTS
    kept = "id bigint, seq bigint, timestamp bigint, url_length int"
    emitted = "id bigint, seq bigint, timestamp bigint, second_sum bigint, pair_sum bigint, pair_max_url_length int"

    def __init__(self, base: str, delay: int = 10_000, span: int = 1_000):
        super().__init__(base, delay)
        self.span = span

    def pick(self, batch):
        return batch.select("id", "seq", "timestamp", code_points("url").cast("int").alias("url_length"))

    def emit(self, rows, since):
        pairs = with_previous_distinct(rows, ["timestamp", "id", "seq"], {"id": F.col("id"), "url_length": F.col("url_length")})
        instants = rows.groupBy("timestamp").agg(F.sum("id").alias("ids"))
        sums = trailing_time_sum(instants, "timestamp", "ids", self.span, "second_sum").select("timestamp", "second_sum")
        return pairs.where(F.col("timestamp") >= since).join(sums, "timestamp").select(
            "id", "seq", "timestamp", "second_sum", (F.col("id") + F.coalesce("prev.id", F.lit(0))).alias("pair_sum"),
            F.greatest("url_length", "prev.url_length").alias("pair_max_url_length"))

    def tail(self, rows, until):
        newest = rows.agg(F.max("timestamp")).first()[0]
        return rows if newest is None else rows.where(F.col("timestamp") >= min(until - self.span, newest))


class FailureRunJob(EventOrderJob):
    """Adjacent failed logins of a user: `runs` gives each length with the time that
    the run must stay below, if any. Kept: the failures that a user's rows end in, one
    fewer than the longest run."""

    source = LOGIN_EVENTS
    kept = "userId string, seq bigint, timestamp bigint, failed boolean"
    emitted = "userId string, n int, first_seq bigint, seqs array<bigint>, times array<bigint>"

    def __init__(self, base: str, delay: int = 10_000, runs: tuple[tuple[int, int | None], ...] = ((3, None), (4, 10_000))):
        super().__init__(base, delay)
        self.runs = runs

    def pick(self, batch):
        return batch.where(F.col("userId").isNotNull()).select(
            "userId", "seq", "timestamp", F.coalesce(F.col("eventType") == "fail", F.lit(False)).alias("failed"))

    def emit(self, rows, since):
        found = None
        for n, limit in self.runs:
            runs = adjacent_runs(rows, ["userId"], ["timestamp", "seq"], F.col("failed"), n,
                                 {"seq": F.col("seq"), "time": F.col("timestamp")})
            first, last = F.get("rows", F.lit(0)), F.get("rows", F.lit(n - 1))
            wanted = last["time"] >= since
            if limit is not None:
                wanted &= last["time"] - first["time"] < limit
            runs = runs.where(wanted).select("userId", F.lit(n).alias("n"), first["seq"].alias("first_seq"),
                                             F.col("rows.seq").alias("seqs"), F.col("rows.time").alias("times"))
            found = runs if found is None else found.unionByName(runs)
        return found

    def tail(self, rows, until):
        latest = top_n_per_group(rows, ["userId"], [F.col("timestamp").desc(), F.col("seq").desc()],
                                 max(n for n, _ in self.runs) - 1, "back")
        broken = F.min(F.when(~F.col("failed"), F.col("back"))).over(Window.partitionBy("userId"))
        return (latest.withColumn("broken", broken).where(F.col("broken").isNull() | (F.col("back") < F.col("broken")))
                .drop("back", "broken"))


class ViewsThenBuyJob(EventOrderJob):
    """One or more views, then a buy within the time limit, under every overlap
    policy. Which matches a buy ends depends on the rows within the limit before it
    alone, so only those are kept."""

    source = USER_ACTIONS
    kept = "name string, action string, timestamp bigint, seq bigint"
    emitted = ("policy string, name string, first_seq bigint, last_seq bigint, a_count int, b_seq bigint, "
               "first_ts bigint, b_ts bigint")

    def pick(self, batch):
        return (batch.where(F.col("name").isNotNull() & F.col("action").isin("view", "Buy"))
                .select("name", "action", "timestamp", "seq"))

    def emit(self, rows, since):
        return views_then_buy_by_policy(rows).where(F.col("b_ts") >= since)

    def tail(self, rows, until):
        return rows.where(F.col("timestamp") > until - LIMIT_MS)
