"""Window counts of the live click stream that speak up more than once: before a
window closes, or again for clicks that come after it closed.

What a click may still change depends on the event time that the stream had
reached when it arrived, never on how arrivals were cut into batches. State is
one row per URL and open window (or per firing of it), and leaves once no click
can change it any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.functions.time import ceil_steps, floor_to
from tempora.operators.lateness import with_arrival
from tempora.operators.prefix import prefix_aggregate
from tempora.session import workspace
from tempora.sources.sinks import stored
from tempora.sources.tables import WEB_EVENTS
from tempora.streaming.state import (ArrivalMark, VersionedTable, column_names, drop_dir, met_on_arrival, read_outputs,
                                     write_batch_output)

WINDOWS = "url string, window_start bigint, on_time bigint, late bigint"
REVISIONS = "url string, window_start bigint, window_end bigint, revision int, count bigint"
FIRINGS = "url string, window_start bigint, firing int, n bigint"
EARLY_COUNTS = "url string, window_start bigint, window_end bigint, fire_time bigint, count bigint, is_final boolean"


class ClickWindowJob:
    """A query over the click stream whose batches see the greatest event times
    before and after the batch."""

    def __init__(self, base: str, size: int = 20_000, delay: int = 10_000):
        self.base, self.size, self.delay = base.rstrip("/"), size, delay
        self.mark = ArrivalMark(f"{self.base}/state/mark")
        self.output = f"{self.base}/output"

    def take(self, clicks: DataFrame, before: int | None, after: int | None, batch_id: int) -> None:
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several actions and writes; read its source once.
        batch = batch.where(F.col("timestamp").isNotNull()).persist()
        try:
            before = self.mark.before(batch.sparkSession, batch_id)
            self.take(batch, before, self.mark.advance(batch, before, batch_id), batch_id)
        finally:
            batch.unpersist()

    def watermark(self, reached: int | None) -> int | None:
        return None if reached is None else reached - self.delay

    def start(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        clicks = spark.readStream.schema(WEB_EVENTS).parquet(source)
        return (clicks.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


class LateRevisionJob(ClickWindowJob):
    """Counts per URL and window: revision 0 when the window closes, and another
    for each click that comes up to `lateness` ms after. Later ones are set aside."""

    def __init__(self, base: str, size: int = 20_000, delay: int = 10_000, lateness: int = 20_000):
        super().__init__(base, size, delay)
        self.lateness = lateness
        self.windows = VersionedTable(f"{self.base}/state/windows", WINDOWS)
        self.too_late = f"{self.base}/too_late"

    def _first(self, windows: DataFrame) -> DataFrame:
        return windows.where("on_time > 0").select(
            "url", "window_start", (F.col("window_start") + self.size).alias("window_end"), F.lit(0).alias("revision"),
            F.col("on_time").alias("count"))

    def take(self, clicks, before, after, batch_id):
        spark, key = clicks.sparkSession, ["url", "window_start"]
        scratch = workspace(spark, "late-revisions")
        placed = with_arrival(clicks, self.size, self.delay, self.lateness, before=before, folder=f"{scratch}/windows")
        write_batch_output(placed.where("arrival = 'too_late'").select(*WEB_EVENTS.fieldNames()), self.too_late, batch_id)
        counted = placed.where("arrival != 'too_late' and url is not null").select(*key, "seq", "arrival")
        new = counted.groupBy(*key).agg(
            F.count_if(F.col("arrival") == "on_time").alias("on_time"), F.count_if(F.col("arrival") != "on_time").alias("late"))
        old = self.windows.read_before(spark, batch_id).withColumn("earlier", F.col("late"))
        now = stored(old.unionByName(new, allowMissingColumns=True).groupBy(*key).agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("on_time", "late", "earlier")]), f"{scratch}/counts")

        def passed(reached: int | None, extra: int = 0) -> Column:
            return F.lit(False) if reached is None else F.col("window_start") + self.size + extra <= self.watermark(reached)

        # A window has all its clicks in time before the first late one comes, so `on_time` is final here.
        late = stored(counted.where("arrival != 'on_time'").select(*key, "seq"), f"{scratch}/late")
        late = prefix_aggregate(late, {"place": ("count", F.lit(1))}, ["seq"], partition_by=key)
        revised = (late.join(now, key).withColumn("revision", F.col("place") + F.col("earlier"))
                   .select(*key, (F.col("window_start") + self.size).alias("window_end"),
                           F.col("revision").cast("int"), (F.col("on_time") + F.col("revision")).alias("count")))
        write_batch_output(self._first(now.where(passed(after) & ~passed(before))).unionByName(revised), self.output, batch_id)
        self.windows.write(now.where(~passed(after, self.lateness)).drop("earlier"), batch_id)
        drop_dir(spark, scratch)

    def finish(self, spark: SparkSession) -> None:
        """End of a bounded stream: every open window closes."""
        last = self.windows.latest_id(spark)
        if last >= 0:
            reached = self.mark.before(spark, last + 1)
            rest = self.windows.read(spark, last)
            if reached is not None:
                rest = rest.where(F.col("window_start") + self.size > reached - self.delay)
            write_batch_output(self._first(rest), self.output, last + 1)
            self.windows.write(spark.createDataFrame([], WINDOWS), last + 1)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_outputs(spark, self.output, REVISIONS).select(*column_names(REVISIONS))


class EarlyCountJob(ClickWindowJob):
    """Counts per URL and window at its start, every `interval` ms of event time
    after, and at its end. A firing counts the clicks up to its time that came
    before the watermark passed it; it comes out when the watermark does."""

    def __init__(self, base: str, size: int = 20_000, delay: int = 10_000, interval: int = 5_000):
        super().__init__(base, size, delay)
        self.interval, self.last = interval, size // interval
        self.firings = VersionedTable(f"{self.base}/state/firings", FIRINGS)

    def _emit(self, counts: DataFrame, before: int | None, after: int | None, batch_id: int) -> None:
        """The firings that the watermark passed on its way from `before` to `after`."""
        fired = counts.select("url", "window_start", "n", F.explode(F.sequence("firing", F.lit(self.last))).alias("firing"))
        fired = fired.groupBy("url", "window_start", "firing").agg(F.sum("n").alias("count")).select(
            "url", "window_start", (F.col("window_start") + self.size).alias("window_end"),
            (F.col("window_start") + F.col("firing") * self.interval).alias("fire_time"), "count",
            (F.col("firing") == self.last).alias("is_final"))
        write_batch_output(fired.where(self._passed(after) & ~self._passed(before)), self.output, batch_id)

    @staticmethod
    def _passed(watermark: int | None) -> Column:
        # A click that meets the watermark T still counts at an early firing at T, but not at the window's end.
        return F.lit(False) if watermark is None else (
            (F.col("fire_time") < watermark) | (F.col("is_final") & (F.col("fire_time") == watermark)))

    def take(self, clicks, before, after, batch_id):
        start = floor_to("timestamp", self.size)
        steps = F.greatest(*(ceil_steps(F.col(t) - F.col("window_start"), self.interval) for t in ("timestamp", "watermark")))
        new = (met_on_arrival(clicks.select("seq", "timestamp", "url"), before)
               .withColumn("watermark", F.col("max_before") - self.delay)
               .withColumn("window_start", start).withColumn("window_end", start + self.size)
               .where("url is not null and (watermark is null or watermark < window_end)")
               .withColumn("firing", F.least(steps, F.lit(self.last)).cast("int"))
               .groupBy("url", "window_start", "firing").agg(F.count("*").alias("n")))
        counts = self.firings.read_before(clicks.sparkSession, batch_id).unionByName(new).groupBy(
            "url", "window_start", "firing").agg(F.sum("n").alias("n"))
        before, after = self.watermark(before), self.watermark(after)
        self._emit(counts, before, after, batch_id)
        open_ = F.lit(True) if after is None else F.col("window_start") + self.size > after
        self.firings.write(counts.where(open_), batch_id)

    def finish(self, spark: SparkSession) -> None:
        """End of a bounded stream: every firing still to come."""
        last = self.firings.latest_id(spark)
        if last >= 0:
            reached = self.mark.before(spark, last + 1)
            self._emit(self.firings.read(spark, last), self.watermark(reached), 1 << 62, last + 1)
            self.firings.write(spark.createDataFrame([], FIRINGS), last + 1)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_outputs(spark, self.output, EARLY_COUNTS).select(*column_names(EARLY_COUNTS))
