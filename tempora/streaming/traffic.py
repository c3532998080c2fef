"""An hourly traffic table kept current from the live click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.functions.time import hour_start
from tempora.sources.tables import WEB_EVENTS
from tempora.streaming.state import read_outputs

SEEN = "batch bigint, id_range bigint, id bigint"
VISITS = "batch bigint, hour_start bigint, url string, user string, views bigint"
TRAFFIC = "batch bigint, hour_start bigint, url string, views bigint, visitors bigint"


class PageTrafficJob:
    """Views and distinct visitors per page and hour, however late a click comes.

    Each batch adds its new clicks, summed per hour, page and user, and then writes
    the hours they fall in anew; a reader takes the newest version of every hour. An
    event delivered again is known by its id. Ids rise with event time and are filed
    in ranges of `ids_per_range`, so a batch reads only the ranges that it touches.
    All three tables are cut by batch: a retried batch replaces what it wrote."""

    def __init__(self, base: str, ids_per_range: int = 10_000_000):
        self.base, self.ids_per_range = base.rstrip("/"), ids_per_range
        self.seen, self.visits, self.traffic = (f"{self.base}/{t}" for t in ("seen", "visits", "traffic"))

    @staticmethod
    def _dealt(rows: DataFrame, part: str) -> DataFrame:
        """Deal each part to up to eight tasks, which then write as many files. Equal rows
        share a `slot`, so they can be counted where they are."""
        return rows.withColumn("slot", F.pmod(F.xxhash64(*rows.columns), F.lit(8))).repartition(part, "slot")

    @staticmethod
    def _write(dealt: DataFrame, table: str, part: str, batch_id: int) -> None:
        dealt.drop("slot").write.mode("overwrite").partitionBy(part).parquet(f"{table}/batch={batch_id:012d}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = (batch.where(F.col("timestamp").isNotNull()).groupBy("id")
                 .agg(F.min(F.struct("seq", "timestamp", "url", "user")).alias("click"))
                 .select("id", F.floor(F.col("id") / self.ids_per_range).alias("id_range"), "click.*").persist())
        try:
            ranges = [r[0] for r in first.select("id_range").distinct().collect()]
            known = (read_outputs(spark, self.seen, SEEN)
                     .where((F.col("batch") < batch_id) & F.col("id_range").isin(ranges)).select("id"))
            new = first.join(known, "id", "left_anti").persist()
            self._write(self._dealt(new.select("id_range", "id"), "id_range"), self.seen, "id_range", batch_id)
            clicks = new.where(F.col("url").isNotNull()).select(hour_start("timestamp").alias("hour_start"), "url", "user")
            counted = self._dealt(clicks, "hour_start").groupBy("hour_start", "slot", "url", "user").agg(F.count(F.lit(1)).alias("views"))
            self._write(counted, self.visits, "hour_start", batch_id)
            new.unpersist()
        finally:
            first.unpersist()
        visits = read_outputs(spark, self.visits, VISITS).where(F.col("batch") <= batch_id)
        hours = [r[0] for r in visits.where(F.col("batch") == batch_id).select("hour_start").distinct().collect()]
        # One row per visitor first: a page that everybody opens is then summed in parts.
        traffic = (visits.where(F.col("hour_start").isin(hours)).groupBy("hour_start", "url", "user")
                   .agg(F.sum("views").alias("views")).groupBy("hour_start", "url")
                   .agg(F.sum("views").alias("views"), F.count("user").alias("visitors")))
        self._write(self._dealt(traffic, "hour_start"), self.traffic, "hour_start", batch_id)

    def start(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        return (spark.readStream.schema(WEB_EVENTS).parquet(source).writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def result(self, spark: SparkSession) -> DataFrame:
        """The newest version of every hour."""
        traffic = read_outputs(spark, self.traffic, TRAFFIC)
        newest = traffic.groupBy("hour_start").agg(F.max("batch").alias("batch"))
        return traffic.join(newest, ["hour_start", "batch"]).select("hour_start", "url", "views", "visitors")
