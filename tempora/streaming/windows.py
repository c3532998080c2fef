"""Sliding-window view counts on a live click stream with a watermark.

The watermark a row meets is the greatest event time among rows that
arrived before it, less the allowed delay. A (row, window) pair whose
window already ended behind that watermark is dropped; the row may still
count in its other, later window. Open window counts are the job's state;
a window is emitted once, when the watermark passes its end, and leaves the
state, so the state holds only the windows still open. All of a window's
counts close together, so they can be ranked as they are emitted.

Each micro-batch runs as a ``foreachBatch`` step that reads the state of
the previous batch and writes its own, named by batch id, so a replayed
batch rewrites rather than double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.operators.lateness import max_time_before
from tempora.operators.topn import top_n_per_group
from tempora.operators.windows import assign_windows
from tempora.sources.tables import WEB_EVENTS
from tempora.streaming.state import VersionedTable, read_outputs, write_batch_output

COUNTS = T.StructType([T.StructField("url", T.StringType()),
                       T.StructField("window_start", T.LongType()),
                       T.StructField("window_end", T.LongType()),
                       T.StructField("count", T.LongType())])
RANK = T.StructType([T.StructField("rank", T.IntegerType())])
MARK = T.StructType([T.StructField("max_ts", T.LongType())])


class SlidingCountJob:
    """Per-URL counts in ``size`` ms windows sliding by ``slide`` ms; with
    ``top``, only the ``top`` most viewed URLs of each window and their rank."""

    def __init__(self, base: str, size: int = 10_000, slide: int = 5_000,
                 delay: int = 10_000, top: int | None = None):
        self.base, self.size, self.slide, self.delay = base.rstrip("/"), size, slide, delay
        self.top = top
        self.state = VersionedTable(f"{self.base}/state/open", COUNTS)
        self.mark = VersionedTable(f"{self.base}/state/mark", MARK)
        self.output = f"{self.base}/output"

    def _emit(self, closed: DataFrame, batch_id: int) -> None:
        if self.top:
            closed = top_n_per_group(closed, ["window_end"], [F.col("count").desc(), F.col("url").asc()],
                                     self.top).withColumn("rank", F.col("rank").cast("int"))
        write_batch_output(closed, self.output, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several actions and writes; read its source once.
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = self.mark.read_before(spark, batch_id).first()
        m0 = prior["max_ts"] if prior else None
        rows = batch.select("url", "timestamp", "seq")
        marked = max_time_before(rows).withColumn(
            "__m", F.greatest(F.col("max_before"), F.lit(m0).cast("bigint")))
        views = assign_windows(
            marked.where(F.col("timestamp").isNotNull() & F.col("url").isNotNull()),
            "timestamp", self.size, self.slide)
        counted = views.where(F.col("__m").isNull()
                              | (F.col("window_end") > F.col("__m") - F.lit(self.delay)))
        fresh = counted.groupBy("url", "window_start", "window_end").agg(
            F.count(F.lit(1)).alias("count"))
        merged = (self.state.read_before(spark, batch_id).unionByName(fresh)
                  .groupBy("url", "window_start", "window_end")
                  .agg(F.sum("count").alias("count")))
        batch_max = rows.agg(F.max("timestamp")).first()[0]
        seen = [v for v in (m0, batch_max) if v is not None]
        m1 = max(seen) if seen else None
        if m1 is None:
            closed = merged.where(F.lit(False))
            still_open = merged
        else:
            watermark = m1 - self.delay
            closed = merged.where(F.col("window_end") <= watermark)
            still_open = merged.where(F.col("window_end") > watermark)
        self._emit(closed, batch_id)
        self.state.write(still_open, batch_id)
        self.mark.write(spark.createDataFrame([(m1,)], MARK), batch_id)

    def start(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        raw = spark.readStream.schema(WEB_EVENTS).parquet(source)
        return (raw.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def finish(self, spark: SparkSession) -> None:
        """End of a bounded stream: emit every window still open."""
        last = self.state.latest_id(spark)
        if last >= 0:
            rest = self.state.read(spark, last)
            self._emit(rest, last + 1)
            self.state.write(rest.where(F.lit(False)), last + 1)
            self.mark.write(self.mark.read(spark, last), last + 1)

    def result(self, spark: SparkSession) -> DataFrame:
        columns = ["url", "count", "window_start", "window_end"]
        if self.top:
            columns = ["window_end", "rank", "url", "count"]
        return read_outputs(spark, self.output, T.StructType(COUNTS.fields + RANK.fields)).select(*columns)
