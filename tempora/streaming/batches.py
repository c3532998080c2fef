"""A sink that takes rows in batches of a fixed size, in arrival order.

Batches are cut by count, whatever the micro-batches were. What is left over
waits in the state, also across a restart, until later rows complete it. All
batches that a micro-batch completes are written in one write named by its id, so
a retry replaces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.plans.scores import count_batches
from tempora.sources.tables import USER_SCORES
from tempora.streaming.state import VersionedTable, read_outputs, write_batch_output

WAITING = "batch_no bigint, pos int, seq bigint, name string, score int"


class CountBatchJob:
    def __init__(self, base: str, size: int = 6):
        self.size = size
        self.waiting = VersionedTable(f"{base.rstrip('/')}/state/waiting", WAITING)
        self.written = VersionedTable(f"{base.rstrip('/')}/state/written", "batches bigint")
        self.output = f"{base.rstrip('/')}/output"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, ["seq", "name", "score"]
        before = self.written.read_before(spark, batch_id).first()
        done = before["batches"] if before else 0
        rows = self.waiting.read_before(spark, batch_id).select(columns).unionByName(batch.select(columns)).persist()
        try:
            numbered = count_batches(rows, "seq", self.size).withColumn("batch_no", F.col("batch_no") + done)
            numbered = numbered.select("batch_no", "pos", *columns, "complete")
            write_batch_output(numbered.where("complete").drop("complete"), self.output, batch_id)
            self.waiting.write(numbered.where("not complete").drop("complete"), batch_id)
            self.written.write(spark.createDataFrame([(done + rows.count() // self.size,)], "batches bigint"), batch_id)
        finally:
            rows.unpersist()

    def start(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        scores = spark.readStream.schema(USER_SCORES).parquet(source)
        return (scores.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def result(self, spark: SparkSession) -> DataFrame:
        """The batches written so far, and the rows that wait for theirs."""
        waiting = self.waiting.read(spark, self.waiting.latest_id(spark))
        return read_outputs(spark, self.output, WAITING).select(*waiting.columns, F.lit(True).alias("complete")).unionByName(
            waiting.withColumn("complete", F.lit(False)))
