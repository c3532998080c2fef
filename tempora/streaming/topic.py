"""Continuous decode of the click topic into a table.

Each micro-batch decodes its messages and writes the decoded rows and the
undecodable messages (quarantine) to folders named by the batch id. The
batch's source offsets are committed in the checkpoint only after both
writes; a restart replays an uncommitted batch, which rewrites the same
folders, so no message is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.sources.tables import TOPIC_RECORDS
from tempora.sources.topic import CLICK_TOPIC, TopicTable
from tempora.streaming.state import write_batch_output

DECODED_COLS = ["partition", "offset", "id", "user", "url", "ts_int", "broker_time"]


class TopicIngestJob:
    def __init__(self, base: str, table: TopicTable = CLICK_TOPIC):
        self.base, self.table = base.rstrip("/"), table

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            decoded = self.table.decode(batch)
            rows = decoded.rows.withColumnRenamed("timestamp", "broker_time").select(*DECODED_COLS)
            write_batch_output(rows, f"{self.base}/rows", batch_id)
            write_batch_output(decoded.quarantine, f"{self.base}/quarantine", batch_id)
        finally:
            batch.unpersist()

    def start(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        """From recorded topic files; a broker-backed run passes
        ``self.table.read_stream(spark)`` to :meth:`start_from` instead."""
        raw = spark.readStream.schema(TOPIC_RECORDS).parquet(source)
        return self.start_from(raw, checkpoint)

    def start_from(self, records: DataFrame, checkpoint: str) -> StreamingQuery:
        return (records.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.base}/rows").select(*DECODED_COLS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.base}/quarantine").drop("batch")
