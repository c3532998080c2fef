"""Order status on a live order stream: each creation becomes ``paid`` or
``timeout`` once event time allows no other answer.

Rows behind the watermark (the greatest earlier event time less 10 s) are
left out. A creation is decided as paid once the watermark reaches its
payment (no earlier payment can still arrive), and as timed out once the
watermark reaches ``create + 15 min``. The state holds only creations still
open and the payments that could close them, i.e. the last 15 minutes of
event time, and each batch writes decided orders to the paid and timeout
tables in folders named by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.operators.lateness import max_time_before
from tempora.plans.orders import PAY_LIMIT_MS, creations_with_payment
from tempora.sources.tables import ORDER_EVENTS
from tempora.streaming.state import VersionedTable, write_batch_output

MARK = T.StructType([T.StructField("max_ts", T.LongType())])
STATUS_COLS = ["orderId", "create_seq", "create_ts", "status", "pay_seq", "pay_ts"]


class OrderStatusJob:
    def __init__(self, base: str, delay: int = 10_000, limit_ms: int = PAY_LIMIT_MS):
        self.base, self.delay, self.limit = base.rstrip("/"), delay, limit_ms
        self.pending = VersionedTable(f"{self.base}/state/pending", ORDER_EVENTS)
        self.mark = VersionedTable(f"{self.base}/state/mark", MARK)

    def _emit(self, decided: DataFrame, batch_id: int) -> None:
        out = decided.select(*STATUS_COLS)
        write_batch_output(out.where(F.col("status") == "paid"), f"{self.base}/paid", batch_id)
        write_batch_output(out.where(F.col("status") == "timeout"),
                           f"{self.base}/timeout", batch_id)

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
        marked = max_time_before(batch).withColumn(
            "__m", F.greatest(F.col("max_before"), F.lit(m0).cast("bigint")))
        accepted = (marked.where(F.col("__m").isNull()
                                 | (F.col("timestamp") >= F.col("__m") - F.lit(self.delay)))
                    .where(F.col("eventType").isin("create", "pay"))
                    .select(*ORDER_EVENTS.fieldNames()))
        rows = self.pending.read_before(spark, batch_id).unionByName(accepted)
        batch_max = batch.agg(F.max("timestamp")).first()[0]
        seen = [v for v in (m0, batch_max) if v is not None]
        m1 = max(seen) if seen else None
        status = creations_with_payment(rows, self.limit)
        if m1 is None:
            decided = status.where(F.lit(False))
        else:
            w = m1 - self.delay
            decided = status.where(
                ((F.col("status") == "paid") & (F.col("pay_ts") <= w))
                | ((F.col("status") == "timeout") & (F.col("create_ts") + self.limit <= w)))
        self._emit(decided, batch_id)
        keep = rows.join(decided.select(F.col("create_seq").alias("seq")), "seq", "left_anti")
        if m1 is not None:
            keep = keep.where(F.col("timestamp") >= F.lit(m1 - self.delay - self.limit))
        self.pending.write(keep, batch_id)
        self.mark.write(spark.createDataFrame([(m1,)], MARK), batch_id)

    def start(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        raw = spark.readStream.schema(ORDER_EVENTS).parquet(source)
        return (raw.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def finish(self, spark: SparkSession) -> None:
        """End of a bounded stream closes every open order."""
        last = self.pending.latest_id(spark)
        if last >= 0:
            self._emit(creations_with_payment(self.pending.read(spark, last), self.limit),
                       last + 1)
            self.pending.write(self.pending.read(spark, last).where(F.lit(False)), last + 1)

    def result(self, spark: SparkSession) -> DataFrame:
        paid = spark.read.parquet(f"{self.base}/paid").select(*STATUS_COLS)
        timeout = spark.read.parquet(f"{self.base}/timeout").select(*STATUS_COLS)
        return paid.unionByName(timeout)
