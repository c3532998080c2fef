"""Failed-login streak alarms on a live login stream.

An alarm row is written for every failure that leaves its user's streak at
the threshold or above. Streaks within a micro-batch are running aggregates,
so a user with most of the rows is spread over many tasks; between batches
the job keeps one number per user, in a table named by batch id. A replayed
batch rewrites its alarms: none is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.operators.patterns import streak_alarms
from tempora.sources.tables import LOGIN_EVENTS
from tempora.streaming.state import VersionedTable, read_outputs, write_batch_output

ALARMS = T.StructType([T.StructField("userId", T.StringType()),
                       T.StructField("seq", T.LongType()),
                       T.StructField("timestamp", T.LongType()),
                       T.StructField("streak", T.IntegerType())])
STREAKS = T.StructType([T.StructField("userId", T.StringType()),
                        T.StructField("carried", T.IntegerType())])


class StreakAlarmJob:
    def __init__(self, base: str, threshold: int = 3):
        self.base, self.threshold = base.rstrip("/"), threshold
        self.streaks = VersionedTable(f"{self.base}/state/streaks", STREAKS)
        self.output = f"{self.base}/alarms"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.streaks.read_before(batch.sparkSession, batch_id)
        logins = (batch.where(F.col("userId").isNotNull())
                  .select("userId", "seq", "timestamp", "eventType")
                  .join(before, "userId", "left").persist())
        counted = streak_alarms(logins, ["userId"], "seq", F.col("eventType") == "fail",
                                F.col("eventType") == "success", self.threshold,
                                start=F.coalesce("carried", F.lit(0))).persist()
        try:
            write_batch_output(counted.where("__alarm").select(*ALARMS.fieldNames()),
                               self.output, batch_id)
            after = (counted.groupBy("userId").agg(F.max(F.struct("seq", "streak")).alias("last"))
                     .select("userId", F.col("last.streak").alias("carried")))
            self.streaks.write(before.join(after, "userId", "left_anti").unionByName(after), batch_id)
        finally:
            counted.unpersist()
            logins.unpersist()

    def start(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        raw = spark.readStream.schema(LOGIN_EVENTS).parquet(source)
        return (raw.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def result(self, spark: SparkSession) -> DataFrame:
        return read_outputs(spark, self.output, ALARMS).select(*ALARMS.fieldNames())
