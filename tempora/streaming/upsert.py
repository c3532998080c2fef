"""A table of per-name weighted averages kept current from the score stream.

Running sums per name (``sum(score * weight)``, ``sum(weight)``) are a
streaming aggregation in update mode: Spark keeps them in the state store
and hands each micro-batch only the names whose sums changed, with their
absolute values. Upserting absolute values is idempotent, so a retried
batch changes nothing. The target is rewritten as a new version per batch
id: the previous version without the changed names, plus the changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.operators.running import weighted_quotient
from tempora.sources.tables import USER_SCORES
from tempora.streaming.state import VersionedTable

TARGET = T.StructType([T.StructField("name", T.StringType()),
                       T.StructField("sum_sw", T.LongType()),
                       T.StructField("sum_w", T.LongType()),
                       T.StructField("weighted_avg", T.LongType())])


class WeightedAvgUpsertJob:
    def __init__(self, base: str):
        self.target = VersionedTable(f"{base.rstrip('/')}/target", TARGET)
        self.changed = VersionedTable(f"{base.rstrip('/')}/changed", TARGET)

    def process(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        rows = changed.select("name", "sum_sw", "sum_w",
                              weighted_quotient("sum_sw", "sum_w").alias("weighted_avg"))
        # Written first, as the next step uses them twice and would aggregate the batch again.
        self.changed.write(rows, batch_id)
        rows = self.changed.read(spark, batch_id)
        previous = self.target.read_before(spark, batch_id)
        kept = previous.join(rows.select("name"), previous["name"].eqNullSafe(rows["name"]),
                             "left_anti")
        self.target.write(kept.unionByName(rows), batch_id)

    def start(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        scores = spark.readStream.schema(USER_SCORES).parquet(source)
        usable = F.col("score").isNotNull() & F.col("weight").isNotNull()
        sums = scores.groupBy("name").agg(
            F.sum(F.when(usable, F.col("score").cast("bigint") * F.col("weight"))
                  .otherwise(F.lit(0))).alias("sum_sw"),
            F.sum(F.when(usable, F.col("weight").cast("bigint"))
                  .otherwise(F.lit(0))).alias("sum_w"))
        return (sums.writeStream.outputMode("update").foreachBatch(self.process)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def result(self, spark: SparkSession) -> DataFrame:
        latest = self.target.latest_id(spark)
        return self.target.read(spark, latest).select("name", "weighted_avg")
