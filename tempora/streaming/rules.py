"""Live user actions matched against rules that arrive on a second stream.

The rule stream is appended to a rule table by its own query; every
micro-batch of the action stream reads that table as it is then, so a new
rule applies without restarting anything. Each name's previous action is
carried between batches in a state table versioned by batch id. An action that
is not older than the newest known rule could still be governed by a rule that
has not arrived, so it waits in the state until the rule stream has moved past
its time (or the streams end).

Rules may also arrive late, behind actions that are already decided. Every
decided action is therefore kept, and a late rule has the actions from its time
on decided again; the newest decision about an action counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.operators.joins import as_of_join
from tempora.operators.prefix import prefix_aggregate
from tempora.sources.tables import ACTION_RULES, USER_ACTIONS
from tempora.streaming.state import VersionedTable, path_exists, read_outputs, write_batch_output

LAST = T.StructType([T.StructField("name", T.StringType()),
                     T.StructField("seq", T.LongType()),
                     T.StructField("action", T.StringType())])
WAITING = T.StructType([T.StructField("name", T.StringType()),
                        T.StructField("seq", T.LongType()),
                        T.StructField("timestamp", T.LongType()),
                        T.StructField("prev_action", T.StringType()),
                        T.StructField("action", T.StringType())])
DECISIONS = T.StructType(WAITING.fields + [T.StructField("rule_id", T.LongType()),
                                           T.StructField("batch", T.LongType())])
MATCH_COLS = ["name", "seq", "timestamp", "prev_action", "action", "rule_id"]


class RuleMatchJob:
    def __init__(self, base: str):
        self.base = base.rstrip("/")
        self.rules_path = f"{self.base}/rules"
        self.last = VersionedTable(f"{self.base}/state/last", LAST)
        self.waiting = VersionedTable(f"{self.base}/state/waiting", WAITING)
        self.known = VersionedTable(f"{self.base}/state/known_rules", ACTION_RULES)
        self.decided = f"{self.base}/decided"
        self.output = f"{self.base}/decisions"

    def rules(self, spark: SparkSession) -> DataFrame:
        if path_exists(spark, f"{self.rules_path}/_spark_metadata"):
            return spark.read.schema(ACTION_RULES).parquet(self.rules_path)
        return spark.createDataFrame([], ACTION_RULES)

    def _match(self, rows: DataFrame, rules: DataFrame) -> DataFrame:
        """Each row with the rule that it matches, null for none."""
        ruled = as_of_join(rows, rules, "timestamp", "valid_from",
                           ["valid_from", "rule_id"], ["action1", "action2"], out="__rule")
        hit = ((F.col("__rule.action1") == F.col("prev_action"))
               & (F.col("__rule.action2") == F.col("action")))
        return ruled.select(*MATCH_COLS[:-1], F.when(hit, F.col("__rule.rule_id")).alias("rule_id"))

    def _decide(self, rows: DataFrame, rules: DataFrame, batch_id: int) -> None:
        """Write the matches of ``rows``, and new decisions about earlier rows
        whose rule may have changed since the last batch."""
        spark = rows.sparkSession
        decisions = self._match(rows, rules).where(F.col("rule_id").isNotNull())
        known = self.known.read_before(spark, batch_id)
        newest = known.agg(F.max("valid_from")).first()[0]
        late = None if newest is None else rules.exceptAll(known).where(
            F.col("valid_from") < F.lit(newest)).agg(F.min("valid_from")).first()[0]
        if late is not None:
            earlier = read_outputs(spark, self.decided, T.StructType(WAITING.fields + DECISIONS.fields[-1:]))
            again = earlier.where((F.col("batch") < batch_id) & (F.col("timestamp") >= F.lit(late)))
            decisions = decisions.unionByName(self._match(again.drop("batch"), rules))
        write_batch_output(decisions, self.output, batch_id)
        write_batch_output(rows, self.decided, batch_id)
        self.known.write(rules, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several actions and writes; read its source once.
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        named = batch.where(F.col("name").isNotNull()).select("name", "seq", "timestamp",
                                                              "action")
        last = self.last.read_before(spark, batch_id)
        carried = last.select("name", F.struct(F.col("seq").alias("s"),
                                               F.col("action").alias("a")).alias("__carry"))
        with_prev = prefix_aggregate(
            named, {"__prev": ("max", F.struct(F.col("seq").alias("s"),
                                               F.col("action").alias("a")))},
            ["seq"], partition_by=["name"], include_current=False)
        rows = (with_prev.join(carried, with_prev["name"].eqNullSafe(carried["name"]), "left")
                .drop(carried["name"])
                .select("name", "seq", "timestamp",
                        F.coalesce(F.col("__prev.a"),
                                   F.when(F.col("__prev").isNull(), F.col("__carry.a")))
                        .alias("prev_action"), "action"))
        new_last = (named.groupBy("name")
                    .agg(F.max(F.struct("seq", "action")).alias("__l"))
                    .select("name", "__l.seq", "__l.action"))
        self.last.write(last.join(new_last.select("name"), "name", "left_anti")
                        .unionByName(new_last), batch_id)
        rules = self.rules(spark)
        horizon = rules.agg(F.max("valid_from")).first()[0]
        candidates = self.waiting.read_before(spark, batch_id).unionByName(rows)
        ready_cond = F.lit(False) if horizon is None else F.col("timestamp") < F.lit(horizon)
        self._decide(candidates.where(ready_cond), rules, batch_id)
        self.waiting.write(candidates.where(~ready_cond), batch_id)

    def start_rules(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        rules = spark.readStream.schema(ACTION_RULES).parquet(source)
        return (rules.writeStream.format("parquet").option("path", self.rules_path)
                .option("checkpointLocation", checkpoint).outputMode("append")
                .trigger(availableNow=True).start())

    def start(self, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
        actions = spark.readStream.schema(USER_ACTIONS).parquet(source)
        return (actions.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def finish(self, spark: SparkSession) -> None:
        """Both streams ended: match the actions still waiting."""
        last = self.waiting.latest_id(spark)
        if last >= 0:
            waiting = self.waiting.read(spark, last)
            self._decide(waiting, self.rules(spark), last + 1)
            self.waiting.write(waiting.where(F.lit(False)), last + 1)

    def result(self, spark: SparkSession) -> DataFrame:
        newest = F.max("batch").over(Window.partitionBy("name", "seq"))
        return (read_outputs(spark, self.output, DECISIONS).withColumn("newest", newest)
                .where((F.col("batch") == F.col("newest")) & F.col("rule_id").isNotNull())
                .select(*MATCH_COLS))
