"""Keyed running state over the score stream (``user_scores``): running
totals and averages, an expiring visit counter, the weighted average as a
named SQL aggregate and as a changelog, and count-batched output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators.changelog import value_changelog
from tempora.operators.prefix import prefix_aggregate
from tempora.operators.running import expiring_count, weighted_quotient
from tempora.sources.sinks import write_complete_batches
from tempora.sources.tables import read_table


def _scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "user_scores")


def running_score_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per name, in arrival order: the total of non-null scores so far."""
    rows = _scores(spark, sf_dir).select("name", "seq", "score")
    out = prefix_aggregate(rows, {"total": ("sum", F.col("score").cast("bigint"))},
                           ["seq"], partition_by=["name"])
    return out.select("name", "seq", "score",
                      F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"))


RUNNING_SCORE_TOTAL_SQL = """
SELECT name, seq, score,
       coalesce(sum(score) OVER (PARTITION BY name ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS total
FROM user_scores
"""


def running_score_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per name, in arrival order: the mean of non-null scores so far."""
    rows = _scores(spark, sf_dir).select("name", "seq", "score")
    out = prefix_aggregate(rows, {"__s": ("sum", F.col("score").cast("bigint")),
                                  "__n": ("count", F.col("score"))},
                           ["seq"], partition_by=["name"])
    return out.select("name", "seq", "score",
                      (F.col("__s") / F.nullif(F.col("__n"), F.lit(0)))
                      .cast("double").alias("avg_score"))


RUNNING_SCORE_AVERAGE_SQL = """
SELECT name, seq, score,
       avg(score) OVER (PARTITION BY name ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS avg_score
FROM user_scores
"""


def expiring_visit_counter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visits per name counted by a counter that expires after 3 s idle."""
    rows = _scores(spark, sf_dir).select("name", "seq", "timestamp")
    out = expiring_count(rows, ["name"], "seq", "timestamp", ttl=3_000)
    return out.select("name", "seq", "timestamp", "count")


EXPIRING_VISIT_COUNTER_SQL = """
WITH r AS (SELECT name, seq, timestamp,
                  CASE WHEN lag(timestamp) OVER w IS NULL
                         OR timestamp - lag(timestamp) OVER w >= 3000 THEN 1 ELSE 0 END AS reset
           FROM user_scores WINDOW w AS (PARTITION BY name ORDER BY seq)),
g AS (SELECT *, sum(reset) OVER (PARTITION BY name ORDER BY seq) AS run FROM r)
SELECT name, seq, timestamp,
       row_number() OVER (PARTITION BY name, run ORDER BY seq)::BIGINT AS count
FROM g
"""


# --- weighted average -------------------------------------------------------

WEIGHTED_AVG_FUNCTION = "weighted_avg_of_sums"


def register_weighted_avg(spark: SparkSession, name: str = WEIGHTED_AVG_FUNCTION) -> str:
    """Register ``name(sum_sw BIGINT, sum_w BIGINT) RETURNS BIGINT`` for SQL.

    SQL callers write ``name(sum(score * weight), sum(weight))``: the sums
    are built-in aggregates, so Spark pre-aggregates them map-side, and the
    named function finishes the quotient (truncated toward zero, null when
    the weights sum to zero). A Python aggregate could not pre-aggregate and
    would ship a hot name's rows to one worker.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(sum_sw BIGINT, sum_w BIGINT) "
              f"RETURNS BIGINT RETURN CASE WHEN sum_w = 0 THEN NULL "
              f"ELSE sum_sw DIV sum_w END")
    return name


def weighted_avg_per_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per name: sum(score*weight) div sum(weight), by the named SQL aggregate."""
    fn = register_weighted_avg(spark)
    _scores(spark, sf_dir).createOrReplaceTempView("user_scores")
    return spark.sql(f"""
        SELECT name,
               {fn}(sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL
                             THEN CAST(score AS BIGINT) * weight ELSE 0 END),
                    sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL
                             THEN CAST(weight AS BIGINT) ELSE 0 END)) AS weighted_avg
        FROM user_scores GROUP BY name""")


WEIGHTED_AVG_PER_NAME_SQL = """
SELECT name, CASE WHEN w = 0 THEN NULL ELSE (sw // w) END::BIGINT AS weighted_avg
FROM (SELECT name,
             coalesce(sum(score::BIGINT * weight) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL), 0) AS sw,
             coalesce(sum(weight::BIGINT) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL), 0) AS w
      FROM user_scores GROUP BY name)
"""


def weighted_avg_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-name weighted average as ``+I`` / ``-U`` / ``+U`` rows, one
    step per arriving score row."""
    rows = _scores(spark, sf_dir)
    usable = F.col("score").isNotNull() & F.col("weight").isNotNull()
    contrib = rows.select(
        "name", "seq",
        F.when(usable, F.col("score").cast("bigint") * F.col("weight"))
        .otherwise(F.lit(0)).alias("__sw"),
        F.when(usable, F.col("weight").cast("bigint")).otherwise(F.lit(0)).alias("__w"))
    sums = prefix_aggregate(contrib, {"__tsw": ("sum", F.col("__sw")),
                                      "__tw": ("sum", F.col("__w")),
                                      "__n": ("count", F.lit(1))},
                            ["seq"], partition_by=["name"])
    states = sums.select(
        "name", "seq", (F.col("__n") == 1).alias("__first"),
        (F.col("__tsw") - F.col("__sw")).alias("__tsw0"),
        (F.col("__tw") - F.col("__w")).alias("__tw0"), "__tsw", "__tw")
    states = states.select(
        "name", "seq", "__first",
        weighted_quotient("__tsw0", "__tw0").alias("__before"),
        weighted_quotient("__tsw", "__tw").alias("__after"))
    log = value_changelog(states, "__first", "__before", "__after", "weighted_avg")
    return log.select("seq", "step", "op", "name", "weighted_avg")


WEIGHTED_AVG_CHANGELOG_SQL = """
WITH c AS (SELECT name, seq,
                  CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN score::BIGINT * weight ELSE 0 END AS sw,
                  CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN weight::BIGINT ELSE 0 END AS w
           FROM user_scores),
s AS (SELECT name, seq, row_number() OVER win AS n,
             sum(sw) OVER win AS tsw, sum(w) OVER win AS tw, sw, w
      FROM c WINDOW win AS (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v AS (SELECT name, seq, n,
             CASE WHEN tw - w = 0 THEN NULL ELSE (tsw - sw) // (tw - w) END AS before,
             CASE WHEN tw = 0 THEN NULL ELSE tsw // tw END AS after FROM s)
SELECT seq, 0 AS step, '+I' AS op, name, after::BIGINT AS weighted_avg FROM v WHERE n = 1
UNION ALL
SELECT seq, 0, '-U', name, before::BIGINT FROM v WHERE n > 1 AND before IS DISTINCT FROM after
UNION ALL
SELECT seq, 1, '+U', name, after::BIGINT FROM v WHERE n > 1 AND before IS DISTINCT FROM after
"""


# --- count-batched sink -----------------------------------------------------

def count_batches(df: DataFrame, seq: str, size: int) -> DataFrame:
    """Number rows 1, 2, ... by ``seq`` over the whole table and cut them
    into batches of ``size``: ``batch_no``, ``pos`` (1-based) and
    ``complete`` (the batch holds ``size`` rows; only the last may not)."""
    numbered = prefix_aggregate(df, {"__p": ("count", F.lit(1))}, [seq])
    batched = (numbered
               .withColumn("batch_no", F.floor((F.col("__p") - 1) / F.lit(size)).cast("bigint"))
               .withColumn("pos", (F.pmod(F.col("__p") - 1, F.lit(size)) + 1).cast("int")))
    # batches hold at most `size` rows, so this window has small groups
    filled = F.count(F.lit(1)).over(Window.partitionBy("batch_no"))
    return batched.withColumn("complete", filled == F.lit(size)).drop("__p")


def count_batched_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score rows numbered into arrival-order batches of six."""
    out = count_batches(_scores(spark, sf_dir).select("seq", "name", "score"), "seq", 6)
    return out.select("batch_no", "pos", "seq", "name", "score", "complete")


COUNT_BATCHED_SINK_SQL = """
SELECT (p - 1) // 6 AS batch_no, ((p - 1) % 6 + 1)::INTEGER AS pos, seq, name, score,
       count(*) OVER (PARTITION BY (p - 1) // 6) = 6 AS complete
FROM (SELECT *, row_number() OVER (ORDER BY seq) AS p FROM user_scores)
"""


def write_count_batched_sink(spark: SparkSession, sf_dir: str, target: str) -> None:
    """Write complete batches of six to ``target/batches`` (one folder per
    batch, each written whole) and hold the unfinished batch in
    ``target/pending``; a rerun rewrites the same batches."""
    write_complete_batches(count_batched_sink(spark, sf_dir), target)
