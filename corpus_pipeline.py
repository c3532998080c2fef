"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir); its result is written as
Parquet and read again as the next one's documents, so a failed run loses one
stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import decontamination, packing, repeats, similar, toxicity
from tempora.llm.tables import documents, written
from tempora.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("score < 0.5").drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate family: that with the smallest doc_id,
    rows without one last. Equal rows count as one, so one of them is kept."""
    rows = written(similar.similar_documents(docs).groupBy("family", "doc_id", "row_key").agg(
        F.count("*").alias("copies")), "family-rows")
    first = written(rows.groupBy("family").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "copies")).alias("first")).select("first.*"), "first-rows")
    extra = rows.join(first, "row_key", "left_anti").select("row_key")
    copied = first.where("copies > 1").select("row_key")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    single = keyed.join(extra.union(copied), "row_key", "left_anti")
    return single.union(keyed.join(copied, "row_key", "left_semi").dropDuplicates(["row_key"])).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages that occur more than once out of the texts, with characters
    that a cut would leave in half. Documents of which nothing is left go."""
    left = repeats.without_repeats(docs)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(
        F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", ""))
    return (left.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = found.where("spans is not null").select(F.col("doc_id").alias("hit_id"), "text_hash").distinct()
    # An id may be missing, or stand for several texts.
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("text_hash")),
                     "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every token of what is left in a training sequence."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
