"""Intermediate tables of the text jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.session import conf_int, workspace

_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts that Spark hands to Python at once.
TEXTS_PER_BATCH = 500


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def in_small_batches(df: DataFrame) -> DataFrame:
    """Let the session hand rows to Python in batches of TEXTS_PER_BATCH at most.
    Spark counts rows, not bytes: its usual 10,000 texts take tens of megabytes,
    several times over, in each task and its Python worker."""
    spark = df.sparkSession
    if not 0 < conf_int(spark, _BATCH, 10_000) <= TEXTS_PER_BATCH:
        spark.conf.set(_BATCH, TEXTS_PER_BATCH)
    return df


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back: later
    steps and retries after a lost executor start from these files."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like `written`, for a large table that nothing needs after the block: its
    files are removed then. What is made from it must be written by that time."""
    spark = df.sparkSession
    path = workspace(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def id_remainder(column: str, parts: int) -> Column:
    """crc32 of the id written as text, modulo `parts`: a split into folds that
    depends on nothing but the id."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most `most` rows with different keys, chosen by a hash of the key, so
    a rerun takes the same rows. Small enough to broadcast."""
    return (rows.where(F.col(key).isNotNull()).dropDuplicates([key])
            .orderBy(F.xxhash64(key), key).limit(most))
