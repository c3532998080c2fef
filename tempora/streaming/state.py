"""Helpers for exactly-once streaming jobs built on ``foreachBatch``.

A micro-batch may run twice (a retry after a failure, or a restart that
replays the last uncommitted batch). Jobs here therefore never append or
update in place: batch ``N`` reads the state written by batch ``N - 1``
and writes its own new state and outputs to folders named by ``N``,
replacing whatever an earlier attempt of ``N`` left there. The stream's
checkpoint records which batches committed, so after a restart the job
continues from the right version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.lateness import max_time_before


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def drop_dir(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def column_names(schema: str) -> list[str]:
    """The columns of a flat schema written as `name type, ...`."""
    return [column.split()[0] for column in schema.split(", ")]


class VersionedTable:
    """A table rewritten once per micro-batch, one folder per batch id.

    A retried batch needs the version before its own. Older versions go, as far
    as this object wrote them."""

    def __init__(self, base: str, schema: T.StructType | str):
        self.base = base.rstrip("/")
        self.schema = schema
        self._written: set[int] = set()

    def path(self, batch_id: int) -> str:
        return f"{self.base}/v={batch_id:012d}"

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The version written by ``batch_id`` (empty if there is none)."""
        if batch_id >= 0 and path_exists(spark, f"{self.path(batch_id)}/_SUCCESS"):
            return spark.read.schema(self.schema).parquet(self.path(batch_id))
        return spark.createDataFrame([], self.schema)

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self.read(spark, batch_id - 1)

    def latest_id(self, spark: SparkSession) -> int:
        ids = [int(n.split("=", 1)[1]) for n in list_dirs(spark, self.base) if n.startswith("v=")
               and path_exists(spark, f"{self.base}/{n}/_SUCCESS")]
        return max(ids) if ids else -1

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))
        for old in [v for v in self._written if v < batch_id - 1]:
            drop_dir(df.sparkSession, self.path(old))
            self._written.remove(old)
        self._written.add(batch_id)


class ArrivalMark:
    """The greatest event time that a stream has brought so far."""

    def __init__(self, base: str):
        self.table = VersionedTable(base, "max_ts bigint")

    def before(self, spark: SparkSession, batch_id: int) -> int | None:
        row = self.table.read_before(spark, batch_id).first()
        return row["max_ts"] if row else None

    def advance(self, batch: DataFrame, before: int | None, batch_id: int) -> int | None:
        """Add the batch's event times, and return the new mark."""
        latest = batch.agg(F.max("timestamp")).first()[0]
        now = max((t for t in (before, latest) if t is not None), default=None)
        self.table.write(batch.sparkSession.createDataFrame([(now,)], self.table.schema), batch_id)
        return now


def met_on_arrival(batch: DataFrame, before: int | None) -> DataFrame:
    """Add `max_before`: the greatest event time that came before each row, in
    this batch or an earlier one (null for the first)."""
    return max_time_before(batch).withColumn("max_before", F.greatest("max_before", F.lit(before).cast("bigint")))


def write_batch_output(df: DataFrame, base: str, batch_id: int) -> None:
    """Replace the output of one batch; the table is ``base`` read with
    partition discovery (a ``batch`` column)."""
    df.write.mode("overwrite").parquet(f"{base}/batch={batch_id:012d}")


def read_outputs(spark: SparkSession, base: str, schema: T.StructType | str) -> DataFrame:
    if not list_dirs(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(base)
