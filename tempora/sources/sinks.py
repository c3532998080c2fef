"""Table sinks: append, replace, per-route tables, idempotent batches.

Sinks write Parquet folders (or any format ``DataFrameWriter`` supports).
Writes that may be retried carry a version or batch id in their path, so a
retried task or job rewrites the same folder instead of adding rows twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows without rewriting the rows already in ``path``."""
    df.write.mode("append").format(fmt).save(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table's contents (a rerun gives the same table)."""
    df.write.mode("overwrite").format(fmt).save(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the written rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_routes(df: DataFrame, base: str, routes: Sequence[str], route_col: str = "stream",
                 fmt: str = "parquet") -> None:
    """Write each of ``routes`` to its own table ``base/<route_col>=<route>``. Routes are plain
    names. Each is a write of its own: one write of all would sort every task's rows by route."""
    for route in routes:
        (df.where(F.col(route_col) == route).drop(route_col).write.mode("overwrite").format(fmt)
         .save(f"{base}/{route_col}={route}"))


def read_route(spark: SparkSession, base: str, route: str, route_col: str = "stream",
               fmt: str = "parquet") -> DataFrame:
    return (spark.read.format(fmt).load(base).where(F.col(route_col) == route))


def write_complete_batches(df: DataFrame, base: str, batch_col: str = "batch_no",
                           complete_col: str = "complete") -> None:
    """Write every complete batch once and hold the incomplete one.

    Complete batches go to ``base/batches`` partitioned by batch number with
    dynamic overwrite: a batch is written by exactly one write, and a rerun
    rewrites the same batch folders instead of adding rows twice. The
    incomplete last batch replaces ``base/pending``, where the next run
    picks it up.
    """
    (df.where(F.col(complete_col)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(f"{base}/batches"))
    df.where(~F.col(complete_col)).write.mode("overwrite").parquet(f"{base}/pending")
