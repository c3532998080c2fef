"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments, each with its own table. Codes within
distance d of a query agree with it in some segment up to d // 4 bits. So the
search opens the segment values at 0, 1, 2 .. bits around the query, compares
the codes found there in full, and stops for a query as soon as its k-th
distance lies below what the radius covers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.llm.tables import written
from tempora.llm.tokens import flat_ranges

SEGMENTS, WIDTH = 4, 16
#: Queries that go to the tasks at once.
QUERY_BLOCK = 50_000


@cache
def _around(radius: int) -> np.ndarray:
    """All segment values with `radius` bits set."""
    values = np.arange(1 << WIDTH)
    return values[np.bitwise_count(values) == radius]


def _segment(codes: np.ndarray, i: int) -> np.ndarray:
    return ((codes >> np.uint64(WIDTH * i)) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)


def nearest(queries: np.ndarray, codes: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query number, id, distance) of the k nearest codes, ties by id."""
    order = np.argsort(ids, kind="stable")
    codes, ids = codes[order], ids[order]
    tables = []
    for i in range(SEGMENTS):
        value = _segment(codes, i)
        tables.append((np.argsort(value, kind="stable"), np.searchsorted(np.sort(value), np.arange((1 << WIDTH) + 1))))
    open_, found = np.arange(len(queries)), np.zeros(0, np.uint64)
    done = []
    for radius in range(WIDTH + 1):
        near = _around(radius)
        fresh = []
        for part in np.array_split(open_, max(1, len(open_) * min(len(near), len(codes)) // (1 << 20))):
            if len(near) * SEGMENTS > len(codes):  # more places to open than codes: compare them all
                query, at = np.repeat(part, len(codes)), np.tile(np.arange(len(codes)), len(part))
                fresh.append(_best(query, at, queries, codes, k))
                continue
            for i, (by_value, starts) in enumerate(tables):
                value = (_segment(queries[part], i)[:, None] ^ near).ravel()
                size = starts[value + 1] - starts[value]
                query = np.repeat(np.repeat(part, len(near)), size)
                fresh.append(_best(query, by_value[flat_ranges(starts[value], size)], queries, codes, k))
        found = _first(np.unique(np.concatenate([found, *fresh])), k)
        query, distance = (found >> np.uint64(39)).astype(np.int64), (found >> np.uint64(32)) & np.uint64(127)
        covered = 64 if len(near) * SEGMENTS > len(codes) else SEGMENTS * (radius + 1) - 1
        sure = np.bincount(query[distance <= covered], minlength=len(queries)) >= min(k, len(codes))
        done.append(found[sure[query]])
        found, open_ = found[~sure[query]], open_[~sure[open_]]
        if not len(open_):
            break
    found = np.concatenate(done)
    return ((found >> np.uint64(39)).astype(np.int64), ids[(found & np.uint64((1 << 32) - 1)).astype(np.int64)],
            ((found >> np.uint64(32)) & np.uint64(127)).astype(np.int64))


def _first(keys: np.ndarray, k: int) -> np.ndarray:
    """The first k sorted keys of each query."""
    query = keys >> np.uint64(39)
    return keys[np.arange(len(keys)) - np.searchsorted(query, query) < k]


def _best(query: np.ndarray, at: np.ndarray, queries: np.ndarray, codes: np.ndarray, k: int) -> np.ndarray:
    distance = np.bitwise_count(queries[query] ^ codes[at]).astype(np.uint64)
    keys = (query.astype(np.uint64) << np.uint64(39)) | (distance << np.uint64(32)) | at.astype(np.uint64)
    return _first(np.unique(keys), k)


def binary_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code): the signs of 64 fixed random projections. Null vectors
    and ids have no code; a null component counts as zero."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.nan_to_num(np.array(v, np.float64)) for v in batch.column("embedding").to_pylist()]
            size = max(map(len, rows), default=0)
            planes = np.random.default_rng(5).standard_normal((64, 4096))[:, :size].T
            wide = np.array([np.pad(v, (0, size - len(v))) for v in rows]).reshape(len(rows), size)
            bits = np.packbits(wide @ planes > 0, axis=1, bitorder="little").reshape(-1, 8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(bits.copy().view(np.int64)[:, 0])], ["vec_id", "code"])

    return (vectors.where("vec_id is not null and embedding is not null")
            .select(F.col("vec_id").cast("long"), "embedding").mapInArrow(coded, "vec_id long, code long"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(vec_id, neighbours) for each query (vec_id, code): its k nearest other
    ids with their distances, ties by id.

    Equal codes are searched for once, and each code stands for its k + 1
    smallest ids, as no answer can hold more of them."""
    by_id = Window.partitionBy("code").orderBy("vec_id")
    kept = written(codes.distinct().withColumn("r", F.row_number().over(by_id)).where(F.col("r") <= k + 1)
                   .select("vec_id", "code").repartition("vec_id"), "code-tables")
    block = F.pmod(F.xxhash64("code"), F.lit(1 + queries.count() // QUERY_BLOCK))
    asked = written(queries.select("code", block.alias("block")).distinct(), "query-codes")
    answers = None
    for number in [r["block"] for r in asked.select("block").distinct().collect()]:
        wanted = asked.where(F.col("block") == number).toArrow().column("code").to_numpy().view(np.uint64)

        def search(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(batches, pa.schema([("vec_id", pa.int64()), ("code", pa.int64())]))
            if len(rows):
                query, ids, distance = nearest(wanted, rows["code"].to_numpy().view(np.uint64), rows["vec_id"].to_numpy(), k + 1)
                yield pa.RecordBatch.from_arrays([pa.array(wanted[query].view(np.int64)), pa.array(distance), pa.array(ids)],
                                                 ["code", "distance", "id"])

        found = kept.mapInArrow(search, "code long, distance long, id long")
        answers = found if answers is None else answers.union(found)
    if answers is None:
        answers = codes.sparkSession.createDataFrame([], "code long, distance long, id long")
    closest = Window.partitionBy("code").orderBy("distance", "id")
    best = (answers.withColumn("r", F.row_number().over(closest)).where(F.col("r") <= k + 1)
            .groupBy("code").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near")))
    return queries.join(best, "code", "left").select("vec_id", F.slice(
        F.filter("near", lambda n: n["id"] != F.col("vec_id")), 1, k).alias("neighbours"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest codes of every vector whose id is divisible by 20."""
    codes = written(binary_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "codes")
    return nearest_codes(codes, codes.where("vec_id % 20 = 0"))
