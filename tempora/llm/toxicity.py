"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term. The factorization machine also
gives every term a short vector and adds the product of the vectors of each
pair of terms that a text holds, so an insult can weigh more beside a mention
of a group than either does alone."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.tables import bounded_sample, documents, id_remainder, in_small_batches
from tempora.llm.text import FOLDED, NOT_WORD, distinct, range_hashes, slices, text_bytes, words

TERM_BITS = 20
#: Bytes of text scored at once; the arrays made from them take some fifty times as much.
SLICE = 1 << 18
#: A word also counts by its beginning, which related words share.
STEM_BYTES = 4


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of every row, and where each row's terms start."""
    found = words(data, offsets, fold_case=True, breaks=NOT_WORD)
    long = found.end - found.start > STEM_BYTES
    stems = range_hashes(data, found.start[long], found.start[long] + STEM_BYTES, FOLDED)
    term = np.concatenate([found.hash, stems + np.uint64(1)]) >> np.uint64(64 - TERM_BITS)
    row = np.concatenate([found.row, found.row[long]])
    keys = distinct((row.astype(np.uint64) << np.uint64(TERM_BITS)) | term)
    starts = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(TERM_BITS))
    return (keys & np.uint64((1 << TERM_BITS) - 1)).astype(np.int32), starts


def _row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the values of each row; zero for rows without any."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


@dataclass
class FactorizationMachine:
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def scores(self, term: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row."""
        v = self.factors[term]
        pairs = (_row_sums(v, starts) ** 2 - _row_sums(v * v, starts)).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + _row_sums(self.weight[term], starts) + pairs, -30, 30)))


def fit(term: np.ndarray, starts: np.ndarray, label: np.ndarray, size: int = 4, epochs: int = 6,
        rate: float = 0.1, decay: float = 1e-3, least_rows: int = 5, seed: int = 3) -> FactorizationMachine:
    """Logistic loss, mini-batches, a step size per weight. Terms in fewer than
    `least_rows` rows keep weight zero: they say nothing about other texts."""
    n = 1 << TERM_BITS
    rng = np.random.default_rng(seed)
    known = np.flatnonzero(np.bincount(term, minlength=n) >= least_rows)
    w, v = np.zeros(len(known)), rng.normal(0, 0.01, (n, size))[known]
    gw, gv = np.full(len(known), 1e-2), np.full((len(known), size), 1e-2)
    share = np.clip(label.mean() if len(label) else 0, 1e-3, 1 - 1e-3)
    model = FactorizationMachine(float(np.log(share / (1 - share))), w, v)
    place = np.full(n, -1, np.int32)
    place[known] = np.arange(len(known))
    term = place[term]
    keep = term >= 0
    kept = np.concatenate([[0], np.cumsum(keep)])[starts]
    term = term[keep]
    for _ in range(epochs if len(label) else 0):
        order = rng.permutation(len(label))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            length = kept[rows + 1] - kept[rows]
            ends = np.concatenate([[0], np.cumsum(length)])
            at = term[np.arange(ends[-1]) + np.repeat(kept[rows] - ends[:-1], length)]
            error = np.repeat(model.scores(at, ends) - label[rows], length) / len(rows)
            both = np.repeat(_row_sums(v[at], ends), length, 0) - v[at]
            ids, inverse = np.unique(at, return_inverse=True)
            step = np.bincount(inverse, error, len(ids)) + decay * w[ids]
            gw[ids] += step ** 2
            w[ids] -= rate * step / np.sqrt(gw[ids])
            for f in range(size):
                step = np.bincount(inverse, error * both[:, f], len(ids)) + decay * v[ids, f]
                gv[ids, f] += step ** 2
                v[ids, f] -= rate * step / np.sqrt(gv[ids, f])
    weight, factors = np.zeros(n), np.zeros((n, size))
    weight[known], factors[known] = w, v
    return FactorizationMachine(model.bias, weight, factors)


def learn(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> FactorizationMachine:
    """Fit on at most `most` labelled documents (doc_id, toxic of 0 or 1)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            term, starts = terms(*text_bytes(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic"),
                 pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(term))],
                ["doc_id", "toxic", "terms"])

    labelled = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = (in_small_batches(docs).select("doc_id", F.col("text").cast("string"))
            .join(F.broadcast(bounded_sample(labelled, "doc_id", most)), "doc_id")
            .select(F.col("doc_id").cast("long"), "text", "toxic")
            .mapInArrow(hashed, "doc_id long, toxic int, terms array<int>")
            .toArrow().sort_by("doc_id").combine_chunks())
    lists = rows.column("terms").combine_chunks()
    if not len(rows):
        return fit(np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0))
    return fit(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(
        lists.value_lengths().to_numpy(zero_copy_only=False))]), rows.column("toxic").to_numpy().astype(float))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add `score`, the probability that a text is toxic, to every row. Null
    and empty texts hold no term and get the score of the bias alone. A column
    of the input named `score` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(
        FactorizationMachine(model.bias, model.weight.astype(np.float32), model.factors.astype(np.float32)))
    docs = in_small_batches(docs).drop("score")
    schema = docs.select("*", F.lit(0.0).alias("score")).schema
    text = next(c for c in docs.columns if c.lower() == "text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, SLICE):
            values = shared.value.scores(*terms(*text_bytes(part.column(text))))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values)], [*part.schema.names, "score"])

    return docs.mapInArrow(scored, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the fifth of the
    documents marked `held_out`."""
    docs = documents(spark, data_dir)
    held_out = id_remainder("doc_id", 5) == 0
    model = learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
