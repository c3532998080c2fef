"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector: the first two are permuted by their place, and all three
are multiplied. A text is the sum of its bound vectors, a language the sum of
the texts that carry its label, and a text belongs to the language whose vector
has the largest cosine with its own."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.tables import documents, id_remainder
from tempora.llm.text import mix, slices, text_bytes

DIMENSIONS = 512
UNKNOWN = "und"
_CLASSES = 64
_GAP = _CLASSES - 1


@cache
def letter_classes() -> np.ndarray:
    """Class of every code point: a-z have one each, other letters share 37,
    and whatever is no letter is a gap."""
    classes = np.full(0x110000, _GAP, np.uint8)
    points = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    lower = np.array([ord(chr(i).lower()[0]) for i in points])
    classes[points] = np.where((lower >= 97) & (lower < 123), lower - 97,
                               26 + mix(lower.astype(np.uint64)) % np.uint64(_GAP - 26))
    return classes


@cache
def _letters() -> tuple[np.ndarray, ...]:
    first = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (_CLASSES, DIMENSIONS))
    return np.roll(first, 2, 1), np.roll(first, 1, 1), first


def profiles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One unit vector per text, and whether it has any letter."""
    data, offsets = text_bytes(column)
    classes = letter_classes()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    # A gap before and after each text keeps letters of two texts apart.
    n = len(offsets) - 1
    padded = np.full(len(classes) + 2 * n, _GAP, np.int64)
    row = np.repeat(np.arange(n), np.diff(chars))
    padded[np.arange(len(classes)) + 2 * row + 1] = classes
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    use = np.flatnonzero((b != _GAP) & ((a != _GAP) | (c != _GAP))) if len(padded) > 2 else np.zeros(0, int)
    gram = (a[use] << 12) | (b[use] << 6) | c[use]
    seen = np.zeros(_CLASSES ** 3, bool)
    seen[gram] = True
    known = np.flatnonzero(seen)
    place = np.zeros(_CLASSES ** 3, np.int64)
    place[known] = np.arange(len(known))
    of = np.searchsorted(chars + 2 * np.arange(n + 1), use + 1, "right") - 1
    counts = np.bincount(of * len(known) + place[gram], minlength=n * len(known)).reshape(n, len(known))
    one, two, three = _letters()
    bound = one[known >> 12] * two[(known >> 6) & 63] * three[known & 63]
    vectors = counts.astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    has_letter = np.zeros(n, bool)
    has_letter[row[classes != _GAP]] = True
    return vectors / np.maximum(length, 1e-9), has_letter


def learn(docs: DataFrame, most: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Sum the profiles of about `most` texts per language value, or of all where
    there are fewer; returns the languages and one unit vector for each."""

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in slices(batches, "text", rows=512):
            vectors, _ = profiles(part.column("text"))
            langs = np.array(part.column("lang").to_pylist(), object)
            for lang in set(langs):
                total[lang] = total.get(lang, 0) + vectors[langs == lang].sum(0, dtype=np.float64)
        if total:
            yield pa.RecordBatch.from_pydict({"lang": list(total), "vector": [v.tolist() for v in total.values()]})

    labelled = docs.where("lang is not null and text is not null")
    # One row per language, as in the result that the caller gets.
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n_texts"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("n_texts") < 1_000_000 * most
    rows = (labelled.join(F.broadcast(sizes), "lang").where(chosen).select(F.col("lang").cast("string"), "text")
            .mapInArrow(bundled, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("v"))
            .select("lang", "v.x").orderBy("lang").collect())
    vectors = np.array([r["x"] for r in rows], np.float32).reshape(len(rows), DIMENSIONS)
    return [r["lang"] for r in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def predict(docs: DataFrame, langs: list[str], prototypes: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score (the cosine, 0 at least) of every row. Texts
    that are null or hold no letter, and all texts where nothing was learned,
    get `und` and 0."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*langs, UNKNOWN], object)
        for part in slices(batches, "text", rows=512):
            vectors, has_letter = profiles(part.column("text"))
            cosine = np.concatenate([vectors @ prototypes.T, np.full((len(part), 1), -2, np.float32)], 1)
            cosine[~has_letter, :-1] = -3
            best = cosine.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names[best], pa.string()),
                 pa.array(np.clip(cosine.max(1), 0, 1).astype(np.float64))], ["doc_id", "lang_pred", "score"])

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(compared, docs.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from prototypes that never saw
    the quarter of the documents marked `held_out`."""
    docs = documents(spark, data_dir)
    held_out = id_remainder("doc_id", 4) == 2
    return predict(docs, *learn(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
