"""Fingerprints of made-up texts: stable under small changes, apart otherwise."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tempora.llm import fingerprints as job

SCHEMA = "doc_id long, text string, edited string, other string, mark string"


def texts(count, seed=3):
    """Texts of 20 to 200 words from a list of 20,000, and some words that all share."""
    pick = random.Random(seed)
    return [" ".join(pick.choice(["the", "of", f"w{pick.randrange(20_000)}"]) for _ in range(pick.randint(20, 200)))
            for _ in range(count)]


def test_edited_texts_stay_alike(spark):
    original = texts(600)
    rows = [(i, t, t[:len(t) * 3 // 4] + original[i - 1][:len(t) // 4], original[i - 1], "") for i, t in enumerate(original)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = job.fingerprints(docs, {"text": "a", "edited": "b", "other": "mark"}, job.band_terms(docs))
    assert found.columns == ["doc_id", "a", "b", "mark"]
    near, far, apart = found.select(job.likeness("a", "b").alias("n"), job.likeness("a", "mark").alias("f")).agg(
        F.avg("n"), F.max("f"), F.avg((F.col("n") > F.col("f")).cast("int"))).first()
    assert near > 0.35 and far < 0.2 and apart > 0.99


def test_the_band_holds_terms_by_document_frequency(spark, monkeypatch):
    monkeypatch.setattr(job, "RAREST", 0.02)
    monkeypatch.setattr(job, "COMMONEST", 0.1)
    rows = [" ".join(f"W{n} w{n}" for n in range(1, 40) if i % n == 0) for i in range(100)] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in rows], "text string").repartition(5)
    counts = Counter(w for t in rows for w in set((t or "").lower().split()))
    wanted = [w for w, n in counts.items() if 0.02 * 102 <= n <= 0.1 * 102]
    assert job.band_terms(docs).tolist() == np.sort(job._terms(pa.array([" ".join(wanted)]))[1]).tolist()


def test_equal_and_empty_texts(spark):
    """Case, order, repetition and punctuation do not count; texts without a word are alike."""
    rows = [(1, "Green ideas sleep, furiously.", "sleep green IDEAS furiously furiously", "nothing alike", ""),
            (2, None, "", " .!\n", ""), (3, "a", None, "b", ""), (4, "x " * 300_000, "x", "y", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for band in (job.band_terms(docs), np.zeros(0, np.uint64)):
        found = job.fingerprints(docs, {"text": "a", "edited": "b", "other": "c"}, band).select(
            "doc_id", job.likeness("a", "b"), job.likeness("a", "c"))
        assert sorted(map(tuple, found.collect())) == [(1, 1.0, 0.0), (2, 1.0, 1.0), (3, 0.0, 0.0), (4, 1.0, 0.0)]
    none = docs.where("doc_id = 0")
    assert job.fingerprints(none, {"text": "a"}, job.band_terms(none)).count() == 0
