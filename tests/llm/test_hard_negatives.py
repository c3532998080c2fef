"""Hard negatives of small made-up vectors, compared with scoring every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.llm import hard_negatives as job

SCHEMA = "vec_id long, label int, embedding array<float>, length string"


def expected(rows):
    """All pairs, with the limits of the operator."""
    whole = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in whole:
        if i % 3:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(i, j, n + 1, s[1], -p, -s[0]) for n, s in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("bits,at_once,spread", [(2, 5, 0.1), (3, 100, 1.0), (14, 4096, 3.0)])
def test_equal_to_scoring_every_pair(spark, monkeypatch, bits, at_once, spread):
    monkeypatch.setattr(job, "BUCKET_BITS", bits)
    monkeypatch.setattr(job, "ANCHORS_AT_ONCE", at_once)
    pick = random.Random(bits)
    centre = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, pick.choice([0, 0, 1, 2]), [x * pick.choice([1, 1, 4]) + pick.gauss(0, spread) for x in pick.choice(centre)], "unused")
            for i in range(120)]
    rows += [(120 + i, *rows[i][1:]) for i in range(12)]  # equal vectors under other ids
    rows += [(150, 0, [0.0] * 6, ""), (153, None, [1.0] * 6, ""), (156, 1, None, ""), (159, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""),
             (162, 1, [float("nan")] * 6, ""), (165, 1, [float("-inf")] * 6, ""), (168, 7, [1.0] * 6, "")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # buckets must meet their anchors in every partition
    try:
        found = job.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0)
        assert sorted(map(tuple, found.collect())) == expected(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_ranges_leave_out_most_of_a_bucket():
    """Where an anchor needs a high score, few vectors are candidates."""
    vectors = np.floor(256 * np.random.default_rng(1).normal(size=(2000, 4)))
    bucket = job.Bucket(np.arange(2000), vectors)
    best = np.sort(vectors @ vectors[0])[-3]
    near = bucket.candidates(vectors[0], best)
    assert len(near) < 500 and set(np.flatnonzero(vectors @ vectors[0] >= best)) <= set(near.tolist())


def test_no_vectors(spark):
    assert job.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 3 == 0).count() == 0
