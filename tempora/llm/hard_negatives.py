"""Hard negatives for contrastive training: rows of another label that score
nearly as high against an anchor as one of its positives.

Vectors are kept in buckets of one label and similar length. An anchor meets
only buckets whose longest vector can still reach the score it needs. There the
needed score gives a least cosine, and with it a range of values that a match can
have in each coordinate. The ranges of the anchor's largest coordinates cut the
bucket's sorted coordinate lists down to candidates, whose scores are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.tables import written

BUCKET_BITS = 14
#: Anchors that are compared with one bucket in one task.
ANCHORS_AT_ONCE = 4096
#: Coordinates of an anchor whose lists are cut.
FOCUS = 4
SCALE = 256
_MARGIN = 1e-9


class Bucket:
    """Vectors with one label, and their places sorted by each unit coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        length = np.sqrt((vectors ** 2).sum(1))
        self.longest = length.max()
        self.unit = vectors / np.maximum(length, 1)[:, None]
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def coordinate(self, f: int) -> tuple[np.ndarray, np.ndarray]:
        if f not in self._lists:
            order = np.argsort(self.unit[:, f])
            self._lists[f] = order, self.unit[order, f]
        return self._lists[f]

    def candidates(self, anchor: np.ndarray, low: float) -> np.ndarray | slice:
        """Places of all vectors that may score `low` or more."""
        length = np.sqrt(anchor @ anchor)
        if low <= 0 or not length:
            return slice(None if low <= 0 else 0, None if low <= 0 else 0)
        cosine = low / (length * self.longest) if self.longest else 2.0
        if cosine > 1 + _MARGIN:
            return slice(0, 0)
        cosine, unit = min(cosine, 1.0), anchor / length
        found, full = None, len(self.ids)
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            spread = np.sqrt((1 - min(unit[f] ** 2, 1)) * (1 - cosine ** 2)) + _MARGIN
            least = -2 if unit[f] <= -cosine else unit[f] * cosine - spread
            most = 2 if unit[f] >= cosine else unit[f] * cosine + spread
            order, values = self.coordinate(f)
            a, b = np.searchsorted(values, least), np.searchsorted(values, most, "right")
            if b - a < full:
                found = order[a:b] if found is None else found[(self.unit[found, f] >= least) & (self.unit[found, f] <= most)]
        return slice(None) if found is None else found


def _search(k: int):
    """The first k rows of a bucket in each of an anchor's score ranges."""

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "slot": [], "id": [], "score": []}
        if len(rows) and len(asked):
            size = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (rows, asked))
            bucket = Bucket(rows["vec_id"].to_numpy(), _matrix(rows, size))
            for anchor, name, lows, highs in zip(_matrix(asked, size), asked["vec_id"].to_pylist(),
                                                 asked["lows"].to_pylist(), asked["highs"].to_pylist()):
                near = bucket.candidates(anchor, min(lows))
                ids, scores = bucket.ids[near], bucket.vectors[near] @ anchor
                for slot, (low, high) in enumerate(zip(lows, highs)):
                    fits = np.flatnonzero((scores >= low) & (scores <= high) & (ids != name))
                    if len(fits) > k:
                        fits = fits[scores[fits] >= np.partition(scores[fits], -k)[-k]]
                    fits = fits[np.lexsort((ids[fits], -scores[fits]))][:k]
                    for column, values in zip(out.values(), ([name] * len(fits), [slot] * len(fits), ids[fits], scores[fits])):
                        column.extend(values)
        return pa.table({name: pa.array(np.array(values, np.int64)) for name, values in out.items()})

    return search


def _matrix(rows: pa.Table, size: int) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    count = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    line = np.repeat(np.arange(len(vectors)), count)
    out = np.zeros((len(vectors), size))
    out[line, np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)] = vectors.flatten().to_numpy()
    return out


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector, length) with every component x as floor(256 x).
    Rows without a label or vector, or with a component that is no finite
    number, are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vector = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("double"))
    return (vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))))


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class Buckets:
    """All vectors, dealt into numbered buckets by label and falling length."""

    def __init__(self, rows: DataFrame):
        order = ["label", F.desc("length"), "vec_id"]
        number = F.shiftright(F.monotonically_increasing_id(), BUCKET_BITS)
        self.rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("block", number), "vector-buckets")
        sizes = self.rows.groupBy("label", "block").agg(F.max("length").alias("longest"))
        # One row for some thousand vectors.
        self.list = written(sizes.select(
            "label", "block", "longest", F.row_number().over(Window.orderBy("label", "block")).alias("bucket"),
            (F.row_number().over(Window.partitionBy("label").orderBy(F.desc("longest"), "block")) == 1).alias("first")), "bucket-list")
        self.count = self.list.count()
        self.rows = self.rows.join(self.list.select("label", "block", "bucket"), ["label", "block"])

    def search(self, asked: DataFrame, where: Column, k: int, parts: int) -> DataFrame:
        """(anchor_id, slot, id, score): for each range `lows` to `highs` of an
        anchor the first k rows of every bucket that `where` admits."""
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
        buckets = self.list.select("bucket", F.col("label").alias("bucket_label"), "longest", "first")
        opened = (asked.select("*", part, F.explode(F.sequence(F.lit(1), F.lit(max(self.count, 1)))).alias("bucket"))
                  .join(buckets, "bucket").where(where & (F.col("length") * F.col("longest") * (1 + _MARGIN) >= F.array_min("lows")))
                  .select("bucket", "part", "vec_id", "vector", "lows", "highs"))
        rows = self.rows.select("bucket", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "vec_id", "vector")
        return rows.groupBy("bucket", "part").cogroup(opened.groupBy("bucket", "part")).applyInArrow(
            _search(k), "anchor_id long, slot long, id long, score long")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` has vec_id, label and embedding; `anchors` is the condition that
    selects anchors. Scores are inner products of whole vectors, higher first, then
    by id. The positives of an anchor are its first rows of the same label, itself
    left out. The negatives of a positive are the first rows of other labels that
    score `low` to `high` percent of its score, so a positive below zero has none.

    Of several anchors with one id, one is taken. Shorter vectors are filled with
    zeros. Scores are exact up to 2**53. An empty table gives an empty result."""
    buckets = Buckets(whole_vectors(vectors))
    asked = written(buckets.rows.where(anchors).select("vec_id", "label", "vector", "length").dropDuplicates(["vec_id"]), "anchors")
    parts = 1 + asked.count() // ANCHORS_AT_ONCE
    same = F.col("label") == F.col("bucket_label")
    anything = [F.array(F.lit(-float("inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs")]

    # The bucket with the longest vectors shows what the others must reach.
    seen = written(_best(buckets.search(asked.select("*", *anything), same & F.col("first"), positives, parts),
                         ["anchor_id"], positives), "first-positives")
    reach = seen.where(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), F.array(F.col("score").cast("double")).alias("reach"))
    more = asked.select("*", *anything).join(reach, "vec_id", "left").withColumn("lows", F.coalesce("reach", "lows")).drop("reach")
    others = buckets.search(more, same & ~F.col("first"), positives, parts)
    liked = written(_best(seen.drop("rank").union(others), ["anchor_id"], positives), "positives")

    limits = (liked.withColumn("least", F.ceil(low * F.col("score") / 100).cast("double"))
              .withColumn("most", F.floor(high * F.col("score") / 100).cast("double")).where("least <= most")
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.sort_array(F.collect_list(F.struct("rank", "least", "most", "id", "score"))).alias("positive")))
    wanted = written(asked.join(limits, "vec_id").select(
        "*", F.col("positive.least").alias("lows"), F.col("positive.most").alias("highs")), "score-ranges")
    found = _best(buckets.search(wanted.drop("positive"), ~same, negatives, parts), ["anchor_id", "slot"], negatives)
    named = wanted.select(F.col("vec_id").alias("anchor_id"), F.posexplode("positive").alias("slot", "p"))
    return found.join(named, ["anchor_id", "slot"]).select(
        "anchor_id", F.col("p.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"))
