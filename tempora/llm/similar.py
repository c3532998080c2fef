"""Near-duplicate documents by an exact Jaccard join on word shingles.

Shingles have one order for the whole corpus, common ones last. Two sets that
overlap enough share a shingle among their first few, the prefix. Documents
with the same prefix and size form a group, and only groups are matched.

Large families are joined first, in rounds. In each, one group stands for every
prefix shingle, another one each time, and all others under it are compared with
that group alone, so a round's work grows with the rows and not with the pairs.
When a round joins few, each set left outside the largest family under one of
its shingles is compared with the member that looks most like it. Whatever shares
a prefix shingle, is still apart and may match by size and slots is then verified."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.llm.components import components
from tempora.llm.tables import documents, temporary, written
from tempora.llm.text import distinct, mix, slices, text_bytes, words

SHINGLE = 5
PERCENT = 75
_HASH_BITS = 48
_HASH = np.uint64((1 << _HASH_BITS) - 1)
_HEAT_SLOTS = 1 << 24
_HEAT_CHUNK = 1 << 18
_BITMAP = 1024
#: Prefixes are longer by a COMMON-th of the set, so that similar sets share more than that many shingles in them.
COMMON = 20
#: Rows of two numbers that are sent to every executor at most; beyond, texts are shuffled.
BROADCAST_ROWS = 1_000_000
#: Rounds that join families end when fewer than one in FEW_LINKS sets finds a match.
FEW_LINKS = 20
#: Different groups that may stand for a family in one round.
HEADS = 16
#: Sets of the largest family under a shingle among which outsiders look for the most similar one.
NEAR = 32


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and where each text's start.
    A text of fewer than SHINGLE words has one shingle, the whole of it."""
    data, offsets = text_bytes(column)
    found = words(data, offsets, fold_case=True)
    n, rows = len(found.hash), len(offsets) - 1
    count = np.bincount(found.row, minlength=rows)
    first = np.cumsum(count) - count
    padded = np.concatenate([found.hash, np.zeros(SHINGLE, np.uint64)])
    hashes = mix(sum(padded[i:i + n] * np.uint64(31 ** (2 * i + 1)) for i in range(SHINGLE)))
    use = np.ones(n, bool)
    for i in range(1, SHINGLE):  # no shingle starts among the last words of a text
        use[(first + count - i)[count >= i]] = False
    for row in np.flatnonzero((count > 0) & (count < SHINGLE)):
        a, k = first[row], count[row]
        use[a] = True
        hashes[a] = mix(found.hash[a:a + k] * np.uint64(31) ** np.arange(k, dtype=np.uint64)).sum() + np.uint64(k)
    keys = distinct((found.row[use].astype(np.uint64) << np.uint64(_HASH_BITS)) | (hashes[use] & _HASH))
    starts = np.searchsorted(keys, np.arange(rows, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return keys & _HASH, np.append(starts, len(keys))


def shingle_heat(docs: DataFrame) -> np.ndarray:
    """Per hash slot, the binary order of magnitude of how often its shingles
    occur in the corpus, 0 for slots that are not busier than most. It only sets
    the shingle order: the result is the same for any order, but rare shingles
    make few candidates."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_HEAT_SLOTS, np.uint16)
        for part in slices(batches, "text", rows=1 << 15):
            slot, n = np.unique(shingles(part.column("text"))[0] % np.uint64(_HEAT_SLOTS), return_counts=True)
            slot = slot.astype(np.int64)
            total[slot] = np.minimum(total[slot] + n, 65535)
        if total.any():
            chunks = total.reshape(-1, _HEAT_CHUNK)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(chunks))), pa.array([zlib.compress(c.tobytes(), 1) for c in chunks])],
                                             ["chunk", "counts"])

    def summed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in rows:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(zlib.decompress(counts), np.uint16).astype(np.int64)
        for chunk, n in total.items():
            level = np.where(n > max(4 * n.mean(), 8), np.log2(np.maximum(n, 1)) + 1, 0).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([level.tobytes()])], ["chunk", "levels"])

    rows = (docs.select("text").mapInArrow(counted, "chunk long, counts binary").repartition("chunk")
            .mapInArrow(summed, "chunk long, levels binary").toArrow())
    heat = np.zeros((_HEAT_SLOTS // _HEAT_CHUNK, _HEAT_CHUNK), np.uint8)
    for chunk, levels in zip(rows["chunk"].to_pylist(), rows["levels"].to_pylist()):
        heat[chunk] = np.frombuffer(levels, np.uint8)
    return heat.ravel()


def _prefixes(hashes: np.ndarray, starts: np.ndarray, heat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of every set in corpus order, and where each set's
    start. A shingle is named by its place in the order: heat, then hash."""
    size = np.diff(starts)
    row = np.repeat(np.arange(len(size), dtype=np.uint64), size)
    level = heat[(hashes % np.uint64(_HEAT_SLOTS)).astype(np.int64)].astype(np.uint64)
    place = np.sort((row << np.uint64(_HASH_BITS)) | (level << np.uint64(_HASH_BITS - 6)) | (hashes >> np.uint64(6)))
    prefix = np.where(size > 0, size - -(-PERCENT * size // 100) + size // COMMON + 1, 0)
    ends = np.concatenate([[0], np.cumsum(prefix)])
    at = np.arange(ends[-1]) + np.repeat(starts[:-1] - ends[:-1], prefix)
    return place[at] & _HASH, ends


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)))])
    return mix(total[starts[1:]] - total[starts[:-1]]).view(np.int64)


def _describe(docs: DataFrame, heat) -> DataFrame:
    """Per row: size, and hashes that name its set and its group; `bits` holds
    the parity of the set's shingles in each of _BITMAP slots, `prefix` the
    shingles that candidates must share."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", rows=1 << 12):
            hashes, starts = shingles(part.column("text"))
            prefix, ends = _prefixes(hashes, starts, heat.value)
            size = np.diff(starts)
            row = np.repeat(np.arange(len(part)), size)
            odd = np.bincount(row * _BITMAP + (mix(hashes) % np.uint64(_BITMAP)).astype(np.int64),
                              minlength=len(part) * _BITMAP) & 1
            bits = np.packbits(odd.astype(np.uint8)).view(np.int64)
            group = _sums(prefix, ends) ^ (size << 40)
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key"), part.column("doc_id"), pa.array(size), pa.array(_sums(hashes, starts)),
                 pa.array(group), pa.ListArray.from_arrays(
                     pa.array(np.arange(len(part) + 1, dtype=np.int32) * (_BITMAP // 64)), pa.array(bits)),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(prefix.view(np.int64)))],
                ["row_key", "doc_id", "n", "set", "grp", "bits", "prefix"])

    return docs.select("row_key", "doc_id", "text").mapInArrow(
        described, "row_key long, doc_id long, n long, set long, grp long, bits array<long>, prefix array<long>")


def _set_rows(docs: DataFrame) -> DataFrame:
    """The shingles of each set in order, and apart those of the lowest quarter
    of the hash range."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", rows=1 << 15):
            hashes, starts = shingles(part.column("text"))
            raw = hashes.view(np.uint8).reshape(-1, 8)[:, :_HASH_BITS // 8].tobytes()
            quarter = np.concatenate([[0], np.cumsum(hashes < (1 << (_HASH_BITS - 2)))])
            cuts = starts[:-1] + np.diff(quarter[starts])
            yield pa.RecordBatch.from_arrays(
                [part.column("set"), pa.array([raw[6 * a:6 * b] for a, b in zip(starts, cuts)], pa.binary()),
                 pa.array([raw[6 * a:6 * b] for a, b in zip(starts, starts[1:])], pa.binary())],
                ["set", "quarter", "shingles"])

    return docs.select("set", "text").mapInArrow(packed, "set long, quarter binary, shingles binary")


def _differing(a: str, b: str) -> Column:
    """Slots whose parity differs: each takes at least one shingle that only one side has."""
    return sum((F.bit_count(F.get(f"{a}.bits", F.lit(i)).bitwiseXOR(F.get(f"{b}.bits", F.lit(i))))
                for i in range(_BITMAP // 64)), F.lit(0))


def _may_match(a: str, b: str) -> Column:
    """Exact bounds that need no shingles: the sizes and the differing slots."""
    least, most = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    both = F.col(f"{a}.n") + F.col(f"{b}.n")
    return (100 * least >= PERCENT * most) & (_differing(a, b) * (100 + PERCENT) <= (100 - PERCENT) * both)


def _compared(pairs: DataFrame, contents: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b, total) whose shingles in `column` differ by no more than two
    sets of `total` shingles may. For all shingles that is the exact test; any
    part of them gives a lower bound of the difference."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbers(raw: bytes) -> np.ndarray:
            wide = np.zeros((len(raw) // 6, 8), np.uint8)
            wide[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
            return wide.view(np.uint64)[:, 0]

        for batch in batches:
            same = []
            for x, y, total in zip(batch.column("x"), batch.column("y"), batch.column("total").to_pylist()):
                both = np.sort(np.concatenate([numbers(x.as_py()), numbers(y.as_py())]))
                apart = len(both) - 2 * int((both[1:] == both[:-1]).sum())
                same.append(apart * (100 + PERCENT) <= (100 - PERCENT) * total)
            yield batch.select(["a", "b", "total"]).filter(pa.array(same, pa.bool_()))

    one, two = (contents.select(F.col("set").alias(k), F.col(column).alias(v)) for k, v in (("a", "x"), ("b", "y")))
    return (pairs.join(one, "a").join(two, "b").select("a", "b", "total", "x", "y")
            .mapInArrow(compared, "a long, b long, total long"))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs of sets (a, b, total shingles) that match."""
    expanded = written(pairs.distinct(), "candidate-pairs")
    needed = written(expanded.select("a").union(expanded.select("b")).distinct()
                     .join(sets, F.col("a") == F.col("set")).select("row_key", "set"), "needed-sets")
    if needed.count() <= BROADCAST_ROWS:
        needed = F.broadcast(needed)
    with temporary(_set_rows(docs.join(needed, "row_key")), "set-contents") as contents:
        close = written(_compared(expanded, contents, "quarter"), "close-pairs")
        return written(_compared(close, contents, "shingles").select("a", "b"), "similar-pairs")


def _expanded(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of groups (x, y) as pairs of their sets that are not joined yet."""
    p, q = left.alias("p"), right.alias("q")
    return (pairs.join(p, F.col("x") == F.col("p.grp")).join(q, F.col("y") == F.col("q.grp"))
            .where((F.col("p.label") != F.col("q.label")) & _may_match("p", "q"))
            .select(F.least("p.set", "q.set").alias("a"), F.greatest("p.set", "q.set").alias("b"),
                    (F.col("p.n") + F.col("q.n")).alias("total")))


def _still_split(shared: DataFrame, now: DataFrame) -> DataFrame:
    """The rows of `shared` under shingles that lie in more than one family."""
    families = now.groupBy("grp").agg(F.min("label").alias("l"), F.max("label").alias("h"))
    under = Window.partitionBy("shingle")
    return written(shared.join(families, "grp").withColumn("lowest", F.min("l").over(under))
                   .withColumn("highest", F.max("h").over(under)).where("lowest < highest").select(shared.columns), "split-shingles")


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The sets with the family that `links` put them in."""
    return written(sets.join(components(links), F.col("set") == F.col("node"), "left").select(
        *sets.columns, F.coalesce("component", "set").alias("label")), "set-labels")


def _under_shingles(shared: DataFrame, now: DataFrame) -> DataFrame:
    """The sets under each shingle of `shared`, with the family that has the most
    of them there. Similar texts share long runs of shingles that the same groups
    hold: one shingle stands for all of these, `weight` is their number."""
    holders = shared.groupBy("shingle").agg(F.bit_xor(F.xxhash64("grp", "early")).alias("holders"), F.count("*").alias("k"))
    one = holders.groupBy("holders", "k").agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    of = written(shared.join(one.select("shingle", "weight"), "shingle").select("shingle", "weight", "grp", "early"), "shingle-holders")
    labels = of.join(now.select("grp", "label"), "grp")
    main = labels.groupBy("shingle", "label").agg(F.count("*").alias("k")).groupBy("shingle").agg(
        F.max_by("label", F.struct("k", "label")).alias("main"))
    return written(of.join(main, "shingle").join(now.select("grp", "set", "n", "bits", "label"), "grp"), "shingle-families")


def _nearest(of: DataFrame) -> DataFrame:
    """A pair (a, b, total) for every set outside the largest family under one of
    its shingles: with the set that differs in the fewest slots, among some drawn
    from these families."""
    drawn = F.row_number().over(Window.partitionBy("shingle").orderBy(F.xxhash64("set", "shingle"), "set"))
    heads = of.where("label = main").withColumn("place", drawn).where(F.col("place") <= NEAR)
    return (of.where("label != main").alias("p").join(heads.alias("q"), "shingle").where(_may_match("p", "q"))
            .groupBy(F.col("p.set").alias("s")).agg(F.min(F.struct(
                _differing("p", "q").alias("apart"), F.col("q.set").alias("t"), (F.col("p.n") + F.col("q.n")).alias("total"))).alias("to"))
            .select(F.least("s", "to.t").alias("a"), F.greatest("s", "to.t").alias("b"), "to.total"))


def _families(shared: DataFrame, sets: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links that join large families, the sets labelled with their family, and
    the rows of `shared` that may still join some. Each set gets one link a round at
    most, which is enough to join it."""
    links, now = None, written(sets.withColumn("label", F.col("set")), "set-labels")
    for turn in count():
        alone = now.groupBy("grp").agg(F.min("label").alias("l"), F.max("label").alias("h"), F.min_by(
            F.struct("set", "n", "bits", "label"), F.xxhash64("set", F.lit(turn))).alias("one"))
        one = written(alone.select("grp", "one.*", (F.col("l") < F.col("h")).alias("split")), "group-heads")
        draw = F.struct(F.xxhash64("grp", F.pmod("shingle", F.lit(HEADS)), F.lit(turn)), "grp")
        head = F.min(draw).over(Window.partitionBy("shingle"))["grp"]
        pairs = (shared.select(head.alias("x"), F.col("grp").alias("y")).where("x != y").distinct()
                 .union(one.where("split").select(F.col("grp").alias("x"), F.col("grp").alias("y"))))
        found = _verified(_expanded(pairs, one, now), sets, docs)
        found = written(found.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "similar-pairs")
        links = found if links is None else links.union(found)
        new = found.count()
        if new:
            now = _labelled(sets, links)
            shared = _still_split(shared, now)
        if new * FEW_LINKS <= sets.count():
            break
    links = links.union(_verified(_nearest(_under_shingles(shared, now)), sets, docs))
    now = _labelled(sets, links)
    return links, now, _still_split(shared, now)


def _components(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The component and family of every row that `_describe` made of `docs`."""
    prefixes = rows.select("grp", "n", F.posexplode("prefix").alias("at", "shingle")).withColumn(
        "early", F.col("at") < F.col("n") - F.ceil(2 * PERCENT * F.col("n") / (100 + PERCENT)) + F.floor(F.col("n") / COMMON) + 1)
    common = written(prefixes.groupBy("shingle").agg(F.min("grp").alias("low"), F.max("grp").alias("high"))
                     .where("low < high").select("shingle"), "shared-shingles")
    shared = written(prefixes.join(common, "shingle").select("shingle", "grp", "n", "early").distinct(), "shared-prefixes")
    sets = written(rows.where("n > 0").groupBy("set", "grp", "n").agg(
        F.min("row_key").alias("row_key"), F.first("bits").alias("bits")), "distinct-sets")
    links, now, shared = _families(shared, sets, docs)

    # Whatever shares a prefix shingle and is not yet joined. A set that is no larger than its match shares
    # nearly all of itself, so the shingles they share begin early in it, and in both if their sizes are equal.
    # The largest family under a shingle never meets itself. Sets that differ in too many slots are told apart
    # before they become a row.
    of = _under_shingles(shared, now)
    smaller = F.least("s.n", "t.n")
    apart = (of.where("label != main").alias("s").join(of.alias("t"), "shingle")
             .where("t.label = s.main or s.label < t.label")
             .where("(s.early or s.n > t.n) and (t.early or t.n > s.n)")
             .where((F.col("s.label") != F.col("t.label")) & _may_match("s", "t"))
             .groupBy(F.least("s.set", "t.set").alias("a"), F.greatest("s.set", "t.set").alias("b"),
                      (F.col("s.n") + F.col("t.n")).alias("total"), smaller.alias("n")).agg(F.sum("s.weight").alias("common"))
             .where(F.col("common") > F.floor(F.col("n") / COMMON)).select("a", "b", "total"))
    within = now.groupBy("grp").agg(F.min("label").alias("l"), F.max("label").alias("h")).where("l < h").select(
        F.col("grp").alias("x"), F.col("grp").alias("y"))
    label = F.coalesce("component", "set")
    family = components(links.union(_verified(apart.union(_expanded(within, now, now)), sets, docs)))

    labelled = rows.join(family, rows["set"] == family["node"], "left").select(
        "row_key", "doc_id", "n", F.when(F.col("n") > 0, label).alias("label"))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "label", "left").select(
        "row_key", "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce("label", "row_key").alias("family"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row: row_key, doc_id, n_shingles, component_id, the smallest doc_id
    that it reaches over links of PERCENT or more similarity, and family, which
    tells components apart even where doc_ids repeat or are null.

    Texts that are null or hold no word have no shingles and stay alone. Equal
    rows share a component; a null doc_id is never the smallest."""
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    heat = docs.sparkSession.sparkContext.broadcast(shingle_heat(docs))
    with temporary(_describe(docs, heat), "shingle-sets") as rows:
        return written(_components(rows, docs), "near-duplicates")


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_documents(documents(spark, data_dir)).drop("row_key", "family")
