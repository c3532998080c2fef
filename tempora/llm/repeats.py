"""Remove passages that occur more than once in a corpus, byte for byte.

A passage counts from SPAN bytes. The corpus is far too large for one index, so
it is dealt out by content first: each SPAN-byte string is filed under the
32-byte gram with the smallest hash inside it, which is the same wherever the
string occurs. Grams that occur once are done. For the others, each distinct
surrounding text is kept once and the texts of one gram meet in one index.
Where a gram has too many of them for that, as in a line that many documents
share, its strings are filed again under a longer part of themselves, and in the
end under the whole string, so equal strings still meet.

The index is a Burrows-Wheeler transform kept as runs. Where two neighbours in
suffix order are preceded by the same byte, their match is the tail of a longer
one; so the longest matches all begin at run ends, and only the positions
sampled there are compared. Streaming from sample to sample gives the match
length at every other position: one less per byte."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.tables import documents, written
from tempora.llm.text import PLAIN, _BASE, mix, powers, slices, text_bytes
from tempora.llm.tokens import flat_ranges

SPAN = 200
GRAM = 32
_WINDOW = SPAN - GRAM + 1
_CHUNK = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
#: Bytes of distinct text in one index; a gram's texts always share one.
INDEX_BYTES = 1 << 20
#: A gram with more distinct surroundings (of about 300 bytes each) is filed again.
CROWD = 1 << 14
#: Keys of 8 bytes that are sent to every executor at most; beyond, texts are shuffled.
BROADCAST_ROWS = 1_000_000
#: How many neighbouring starts are then filed together, first and second time: they share all but as many bytes.
_CELLS = (13, 1)
_END = 0xFF  # never part of UTF-8

CONTEXTS = "row_key long, start long, length int, gram long, context long"


def contexts(data: np.ndarray, offsets: np.ndarray, crowded: Sequence[np.ndarray] = ()) -> tuple[np.ndarray, ...]:
    """(row, start, length, gram, context): the stretches of each row whose
    SPAN-byte strings are filed under the same gram. `context` hashes the
    stretch, `start` counts from the row's first byte.

    With `crowded`, the grams to file again and then the parts to file again,
    only what these are split into is returned. `gram` is then the hash of the
    bytes that all strings of a cell share; cells are counted from the gram, so
    equal strings lie in equal cells."""
    n = len(data)
    starts = flat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - SPAN + 1, 0))
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(PLAIN[data] * powers(_BASE, n), out=total[1:])
    back = powers(pow(_BASE, -1, 2**64), n + 1)
    grams = mix((total[GRAM:] - total[:-GRAM]) * back[:n - GRAM + 1])
    low = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= _WINDOW:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (_WINDOW - width)], low[_WINDOW - width:])[starts]
    row = np.searchsorted(offsets, starts, "right") - 1
    first = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (row[1:] != row[:-1])]))
    a = starts[first]
    b = starts[np.append(first[1:], len(starts)) - 1]
    row, place = row[first], (low[first] & _PLACE).astype(np.int64)
    gram = grams[place].view(np.int64)
    for width, full in zip(_CELLS, crowded):
        chosen = np.flatnonzero(np.isin(gram, full))
        origin = place[chosen] - _WINDOW + 1  # the first start whose string still holds the gram
        cell = (a[chosen] - origin) // width
        count = (b[chosen] - origin) // width - cell + 1
        of = np.repeat(np.arange(len(chosen)), count)
        begin = origin[of] + flat_ranges(cell, count) * width
        chosen = chosen[of]
        row, place = row[chosen], place[chosen]
        a, b = np.maximum(a[chosen], begin), np.minimum(b[chosen], begin + width - 1)
        common = begin + width - 1
        gram = mix((total[begin + SPAN] - total[common]) * back[common]).view(np.int64)
    b = b + SPAN
    return row, a - offsets[row], b - a, gram, mix((total[b] - total[a]) * back[a]).view(np.int64)


def _filed(docs: DataFrame, crowded: list[np.ndarray]) -> DataFrame:
    """The contexts of every row."""
    sent = docs.sparkSession.sparkContext.broadcast(crowded)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keys = part.column("row_key").to_numpy()
            data, offsets = text_bytes(part.column("text"))
            # A very long text comes alone, and goes through in overlapping chunks.
            for base in range(0, max(len(data), 1), _CHUNK) if len(part) == 1 else (0,):
                if len(part) == 1:
                    chunk = data[base:base + _CHUNK + SPAN - 1]
                    found = contexts(chunk, np.array([0, len(chunk)]), sent.value)
                else:
                    found = contexts(data, offsets, sent.value)
                row, start, length, gram, context = found
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row]), pa.array(start + base), pa.array(length.astype(np.int32)),
                     pa.array(gram), pa.array(context)], ["row_key", "start", "length", "gram", "context"])

    return docs.select("row_key", "text").mapInArrow(filed, CONTEXTS)


def shared_contexts(docs: DataFrame) -> DataFrame:
    """The contexts whose gram occurs more than once, none with more than CROWD
    distinct ones."""
    crowded: list[np.ndarray] = []
    done = None
    while True:
        filed = _filed(docs, crowded)
        # Written, so that the join meets two plain exchanges and can split a common gram.
        twice = written(filed.groupBy("gram").count().where("count > 1"), "repeated-grams")
        shared = written(filed.join(twice.select("gram"), "gram", "left_semi"), "shared-contexts")
        full = []
        often = twice.where(F.col("count") > CROWD).select("gram")
        if len(crowded) < len(_CELLS) and often.limit(1).count():
            full = (shared.join(often, "gram", "left_semi").select("gram", "context").distinct()
                    .groupBy("gram").count().where(F.col("count") > CROWD).select("gram").toArrow()
                    .column("gram").to_numpy())
        if len(full):
            grams = docs.sparkSession.createDataFrame(pa.table({"gram": full}))
            shared = shared.join(F.broadcast(grams), "gram", "left_anti").select(shared.columns)
        done = shared if done is None else done.union(shared)
        if not len(full):
            return done
        crowded = [*crowded, np.sort(full)]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array, by doubling the compared length. Positions that are
    already alone in their group drop out of later rounds."""
    n = len(text)
    bits = np.uint64(max(n, 1).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(2, np.uint64)])
    rank = np.zeros(n, np.int64)
    order, key = np.arange(n), (padded[:n] << np.uint64(9)) | padded[1:n + 1]
    depth = 2
    while len(order):
        if int(key.max()).bit_length() + int(bits) <= 64:
            packed = np.sort((key << bits) | np.arange(len(order), dtype=np.uint64))
            by, key = (packed & low).astype(np.int64), packed >> bits
        else:
            by = np.argsort(key, kind="stable")
            key = key[by]
        order = order[by]
        old = rank[order]
        at = np.arange(len(order))
        group = np.concatenate([[True], old[1:] != old[:-1]])
        new = np.concatenate([[True], key[1:] != key[:-1]])
        slot = old + at - np.maximum.accumulate(np.where(group, at, 0))
        rank[order] = slot[np.maximum.accumulate(np.where(new, at, 0))]
        alone = new & np.append(new[1:], True)
        order = order[~alone]
        after = order + depth
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = (rank[order].astype(np.uint64) << bits) | second.astype(np.uint64)
        depth *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes


def repeated_starts(text: np.ndarray) -> np.ndarray:
    """For every position whether the SPAN bytes from it start elsewhere too."""
    n = len(text)
    suffixes = suffix_order(text)
    before = text[suffixes - 1].astype(np.int16)
    before[suffixes == 0] = -1  # the first position has no byte before it, so it always ends a run
    ends = np.flatnonzero(before[1:] != before[:-1]) + 1
    p, q = suffixes[ends], suffixes[ends - 1]
    padded = np.concatenate([text, np.arange(16, dtype=np.uint8)])
    eight = np.ndarray((n + 8,), np.uint64, padded.tobytes(), strides=(1,))
    keep = np.maximum(p, q) + SPAN <= n
    p, q = p[keep], q[keep]
    for step in range(0, SPAN, 8):
        same = eight[p + step] == eight[q + step]
        p, q = p[same], q[same]
    length = np.full(len(p), SPAN)
    growing = np.arange(len(p))
    while len(growing):
        growing = growing[np.maximum(p[growing], q[growing]) + length[growing] < n]
        growing = growing[text[p[growing] + length[growing]] == text[q[growing] + length[growing]]]
        length[growing] += 1
    change = np.zeros(n + 1, np.int64)
    for start in (p, q):
        np.add.at(change, start, 1)
        np.add.at(change, start + length - SPAN + 1, -1)
    return np.cumsum(change)[:n] > 0


def _index(rows: pa.Table) -> pa.RecordBatch:
    """Which strings of each distinct text are repeats, as ranges of starts."""
    data, offsets = text_bytes(rows.column("text").combine_chunks())
    size = np.diff(offsets)
    text = np.full(len(data) + len(size), _END, np.uint8)
    begin = offsets[:-1] + np.arange(len(size))
    text[flat_ranges(begin, size)] = data
    inside = flat_ranges(begin, size - SPAN + 1)
    starts = np.zeros(len(text) + 1, bool)
    starts[inside] = repeated_starts(text)[inside]
    # Equal texts are indexed once; all of such a text is a repeat.
    copied = rows.column("copies").to_numpy() > 1
    starts[flat_ranges(begin[copied], size[copied] - SPAN + 1)] = True
    edge = np.flatnonzero(np.diff(np.concatenate([[False], starts]).astype(np.int8)))
    first, last = edge[::2], edge[1::2] - 1
    row = np.searchsorted(begin, first, "right") - 1
    return pa.RecordBatch.from_arrays(
        [rows.column("gram").combine_chunks().take(pa.array(row)),
         rows.column("context").combine_chunks().take(pa.array(row)),
         pa.array((first - begin[row]).astype(np.int32)), pa.array((last - begin[row]).astype(np.int32))],
        ["gram", "context", "first", "last"])


def _index_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by gram; an index takes whole grams."""
    held: list[pa.RecordBatch] = []
    for part in slices(batches, "text", INDEX_BYTES // 2):
        grams = part.column("gram").to_numpy()
        if held and sum(b.column("text").nbytes for b in held) >= INDEX_BYTES // 2:
            cut = int(np.searchsorted(grams, held[-1].column("gram")[-1].as_py(), "right"))
            if cut < len(grams):
                yield _index(pa.Table.from_batches([*held, part.slice(0, cut)]))
                held, part = [], part.slice(cut)
        held.append(part)
    if held:
        yield _index(pa.Table.from_batches(held))


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every chosen stretch."""
    for part in slices(batches, "text"):
        data, offsets = text_bytes(part.column("text"))
        chosen = part.column("chosen")
        row = np.repeat(np.arange(len(part)), chosen.value_lengths().to_numpy(zero_copy_only=False))
        start, length, gram, context, copies = chosen.flatten().flatten()
        size = length.to_numpy().astype(np.int64)
        raw = data[flat_ranges(offsets[row] + start.to_numpy(), size)]
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(raw)])
        yield pa.RecordBatch.from_arrays([gram, context, copies, texts.cast(pa.binary())],
                                         ["gram", "context", "copies", "text"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` with columns row_key and text: row_key and `spans`, the ranges of
    start positions whose SPAN bytes occur elsewhere. Rows without are left out."""
    shared = shared_contexts(docs)
    distinct = shared.groupBy("gram", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "start", "length")).alias("at"))
    chosen = distinct.groupBy("at.row_key").agg(F.collect_list(
        F.struct("at.start", "at.length", "gram", "context", "copies")).alias("chosen"))
    texts = (docs.join(chosen, "row_key").select("text", "chosen")
             .mapInArrow(_cut_texts, "gram long, context long, copies long, text binary"))
    found = (texts.repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_index_grams, "gram long, context long, first int, last int"))
    return (shared.join(found, ["gram", "context"]).groupBy("row_key")
            .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"),
                                        (F.col("start") + F.col("last")).alias("last"))).alias("spans")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Add to every row: kept (the bytes left), n_bytes, n_removed, n_spans.

    Null and short texts keep all they have. Equal rows are copies of each
    other, so their shared passages go from each. Rows are told apart by a
    64-bit hash of doc_id and text."""
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_passages(keyed)
    schema = docs.drop("kept", "n_bytes", "n_removed", "n_spans").select(
        "*", F.lit(b"").alias("kept"), *(F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans"))
    ).schema
    names = schema.names[:-4]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            lists = part.column("spans")
            row = np.repeat(np.arange(len(part)), np.nan_to_num(
                lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            first, last = (x.to_numpy() for x in lists.flatten().flatten())
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, offsets[row] + first, 1)
            np.add.at(change, offsets[row] + last + SPAN, -1)
            gone = np.cumsum(change)[:-1] > 0
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            inner = offsets[:-1][np.diff(offsets) > 0]
            edge[inner] = gone[inner]
            counts = [np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, edge)]
            left = offsets - counts[0]
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(part), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in names), kept.cast(pa.binary()),
                 *(pa.array(np.diff(x)) for x in (offsets, *counts))], schema.names)

    # Most texts hold no repeat and need no shuffle to learn it.
    spans = written(spans, "repeat-spans")
    holders = spans.select("row_key")
    if holders.count() <= BROADCAST_ROWS:
        holders = F.broadcast(holders)
        whole = keyed.join(holders, "row_key", "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
        keyed = keyed.join(holders, "row_key", "left_semi").join(spans, "row_key").unionByName(whole)
    else:
        keyed = keyed.join(spans, "row_key", "left")
    return keyed.select(*names, "spans").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur twice."""
    return without_repeats(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
