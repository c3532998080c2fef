"""Pack token sequences of documents into training sequences of fixed length.

Only the histogram of lengths decides how to pack. Patterns of a few lengths
that fill a sequence are enumerated on a coarse grid; non-negative least
squares finds how often to repeat each so that together they use up the
histogram; the repeats are rounded down, and what is left goes to the fullest
sequence that still has room. The plan has a bounded size (there are at most
`capacity` lengths), while the documents stay distributed: each finds its place
by its rank among the pieces of its own length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.llm.tables import documents, written
from tempora.llm.text import slices, text_bytes
from tempora.llm.token_files import with_end_id
from tempora.llm.tokens import flat_ranges, tokenizer_path, word_tokenizer

PIECES = ("doc_id long, piece int, start long, length int, ids_crc32 long, task int, rank long")


def patterns(cells: int, most: int) -> np.ndarray:
    """All ways to fill `cells` grid cells with 1 to `most` documents: one row
    per way, counting how many documents of each size it takes."""
    found: list[list[int]] = []

    def extend(chosen: list[int], left: int, largest: int) -> None:
        if left == 0:
            found.append(chosen)
        elif len(chosen) < most:
            for size in range(min(left, largest), 0, -1):
                if size * (most - len(chosen)) < left:
                    break
                extend([*chosen, size], left - size, size)

    extend([], cells, cells)
    rows = np.zeros((len(found), cells + 1))
    for row, chosen in zip(rows, found):
        np.add.at(row, chosen, 1)
    return rows


def nonnegative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        free[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
            if not free.any():
                trial = x
                break
        x = trial
    return np.maximum(x, 0)


@dataclass
class Plan:
    """`count` equal sequences per entry of `groups`: (lengths in order, count)."""
    capacity: int
    groups: list[tuple[tuple[int, ...], int]] = field(default_factory=list)

    def slots(self) -> tuple[np.ndarray, ...]:
        """Sorted by (length, first rank): which ranks of a length go to which
        sequences, and at which offset."""
        used: dict[int, int] = defaultdict(int)
        rows, sequence = [], 0
        for lengths, count in self.groups:
            offset = 0
            for length in lengths:
                rows.append((length, used[length], sequence, offset))
                used[length] += count
                offset += length
            sequence += count
        return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def plan_packing(histogram: dict[int, int], capacity: int, cells: int = 64, most: int = 3) -> Plan:
    """Decide how many sequences take which lengths."""
    left = {length: count for length, count in histogram.items() if count > 0}
    full = left.pop(capacity, 0)
    plan = Plan(capacity, [((capacity,), full)] if full else [])
    cell = -(-capacity // cells)
    sizes: dict[int, list[int]] = defaultdict(list)
    for length in sorted(left):
        sizes[-(-length // cell)].append(length)
    ways = patterns(cells, most)
    need = np.array([sum(left[n] for n in sizes.get(s, ())) for s in range(cells + 1)], float)
    repeats = np.floor(nonnegative_fit(ways.T, need)).astype(int)
    for row in np.flatnonzero(repeats):
        *most_of, _ = np.repeat(np.arange(cells + 1), ways[row].astype(int))[::-1].tolist()
        todo = int(repeats[row])
        while todo:
            # The longest length left in each cell, and last the one that fits
            # the exact room; equal sequences are made in one step.
            lengths: list[int] = []
            for size in most_of:
                room = [n for n in sizes[size] if left[n] > lengths.count(n)]
                lengths += room[-1:]
            last = bisect_right(lefts := sorted(n for n in left if left[n] > lengths.count(n)),
                                capacity - sum(lengths))
            if len(lengths) < len(most_of) or not last:
                break
            lengths.append(lefts[last - 1])
            count = min(todo, *(left[n] // lengths.count(n) for n in lengths))
            for n in lengths:
                left[n] -= count
            plan.groups.append((tuple(lengths), count))
            todo -= count
    return _fill(plan, left)


def _fill(plan: Plan, left: dict[int, int]) -> Plan:
    """Best fit for the rest, longest first, all equal sequences at a time."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for lengths, count in plan.groups:
        open_[plan.capacity - sum(lengths)].append((lengths, count))
    gaps = sorted(open_)

    def put(lengths: tuple[int, ...], count: int) -> None:
        gap = plan.capacity - sum(lengths)
        if not open_[gap]:
            at = bisect_left(gaps, gap)
            if at == len(gaps) or gaps[at] != gap:
                insort(gaps, gap)
        open_[gap].append((lengths, count))

    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = plan.capacity // length
                if todo >= each:
                    put((length,) * each, todo // each)
                if todo % each:
                    put((length,) * (todo % each), 1)
                break
            lengths, count = open_[gaps[at]].pop()
            if not open_[gaps[at]]:
                gaps.pop(at)
            taken = min(count, todo)
            if count > taken:
                put(lengths, count - taken)
            put((*lengths, length), taken)
            todo -= taken
    plan.groups = [group for gap in sorted(open_) for group in open_[gap]]
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut every document's ids into pieces of at most `capacity`. `rank` counts
    the pieces of one length within the task that made them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for part in slices(batches, "text", 2 << 20):
            ids, offsets = with_end_id(*words.encode(*text_bytes(part.column("text"))), end_id)
            total = np.diff(offsets)
            count = -(-total // capacity)
            row = np.repeat(np.arange(len(part)), count)
            piece = flat_ranges(np.zeros(len(part), np.int64), count)
            start = piece * capacity
            length = np.minimum(total[row] - start, capacity)
            order = np.argsort(length, kind="stable")
            first = np.searchsorted(length[order], length[order])
            rank = np.empty(len(row), np.int64)
            rank[order] = np.arange(len(row)) - first + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            at, raw = offsets[row] + start, ids.astype("<u4")
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(at, at + length)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length.astype(np.int32)), pa.array(sums, pa.int64()),
                 pa.array(np.full(len(row), task, np.int32)), pa.array(rank)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Place every piece of every document: sequence_id and offset.

    A null text is empty and still takes its end id. Rows that repeat a doc_id
    are packed one by one; an empty table gives no rows."""
    pieces = written(token_pieces(docs, tokenizer, end_id, capacity), "token-pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    length, first, sequence, offset = plan_packing(histogram, capacity).slots()
    keys = (length << 44) | first
    before = per_task.select(
        F.col("length"), F.col("task"),
        (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequence[slot] + rank - first[slot]), pa.array(offset[slot])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(before, ["length", "task"])
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    (F.col("rank") + F.col("before")).alias("rank"))
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                               "sequence_id long, offset long"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into sequences of 4,096."""
    return pack(documents(spark, data_dir), tokenizer_path(tokenizer_dir))
