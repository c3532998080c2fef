"""Short fingerprints of documents that survive edits.

Only terms of middling frequency say what a text is about: those that occur in
nearly every text and those of hardly any other are left out. The distinct terms
that remain are cut down by randomised lexicons, each of which keeps a random
part of all terms, and what a lexicon leaves of the text is hashed. An edit
changes the hashes of those lexicons alone that hold a changed term.

A lexicon that keeps too much changes with every edit, and one that keeps too
little leaves nothing. So there are lexicons of halving density, and a text is
described from the density on that leaves about one of its terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tempora.llm.text import NOT_WORD, distinct, mix, slices, text_bytes, words

#: The band of document frequency, as shares of all documents. Texts have few terms on average, so few terms can reach the lower share.
RAREST, COMMONEST = 1e-4, 1e-2
#: A text with fewer terms in the band is described by all its terms.
FEW = 8
#: Lexicons of each density.
LEXICONS = 16
_HASH_BITS = 48
_HASH = np.uint64((1 << _HASH_BITS) - 1)
_LEVELS = "0123456789abcdefghijklmnopqrstuvwxyz"
_TERMS_AT_ONCE = 2_000_000


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct terms of every text, in order."""
    data, offsets = text_bytes(column)
    found = words(data, offsets, fold_case=True, breaks=NOT_WORD)
    keys = distinct((found.row.astype(np.uint64) << np.uint64(_HASH_BITS)) | (found.hash & _HASH))
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & _HASH


def band_terms(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The sorted hashes of all terms whose document frequency is in the band,
    counted over all rows of `docs`."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for part in slices(batches, text, rows=1 << 15):
            kept.append(_terms(part.column(text))[1])
            size += len(kept[-1])
            if size > _TERMS_AT_ONCE:
                yield _counts(kept)
                kept, size = [], 0
        if kept:
            yield _counts(kept)

    count = docs.count()
    terms = (docs.select(text).mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
             .where(F.col("n").between(RAREST * count, COMMONEST * count)).select("term"))
    return np.sort(terms.toArrow().column("term").to_numpy()).astype(np.uint64)


def _counts(terms: list[np.ndarray]) -> pa.RecordBatch:
    term, n = np.unique(np.concatenate(terms), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(term.astype(np.int64)), pa.array(n)], ["term", "n"])


def _described(column: pa.Array, band: np.ndarray) -> pa.Array:
    row, term = _terms(column)
    if len(band):
        usual = band[np.minimum(np.searchsorted(band, term), len(band) - 1)] == term
    else:
        usual = np.zeros(len(term), bool)
    enough = np.bincount(row[usual], minlength=len(column)) >= FEW
    use = usual | ~enough[row]
    row, term = row[use], term[use]
    count = np.bincount(row, minlength=len(column))
    level = np.log2(np.maximum(count, 1)).astype(np.int64)

    found = []
    for lexicon in range(LEXICONS):
        chance = mix(term + np.uint64((lexicon + 1) << _HASH_BITS))
        # A term is in the lexicons of the first `depth` densities.
        depth = 63 - np.log2((chance >> np.uint64(1)) + np.uint64(1)).astype(np.int64)
        some = np.flatnonzero(depth >= level[row])
        times = np.minimum(depth[some], len(_LEVELS) - 1) - level[row[some]] + 1
        at = np.repeat(some, times)
        density = level[row[at]] + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        found.append(((row[at] * 64 + density) * LEXICONS + lexicon, mix(chance[at])))
    slot, value = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(slot, kind="stable")
    slot, first = np.unique(slot[order], return_index=True)
    value = np.add.reduceat(value[order], first) if len(first) else value
    text = [f"{_LEVELS[s // LEXICONS % 64]}{_LEVELS[s % LEXICONS]}{v:07x}" for s, v in zip(slot.tolist(), (value >> np.uint64(36)).tolist())]
    cuts = np.searchsorted(slot, np.arange(len(column) + 1) * 64 * LEXICONS)
    return pa.array([" ".join([_LEVELS[lv], *text[a:b]]) if n else "" for lv, n, a, b in zip(level, count, cuts, cuts[1:])], pa.string())


def fingerprints(docs: DataFrame, names: dict[str, str], band: np.ndarray) -> DataFrame:
    """Replace text columns by fingerprints: `names` maps each to its new name.

    Equal texts have equal fingerprints; case, punctuation, order and repetition do
    not count. Texts that are null or without a letter or digit have an empty one.
    A column that already has one of the new names is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(band)
    others = [f for f in docs.schema.fields if f.name not in names and f.name not in names.values()]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"`{n}` string" for n in names.values()])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, next(iter(names)), rows=1 << 12):
            yield pa.RecordBatch.from_arrays(
                [part.column(f.name) for f in others] + [_described(part.column(text), shared.value) for text in names],
                [f.name for f in others] + list(names.values()))

    return docs.select(*[f.name for f in others], *names).mapInArrow(described, schema)


def _agreement(a: str, b: str) -> float:
    if a == b or not a or not b:
        return float(a == b)
    one, two = a.split(" "), b.split(" ")
    level = max(one[0], two[0])
    left, right = ({e for e in entries[1:] if e[0] >= level} for entries in (one, two))
    slots = {e[:2] for e in left | right}
    return len(left & right) / len(slots) if slots else 0.0


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How much two fingerprints agree, from 0 to 1: of the lexicons that leave
    something of either text, the share with equal hashes. Densities that only one
    of the two describes do not count. Equal fingerprints are 1, empty ones too."""
    return pd.Series([_agreement(x, y) for x, y in zip(a, b)], dtype=float)
