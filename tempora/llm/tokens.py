"""Token ids of whole texts, a batch at a time.

The tokenizer files this module serves drop white space and never merge over
it, so the ids of a text are the ids of its words in order. Each distinct word
is tokenized once and kept; a text is then a gather over the kept ids. Words
are also cut where an ASCII letter meets ASCII punctuation, which such
tokenizers cut as well, so `word` and `word,` share one entry."""

from __future__ import annotations

import os
from itertools import chain, repeat

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from tempora.llm.text import FOLDED, PLAIN, SPACE, range_hashes

WORD_FILE = "word_bpe_49k.json"
KEPT_WORDS = 1_000_000

_MARK = "\x01"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_CUT = np.zeros(256, bool)
#: ASCII punctuation, without the quote of 's and the bars and angles of special tokens.
_CUT[[ord(c) for c in '!"#$%&()*+,-./:;=?@[\\]^_`{}~']] = True


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_FILE)


def flat_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, .. for length[0] values, then those of start[1], .."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - length), length)


class WordTokenizer:
    """Encodes byte arrays of texts; keeps the ids of up to KEPT_WORDS words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.mark_id, = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.start = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _room(self, name: str, n: int) -> np.ndarray:
        array = getattr(self, name)
        if len(array) < n:
            array = np.concatenate([array, np.zeros(max(len(array), n - len(array)), array.dtype)])
            setattr(self, name, array)
        return array

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        """Tokenize new words, many to a call with a mark before each."""
        groups = [f" {_MARK} ".join(["", *texts[i:i + 256]]) for i in range(0, len(texts), 256)]
        ids = np.fromiter(chain.from_iterable(
            e.ids for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)), np.int32)
        marks = np.append(np.flatnonzero(ids == self.mark_id), len(ids))
        first, n = len(self.known), len(texts)
        self._room("length", first + n)[first:first + n] = np.diff(marks) - 1
        self._room("start", first + n)[first:first + n] = self.used + marks[:-1] + 1
        self._room("ids", self.used + len(ids))[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        self.known.update(zip(hashes, range(first, first + n)))

    def _encode_rows(self, raw: bytes, offsets: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The plain way, for texts that hold the mark themselves."""
        rows = [self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids
                for a, b in zip(offsets, offsets[1:])]
        return (np.fromiter(chain.from_iterable(rows), np.int32),
                np.cumsum([0, *map(len, rows)]))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, and where each row's ids start (n + 1 offsets)."""
        raw = data.tobytes()
        if _MARK.encode() in raw:
            return self._encode_rows(raw, offsets.tolist())
        n = len(data)
        cut = np.zeros(n + 1, bool)
        solid = np.ones(n + 2, bool)
        solid[0] = solid[-1] = False
        solid[1:-1] = ~SPACE[data]
        cut[offsets] = True
        letter, mark = _LETTER[data], _CUT[data]
        cut[1:n] |= (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
        start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | cut[:-1]))
        end = np.flatnonzero(solid[1:-1] & (~solid[2:] | cut[1:])) + 1
        # The vocabulary is lower-case; only the names of special tokens are read as written.
        weights = PLAIN if b"<|" in raw else FOLDED
        codes, unique = pd.factorize(range_hashes(data, start, end, weights))
        if len(self.known) + len(unique) > KEPT_WORDS:
            self._clear()
        hashes = unique.tolist()
        entry = np.fromiter(map(self.known.get, hashes, repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(entry < 0).tolist()
        if new:
            at = np.zeros(len(unique), np.int64)
            at[codes] = np.arange(len(codes))
            entry[new] = len(self.known) + np.arange(len(new))
            self._learn([hashes[i] for i in new],
                        [raw[start[j]:end[j]].decode("utf-8", "replace") for j in at[new].tolist()])
        entry = entry[codes]
        length = self.length[entry]
        ids = self.ids[flat_ranges(self.start[entry], length)]
        word_ends = np.concatenate([[0], np.cumsum(length)])
        return ids, word_ends[np.searchsorted(start, offsets)]


_open: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python process, so that later tasks of a
    worker find the words of earlier ones."""
    if path not in _open:
        _open[path] = WordTokenizer(path)
    return _open[path]
