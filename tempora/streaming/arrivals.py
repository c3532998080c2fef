"""Replay a table as a stream of files in arrival order.

Streaming jobs read new files from a folder. ``arriving`` cuts a table into
slices by its arrival column and writes one at a time, each as many files.
A job started after a slice takes all of it as one micro-batch and stops;
started again after the next slice, it goes on from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arriving(df: DataFrame, seq: str, folder: str, n_slices: int) -> Iterator[int]:
    """Write ``df`` to ``folder/slice-<i>`` in at most ``n_slices`` steps, cut
    into even ranges of ``seq``; yields after each. Rows without ``seq`` come
    first. An empty table is one empty slice."""
    lo, hi = df.agg(F.min(seq), F.max(seq)).first()
    if lo is None:
        lo = hi = 0
    step = max(1, -(-(hi - lo + 1) // n_slices))
    for i, start in enumerate(range(lo, hi + 1, step)):
        rows = (F.col(seq) >= start) & (F.col(seq) < start + step)
        if i == 0:
            rows = rows | F.col(seq).isNull()
        df.where(rows).write.mode("overwrite").parquet(f"{folder}/slice-{i:05d}")
        yield i


def arrival_source(folder: str) -> str:
    """The glob a file stream source reads staged slices from."""
    return f"{folder}/slice-*"
