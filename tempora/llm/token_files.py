"""Token ids of documents as ORC files for training jobs.

Each file holds a range of ids in ascending order, so a reader can take any
stripe on its own, skip stripes and row groups by their minimum and maximum
doc_id, and test a Bloom filter for single documents. Token ids are small
integers, which ORC stores with its run-length and bit-packed encoding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.llm.tables import documents
from tempora.llm.text import slices, text_bytes
from tempora.llm.tokens import tokenizer_path, word_tokenizer
from tempora.session import workspace

FILE_SCHEMA = "doc_id long, row int, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def with_end_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to the ids of every row."""
    rows = np.arange(len(offsets))
    out = np.full(len(ids) + len(offsets) - 1, end_id, np.int32)
    keep = np.ones(len(out), bool)
    keep[(offsets + rows)[1:] - 1] = False
    out[keep] = ids
    return out, offsets + rows


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append `end_id`, and write (doc_id, row, ids) in
    ascending doc_id order over the files; `row` is the place in its file.

    A null text is empty and gets the end id alone. Rows with a null doc_id
    come first; rows that repeat a doc_id stay apart, ordered by their text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = word_tokenizer(tokenizer), 0
        for part in slices(batches, "text", 2 << 20):
            ids, offsets = with_end_id(*words.encode(*text_bytes(part.column("text"))), end_id)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.arange(row, row + len(part), dtype=np.int32)), lists],
                ["doc_id", "row", "ids"])
            row += len(part)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = ["doc_id", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.options(**ORC_OPTIONS).orc(path))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, read from the files: its first position in the
    whole id stream, its number of ids and the CRC-32 of its ids as
    little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("row"), batch.column("doc_id"),
                 pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                ["file", "row", "doc_id", "n_tokens", "ids_crc32"])

    rows = (spark.read.schema(FILE_SCHEMA).orc(path)
            .select(F.col("_metadata.file_name").alias("file"), "row", "doc_id", "ids")
            .mapInArrow(digest, "file string, row int, doc_id long, n_tokens long, ids_crc32 long"))
    in_file = Window.partitionBy("file").orderBy("row")
    rows = rows.withColumn("before", F.sum("n_tokens").over(in_file) - F.col("n_tokens"))
    # One row per file from here on: a running total over the list of files. Their
    # numbers have five digits or more, so a longer name comes later.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    files = files.withColumn("base", F.sum("in_file").over(Window.orderBy(F.length("file"), "file")) - F.col("in_file"))
    return (rows.join(files, "file")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents and report every document's place."""
    path = workspace(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, tokenizer_path(tokenizer_dir), end_id=2)
    return token_file_index(spark, path)
