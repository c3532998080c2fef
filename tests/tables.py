"""Build small event tables for tests, written with the declared schemas."""

from __future__ import annotations

import tempfile

from tempora.sources.tables import SCHEMAS, table_path


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each ``name: rows`` as ``<folder>/<name>.parquet``; tables not
    given are written empty. Returns the folder."""
    folder = tempfile.mkdtemp(prefix="tempora-test-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(folder, name))
    return folder


# Made-up clicks for the tests: id, user, url; event time id * 1000 ms,
# arrival seq = id.
CLICK_ROWS = [
    (0, "Mary", "./home"), (1, "Bob", "./cart"), (2, "Alice", "./home"),
    (3, "Mary", "./prod?id=1"), (4, "Cary", "./home"), (5, "Bob", "./fav"),
    (6, "Mary", "./cart"), (7, "Alice", "./prod?id=2"), (8, "Bob", "./cart"),
    (9, "Mary", "./home"), (10, "Alice", "./fav"), (11, "Alice", "./fav"),
]


def clicks(rows=CLICK_ROWS):
    return [(i, u, url, i * 1000, i) for i, u, url in rows]
