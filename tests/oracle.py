"""Compare a Spark result with plain SQL run by DuckDB over the same files."""

from __future__ import annotations

import math

import duckdb

from tempora.sources.tables import SCHEMAS, table_path


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, sql: str, data_dir: str) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows
    with the same column names; returns the row count."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if got != exp:
        missing = [r for r in exp if r not in got][:5]
        extra = [r for r in got if r not in exp][:5]
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}")
    return len(got)
