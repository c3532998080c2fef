"""Previous-row frames with groups of copies larger than one chunk."""

from pyspark.sql import functions as F

from tempora.operators.frames import with_previous_distinct


def test_copies_see_their_twin_and_large_groups_are_chunked(spark):
    # made-up rows: id 1 delivered seven times, id 4 three times
    rows = [(1, 10, 100)] * 7 + [(2, 11, 100), (3, 9, 50)] + [(4, 12, 200)] * 3
    df = spark.createDataFrame(rows, "id long, seq long, timestamp long")
    out = with_previous_distinct(df, ["timestamp", "id", "seq"], {"id": F.col("id")}, chunk=2)
    got = sorted((r.id, None if r.prev is None else r.prev.id) for r in out.collect())
    assert got == [(1, 1)] * 6 + [(1, 3), (2, 1), (3, None), (4, 2), (4, 4), (4, 4)]
