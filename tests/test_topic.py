"""Messages written to and read from a topic table."""
from tempora.plans import streams, topic
from tests.tables import write_tables


def test_batches_wait_for_later_rows(spark, monkeypatch):
    """Slices of 4 rows complete batches of 6 only together."""
    folder = write_tables(spark, {"user_scores": [("nadia", i, 1, i, i) for i in range(15)]})
    monkeypatch.setattr(streams, "ROWS_PER_SLICE", 4)
    found = sorted((r["seq"], r["batch_no"], r["pos"], r["complete"]) for r in streams.count_batched_scores(spark, folder).collect())
    assert found == [(i, i // 6, i % 6 + 1, i < 12) for i in range(15)]
