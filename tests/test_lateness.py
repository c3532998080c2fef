"""Watermarks, late rows to a side output, revisions for accepted late rows."""

import random

from pyspark.sql import functions as F

from tempora.operators.lateness import classify_lateness, max_time_before, with_arrival
from tempora.operators.windows import assign_windows
from tempora.plans import lateness
from tests.tables import write_tables


def test_late_rows_go_to_the_side_output(spark):
    times = [0, 5000, 12000, 15000, 6000, 7000]
    folder = write_tables(spark, {"web_events": [(i, "a", "./x", t, i) for i, t in enumerate(times)]})
    split = lateness.split_late_clicks(spark, folder)
    assert sorted((r.window_start, r["count"]) for r in split.counts.collect()) == [(0, 2), (10000, 2)]
    assert sorted(r.timestamp for r in split.late_rows.collect()) == [6000, 7000]


def test_accepted_late_rows_revise_the_window(spark):
    times = [1, 29, 2, 30, 3, 50, 4]
    folder = write_tables(spark, {"web_events": [(i, "a", "./x", t * 1000, i)
                                                 for i, t in enumerate(times)]})
    result = lateness.window_revisions(spark, folder)
    got = sorted((r.window_start, r.revision, r["count"]) for r in result.revisions.collect())
    assert got == [(0, 0, 2), (0, 1, 3), (20000, 0, 2), (40000, 0, 1)]
    assert [r.timestamp for r in result.too_late.collect()] == [4000]


def test_watermark_audit_with_copies_and_nulls(spark):
    rows = [(1, "a", "./x", 5000, 0), (2, "a", "./x", 3000, 1), (2, "a", "./x", 3000, 1),
            (3, "a", "./x", None, 2), (4, "a", "./x", 4999, 3)]
    folder = write_tables(spark, {"web_events": rows})
    got = sorted((r.seq, r.watermark, r.is_late) for r in
                 lateness.watermark_audit(spark, folder).collect())
    assert got == [(0, None, False), (1, 4999, True), (1, 4999, True), (2, 4999, None),
                   (3, 4999, True)]


def test_arrival_by_window_equals_arrival_by_row(spark):
    pick = random.Random(3)
    rows = [(i // 2, max(0, i * 300 - pick.choice([0, 0, pick.randrange(60_000)]))) for i in range(600)]
    clicks = spark.createDataFrame(rows + [(None, 9_000), (70, None)], "seq long, timestamp long")
    for size, slide, delay, late, before in [(20_000, 20_000, 10_000, 20_000, None), (10_000, 5_000, 7_000, 3_000, None),
                                             (10_000, 10_000, 0, 0, 41_234)]:
        mark = F.greatest("max_before", F.lit(before).cast("long")) - delay
        by_row = assign_windows(max_time_before(clicks).where("timestamp is not null"), "timestamp", size, slide).withColumn(
            "mark", mark).withColumn("arrival", classify_lateness("window_end", "mark", late))
        by_window = with_arrival(clicks, size, delay, late, slide, before)
        columns = ["seq", "timestamp", "window_start", "window_end", "arrival"]
        assert sorted(by_window.select(columns).collect()) == sorted(by_row.select(columns).collect())


def test_clicks_meet_their_windows_without_a_shuffle(spark):
    folder = write_tables(spark, {"web_events": [(i, "a", "./x", i * 1000, i) for i in range(50)]})
    late = lateness.window_revisions(spark, folder).too_late
    assert "Exchange hashpartitioning" not in late._jdf.queryExecution().executedPlan().toString()
