"""Live joins and window revisions over made-up clicks and orders, cut into
different slices: neither the cuts nor a stream that runs ahead may matter."""

import random
from itertools import zip_longest

import pytest
from pyspark.sql import DataFrameWriter

from tempora.plans import lateness, streams
from tempora.session import workspace
from tempora.sources.tables import WEB_EVENTS, read_table
from tempora.streaming import revisions
from tempora.streaming.arrivals import arrival_source, arriving
from tempora.streaming.correlate import OrderViewJoinJob, ViewOrderGroupJob
from tempora.streaming.traffic import PageTrafficJob
from tests.oracle import assert_same_rows
from tests.tables import write_tables


@pytest.fixture(scope="module")
def shop(spark):
    """Ten minutes of 300 clicks and 90 order events, a fifth of them late."""
    pick = random.Random(4)

    def times(count):
        return [None if pick.random() < 0.02 else max(0, i * 600_000 // count - pick.choice([0, 0, 0, 0, pick.randrange(45_000)]))
                for i in range(count)]

    users, urls = ["nadia", "omar", "omar", None], ["./home", "./home", "./cart", None]
    clicks = [(i, pick.choice(users), pick.choice(urls), t, i) for i, t in enumerate(times(300))]
    orders = [(pick.choice(users), f"ord_{i % 40}", pick.choice(["create", "create", "pay", None]), t or 0, i)
              for i, t in enumerate(times(90))]
    return write_tables(spark, {"web_events": clicks + clicks[40:50], "order_events": orders})


@pytest.mark.parametrize("slices", [(1, 5), (5, 1), (4, 4)], ids=["orders ahead", "clicks ahead", "side by side"])
def test_joins_with_one_stream_ahead(spark, shop, slices):
    for kind, sql in ((OrderViewJoinJob, streams.STREAM_ORDER_VIEW_JOIN_SQL), (ViewOrderGroupJob, streams.STREAM_VIEW_ORDER_COGROUP_SQL)):
        base = workspace(spark, "live-joins")
        for _ in zip_longest(*(arriving(read_table(spark, shop, table), "seq", f"{base}/{table}", n)
                               for table, n in zip(("order_events", "web_events"), slices))):
            job = kind(f"{base}/job")  # a new process knows only what was written
            job.start(spark, arrival_source(f"{base}/order_events"), arrival_source(f"{base}/web_events"),
                      f"{base}/ckpt").awaitTermination()
        if kind is OrderViewJoinJob:
            last = job.views.latest_id(spark)
            assert job.views.read(spark, last).count() < 40 and job.orders.read(spark, last).count() < 20
        else:
            job.finish(spark)
        assert assert_same_rows(job.result(spark), sql, shop) > 20


@pytest.mark.parametrize("rows", [400, 60])
def test_windows_do_not_depend_on_slices(spark, shop, monkeypatch, rows):
    monkeypatch.setattr(streams, "ROWS_PER_SLICE", rows)
    assert_same_rows(streams.stream_late_data_revisions(spark, shop), lateness.LATE_DATA_REVISIONS_SQL, shop)
    assert_same_rows(streams.stream_early_window_counts(spark, shop), streams.STREAM_EARLY_WINDOW_COUNTS_SQL, shop)


def test_live_clicks_are_not_shuffled_to_find_the_late_ones(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(revisions, "write_batch_output", lambda rows, base, batch, write=revisions.write_batch_output: (
        plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, base, batch)))
    clicks = spark.createDataFrame([(i, "a", "./x", i * 1000, i) for i in range(90)] + [(90, "a", "./x", 5, 90)], WEB_EVENTS)
    job = revisions.LateRevisionJob(workspace(spark, "live-revisions"))
    job.process(clicks, 0)
    assert "Exchange hashpartitioning" not in plans[0]
    assert [r.seq for r in spark.read.parquet(job.too_late).collect()] == [90]


def test_hourly_visits_are_shuffled_once(spark, monkeypatch):
    plans = {}
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, write=DataFrameWriter.parquet: (
        plans.update({path: self._df._jdf.queryExecution().executedPlan().toString()}), write(self, path)))
    clicks = spark.createDataFrame([(i, "a", f"./{i % 3}", i * 1000, i) for i in range(60)] + [(5, "a", "./2", 5000, 60)], WEB_EVENTS)
    job = PageTrafficJob(workspace(spark, "hourly-visits"))
    job.process(clicks, 0)
    visits = next(plan for path, plan in plans.items() if path.startswith(job.visits))
    assert visits.count("Exchange hashpartitioning(hour_start") == 1
    assert sorted(tuple(r) for r in job.result(spark).collect()) == [(0, f"./{i}", 20, 1) for i in range(3)]
