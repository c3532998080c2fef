"""Streaming jobs replayed from files, restarted after every slice, end
with the same table as the batch definition of their result."""

import pytest

from tempora.plans import actions, lateness, logins, routing, scores, streams, topic
from tests.conftest import data_root
from tests.oracle import assert_same_rows
from tests.tables import write_tables

CASES = [
    ("stream_web_events_ingest", routing.WEB_EVENTS_INGEST_SQL),
    ("stream_url_view_count", streams.STREAM_URL_VIEW_COUNT_SQL),
    ("stream_top_urls_ranked", streams.STREAM_TOP_URLS_RANKED_SQL),
    ("stream_failure_alarms", logins.FAILURE_STREAK_ALARMS_SQL),
    ("stream_order_status", streams.STREAM_ORDER_STATUS_SQL),
    ("weighted_avg_upsert", scores.WEIGHTED_AVG_PER_NAME_SQL),
    ("stream_rule_matches", actions.ACTION_RULE_MATCHES_SQL),
    ("stream_order_view_join", streams.STREAM_ORDER_VIEW_JOIN_SQL),
    ("stream_view_order_cogroup", streams.STREAM_VIEW_ORDER_COGROUP_SQL),
    ("stream_late_data_revisions", lateness.LATE_DATA_REVISIONS_SQL),
    ("count_batched_scores", scores.COUNT_BATCHED_SINK_SQL),
    ("stream_early_window_counts", streams.STREAM_EARLY_WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch(spark, name, sql):
    data_dir = f"{data_root()}/odd"
    assert_same_rows(getattr(streams, name)(spark, data_dir), sql, data_dir)


def test_streaks_of_a_busy_user_last_over_many_slices(spark, monkeypatch):
    """One user has nearly all rows, cut into small buckets and five slices."""
    kinds = ["fail"] * 7 + ["success", "fail", "logout", "fail", "fail"]
    rows = [("nadia" if i % 9 else "omar", None, kinds[i % 12], i * 1000, i) for i in range(100)]
    folder = write_tables(spark, {"login_events": rows})
    monkeypatch.setattr(streams, "ROWS_PER_SLICE", 20)
    spark.conf.set("tempora.prefix.rowsPerBucket", "10")
    try:
        got = streams.stream_failure_alarms(spark, folder)
        assert_same_rows(got, logins.FAILURE_STREAK_ALARMS_SQL, folder)
    finally:
        spark.conf.unset("tempora.prefix.rowsPerBucket")


@pytest.mark.parametrize("name", ["stream_url_view_count", "stream_failure_alarms", "stream_web_events_ingest"])
def test_empty_tables_give_empty_results(spark, name):
    assert getattr(streams, name)(spark, write_tables(spark, {})).count() == 0


def test_topic_stream_equals_batch_decode(spark):
    data_dir = f"{data_root()}/odd"
    got = streams.stream_topic_ingest(spark, data_dir).drop("broker_time")
    expected = topic.topic_click_scan(spark, data_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_rules_that_arrive_late_correct_earlier_matches(spark):
    """After the restart come a rule with the time of an earlier one and a rule
    behind actions that are already matched."""
    rules = [(1, "login", "Buy", 0), (2, "login", "Pay", 10_000), (3, "login", "Buy", 10_000),
             (4, "login", "view", 4_000)]
    steps = [("login", 1), ("Buy", 2), ("login", 5), ("Buy", 6), ("login", 7), ("view", 8),
             ("login", 10), ("Buy", 10), ("login", 11), ("Pay", 12)]
    folder = write_tables(spark, {"action_rules": rules, "user_actions": [
        ("nadia", action, s * 1000, i) for i, (action, s) in enumerate(steps)]})
    got = sorted(map(tuple, streams.stream_rule_matches(spark, folder).collect()))
    expected = actions.action_rule_matches(spark, folder)
    assert [(r[1], r[-1]) for r in got] == [(1, 1), (5, 4), (7, 3)]
    assert got == sorted(map(tuple, expected.select("name", "seq", "timestamp", "prev_action", "action",
                                                    "rule_id").collect()))
