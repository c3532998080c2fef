"""Jobs that read live streams in event-time order, and the hourly traffic table,
over made-up rows cut into different slices."""

import random

import pytest

from tempora.plans import streams
from tests.oracle import assert_same_rows
from tests.tables import write_tables
from tests.test_patterns import brute_force


def times(pick, count, span):
    """Rising event times, a fifth of them up to 25 s late and many equal."""
    return [max(0, i * span // count // 500 * 500 - pick.choice([0, 0, 0, 0, pick.randrange(25_000)])) for i in range(count)]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    clicks = [(i, pick.choice(["nadia", "omar", None]), pick.choice(["./home", "./cart", "./prod?id=9", None]),
               None if i % 50 == 7 else t, i) for i, t in enumerate(times(pick, 300, 200_000))]
    clicks += clicks[40:50] + [(*row[:4], 250 + row[4]) for row in clicks[60:70]]
    logins = [(pick.choice(["nadia", "omar", None]), "10.0.0.1", pick.choice(["fail"] * 5 + ["FAIL", "success", None]), t, i)
              for i, t in enumerate(times(pick, 300, 300_000))]
    acts = [(pick.choice(["nadia", "omar", None]), pick.choice(["view", "view", "view", "Buy", "login", None]), t, i)
            for i, t in enumerate(times(pick, 300, 300_000))]
    return {"web_events": clicks, "login_events": logins, "user_actions": acts}


@pytest.fixture(scope="module")
def shop(spark, rows):
    return write_tables(spark, rows)


@pytest.fixture(params=[200, 45], ids=["two slices", "seven slices"])
def slices(request, monkeypatch):
    monkeypatch.setattr(streams, "ROWS_PER_SLICE", request.param)


def test_trailing_frames(spark, shop, slices):
    assert assert_same_rows(streams.stream_trailing_frames(spark, shop), streams.STREAM_TRAILING_FRAMES_SQL, shop) > 200


def test_failed_login_runs(spark, shop, slices):
    assert assert_same_rows(streams.stream_failed_login_runs(spark, shop), streams.STREAM_FAILED_LOGIN_RUNS_SQL, shop) > 50


def test_page_traffic(spark, shop, slices):
    assert assert_same_rows(streams.stream_page_traffic_upkeep(spark, shop), streams.STREAM_PAGE_TRAFFIC_UPKEEP_SQL, shop) == 3


def test_views_then_buy(spark, shop, rows, slices):
    in_time, latest = [], 0
    for name, action, time, seq in rows["user_actions"]:
        if time >= latest - 10_000:
            in_time.append((name, action, time, seq))
        latest = max(latest, time)
    got = {}
    for r in streams.stream_views_then_buy(spark, shop).collect():
        got.setdefault(r.policy, []).append((r.name, r.first_seq, r.last_seq, r.a_count, r.b_seq))
    assert set(got) == {"no_skip", "skip_to_next", "skip_past_last", "skip_to_first", "skip_to_last"}
    for policy, matches in got.items():
        assert sorted(matches, key=str) == brute_force(in_time, policy), policy


def test_empty_streams(spark):
    folder = write_tables(spark, {})
    for job in (streams.stream_trailing_frames, streams.stream_failed_login_runs, streams.stream_views_then_buy,
                streams.stream_page_traffic_upkeep):
        assert job(spark, folder).count() == 0
