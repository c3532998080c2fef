"""Sequence patterns on logins, orders and actions, with a brute-force
model of the overlap policies."""

import random

import pytest

from tempora.plans import actions, logins, orders
from tests.tables import write_tables

# One user fails at 1-4 s, succeeds at 5 s, fails at 6-9 s.
LOGINS = [("u1", "10.0.0.1", "success" if s == 5 else "fail", s * 1000, s) for s in range(1, 10)]


@pytest.fixture(scope="module")
def login_dir(spark):
    return write_tables(spark, {"login_events": LOGINS + [
        (None, "10.0.0.9", "fail", 1000, 100), ("u2", None, "FAIL", 2000, 101),
        ("u2", "10.0.0.2", "FAIL", 2000, 102), ("u2", "10.0.0.2", None, 3000, 103)]})


def test_strict_and_looping_sequences(spark, login_dir):
    got = sorted((r.first_ts // 1000, r.second_ts // 1000, r.third_ts // 1000) for r in
                 logins.three_failed_logins_strict(spark, login_dir).collect())
    assert got == [(1, 2, 3), (2, 3, 4), (6, 7, 8), (7, 8, 9)]
    loop = logins.failed_logins_consecutive(spark, login_dir)
    assert sorted(tuple(r.seqs) for r in loop.collect()) == [(1, 2, 3), (2, 3, 4), (6, 7, 8), (7, 8, 9)]


def test_time_limited_four_stage_match(spark, login_dir):
    got = sorted(tuple(r.seqs) for r in logins.four_failures_within_limit(spark, login_dir).collect())
    assert got == [(1, 2, 3, 4), (6, 7, 8, 9)]
    assert logins.four_failures_within_limit(spark, login_dir, limit_ms=3000).count() == 0


def test_pairs_select_and_flat(spark, login_dir):
    assert logins.failed_login_pair_select(spark, login_dir).count() == 6
    flat = logins.failed_login_pair_flat(spark, login_dir)
    assert flat.count() == 12 and flat.where("idx = 1").count() == 6


def test_composed_condition(spark, login_dir):
    got = sorted(r.seq for r in logins.composed_condition_pattern(spark, login_dir).collect())
    assert got == [1, 2, 3, 4, 6, 7, 8, 9, 102]


def test_streak_alarms(spark, login_dir):
    got = sorted((r.timestamp // 1000, r.streak) for r in
                 logins.failure_streak_alarms(spark, login_dir).collect())
    assert got == [(3, 3), (4, 4), (8, 3), (9, 4)]


def test_payment_within_limit_and_timeouts(spark):
    rows = [("dina", "n-71", "create", 5000, 1), ("egon", "n-72", "create", 7000, 2),
            ("dina", "n-71", "modify", 31000, 3), ("dina", "n-71", "pay", 45000, 4),
            ("egon", "n-73", "create", 100000, 5), ("egon", "n-73", "pay", 999999, 6),
            ("fay", "n-74", "create", 0, 7), ("fay", "n-74", "pay", 900000, 8)]
    folder = write_tables(spark, {"order_events": rows})
    paid = sorted(r.orderId for r in orders.order_paid_in_time(spark, folder).collect())
    timeouts = {r.orderId: r.timeout_ts for r in orders.order_payment_timeouts(spark, folder).collect()}
    assert paid == ["n-71", "n-73"]
    assert timeouts == {"n-72": 907000, "n-74": 900000}


def brute_force(rows, policy, limit=10_000):
    """Visit every candidate in the documented order and apply the drops."""
    out = []
    by_name = {}
    for name, action, ts, seq in rows:
        if name is not None:
            by_name.setdefault(name, []).append((ts, seq, action))
    for name, evs in by_name.items():
        evs.sort()
        a_pos = [k for k, e in enumerate(evs) if e[2] == "view"]
        cands = []
        for i in range(len(a_pos)):
            for j in range(i, len(a_pos)):
                b = next((k for k in range(a_pos[j] + 1, len(evs)) if evs[k][2] == "Buy"), None)
                if b is not None and evs[b][0] - evs[a_pos[i]][0] < limit:
                    cands.append((i, b, -j))
        cands.sort()
        dropped, keep = set(), []
        for c in cands:
            if c in dropped:
                continue
            i, b, j = c[0], c[1], -c[2]
            keep.append((i, j, b))
            for d in cands:
                di = d[0]
                if (policy == "skip_to_next" and di == i) or \
                   (policy == "skip_past_last" and a_pos[di] <= b) or \
                   (policy == "skip_to_first" and di < i) or \
                   (policy == "skip_to_last" and di < j):
                    dropped.add(d)
        for i, j, b in keep:
            out.append((name, evs[a_pos[i]][1], evs[a_pos[j]][1], j - i + 1, evs[b][1]))
    return sorted(out, key=str)


def test_overlap_policies_on_the_textbook_case(spark):
    rows = [("x", "view", 1000, 1), ("x", "view", 2000, 2), ("x", "view", 3000, 3), ("x", "Buy", 4000, 4)]
    folder = write_tables(spark, {"user_actions": rows})
    counts = {p: actions.views_then_buy(spark.read.parquet(f"{folder}/user_actions.parquet"), p).count()
              for p in ["all", "skip_to_next", "skip_past_last", "skip_to_first", "skip_to_last"]}
    assert counts == {"all": 6, "skip_to_next": 3, "skip_past_last": 1, "skip_to_first": 6,
                      "skip_to_last": 2}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_overlap_policies_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows, t = [], 0
    for seq in range(400):
        t += rnd.choice([0, 500, 1000, 2000, 4000, 9000])
        rows.append((rnd.choice(["p", "q", "r", None]),
                     rnd.choice(["view", "view", "Buy", "login", "buy", None]), t, seq))
    folder = write_tables(spark, {"user_actions": rows})
    table = spark.read.parquet(f"{folder}/user_actions.parquet")
    for policy in ["all", "skip_to_next", "skip_past_last", "skip_to_first", "skip_to_last"]:
        got = sorted(((r.name, r.first_seq, r.last_seq, r.a_count, r.b_seq) for r in
                      actions.views_then_buy(table, policy).collect()), key=str)
        assert got == brute_force(rows, policy), policy
