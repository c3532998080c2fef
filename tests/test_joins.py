"""Equi, band, interval, co-group and rule (as-of) joins on small tables."""

from tempora.plans import actions, correlate, orders, students
from tests.tables import write_tables

STUDENTS = [(10, "Nadia"), (11, "Tomás"), (12, "Ines"), (13, "Oleg")]
SCORES = [(10, "Biology", 61), (10, "History", 74), (11, "Biology", 55), (12, "Latin", 90),
          (17, "History", 33), (10, "History", 74)]


def test_student_joins(spark):
    folder = write_tables(spark, {"students": STUDENTS, "subject_scores": SCORES})
    inner = students.student_score_inner_join(spark, folder)
    left = students.score_outer_join_student(spark, folder)
    right = students.student_right_join_score(spark, folder)
    full = students.student_full_join_score(spark, folder)
    assert inner.count() == 5
    assert sorted(map(tuple, left.collect()), key=str) == sorted(map(tuple, right.collect()), key=str)
    assert left.where("name IS NULL").count() == 1 and left.count() == 6
    assert full.count() == 7 and full.where("id = 13 AND subject IS NULL").count() == 1
    summary = {r.id: (r.scores, r.subjects) for r in students.student_score_summary(spark, folder).collect()}
    assert summary == {10: (3, 2), 11: (1, 1), 12: (1, 1), 13: (0, 0)}


def test_band_join_without_key(spark):
    views = [(i, "u", "./x", s * 1000, i) for i, s in enumerate([9, 10, 40, 70, 71, 169, 170, 230, 231])]
    rules = [(1, "a", "b", 40_000), (2, "a", "c", 200_000)]
    folder = write_tables(spark, {"web_events": views, "action_rules": rules})
    out = correlate.rule_change_band_join(spark, folder)
    got = sorted((r.rule_id, r.timestamp // 1000) for r in out.collect())
    assert got == [(1, 10), (1, 40), (1, 70), (2, 170), (2, 230)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_interval_join_bounds_inclusive(spark):
    views = [(i, u, "./x", s * 1000, i) for i, (u, s) in enumerate(
        [("nadia", 269), ("nadia", 270), ("oleg", 300), ("nadia", 330), ("nadia", 331), ("oleg", 615)])]
    made = [("nadia", "n-1", "create", 300_000, 100), ("oleg", "n-2", "create", 600_000, 101),
            ("oleg", "n-2", "pay", 610_000, 102)]
    folder = write_tables(spark, {"web_events": views, "order_events": made})
    got = sorted((r.orderId, r.view_time // 1000) for r in
                 orders.order_view_interval_join(spark, folder).collect())
    assert got == [("n-1", 270), ("n-1", 330), ("n-2", 615)]


def test_cogroup_keeps_one_sided_windows(spark):
    views = [(1, "a", "./x", 1000, 1), (2, "a", "./x", 2000, 2), (3, "b", "./x", 1000, 3),
             (4, "b", "./x", 2000, 4), (5, "c", "./x", 7000, 5)]
    made = [("a", "o1", "create", 3000, 10), ("a", "o1", "pay", 4000, 11),
            ("b", "o2", "create", 3000, 12), ("b", "o2", "pay", 4000, 13)]
    folder = write_tables(spark, {"web_events": views, "order_events": made})
    got = {(r.user, r.window_start): (list(r.view_times), list(r.order_times))
           for r in correlate.view_order_cogroup(spark, folder).collect()}
    assert got == {("a", 0): ([1000, 2000], [3000, 4000]), ("b", 0): ([1000, 2000], [3000, 4000]),
                   ("c", 5000): ([7000], [])}


def test_rule_in_force_and_previous_action(spark):
    rules = [(1, "login", "Buy", 0), (2, "login", "Pay", 10_000)]
    acts = [("Alice", a, s * 1000, i) for i, (a, s) in enumerate(
        [("login", 1), ("Buy", 2), ("login", 3), ("Pay", 4), ("login", 9), ("Pay", 10),
         ("login", 11), ("Buy", 12)])]
    folder = write_tables(spark, {"user_actions": acts, "action_rules": rules})
    got = sorted((r.timestamp // 1000, r.rule_id) for r in
                 actions.action_rule_matches(spark, folder).collect())
    assert got == [(2, 1), (10, 2)]
    counts = {r.rule_id: (r.matches, r.users) for r in
              actions.rule_match_counts_per_rule(spark, folder).collect()}
    assert counts == {1: (1, 1), 2: (1, 1)}


def test_equal_rule_times_take_the_later_rule(spark):
    rules = [(1, "login", "Buy", 0), (2, "login", "Pay", 5_000), (3, "login", "Buy", 5_000)]
    acts = [("Al", "login", 5_000, 1), ("Al", "Buy", 5_000, 2), ("Al", "login", 6_000, 3),
            ("Al", "Pay", 7_000, 4)]
    folder = write_tables(spark, {"user_actions": acts, "action_rules": rules})
    got = sorted((r.seq, r.rule_id) for r in actions.action_rule_matches(spark, folder).collect())
    assert got == [(2, 3)]
