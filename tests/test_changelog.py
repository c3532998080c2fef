"""Changelogs replayed row by row give the plain results."""

import random

import pytest

from tempora.plans import changelog, clicks
from tests.conftest import data_root
from tests.oracle import assert_same_rows
from tests.tables import write_tables


def outer_join(events):
    """The joined table of (seq, orderId, kind, timestamp) rows."""
    creates, pays = ([e for e in events if e[2] == kind] for kind in ("create", "pay"))
    rows = {(c[1], c[0], c[3], p[0], p[3]) for c in creates for p in pays if c[1] == p[1]}
    rows |= {(c[1], c[0], c[3], None, None) for c in creates if c[1] not in {p[1] for p in pays}}
    return rows | {(p[1], None, None, p[0], p[3]) for p in pays if p[1] not in {c[1] for c in creates}}


@pytest.mark.parametrize("orders", [1, 6, 50])
def test_join_log_equals_the_difference_after_each_row(spark, orders):
    """Made-up events; with one order all rows share a key."""
    pick = random.Random(orders)
    events = [(i * 3, f"ord_{pick.randrange(orders)}", pick.choice(["create", "pay", "pay", "cancel", None]), pick.randrange(9))
              for i in range(60)]
    folder = write_tables(spark, {"order_events": [("u", o, kind, t, seq) for seq, o, kind, t in events]})
    expected, before = [], set()
    for i, event in enumerate(events):
        after = outer_join(events[:i + 1])
        changes = [("-D", r) for r in before - after] + [("+I", r) for r in after - before]
        changes.sort(key=lambda c: (c[0] == "+I", c[1][1] or 0, c[1][3] or 0))
        expected += [(event[0], n, op, *row) for n, (op, row) in enumerate(changes)]
        before = after
    assert sorted(map(tuple, changelog.order_payment_changelog(spark, folder).collect()), key=lambda r: r[:2]) == expected


def test_top2_log_leaves_the_top2(spark):
    data_dir = f"{data_root()}/odd"
    assert assert_same_rows(changelog.top2_longest_urls(spark, data_dir), clicks.TOP2_LONGEST_URLS_SQL, data_dir) == 2
