"""Rankings re-issued for accepted late rows equal a sequential model."""

import duckdb
import pytest

from tempora.plans import lateness
from tests.conftest import data_root
from tests.tables import write_tables


def sequential_model(path, size=10_000, slide=5_000, delay=10_000, lateness_ms=20_000):
    rows = duckdb.sql(f"SELECT seq, timestamp, url FROM read_parquet('{path}') "
                      "WHERE timestamp IS NOT NULL ORDER BY seq").fetchall()
    # rows sharing a seq do not see each other
    by_seq = {}
    for seq, ts, url in rows:
        by_seq[seq] = max(by_seq.get(seq, ts), ts)
    running, m_of = None, {}
    for seq in sorted(by_seq):
        m_of[seq] = running
        running = by_seq[seq] if running is None else max(running, by_seq[seq])
    on, late = {}, {}
    for seq, ts, url in rows:
        if url is None:
            continue
        m = m_of[seq]
        last = ts - ts % slide
        for ws in range(last - size + slide, last + 1, slide):
            we = ws + size
            w = None if m is None else m - delay
            if w is None or we > w:
                on.setdefault(ws, {}).setdefault(url, 0)
                on[ws][url] += 1
            elif w < we + lateness_ms:
                late.setdefault(ws, []).append((seq, url))
    out = []
    for ws in set(on) | set(late):
        counts = dict(on.get(ws, {}))

        def top2():
            return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        if counts:
            out += [(ws, 0, r + 1, u, c) for r, (u, c) in enumerate(top2())]
        for rev, (seq, url) in enumerate(sorted(late.get(ws, []), key=lambda x: x[0]), 1):
            counts[url] = counts.get(url, 0) + 1
            out += [(ws, rev, r + 1, u, c) for r, (u, c) in enumerate(top2())]
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_ranking_revisions_match_the_model(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    got = sorted((r.window_start, r.revision, r.rank, r.url, r["count"]) for r in
                 lateness.top_urls_with_late_revisions(spark, data_dir).collect())
    assert got == sequential_model(f"{data_dir}/web_events.parquet")


def test_clicks_are_read_for_two_tables_only(spark, monkeypatch):
    """The running bests start from the two best URLs and the late clicks of each window."""
    written = []
    monkeypatch.setattr(lateness, "stored", lambda rows, path, write=lateness.stored: written.append(write(rows, path)) or written[-1])
    # Made-up clicks on 30 pages within one window, and a late one.
    clicks = [(i, "a", f"./{i % 30:02d}", 10_000 + i * 10, i) for i in range(90)] + [(90, "a", "./x", 31_000, 90), (91, "a", "./05", 10_000, 91)]
    result = lateness.top_urls_with_late_revisions(spark, write_tables(spark, {"web_events": clicks}))
    assert [(r.revision, r.url, r["count"]) for r in result.where("window_start = 10000").orderBy("revision", "rank").collect()] == [
        (0, "./00", 3), (0, "./01", 3), (1, "./05", 4), (1, "./00", 3)]
    assert written[-1].where("window_start = 10000").count() == 2
