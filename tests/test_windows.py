"""Window metrics, rankings and frames on a twelve-click table."""

import pytest
from pyspark.sql import functions as F

from tempora.plans import clicks as C
from tempora.plans import routing
from tests.tables import clicks, write_tables


@pytest.fixture(scope="module")
def click_dir(spark):
    return write_tables(spark, {"web_events": clicks()})


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_tumbling_counts_per_url(spark, click_dir):
    got = rows(C.url_view_count_tumbling(spark, click_dir), "window_start", "url", "count")
    assert got == [(0, "./cart", 3), (0, "./fav", 1), (0, "./home", 4), (0, "./prod?id=1", 1),
                   (0, "./prod?id=2", 1), (10000, "./fav", 2)]


def test_sliding_counts_cover_two_windows(spark, click_dir):
    got = C.url_view_count_sliding(spark, click_dir)
    assert got.agg(F.sum("count")).first()[0] == 24
    assert rows(got.where("url = './fav'"), "window_start", "count") == [(0, 1), (5000, 3), (10000, 2)]


def test_visitors_and_views_per_visitor(spark, click_dir):
    got = rows(C.views_per_visitor(spark, click_dir), "window_start", "views", "visitors",
               "views_per_visitor")
    assert got == [(0, 10, 4, 2.5), (10000, 2, 1, 2.0)]


def test_tumble_hop_and_cumulate_sums(spark, click_dir):
    assert [r[1] for r in rows(C.tumble_sum_ids(spark, click_dir), "window_start", "sum_id")] == [10, 35, 21]
    hop = rows(C.hop_sum_ids(spark, click_dir), "window_start", "sum_id")
    assert hop[0] == (-1000, 0) and [s for _, s in hop] == [0, 1, 3, 5, 7, 9, 11, 13, 15, 17, 19, 21, 11]
    cum = [s for _, _, s in rows(C.cumulate_sum_ids(spark, click_dir), "window_start",
                                  "window_end", "sum_id")]
    assert cum == [10, 45] + [66] * 10


def test_frames(spark, click_dir):
    expected = [0, 1, 3, 5, 7, 9, 11, 13, 15, 17, 19, 21]
    assert [s for _, s in rows(C.over_time_frame_sum(spark, click_dir), "id", "sum_id")] == expected
    assert [s for _, s in rows(C.over_row_frame_sum(spark, click_dir), "id", "sum_id")] == expected
    longest = [m for _, m in rows(C.over_named_frame(spark, click_dir), "id", "max_url_length")]
    assert longest == [6, 6, 6, 11, 11, 6, 6, 11, 11, 6, 6, 5]


def test_top2_per_sliding_window(spark, click_dir):
    got = rows(C.top2_urls_sliding(spark, click_dir), "window_start", "url", "count")
    assert got == [(-5000, "./cart", 1), (-5000, "./home", 3), (0, "./cart", 3), (0, "./home", 4),
                   (5000, "./cart", 2), (5000, "./fav", 3), (10000, "./fav", 2)]
    ranked = rows(C.top_n_urls_ranked(spark, click_dir), "window_end", "rank", "url")
    assert ranked[:2] == [(5000, 1, "./home"), (5000, 2, "./cart")]


def test_top2_longest_and_users(spark, click_dir):
    assert [r.id for r in C.top2_longest_urls(spark, click_dir).orderBy("row_num").collect()] == [3, 7]
    got = rows(C.top2_users_per_window(spark, click_dir), "window_start", "row_num", "user", "cnt")
    assert got == [(0, 1, "Mary", 4), (0, 2, "Bob", 3), (10000, 1, "Alice", 2)]


def test_early_firing(spark):
    folder = write_tables(spark, {"web_events": [(i, "u", "./a", i * 1000, i) for i in range(20)]})
    got = rows(C.early_window_counts(spark, folder), "fire_time", "count", "is_final")
    assert got == [(0, 1, False), (5000, 6, False), (10000, 11, False), (15000, 16, False),
                   (20000, 20, True)]


def test_fanout_and_routes(spark, click_dir):
    out = routing.conditional_fanout(spark, click_dir)
    assert out.count() == 10 and out.where("copy = 2").count() == 3
    routes = routing.route_clicks(spark.read.parquet(f"{click_dir}/web_events.parquet"))
    counts = dict(routes.groupBy("stream").count().collect())
    assert counts == {"main": 12, "cart": 3}
