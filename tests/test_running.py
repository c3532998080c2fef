"""Running state per key, expiring counters, weighted averages and
changelogs, count batches."""

from tempora.plans import scores
from tempora.sources.sinks import write_complete_batches
from tests.tables import write_tables


def score_rows(pairs, weights=None):
    return [(n, s, (weights or {}).get(i, 1), i * 1000, i) for i, (n, s) in enumerate(pairs)]


def by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_running_total_and_average(spark):
    folder = write_tables(spark, {"user_scores": score_rows(
        [("Alice", 90), ("Bob", 80), ("Alice", 70), ("Bob", 60), ("Alice", None)])})
    assert by_seq(scores.running_score_total(spark, folder), "total") == [90, 80, 160, 140, 160]
    folder = write_tables(spark, {"user_scores": score_rows(
        [("Alice", 90), ("Alice", 60), ("Bob", 80), ("Bob", 70), ("Cary", 20)])})
    assert by_seq(scores.running_score_average(spark, folder), "avg_score") == [90.0, 75.0, 80.0, 75.0, 20.0]


def test_running_total_splits_a_hot_key(spark):
    spark.conf.set("tempora.prefix.rowsPerBucket", "3")
    try:
        rows = [("hot" if i % 5 else f"u{i}", i % 7, 1, i, i) for i in range(60)]
        folder = write_tables(spark, {"user_scores": rows})
        got = {r.seq: r.total for r in scores.running_score_total(spark, folder).collect()}
    finally:
        spark.conf.unset("tempora.prefix.rowsPerBucket")
    running = {}
    for name, score, _, _, seq in rows:
        running[name] = running.get(name, 0) + score
        assert got[seq] == running[name]


def test_expiring_counter(spark):
    rows = [("Alice", 1, 1, t, i) for i, t in enumerate([0, 1000, 6000, 9000, 8000, 9500])]
    folder = write_tables(spark, {"user_scores": rows})
    assert by_seq(scores.expiring_visit_counter(spark, folder), "count") == [1, 2, 1, 1, 2, 3]


def test_weighted_average_and_changelog(spark):
    rows = [("Alice", 100, 4, 0, 0), ("Alice", 80, 6, 1, 1), ("Bob", 85, 4, 2, 2),
            ("Cary", 7, 2, 3, 3), ("Cary", 0, -2, 4, 4), ("Dan", -7, 2, 5, 5)]
    folder = write_tables(spark, {"user_scores": rows})
    got = {r.name: r.weighted_avg for r in scores.weighted_avg_per_name(spark, folder).collect()}
    assert got == {"Alice": 88, "Bob": 85, "Cary": None, "Dan": -7}
    log = [(r.seq, r.step, r.op, r.name, r.weighted_avg) for r in
           scores.weighted_avg_changelog(spark, folder).orderBy("seq", "step").collect()]
    assert log[:4] == [(0, 0, "+I", "Alice", 100), (1, 0, "-U", "Alice", 100),
                       (1, 1, "+U", "Alice", 88), (2, 0, "+I", "Bob", 85)]
    assert log[4:] == [(3, 0, "+I", "Cary", 7), (4, 0, "-U", "Cary", 7), (4, 1, "+U", "Cary", None),
                       (5, 0, "+I", "Dan", -7)]


def test_count_batches_and_sink(spark, tmp_path):
    names = [f"reader{i}" for i in range(7)]
    folder = write_tables(spark, {"user_scores": score_rows([(n, 100) for n in names])})
    out = scores.count_batched_sink(spark, folder).orderBy("seq").collect()
    assert [(r.batch_no, r.pos, r.complete) for r in out] == \
        [(0, p, True) for p in range(1, 7)] + [(1, 1, False)]
    batches = scores.count_batched_sink(spark, folder)
    write_complete_batches(batches, str(tmp_path))
    write_complete_batches(batches, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/batches").count() == 6
    assert spark.read.parquet(f"{tmp_path}/pending").count() == 1
