"""The job catalogue and its runner."""

from tempora.jobs import catalogue, run
from tests.conftest import data_root


def test_catalogue_lists_documented_jobs():
    jobs = catalogue()
    assert "top_n_urls_ranked" in jobs and "stream_order_status" in jobs
    assert all(fn.__doc__ for fn in jobs.values())


def test_run_writes_the_result(spark, tmp_path):
    run(spark, "order_conversion_per_hour", f"{data_root()}/sf0.001", str(tmp_path / "out"))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.columns == ["hour_start", "creates", "paid", "timed_out", "paid_share"]
    assert out.count() > 0


def test_writers_produce_side_tables(spark, tmp_path):
    d = f"{data_root()}/odd"
    run(spark, "late_rows_side_output", d, str(tmp_path / "late"))
    late = spark.read.parquet(str(tmp_path / "late/late_rows")).count()
    counted = spark.read.parquet(str(tmp_path / "late/counts")).selectExpr("sum(count)").first()[0]
    clicks = spark.read.parquet(f"{d}/web_events.parquet").where("timestamp IS NOT NULL")
    assert late > 0 and counted + late >= clicks.where("user IS NOT NULL").count()
    run(spark, "late_data_revisions", d, str(tmp_path / "revised"))
    too_late = spark.read.parquet(str(tmp_path / "revised/too_late"))
    assert too_late.exceptAll(clicks.select(too_late.columns)).count() == 0
    assert spark.read.parquet(str(tmp_path / "revised/revisions")).where("revision > 0").count() > 0
    for job, column in (("watermark_audit", "is_late"), ("url_view_count_sliding", "count"),
                        ("url_view_count_tumbling", "count")):
        run(spark, job, d, str(tmp_path / job))
        assert column in spark.read.parquet(str(tmp_path / job)).columns
    run(spark, "write_count_batched_sink", d, str(tmp_path / "batches"))
    run(spark, "write_count_batched_sink", d, str(tmp_path / "batches"))
    written = spark.read.parquet(str(tmp_path / "batches/batches"))
    assert written.count() % 6 == 0
    assert written.count() == written.select("seq").distinct().count()
