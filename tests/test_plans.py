"""Physical plans: no nested loops for band joins, no single-partition
windows over event rows, filters and column pruning reach the scan."""

from tempora.plans import clicks, correlate, lateness, orders, scores
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_band_joins_have_no_nested_loop(spark):
    d = f"{data_root()}/sf0.001"
    for df in (correlate.rule_change_band_join(spark, d), orders.order_view_interval_join(spark, d)):
        text = plan(df)
        assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_frames_and_watermarks_avoid_one_partition(spark):
    """With more rows than one bucket holds, the event rows are spread over
    tasks by bucket; only the small table of bucket totals is gathered."""
    d = f"{data_root()}/sf0.001"
    spark.conf.set("tempora.prefix.rowsPerBucket", "100")
    try:
        for df in (clicks.over_row_frame_sum(spark, d), lateness.audited_clicks(spark, d),
                   scores.count_batched_sink(spark, d)):
            assert "hashpartitioning(__pa_b" in plan(df)
    finally:
        spark.conf.unset("tempora.prefix.rowsPerBucket")


def test_scan_prunes_columns_and_pushes_filters(spark):
    d = f"{data_root()}/sf0.001"
    text = plan(clicks.tumbling_view_counts(spark, d))
    assert "ReadSchema: struct<url:string,timestamp:bigint>" in text
    assert "IsNotNull(timestamp)" in text and "IsNotNull(url)" in text


def test_no_python_in_built_in_jobs(spark):
    d = f"{data_root()}/sf0.001"
    for df in (clicks.top_n_urls_ranked(spark, d), scores.running_score_total(spark, d),
               orders.order_paid_in_time(spark, d)):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
