"""The bucketed running aggregate equals a plain window frame."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tempora.operators.prefix import prefix_aggregate

ROWS = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", None]), st.integers(0, 40),
                          st.integers(-5, 5), st.one_of(st.none(), st.integers(0, 9))),
                min_size=0, max_size=60)


def naive(df, pk, order, frame, include):
    w = Window.partitionBy(*pk).orderBy(*order)
    end = 0 if include else -1
    w = w.rowsBetween(Window.unboundedPreceding, end) if frame == "rows" else \
        w.rangeBetween(Window.unboundedPreceding, end)
    return df.select("*", F.sum("x").over(w).alias("s"), F.count("x").over(w).alias("c"),
                     F.min(F.struct("v", "seq")).over(w).alias("mn"), F.max("v").over(w).alias("mx"))


@settings(max_examples=8, deadline=None)
@given(rows=ROWS, keyed=st.booleans(), frame=st.sampled_from(["rows", "range"]),
       include=st.booleans(), split=st.sampled_from(["width", "range"]))
def test_prefix_equals_window(spark, rows, keyed, frame, include, split):
    df = spark.createDataFrame(rows, "k string, seq long, v long, x long")
    pk = ["k"] if keyed else []
    order = ["seq"] if frame == "range" else ["seq", "v", "x"]
    aggs = {"s": ("sum", F.col("x")), "c": ("count", F.col("x")),
            "mn": ("min", F.struct("v", "seq")), "mx": ("max", F.col("v"))}
    got = prefix_aggregate(df, aggs, order, partition_by=pk, frame=frame,
                           include_current=include, rows_per_bucket=4, split=split)
    exp = naive(df, pk, order, frame, include).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, exp.collect()))


def test_a_far_off_value_among_regular_ones(spark):
    # 3,000 rows a second apart and one at the beginning of time, for one key.
    rows = spark.range(3000).select(F.lit("k").alias("k"), (F.col("id") * 1000 + 1_700_000_000_000).alias("t"))
    rows = rows.union(spark.createDataFrame([("k", 0)], "k string, t long"))
    for keys in (["k"], []):
        out = prefix_aggregate(rows, {"n": ("count", F.lit(1))}, ["t"], partition_by=keys, rows_per_bucket=300)
        assert [r.n for r in out.orderBy("t").collect()] == list(range(1, 3002))
