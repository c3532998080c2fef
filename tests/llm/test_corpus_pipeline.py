"""The stages of the corpus pipeline on small made-up rows with repeated and
missing ids."""

import random

import corpus_pipeline

# Made-up words, so that texts share passages only where the test copies them.
RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(3, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, n_chars long"


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def found(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_family_survives(spark):
    twice, no_id, nameless, shared, other = (prose(80) for _ in range(5))
    rows = [(1, twice), (1, twice), (2, no_id), (None, no_id), (None, nameless), (None, nameless),
            (3, shared), (4, shared), (4, other), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], SCHEMA)
    expected = sorted([(1, twice), (2, no_id), (None, nameless), (3, shared), (4, other), (5, None), (6, "")], key=str)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found(left) == expected
    assert found(corpus_pipeline.cut_repeats(spark, left, "")) == expected


def test_benchmark_text_goes_with_any_id(spark, tmp_path):
    item = prose(20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean, no_id = prose(40), prose(30)
    rows = [(1, prose(10) + " " + item), (1, clean), (None, item + " " + prose(10)), (None, no_id), (2, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], SCHEMA)
    left = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert found(left) == sorted([(1, clean), (None, no_id), (2, None)], key=str)
