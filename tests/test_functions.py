"""String hash, word splitting and the Avro codec."""

import random

import pyarrow as pa
from tempora.functions.strings import java_string_hash, register_string_hash, split_words
from tempora.plans import text
from tests.tables import write_tables


def jvm_hash(s):
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2 ** 32
    return h - 2 ** 32 if h >= 2 ** 31 else h


def test_string_hash_matches_the_jvm(spark):
    values = ["Alice", "Bob", "Mary", "Cary", "", None, " alice ", "héllo 😀 世界", "a" * 300]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    register_string_hash(spark, "test_hash")
    df.createOrReplaceTempView("hash_input")
    expected = [None if v is None else jvm_hash(v) for v in values]
    assert [r[0] for r in df.select(java_string_hash("s")).collect()] == expected
    assert [r[0] for r in spark.sql("SELECT test_hash(s) FROM hash_input").collect()] == expected
    assert expected[:4] == [63350368, 66965, 2390779, 2092869]


def test_split_words_edge_cases(spark):
    cases = ["Hello World", "My name is xxx", "", "   ", " a  b ", "a\tb  ", None, "x😀 y"]
    df = spark.createDataFrame([(v,) for v in cases], "s string")
    got = [r[0] for r in df.select(split_words("s")).collect()]
    assert got == [["Hello", "World"], ["My", "name", "is", "xxx"], [""], [], ["", "a", "", "b"],
                   ["a\tb"], None, ["x😀", "y"]]


def test_lateral_split_and_frequency(spark):
    folder = write_tables(spark, {"text_lines": [(1, "Hello World"), (2, "My name is xxx"),
                                                 (3, "Hello  Hello "), (4, None), (5, "")]})
    got = sorted(tuple(r) for r in text.split_words_lateral(spark, folder).collect())
    assert (1, 0, "Hello", 5) in got and (3, 1, "", 0) in got and (5, 0, "", 0) in got
    assert len(got) == 10
    freq = {r.word: (r.occurrences, r.lines) for r in text.word_frequency(spark, folder).collect()}
    assert freq["Hello"] == (3, 2) and "" not in freq


FIELDS = (("id", "int"), ("user", "string"), ("url", "string"), ("ts_int", "long"))
