"""Text jobs: a lateral word-splitting table function and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.strings import code_points, split_words
from tempora.sources.tables import read_table

SPLIT_FUNCTION = "split_words"


def register_split_words(spark: SparkSession, name: str = SPLIT_FUNCTION) -> str:
    """Register the SQL table function ``name(s STRING)`` returning
    ``(pos INT, word STRING, length INT)``, for ``FROM t, LATERAL name(t.s)``.

    Words are split at every single space after removing trailing spaces;
    leading or doubled spaces give empty words, an empty string gives one
    empty word, an all-space string none. The body is SQL, so the function
    runs in the JVM with no Python worker.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
        RETURNS TABLE (pos INT, word STRING, length INT)
        RETURN SELECT pos, col AS word, CAST(char_length(col) AS INT) AS length
               FROM (SELECT posexplode(
                       CASE WHEN s IS NULL THEN NULL
                            WHEN rtrim(s) = '' AND s <> '' THEN array()
                            ELSE split(rtrim(s), ' ', -1) END))""")
    return name


def split_words_lateral(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per word of every text line, through the lateral function."""
    fn = register_split_words(spark)
    read_table(spark, sf_dir, "text_lines").createOrReplaceTempView("text_lines")
    return spark.sql(f"""
        SELECT t.line_id, w.pos, w.word, w.length
        FROM text_lines t, LATERAL {fn}(t.str) w""")


def split_words_frame(df: DataFrame, text: str = "str") -> DataFrame:
    """The DataFrame form of the same split: ``pos``, ``word``, ``length``."""
    return (df.select("*", F.posexplode(split_words(text)).alias("pos", "word"))
            .withColumn("length", code_points("word")))


SPLIT_WORDS_LATERAL_SQL = """
SELECT line_id, (pos - 1)::INTEGER AS pos, word, length(word)::INTEGER AS length
FROM (SELECT line_id, unnest(w) AS word, generate_subscripts(w, 1) AS pos
      FROM (SELECT line_id, CASE WHEN rtrim(str, ' ') = '' AND str <> '' THEN []
                                 ELSE string_split(rtrim(str, ' '), ' ') END AS w
            FROM text_lines WHERE str IS NOT NULL))
"""


def word_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Occurrences of every non-empty word and the number of lines holding
    it. The distinct line count is a two-level aggregate, so a very common
    word is spread over many tasks."""
    lines = read_table(spark, sf_dir, "text_lines")
    words = (lines.select("line_id", F.explode(split_words("str")).alias("word"))
             .where(F.col("word") != ""))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"),
                                     F.count_distinct("line_id").alias("lines"))


WORD_FREQUENCY_SQL = """
SELECT word, count(*)::BIGINT AS occurrences, count(DISTINCT line_id)::BIGINT AS lines
FROM (SELECT line_id, unnest(string_split(rtrim(str, ' '), ' ')) AS word
      FROM text_lines WHERE str IS NOT NULL)
WHERE word <> '' GROUP BY word
"""
