"""Equi-joins of students and their subject scores: inner, left/right outer,
full outer, and a per-student summary.

Joins are left to Spark's planner: adaptive execution broadcasts a side
when its measured size is small and otherwise sort-merge joins, splitting a
hot student id on the score side. The full outer join is written as a left
join plus an anti join, so both halves can use that skew handling, which a
full outer join cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.sources.tables import read_table

_COLS = ["id", "name", "subject", "score"]


def _tables(spark: SparkSession, sf_dir: str):
    return (read_table(spark, sf_dir, "students"),
            read_table(spark, sf_dir, "subject_scores"))


def student_score_inner_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score rows whose student exists, with the student's name."""
    students, scores = _tables(spark, sf_dir)
    return scores.join(students, "id", "inner").select(*_COLS)


STUDENT_SCORE_INNER_JOIN_SQL = """
SELECT s.id, st.name, s.subject, s.score FROM subject_scores s JOIN students st ON st.id = s.id
"""


def score_outer_join_student(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every score row with its student's name, null when there is none."""
    students, scores = _tables(spark, sf_dir)
    return scores.join(students, "id", "left").select(*_COLS)


def student_right_join_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same rows as :func:`score_outer_join_student`, written as
    ``students RIGHT JOIN subject_scores``."""
    students, scores = _tables(spark, sf_dir)
    joined = students.join(scores, students["id"] == scores["id"], "right")
    return joined.select(scores["id"], students["name"], scores["subject"], scores["score"])


SCORE_OUTER_JOIN_STUDENT_SQL = """
SELECT s.id, st.name, s.subject, s.score FROM subject_scores s LEFT JOIN students st ON st.id = s.id
"""


def student_full_join_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full outer join: every score row (name or null) plus every student
    without scores (subject and score null)."""
    students, scores = _tables(spark, sf_dir)
    matched = scores.join(students, "id", "left").select(*_COLS)
    lonely = (students.join(scores.select("id"), "id", "left_anti")
              .select("id", "name", F.lit(None).cast("string").alias("subject"),
                      F.lit(None).cast("int").alias("score")))
    return matched.unionByName(lonely)


STUDENT_FULL_JOIN_SCORE_SQL = """
SELECT coalesce(s.id, st.id) AS id, st.name, s.subject, s.score
FROM students st FULL OUTER JOIN subject_scores s ON st.id = s.id
"""


def student_score_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per student: scored rows, mean score, distinct subjects (students
    without scores included). Scores are aggregated per id before the join,
    so the join sees one row per student."""
    students, scores = _tables(spark, sf_dir)
    per_id = scores.groupBy("id").agg(
        F.count("score").alias("scores"),
        F.avg("score").alias("avg_score"),
        F.count_distinct("subject").alias("subjects"))
    return (students.join(per_id, "id", "left")
            .select("id", "name",
                    F.coalesce(F.col("scores"), F.lit(0)).alias("scores"),
                    F.col("avg_score").cast("double"),
                    F.coalesce(F.col("subjects"), F.lit(0)).alias("subjects")))


STUDENT_SCORE_SUMMARY_SQL = """
SELECT st.id, st.name, count(s.score)::BIGINT AS scores, avg(s.score)::DOUBLE AS avg_score,
       count(DISTINCT s.subject)::BIGINT AS subjects
FROM students st LEFT JOIN subject_scores s ON s.id = st.id
GROUP BY st.id, st.name
"""
