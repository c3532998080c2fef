"""Changelog output for updating results.

An updating aggregate or ranking is emitted as rows tagged ``+I`` (first
value of a key), ``-U`` (retract the old value) and ``+U`` (the new value);
replaying the log in order gives the current table. Each function here turns
a table of per-step states (value before and after each input row) into that
log with one ``explode``, so the log is built in parallel, not row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_changelog(states: DataFrame, first: str, before: str, after: str,
                    out: str) -> DataFrame:
    """``+I`` for a key's first row; ``-U`` (step 0) and ``+U`` (step 1) when
    a later row changes the value (null and a number differ); nothing when
    it is unchanged. Adds ``step``, ``op`` and ``out``; drops the inputs."""
    b, a = F.col(before), F.col(after)
    def entry(step, op, value):
        return F.struct(F.lit(step).alias("step"), F.lit(op).alias("op"), value.alias("v"))
    changes = (F.when(F.col(first), F.array(entry(0, "+I", a)))
               .when(~b.eqNullSafe(a), F.array(entry(0, "-U", b), entry(1, "+U", a)))
               .otherwise(F.array()))
    return (states.withColumn("__c", F.explode(changes))
            .select("*", F.col("__c.step").alias("step"), F.col("__c.op").alias("op"),
                    F.col("__c.v").alias(out))
            .drop("__c", first, before, after))


def outer_join_log(left: DataFrame, right: DataFrame, key: str, left_seq: str, right_seq: str) -> DataFrame:
    """The log that keeps the full outer join of two tables on ``key`` current
    while their rows arrive one by one, in the order of ``left_seq`` and
    ``right_seq`` (never equal). ``-D`` removes a row of the join, ``+I`` adds one;
    ``cause_seq`` is the row that caused it and ``change_no`` numbers its changes.

    A pair appears with the later of its two rows. A row without partner appears
    when it arrives, unless a partner is there, and goes when the first one comes.
    So each row only looks at the pairs it is in and at its key's first rows."""
    pairs = left.join(right, key).withColumn("cause_seq", F.greatest(left_seq, right_seq)).withColumn("op", F.lit("+I"))
    log = pairs
    for rows, seq, others, other_seq in ((left, left_seq, right, right_seq), (right, right_seq, left, left_seq)):
        first = others.groupBy(key).agg(F.min(other_seq).alias("__first"))
        alone = rows.join(first, key, "left").where(F.col("__first").isNull() | (F.col("__first") > F.col(seq)))
        steps = F.array(F.struct(F.lit("+I").alias("op"), F.col(seq).alias("cause_seq")),
                        F.struct(F.lit("-D").alias("op"), F.col("__first").alias("cause_seq")))
        single = alone.select(*rows.columns, F.explode(steps).alias("__s")).select(*rows.columns, "__s.*")
        log = log.unionByName(single.where("cause_seq is not null"), allowMissingColumns=True)
    order = Window.partitionBy("cause_seq").orderBy(F.col("op") == "+I", left_seq, right_seq)
    return log.withColumn("change_no", (F.row_number().over(order) - 1).cast("int"))
