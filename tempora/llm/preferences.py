"""Training pairs from preferred and rejected conversations.

Both conversations of a pair usually begin alike. The longest run of equal turns
is rendered once as the prompt; what follows on either side becomes its
completion, cut into segments that say whether they count in the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, END = "<|{}|>\n", "<|end|>\n"


def _head(turn: Column) -> Column:
    before, after = HEAD.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _completion(turns: Column) -> Column:
    """Two segments a turn: its head, never trained on, and its text with the
    end mark, trained on where the assistant speaks."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(END)).alias("text"), (t["role"] == "assistant").alias("trained")))))


def preference_pairs(turns: DataFrame) -> DataFrame:
    """From turns (pair_id, preferred, turn, role, text): pair_id, n_shared,
    prompt, chosen and rejected.

    Null roles and texts are empty, repeated turns count once, and turns of one
    number are ordered by role and text. A side that is missing or ends within
    the prompt has an empty completion. Rows with a null `preferred` are left out."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = turns.where("preferred is not null").groupBy("pair_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("preferred"), turn))).alias("c"),
        F.sort_array(F.collect_set(F.when(~F.col("preferred"), turn))).alias("r"))
    differs = F.array_position(F.zip_with("c", "r", lambda a, b: a["role"].eqNullSafe(b["role"])
                                          & a["text"].eqNullSafe(b["text"])), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int")
    sides = sides.withColumn("n_shared", shared)
    rest = {side: _completion(F.slice(side, F.col("n_shared") + 1, F.size(side))) for side in ("c", "r")}
    prompt = F.array_join(F.transform(F.slice("c", F.lit(1), F.col("n_shared")),
                                      lambda t: F.concat(_head(t), t["text"], F.lit(END))), "")
    return sides.select("pair_id", "n_shared", prompt.alias("prompt"), rest["c"].alias("chosen"), rest["r"].alias("rejected"))
