"""User actions against changing rules, and "views, then a buy" sequences
with their overlap policies, on ``user_actions`` and ``action_rules``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators.joins import as_of_join, band_join
from tempora.operators.prefix import prefix_aggregate
from tempora.sources.tables import read_table

ORDER = ["timestamp", "seq"]


# --- rule matching ------------------------------------------------------------

def match_rules(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Actions whose (previous action, action) pair equals the rule in force.

    The previous action is the name's previous row in ``seq`` order (tracked
    whether or not a rule exists yet). The rule in force at an action is the
    one with the greatest ``valid_from`` at or before its timestamp, ties to
    the greatest ``rule_id``. Comparisons are exact; nulls never match.
    """
    named = actions.where(F.col("name").isNotNull()).select("name", "action", "timestamp", "seq")
    with_prev = prefix_aggregate(
        named, {"__prev": ("max", F.struct(F.col("seq").alias("s"),
                                           F.col("action").alias("a")))},
        ["seq"], partition_by=["name"], include_current=False)
    ruled = as_of_join(with_prev, rules, "timestamp", "valid_from",
                       ["valid_from", "rule_id"], ["action1", "action2"], out="__rule")
    hit = ((F.col("__rule.action1") == F.col("__prev.a"))
           & (F.col("__rule.action2") == F.col("action")))
    return (ruled.where(F.coalesce(hit, F.lit(False)))
            .select("name", "seq", "timestamp", F.col("__prev.a").alias("prev_action"),
                    "action", F.col("__rule.rule_id").alias("rule_id")))


def action_rule_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user action matching the rule in force with the previous action."""
    return match_rules(read_table(spark, sf_dir, "user_actions"),
                       read_table(spark, sf_dir, "action_rules"))


ACTION_RULE_MATCHES_SQL = """
WITH a AS (SELECT name, seq, timestamp, action,
                  lag(action) OVER (PARTITION BY name ORDER BY seq) AS prev_action
           FROM user_actions WHERE name IS NOT NULL),
r AS (SELECT a.*, (SELECT max([ru.valid_from, ru.rule_id]) FROM action_rules ru
                   WHERE ru.valid_from <= a.timestamp)[2] AS rid FROM a)
SELECT r.name, r.seq, r.timestamp, r.prev_action, r.action, ru.rule_id
FROM r JOIN action_rules ru ON ru.rule_id = r.rid
WHERE ru.action1 = r.prev_action AND ru.action2 = r.action
"""


def rule_match_counts_per_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per rule version: matched actions and distinct users (0 when none)."""
    rules = read_table(spark, sf_dir, "action_rules")
    matches = match_rules(read_table(spark, sf_dir, "user_actions"), rules)
    per_rule = matches.groupBy("rule_id").agg(F.count(F.lit(1)).alias("matches"),
                                              F.count_distinct("name").alias("users"))
    return (rules.join(per_rule, "rule_id", "left")
            .select("rule_id", "action1", "action2",
                    F.coalesce(F.col("matches"), F.lit(0)).alias("matches"),
                    F.coalesce(F.col("users"), F.lit(0)).alias("users")))


RULE_MATCH_COUNTS_PER_RULE_SQL = """
SELECT ru.rule_id, ru.action1, ru.action2, count(m.seq)::BIGINT AS matches,
       count(DISTINCT m.name)::BIGINT AS users
FROM action_rules ru LEFT JOIN (""" + ACTION_RULE_MATCHES_SQL + """) m ON m.rule_id = ru.rule_id
GROUP BY ru.rule_id, ru.action1, ru.action2
"""


# --- one or more views, then a buy --------------------------------------------

LIMIT_MS = 10_000
_OUT = ["name", "first_seq", "last_seq", "a_count", "b_seq", "first_ts", "b_ts"]


def _segments(actions: DataFrame, a_action: str, b_action: str):
    """Number a-rows per name (``a_idx``) and give every b-row the range
    ``[lo, hi]`` of a-rows between the previous b-row and itself, the a-rows
    whose first following b-row it is."""
    rows = (actions.where(F.col("name").isNotNull())
            .select("name", "action", "timestamp", "seq")
            .withColumn("__a", F.coalesce(F.col("action") == F.lit(a_action), F.lit(False)))
            .withColumn("__b", F.coalesce(F.col("action") == F.lit(b_action), F.lit(False)))
            .where(F.col("__a") | F.col("__b")))
    counted = prefix_aggregate(rows, {"__acount": ("sum", F.when(F.col("__a"), 1).otherwise(0))},
                               ORDER, partition_by=["name"])
    prev_b = prefix_aggregate(counted, {"__prevb": ("max", F.when(F.col("__b"), F.col("__acount")))},
                              ORDER, partition_by=["name"], include_current=False,
                              stats_from=rows)
    a_rows = prev_b.where("__a").select("name", F.col("__acount").alias("a_idx"),
                                        F.col("seq").alias("a_seq"),
                                        F.col("timestamp").alias("a_ts"))
    b_rows = (prev_b.where("__b")
              .select(F.col("name").alias("b_name"), F.col("seq").alias("b_seq"),
                      F.col("timestamp").alias("b_ts"),
                      (F.coalesce(F.col("__prevb"), F.lit(0)) + 1).alias("lo"),
                      F.col("__acount").alias("hi"))
              .where(F.col("lo") <= F.col("hi")))
    return a_rows, b_rows


def _starts(a_rows: DataFrame, b_rows: DataFrame, limit_ms: int) -> DataFrame:
    """(b-row, a_i) pairs where a_i comes before the b-row and less than
    ``limit_ms`` earlier: a band join keyed by name and time bin."""
    pairs = band_join(b_rows, a_rows, "b_ts", "a_ts", -(limit_ms - 1), 0,
                      left_keys=["b_name"], right_keys=["name"])
    return pairs.where(F.col("a_idx") <= F.col("hi")).select(
        "b_name", "b_seq", "b_ts", "lo", "hi", F.col("a_idx").alias("i"),
        F.col("a_seq").alias("first_seq"), F.col("a_ts").alias("first_ts"))


def _finish(matches: DataFrame, a_rows: DataFrame) -> DataFrame:
    """Attach the last a-row (index ``j``) and shape the output."""
    last = a_rows.select(F.col("name").alias("b_name"), F.col("a_idx").alias("j"),
                         F.col("a_seq").alias("last_seq"))
    return (matches.join(last, ["b_name", "j"])
            .select(F.col("b_name").alias("name"), "first_seq", "last_seq",
                    (F.col("j") - F.col("i") + 1).cast("int").alias("a_count"),
                    "b_seq", "first_ts", "b_ts"))


def views_then_buy(actions: DataFrame, policy: str = "all", a_action: str = "view",
                   b_action: str = "Buy", limit_ms: int = LIMIT_MS) -> DataFrame:
    """Matches of one or more ``a_action`` rows, then the first
    ``b_action`` row after the last of them, less than ``limit_ms`` after
    the first, per name in (timestamp, seq) order.

    A candidate is ``a_i .. a_j`` plus the first b-row after ``a_j``.
    Candidates are visited by ``i``, then b-row position, then longest
    first; ``policy`` says which to drop after each emitted match:

    - ``all`` / ``skip_to_first``: none, every candidate is a match;
    - ``skip_to_next``: the rest with the same first row (one per start);
    - ``skip_past_last``: all starting at or before the emitted b-row;
    - ``skip_to_last``: all starting before the emitted last a-row.

    Because a b-row closes the a-rows before it, each policy reduces to a
    rule local to one b-row and its neighbourhood, computed with joins:
    no per-name loop.
    """
    a_rows, b_rows = _segments(actions, a_action, b_action)
    return _kept_matches(a_rows, b_rows, _starts(a_rows, b_rows, limit_ms), policy, limit_ms)


def views_then_buy_by_policy(actions: DataFrame, limit_ms: int = LIMIT_MS) -> DataFrame:
    """The matches of :func:`views_then_buy` under every policy, named in the
    column ``policy`` (``no_skip`` for all matches)."""
    a_rows, b_rows = _segments(actions, "view", "Buy")
    starts = _starts(a_rows, b_rows, limit_ms)
    # Resuming at a match's first view drops nothing, so both names get every match.
    found = _kept_matches(a_rows, b_rows, starts, "all", limit_ms).select(
        F.explode(F.array(F.lit("no_skip"), F.lit("skip_to_first"))).alias("policy"), "*")
    for policy in ("skip_to_next", "skip_past_last", "skip_to_last"):
        found = found.unionByName(_kept_matches(a_rows, b_rows, starts, policy, limit_ms)
                                  .select(F.lit(policy).alias("policy"), "*"))
    return found


def _kept_matches(a_rows: DataFrame, b_rows: DataFrame, starts: DataFrame, policy: str,
                  limit_ms: int) -> DataFrame:
    if policy in ("all", "skip_to_first"):
        every = starts.withColumn("j", F.explode(F.sequence(F.greatest("i", "lo"), F.col("hi"))))
        return _finish(every, a_rows)
    in_segment = starts.where(F.col("i") >= F.col("lo"))
    if policy == "skip_to_next":
        return _finish(in_segment.withColumn("j", F.col("hi")), a_rows)
    first = (in_segment.groupBy("b_name", "b_seq", "b_ts", "lo", "hi")
             .agg(F.min(F.struct("i", "first_seq", "first_ts")).alias("__s"))
             .select("b_name", "b_seq", "b_ts", "lo", "hi", "__s.*"))
    if policy == "skip_past_last":
        return _finish(first.withColumn("j", F.col("hi")), a_rows)
    if policy != "skip_to_last":
        raise ValueError(f"unknown policy {policy!r}")
    # After a match ending at a segment's last a-row, that row may extend
    # into the next b-row's segment (a "continued" segment): then only the
    # continuation and the last a-row alone are emitted there.
    prev_last = a_rows.select(F.col("name").alias("b_name"), (F.col("a_idx") + 1).alias("lo"),
                              F.col("a_seq").alias("__ps"), F.col("a_ts").alias("__pt"))
    segs = b_rows.join(prev_last, ["b_name", "lo"], "left").withColumn(
        "__cont", F.coalesce(F.col("b_ts") - F.col("__pt") < F.lit(limit_ms), F.lit(False)))
    cont = segs.where("__cont")
    continued = cont.select("b_name", "b_seq", "b_ts", "hi", (F.col("lo") - 1).alias("i"),
                            F.col("__ps").alias("first_seq"), F.col("__pt").alias("first_ts"))
    fresh = first.join(cont.select("b_name", "b_seq"), ["b_name", "b_seq"], "left_anti") \
        .select("b_name", "b_seq", "b_ts", "hi", "i", "first_seq", "first_ts")
    heads = continued.unionByName(fresh).withColumn("j", F.col("hi"))
    last_alone = (heads.where(F.col("i") < F.col("hi"))
                  .join(a_rows.select(F.col("name").alias("b_name"), F.col("a_idx").alias("hi"),
                                      F.col("a_seq").alias("__ls"), F.col("a_ts").alias("__lt")),
                        ["b_name", "hi"])
                  .select("b_name", "b_seq", "b_ts", "hi", F.col("hi").alias("i"),
                          F.col("__ls").alias("first_seq"), F.col("__lt").alias("first_ts"),
                          F.col("hi").alias("j")))
    return _finish(heads.unionByName(last_alone), a_rows)


def views_then_buy_all_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every match of one or more views, then a buy, within 10 s."""
    return views_then_buy(read_table(spark, sf_dir, "user_actions"), "all")


def views_then_buy_skip_to_next(spark: SparkSession, sf_dir: str) -> DataFrame:
    """At most one match per starting view (the longest with the first buy)."""
    return views_then_buy(read_table(spark, sf_dir, "user_actions"), "skip_to_next")


def views_then_buy_skip_past_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches that never share or cross rows."""
    return views_then_buy(read_table(spark, sf_dir, "user_actions"), "skip_past_last")


def views_then_buy_skip_to_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches resuming at each match's first view (all matches)."""
    return views_then_buy(read_table(spark, sf_dir, "user_actions"), "skip_to_first")


def views_then_buy_skip_to_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches resuming after each match at its last view."""
    return views_then_buy(read_table(spark, sf_dir, "user_actions"), "skip_to_last")


_VTB_BASE = """
WITH r AS (SELECT name, seq, timestamp, action,
                  row_number() OVER (PARTITION BY name ORDER BY timestamp, seq) AS pos
           FROM user_actions WHERE name IS NOT NULL),
a AS (SELECT name, seq, timestamp, pos, row_number() OVER (PARTITION BY name ORDER BY pos) AS ai
      FROM r WHERE action = 'view'),
b AS (SELECT name, seq, timestamp, pos FROM r WHERE action = 'Buy'),
aj AS (SELECT a.*, (SELECT min(b.pos) FROM b WHERE b.name = a.name AND b.pos > a.pos) AS bpos
       FROM a)
"""

VIEWS_THEN_BUY_ALL_MATCHES_SQL = _VTB_BASE + """
SELECT i.name, i.seq AS first_seq, j.seq AS last_seq, (j.ai - i.ai + 1)::INTEGER AS a_count,
       b.seq AS b_seq, i.timestamp AS first_ts, b.timestamp AS b_ts
FROM aj j JOIN a i ON i.name = j.name AND i.ai <= j.ai
JOIN b ON b.name = j.name AND b.pos = j.bpos
WHERE b.timestamp - i.timestamp < 10000
"""

VIEWS_THEN_BUY_SKIP_TO_FIRST_SQL = VIEWS_THEN_BUY_ALL_MATCHES_SQL

VIEWS_THEN_BUY_SKIP_TO_NEXT_SQL = _VTB_BASE + """,
seg AS (SELECT name, bpos, max(ai) AS jmax FROM aj WHERE bpos IS NOT NULL GROUP BY name, bpos)
SELECT i.name, i.seq AS first_seq, j.seq AS last_seq, (j.ai - i.ai + 1)::INTEGER AS a_count,
       b.seq AS b_seq, i.timestamp AS first_ts, b.timestamp AS b_ts
FROM aj i JOIN seg s ON s.name = i.name AND s.bpos = i.bpos
JOIN a j ON j.name = i.name AND j.ai = s.jmax
JOIN b ON b.name = i.name AND b.pos = i.bpos
WHERE b.timestamp - i.timestamp < 10000
"""

VIEWS_THEN_BUY_SKIP_PAST_LAST_SQL = _VTB_BASE + """,
seg AS (SELECT name, bpos, max(ai) AS jmax FROM aj WHERE bpos IS NOT NULL GROUP BY name, bpos),
ok AS (SELECT i.name, i.bpos, min(i.ai) AS imin FROM aj i JOIN b ON b.name = i.name AND b.pos = i.bpos
       WHERE b.timestamp - i.timestamp < 10000 GROUP BY i.name, i.bpos)
SELECT i.name, i.seq AS first_seq, j.seq AS last_seq, (j.ai - i.ai + 1)::INTEGER AS a_count,
       b.seq AS b_seq, i.timestamp AS first_ts, b.timestamp AS b_ts
FROM ok JOIN a i ON i.name = ok.name AND i.ai = ok.imin
JOIN seg s ON s.name = ok.name AND s.bpos = ok.bpos
JOIN a j ON j.name = ok.name AND j.ai = s.jmax
JOIN b ON b.name = ok.name AND b.pos = ok.bpos
"""
