"""Failed-login patterns on ``login_events``: strict sequences, looping
stages, time-limited matches, composed conditions, streak alarms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.time import hour_start
from tempora.operators.patterns import adjacent_runs, streak_alarms
from tempora.operators.prefix import prefix_aggregate
from tempora.sources.tables import read_table

ORDER = ["timestamp", "seq"]


def _logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "login_events").where(F.col("userId").isNotNull())


def is_failure() -> Column:
    return F.coalesce(F.col("eventType") == F.lit("fail"), F.lit(False))


def failure_runs(spark: SparkSession, sf_dir: str, n: int) -> DataFrame:
    """Every ``n`` adjacent failed logins of a user (event-time order)."""
    rows = _logins(spark, sf_dir).select("userId", "seq", "timestamp", "eventType")
    return adjacent_runs(rows, ["userId"], ORDER, is_failure(), n,
                         {"seq": F.col("seq"), "ts": F.col("timestamp")})


def _runs_sql(n: int, extra: str = "") -> str:
    leads = ", ".join(f"lead(seq, {i}) OVER w AS s{i}, lead(timestamp, {i}) OVER w AS t{i}, "
                      f"lead(f, {i}) OVER w AS f{i}" for i in range(1, n))
    conds = " AND ".join(["f"] + [f"f{i}" for i in range(1, n)])
    return f"""
WITH r AS (SELECT userId, seq, timestamp, coalesce(eventType = 'fail', false) AS f
           FROM login_events WHERE userId IS NOT NULL),
m AS (SELECT userId, seq AS s0, timestamp AS t0, {leads}, f
      FROM r WINDOW w AS (PARTITION BY userId ORDER BY timestamp, seq))
SELECT {{cols}} FROM m WHERE {conds} {extra}
"""


def three_failed_logins_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three strictly consecutive failed logins; every stage returned."""
    runs = failure_runs(spark, sf_dir, 3)
    r = F.col("rows")
    return runs.select("userId", r[0]["seq"].alias("first_seq"), r[1]["seq"].alias("second_seq"),
                       r[2]["seq"].alias("third_seq"), r[0]["ts"].alias("first_ts"),
                       r[1]["ts"].alias("second_ts"), r[2]["ts"].alias("third_ts"))


THREE_FAILED_LOGINS_STRICT_SQL = _runs_sql(3).format(
    cols="userId, s0 AS first_seq, s1 AS second_seq, s2 AS third_seq, "
         "t0 AS first_ts, t1 AS second_ts, t2 AS third_ts")


def _as_lists(runs: DataFrame) -> DataFrame:
    return runs.select("userId", F.col("rows")[0]["seq"].alias("first_seq"),
                       F.transform("rows", lambda x: x["seq"]).alias("seqs"),
                       F.transform("rows", lambda x: x["ts"]).alias("times"))


def failed_logins_consecutive(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    """Runs of exactly ``n`` consecutive failures as one looping stage."""
    return _as_lists(failure_runs(spark, sf_dir, n))


FAILED_LOGINS_CONSECUTIVE_SQL = _runs_sql(3).format(
    cols="userId, s0 AS first_seq, [s0, s1, s2] AS seqs, [t0, t1, t2] AS times")


def four_failures_within_limit(spark: SparkSession, sf_dir: str,
                               limit_ms: int = 10_000) -> DataFrame:
    """Four consecutive failures whose last stage is less than
    ``limit_ms`` after the first; the condition reads all stages."""
    runs = failure_runs(spark, sf_dir, 4)
    span = F.col("rows")[3]["ts"] - F.col("rows")[0]["ts"]
    return _as_lists(runs.where(span < F.lit(limit_ms)))


FOUR_FAILURES_WITHIN_LIMIT_SQL = _runs_sql(4, "AND t3 - t0 < 10000").format(
    cols="userId, s0 AS first_seq, [s0, s1, s2, s3] AS seqs, [t0, t1, t2, t3] AS times")


def failed_login_pair_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per two consecutive failed logins."""
    runs = failure_runs(spark, sf_dir, 2)
    r = F.col("rows")
    return runs.select("userId", r[0]["seq"].alias("first_seq"), r[1]["seq"].alias("second_seq"),
                       r[0]["ts"].alias("first_ts"), r[1]["ts"].alias("second_ts"))


FAILED_LOGIN_PAIR_SELECT_SQL = _runs_sql(2).format(
    cols="userId, s0 AS first_seq, s1 AS second_seq, t0 AS first_ts, t1 AS second_ts")


def failed_login_pair_flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches of two consecutive failures flattened to one row per event."""
    runs = failure_runs(spark, sf_dir, 2)
    flat = runs.select("userId", F.col("rows")[0]["seq"].alias("match_seq"),
                       F.posexplode("rows").alias("idx", "row"))
    return flat.select("userId", "match_seq", F.col("idx").cast("int"),
                       F.col("row.seq").alias("seq"), F.col("row.ts").alias("timestamp"))


FAILED_LOGIN_PAIR_FLAT_SQL = """
SELECT userId, match_seq, idx::INTEGER AS idx, seq, timestamp FROM (
  SELECT userId, s0 AS match_seq, unnest([0, 1]) AS idx, unnest([s0, s1]) AS seq,
         unnest([t0, t1]) AS timestamp FROM (""" + _runs_sql(2).format(cols="*") + "))"


def composed_condition_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Single rows matching ``(p OR q) AND r``, folded left to right:
    p = 'fail', q = 'FAIL', r = ip present."""
    p = F.col("eventType") == F.lit("fail")
    q = F.col("eventType") == F.lit("FAIL")
    r = F.col("ip").isNotNull()
    cond = F.coalesce((p | q) & r, F.lit(False))
    return (_logins(spark, sf_dir).where(cond)
            .select("userId", "seq", "timestamp", "eventType", "ip"))


COMPOSED_CONDITION_PATTERN_SQL = """
SELECT userId, seq, timestamp, eventType, ip FROM login_events
WHERE userId IS NOT NULL AND (eventType = 'fail' OR eventType = 'FAIL') AND ip IS NOT NULL
"""


# --- streak alarms ------------------------------------------------------------

def login_streaks(logins: DataFrame) -> DataFrame:
    """Every login row with its failure streak (``streak``) and alarm flag:
    per user in arrival order, 'fail' adds one, 'success' resets, other
    values leave the streak; an alarm is a failure leaving it at 3 or
    more."""
    return streak_alarms(
        logins, ["userId"], "seq",
        is_fail=F.coalesce(F.col("eventType") == F.lit("fail"), F.lit(False)),
        is_reset=F.coalesce(F.col("eventType") == F.lit("success"), F.lit(False)),
        threshold=3)


def failure_streak_alarms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An alarm on the third and every later failure in a row per user."""
    rows = _logins(spark, sf_dir).select("userId", "seq", "timestamp", "eventType")
    return (login_streaks(rows).where("__alarm")
            .select("userId", "seq", "timestamp", "streak"))


FAILURE_STREAK_ALARMS_SQL = """
WITH r AS (SELECT userId, seq, timestamp, coalesce(eventType = 'fail', false) AS f,
                  coalesce(eventType = 'success', false) AS s
           FROM login_events WHERE userId IS NOT NULL),
c AS (SELECT *, sum(CASE WHEN f THEN 1 ELSE 0 END) OVER w AS nf FROM r
      WINDOW w AS (PARTITION BY userId ORDER BY seq ROWS UNBOUNDED PRECEDING)),
d AS (SELECT *, coalesce(max(CASE WHEN s THEN nf END) OVER w, 0) AS nr FROM c
      WINDOW w AS (PARTITION BY userId ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT userId, seq, timestamp, (nf - nr)::INTEGER AS streak FROM d WHERE f AND nf - nr >= 3
"""


def alarm_counts_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streak alarms and distinct alarmed users per hour of event time."""
    alarms = failure_streak_alarms(spark, sf_dir)
    return (alarms.groupBy(hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("alarms"),
                 F.count_distinct("userId").alias("users")))


ALARM_COUNTS_PER_HOUR_SQL = """
SELECT (timestamp // 3600000) * 3600000 AS hour_start, count(*)::BIGINT AS alarms,
       count(DISTINCT userId)::BIGINT AS users
FROM (""" + FAILURE_STREAK_ALARMS_SQL + """) GROUP BY timestamp // 3600000
"""


def login_break_in_suspects(spark: SparkSession, sf_dir: str, failures: int = 3) -> DataFrame:
    """Successful logins right after ``failures`` or more failures of the same
    user, with the addresses that failed.

    The successes before a row number the stretch that it lies in, and a success
    closes its stretch. Each stretch is then summed, so a long burst of failures
    is counted in parts."""
    rows = _logins(spark, sf_dir).where(F.col("eventType").isin("fail", "success"))
    stretches = prefix_aggregate(rows, {"stretch": ("sum", (F.col("eventType") == "success").cast("int"))},
                                 ORDER, partition_by=["userId"], include_current=False)
    failed = F.col("eventType") == "fail"
    summed = stretches.groupBy("userId", F.coalesce("stretch", F.lit(0)).alias("stretch")).agg(
        F.max(F.when(~failed, F.struct("seq", "timestamp", "ip"))).alias("success"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.min(F.when(failed, F.col("timestamp"))).alias("first_fail_ts"),
        F.count_distinct(F.when(failed, F.col("ip"))).alias("fail_ips"))
    return summed.where(F.col("success").isNotNull() & (F.col("failures") >= failures)).select(
        "userId", F.col("success.seq").alias("success_seq"), F.col("success.timestamp").alias("success_ts"),
        F.col("success.ip").alias("success_ip"), "failures", "first_fail_ts", "fail_ips")


LOGIN_BREAK_IN_SUSPECTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY timestamp, seq) AS pos
           FROM login_events WHERE userId IS NOT NULL AND eventType IN ('fail', 'success')),
s AS (SELECT *, lag(pos, 1, 0) OVER (PARTITION BY userId ORDER BY pos) AS before FROM r WHERE eventType = 'success')
SELECT s.userId, s.seq AS success_seq, s.timestamp AS success_ts, s.ip AS success_ip,
       count(*) AS failures, min(f.timestamp) AS first_fail_ts, count(DISTINCT f.ip) AS fail_ips
FROM s JOIN r f ON f.userId = s.userId AND f.pos > s.before AND f.pos < s.pos
GROUP BY ALL HAVING count(*) >= 3
"""
