"""Which captured pages a dated URL list blocked on the day they were fetched.

A list changes over time, so today's list says little about an old capture.
Each domain's dated entries become intervals of validity, and every capture is
held against the intervals of its host and its parent domains on its own day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AUTHORITY = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)"


def url_host(url: Column) -> Column:
    """The host in lower case without a last dot; null where there is none. It is
    what stands after ``//`` without user and port, so hosts with an underscore and
    URLs with spaces or bars, which strict parsers refuse, have one too."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _AUTHORITY, 1)), F.lit("."))
    return F.when(host != "", host)


def parent_domains(host: Column) -> Column:
    """The host itself and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def list_intervals(entries: DataFrame) -> DataFrame:
    """(domain, since, until) from entries (domain, day, listed); `until` is the
    first day out, null if still listed. Of several entries on one day the
    listing one holds. Entries with a null in any column say nothing."""
    daily = (entries.where("domain is not null and day is not null and listed is not null")
             .groupBy(F.lower("domain").alias("domain"), "day").agg(F.max("listed").alias("listed")))
    by_day = Window.partitionBy("domain").orderBy("day")  # one row a day at most
    changes = daily.withColumn("was", F.lag("listed", 1, False).over(by_day)).where("listed != was")
    return (changes.withColumn("until", F.lead("day").over(by_day)).where("listed")
            .select("domain", F.col("day").alias("since"), "until"))


def blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add host, blocked, blocked_by (the longest listed domain) and since to
    captures (url, fetched_on). Captures without host or day are not blocked."""
    captures = captures.drop("host", "blocked", "blocked_by", "since").withColumn("host", url_host(F.col("url")))
    month = F.trunc("fetched_on", "month")
    # The answer depends on host and day alone, so a busy host is looked up once a day.
    asked = (captures.select("host", "fetched_on").where("host is not null and fetched_on is not null").distinct()
             .select("host", "fetched_on", month.alias("month"), F.explode(parent_domains(F.col("host"))).alias("domain")))
    last = asked.agg(F.max("fetched_on")).first()[0]
    spans = list_intervals(entries).where(F.col("since") <= F.lit(last)).withColumn("month", F.explode(F.sequence(
        F.trunc("since", "month"), F.trunc(F.coalesce(F.least("until", F.lit(last)), F.lit(last)), "month"),
        F.expr("interval 1 month"))))
    answers = (asked.join(spans, ["domain", "month"])
               .where("since <= fetched_on and (until is null or fetched_on < until)")
               .groupBy("host", "fetched_on").agg(F.max(F.struct(F.length("domain").alias("n"), "domain", "since")).alias("by")))
    return (captures.join(answers, ["host", "fetched_on"], "left")
            .select(*[captures[c] for c in captures.columns], F.col("by").isNotNull().alias("blocked"),
                    F.col("by.domain").alias("blocked_by"), F.col("by.since").alias("since")))
