"""Find benchmark passages in training documents by winnowing.

Both sides are cut into words. Of every WINDOW consecutive words the 5-word
gram with the smallest hash is kept as a fingerprint. A passage of WINDOW words
that occurs on both sides keeps the same gram on both, so a join on fingerprints
misses none. Each match is then extended word by word in both directions and
counts if the shared run reaches WINDOW words. Items shorter than that are
matched as a whole. All of it is DataFrame functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.tables import documents, written

WINDOW = 10
GRAM = 5
_SPAN = WINDOW - GRAM
#: Words of the bitmap that tells most grams no benchmark item has.
_MAP_WORDS = 1 << 15
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: str) -> Column:
    """A 64-bit hash per word, A-Z read as a-z; empty for null."""
    found = F.split(F.translate(F.col(text).cast("string"), _UPPER, _LOWER), _NOT_WORD)
    return F.coalesce(F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w)),
                      F.array().cast("array<long>"))


def _grams(size: int) -> Column:
    """Hash of the `size` words from each position of column `words`."""
    words = F.col("words")
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + j) for j in range(1, size))))


def _winnowed(grams: Column, lows: Column, i: Column, gram: Column) -> Column:
    """Whether gram i is the smallest of any window that holds it."""
    return gram == F.greatest(*(F.get(lows, i - j) for j in range(_SPAN + 1)))


def _with_fingerprints(rows: DataFrame, keep=None) -> DataFrame:
    """Add `prints`: (size, gram, at, before, after) for the winnowed grams of
    column `words`; `before` and `after` are the words around a gram."""
    words, grams, lows = F.col("words"), F.col("grams"), F.col("lows")
    rows = rows.withColumn("grams", _grams(GRAM)).withColumn("lows", F.transform(
        F.slice(grams, 1, F.greatest(F.size(grams) - _SPAN, F.lit(0))),
        lambda g, i: F.least(g, *(F.get(grams, i + j) for j in range(1, _SPAN + 1)))))
    numbered = F.transform(grams, lambda g, i: F.when(
        _winnowed(grams, lows, i, g) & (keep(g) if keep else F.lit(True)), i))
    return rows.withColumn("at", F.filter(numbered, lambda i: i.isNotNull())).withColumn(
        "prints", F.transform("at", lambda i: F.struct(
            F.lit(GRAM).alias("size"), F.get(grams, i).alias("gram"), i.alias("at"),
            F.reverse(F.slice(words, F.greatest(i - _SPAN, F.lit(0)) + 1, F.least(i, F.lit(_SPAN)))).alias("before"),
            F.slice(words, i + GRAM + 1, F.lit(_SPAN)).alias("after")))).drop("grams", "lows", "at")


def _whole(size: int, keep=None) -> Column:
    """Like `prints`, for every run of `size` words."""
    none = F.array().cast("array<long>")
    numbered = F.transform(_grams(size), lambda g, i: F.struct(
        F.lit(size).alias("size"), g.alias("gram"), i.alias("at"), none.alias("before"), none.alias("after")))
    return F.filter(numbered, lambda p: keep(p["gram"])) if keep else numbered


def item_fingerprints(items: DataFrame) -> DataFrame:
    """item_id and one fingerprint per row. Items without words have none."""
    rows = items.select("item_id", word_hashes("text").alias("words"))
    long = _with_fingerprints(rows.where(F.size("words") >= WINDOW))
    short = [rows.where(F.size("words") == n).withColumn("prints", _whole(n)) for n in range(1, WINDOW)]
    # The outer form, as the inner one makes Spark evaluate all of `prints` once more to drop empty lists.
    return (reduce(DataFrame.unionByName, [long, *short]).select("item_id", F.inline_outer("prints"))
            .where("gram is not null").distinct())


def _bitmap(prints: DataFrame) -> DataFrame:
    """One row: an array of _MAP_WORDS longs with a bit set for every gram."""
    slot = F.col("gram").bitwiseAND(_MAP_WORDS - 1)
    bits = prints.groupBy(slot.alias("id")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("gram", 58).cast("int")))
        .alias("bits"))
    return (prints.sparkSession.range(_MAP_WORDS).join(bits, "id", "left")
            .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
                 .alias("m")).select("m.bits"))


def _run(mine: str, theirs: str) -> Column:
    """How many words agree before the first that differs, up to _SPAN."""
    same = [F.coalesce(F.get(mine, F.lit(i)) == F.get(theirs, F.lit(i)), F.lit(False)) for i in range(_SPAN)]
    return reduce(lambda rest, i: F.when(same[i], rest + 1).otherwise(0), reversed(range(_SPAN)), F.lit(0))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: doc_id, text_hash, n_words, `spans` (first and last word of
    each shared run) and `items` (ids of the items found, as sorted strings).

    Null and wordless texts have no words and no spans. Equal rows are each
    reported. An item whose id is null marks words but is not listed."""
    prints = written(item_fingerprints(items), "benchmark-fingerprints")
    sizes = [r["size"] for r in prints.select("size").distinct().collect()]

    def listed(gram: Column) -> Column:
        word = F.get("listed", gram.bitwiseAND(_MAP_WORDS - 1).cast("int"))
        return F.call_function("getbit", word, F.shiftrightunsigned(gram, 58).cast("int")) == 1

    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes("text").alias("words"))
            .withColumn("listed", _bitmap(prints).scalar()))
    rows = _with_fingerprints(rows, listed)
    for size in sorted(s for s in sizes if s != GRAM):
        rows = rows.withColumn("prints", F.concat("prints", _whole(size, listed)))
    if GRAM in sizes:
        # Items of exactly GRAM words have no words around them to compare.
        short = prints.where((F.col("size") == GRAM) & (F.size("before") + F.size("after") == 0))
        if short.limit(1).count():
            rows = rows.withColumn("prints", F.concat("prints", _whole(GRAM, listed)))
    found = written(rows.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), "prints"),
                    "document-fingerprints")
    theirs = prints.select("item_id", "size", "gram", F.col("before").alias("item_before"),
                           F.col("after").alias("item_after"))
    alone = F.size("item_before") + F.size("item_after") == 0
    left, right = _run("before", "item_before"), _run("after", "item_after")
    spans = (found.select("doc_id", "text_hash", F.inline("prints")).join(theirs, ["size", "gram"])
             .withColumn("left", left).withColumn("right", right)
             .where(alone | (F.col("left") + F.col("size") + F.col("right") >= WINDOW))
             .groupBy("doc_id", "text_hash")
             .agg(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("first"),
                                         (F.col("at") + F.col("size") + F.col("right") - 1).alias("last")))
                  .alias("spans"),
                  F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    a, b = found.drop("prints").alias("a"), spans.alias("b")
    return a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id"))
                  & (F.col("a.text_hash") == F.col("b.text_hash")), "left").select("a.*", "b.spans", "b.items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.when(F.col("spans").isNull(), 0).otherwise(hit).cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
