"""Each text operator against a brute-force version on small made-up rows:
nulls, empty and long texts, repeated rows and extra columns are among them."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tempora.llm import (code_search, decontamination, language, packing, preferences, repeats,
                         similar, token_files, toxicity, url_filters)
from tempora.session import checkpoint_root

# Made-up words, so that texts share shingles only where the test copies them.
RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnopé", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(120), prose(60)
    near = base.split()
    near[50] = "changed"
    rows = [base, base, " ".join(near), prose(40) + " " + passage, passage + "\n" + prose(30), None, "", "  ", "One",
            "one", "two words", prose(3000), "\U0001F600 é!" * 90]
    return [(i, t) for i, t in enumerate(rows)] + [(None, "no id"), (0, base)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, n string")


def test_similar_documents(docs, texts):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()

    sets = [(i, shingles(t)) for i, t in texts]
    smallest = {}
    for i, s in sets:  # families here are direct: every member is similar to the first
        same = [j for j, o in sets if j is not None and s and 100 * len(s & o) >= 75 * len(s | o)]
        smallest[i] = min(same, default=i)
    rows = similar.similar_documents(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.component_id for r in rows} == smallest
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets}


def test_runs_of_shared_shingles_are_joined_once(spark):
    """Made-up sets: 10 and 11 hold the same forty shingles, 12 one of its own with 10."""
    bits = [0] * 16
    now = spark.createDataFrame([(g, g, 100, bits, g) for g in (10, 11, 12)], "grp long, set long, n long, bits array<long>, label long")
    rows = [(i, g, 100, True) for i in range(40) for g in (10, 11)] + [(99, g, 100, True) for g in (10, 12)]
    shared = spark.createDataFrame(rows, "shingle long, grp long, n long, early boolean")
    found = similar._under_shingles(shared, now).groupBy("shingle").agg(
        F.sort_array(F.collect_list("set")).alias("sets"), F.max("weight").alias("weight")).collect()
    assert sorted((r.sets, r.weight) for r in found) == [([10, 11], 40), ([10, 12], 1)]


def test_large_intermediate_tables_are_removed(spark, docs):
    rows = similar.similar_documents(docs)
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    assert rows.count() == docs.count()
    assert not [*root.glob("tempora/set-contents/run-*"), *root.glob("tempora/shingle-sets/run-*")]


def test_toxicity_fit_keeps_state_for_known_terms_only():
    term, starts = np.tile(np.arange(20, dtype=np.int32), 50), np.arange(51) * 20
    tracemalloc.start()
    toxicity.fit(term, starts, np.arange(50) % 2.0, epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


def test_repeated_passages(docs, texts):
    raw = [(t or "").encode() for _, t in texts]
    counts = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    expected = []
    for (i, _), b in zip(texts, raw):
        gone = set()
        for k in range(len(b) - 199):
            if counts[b[k:k + 200]] > 1:
                gone.update(range(k, k + 200))
        expected.append((str(i), bytes(c for k, c in enumerate(b) if k not in gone)))
    found = [(str(r.doc_id), bytes(r.kept)) for r in repeats.without_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_repeats_after_a_very_long_text(spark):
    passage = prose(60)
    long = np.random.default_rng(5).integers(97, 123, 17 << 20, dtype=np.uint8).tobytes().decode()
    # The long text ends just after a full MB, so short rows follow it within the same MB.
    rows = [(1, long), (2, "b" + passage), (3, "c" + passage), (4, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.n_removed for r in repeats.without_repeats(docs).collect()} == {
        1: 0, 2: len(passage.encode()), 3: len(passage.encode()), 4: 0}


def test_a_line_in_many_documents_is_spread_over_indexes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 8)
    line, passage = prose(25)[:120], prose(60)[:230]
    rows = [prose(50) + line + prose(50) for _ in range(40)] + [prose(50) + passage + prose(50) for _ in range(40)]
    rows += [rows[0][150:] + "x", "y" + rows[1][:-150], rows[2], "ab" * 300 + line + "ab" * 300]
    raw = [t.encode() for t in rows]
    counts = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    expected = {}
    for i, b in enumerate(raw):
        gone = {j for k in range(len(b) - 199) if counts[b[k:k + 200]] > 1 for j in range(k, k + 200)}
        expected[i] = bytes(c for k, c in enumerate(b) if k not in gone)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()} == expected
    shared = repeats.shared_contexts(docs.withColumn("row_key", F.col("doc_id")))
    assert shared.groupBy("gram").agg(F.count_distinct("context").alias("n")).agg(F.max("n")).first()[0] <= 8


def test_repeated_starts_of_a_periodic_text():
    text = np.frombuffer((b"abc" * 300) + b"\xff" + bytes(range(1, 250)) + b"\xff" + b"abc" * 70, np.uint8)
    raw = text.tobytes()
    strings = [raw[i:i + 200] for i in range(len(raw) - 199)]
    counts = Counter(strings)
    found = repeats.repeated_starts(text)
    assert found[:len(strings)].tolist() == [counts[s] > 1 for s in strings]


def test_contamination_counts_whole_and_short_items(spark):
    item, short = prose(25).split(), ["tiny", "benchmark", "item"]
    rows = [(1, prose(20) + " " + " ".join(item[5:16]) + ", " + prose(5)), (2, " ".join(item[3:12])),
            (3, "A TINY, benchmark item"), (4, None), (5, "")]
    items = spark.createDataFrame([(10, " ".join(item)), (9, " ".join(short)), (8, None), (7, "...")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found[1]["items"] == ["10"] and found[3]["items"] == ["9"]
    assert [(s["first"], s["last"]) for s in found[3].spans] == [(1, 3)]
    assert all(found[i].spans is None for i in (2, 4, 5))
    assert found[4].n_words == 0


def test_packing_places_every_token_once(spark, docs, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = packing.pack(docs, token_files.tokenizer_path(), capacity=512).collect()
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 512
    assert sum(r.piece == 0 for r in rows) == len(texts)


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(token_files.tokenizer_path())
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs.where("doc_id > 0"), path, token_files.tokenizer_path(), end_id=2)
    start = 0
    found = {r.doc_id: r for r in token_files.token_file_index(spark, path).collect()}
    for i, text in sorted((i, t) for i, t in texts if i):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_factorization_machine_learns_a_pair():
    # Label 1 needs both terms, which no sum of two weights can say.
    rows = [(a, b) for a in (0, 1) for b in (0, 1)] * 100
    terms = [np.array([t for t, on in ((7, a), (9, b), (11, 1)) if on], np.int32) for a, b in rows]
    starts = np.cumsum([0, *map(len, terms)])
    labels = np.array([a == b for a, b in rows], float)
    model = toxicity.fit(np.concatenate(terms), starts, labels, epochs=60, decay=0)
    assert ((model.scores(np.concatenate(terms), starts) >= 0.5) == labels).all()


def test_languages_are_told_apart(spark):
    # Made-up languages with their own letters.
    rows = [(i, " ".join("".join(RANDOM.choices(letters, k=5)) for _ in range(30)), lang)
            for i in range(60) for lang, letters in [(("xx", "abcdeé"), ("yy", "mnopqü"))[i % 2]]]
    docs = spark.createDataFrame(rows + [(98, None, None), (99, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, *language.learn(docs.where("doc_id < 30"))).collect()}
    assert all(found[i] == ("xx", "yy")[i % 2] for i in range(60))
    assert found[98] == found[99] == "und"


def test_a_rare_language_is_learned(spark):
    # Made-up languages: 300 texts of one, two of the other.
    docs = spark.createDataFrame([(i, "abcd dcba " * 5, "many") for i in range(300)] +
                                 [(300 + i, "vwxz zxwv " * 5, "few") for i in range(2)], "doc_id long, text string, lang string")
    assert language.learn(docs, most=20)[0] == ["few", "many"]


def test_hosts(spark):
    hosts = {"http://ads_x.bad.org/a": "ads_x.bad.org", "http://bad.org/a?q=x|y z": "bad.org", "HTTPS://me:pw@Bad.org.:80#x": "bad.org",
             "http://[2001:db8::1]:8080/": "[2001:db8::1]", "http://a.org?to=b@c.org": "a.org", "bad.org/a": None, "http:///a": None,
             "": None, None: None}
    rows = spark.createDataFrame([(url,) for url in hosts], "url string").select("url", url_filters.url_host(F.col("url")).alias("host"))
    assert {r.url: r.host for r in rows.collect()} == hosts


def test_nearest_codes_match_a_full_scan():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    codes[:500] = codes[0]
    queries, ids = codes[::300], rng.permutation(3000)
    query, found, distance = code_search.nearest(queries, codes, ids, 7)
    for q, code in enumerate(queries):
        expected = sorted(zip(np.bitwise_count(codes ^ code).tolist(), ids.tolist()))[:7]
        assert sorted(zip(distance[query == q].tolist(), found[query == q].tolist())) == expected


def test_captures_meet_the_list_of_their_day(spark):
    entries = spark.createDataFrame([("bad.org", "2024-01-10", True), ("bad.org", "2024-03-01", False),
                                     (None, "2024-01-01", True)], "domain string, day string, listed boolean")
    captures = spark.createDataFrame([
        (1, "http://a.BAD.org/x", "2024-01-09"), (2, "http://a.bad.org/x", "2024-01-10"), (3, "http://bad.org", "2024-02-29"),
        (4, "http://bad.org", "2024-03-01"), (5, "http://notbad.org", "2024-02-01"), (6, None, "2024-02-01"),
        (7, "http://bad.org", None)], "page long, url string, fetched_on string")
    day = F.col("day").cast("date")
    found = url_filters.blocked_captures(captures.withColumn("fetched_on", F.col("fetched_on").cast("date")),
                                         entries.withColumn("day", day)).collect()
    assert {r.page for r in found if r.blocked} == {2, 3} and len(found) == 7


def test_preference_prompt_is_the_shared_beginning(spark):
    # Made-up chat turns.
    rows = [(1, side, turn, role, text) for side in (True, False) for turn, role, text in
            [(0, "user", "hi"), (1, "assistant", "yes" if side else "no"), (2, "user", "bye")]]
    row, = preferences.preference_pairs(spark.createDataFrame(
        rows, "pair_id long, preferred boolean, turn int, role string, text string")).collect()
    assert row.prompt == "<|user|>\nhi<|end|>\n" and row.n_shared == 1
    assert [s.text for s in row.chosen if s.trained] == ["yes<|end|>\n"]
    assert [s.text for s in row.rejected if s.trained] == ["no<|end|>\n"]


def test_few_texts_reach_python_at_once(spark):
    """A batch of texts is held several times over in every task, so scoring asks for small ones."""
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.unset(size)
    docs = spark.range(3000).selectExpr("id AS doc_id", "'made up' AS text").coalesce(1)
    model = toxicity.fit(np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0))
    try:
        toxicity.score(docs, model)
        rows = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long").collect()
    finally:
        spark.conf.unset(size)
    assert sum(r.n for r in rows) == 3000 and max(r.n for r in rows) <= 500
