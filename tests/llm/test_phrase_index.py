"""Phrases found through the index against a search of every document for every phrase."""

import hashlib
import random
import re

from hexfire.llm import phrase_index
from hexfire.llm.phrase_index import build_index, find_phrases
from hexfire.llm.queries import benchmark_phrases

DOCS, ITEMS = "doc_id long, text string, items string, shard long", "item_id long, text string, words string"


def words(text):
    return re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())


def plain(docs, items, length=10, reach=15):
    phrases = [(i, tuple(w[k : k + length])) for i, t in items for w in [words(t)] for k in range(max(len(w) - length + 1, min(len(w), 1)))]
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for i, p in phrases:
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k : k + len(p)]) == p:
                    hit.update(range(k, k + len(p)))
                    found.add(i)
        out.append((doc_id, len(w), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    return sorted(out, key=str)


def texts():
    """Made-up documents with passages of made-up test items, whole, cut or shuffled."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 3)))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([30, 12, 10, 9, 5, 2, 25, 40, 11, 10])]
    items += [(20, None), (21, ""), (22, "-- ."), (23, items[0][1]), (1, items[1][1]), (None, items[2][1]), (24, "abc abc abc")]
    docs = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(0, 8)):
            w = (rng.choice(items)[1] or "").split()
            cut = rng.randint(0, len(w))
            parts += rng.choice([w, w[cut:], w[:cut], [word() for _ in range(20)]])
        docs.append((i, rng.choice([" ", ", ", "\n-"]).join(parts).upper().replace("É", "é")))
    return docs + [(60, None), (61, ""), (62, "..."), (62, "abc abc abc abc"), (None, items[0][1])], items


def rows(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in df.collect()), key=str)


def test_same_as_searching_every_document(spark, monkeypatch):
    docs, items = texts()
    index = build_index(spark.createDataFrame([(*d, "x", 0) for d in docs], DOCS).repartition(3))
    tests = spark.createDataFrame([(*i, "x") for i in items], ITEMS)
    found = find_phrases(index, tests)
    assert rows(found) == plain(docs, items)
    for r in found.collect():
        assert sum(s.stop - s.start for s in r.spans) == r.n_hit and set(r["items"]) <= set(r.near_items)
    # a test set that takes several passes over the index
    monkeypatch.setattr(phrase_index, "PART_PHRASES", 40)
    assert rows(find_phrases(index, tests)) == plain(docs, items)


def test_words_near_each_other(spark):
    docs = [(1, "x five x four three x two one"), (2, "one two " + "x " * 20 + "three four five"), (3, "one two three four"), (4, "one two three four five")]
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    found = find_phrases(index, spark.createDataFrame([("a", "one two three four five")], "item_id string, text string"), reach=8)
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {1: ([], ["a"]), 2: ([], []), 3: ([], []), 4: (["a"], ["a"])}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert find_phrases(build_index(docs.limit(0)), items).collect() == []
    assert rows(find_phrases(build_index(docs), items.limit(0))) == [(1, 2, 0, ())]


def test_query_columns(spark, tmp_path):
    docs, items = texts()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in benchmark_phrases(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(((d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, n, h, i in plain(docs, items)), key=str)
