"""Near-duplicate groups against a comparison of every two documents."""

import os
import random

from hexfire.llm.near_duplicates import near_duplicates
from hexfire.llm.queries import near_duplicate_documents

SCHEMA = "doc_id long, text string, component_id string"


def expected(rows, shingle, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {d: (len(sets[d]), root(d), root(d) == d) for d in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def texts(seed):
    """Made-up texts: families with growing numbers of edits, copies, and texts of a few words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    out = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([4, 40, 150, 900]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy) if rng.random() < 0.8 else "\n".join(copy).upper().replace("É", "é"))
    out += [None, "", " \t\n", "one", "One", "one two", "ONE  two", "x" * 50_000, " ", "one two"]
    rng.shuffle(out)
    return list(enumerate(out, 3))


def test_groups_equal_those_of_all_pairs(spark):
    for seed, shingle, percent in ((1, 3, 85), (2, 5, 80)):
        rows = texts(seed)
        docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
        assert result(near_duplicates(docs, shingle, percent)) == expected(rows, shingle, percent)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("hexfire.llm.near_duplicates.BLOCK", 4)
    rows = texts(3)
    assert result(near_duplicates(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), 3, 85)) == expected(rows, 3, 85)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "a b c d e f g h"
    rows = [(1, text, None), (1, text, None), (None, text, None), (2, text.upper(), None)]
    got = sorted(map(str, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == sorted(
        f"Row(doc_id={d}, n_shingles=4, component_id={c}, kept={k})" for d, c, k in ((1, 1, True), (1, 1, True), (None, None, True), (2, 1, False))
    )
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert result(near_duplicate_documents(spark, folder)) == expected(rows, 3, 85)
