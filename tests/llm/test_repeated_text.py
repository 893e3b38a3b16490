"""Suffix arrays against sorted suffixes, and cut texts against a plain search for earlier strings."""

import hashlib
import os
import random

import numpy as np
import pytest

from hexfire.llm import repeated_text
from hexfire.llm.queries import text_without_repeats
from hexfire.llm.suffix_array import shares, suffix_array


@pytest.mark.parametrize("text", [b"", b"a", b"banana" * 30, b"\0" * 100 + b"\xff\0" * 40, bytes(random.Random(1).choices(b"ab", k=900)) * 2])
def test_suffixes_are_sorted_and_share_what_they_share(text):
    data = np.frombuffer(text, np.uint8)
    for length in (17, 50, 100):
        order, parted = suffix_array(data, length)
        assert sorted(order) == list(range(len(text)))
        starts = [text[i : i + length] for i in order]
        assert starts == sorted(starts)
        same = shares(data, order, parted, length)
        assert [same[i] for i in order[1:]] == [len(b) == length and a == b for a, b in zip(starts, starts[1:])]


def expected(rows, length):
    seen, out = {}, {}
    data = {d: (t or "").encode() for d, t in rows}
    for d in sorted(data):
        for i in range(len(data[d]) - length + 1):
            seen.setdefault(data[d][i : i + length], d)
    for d, text in data.items():
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] < d:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[d] = (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def texts(seed):
    """Made-up texts that share passages of many lengths, some of them right at the ends."""
    rng = random.Random(seed)
    some = lambda n: "".join(rng.choices("ab é\n", k=n))
    passages = [some(n) for n in (15, 49, 50, 51, 90, 400)] + ["a" * 70]
    out = [None, "", "short"]
    for _ in range(60):
        out.append("".join(rng.choice(passages) if rng.random() < 0.6 else some(rng.randint(0, 80)) for _ in range(rng.randint(1, 6))))
    rng.shuffle(out)
    return list(enumerate(out))


def test_cut_texts_equal_a_plain_search(spark, monkeypatch):
    for seed, shard, many in ((1, 400, 1000), (1, 400, 3), (2, 100_000, 1000)):
        monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard)
        monkeypatch.setattr(repeated_text, "RANGE_BYTES", 3000)
        monkeypatch.setattr(repeated_text, "MANY_SHARDS", many)
        rows = texts(seed)
        docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, n_bytes string, shard int").repartition(3)
        got = repeated_text.remove_repeated_text(docs, 50).collect()
        want = expected(rows, 50)
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got} == want
        assert all((r.row.n_bytes, r.row.shard) == ("x", 7) for r in got)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "The same sentence stands in all of these rows, and it is long enough."
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "Other")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in repeated_text.remove_repeated_text(docs).collect())
    assert got == [("5", 0), ("5", 0), ("None", 0), ("None", len(text))]
    assert repeated_text.remove_repeated_text(docs.limit(0)).count() == 0


def test_documents_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = {r[0]: tuple(r[1:]) for r in text_without_repeats(spark, folder).collect()}
    assert got == expected(rows, 50)


def test_common_phrases_do_not_make_long_windows_alike():
    rng = np.random.default_rng(8)
    phrase = rng.integers(97, 123, 40, dtype=np.uint8)
    # texts made up for this test: only a phrase of 40 bytes is in both, many times
    texts = [np.concatenate([np.r_[phrase, rng.integers(97, 123, 25, dtype=np.uint8)] for _ in range(100)]) for _ in range(2)]
    first, second = (repeated_text._smallest_grams(t, 100)[:-100] for t in texts)
    assert not np.isin(first, second).any()
