"""Counts and base scores against a plain count; the model against these on held-out texts."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from hexfire.llm import language_model as lm
from hexfire.llm.queries import text_probabilities


def tokens(text):
    return [*(text or "").encode().lower().split(), b"end of text"]


def base(text, counts):
    total, distinct = sum(counts.values()), len(counts)
    return sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens(text))


def test_base_scores_and_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(lm, "TABLE", 2000)  # so that rarer words are looked up in the join
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    kept = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in rows}
    counts = Counter(t for r in rows if not kept[r.doc_id] for t in tokens(r.text))
    got = {r.doc_id: r for r in text_probabilities(spark, folder).collect()}
    for r in rows:
        g, own = got[r.doc_id], tokens(r.text)
        assert (g.held_out, g.n_tokens, g.n_known, g.train_tokens) == (kept[r.doc_id], len(own), sum(counts[t] > 0 for t in own), sum(counts.values()))
        assert g.base_score == pytest.approx(base(r.text, counts), rel=1e-9)
    unseen = [g for g in got.values() if g.held_out]
    assert sum(g.score for g in unseen) > 0.97 * sum(g.base_score for g in unseen)


def test_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "a b a c."), (2, None), (2, None), (None, "b B \n" * 50), (4, "new " * 9000)], "doc_id long, text string")
    model, counts = lm.fit(docs)
    everything = np.arange(lm.START)
    for one, two in ((lm.START, lm.START), (0, 3), (500, 1)):
        logs = model.log_probabilities(everything, np.full(lm.START, one), np.full(lm.START, two))
        assert (10**logs).sum() == pytest.approx(1, abs=1e-4)
    got = lm.score(docs, model, counts).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 5, 101, 9001] and all(r.n_known == r.n_tokens and r.score < 0 for r in got)

    none = docs.limit(0)
    model, counts = lm.fit(none)
    assert {(r.n_known, r.base_score) for r in lm.score(docs, model, counts).collect()} == {(0, 0.0)}
    assert lm.score(none, model, counts).count() == 0
