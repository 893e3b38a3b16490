"""Samples are distinct, decode to their text, and come as often as their probabilities say."""

import os
from collections import Counter

import numpy as np

from hexfire.llm.piece_sampling import decoded, sample_segmentations
from hexfire.llm.queries import sampled_segmentations
from hexfire.llm.tokens import vocabulary

MODEL = vocabulary("piece_bpe_32k.model")


def test_samples_are_distinct_and_decode_to_the_text(spark):
    texts = ["the cat sat  on a mat", "a", None, "", "日本 ḫ🙂\n\ttab", "word " * 9000, "x" * 5000, "the cat sat  on a mat"]
    docs = spark.createDataFrame([(k if k < 7 else 0, t, "x") for k, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, rank string")
    rows = sample_segmentations(docs.repartition(3), MODEL, 5).withColumn("text", decoded("ids", MODEL)).collect()
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, []).append(r)
        assert r.text == ("no id" if r.doc_id is None else texts[r.doc_id] or "") and r.inclusion <= 0 >= r.log_probability
    assert len(found[0]) == 10 and len(found) == 8
    for r in found.values():
        assert len({bytes(x.ids) for x in r}) == min(5, len(r))
        assert len(r) >= 5 or abs(sum(np.exp(x.log_probability) for x in r) - 1) < 1e-9  # all there are
    assert sample_segmentations(docs.limit(0), MODEL, 5).count() == 0


def test_samples_follow_their_probabilities(spark):
    n = 20_000
    rows = sample_segmentations(spark.range(n).selectExpr("id AS doc_id", "'ab c' AS text"), MODEL, 2).collect()
    chance = {bytes(r.ids): np.exp(r.log_probability) for r in rows}
    first, second = (Counter(bytes(r.ids) for r in rows if r.rank == k) for k in (1, 2))
    assert abs(sum(chance.values()) - 1) < 0.01
    for ids, p in chance.items():
        again = sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        assert abs(first[ids] / n - p) < 0.015 and abs(second[ids] / n - again) < 0.015


def test_documents_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = sampled_segmentations(spark, folder).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
