"""Both searches against all inner products."""

import os

import numpy as np
import pytest

from hexfire.llm import exact_search, posting_lists
from hexfire.llm.queries import highest_products, nearest_vectors
from hexfire.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<double>, score string"


def expected(queries, rows, k):
    out = []
    for q, a in queries.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in rows.items() if v != q)
        out += [(q, n + 1, v, -s) for n, (s, v) in enumerate(scores[:k])]
    return out


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("block, size", [(4, 30), (128, 4096)])
def test_pruned_search_is_exact(spark, monkeypatch, block, size):
    monkeypatch.setattr(exact_search, "BLOCK", block)
    monkeypatch.setattr(exact_search, "CANDIDATES", size)
    monkeypatch.setattr(exact_search, "QUERIES", 7)
    rng = np.random.default_rng(2)
    rows = {k - 9: [float(x) for x in rng.integers(-4, 5, 6) * (k % 3)] for k in range(150)} | {200: [1.0], 201: []}
    table = spark.createDataFrame([(k, v, "x") for k, v in rows.items()] + [(5, rows[5], "again")], SCHEMA).repartition(3)
    got = rows_of(exact_search.exact_top_k(table.where("vec_id % 5 = 0"), table, 4))
    assert got == sorted(expected({k: v for k, v in rows.items() if k % 5 == 0}, rows, 4))


def test_few_or_no_vectors_and_odd_ones(spark):
    odd = [(None, [1.0]), (1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [float("inf")]), (5, [1.0, 2.0]), (6, [3.0, 0.0]), (6, [3.0, 0.0])]
    table = whole_vectors(spark.createDataFrame([(*r, None) for r in odd], SCHEMA))
    want = [(5, 1, 6, 3.0), (6, 1, 5, 3.0)]
    assert rows_of(exact_search.exact_top_k(table, table, 5)) == want
    assert rows_of(posting_lists.nearest(table, table, posting_lists.fit(table), 5)) == want
    none = table.limit(0)
    assert exact_search.exact_top_k(none, table, 5).count() == exact_search.exact_top_k(table, none, 5).count() == 0
    assert posting_lists.nearest(none, none, posting_lists.fit(none), 5).count() == 0


def test_posting_lists_find_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "PART", 50)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    x[1000:1600] = x[0]  # one vector many times: ties, and a long list
    rows = {k: v.tolist() for k, v in enumerate(x)}
    table = spark.createDataFrame([(k, v, None) for k, v in rows.items()], SCHEMA)
    queries = {k: v for k, v in rows.items() if k % 60 == 0}
    got = rows_of(posting_lists.nearest(table.where("vec_id % 60 = 0"), table, posting_lists.fit(table, lists=64, k=10), 10))
    scores = x[list(queries)] @ x.T
    for q, _, v, s in got:
        assert s == pytest.approx(x[q] @ x[v], abs=1e-12)
    found = 0
    for q, row in zip(queries, scores):
        row[q] = -np.inf
        found += sum(s >= np.sort(row)[-10] - 1e-9 for a, _, _, s in got if a == q)
    assert found / (10 * len(queries)) > 0.93
    assert [v for q, _, v, _ in got if q == 1020] == [0, *range(1000, 1009)] or scores[17].max() > x[0] @ x[0] + 1e-9


def test_few_queries_are_scored_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "TOGETHER", 3)
    rows = {k: [float(k % 7), float(k % 5)] for k in range(40)}
    table = spark.createDataFrame([(k, v, None) for k, v in rows.items()], SCHEMA)
    got = rows_of(posting_lists.nearest(table, table, posting_lists.fit(table, lists=1), 4))
    assert got == sorted(expected(rows, rows, 4))


def test_repeated_rows_take_no_neighbours_place(spark):
    rng = np.random.default_rng(4)
    rows = {k: rng.normal(size=6).tolist() for k in range(60)}
    table = spark.createDataFrame([(k, v, None) for k, v in rows.items() for _ in range(3)] + [(7, [0.0] * 6, None)], SCHEMA)
    one_list = posting_lists.fit(table, lists=1)
    got = rows_of(posting_lists.nearest(table.where("vec_id < 5"), table, one_list, 20))
    want = sorted(expected({k: rows[k] for k in range(5)}, rows, 20))
    assert [r[:3] for r in got] == [r[:3] for r in want]


def test_a_query_with_small_lists_finds_k_candidates(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 4)) * 0.1 + [5, 0, 0, 0]
    x[:3] = [[0, 9, 0, 0], [0, 9, 0.1, 0], [0, 9, 0, 0.1]]  # far from all others
    rows = {k: v.tolist() for k, v in enumerate(x)}
    table = spark.createDataFrame([(k, v, None) for k, v in rows.items()], SCHEMA)
    model = posting_lists.fit(table, k=2)
    model.centroids = np.vstack([model.centroids, model.lifted(x[:1])])
    model.graph = posting_lists._graph(model.centroids)
    model.ratio = 1.0
    got = rows_of(posting_lists.nearest(table.where("vec_id IN (0, 50)"), table, model, 30))
    assert [sum(q == a for a, *_ in got) for q in (0, 50)] == [30, 30]
    assert {v for q, _, v, _ in got if q == 0} >= {1, 2}


def test_embeddings_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = {r.vec_id: r.embedding for r in whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).collect()}
    whole = {k: np.floor(256 * np.array(v)).tolist() for k, v in rows.items()}
    assert rows_of(highest_products(spark, folder)) == sorted(expected({k: v for k, v in whole.items() if k % 50 == 0}, whole, 5))
    true = {(q, v) for q, _, v, _ in expected({k: v for k, v in rows.items() if k % 20 == 0}, rows, 20)}
    got = {(r.query_id, r.vec_id) for r in nearest_vectors(spark, folder).collect()}
    assert len(got) == len(true) and len(got & true) / len(true) > 0.9


def test_repeated_queries_are_not_broadcast(spark, capsys):
    table = spark.createDataFrame([(k, [float(k), 1.0], None) for k in range(20)], SCHEMA)
    exact_search.exact_top_k(table, table, 3).explain()
    assert "Broadcast" not in capsys.readouterr().out
