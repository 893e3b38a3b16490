"""Approximate nearest neighbours by largest inner product, from balanced posting lists.

Centroids are fitted on a bounded sample, with a penalty on crowded ones so that lists come out alike
in size.  Every vector is then posted to its nearest centroid and, near a boundary, to several more.
A query walks a graph of centroids that fits in memory, and takes the lists whose distance is within a
ratio of its nearest one.  The ratio is the smallest that finds enough true neighbours in the sample.

An extra coordinate gives all vectors the same length, which makes the largest inner product the
smallest distance.  Lists are cut into parts of bounded size, however many vectors one centroid draws.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.llm.tables import saved
from hexfire.llm.vectors import alike, best, matrix
from hexfire.session import ensure_package

PART = 4096
# Queries scored at a time against a part: their scores take 8 MB, several times over while the best are picked.
TOGETHER = 256
COPIES = 4
# A vector is posted to centroids whose squared distance is at most this many times the nearest one's.
BOUNDARY = 1.5
NEIGHBOURS = 12
# How many times wider a search gets, step by step, for queries that found too few candidates.
WIDER = (2.0, 8.0, np.inf)


@dataclass
class Lists:
    """Centroids with their graph, the longest vector's squared length, and the distance ratio of a search."""

    centroids: np.ndarray
    graph: np.ndarray
    longest: float
    ratio: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that makes them all equally long."""
        vectors = alike(vectors, self.centroids[:, :-1])[0]
        return np.column_stack([vectors, np.sqrt(np.maximum(self.longest - (vectors * vectors).sum(1), 0))])

    def posted(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and lists of all postings."""
        away = _distances(self.lifted(vectors), self.centroids)
        near = np.argsort(away, axis=1, kind="stable")[:, :COPIES]
        own = np.take_along_axis(away, near, 1)
        rows, nth = np.nonzero(own <= BOUNDARY * own[:, :1] + 1e-9)
        return rows, near[rows, nth]

    def searched(self, queries: np.ndarray, ratio: float | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and lists that a search looks through, by a best-first walk over the graph of centroids.

        An infinite ratio takes all lists.
        """
        ratio = ratio or self.ratio
        if np.isinf(ratio):
            return np.nonzero(np.ones((len(queries), len(self.centroids)), bool))
        queries = alike(queries, self.centroids[:, :-1])[0]
        scale = np.sqrt(self.longest / np.maximum((queries * queries).sum(1, keepdims=True), 1e-300))
        queries = np.column_stack([queries * scale, np.zeros(len(queries))])
        away = np.full((len(queries), len(self.centroids)), np.inf)
        away[:, 0] = _distances(queries, self.centroids[:1])[:, 0]
        left = np.zeros(away.shape, bool)
        while True:
            nearest = away.min(1, keepdims=True)
            # the nearest centroid not yet left, and all others that the search will take anyway
            waiting = np.where(left, np.inf, away)
            go = (waiting <= ratio * nearest + 1e-9) | (waiting == nearest)
            if not go.any():
                return np.nonzero(away <= ratio * nearest + 1e-9)
            left |= go
            rows, nodes = np.nonzero(go)
            seen = np.zeros(away.shape, bool)
            seen[np.repeat(rows, self.graph.shape[1]), self.graph[nodes].ravel()] = True
            rows, nodes = np.nonzero(seen & np.isinf(away))
            gap = queries[rows] - self.centroids[nodes]
            away[rows, nodes] = (gap * gap).sum(1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def fit(vectors: DataFrame, lists: int = 256, sample: int = 20_000, k: int = 20, recall: float = 0.97) -> Lists:
    """Fits at most ``lists`` centroids on about ``sample`` vectors, picked by the hash of their id.

    ``recall`` is the share of the true ``k`` neighbours that a search must find within the sample.
    """
    longest, n = vectors.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)), F.count("*")).first()
    some = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(n // sample + 1)) == 0).orderBy("vec_id").select("embedding").toArrow()
    x = matrix(some.column(0).combine_chunks() if some.num_rows else pa.array([[0.0]]))
    model = Lists(np.zeros((1, x.shape[1] + 1)), np.zeros((1, 1), np.int64), longest or 0.0, 1.0)
    x = np.unique(model.lifted(x), axis=0)
    rng = np.random.default_rng(0)
    centroids = x[rng.choice(len(x), max(1, min(lists, len(x) // 16)), replace=False)]
    penalty = np.zeros(len(centroids))
    for _ in range(12):
        away = _distances(x, centroids)
        own = (away + penalty).argmin(1)
        size = np.bincount(own, minlength=len(centroids))
        penalty += 0.1 * away.min(1).mean() * (size / size.mean() - 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
    model.centroids = centroids
    model.graph = _graph(centroids)
    model.ratio = _ratio(model, x[:, :-1], k, recall)
    return model


def _graph(centroids: np.ndarray) -> np.ndarray:
    """For each centroid its nearest ones, and the next in a ring that keeps the graph in one piece."""
    near = np.argsort(_distances(centroids, centroids), axis=1, kind="stable")[:, 1 : NEIGHBOURS + 1]
    return np.column_stack([near, (np.arange(len(centroids)) + 1) % len(centroids)])


def _ratio(model: Lists, x: np.ndarray, k: int, recall: float) -> float:
    """The smallest ratio, in steps, with which a search among ``x`` finds the wanted share of neighbours."""
    asked = x[:: max(1, len(x) // 300)]
    true = np.argsort(-(asked @ x.T), axis=1, kind="stable")[:, 1 : k + 1]
    holds = np.zeros((len(x), len(model.centroids)), bool)
    holds[model.posted(x)] = True
    ratio = 1.0
    while True:
        looks = np.zeros((len(asked), len(model.centroids)), bool)
        looks[model.searched(asked, ratio)] = True
        found = (holds[true] & looks[:, None, :]).any(2)
        if found.size == 0 or found.mean() >= recall or looks.all():
            return ratio
        ratio *= 1.03


def nearest(queries: DataFrame, candidates: DataFrame, model: Lists, k: int) -> DataFrame:
    """About the ``k`` candidates with the largest inner product for each query.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of doubles), without nulls.  A candidate
    with the query's own id is not one for it.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` (double, from the original vectors); ties go to the smaller vec_id.  A query whose lists
    hold fewer than ``k`` candidates is searched again in more lists, in the end in all.  Rows that share
    a vec_id are found once, with the highest score.
    """
    ensure_package(queries.sparkSession)
    posted = _in_parts(_gathered(candidates, model, "posted"))
    found = saved(_found(queries, posted, model, k), "nearest")
    for wider in WIDER:
        full = found.groupBy("query_id").count().where(F.col("count") >= k)
        queries = saved(queries.select("vec_id", "embedding").join(full, F.col("vec_id") == F.col("query_id"), "left_anti"), "short")
        if queries.isEmpty():
            break
        more = _found(queries, posted, replace(model, ratio=model.ratio * wider), k)
        found = saved(_merged(found.drop("rank").unionByName(more.drop("rank")), k), "nearest")
    return found


def _found(queries: DataFrame, posted: DataFrame, model: Lists, k: int) -> DataFrame:
    """The ``k`` best candidates in the lists that each query looks through."""
    asked = _in_parts(_gathered(queries, model, "searched")).withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(b"".join(row[c]), np.int64) for c in ("ids", "query_ids"))
                vectors, asked = (np.frombuffer(b"".join(row[c])).reshape(len(i), -1) for c, i in (("vectors", ids), ("query_vectors", query_ids)))
                for start in range(0, len(query_ids), TOGETHER):
                    part = slice(start, start + TOGETHER)
                    yield _scored(query_ids[part], asked[part], ids, vectors, k)

    return _merged(posted.join(asked, "list").mapInArrow(score, "query_id long, vec_id long, score double"), k)


def _merged(found: DataFrame, k: int) -> DataFrame:
    return best(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def _gathered(vectors: DataFrame, model: Lists, how: str) -> DataFrame:
    return saved(vectors.select("vec_id", "embedding").mapInArrow(_by_list(model, how), "list int, n long, ids binary, vectors binary"), how)


def _by_list(model: Lists, how: str):
    """Gathers the vectors of a batch that are posted to, or look through, one list."""
    width = model.centroids.shape[1] - 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), matrix(batch.column("embedding"))
            vectors = np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]
            rows, lists = getattr(model, how)(vectors)
            order = np.argsort(lists, kind="stable")
            rows, lists = rows[order], lists[order]
            bounds = np.append(np.flatnonzero(np.diff(lists, prepend=-1)), len(lists))
            parts = [(int(lists[a]), b - a, ids[rows[a:b]].tobytes(), vectors[rows[a:b]].tobytes()) for s, e in zip(bounds, bounds[1:]) for a in range(s, e, PART) for b in [min(a + PART, e)]]
            columns = zip(*parts) if parts else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["list", "n", "ids", "vectors"])

    return gather


def _in_parts(gathered: DataFrame) -> DataFrame:
    """Joins the gatherings of one list to parts of about ``PART`` vectors."""
    parts = {r.list: r.n // PART + 1 for r in gathered.groupBy("list").agg(F.sum("n").alias("n")).collect()}
    count = F.element_at(F.create_map(*[F.lit(x) for pair in sorted(parts.items()) for x in pair]), F.col("list")) if parts else F.lit(1)
    return gathered.groupBy("list", F.pmod(F.xxhash64("ids"), count).alias("part")).agg(F.collect_list(F.struct("ids", "vectors")).alias("all")).select("list", "all.ids", "all.vectors")


def _scored(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's ``k`` best vec_ids, each with its highest score."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, starts, which = np.unique(ids, return_index=True, return_inverse=True)
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    last = np.partition(np.maximum.reduceat(scores, starts, axis=1), -min(k, len(distinct)), axis=1)[:, -min(k, len(distinct))]
    rows, columns = np.nonzero((scores >= last[:, None] - 1e-9 * (1 + np.abs(last[:, None]))) & (scores > -np.inf))
    # summed anew in one order for all pairs, so that equal vectors get equal scores
    exact = (queries[rows] * vectors[columns]).sum(1)
    keep = np.lexsort((which[columns], -exact, rows))
    # the first of each query's rows with one vec_id has its highest score
    keep = keep[np.sort(np.unique((rows * len(distinct) + which[columns])[keep], return_index=True)[1])]
    rows, columns, exact = rows[keep], columns[keep], exact[keep]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return pa.RecordBatch.from_arrays([pa.array(query_ids[rows[keep]]), pa.array(ids[columns[keep]]), pa.array(exact[keep])], ["query_id", "vec_id", "score"])
