"""Exact search for the highest inner products, with pruning of whole blocks.

Vectors are scored as bags of weighted terms: a dimension is a term.  Candidates lie in blocks of
successive ids, and each block keeps the largest and smallest weight of every term.  From these follows
the most that a block can give a query.  A query visits blocks in order of that bound, scores them
through their forward index (the block's weights, row by row), and stops where the bound falls below
its k-th best score.

Queries and candidates meet in sets of bounded size, each pair of sets once, and only the best of a set
leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.llm.tables import saved
from hexfire.llm.vectors import alike, best, matrix
from hexfire.session import ensure_package

BLOCK = 128
CANDIDATES = 4096
QUERIES = 1024


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of whole numbers as doubles), without
    nulls.  A candidate with the query's own id is not one for it.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` (long); ties go to the smaller vec_id.  Shorter vectors count as ending
    in zeros.  Repeated queries are answered once and repeated candidates found once.  Scores are exact
    below 2^53.
    """
    ensure_package(queries.sparkSession)
    sets = saved(_sets(candidates, CANDIDATES), "candidates")
    places = (sets.agg(F.max("place")).first()[0] or 0) + 1
    asked = _sets(queries, QUERIES).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.explode(F.sequence(F.lit(0), F.lit(places - 1))).alias("place"))
    # Each set of candidates has its own place, so each set of queries meets it once.  Spark takes the queries for
    # as small as they are before they are repeated for every place, and would broadcast them all.
    met = sets.select("place", "ids", "vectors").join(asked.hint("merge"), "place")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                load = lambda ids, vectors: (np.frombuffer(row[ids], np.int64), np.frombuffer(row[vectors]).reshape(len(row[ids]) // 8, -1))
                query, vec, score = _prune(*load("query_ids", "query_vectors"), *load("ids", "vectors"), k)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(vec), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

    return best(met.mapInArrow(search, "query_id long, vec_id long, score long"), k)


def _sets(vectors: DataFrame, size: int) -> DataFrame:
    """Successive ids in sets of about ``size`` rows: ``ids``, ``vectors``, and the number of its ``place``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            rows = pa.Table.from_batches(parts).combine_chunks()
            ids, first = np.unique(rows.column("vec_id").to_numpy(), return_index=True)
            weights = matrix(rows.column("embedding").chunk(0))[first]
            place = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary()), pa.array([weights.tobytes()], pa.binary()), pa.array([place])], ["ids", "vectors", "place"])

    ranges = vectors.count() // size + 1
    return vectors.select("vec_id", "embedding").repartitionByRange(ranges, "vec_id").mapInArrow(pack, "ids binary, vectors binary, place long")


def _prune(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` best vectors; ``ids`` ascend."""
    queries, vectors = alike(queries, vectors)
    starts = np.arange(0, len(ids), BLOCK)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64).max
    top_ids, top = np.full((len(queries), k), none), np.full((len(queries), k), -np.inf)
    for visit in range(len(starts)):
        block = order[:, visit]
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), block] >= top[:, -1])
        if not len(open_):
            break
        for b in np.unique(block[open_]):
            rows = open_[block[open_] == b]
            part = slice(starts[b], starts[b] + BLOCK)
            scores = queries[rows] @ vectors[part].T
            scores[query_ids[rows][:, None] == ids[part]] = -np.inf
            better = (scores >= top[rows, -1:]).any(1)
            rows, scores = rows[better], scores[better]
            all_ids = np.hstack([top_ids[rows], np.broadcast_to(ids[part], scores.shape)])
            scores = np.hstack([top[rows], scores])
            keep = np.lexsort((all_ids, -scores), axis=-1)[:, :k]
            top_ids[rows], top[rows] = np.take_along_axis(all_ids, keep, 1), np.take_along_axis(scores, keep, 1)
    found = top > -np.inf
    return np.repeat(query_ids, found.sum(1)), top_ids[found], top[found]
