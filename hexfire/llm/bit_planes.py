"""k-means over vectors of 64 whole numbers that are held as bit planes.

Bit i of all 64 components of a vector is one 64-bit word.  The inner product of two vectors is the sum
over all pairs of their planes of both planes' weights times the number of common bits.  So distances are
exact whole numbers, and a packed vector is several times smaller than its components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.llm.tables import saved
from hexfire.llm.vectors import matrix, whole_vectors

WIDTH = 64
# With larger whole components, sums of distances might not fit 64 bits.
LARGEST = 1 << 20


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts: powers of two, the last one negative (two's complement)."""
    out = np.int64(1) << np.arange(planes, dtype=np.int64)
    out[-1] = -out[-1]
    return out


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of a whole-number matrix with 64 columns: ``planes`` words for each row."""
    out = np.empty((len(values), planes), np.uint64)
    for i in range(planes):
        bits = ((values >> i) & 1).astype(np.uint8)
        out[:, i] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def component_sums(packed: np.ndarray) -> np.ndarray:
    """The 64 component sums of packed vectors."""
    bits = np.unpackbits(packed.view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return plane_weights(packed.shape[1]) @ bits.reshape(-1, WIDTH)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of packed vectors, whose planes are on the last axis; other axes broadcast."""
    out = np.int64(0)
    for i, x in enumerate(plane_weights(a.shape[-1])):
        for j, y in enumerate(plane_weights(b.shape[-1])):
            out = out + x * y * np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64)
    return out


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest packed centroid of each packed vector, ties to the first one, and its squared distance."""
    distance = products(packed, packed)[:, None] - 2 * products(packed[:, None], centroids) + products(centroids, centroids)
    cluster = distance.argmin(1)
    return cluster, distance[np.arange(len(packed)), cluster]


def _packed(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("planes").to_pylist()), np.uint64).reshape(-1, planes)


def packed_vectors(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """``vec_id`` and the bit planes of floor(scale * component), and how many planes there are."""
    whole = whole_vectors(vectors).where(F.size("embedding") == WIDTH).select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("embedding"))
    kept = whole.withColumn("top", F.greatest(F.array_max("embedding"), -F.array_min("embedding"))).where(F.col("top") <= LARGEST)
    top = kept.agg(F.max("top")).first()[0]
    planes = int(top or 0).bit_length() + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = pack(matrix(batch.column("embedding")).astype(np.int64), planes)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([w.tobytes() for w in words], pa.binary())], ["vec_id", "planes"])

    return saved(kept.select("vec_id", "embedding").mapInArrow(run, "vec_id long, planes binary"), "bit-planes"), planes


def _moved(packed: DataFrame, planes: int, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floors of their vectors' means; those without vectors stay.

    A task adds up its vectors by cluster, so it sends one row for each cluster and component.
    """
    words = pack(centroids, planes)
    k = len(centroids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, WIDTH), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _packed(batch, planes)
                cluster, _ = nearest(rows, words)
                counts += np.bincount(cluster, minlength=k)
                for c in np.unique(cluster):
                    sums[c] += component_sums(rows[cluster == c])
        at = [np.repeat(np.arange(k), WIDTH), np.tile(np.arange(WIDTH), k), sums.ravel(), np.repeat(counts, WIDTH)]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in at], ["cluster", "component", "total", "n"])

    parts = packed.mapInArrow(run, "cluster long, component long, total long, n long")
    new = centroids.copy()
    for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        new[row.cluster, row.component] = row.total // row.n
    return new


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of each vector after ``rounds`` rounds of k-means, and the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Components become the whole
    numbers floor(scale * x).  The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; with fewer than ``k`` vectors there are as many centroids.  Rows without an id, and
    vectors that are null, hold null, NaN or infinite components, have other than 64 components or exceed
    2**20 after scaling take no part.  Repeated rows each count.  The result has ``vec_id``, ``cluster``
    (from 0; ties go to the smaller number) and the squared ``distance``; it is empty for an empty table.

    Only the centroids pass through the driver.
    """
    packed, planes = packed_vectors(vectors, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(order, "planes").limit(k).collect()
    centroids = np.array([component_sums(np.frombuffer(r.planes, np.uint64)[None]) for r in first], np.int64).reshape(-1, WIDTH)
    for _ in range(rounds if first else 0):
        centroids = _moved(packed, planes, centroids)
    words = pack(centroids, planes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_packed(batch, planes), words)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return packed.mapInArrow(run, "vec_id long, cluster int, distance long"), centroids
