"""Vectors as matrices: packing rows into blobs, and the best scores of many queries at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that can be compared: with an id, and with a
    vector that holds neither nulls nor NaN or infinite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def alike(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return np.pad(a, ((0, 0), (0, width - a.shape[1]))), np.pad(b, ((0, 0), (0, width - b.shape[1])))


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each ``query_id``, ties to the smaller ``vec_id``, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
