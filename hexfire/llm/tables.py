"""Intermediate tables in the shared folder, and bounded slices of text inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage, so a lost executor costs a re-read, and hides the old partitioning, so
    that joins on skewed keys get exchanges that adaptive execution can split.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the offset of each row (nulls are empty)."""
    column = column.fill_null("").cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with at most ``limit`` bytes of text, or one row if that is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroups batches sorted by ``keys`` so that no group is cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.flatnonzero(group_starts(batch, keys)[1:])
        last = int(changes[-1]) + 1 if len(changes) else 0
        same = held and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if held and (last or not same):
            yield pa.Table.from_batches(held + ([batch.slice(0, last)] if last else []))
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def group_starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """True at each row that begins another group of the integer columns ``keys``."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for k in keys:
        values = rows.column(k).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new


def in_block_pairs(df: DataFrame, group: str, size: F.Column, id_column: str, block: int) -> DataFrame:
    """Deals the rows of each group so that every two of them meet in a bounded set of rows.

    A group of at most ``block`` rows stays whole.  A larger one is cut into blocks by a hash of
    the row's id, and each two blocks form a set: columns ``low`` and ``high``.  Rows come out
    partitioned by (group, low, high) and sorted by them and the id.
    """
    blocks = F.ceil(size / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(F.col(id_column)), F.col("_blocks")).cast("int")
    dealt = (
        df.withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .where((F.col("_blocks") == 1) | (F.col("_own") != F.col("_other")))
        .withColumn("low", F.least("_own", "_other"))
        .withColumn("high", F.greatest("_own", "_other"))
        .drop("_blocks", "_own", "_other")
    )
    keys = [group, "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, id_column)


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that it reaches over the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new
