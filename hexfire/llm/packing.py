"""Packs tokenised documents into as few fixed-length training sequences as best-fit decreasing finds.

Documents over the sequence length are cut; all pieces then go, longest first, each into the open
sequence with the least room that still holds it.  A segment tree over remaining capacities finds
that sequence.  Pieces of one length are alike, so the decisions need only the number of pieces of
each length: at most one number for each token of a sequence goes to the driver, whatever the size of
the corpus, and runs of sequences that are filled alike are decided at once.  Tasks then look up
where the n-th piece of a length goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexfire.llm.tables import saved, text_slices
from hexfire.llm.tokens import encoder
from hexfire.session import ensure_package

SLICE_BYTES = 2 << 20


def token_pieces(docs: DataFrame, tokenizer: str, end: int, size: int = 1024, width: int = 4) -> DataFrame:
    """Tokenised documents, cut where they are longer than ``size``.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); other columns are ignored.  Each document's
    ids are followed by ``end``.  Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids`` (binary, little-endian, ``width`` bytes for each id).  The first piece takes what the others,
    of ``size`` tokens each, leave.
    """
    ensure_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            ids, bounds = encoder(tokenizer).encode(part.column("text"), end)
            count = np.diff(bounds)
            pieces = -(-count // size)
            row = np.repeat(np.arange(len(count)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = count[row] - (pieces[row] - 1 - piece) * size
            start = np.maximum(stop - size, 0)
            offsets = np.append(bounds[row] + start, len(ids)).astype(np.int32) * width
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(f"<u{width}"))])
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, stop - start)), data], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, which has ``doc_id``, ``piece`` and ``length``.

    Lengths are from 1 to ``size``.  Each sequence is filled from offset 0 without gaps.  Give a table
    that is read, not computed, since it is read twice.  Repeated rows are packed like any others.
    """
    ensure_package(pieces.sparkSession)
    salts = 16 + pieces.count() // 100_000  # so that a length that most pieces have is counted in many tasks
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    counts = saved(salted.groupBy("length", "_salt").count(), "lengths")
    total = {r.length: r["sum(count)"] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    steps = best_fit(total, size)
    before = counts.select("length", "_salt", (F.sum("count").over(Window.partitionBy("length").orderBy("_salt")) - F.col("count")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("_rank", within).join(before, ["length", "_salt"]).withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_salt", "_before")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, first_bin, each, offset = steps
        keys = (length << 44) + first_rank
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            step = np.searchsorted(keys, (own << 44) + rank, "right") - 1
            nth = rank - first_rank[step]
            rest = batch.drop_columns(["_rank"])
            new = [first_bin[step] + nth // each[step], offset[step] + nth % each[step] * own]
            yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, new)], [*rest.schema.names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, ranked.drop("_rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)


class Capacities:
    """A segment tree that tells the smallest capacity in use from a given one on."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = [0] * (2 * self.leaves)

    def add(self, capacity: int, n: int) -> None:
        node = capacity + self.leaves
        while node:
            self.used[node] += n
            node //= 2

    def first(self, capacity: int) -> int | None:
        node = capacity + self.leaves
        while not self.used[node]:
            while node % 2:  # a right child: nothing more below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Returns five rows, sorted by the first two: a length, the rank among its pieces from which the
    step holds, the first sequence it fills, pieces put into each sequence, and their offset there.
    """
    tree, open_runs, steps, made = Capacities(size), {}, [], 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            open_runs.setdefault(room, []).append((first, n))
            tree.add(room, 1)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.first(length)
            if room is None:
                room, first, n = size, made, -(-left // (size // length))
                made += n
            else:
                first, n = open_runs[room].pop()
                tree.add(room, -1)
            # a sequence just used is now the tightest, so it takes pieces of this length until full
            fits = room // length
            for each, bins in ((fits, min(n, left // fits)), (left % fits, int(left // fits < n and left % fits > 0))):
                if bins:
                    steps.append((length, rank, first, each, size - room))
                    leave(room - each * length, first, bins)
                    rank, left, first, n = rank + each * bins, left - each * bins, first + bins, n - bins
            leave(room, first, n)
    return np.array(sorted(steps), np.int64).reshape(-1, 5).T


def packed_sequences(docs: DataFrame, tokenizer: str, end: int, size: int = 1024) -> DataFrame:
    """Training sequences: ``sequence_id``, ``doc_ids`` and ``input_ids`` in order, and ``n_tokens``."""
    # every id moves between tasks twice, so it takes two bytes if the vocabulary allows that
    width = 2 if max(end, len(encoder(tokenizer).edge) - 1) < 1 << 16 else 4
    placed = pack(saved(token_pieces(docs, tokenizer, end, size, width), "pieces"), size)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids", "length")))
    whole = placed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.frombuffer(b"".join(x for x in batch.column("ids").to_pylist()), f"<u{width}").astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(batch.column("n_tokens").to_numpy())]).astype(np.int32)
            yield batch.set_column(2, "input_ids", pa.ListArray.from_arrays(ends, pa.array(data)))

    joined = whole.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.expr("aggregate(parts.ids, binary(''), (a, b) -> concat(a, b))").alias("ids"), "n_tokens")
    return joined.mapInArrow(join, "sequence_id long, doc_ids array<long>, input_ids array<int>, n_tokens long")
