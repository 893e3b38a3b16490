"""Removes byte strings that an earlier document has too, with suffix arrays.

Documents are laid end to end in shards of bounded size.  Each shard sorts its suffixes; successive
suffixes with a long enough common prefix are one repeated string, whose first document is known
within the shard at once.  Strings of other shards are found by merges over ranges of hashes, in which
a binary search of each shard's sorted run in the merged one tells what the others have:

* Every window of the wanted length holds a smallest gram.  The first merge finds the grams that several
  shards have.  They are few, and only windows around them can occur elsewhere.  Grams have 16 bytes, or 48
  if windows are long: common phrases make up most of the shorter ones, more so the larger the corpus is.
* Neighbouring windows with one smallest gram form a segment.  Each shard sends its distinct segments
  around shared grams with their first document, and gets back which of their windows begin in an
  earlier document of another shard.

The windows of a gram that very many shards have are sent one by one, spread by their own hash, so a
passage that a third of all documents hold does not gather its surroundings in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from hexfire.llm.suffix_array import shares, suffix_array, words_at
from hexfire.llm.tables import group_starts, saved, text_bytes, text_slices, whole_groups
from hexfire.llm.words import mix
from hexfire.session import ensure_package

SHARD_BYTES = 2 << 20
RANGE_BYTES = 4 << 20
MANY_SHARDS = 1000
GRAM = 16
LONG = 6 * GRAM  # windows from this length on have grams of three times the size
CACHED = 1 << 15  # positions hashed at a time, so that a core's cache holds them
NO_ID = np.iinfo(np.int64).max


def remove_repeated_text(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cuts every byte covered by a string of ``length`` bytes that also starts in an earlier document.

    ``docs`` needs ``doc_id`` (long) and ``text``; earlier means a smaller doc_id.  Strings are judged
    on the input and never cross documents.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept`` (binary: what is left) and ``row`` (the other columns, as a
    struct, so that their names cannot clash).  A null text is empty.  Rows that share a doc_id do
    not cut each other; a row without doc_id comes after all others.  ``length`` is 17 at least.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM}")
    spark = docs.sparkSession
    ensure_package(spark)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    packed = saved(_shards(docs.select("doc_id", "text", F.struct(*others, F.lit(0).alias("_")).alias("row"))), "shards")
    total = packed.agg(F.sum("size")).first()[0] or 0
    ranges = total // RANGE_BYTES + 1

    grams = packed.select("shard", "ends", "bytes").mapInArrow(_gram_runs(length, ranges), "range long, shard long, keys binary")
    shared = saved(_dealt(grams).mapInArrow(_shared_grams(MANY_SHARDS), "shard long, range long, shared binary, common binary"), "grams")
    by_shard = shared.groupBy("shard").agg(F.collect_list(F.struct("range", "shared", "common")).alias("grams"))
    shards = packed.join(by_shard, "shard", "left")
    # both uses of ``shards`` read all its columns, so that Spark shuffles the texts once for both
    segments = shards.mapInArrow(_segment_runs(length, ranges), "range long, shard long, sizes binary, docs binary, text binary")
    earlier = _dealt(segments).mapInArrow(_earlier_windows(length), "shard long, range long, windows binary")
    found = earlier.groupBy("shard").agg(F.collect_list(F.struct("range", "windows")).alias("found"))
    schema = StructType([StructField(c, LongType()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType()), StructField("row", packed.schema["rows"].dataType.elementType)])
    return shards.join(found, "shard", "left").mapInArrow(_cut(length, ranges), schema)


def _dealt(runs: DataFrame) -> DataFrame:
    return runs.repartition("range").sortWithinPartitions("range")


def _shards(docs: DataFrame) -> DataFrame:
    """Documents laid end to end: ``ids``, ``ends`` (offsets), compressed ``bytes``, their ``size``, and the rest of their ``rows``."""
    schema = StructType(
        [StructField("shard", LongType()), StructField("ids", ArrayType(LongType())), StructField("ends", ArrayType(LongType())), StructField("size", LongType())]
        + [StructField("bytes", BinaryType()), StructField("rows", ArrayType(docs.schema["row"].dataType))]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, part in enumerate(text_slices(batches, "text", SHARD_BYTES)):
            data, offsets = text_bytes(part.column("text"))
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            small = pa.compress(data.tobytes(), "zstd", asbytes=True)
            columns = [pa.array([first + k]), whole(part.column("doc_id")), whole(pa.array(offsets)), pa.array([len(data)]), pa.array([small], pa.binary()), whole(part.column("row"))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(pack, schema)


@dataclass
class Shard:
    """A shard's text, and its windows of ``length`` bytes within one document in runs with one smallest gram."""

    row: pa.RecordBatch
    length: int
    ranges: int

    def __post_init__(self):
        self.id = self.row.column("shard")[0].as_py()
        self.offsets = self.row.column("ends").flatten().to_numpy()
        self.data = np.frombuffer(pa.decompress(self.row.column("bytes")[0].as_py(), int(self.offsets[-1]), "zstd"), np.uint8)
        room = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(len(self.data))
        self.inside = room >= self.length

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and stops of the runs, and the range and low half of each one's gram in one number."""
        low = _smallest_grams(self.data, self.length)
        edge = np.ones(len(low) + 1, bool)
        edge[1:-1] = (low[1:] != low[:-1]) | (self.inside[1:] != self.inside[:-1])
        edges = np.flatnonzero(edge)
        starts, stops = edges[:-1], edges[1:]
        own = self.inside[starts] if len(starts) else np.zeros(0, bool)
        starts, stops = starts[own], stops[own]
        gram = low[starts]
        return starts, stops, _code(gram >> np.uint64(32), gram, self.ranges)

    def sent(self) -> tuple[np.ndarray, ...]:
        """The windows that other shards may have.

        Starts and stops of all segments in question, for each the place of its text among the distinct
        ones, and of these, ordered by range: range, a position, number of windows and first document.
        """
        lists = self.row.column("grams")[0].as_py() or []
        find = lambda name, codes: _has(np.sort(np.concatenate([np.zeros(0, np.uint64)] + [_code(np.uint64(x["range"]), np.frombuffer(x[name], np.uint32), self.ranges) for x in lists])), codes)
        starts, stops, codes = self.segments()
        shared = find("shared", codes)
        starts, stops, codes = starts[shared], stops[shared], codes[shared]
        single = find("common", codes)
        each = np.where(single, stops - starts, 1)
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        single = np.repeat(single, each)
        starts = np.repeat(starts, each) + nth
        stops = np.where(single, starts + 1, np.repeat(stops, each))
        words = mix(words_at(self.data, "<u8"))
        first = _fingerprints(words, starts, self.length)
        place = np.where(single, first % np.uint64(self.ranges), np.repeat(codes >> np.uint64(32), each)).astype(np.int64)
        text = mix(first + mix(_fingerprints(words, stops - 1, self.length) + (stops - starts).astype(np.uint64)))
        doc = _ids(self.row)[np.searchsorted(self.offsets, starts, "right") - 1]
        order = np.lexsort((doc, text, place))
        new = np.ones(len(order), bool)
        new[1:] = (text[order][1:] != text[order][:-1]) | (place[order][1:] != place[order][:-1])
        which = np.zeros(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        one = order[new]
        return starts, stops, which, place[one], starts[one], (stops - starts)[one], doc[one]


def _each_shard(batches: Iterator[pa.RecordBatch], length: int, ranges: int) -> Iterator[Shard]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Shard(batch.slice(k, 1), length, ranges)


def _code(place: np.ndarray, gram: np.ndarray, ranges: int) -> np.ndarray:
    return (place % np.uint64(ranges) << np.uint64(32)) | (gram & np.uint64(0xFFFFFFFF))


def _ids(row: pa.RecordBatch) -> np.ndarray:
    return row.column("ids").flatten().fill_null(NO_ID).to_numpy()


def _has(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def _smallest_grams(data: np.ndarray, length: int) -> np.ndarray:
    """For each position the smallest hashed gram within the ``length`` bytes from there on."""
    out = np.zeros(len(data), np.uint64)
    for start in range(0, len(data), CACHED):
        part = _smallest_of(data[start : start + CACHED + length], length)[:CACHED]
        out[start : start + len(part)] = part
    return out


def _smallest_of(data: np.ndarray, length: int) -> np.ndarray:
    low = words_at(data, "<u8")
    low *= np.uint64(0x9E3779B97F4A7C15)
    low[: max(len(low) - 8, 0)] ^= (low[8:] >> np.uint64(29)) + low[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    low = mix(low)
    span, wanted = 1, length - GRAM + 1
    if length >= LONG:
        short, wanted = low.copy(), wanted - 2 * GRAM
        for n in (1, 2):
            low[: max(len(low) - n * GRAM, 0)] += short[n * GRAM :] * np.uint64(2 * n + 1)
        low = mix(low)
    while span < wanted:
        step = min(span, wanted - span)
        low[: max(len(low) - step, 0)] = np.minimum(low[: max(len(low) - step, 0)], low[step:])
        span += step
    return low


def _fingerprints(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position in ``at`` on; ``words`` are the mixed words at all positions."""
    out = np.zeros(len(at), np.uint64)
    for k, skip in enumerate([*range(0, length - 8, 8), length - 8]):
        out += words[at + skip] * (mix(np.array([k + 1], np.uint64)) | np.uint64(1))
    return mix(out)


def _bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end."""
    return np.append(np.flatnonzero(np.diff(sorted_values, prepend=-1)), len(sorted_values))


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each run of the given size."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _gram_runs(length: int, ranges: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _each_shard(batches, length, ranges):
            codes = np.unique(shard.segments()[2])
            place = (codes >> np.uint64(32)).astype(np.int64)
            keys, bounds = codes.astype(np.uint32), _bounds(place)
            parts = [keys[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(place[bounds[:-1]]), pa.array(np.full(len(parts), shard.id)), pa.array(parts, pa.binary())], ["range", "shard", "keys"])

    return runs


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for rows in whole_groups(batches, ["range"]):
        bounds = np.append(np.flatnonzero(group_starts(rows, ["range"])), rows.num_rows)
        for start, stop in zip(bounds, bounds[1:]):
            yield rows.slice(start, stop - start).combine_chunks()


def _answers(group: pa.Table, **columns: list[bytes]) -> pa.RecordBatch:
    values = [pa.array(v, pa.binary()) for v in columns.values()]
    out = pa.RecordBatch.from_arrays([group.column(c).combine_chunks() for c in ("shard", "range")] + values, ["shard", "range", *columns])
    return out.filter(pa.array([bool(v) for v in next(iter(columns.values()))], pa.bool_()))


def _shared_grams(many: int):
    """Tells each shard which of its grams another shard has, and which of them over ``many`` shards have."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            runs = [np.frombuffer(x, np.uint32) for x in group.column("keys").to_pylist()]
            keys, count = np.unique(np.concatenate(runs), return_counts=True)
            counts = [count[np.searchsorted(keys, r)] for r in runs]
            yield _answers(group, shared=[r[c > 1].tobytes() for r, c in zip(runs, counts)], common=[r[c > many].tobytes() for r, c in zip(runs, counts)])

    return merge


def _segment_runs(length: int, ranges: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _each_shard(batches, length, ranges):
            _, _, _, place, starts, windows, docs = shard.sent()
            bounds = _bounds(place)
            text = lambda a, b: shard.data[_spread(starts[a:b], windows[a:b] + length - 1)].tobytes()
            cut = zip(*((windows[a:b].astype(np.uint32).tobytes(), docs[a:b].tobytes(), text(a, b)) for a, b in zip(bounds, bounds[1:])))
            columns = [pa.array(c, pa.binary()) for c in cut] or [pa.array([], pa.binary())] * 3
            yield pa.RecordBatch.from_arrays([pa.array(place[bounds[:-1]]), pa.array(np.full(len(bounds) - 1, shard.id)), *columns], ["range", "shard", "sizes", "docs", "text"])

    return runs


def _earlier_windows(length: int):
    """Tells each shard, with a bit for each window it sent, which begin in an earlier document elsewhere."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            column = lambda name, kind: [np.frombuffer(x, kind) for x in group.column(name).to_pylist()]
            sizes = [s.astype(np.int64) for s in column("sizes", np.uint32)]
            every = np.concatenate(sizes)
            lengths = every + length - 1
            words = mix(words_at(np.concatenate(column("text", np.uint8)), "<u8"))
            keys = _fingerprints(words, _spread(np.cumsum(lengths) - lengths, every), length)
            docs = np.repeat(np.concatenate(column("docs", np.int64)), every)
            order = np.argsort(keys)
            merged = keys[order]
            starts = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
            first = np.minimum.reduceat(docs[order], starts)
            earlier = first[np.searchsorted(merged[starts], keys)] < docs
            ends = np.cumsum([s.sum() for s in sizes])
            bits = [earlier[e - s.sum() : e] for s, e in zip(sizes, ends)]
            yield _answers(group, windows=[np.packbits(b).tobytes() if b.any() else b"" for b in bits])

    return merge


def _cut(length: int, ranges: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _each_shard(batches, length, ranges):
            repeated = _known_here(shard)
            found = shard.row.column("found")[0].as_py()
            if found:
                repeated |= _known_elsewhere(shard, {x["range"]: x["windows"] for x in found})
            yield _without(shard, repeated)

    return cut


def _known_here(shard: Shard) -> np.ndarray:
    """Windows that an earlier document of the same shard has, from its suffix array."""
    if not shard.inside.any():
        return shard.inside
    doc = np.repeat(_ids(shard.row), np.diff(shard.offsets))
    order, parted = suffix_array(shard.data, shard.length)
    starts = np.flatnonzero(~shares(shard.data, order, parted, shard.length)[order])
    first = np.minimum.reduceat(np.where(shard.inside, doc, NO_ID)[order], starts)
    known = np.zeros(len(doc), bool)
    known[order] = np.repeat(first, np.diff(np.append(starts, len(order)))) < doc[order]
    return known & shard.inside


def _known_elsewhere(shard: Shard, found: dict[int, bytes]) -> np.ndarray:
    """Windows that an earlier document of another shard has, from the bits that came back."""
    starts, stops, which, place, _, windows, _ = shard.sent()
    upto = np.concatenate([[0], np.cumsum(windows)])
    flags = np.zeros(upto[-1], bool)
    bounds = _bounds(place)
    for a, b in zip(bounds, bounds[1:]):
        if bits := found.get(int(place[a])):
            flags[upto[a] : upto[b]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=int(upto[b] - upto[a]))
    known = np.zeros(len(shard.data), bool)
    known[_spread(starts, stops - starts)] = flags[_spread(upto[which], stops - starts)]
    return known


def _without(shard: Shard, repeated: np.ndarray) -> pa.RecordBatch:
    """The documents of a shard without the bytes that the repeated windows cover."""
    data, offsets = shard.data, shard.offsets
    edges = np.zeros(len(data) + 1, np.int64)
    edges[:-1] += repeated
    edges[shard.length :] -= repeated[: max(len(data) + 1 - shard.length, 0)]
    gone = np.cumsum(edges[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = gone[first]
    upto = lambda flags: np.concatenate([[0], np.cumsum(flags)])[offsets]
    kept = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(upto(~gone).astype(np.int32)), pa.py_buffer(data[~gone])])
    counts = [pa.array(np.diff(x)) for x in (offsets, upto(gone), upto(begins))]
    return pa.RecordBatch.from_arrays([shard.row.column("ids").flatten(), *counts, kept, shard.row.column("rows").flatten()], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "row"])
