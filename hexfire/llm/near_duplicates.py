"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Every document gets the smallest value of its word shingles under each of 48 hash functions.
Documents are posted under their coordinate-value pairs; two documents whose sets have the wanted
similarity agree on most coordinates, so

* pairs that only one set has are never posted, and a document that shares fewer than the match
  threshold is skipped altogether;
* of its shared pairs a document is posted only under the rarest ones, a prefix long enough that
  any partner above the threshold is met there, which keeps common phrases out of the lists;
* inside a list the collisions over all coordinates are counted, and documents above the
  threshold are put in one family.

Families hold every possible link.  Within them the full shingle sets are compared, and confirmed
links are joined into groups.  Equal sets are folded into one before posting, lists and families
of any size are cut into blocks that meet two by two, and only links that connect something new
leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.llm.components import components
from hexfire.llm.tables import forest, group_starts, in_block_pairs, saved, text_bytes, text_slices, whole_groups
from hexfire.llm.words import mix, shingle_sets
from hexfire.session import ensure_package

COORDINATES = 48
# A pair of similarity 0.85 agrees on fewer with a chance of 2e-6, one of 0.8 with 2e-4.
MATCHES = 28
BLOCK = 512
SLICE_BYTES = 4 << 20


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar word shingles.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id that the document reaches over links) and
    ``kept`` (whether it is that document).  Two documents are linked if
    ``100 * |A and B| >= percent * |A or B|`` for their sets of ``shingle`` successive words,
    lower-cased in A-Z.  A text with fewer words is one shingle.  A null, empty or blank text has
    none, links with nothing and is kept.  Rows that share a doc_id share their result; a row
    without doc_id is kept, without component.
    """
    ensure_package(docs.sparkSession)
    sets = saved(_signatures(docs.select("doc_id", "text"), shingle), "signatures")
    key = ["n_shingles", "sum_hash", "xor_hash"]
    some = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(some.groupBy(*key).agg(F.min("doc_id").alias("first_id"), F.any_value("tokens").alias("tokens")), "classes")

    families = components(_collisions(classes))
    links = _confirmed(docs, families, shingle, percent)
    groups = components(links)

    labelled = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(*key, F.coalesce("component", "first_id").alias("component_id"))
    out = sets.drop("tokens").join(saved(labelled, "groups"), key, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: size and two hashes of its shingle set, and a token for each coordinate's value."""
    seeds = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            values, bounds = shingle_sets(*text_bytes(part.column("text")), shingle)
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            starts = bounds[:-1][full]
            sums, xors = np.zeros((2, len(size)), np.uint64)
            tokens = np.zeros((len(full), COORDINATES), np.uint64)
            if len(full):
                sums[full] = np.add.reduceat(mix(values + np.uint64(1)), starts)
                xors[full] = np.bitwise_xor.reduceat(values, starts)
                for k, seed in enumerate(seeds):
                    low = np.minimum.reduceat((values ^ seed) * (seed | np.uint64(1)), starts)
                    tokens[:, k] = mix(low + seed)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum((size > 0) * COORDINATES)]).astype(np.int32), pa.array(tokens.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(sums.view(np.int64)), pa.array(xors.view(np.int64)), lists],
                ["doc_id", "n_shingles", "sum_hash", "xor_hash", "tokens"],
            )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, sum_hash long, xor_hash long, tokens array<long>")


def _collisions(classes: DataFrame) -> DataFrame:
    """Links that join all documents which agree on at least ``MATCHES`` coordinates."""
    posted = classes.select("first_id", F.explode("tokens").alias("token"))
    shared = saved(posted.groupBy("token").count().where("count > 1"), "shared_tokens")
    rarest = (
        posted.join(shared, "token")
        .groupBy("first_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared"))
        .where(F.size("shared") >= MATCHES)
        .select("first_id", F.slice("shared", F.lit(1), F.size("shared") - (MATCHES - 1)).alias("prefix"))
    )
    # one byte of each token is enough to count collisions: chance agreement only adds candidates
    marks = classes.select("first_id", F.transform("tokens", lambda t: t.bitwiseAND(255).cast("short")).alias("marks"))
    lists = rarest.join(marks, "first_id").select("first_id", "marks", F.explode("prefix").alias("p")).select("first_id", "marks", "p.token", "p.count")
    dealt = in_block_pairs(lists, "token", F.col("count"), "first_id", BLOCK).select("token", "low", "high", "first_id", "marks")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["token", "low", "high"]):
            ids = rows.column("first_id").to_numpy()
            marks = rows.column("marks").combine_chunks().flatten().to_numpy().astype(np.uint8).reshape(-1, COORDINATES)
            bounds = np.append(np.flatnonzero(group_starts(rows, ["token", "low", "high"])), len(ids))
            found: list[np.ndarray] = []
            for a, b in _pairs(bounds):
                same = (marks[a] == marks[b]).sum(1) >= MATCHES
                found.append(np.stack([a[same], b[same]]))
            yield _spanning(found, ids)

    return dealt.mapInArrow(count, "a long, b long").distinct()


def _pairs(bounds: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows inside each group, at most about ``most`` (or one row's) at a time."""
    size = np.diff(bounds)
    after = np.repeat(bounds[1:], size) - np.arange(bounds[-1]) - 1
    total = np.cumsum(after)
    start = 0
    while start < len(after):
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + most, "right")))
        n = after[start:stop]
        a = np.repeat(np.arange(start, stop), n)
        yield a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        start = stop


def _spanning(found: list[np.ndarray], ids: np.ndarray) -> pa.RecordBatch:
    """Links from each row to the first row of its component, by id."""
    a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    root = forest(a, b, len(ids))
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[root[linked]]), pa.array(ids[linked])], ["a", "b"])


def _confirmed(docs: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between documents of one family whose full shingle sets are similar enough."""
    families = saved(families, "families")
    sizes = saved(families.groupBy("component").count(), "family_sizes")
    members = saved(families.join(sizes, "component").withColumnRenamed("node", "doc_id"), "members")
    texts = docs.select("doc_id", "text").join(members, "doc_id")
    dealt = in_block_pairs(texts, "component", F.col("count"), "doc_id", BLOCK // 2).select("component", "low", "high", "doc_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["component", "low", "high"]
        for rows in whole_groups(batches, keys):
            ids = rows.column("doc_id").to_numpy()
            bounds = np.append(np.flatnonzero(group_starts(rows, keys)), len(ids))
            found = []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                sets, at = shingle_sets(*text_bytes(rows.column("text").slice(start, stop - start)), shingle)
                size = np.diff(at)
                common = _common(sets, np.repeat(np.arange(stop - start), size), stop - start)
                a, b = np.nonzero(np.triu(100 * common >= percent * (size[:, None] + size - common), 1))
                found.append(np.stack([a, b]) + start)
            yield _spanning(found, ids)

    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _common(values: np.ndarray, rows: np.ndarray, n: int, most: int = 4096) -> np.ndarray:
    """How many values each two of ``n`` sets share, from products of 0/1 matrices."""
    distinct, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    column, rows = place[column[keep]], rows[keep]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    common, width = np.zeros((n, n), np.int64), min(most, max(1, int(shared.sum())))
    for first in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(column, [first, first + width])
        holds = np.zeros((n, width), np.float32)
        holds[rows[lo:hi], column[lo:hi] - first] = 1
        common += (holds @ holds.T).astype(np.int64)
    return common
