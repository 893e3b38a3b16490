"""A positional inverted index over whole documents, and the phrases of a test set that occur in them.

The index is a table with one row for each shard, a bounded piece of the corpus: its distinct words, and for
each word the places where it stands.  A phrase is looked up from its rarest word in the shard: each of
that word's places, less the word's offset in the phrase, is a possible start, and the next rarer words'
lists keep only the starts at which they agree.  So common words are looked up for few places only.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexfire.llm.tables import saved, text_bytes, text_slices
from hexfire.llm.words import word_hashes

SHARD_BYTES = 4 << 20
PART_PHRASES = 200_000

# Words are runs of ASCII digits, ASCII letters and all characters outside ASCII; other bytes separate them.
_TO_WORDS = np.arange(256, dtype=np.uint8)
_TO_WORDS[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 32


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text begins among them."""
    data, offsets = text_bytes(texts)
    words, rows, _ = word_hashes(_TO_WORDS[data], offsets)
    return words, np.searchsorted(rows, np.arange(len(texts) + 1))


def build_index(docs: DataFrame) -> DataFrame:
    """Stores the index of ``docs`` (``doc_id``, ``text``; other columns are ignored) and returns it.

    Every row of ``docs`` is a document of its own; a null text has no words.
    """
    layout = f"shard long, doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, doc_starts binary, words binary, word_starts binary, places binary"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, part in enumerate(text_slices(batches, "text", SHARD_BYTES)):
            words, doc_starts = words_of(part.column("text"))
            places = np.argsort(words, kind="stable")
            words = words[places]
            word_starts = np.flatnonzero(np.diff(words, prepend=~words[:1]))
            blobs = [doc_starts.astype(np.int64), words[word_starts], np.append(word_starts, len(words)).astype(np.int64), places.astype(np.uint32)]
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc_id"))
            key = TaskContext.get().partitionId() << 32 | n
            yield pa.RecordBatch.from_arrays(
                [pa.array([key]), ids, *[pa.array([x.tobytes()], pa.binary()) for x in blobs]],
                ["shard", "doc_ids", "doc_starts", "words", "word_starts", "places"],
            )

    return saved(docs.select("doc_id", "text").mapInArrow(run, layout), "phrase-index")


class Shard:
    """One row of the index."""

    def __init__(self, row: dict[str, pa.Scalar]):
        kinds = {"doc_starts": np.int64, "words": np.uint64, "word_starts": np.int64, "places": np.uint32}
        self.doc_starts, self.words, self.word_starts, places = (np.frombuffer(row[c].as_buffer(), t) for c, t in kinds.items())
        self.places = places.astype(np.int64)
        self.size = len(places)
        # every posting as one number, in order: word * size + place
        self.postings = np.repeat(np.arange(len(self.words)), np.diff(self.word_starts)) * self.size + self.places

    def rarest_first(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases all of whose words occur, each with its words and their offsets by rising frequency."""
        if not self.size:
            phrases, lengths = phrases[:0], lengths[:0]
        word = np.minimum(np.searchsorted(self.words, phrases), len(self.words) - 1)
        unused = np.arange(phrases.shape[1]) >= lengths[:, None]
        there = np.flatnonzero(((self.words[word] == phrases) | unused).all(1))
        often = np.where(unused, self.size + 1, np.diff(self.word_starts)[word])[there]
        order = np.argsort(often, axis=1, kind="stable")
        return there, np.take_along_axis(word[there], order, 1), order

    def starting_points(self, there: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of the rarest word of each phrase: the phrase's row in ``there``, and the place."""
        first = self.word_starts[word[:, 0]]
        size = self.word_starts[word[:, 0] + 1] - first
        upto = np.cumsum(size)
        return np.repeat(np.arange(len(there)), size), self.places[np.repeat(first - upto + size, size) + np.arange(size.sum())]

    def exact(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The phrase and the first place of every occurrence within one document."""
        there, word, offset = self.rarest_first(phrases, lengths)
        row, place = self.starting_points(there, word)
        start = place - offset[row, 0]
        length = lengths[there]
        stay = (start >= 0) & (start + length[row] <= self.size)
        for k in range(1, phrases.shape[1]):
            row, start = row[stay], start[stay]
            at = start + offset[row, k]
            wanted = word[row, k] * self.size + at
            found = np.minimum(np.searchsorted(self.postings, wanted), self.size - 1)
            stay = (k >= length[row]) | (self.postings[found] == wanted)
        row, start = row[stay], start[stay]
        inside = self.doc_of(start) == self.doc_of(start + length[row] - 1)
        return there[row[inside]], start[inside]

    def near(self, phrases: np.ndarray, lengths: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """The phrase and the rarest word's place wherever all its words lie within ``reach`` words of that
        place, in any order and in one document."""
        there, word, _ = self.rarest_first(phrases, lengths)
        row, place = self.starting_points(there, word)
        for k in range(1, phrases.shape[1]):
            doc = self.doc_of(place)
            low, high = np.maximum(place - reach, self.doc_starts[doc]), np.minimum(place + reach, self.doc_starts[doc + 1] - 1)
            base = word[row, k] * self.size
            found = np.minimum(np.searchsorted(self.postings, base + low), self.size - 1)
            stay = (k >= lengths[there][row]) | ((self.postings[found] >= base + low) & (self.postings[found] <= base + high))
            row, place = row[stay], place[stay]
        return there[row], place

    def doc_of(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, place, "right") - 1


def phrases_of(items: DataFrame, length: int) -> DataFrame:
    """Each run of ``length`` words of each item, or all its words if it has fewer: ``item_id`` and ``words``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SHARD_BYTES):
            words, starts = words_of(part.column("text"))
            for row, (first, last) in enumerate(itertools.pairwise(starts.tolist())):
                raw = words[first:last].tobytes()
                found = list({raw[i : i + 8 * length] for i in range(0, max(len(raw) - 8 * length + 1, min(len(raw), 1)), 8)})
                ids = part.column("item_id").take(pa.array([row] * len(found), pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], ["item_id", "words"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, words binary").distinct()


class PhraseSet(NamedTuple):
    """Distinct phrases as rows of word hashes, and the items that have each."""

    phrases: np.ndarray
    lengths: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray
    names: pa.Array

    def named(self, doc: np.ndarray, phrase: np.ndarray, docs: int) -> pa.Array:
        """For each of ``docs`` documents the names of the items whose phrases it holds."""
        doc, phrase = np.divmod(np.unique(doc * len(self.lengths) + phrase), max(len(self.lengths), 1))
        size = np.diff(self.item_starts)[phrase]
        at = np.repeat(self.item_starts[phrase] - np.cumsum(size) + size, size) + np.arange(size.sum())
        doc, item = np.divmod(np.unique(np.repeat(doc, size) * len(self.names) + self.items[at]), max(len(self.names), 1))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(docs + 1)), pa.int32()), self.names.take(pa.array(item)))


def _phrase_set(rows: pa.Table, length: int) -> PhraseSet:
    words = rows.column("words").combine_chunks().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    lengths = np.array([len(w) // 8 for w in distinct], np.int64)
    phrases = np.frombuffer(b"".join(w.ljust(8 * length, b"\0") for w in distinct), np.uint64).reshape(-1, length)
    names = rows.column("item_id").combine_chunks().dictionary_encode()
    known = np.flatnonzero(names.is_valid().to_numpy(zero_copy_only=False))
    phrase, item = words.indices.to_numpy()[known], names.indices.take(pa.array(known)).to_numpy()
    order = np.argsort(phrase, kind="stable")
    return PhraseSet(phrases, lengths, np.searchsorted(phrase[order], np.arange(len(distinct) + 1)), item[order], names.dictionary)


def _spans(doc: np.ndarray, start: np.ndarray, stop: np.ndarray, first: np.ndarray) -> pa.Array:
    """The union of ranges of words in each document, counted from its first word."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], np.maximum.accumulate(stop[order])
    new = np.append(True, (start[1:] > stop[:-1]) | (doc[1:] != doc[:-1]))[: len(doc)]
    last = np.append(new[1:], True)[: len(doc)]
    doc = doc[new]
    ranges = pa.StructArray.from_arrays([pa.array(start[new] - first[doc]), pa.array(stop[last] - first[doc])], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(first))), pa.int32()), ranges)


def _found(index: DataFrame, tests: PhraseSet, reach: int) -> DataFrame:
    """What each document of the index holds of one part of the test phrases."""
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast(tests)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                shard, ids = Shard(row), row["doc_ids"].values
                phrase, start = shard.exact(tests.phrases, tests.lengths)
                close, place = shard.near(tests.phrases, tests.lengths, reach)
                doc, n = shard.doc_of(start), len(ids)
                columns = {
                    "shard": pa.array([row["shard"].as_py()] * n, pa.int64()),
                    "row": pa.array(np.arange(n)),
                    "doc_id": ids,
                    "n_words": pa.array(np.diff(shard.doc_starts)),
                    "spans": _spans(doc, start, start + tests.lengths[phrase], shard.doc_starts),
                    "items": tests.named(doc, phrase, n),
                    "near_items": tests.named(shard.doc_of(place), close, n),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    ids = index.schema["doc_ids"].dataType.elementType.simpleString()
    layout = f"shard long, row long, doc_id {ids}, n_words long, spans array<struct<start: long, stop: long>>, items array<string>, near_items array<string>"
    found = saved(index.mapInArrow(run, layout), "phrases-found")
    shared.unpersist()
    return found


def find_phrases(index: DataFrame, items: DataFrame, length: int = 10, reach: int = 15) -> DataFrame:
    """Which documents of the index hold phrases of the test set ``items`` (``item_id``, ``text``).

    The phrases of an item are its runs of ``length`` words; an item of fewer words is one phrase, and one
    without words has none.  One row for each document:

    * ``doc_id`` and ``n_words``;
    * ``spans``: the places of its words inside phrases, as sorted ranges from ``start`` up to ``stop``, and
      ``n_hit``, how many words these are;
    * ``items``: the ids, as sorted text, of the items with a phrase in it;
    * ``near_items``: the same for items that have a phrase whose words all lie within ``reach`` words of
      its rarest one, in any order.

    Items without an id mark words but are not listed.  Repeated rows of documents each get a row.

    Test phrases go to all tasks in parts of at most about ``PART_PHRASES``: a larger test set adds passes over
    the index, not memory.  Spans of different parts may overlap.
    """
    phrases = saved(phrases_of(items, length), "phrases")
    parts = max(1, -(-phrases.count() // PART_PHRASES))
    dealt = phrases.select(F.col("item_id").cast("string"), "words", F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)).alias("part"))
    found = [_found(index, _phrase_set(dealt.where(F.col("part") == n).toArrow(), length), reach) for n in range(parts)]
    together = {c: F.flatten(F.collect_list(c)) for c in ("spans", "items", "near_items")}
    merged = reduce(DataFrame.union, found).groupBy("shard", "row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(together["spans"]).alias("spans"),
        *[F.array_sort(F.array_distinct(together[c])).alias(c) for c in ("items", "near_items")],
    )

    def count(sofar: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["stop"] - F.greatest(sofar["upto"], span["start"]))
        return F.struct((sofar["n"] + more).alias("n"), F.greatest(sofar["upto"], span["stop"]).alias("upto"))

    zero = F.lit(0).cast("long")
    hit = F.aggregate("spans", F.struct(zero.alias("n"), zero.alias("upto")), count, lambda sofar: sofar["n"])
    return merged.select("doc_id", "n_words", hit.alias("n_hit"), "spans", "items", "near_items")
