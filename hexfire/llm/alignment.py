"""Which tokens of two vocabularies cover the same text, and how often each pair of ids does so.

A text with a space before it is the same byte string to a byte-level vocabulary A and to a SentencePiece
vocabulary B.  Both give matrices of tokens by bytes: ``A @ B.T`` has an entry for every two tokens that
overlap.  Bytes where tokens of both end cut a text into groups, and the product of the two matrices of
tokens by groups has an entry for every two tokens of one group.

Neither vocabulary has tokens that go on over a space after a word.  So a text's tokens, links and groups are
those of its words in order, and each worker works them out once for a word and then looks them up.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.llm.sparse import incidence, membership, product, transposed
from hexfire.llm.tables import saved, text_bytes, text_slices

MOST_WORDS = 300_000
TOGETHER = 200
LEARN_CHARS = 250_000
CHAPTER_BYTES = 4 << 20

COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts are cut: at their ends, and before a space that follows a visible ASCII character or a
    two-byte letter.  Other characters before a space may be white space themselves."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    space = data[1:] == 32
    cut[1:-1] |= space & (data[:-1] > 32) & (data[:-1] < 127)
    cut[2:-1] |= space[1:] & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    return np.flatnonzero(cut)


class Aligner:
    """Tokens and links of words, remembered for up to ``MOST_WORDS`` words."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_vocabulary)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        letters = byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, k in self.a.get_vocab().items():
            self.a_bytes[k] = bytes(letters[c] for c in token)
        ids = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in ((k, self.b.id_to_piece(k)) for k in ids)]
        self.space = self.b.piece_to_id("▁")
        self.a_size, self.b_size = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.names = np.array([str(k) for k in range(max(len(self.a_bytes), len(self.b_bytes)))], object)
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.numbers = np.zeros((0, len(COUNTS)), np.int64)
        self.whole = np.zeros(0, bool)
        self.pairs = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of all texts, and where each text begins among them."""
        if len(self.place) > MOST_WORDS:
            self.clear()
        space, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        data, offsets = text_bytes(pc.binary_join_element_wise(space, texts.cast(pa.large_string()).fill_null(""), none))
        bounds = word_bounds(data, offsets)
        cut = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        distinct = cut.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.place]
        while new:
            sizes = np.cumsum([len(w) for w in new])
            n = max(1, int(np.searchsorted(sizes, LEARN_CHARS, "right")))
            self._learn(new[:n])
            new = new[n:]
        at = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        return at[cut.indices.to_numpy()], np.searchsorted(bounds, offsets)

    def _encoded(self, texts: list[str]) -> Iterator[tuple[list[int], list[int], bool]]:
        """Ids of texts that begin with a space, and whether both vocabularies give back each text."""
        a = self.a.encode_batch_fast(texts, add_special_tokens=False)
        b = self.b.encode([t[1:] for t in texts], num_threads=1)
        for text, x, y in zip(texts, a, b):
            x, y, raw = x.ids, y or [self.space], text.encode()
            yield x, y, b"".join([self.a_bytes[k] for k in x]) == raw == b"".join([self.b_bytes[k] for k in y])

    def _learn(self, new: list[str]) -> None:
        """Encodes new words, many to a text unless they end in white space, and links their tokens."""
        joined = [list(part) for part in itertools.batched([w for w in new if not w[-1].isspace()], TOGETHER)]
        alone = [w for w in new if w[-1].isspace()]
        order, a, b, lost = [], [], [], []
        for part, (x, y, same) in zip(joined, self._encoded(["".join(part) for part in joined])):
            if same:
                order += part
                a += x
                b += y
            else:
                alone += part
        for word, (x, y, same) in zip(alone, self._encoded(alone)):
            if same:
                order.append(word)
                a += x
                b += y
            else:
                lost.append(word)
        self._link(np.array(a, np.int64), np.array(b, np.int64), np.cumsum([len(w.encode()) for w in order], dtype=np.int64))
        self.place.update(zip(itertools.chain(order, lost), itertools.count(len(self.place))))
        self.whole = np.concatenate([self.whole, np.ones(len(order), bool), np.zeros(len(lost), bool)])
        self.numbers = np.concatenate([self.numbers, np.zeros((len(lost), len(COUNTS)), np.int64)])
        self.starts = np.concatenate([self.starts, np.repeat(self.starts[-1:], len(lost))])
        self.groups += [b""] * len(lost)

    def _link(self, a: np.ndarray, b: np.ndarray, words: np.ndarray) -> None:
        """Links and groups of tokens that lie end to end over words with these ends."""
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        both = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(both, a_end), np.searchsorted(both, b_end)

        def per_word(ends: np.ndarray) -> np.ndarray:
            return np.bincount(np.searchsorted(words, ends), minlength=len(words))

        pairs, links, shared = [self.pairs], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for row, column, _ in product(incidence(self.a_size[a]), transposed(incidence(self.b_size[b]))):
            pairs.append(a[row] << 32 | b[column])
            links += per_word(a_end[row])
        for row, _, _ in product(membership(a_group, len(both)), transposed(membership(b_group, len(both)))):
            shared += per_word(a_end[row])
        self.pairs = np.concatenate(pairs)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(links)])
        self.numbers = np.concatenate([self.numbers, np.stack([per_word(a_end), per_word(b_end), per_word(both), links, shared], 1)])
        # all tokens in the order of "a1,a2|b1;a3|b2,b3;": by group, A before B
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        ids, side, end = np.concatenate([a, b])[order], side[order], np.concatenate([a_end, b_end])[order]
        sign = np.where(np.append(side[1:] == side[:-1], False)[: len(side)], ",", np.where(side % 2, ";", "|")).astype(object)
        text = "".join((self.names[ids] + sign).tolist()).encode()
        size = 2 + sum((ids >= 10**k).astype(np.int64) for k in range(1, 7))
        word = np.searchsorted(words, end)
        stops = np.cumsum(np.bincount(word, size, len(words)).astype(np.int64)).tolist()
        self.groups += [text[i:j] for i, j in itertools.pairwise([0, *stops])]


@functools.cache
def aligner(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    """One for each pair of vocabularies in a worker."""
    return Aligner(byte_vocabulary, piece_vocabulary)


def _lists(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _spread(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of the given rows, and the bounds of each row among them."""
    size = starts[rows + 1] - starts[rows]
    upto = np.concatenate([[0], np.cumsum(size)])
    return np.repeat(starts[rows] - upto[:-1], size) + np.arange(upto[-1]), upto


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, 0)])[starts], axis=0)


def align(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and every row gives one row:

    * ``n_a``, ``n_b``: tokens of the byte-level vocabulary over a space and the text, and of the
      SentencePiece vocabulary over the text (it adds the space itself);
    * ``n_groups``: parts between bytes at which tokens of both end;
    * ``n_links``: pairs of an A and a B token that overlap; ``n_group_links``: pairs in one group;
    * ``n_best``: links whose pair of ids is linked more often, over all documents, than any other pair
      with its B id, or as often;
    * ``count_sum``: the sum, over the links, of how often their pair of ids is linked in all documents;
    * ``groups``: SHA-256 of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that B does not give back unchanged, have no tokens: zeros and ''.

    Texts are handled in chapters of bounded size.  Pairs are counted within a chapter, then over all, and
    only a chapter's distinct pairs travel, so a pair that every text has is no hot key.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = {"doc_id": id_type, **dict.fromkeys(COUNTS, "long"), "groups": "string"}
    row = ", ".join(f"{name}: {kind}" for name, kind in fields.items())
    layout = f"chapter long, docs array<struct<{row}>>, words binary, word_starts binary, links binary, link_starts binary, pairs array<long>, counts array<long>"

    def chapters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(byte_vocabulary, piece_vocabulary)
        for n, part in enumerate(text_slices(batches, "text", CHAPTER_BYTES)):
            words, starts = known.words(part.column("text"))
            good = (_sums((~known.whole[words]).astype(np.int64), starts) == 0) & (pc.binary_length(part.column("text")).fill_null(0).to_numpy() > 0)
            words = words[np.repeat(good, np.diff(starts))]
            starts = np.concatenate([[0], np.cumsum(np.diff(starts) * good)])
            texts = list(map(known.groups.__getitem__, words.tolist()))
            groups = [hashlib.sha256(b"".join(texts[i:j])[:-1]).hexdigest() if i < j else "" for i, j in itertools.pairwise(starts.tolist())]
            numbers = _sums(known.numbers[words], starts)
            own, word, often = np.unique(words, return_inverse=True, return_counts=True)
            places, link_starts = _spread(known.starts, own)
            pairs, link = np.unique(known.pairs[places], return_inverse=True)
            counts = np.bincount(link, np.repeat(often, np.diff(link_starts)), len(pairs)).astype(np.int64)
            rows = pa.StructArray.from_arrays([part.column("doc_id"), *map(pa.array, numbers.T.copy()), pa.array(groups, pa.string())], ["doc_id", *COUNTS, "groups"])
            blobs = [word.astype(np.uint32), starts, link.astype(np.uint32), link_starts]
            key = TaskContext.get().partitionId() << 32 | n
            yield pa.RecordBatch.from_arrays(
                [pa.array([key]), _lists(rows), *[pa.array([x.tobytes()], pa.binary()) for x in blobs], _lists(pa.array(pairs)), _lists(pa.array(counts))],
                ["chapter", "docs", "words", "word_starts", "links", "link_starts", "pairs", "counts"],
            )

    stored = saved(docs.select("doc_id", "text").mapInArrow(chapters, layout), "chapters")
    own = stored.select(F.col("chapter").alias("chapter"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "own")).select("chapter", "place", F.col("own.pairs").alias("pair"), F.col("own.counts").alias("n"))
    totals = saved(own.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1)), "pair-counts")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    looked_up = own.select("chapter", "place", "pair").join(judged, "pair").select("chapter", "place", "total", "best")

    def finish(chapter: pa.Table, counted: pa.Table) -> pa.Table:
        row = {c: chapter.column(c)[0] for c in chapter.column_names}
        word, starts, link, link_starts = (np.frombuffer(row[c].as_buffer(), t) for c, t in (("words", np.uint32), ("word_starts", np.int64), ("links", np.uint32), ("link_starts", np.int64)))
        found = np.zeros((counted.num_rows, 2), np.int64)
        found[counted.column("place").to_numpy()] = np.stack([counted.column("best").to_numpy(), counted.column("total").to_numpy()], 1)
        sums = _sums(_sums(found[link], link_starts)[word], starts)
        docs = row["docs"].values
        return pa.Table.from_arrays([*docs.flatten(), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy())], [*[f.name for f in docs.type], "n_best", "count_sum"])

    return stored.drop("pairs", "counts").groupBy("chapter").cogroup(looked_up.groupBy("chapter")).applyInArrow(finish, ", ".join(f"{name} {kind}" for name, kind in (fields | {"n_best": "long", "count_sum": "long"}).items()))
