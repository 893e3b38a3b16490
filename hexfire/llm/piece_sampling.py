"""Distinct random segmentations of whole texts with a SentencePiece vocabulary.

A text's pieces form a lattice; a path is as likely as the product of its pieces' probabilities.  A
backward pass gives every position the total of all paths from there.  Samples without replacement
are the paths with the highest log-probability plus Gumbel noise, found best first, as in an A* search:
the first path is drawn freely; at each of its steps, all paths that leave it there form a branch, whose
highest perturbed value is drawn from the branch's total, below that of the path.  The branch with the
highest value holds the next sample, and is split in the same way.

No piece crosses the start of a word, so the lattice is built once for each distinct word.  Noise
depends only on the document's id, its place in the text and the sample, never on other documents.

The vocabulary was made by merges and has ranks, not probabilities.  A piece of rank r has a share in
proportion to 1 / (r + 10); bytes, which spell characters without a piece, rank last.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexfire.llm.tables import text_slices
from hexfire.llm.words import mix
from hexfire.session import ensure_package

SLICE_BYTES = 1 << 20
LONGEST = 16
SPACE = ord("▁")  # stands for a space in pieces
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Pieces:
    """A vocabulary with hashes of its pieces, so that many substrings are looked up at once."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        own = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        own = [i for i in own if len(self.model.id_to_piece(i)) <= LONGEST]
        rank = np.minimum([-self.model.get_score(i) for i in own], len(ids))
        share = 1 / (rank + 10)
        byte = 1 / (len(ids) + 10)
        total = share.sum() + 256 * byte
        text = [np.array(list(map(ord, self.model.id_to_piece(i))), np.uint64) for i in own]
        hashes = np.array([mix(((t + np.uint64(1)) * _powers(_BASE, len(t))).sum(keepdims=True))[0] for t in text])
        order = np.argsort(hashes)
        self.hashes, self.ids, self.logs = hashes[order], np.array(own)[order], np.log(share / total)[order]
        self.leading = np.zeros(1 << 20, bool)  # the first 20 bits of all hashes, which rule out most substrings
        self.leading[self.hashes >> np.uint64(44)] = True
        self.byte_log = float(np.log(byte / total))
        self.first_byte = self.model.piece_to_id("<0x00>")


@functools.cache
def pieces(path: str) -> Pieces:
    return Pieces(path)


class Lattice:
    """All paths through the distinct words of some texts."""

    def __init__(self, vocabulary: Pieces, texts: list[str]):
        codes = [np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in texts]
        size = np.array([len(c) for c in codes], np.int64)
        code = np.concatenate([np.zeros(0, np.uint32), *codes])
        new = np.zeros(len(code), bool)
        new[(np.cumsum(size) - size)[size > 0]] = True
        new[1:] |= (code[1:] == SPACE) & (code[:-1] != SPACE)
        starts = np.flatnonzero(new)
        length = np.diff(np.append(starts, len(code)))
        self.doc = np.searchsorted(np.cumsum(size), starts, "right")
        terms = (code.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(code))
        word = np.add.reduceat(terms, starts) * _powers(_INVERSE, len(code))[starts] if len(starts) else np.zeros(0, np.uint64)
        _, first, self.word = np.unique(word, return_index=True, return_inverse=True)
        # each distinct word once, followed by one place for its end
        size = length[first] + 1
        self.start = np.cumsum(size) - size
        n = int(size.sum())
        left = np.repeat(self.start + size, size) - np.arange(n) - 1
        self.end = left == 0
        at = np.minimum(np.repeat(starts[first] - self.start, size) + np.arange(n), max(len(code) - 1, 0))
        self.code = np.where(self.end, 0, code[at] if len(code) else 0)
        self._edges(vocabulary, left)

    def _edges(self, vocabulary: Pieces, left: np.ndarray) -> None:
        n = len(left)
        upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.code.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), dtype=np.uint64)])
        back = _powers(_INVERSE, n)
        logs, self.ids = np.full((n, LONGEST), -np.inf), np.full((n, LONGEST), -1, np.int32)
        for k in range(1, LONGEST + 1):
            at = np.flatnonzero(left >= k)
            value = mix((upto[at + k] - upto[at]) * back[at])
            likely = vocabulary.leading[value >> np.uint64(44)]
            at, value = at[likely], value[likely]
            place = np.minimum(np.searchsorted(vocabulary.hashes, value), len(vocabulary.hashes) - 1)
            there = vocabulary.hashes[place] == value
            logs[at[there], k - 1], self.ids[at[there], k - 1] = vocabulary.logs[place[there]], vocabulary.ids[place[there]]
        spelt = np.flatnonzero((self.ids[:, 0] < 0) & ~self.end)
        code = self.code[spelt]
        logs[spelt, 0] = vocabulary.byte_log * (1 + (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF))
        total = np.zeros(n + LONGEST)
        order = np.argsort(left, kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2))
        self.logs, self.chance = logs, np.zeros_like(logs)  # of each piece, given that a path comes by here
        for to_end, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
            at, width = order[a:b], min(to_end, LONGEST)
            ways = logs[at, :width] + total[at[:, None] + np.arange(1, width + 1)]
            top = ways.max(1, keepdims=True)
            chance = np.exp(ways - top)
            whole = chance.sum(1, keepdims=True)
            total[at] = (top + np.log(whole))[:, 0]
            logs[at, :width] = ways - total[at][:, None]
            self.chance[at, :width] = chance / whole
        self.upto = np.cumsum(self.chance, 1)

    def walk(self, words: np.ndarray, at: np.ndarray, noise) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Free draws from places ``at`` in ``words`` to their ends: word, place and length of each piece."""
        out = [(words[:0], at[:0], at[:0])]
        while True:
            on = ~self.end[at]
            words, at = words[on], at[on]
            if not len(at):
                return tuple(map(np.concatenate, zip(*out)))
            size = self.draw(self.upto[at], noise(words, at))
            out.append((words, at, size))
            at = at + size

    def draw(self, upto: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Lengths of pieces, from the summed chances of all lengths up to each."""
        return (upto <= (uniform * upto[:, -1])[:, None]).sum(1).clip(0, LONGEST - 1) + 1


def _segment(vocabulary: Pieces, texts: list[str], seeds: np.ndarray, k: int) -> Iterator[tuple]:
    """Rows of document, rank, log-probability, inclusion and ids."""
    lattice = Lattice(vocabulary, texts)
    n = len(texts)
    first_word = np.searchsorted(lattice.doc, np.arange(n + 1))

    def uniform(words: np.ndarray, at: np.ndarray, sample: int, use: int) -> np.ndarray:
        doc = lattice.doc[words]
        place = ((words - first_word[doc]) << 24) + at - lattice.start[lattice.word[words]]
        return (mix(mix(place.astype(np.uint64) + seeds[doc]) + np.uint64(4 * sample + use + 1)) >> np.uint64(11)) / float(1 << 53) + 1e-17

    place_of = lambda words, at: (words << 24) + at - lattice.start[lattice.word[words]]
    every = np.arange(len(lattice.word))
    value = -np.log(-np.log((mix(seeds) >> np.uint64(11)) / float(1 << 53) + 1e-17))
    path = lattice.walk(every, lattice.start[lattice.word], lambda w, a: uniform(w, a, 0, 0))
    paths, branches = [], [[] for _ in range(n)]
    barred: dict[int, tuple[int, ...]] = {}  # by document: lengths already taken where its newest path branched off
    branched = np.full(n, -1)
    for sample in range(k):
        words, at, size = path
        order = np.argsort(place_of(words, at), kind="stable")
        words, at, size = words[order], at[order], size[order]
        place, doc = place_of(words, at), lattice.doc[words]
        logs = lattice.logs[at, size - 1]
        bounds = np.searchsorted(doc, np.arange(n + 1))
        upto = np.concatenate([[0], np.cumsum(logs)])
        before = upto[:-1] - upto[bounds[:-1]][doc]
        taken = lattice.chance[at, size - 1].copy()
        for d, lengths in barred.items():
            i = bounds[d] + int(np.searchsorted(place[bounds[d] : bounds[d + 1]], branched[d]))
            taken[i] = lattice.chance[at[i], np.array(lengths) - 1].sum()
        rest = before + np.log(np.maximum(1 - taken, 1e-300))
        # the highest perturbed value of each branch, drawn below that of the path it leaves
        drawn = rest - np.log(np.exp(np.minimum(rest - value[doc], 700)) - np.log(uniform(words, at, sample, 1)))
        drawn[(1 - taken < 1e-12) | (place < branched[doc])] = -np.inf
        paths.append((place, words, at, size))
        good = np.flatnonzero(drawn > -np.inf)
        good = good[np.lexsort((-drawn[good], doc[good]))]
        nth = np.arange(len(good)) - np.searchsorted(doc[good], doc[good])
        for i in good[nth <= k - sample]:
            lengths = barred.get(int(doc[i]), ()) if place[i] == branched[doc[i]] else (int(size[i]),)
            branches[doc[i]].append((drawn[i], sample, int(place[i]), int(words[i]), int(at[i]), lengths, before[i]))
        total = upto[bounds[1:]] - upto[bounds[:-1]]
        present = np.isfinite(value)
        yield sample, present, total, bounds, lattice.ids[at, size - 1], lattice.code[at], value.copy()

        chosen = [max(b) if b else None for b in branches]
        for b, c in zip(branches, chosen):
            if c:
                b.remove(c)
        value = np.array([c[0] if c else -np.inf for c in chosen])
        live = [d for d in range(n) if chosen[d]]
        barred, branched = {}, np.full(n, -1)
        parts = []
        if live:
            words, at = (np.array([chosen[d][j] for d in live]) for j in (3, 4))
            chance = lattice.chance[at].copy()
            for row, d in enumerate(live):
                chance[row, np.array(chosen[d][5]) - 1] = 0
            size = lattice.draw(np.cumsum(chance, 1), uniform(words, at, sample + 1, 2))
            for d, length in zip(live, size):
                barred[d], branched[d] = (*chosen[d][5], int(length)), chosen[d][2]
            parts.append((words, at, size))
            parts.append(lattice.walk(words, at + size, lambda w, a: uniform(w, a, sample + 1, 0)))
            later = np.concatenate([np.arange(w + 1, first_word[d + 1]) for w, d in zip(words, live)])
            parts.append(lattice.walk(later, lattice.start[lattice.word[later]], lambda w, a: uniform(w, a, sample + 1, 0)))
            source = np.array([c[1] if c else -1 for c in chosen])
            for s, (place, words, at, size) in enumerate(paths):
                doc = lattice.doc[words]
                same = (source[doc] == s) & (place < branched[doc])
                parts.append((words[same], at[same], size[same]))
        path = tuple(map(np.concatenate, zip(*parts))) if parts else (every[:0],) * 3
    yield k, np.isfinite(value), None, None, None, None, value


def sample_segmentations(docs: DataFrame, vocabulary: str, k: int) -> DataFrame:
    """Up to ``k`` distinct segmentations of each text, drawn without replacement.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``rank`` from 1, ``log_probability`` of the segmentation, ``inclusion`` (log of the chance that a
    sample above the first left-out one's value holds it; 0 if none was left out) and ``ids`` (binary,
    little-endian unsigned 32-bit).  A text with fewer segmentations gets all of them; a null or empty
    one has a single segmentation without pieces.  Rows with equal doc_id and text get equal samples.
    """
    ensure_package(docs.sparkSession)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            known = pieces(vocabulary)
            texts = [known.model.normalize(t) if t else "" for t in part.column("text").to_pylist()]
            seeds = mix(part.column("doc_id").fill_null(-1).to_numpy().astype(np.int64).view(np.uint64) + np.uint64(1))
            samples = list(_segment(known, texts, seeds, k))
            left_out = samples.pop()[-1]
            for sample, present, total, bounds, ids, code, _ in samples:
                spelt = np.flatnonzero(ids < 0)
                as_bytes = [np.frombuffer(chr(c).encode(), np.uint8) for c in code[spelt]]
                extra = np.array([len(b) for b in as_bytes], np.int64)
                size = np.ones(len(ids), np.int64)
                size[spelt] = extra
                all_ids = np.repeat(ids, size)
                all_ids[all_ids < 0] = np.concatenate([np.zeros(0, np.uint8), *as_bytes]).astype(np.int32) + known.first_byte
                ends = np.concatenate([[0], np.cumsum(size)])[bounds]
                data = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(all_ids.astype("<u4"))])
                inclusion = np.log(np.maximum(-np.expm1(-np.exp(np.minimum(total - left_out, 700))), 1e-300))
                columns = [part.column("doc_id"), pa.array(np.full(len(texts), sample + 1, np.int32)), pa.array(total), pa.array(inclusion), data]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "rank", "log_probability", "inclusion", "ids"]).filter(pa.array(present))

    return docs.select("doc_id", "text").mapInArrow(draw, "doc_id long, rank int, log_probability double, inclusion double, ids binary")


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text of ``ids`` (binary, little-endian unsigned 32-bit)."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else pieces(vocabulary).model.decode(np.frombuffer(x, "<u4").tolist()) for x in column.to_pylist()], pa.string())

    return decode(ids)
