"""A log-bilinear language model over word classes, trained with noise-contrastive estimation.

Each frequent word is a class of its own; all other words fall into classes by their ending.  The
model gives the probability of a class after the two classes before it: the sum of one vector for each
of these, times the vector of the class, plus its bias, normalised over all classes.  Within a class of
endings a word has its smoothed share of the training counts, so the probabilities of all words, with
one unseen word for each such class, sum to 1.

Every task trains on its own documents from one start, with noise from the class frequencies, and the
parameters are averaged.  Word counts cover the whole corpus: the most frequent words go to every task
in a table of bounded size, and the rest are looked up in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.llm.tables import saved, text_bytes, text_slices
from hexfire.llm.words import LOWER, SPACE, word_hashes
from hexfire.session import ensure_package

ENDINGS = 64  # classes of endings; a word's class is in the low bits of its key
WORDS = 448  # frequent words with a class of their own
TABLE = 200_000  # frequent words whose counts every task holds
SIZE = 16
NOISE = 64
BATCH = 1024
SLICE_BYTES = 2 << 20
END = np.int64(np.iinfo(np.int64).max)  # the key of the token that ends a text
START = WORDS + ENDINGS  # stands before a text


@dataclass
class WordModel:
    """``keys`` (sorted) with their ``counts`` and classes; classes' counts; the vectors of all classes."""

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    class_counts: np.ndarray
    class_words: np.ndarray
    before: np.ndarray  # for each of the two places before, a vector of each class and of the start
    after: np.ndarray
    bias: np.ndarray

    def class_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each token, and its place in ``keys`` (-1: not there)."""
        if not len(self.keys):
            return WORDS + (keys & (ENDINGS - 1)), np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        there = self.keys[at] == keys
        return np.where(there, self.classes[at], WORDS + (keys & (ENDINGS - 1))), np.where(there, at, -1)

    def log_probabilities(self, classes: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """log10 of each class after the classes ``one`` and ``two`` places before; equal contexts are computed once."""
        contexts, which = np.unique(one * (START + 1) + two, return_inverse=True)
        order = np.argsort(which, kind="stable")
        bounds = np.searchsorted(which[order], np.arange(0, len(contexts) + BATCH, BATCH))
        out = np.zeros(len(classes))
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            part = contexts[k * BATCH : (k + 1) * BATCH]
            scores = (self.before[0][part // (START + 1)] + self.before[1][part % (START + 1)]) @ self.after.T + self.bias
            top = scores.max(1)
            total = top + np.log(np.exp(scores - top[:, None]).sum(1))
            rows = order[a:b]
            own = which[rows] - k * BATCH
            out[rows] = scores[own, classes[rows]] - total[own]
        return out / np.log(10)


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for each token of each text, with ``END`` after each text, and the row of each token."""
    data, offsets = text_bytes(texts)
    hashes, rows, ends = word_hashes(data, offsets)
    shape = np.where(SPACE[data], 32, LOWER[data]).astype(np.int64)
    first = offsets[rows]
    before = lambda at: np.where(at > first, shape[np.maximum(at - 1, 0)], 32)
    ends = ends - ((shape[ends] < 48) & (before(ends) > 32))  # leave out one closing mark
    ending = (7 * shape[ends] + 13 * before(ends)) % ENDINGS
    keys = (hashes >> np.uint64(1)).astype(np.int64) & ~np.int64(ENDINGS - 1) | ending
    stops = np.searchsorted(rows, np.arange(len(texts)), "right")
    return np.insert(keys, stops, END), np.insert(rows, stops, np.arange(len(texts)))


def _contexts(classes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two places before each token; START where the text begins."""
    out = []
    for back in (1, 2):
        before = np.full(len(classes), START)
        same = rows[back:] == rows[:-back]
        before[back:][same] = classes[:-back][same]
        out.append(before)
    return out[0], out[1]


def count_words(docs: DataFrame) -> DataFrame:
    """``key`` and ``n``: how often each token occurs in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4 * SLICE_BYTES):
            keys, n = np.unique(token_keys(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame) -> tuple[WordModel, DataFrame]:
    """Learns from all of ``text``; returns the model and the table of all word counts."""
    ensure_package(docs.sparkSession)
    counts = saved(count_words(docs), "word-counts")
    known = counts.orderBy(F.desc("n"), "key").limit(TABLE).toArrow()
    keys, n = known.column("key").to_numpy(), known.column("n").to_numpy()
    classes = np.where(np.arange(len(keys)) < WORDS, np.arange(len(keys)), WORDS + (keys & (ENDINGS - 1)))
    order = np.argsort(keys)
    total, distinct = np.zeros((2, START), np.int64)
    for r in counts.groupBy(F.col("key").bitwiseAND(ENDINGS - 1).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        total[WORDS + r.ending], distinct[WORDS + r.ending] = r.n, r.words
    own = slice(0, min(WORDS, len(keys)))  # words with their own class do not count in that of their ending
    np.subtract.at(total, WORDS + (keys[own] & (ENDINGS - 1)), n[own])
    np.subtract.at(distinct, WORDS + (keys[own] & (ENDINGS - 1)), 1)
    total[own], distinct[own] = n[own], 1

    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (3, START + 1, SIZE)).astype(np.float32)
    share = (total + 1) / (total + 1).sum()
    tokens = int(total.sum())
    model = WordModel(keys[order], n[order], classes[order], tokens, int(distinct.sum()), total, distinct, vectors[:2], vectors[2, :START], np.log(share).astype(np.float32))
    if tokens:
        _average(model, docs.select("text").mapInArrow(_train(model, share), "row int, weight double, vector array<double>"))
    return model, counts


def _train(model: WordModel, share: np.ndarray):
    """One pass over a task's documents; gives all parameters, row by row, with the number of its tokens."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(1)
        before, after, bias = model.before.copy(), model.after.copy(), model.bias.copy()
        squares = [np.full(x.shape, 1e-6, np.float32) for x in (before[0], before[1], after, bias)]
        upto, offset = np.cumsum(share), np.log(NOISE * share).astype(np.float32)
        seen = 0

        def step(values: np.ndarray, total: np.ndarray, slope: np.ndarray) -> None:
            total += slope * slope
            values -= 0.05 * slope / np.sqrt(total)

        def gathered(at: np.ndarray, slopes: np.ndarray, n: int) -> np.ndarray:
            out = np.zeros((n, slopes.shape[1]), np.float32)
            np.add.at(out, at, slopes)
            return out

        for part in text_slices(batches, "text", SLICE_BYTES):
            keys, rows = token_keys(part.column("text"))
            classes = model.class_of(keys)[0]
            one, two = _contexts(classes, rows)
            order = rng.permutation(len(classes))
            for k in range(0, len(order), BATCH):
                at = order[k : k + BATCH]
                c, a, b = classes[at], one[at], two[at]
                noise = np.minimum(np.searchsorted(upto, rng.random(NOISE)), START - 1)
                context = before[0][a] + before[1][b]
                true = 1 / (1 + np.exp(-((context * after[c]).sum(1) + bias[c] - offset[c]))) - 1
                false = 1 / (1 + np.exp(-(context @ after[noise].T + bias[noise] - offset[noise])))
                slope = (true[:, None] * after[c] + false @ after[noise]) / len(at)
                out = gathered(np.concatenate([c, noise]), np.concatenate([true[:, None] * context, false.T @ context]) / len(at), START)
                up = np.bincount(np.concatenate([c, noise]), np.concatenate([true, false.sum(0)]), START).astype(np.float32) / len(at)
                for values, total, s in ((before[0], squares[0], gathered(a, slope, START + 1)), (before[1], squares[1], gathered(b, slope, START + 1)), (after, squares[2], out), (bias, squares[3], up)):
                    step(values, total, s)
            seen += len(classes)
        if seen:
            flat = np.concatenate([before[0], before[1], after, np.resize(bias, (START // SIZE, SIZE))]).astype(np.float64)
            lists = pa.ListArray.from_arrays(np.arange(0, flat.size + 1, SIZE, dtype=np.int32), pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(np.full(len(flat), float(seen))), lists], ["row", "weight", "vector"])

    return train


def _average(model: WordModel, trained: DataFrame) -> None:
    sums = trained.groupBy("row").agg(F.sum("weight"), *[F.sum(F.col("vector")[k] * F.col("weight")) for k in range(SIZE)]).orderBy("row").collect()
    flat = np.array([[x / r[1] for x in r[2:]] for r in sums], np.float32)
    n = START + 1
    model.before, model.after, model.bias = flat[: 2 * n].reshape(2, n, SIZE), flat[2 * n : 3 * n - 1], flat[3 * n - 1 :].ravel()


def score(docs: DataFrame, model: WordModel, counts: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); other columns are ignored.  Tokens are the
    words, lower-cased in A-Z, and one end.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``base_score`` (by smoothed single-word frequencies) and ``score`` (by the
    model).  Every row has its own result, also where a doc_id is missing or repeated.
    """
    ensure_package(docs.sparkSession)
    within = np.log10(model.class_counts + model.class_words + 1.0)
    within[:WORDS] = 0

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for part in text_slices(batches, "text", SLICE_BYTES):
            n = part.num_rows
            keys, rows = token_keys(part.column("text"))
            classes, at = model.class_of(keys)
            one, two = _contexts(classes, rows)
            total = lambda values, rows=rows: np.bincount(rows, values, n)
            logs = np.where(at >= 0, np.log10(model.counts[at] + 1.0), 0) if len(model.counts) else np.zeros(len(at))
            by_class = total(model.log_probabilities(classes, one, two) - within[classes] + np.where(classes >= WORDS, logs, 0))
            away = np.flatnonzero((at < 0) & (keys != END)) if len(model.keys) == TABLE else np.zeros(0, np.int64)
            bounds = np.searchsorted(rows[away], np.arange(n + 1)).astype(np.int32)
            columns = [np.arange(first, first + n), part.column("doc_id"), total(None).astype(np.int64), total(at >= 0).astype(np.int64), total(logs), by_class, pa.ListArray.from_arrays(bounds, pa.array(keys[away]))]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["row", "doc_id", "n_tokens", "known", "logs", "by_class", "rest"])
            first += n

    parts = saved(docs.select("doc_id", "text").mapInArrow(look, "row long, doc_id long, n_tokens long, known long, logs double, by_class double, rest array<long>"), "scores")
    rare = parts.select("row", F.explode("rest").alias("key")).join(counts, "key").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    more = F.coalesce("more_logs", F.lit(0.0))
    single = F.lit(float(np.log10(model.tokens + model.distinct + 1)))
    return parts.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), (F.col("logs") + more - F.col("n_tokens") * single).alias("base_score"), (F.col("by_class") + more).alias("score")
    )
