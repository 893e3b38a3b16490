"""Language identification in two steps: the family of languages, then the language within it.

A text is its share of each hashed three-byte gram around a letter, over the whole text.  Languages
whose average texts are alike form a family.  Linear support vector machines tell families apart, one
against the rest, and languages within a family, one against one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexfire.llm.tables import text_bytes, text_slices
from hexfire.llm.words import LOWER
from hexfire.session import ensure_package

BINS = 4096
SLICE_BYTES = 1 << 20
UNKNOWN = "und"

# letters of ASCII, and all bytes of other characters
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SHAPE = np.where(_LETTER, LOWER, 32).astype(np.uint32)


def gram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of each gram in each text: a row of ``BINS`` numbers that sum to 1 (or are all 0)."""
    n = len(offsets) - 1
    out = np.zeros((n, BINS), np.float32)
    for first in range(0, n, 256):
        bounds = offsets[first : first + 257]
        part = data[bounds[0] : bounds[-1]]
        shape = _SHAPE[part]
        edges = bounds - bounds[0]
        before, after = np.roll(shape, 1), np.roll(shape, -1)
        before[edges[:-1][edges[:-1] < len(part)]] = 32
        after[edges[1:][edges[1:] > 0] - 1] = 32
        gram = ((before << 16) | (shape << 8) | after) * np.uint32(0x9E3779B1) >> np.uint32(20)
        row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        at = _LETTER[part]
        counts = np.bincount(row[at] * BINS + gram[at], minlength=(len(edges) - 1) * BINS).reshape(-1, BINS)
        out[first : first + len(counts)] = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return out


@dataclass
class LanguageModel:
    """Weights of all machines, one column each, and which families and languages they tell apart."""

    families: list[list[str]]
    pairs: list[tuple[int, int, int]]  # family, and two places in it
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a score from 0 to 1."""
        margins = shares @ self.weights + self.bias
        likely = 1 / (1 + np.exp(-2 * np.clip(margins, -20, 20)))
        k = len(self.families)
        family = likely[:, :k].argmax(1)
        names, score = np.empty(len(shares), object), likely[np.arange(len(shares)), family]
        for f, members in enumerate(self.families):
            own = np.flatnonzero(family == f)
            wins, sure = np.zeros((2, len(own), len(members)))
            for j, (of, a, b) in enumerate(self.pairs):
                if of == f:
                    p = likely[own, k + j]
                    wins[:, a] += p > 0.5
                    wins[:, b] += p <= 0.5
                    sure[:, a] += p
                    sure[:, b] += 1 - p
            best = (wins + sure / (len(members) + 1)).argmax(1)
            names[own] = np.array(members, object)[best]
            if len(members) > 1:
                score[own] *= sure[np.arange(len(own)), best] / (len(members) - 1)
        return names, score


def fit(labelled: DataFrame, sample: int = 2000) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of at most ``sample`` rows, dealt evenly among the languages.

    Rows with a null text or lang are left out.  ``doc_id`` only picks the sample, by its hash.
    """
    ensure_package(labelled.sparkSession)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    languages = rows.groupBy("lang").count().count()
    if not languages:
        return LanguageModel([], [], np.zeros((BINS, 0), np.float32), np.zeros(0, np.float32))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= max(1, sample // languages))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            values = gram_shares(*text_bytes(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([v.tobytes() for v in values], pa.binary())], ["lang", "shares"])

    found = rows.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("text", "lang").mapInArrow(shares, "lang string, shares binary").toArrow()
    x = np.frombuffer(b"".join(found.column("shares").to_pylist()), np.float32).reshape(-1, BINS)
    lang = np.array(found.column("lang").to_pylist(), object)
    order = np.lexsort((x @ np.arange(BINS), lang.astype(str)))
    return _train(x[order], lang[order])


def _train(x: np.ndarray, lang: np.ndarray) -> LanguageModel:
    names = sorted(set(lang))
    families = _families(names, np.stack([np.sqrt(x[lang == n].mean(0)) for n in names]))
    scale = 1 / np.sqrt(x.mean(0) + 1e-4)  # rare grams count as much as common ones
    x = x * scale
    machines, pairs = [], []
    for members in families:
        machines.append(_linear_svm(x, np.where(np.isin(lang, members), 1.0, -1.0)))
    for f, members in enumerate(families):
        for a in range(len(members)):
            for b in range(a + 1, len(members)):
                own = (lang == members[a]) | (lang == members[b])
                machines.append(_linear_svm(x[own], np.where(lang[own] == members[a], 1.0, -1.0)))
                pairs.append((f, a, b))
    weights, bias = zip(*machines)
    return LanguageModel(families, pairs, (np.stack(weights, 1) * scale[:, None]).astype(np.float32), np.array(bias, np.float32))


def _families(names: list[str], profiles: np.ndarray) -> list[list[str]]:
    """Joins the two most similar groups of languages until about the square root of their number is left."""
    groups = [[k] for k in range(len(names))]
    alike = profiles @ profiles.T
    while len(groups) > np.ceil(np.sqrt(len(names))):
        _, a, b = max((alike[np.ix_(groups[a], groups[b])].mean(), a, b) for a in range(len(groups)) for b in range(a + 1, len(groups)))
        groups[a] += groups.pop(b)
    return [[names[k] for k in sorted(g)] for g in groups]


def _linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 100) -> tuple[np.ndarray, float]:
    """Weights and bias for the squared hinge loss, both classes weighing the same, by accelerated descent."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    # single precision throughout: a mixed product would convert the matrix in every round
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    y, share = y.astype(np.float32), share.astype(np.float32)
    step = np.float32(1 / (2 * (share @ (x * x).sum(1)) + penalty))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        short = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead + step * (2 * ((share * y * short) @ x) - np.float32(penalty) * ahead)
        ahead, w = new + np.float32(k / (k + 3)) * (new - w), new
    return w[:-1], float(w[-1])


def language_of(text: Column, model: LanguageModel) -> Column:
    """The language of a text column: a struct of ``lang``, ``score`` (0 to 1) and ``has_letter``.

    ``lang`` is one of the learned values, or ``und`` with score 0 if the text is null or has no
    letter, or if nothing was learned.  ``has_letter`` tells these cases apart.
    """

    @F.arrow_udf("lang string, score double, has_letter boolean")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, letters = [], [], []
        for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", SLICE_BYTES):
            column = part.column("text")
            data, offsets = text_bytes(column)
            plain = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 128))])[offsets]
            has_letter = np.diff(plain) > 0
            for k in np.flatnonzero(~has_letter & (np.diff(offsets) > 0)):
                has_letter[k] = any(map(str.isalpha, column[int(k)].as_py()))
            name, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
            if model.families and has_letter.any():
                name[has_letter], score[has_letter] = model.predict(gram_shares(data, offsets)[has_letter])
            names.append(name)
            scores.append(score)
            letters.append(has_letter)
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(join(names), pa.string()), pa.array(join(scores), pa.float64()), pa.array(join(letters).astype(bool))], ["lang", "score", "has_letter"])

    return predict(text)


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept from training: by the remainder of the crc32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))
