"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

Natural text repeats its words.  A tokenizer never merges across the end of a word, so a text's ids are
those of its chunks in order, and each worker encodes a chunk once and then looks it up.
"""

from __future__ import annotations

import functools
import itertools
import os
import re

import numpy as np
import pyarrow as pa

from hexfire.llm.tables import text_bytes

MOST_CHUNKS = 1_000_000
TOGETHER = 200

_SPACE, _LETTER, _SOLID, _STOP = np.zeros((4, 256), bool)
_SPACE[[*b"\t\n\v\f\r "]] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SOLID[33:127] = True
_STOP[[*b".,;:!?\")"]] = True
_LATIN = 0xC3  # first of the two bytes of the letters from U+00C0 to U+00FF
_SIGNS = (0x97, 0xB7)  # second byte of the times and division signs, which lie among them
_SPACED_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin in UTF-8 texts that lie end to end, and the end of the last one.

    Chunks begin with each text, at white space after a word, at a stop after a letter, and after a
    single line feed before a letter.  Tokens never span these places, and what is on one side does not
    change the tokens on the other.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if len(data) > 2:
        latin = np.zeros(len(data), bool)
        latin[1:] = data[:-1] == _LATIN
        space, solid = _SPACE[data], _SOLID[data] | latin
        letter = _LETTER[data] | (latin & ~np.isin(data, _SIGNS))
        cut[1:-1] |= (solid[:-1] & space[1:]) | (letter[:-1] & _STOP[data[1:]])
        cut[2:-1] |= solid[:-2] & (data[1:-1] == 10) & _LETTER[data[2:]]
    return np.flatnonzero(cut)


class Encoder:
    """Encodes batches of texts; remembers up to ``MOST_CHUNKS`` chunks and then starts anew."""

    def __init__(self, path: str, separator: str = "<|endoftext|>"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.separator = Tokenizer.from_file(path), separator
        self.mark = self.tokenizer.token_to_id(separator)
        # how a vocabulary tells words apart: by a mark at their end, or by the space before them
        self.suffix = self.tokenizer.model.end_of_word_suffix
        edge = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, k in self.tokenizer.get_vocab().items():
            edge[k] = token.endswith(self.suffix) if self.suffix else token.startswith("Ġ")
        self.edge = edge
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text (null: empty) followed by ``end``, and the offset of each text among them."""
        if len(self.place) > MOST_CHUNKS:
            self.clear()
        data, offsets = text_bytes(texts)
        bounds = chunk_bounds(data, offsets)
        chunks = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        self._learn([c for c in distinct if c not in self.place])
        at = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))[chunks.indices.to_numpy()]
        length = self.starts[at + 1] - self.starts[at]
        upto = np.concatenate([[0], np.cumsum(length)])
        ends = upto[np.searchsorted(bounds, offsets)]
        ids = self.ids[np.repeat(self.starts[at] - upto[:-1], length) + np.arange(upto[-1])]
        return np.insert(ids, ends[1:], end), ends + np.arange(len(ends))

    def _learn(self, new: list[str]) -> None:
        """Encodes new chunks, many to a text."""
        spaced = [c for c in new if _SPACED_WORD.fullmatch(c)]
        others = [c for c in new if not _SPACED_WORD.fullmatch(c)]
        plain = [c for c in others if "<|" not in c and "|>" not in c]
        special = [c for c in others if "<|" in c or "|>" in c]
        found, counts = [self.ids], []
        for ids in self._encoded(map("".join, itertools.batched(spaced, TOGETHER))):
            last = self.edge[ids] if self.suffix else np.append(self.edge[ids[1:]], True)
            counts.append(np.diff(np.flatnonzero(last), prepend=-1))
            found.append(ids)
        # held apart by a special token that none of them contains
        for ids in self._encoded(self.separator.join([*part, ""]) for part in itertools.batched(plain, TOGETHER)):
            marks = np.flatnonzero(ids == self.mark)
            counts.append(np.diff(marks, prepend=-1) - 1)
            found.append(np.delete(ids, marks))
        for ids in self._encoded(special):
            counts.append(np.array([len(ids)]))
            found.append(ids)
        self.ids = np.concatenate(found)
        if counts:
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts))])
        self.place.update(zip(itertools.chain(spaced, plain, special), itertools.count(len(self.place))))

    def _encoded(self, texts) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary in a worker."""
    return Encoder(path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
