"""Overlaps of two vocabularies' tokens against a comparison of every two tokens."""

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from hexfire.llm.alignment import align, byte_letters
from hexfire.llm.tokens import vocabulary

A, B = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")


def spans(ids, table):
    at, out = 0, []
    for k in ids:
        out.append((k, at, at + len(table[k])))
        at += len(table[k])
    return out


def plain(rows):
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    letters = byte_letters()
    a_bytes = {k: bytes(letters[c] for c in t) for t, k in a.get_vocab().items()}
    piece = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    b_bytes = {k: piece(k) for k in range(b.get_piece_size())}
    texts = {}
    for doc_id, text in rows:
        x = a.encode(" " + (text or ""), add_special_tokens=False).ids
        y = b.encode(text or "")
        same = text and b"".join(a_bytes[k] for k in x) == (" " + text).encode() == b"".join(b_bytes[k] for k in y)
        texts[doc_id] = (spans(x, a_bytes), spans(y, b_bytes)) if same else ([], [])
    links = {d: [(p, q) for p, i, j in x for q, k, m in y if i < m and k < j] for d, (x, y) in texts.items()}
    count = Counter(pair for found in links.values() for pair in found)
    highest = {q: max(n for (_, r), n in count.items() if r == q) for q in {q for _, q in count}}
    out = {}
    for d, (x, y) in texts.items():
        ends = sorted({j for _, _, j in x} & {m for _, _, m in y})
        groups = [([p for p, _, j in x if i < j <= end], [q for q, _, m in y if i < m <= end]) for i, end in zip([0, *ends], ends)]
        text = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        out[d] = (
            len(x), len(y), len(groups), len(links[d]), sum(len(p) * len(q) for p, q in groups),
            hashlib.sha256(text.encode()).hexdigest() if x else "",
            sum(count[pair] == highest[pair[1]] for pair in links[d]), sum(count[pair] for pair in links[d]),
        )
    return out


def texts():
    """Made-up texts, with marks of special tokens, white space of many kinds and letters that B replaces."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdenorst") for _ in range(rng.randint(1, 12)))
    out = [" ".join(rng.choice([word(), "the", "The", "don't", "naïve", "Ünder", "12345", "x=1;"]) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    out += [None, "", " ", "  ", "\n", " a", "a ", "a  b", "a \n b", "a  b", "a  b　 c", "tab\t x", "▁", "a ▁b c", "<|endoftext|> x", "a<|endoftext|>", "<s> </s> <unk>", "<0x41> b"]
    out += ["日本語 の テスト", "привет мир", "नमस्ते दुनिया", "🙂🙂 🙃", "é à", "\x00 \x00b", "don't  won't 'tis", "a" * 3000, "the " * 500, "one\r\n  two\r\n", "﻿x y", "the", "the"]
    return list(enumerate(out))


def test_same_as_comparing_all_tokens(spark):
    rows = texts()
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, groups string, chapter long").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in align(docs, A, B).collect()}
    assert got == plain(rows)


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align(empty, A, B).collect() == []
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in align(twice, A, B).collect()) == [(0, 0, 0), (1, 2, 4), (1, 2, 4)]
