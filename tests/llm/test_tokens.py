"""Cached encoding, token files and packed sequences against the tokenizers library and plain packing."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hexfire.llm import packing, simple8b, token_files
from hexfire.llm.queries import packed_documents
from hexfire.llm.queries import token_files as documents_in_token_files
from hexfire.llm.tokens import Encoder, vocabulary

# Made-up texts with odd white space, marks, special tokens and a long run
TEXTS = [None, "", " ", "a  b", "One\n\ntwo  three\t \tfour", " lead", "trail ", "<|endoftext|> a<|endoftext|>b", "b́ ́c    x \x85 y", "don't 'S 12345", "x" * 3000, "the cat " * 2500]
FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plain(name, texts, end):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_equals_the_library(name):
    encoder, rng = Encoder(vocabulary(name)), random.Random(5)
    # random strings of the characters at which chunks begin, and of some that look like them
    parts = [*" \n\t.,'|<>aBsé×÷t1\u3000\u0301", "<|endoftext|>", "'re"]
    mixed = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(5000)]
    for texts in (TEXTS, TEXTS[::-1], [], mixed):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()), 1)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == plain(name, texts, 1)


def test_packed_words_give_back_all_values():
    rng = np.random.default_rng(1)
    for bits in (0, 1, 3, 8, 16, 20, 32):
        values = (rng.integers(0, 2**bits, 999) >> rng.integers(0, 9, 999)).astype(np.uint32)
        packed, escaped = simple8b.encode(values)
        assert (simple8b.decode(packed, escaped, 999) == values).all()
    assert len(simple8b.encode(np.zeros(600, np.uint32))[0]) == 10
    assert len(simple8b.encode(np.zeros(0, np.uint32))[0]) == 0


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 5000)
    rows = [(i * 3 - 7, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, start string").repartition(4)
    token_files.write_token_files(docs, str(tmp_path / "a"), vocabulary("word_bpe_49k.json"), 1)
    start, want = 0, []
    for (doc_id, _, _), ids in zip(rows, plain("word_bpe_49k.json", TEXTS, 1)):
        want.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(list((tmp_path / "a").glob("part-*"))) > 2
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("doc_id").collect()] == want

    odd = spark.createDataFrame([(None, "b"), (4, "a"), (4, "a"), (None, None)], "doc_id long, text string")
    token_files.write_token_files(odd, str(tmp_path / "b"), vocabulary("word_bpe_49k.json"), 1)
    got = token_files.read_token_files(spark, str(tmp_path / "b")).collect()
    assert sorted(r.start for r in got if r.doc_id == 4) == [3, 5] and len(got) == 4
    token_files.write_token_files(odd.limit(0), str(tmp_path / "c"), vocabulary("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, str(tmp_path / "c")).count() == 0


def test_token_files_of_the_documents_table(spark):
    rows = spark.read.parquet(f"{FOLDER}/documents.parquet").orderBy("doc_id").collect()
    start, want = 0, {}
    for r, ids in zip(rows, plain("word_bpe_49k.json", [r.text for r in rows], 1)):
        want[r.doc_id] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in documents_in_token_files(spark, FOLDER).collect()} == want


def plain_best_fit(lengths, size):
    """Sequences that best-fit decreasing needs, one piece after the other."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [(room, k) for k, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting)[1]] -= n
        else:
            rooms.append(size - n)
    return len(rooms)


def check_layout(rows, size):
    """Every sequence is filled from 0 without gaps up to at most its size."""
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return len(by)


def test_packing_needs_as_many_sequences_as_plain_best_fit(spark):
    rng = random.Random(4)
    for size, top, n in ((1024, 1024, 1500), (50, 20, 900), (7, 3, 100)):
        lengths = [rng.choice([rng.randint(1, top), top // 2, 1]) for _ in range(n)]
        pieces = spark.createDataFrame([(k // 2, k % 2, x, "x") for k, x in enumerate(lengths)], "doc_id long, piece int, length long, sequence string")
        got = packing.pack(pieces, size).collect()
        assert sorted(r.length for r in got) == sorted(lengths)
        assert check_layout(got, size) == plain_best_fit(lengths, size)


def test_packed_sequences_hold_whole_documents(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (0, None), (None, "no id")], "doc_id long, text string")
    whole = plain("byte_bpe_50k.json", [*TEXTS, None, "no id"], 2)
    got = packing.packed_sequences(docs, vocabulary("byte_bpe_50k.json"), 2, 256).collect()
    assert sum(r.n_tokens for r in got) == sum(map(len, whole)) and all(len(r.input_ids) == r.n_tokens <= 256 for r in got)
    assert sorted(i for r in got for i in r.input_ids) == sorted(i for ids in whole for i in ids)
    assert packing.packed_sequences(docs.limit(0), vocabulary("byte_bpe_50k.json"), 2).count() == 0


def test_pieces_of_the_documents_table(spark):
    rows = spark.read.parquet(f"{FOLDER}/documents.parquet").collect()
    got = packed_documents(spark, FOLDER).collect()
    check_layout(got, 1024)
    want = {}
    for r, ids in zip(rows, plain("byte_bpe_50k.json", [r.text for r in rows], 2)):
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        want |= {(r.doc_id, k): (a, b - a, crc(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want
