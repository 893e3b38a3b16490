"""Token files: binary files of Simple-8b coded token ids, written and read by Spark.

A file is a row of blocks.  Each begins with five little-endian unsigned 32-bit numbers: the bytes
``S8B1``, documents, ids, words and escaped ids.  Then come a 64-bit doc_id and a 32-bit number of ids
for each document, the 64-bit words, the escaped ids in 32 bits each, and one line feed.  Blocks are
bounded and decode on their own.  Files follow each other in order of their smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexfire.llm import simple8b
from hexfire.llm.tables import text_slices
from hexfire.llm.tokens import encoder
from hexfire.session import ensure_package

MAGIC = int.from_bytes(b"S8B1", "little")
BLOCK_BYTES = 1 << 20
FILE_BYTES = 32 << 20
NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Writes the ids of all documents, each followed by ``end``, in ascending order of doc_id.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); other columns are ignored.  Documents
    without doc_id come first.  ``tokenizer`` is a vocabulary that drops white space.  A file takes
    about 32 MB of text.  ``path`` must not exist yet.
    """
    ensure_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    files = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES + 1

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", BLOCK_BYTES):
            ids, bounds = encoder(tokenizer).encode(part.column("text"), end)
            yield pa.RecordBatch.from_arrays([pa.array([_block(part.column("doc_id").fill_null(NO_ID).to_numpy(), ids, bounds)], pa.binary())], ["block"])

    ordered = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    # the text writer passes bytes through as they are and ends each row with a line feed
    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string")).write.option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files under ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (binary,
    little-endian unsigned 32-bit).
    """
    ensure_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    places = files.mapInArrow(_sizes, "path string, first_id long, n long")
    before = places.withColumn("before", F.sum("n").over(Window.orderBy("first_id", "path")) - F.col("n")).select("path", "before")
    return files.mapInArrow(_documents, "path string, doc_id long, within long, n_tokens long, ids binary").join(F.broadcast(before), "path").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")


def _block(doc_ids: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> bytes:
    packed, escaped = simple8b.encode(ids)
    head = np.array([MAGIC, len(doc_ids), len(ids), len(packed), len(escaped)], "<u4")
    return b"".join(x.tobytes() for x in (head, doc_ids.astype("<i8"), np.diff(bounds).astype("<u4"), packed.astype("<u8"), escaped.astype("<u4")))


def _blocks(content: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block the doc_ids, the ids of each document, the words and the escaped ids."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(content, kind, n, at)
        at += values.nbytes
        return values

    while at < len(content):
        magic, docs, _, packed, escaped = take("<u4", 5).tolist()
        if magic != MAGIC:
            raise ValueError(f"no block begins at byte {at - 20}")
        yield take("<i8", docs), take("<u4", docs).astype(np.int64), take("<u8", packed), take("<u4", escaped)
        at += 1


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            found = [(docs[0], counts.sum()) for docs, counts, _, _ in _blocks(memoryview(content.as_buffer()))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()]), pa.array([found[0][0]]), pa.array([sum(n for _, n in found)])], ["path", "first_id", "n"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            before = 0
            for docs, counts, packed, escaped in _blocks(memoryview(content.as_buffer())):
                ids = simple8b.decode(packed, escaped, int(counts.sum()))
                bounds = np.concatenate([[0], np.cumsum(counts)])
                data = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(bounds.astype(np.int32) * 4), pa.py_buffer(ids.astype("<u4"))])
                columns = [pa.array([path.as_py()] * len(docs)), pa.array(docs, mask=docs == NO_ID), pa.array(before + bounds[:-1]), pa.array(counts), data]
                yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "within", "n_tokens", "ids"])
                before += int(bounds[-1])
