"""Token files: a corpus as one long run of compressed ids in document order.

The documents are dealt out by ranges of ``doc_id`` and sorted, so every task writes
the ids of one stretch of the corpus. It cuts them into segments of whole documents.
A segment names its documents with their numbers of ids, followed by the compressed
ids, and can be read without any other. Spark writes the segments to any store it
knows and replaces those of a lost task.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressline.llm.token_coder import compress, decompress
from pressline.llm.tokens import default_tokenizer, encoder
from pressline.operators.joins import broadcast_checked

END_ID = 2
#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 1 << 22
MAGIC = b"TOKSEG01"
_HEAD = struct.Struct("<8sQ")
#: Stands for a null doc_id.
_NO_ID = np.iinfo(np.int64).min


def write_segment(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One segment of documents, each given as little-endian unsigned 32-bit ids."""
    names = np.array([_NO_ID if d is None else d for d in doc_ids], dtype="<i8")
    lengths = np.array([len(x) // 4 for x in ids], dtype="<i8")
    packed = compress(np.frombuffer(b"".join(ids), dtype="<u4"))
    return _HEAD.pack(MAGIC, len(names)) + names.tobytes() + lengths.tobytes() + packed


def read_segment(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """``(doc_ids, numbers of ids, all ids)``; raises ValueError for damaged data."""
    magic, n = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("this is no token segment")
    names = np.frombuffer(data, dtype="<i8", count=n, offset=_HEAD.size)
    lengths = np.frombuffer(data, dtype="<i8", count=n, offset=_HEAD.size + 8 * n)
    ids = decompress(data[_HEAD.size + 16 * n :])
    if len(ids) != lengths.sum():
        raise ValueError("the segment holds fewer or more ids than its documents")
    return [None if d == _NO_ID else d for d in names.tolist()], lengths, ids


def write_tokens(documents: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Write the ids of every whole text, in ascending ``doc_id`` order, under ``folder``.

    A null text counts as empty. ``END_ID`` follows each document. Rows that repeat
    a ``doc_id`` are all written, next to each other.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], dtype="<u4").tobytes()
        stretch, number = TaskContext.get().partitionId(), 0

        def segment(doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
            n = sum(map(len, ids)) // 4
            columns = {"stretch": [stretch], "number": [number], "n_ids": [n], "data": [write_segment(doc_ids, ids)]}
            return pa.RecordBatch.from_pydict(columns)

        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encoder(path).encode(batch["text"])):
                doc_ids.append(doc_id)
                ids.append(found + end)
                size += len(found) // 4 + 1
                if size >= SEGMENT_IDS:
                    yield segment(doc_ids, ids)
                    number += 1
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield segment(doc_ids, ids)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "stretch long, number long, n_ids long, data binary").write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document; ``ids`` are little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it. It adds up the sizes of
    segments, of which there is one per ``SEGMENT_IDS`` ids.
    """
    segments = spark.read.parquet(folder)
    sizes = segments.select("stretch", "number", "n_ids")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, w: F.coalesce(F.sum(column).over(w), F.lit(0).cast("long"))
    stretches = sizes.groupBy("stretch").agg(F.sum("n_ids").alias("n"))
    offsets = stretches.select("stretch", total("n", before(Window.orderBy("stretch"))).alias("offset"))
    within = total("n_ids", before(Window.partitionBy("stretch").orderBy("number")))
    starts = sizes.withColumn("within", within).join(offsets, "stretch")
    starts = starts.select("stretch", "number", (F.col("offset") + F.col("within")).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data in zip(batch["first"].to_pylist(), batch["data"]):
                doc_ids, lengths, ids = read_segment(data.as_py())
                ends = np.cumsum(lengths)
                raw = memoryview(ids.tobytes())
                texts = [raw[4 * (b - n) : 4 * b].tobytes() for b, n in zip(ends.tolist(), lengths.tolist())]
                columns = {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": first + ends - lengths,
                    "n_tokens": lengths,
                    "ids": pa.array(texts, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    placed = segments.join(broadcast_checked(starts), ["stretch", "number"]).select("first", "data")
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of documents read back."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
