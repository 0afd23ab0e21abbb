"""Pack tokenized documents into training sequences of equal attention cost.

Attention costs a linear part per token and a quadratic part per document piece,
so a sequence of one long piece costs more than one of many short pieces. Each
task gathers documents until it has ``GROUP_TOKENS`` tokens, opens as many
sequences as those tokens need, and hands out the pieces from the longest to the
shortest, each to the cheapest sequence with room for it. A piece that no
sequence has room for is cut. So at most one sequence's worth of padding is left
per group, no row is shuffled, and a task holds one group at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pressline.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 1 << 21
END_ID = 1
#: Cost of a piece of n tokens: n + n * n / QUADRATIC_FROM.
QUADRATIC_FROM = 4096

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def assign_pieces(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows of (document index, start, length, sequence, offset) that cover every document once."""
    n = -(-int(lengths.sum()) // capacity)
    pieces = []
    used = np.zeros(n, dtype=np.int64)
    cost = np.zeros(n)
    full = 0
    rest = []
    for i, length in enumerate(lengths.tolist()):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((i, start, capacity, full, 0))
            full += 1
        if length % capacity:
            rest.append((-(length % capacity), i, length - length % capacity))
    used[:full] = capacity
    room = capacity - used[full:]
    cost = cost[full:]
    rest.sort()
    for negative, i, start in rest:
        left = -negative
        while left:
            fits = room >= left
            # Without room for the whole piece, it fills the emptiest sequence and goes on in another.
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            take = min(left, int(room[at]))
            pieces.append((i, start, take, full + at, capacity - int(room[at])))
            room[at] -= take
            cost[at] += take + take * take / QUADRATIC_FROM
            start += take
            left -= take
    return np.array(pieces, dtype=np.int64).reshape(-1, 5)


def _pack(doc_ids: list[int], ids: list[bytes], first_sequence: int) -> pa.RecordBatch:
    lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    doc, start, length, sequence, offset = assign_pieces(lengths).T
    crc = [
        zlib.crc32(memoryview(ids[d])[4 * s : 4 * (s + n)])
        for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())
    ]
    columns = {
        "doc_id": pa.array([doc_ids[i] for i in doc], pa.int64()),
        "start": start,
        "length": length,
        "ids_crc32": pa.array(crc, pa.int64()),
        "doc_tokens": lengths[doc],
        "sequence_id": first_sequence + sequence,
        "offset": offset,
    }
    return pa.RecordBatch.from_pydict(columns)


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    Each document is its text's ids followed by ``END_ID``; a null text is empty
    and has that id alone. Repeated rows are packed once each. ``sequence_id``
    is unique over the corpus, and ``offset`` runs from 0 without gaps.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        doc_ids, ids, tokens = [], [], 0
        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encoder(path).encode(batch["text"])):
                doc_ids.append(doc_id)
                ids.append(found + end)
                tokens += len(found) // 4 + 1
            if tokens >= GROUP_TOKENS:
                yield _pack(doc_ids, ids, sequence)
                sequence += tokens // SEQUENCE_TOKENS + 1
                doc_ids, ids, tokens = [], [], 0
        if ids:
            yield _pack(doc_ids, ids, sequence)

    return documents.select("doc_id", "text").mapInArrow(pack, SCHEMA)
