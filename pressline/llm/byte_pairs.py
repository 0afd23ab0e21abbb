"""Byte-pair encoding of whole texts by a table of ranks, and decoding.

A text is split into words, and each word becomes the tokens that merging its bytes
by rank gives. Merging itself takes ever longer per byte on long words. So the
encoder walks from the longest token at the start of a word to the longest after it,
and takes the next shorter one, or a step back, where two neighbours don't fit. Two
tokens fit if merging their joined bytes gives back these two; a row of tokens in
which all neighbours fit is what merging gives for the whole word. Each pair is
merged once and remembered, so the time grows in proportion to the length.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressline.llm.arrow import small_batches

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: What the vocabulary's authors split texts by: contractions, words, numbers, signs, white space.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker remembers the ids of so many short words, and so many pairs of tokens.
MAX_KNOWN = 700_000
SHORT_WORD = 40


def default_ranks() -> str:
    """Path of the rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Remembered(dict):
    """Results of a function by argument. It starts anew when it holds ``MAX_KNOWN`` of them."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_KNOWN:
            self.clear()
        result = self[key] = self._compute(key)
        return result


class KnownWords(Remembered):
    """The same for words, of which long ones are not kept."""

    def __missing__(self, word: str) -> bytes:
        return super().__missing__(word) if len(word) <= SHORT_WORD else self._compute(word)


class BytePairs:
    """Encoder and decoder for one table of ranks, which must hold all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the table of ranks lacks the bytes {missing}")
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._find = ahocorasick.Automaton()
        # A node's branches are tried in the order they were added, so frequent pairs come before single bytes.
        for token in sorted(ranks, key=lambda t: (len(t) == 1, ranks[t])):
            self._find.add_word(token.decode("latin-1"), ranks[token])
        self._longest_token = max(map(len, ranks))
        self._split = regex.compile(WORD).findall
        self._shorter = Remembered(self._next_shorter)
        self._fits = Remembered(self._fit)
        self._words = KnownWords(lambda word: array("i", self.encode_word(word.encode())).tobytes())

    def merge(self, data: bytes) -> list[int]:
        """Ids by definition: join the neighbours of lowest rank, leftmost first, while any can be joined."""
        rank, never = self._ranks.get, float("inf")
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [rank(a + b, never) for a, b in pairwise(parts)]
        while joined and (lowest := min(joined)) < never:
            i = joined.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i < len(joined):
                joined[i] = rank(parts[i] + parts[i + 1], never)
            if i:
                joined[i - 1] = rank(parts[i - 1] + parts[i], never)
        return [self._ranks[p] for p in parts]

    def _fit(self, pair: tuple[int | None, int]) -> bool:
        """Whether the second token can follow the first, or start a word where the first is None."""
        tokens = [x for x in pair if x is not None]
        return self.merge(b"".join(self._tokens[x] for x in tokens)) == tokens

    def _next_shorter(self, token: int) -> int | None:
        """The longest other token that ``token`` starts with."""
        data = self._tokens[token]
        starts = (self._ranks.get(data[:n]) for n in range(len(data) - 1, 0, -1))
        return next((x for x in starts if x is not None), None)

    def _longest_at(self, text: str, at: int) -> int:
        """The longest token that stands at a place of a word, whose bytes are given as Latin-1 characters."""
        ahead = text[at : at + self._longest_token]
        n = self._find.longest_prefix(ahead)
        while (token := self._find.get(ahead[:n], None)) is None:
            n -= 1
        return token

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        if (whole := self._ranks.get(word)) is not None:
            return [whole]
        sizes, fits, text = self._sizes, self._fits, word.decode("latin-1")
        dead = bytearray(len(word) + 1)
        ids: list[int] = []
        at, left, token = 0, None, self._longest_at(text, 0)
        while at < len(word):
            while token is not None and (dead[at + sizes[token]] or not fits[left, token]):
                token = self._shorter[token]
            if token is None:
                # The tokens up to here are the only ones that merging gives for them, so no way leads on from here.
                dead[at] = 1
                token = ids.pop()
                at -= sizes[token]
                left = ids[-1] if ids else None
            else:
                ids.append(token)
                at += sizes[token]
                left = token
                if at < len(word):
                    token = self._longest_at(text, at)
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        return np.frombuffer(b"".join(map(self._words.__getitem__, self._split(text))), dtype=np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens; an id outside the table raises KeyError."""
        return b"".join(map(self._tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The worker's encoder for one rank file."""
    return BytePairs(read_ranks(path))


def encode_texts(texts: pa.Array, ranks: str) -> pa.Array:
    """The ids of every text; a null text counts as empty."""
    ids = [byte_pairs(ranks).encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def decode_ids(rows: pa.Array, ranks: str) -> pa.Array:
    """The bytes that every row of ids stands for; null ids give null."""
    decode = byte_pairs(ranks).decode
    return pa.array([decode(r.values.to_numpy().tolist()) if r.is_valid else None for r in rows], pa.binary())


def token_ids(text: Column, ranks: str | None = None) -> Column:
    """Token ids of a text column as ``array<int>``; a null text counts as empty."""
    path = ranks or default_ranks()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, path)

    # Spark repeats a deterministic function for each further function that reads its result.
    return encode.asNondeterministic()(text)


def decoded(ids: Column, ranks: str | None = None) -> Column:
    """The bytes that token ids stand for; null ids give null."""
    path = ranks or default_ranks()

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return decode_ids(rows, path)

    return decode(ids)


def round_trips(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """``(doc_id, ids, decoded)``: the ids of every whole text, and the bytes that these ids decode to.

    Both steps run in one worker, a few texts at a time, which takes half the memory of two columns.
    """
    path = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = encode_texts(batch["text"], path)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, decode_ids(ids, path)], names=["doc_id", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
