"""Byte-pair encoding against the tiktoken library. All texts are made up."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from pressline.llm.byte_pairs import WORD, BytePairs, decoded, default_ranks, read_ranks, round_trips, token_ids

PIECES = [" ", "  ", "\n", "\t", "a", "é", "7", "!", "'s", "　", "\x1c", "\x00", "<|endoftext|>", "😀", "word", "\x85", "_", "ing"]


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("test", pat_str=WORD, mergeable_ranks=read_ranks(default_ranks()), special_tokens={})


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(read_ranks(default_ranks()))


def test_ids_equal_the_reference(reference, pairs):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdehilnorst", k=rng.randint(10, 200))) for _ in range(1000)]
    for text in texts:
        assert pairs.encode(text).tolist() == reference.encode_ordinary(text), repr(text)


def test_words_equal_plain_merging(pairs):
    rng = random.Random(6)
    for _ in range(500):
        word = bytes(rng.choices(b"aabcerst\xc3\xa9", k=rng.randint(1, 40)))
        assert pairs.encode_word(word) in (pairs.merge(word), [pairs._ranks.get(word)])


@pytest.mark.parametrize("word", ["a" * 100_000, "ab" * 50_000, " " * 5000 + "x", "abcdefgh" * 20_000])
def test_very_long_words(reference, pairs, word):
    assert pairs.encode(word).tolist() == reference.encode_ordinary(word)


def test_every_byte_needs_a_rank():
    with pytest.raises(ValueError, match="lacks the bytes"):
        BytePairs({b"a": 0})


def test_columns(spark, reference):
    texts = [None, "", "two words", "two words", "naïve 😀\n" * 3000]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, ids string")
    rows = docs.withColumn("found", token_ids(F.col("text"))).withColumn("back", decoded(F.col("found"))).collect()
    assert sorted((r.found, bytes(r.back), r.ids) for r in rows) == sorted(
        (reference.encode_ordinary(t or ""), (t or "").encode(), "clash") for t in texts
    )
    assert docs.limit(0).select(decoded(token_ids(F.col("text")))).collect() == []
    assert spark.range(1).select(decoded(F.lit(None).cast("array<int>")).alias("x")).first().x is None


def test_round_trips(spark, reference):
    texts = [None, "", "same", "same", "ünï\n" * 900]
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    found = round_trips(docs).collect()
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in found) == sorted(
        (str(i or None), reference.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)
    )
    assert round_trips(docs.limit(0)).collect() == []
