"""Tokenization, the range coder, token files and packing: exact round trips. All texts are made up."""

import itertools
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pressline.llm.packing import SEQUENCE_TOKENS, assign_pieces, pack_documents
from pressline.llm.token_coder import compress, decompress
from pressline.llm.token_files import read_tokens, token_digests, write_tokens
from pressline.llm.tokens import Encoder, default_tokenizer

PIECES = [" ", "  ", "\n", "\t", "a", "é", "7", "!", "'s", "　", "\x1c", "<|endoftext|>", " ", "Ġ", "😀", "word", "\x85", "_"]


def reference():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def odd_texts(n):
    rng = random.Random(3)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(n)] + [None, "", "long text " * 3000]


def test_tokenization_is_exact():
    texts, expected = odd_texts(3000), reference()
    for text, ids in zip(texts, Encoder(default_tokenizer()).encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == expected(text), repr(text)


def test_texts_are_cut_only_where_the_tokenizer_cuts():
    signs = [*" \t\n\r\x0b\x1c\xa0\u2003\u3000'.(×÷²0٣“—", "'re", "'s", *"aBéÉжΩ中あªǀ\u0301\u0483\u200b", "  ", "\r\n"]
    rng, expected = random.Random(5), reference()
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 9))) for _ in range(20000)]
    for text, ids in zip(texts, Encoder(default_tokenizer()).encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == expected(text), repr(text)


def test_a_word_is_encoded_once_whatever_follows_it():
    words = ["".join(w) for w in itertools.product("bcdfg", "aeiou", "lmnr")]
    texts = [" ".join(["", *(word + end for word in words)]) for end in (",", ".", ";", "!", ")", "***", ".\nThen")]
    encoder, expected = Encoder(default_tokenizer()), reference()
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in encoder.encode(texts)] == list(map(expected, texts))
    assert len(encoder._pieces) < len(words) + 12


@pytest.mark.parametrize("n", [0, 1, 2, 4096, 4097, 9000])
@pytest.mark.parametrize("top", [1, 3, 700, 2**32])
def test_coder_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype("<u4")
    assert (decompress(compress(ids)) == ids).all()


def test_coder_learns_and_checks():
    ids = np.tile(np.arange(100, dtype="<u4"), 80)
    packed = compress(ids)
    assert len(packed) < len(ids) / 2
    damaged = bytearray(packed)
    damaged[-len(packed) // 4] ^= 255
    with pytest.raises(ValueError):
        decompress(bytes(damaged))


def test_token_files(spark):
    texts, expected = odd_texts(200), reference()
    rows = [(i * 7 % 203, t, "x") for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="tokens-") + "/out"
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start string"), folder)
    found = {tuple(r) for r in token_digests(read_tokens(spark, folder)).collect()}
    start, wanted = 0, set()
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*expected(text), 2], dtype="<u4")
        wanted.add((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert found == wanted


def test_pieces_cover_documents_without_waste():
    lengths = np.array([1, 5000, 2048, 2047, 2, 1, 900, 1200, 1500, 3])
    doc, start, length, sequence, offset = assign_pieces(lengths).T
    for i, n in enumerate(lengths):
        spans = sorted(zip(start[doc == i], length[doc == i]))
        assert sum(x for _, x in spans) == n and all(a + x == b for (a, x), (b, _) in zip(spans, spans[1:]))
    assert sequence.max() + 1 == -(-lengths.sum() // SEQUENCE_TOKENS)
    for s in range(sequence.max() + 1):
        spans = sorted(zip(offset[sequence == s], length[sequence == s]))
        assert spans[0][0] == 0 and all(a + x == b for (a, x), (b, _) in zip(spans, spans[1:]))
        assert sum(spans[-1]) <= SEQUENCE_TOKENS


def test_packing(spark):
    texts, expected = odd_texts(50), reference()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pack_documents(docs).collect():
        ids = np.array([*expected(texts[r.doc_id]), 1], dtype="<u4")
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids[r.start : r.start + r.length]))
    assert pack_documents(docs.limit(0)).count() == 0
