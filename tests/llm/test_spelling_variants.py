"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
import re
from collections import Counter

import pytest

from pressline.llm.spelling_variants import is_near, nearest_words, spelling_variants, word_counts


def one_letter_apart(a, b):
    """By definition: some deletion of the longer word, or the same deletion of both, makes them equal."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    return any(a[:i] + a[i + 1 :] == b[:i] + b[i + 1 :] for i in range(len(a)))


def made_up_words(n, letters="abcmnyé", length=(5, 8)):
    rng = random.Random(9)
    return {"".join(rng.choices(letters, k=rng.randint(*length))) for _ in range(n)}


def expected_nearest(counts):
    found = {}
    for word in counts:
        near = [w for w in counts if one_letter_apart(word, w)]
        if near:
            best = min(near, key=lambda w: (-counts[w], w))
            found[word] = (len(near), best, counts[best])
    return found


@pytest.mark.parametrize("branch_words", [40, 50_000])
def test_nearest_words(spark, branch_words):
    rng = random.Random(2)
    counts = {w: rng.randint(5, 9) for w in made_up_words(700) | made_up_words(60, "ab", (62, 66))}
    rows = nearest_words(spark.createDataFrame(list(counts.items()), "word string, n long"), branch_words).collect()
    assert {r.word: (r.n_near, r.near, r.near_n) for r in rows} == expected_nearest(counts)
    assert len(rows) == len({r.word for r in rows})


def test_is_near():
    words = sorted(made_up_words(150, "ab", (1, 5)))
    assert all(is_near(a, b) == one_letter_apart(a, b) for a in words for b in words)


def test_words_and_counts(spark):
    texts = [None, "", "Straße straße, STRAßE!", "Straße\nstraße ÉCOLE école école", "日本straße", "x" * 200_000 + " "] + ["short abcdef"] * 7
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    wanted = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in word_counts(docs, 6, 5).collect()} == wanted


def test_forms_lead_to_the_root(spark):
    # "letters" is five times as frequent as "leters", and that as "leterz"; "lettxrs" is too frequent to be a variant.
    counts = {"letters": 125, "leters": 25, "leterz": 5, "lettxrs": 26, "banana": 5}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "letters": (None, "letters", 125, 2, None),
        "leters": ("letters", "letters", 25, 2, 125),
        "leterz": ("leters", "letters", 5, 1, 25),
        "lettxrs": (None, "lettxrs", 26, 1, None),
        "banana": (None, "banana", 5, 0, None),
    }
    assert spelling_variants(docs.limit(0)).collect() == []
