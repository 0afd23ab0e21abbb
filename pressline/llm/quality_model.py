"""Quality classifier: a factorization machine over hashed words and structure.

A document's features are its distinct words, hashed, and a few statistics of its
structure (length, word length, symbols, capitals, line breaks, repetition) cut
into steps. Each feature has a weight and a short factor, and each pair of features
interacts through the product of their factors. The sum over all pairs equals half
the difference between the square of the sum and the sum of the squares, so a
score takes time linear in the number of words.

The model is fitted on at most ``FIT_ROWS`` labelled documents, drawn by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.llm.arrow import small_batches
from pressline.operators.joins import broadcast_checked

FIT_ROWS = 10_000
WORD_SLOTS = 1 << 14
STEPS = 24
STATISTICS = 9
SLOTS = WORD_SLOTS + STEPS * STATISTICS
FACTORS = 8
EPOCHS = 6
GOOD_FROM = 0.3
FOLDS = 5


def _statistics(raw: bytes, words: int, distinct: int) -> list[float]:
    """Numbers between 0 and 1 that describe a text's structure."""
    size = max(len(raw), 1)
    letters = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) / size
    lines = raw.split(b"\n")
    return [
        np.log1p(words) / 14,
        np.log1p(len(raw)) / 18,
        min(1.0, len(raw) / max(words, 1) / 24),
        distinct / max(words, 1),
        letters[[*b"#*$%&|<>"]].sum(),
        letters[65:91].sum(),
        letters[[*b"!?"]].sum(),
        min(1.0, 8 * letters[[*b".,;:"]].sum()),
        1 - len(set(lines)) / len(lines),
    ]


@dataclass
class Features:
    """Feature slots of several documents one after another; ``starts`` has each one's first."""

    slots: np.ndarray
    values: np.ndarray
    starts: np.ndarray


def features(texts: list[str | None]) -> Features:
    """Features of whole texts; a null text counts as empty and still has its structure."""
    raw = [(t or "").encode() for t in texts]
    split = [r.split() for r in raw]
    flat = np.array([w for words in split for w in words] + [b""], dtype=object)
    hashed = (pd.util.hash_array(flat)[:-1] % np.uint64(WORD_SLOTS)).astype(np.int64)
    owner = np.repeat(np.arange(len(raw)), [len(w) for w in split])
    seen = np.unique(owner * WORD_SLOTS + hashed)
    owner, slot = seen // WORD_SLOTS, seen % WORD_SLOTS
    distinct = np.bincount(owner, minlength=len(raw))
    shares = np.array([_statistics(r, len(w), len(set(w))) for r, w in zip(raw, split)]).reshape(-1, STATISTICS)
    # Square roots spread the many shares near 0 over more steps.
    steps = np.minimum((np.sqrt(shares.clip(0, 1)) * STEPS).astype(np.int64), STEPS - 1)
    owners = np.concatenate([owner, np.repeat(np.arange(len(raw)), STATISTICS)])
    slots = np.concatenate([slot, (WORD_SLOTS + np.arange(STATISTICS) * STEPS + steps).ravel()])
    values = np.concatenate([1 / np.sqrt(distinct[owner]), np.ones(steps.size)])
    order = np.argsort(owners, kind="stable")
    counts = distinct + STATISTICS
    return Features(slots[order], values[order].astype(np.float32), np.cumsum(counts) - counts)


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors[x.slots] * x.values[:, None]
        sums = np.add.reduceat(scaled, x.starts, axis=0)
        squares = np.add.reduceat(scaled**2, x.starts, axis=0)
        linear = np.add.reduceat(self.weights[x.slots] * x.values, x.starts)
        return self.bias + linear + 0.5 * (sums**2 - squares).sum(1), sums, scaled

    def score(self, x: Features) -> np.ndarray:
        """Probability that each document is good."""
        return 1 / (1 + np.exp(-self._sums(x)[0].astype(np.float64).clip(-30, 30)))

    def fit(self, texts: list[str | None], good: np.ndarray, rng: np.random.Generator) -> None:
        """Adaptive gradient steps on the log loss over shuffled groups of documents."""
        batches = np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 64))
        ready = [(features([texts[i] for i in b]), good[b]) for b in batches if len(b)]
        step_w, step_v, step_b = np.full(SLOTS, 1e-3), np.full((SLOTS, FACTORS), 1e-3), 1e-3
        for _ in range(EPOCHS):
            for at in rng.permutation(len(ready)):
                x, y = ready[at]
                _, sums, scaled = self._sums(x)
                error = (self.score(x) - y) / len(y)
                owner = np.repeat(np.arange(len(y)), np.diff(np.append(x.starts, len(x.slots))))
                pull = error[owner] * x.values
                slots, row = np.unique(x.slots, return_inverse=True)
                g_w = np.bincount(row, pull) + 1e-5 * self.weights[slots]
                each = pull[:, None] * (sums[owner] - scaled)
                g_v = np.stack([np.bincount(row, c) for c in each.T], axis=1) + 1e-4 * self.factors[slots]
                step_w[slots] += g_w**2
                step_v[slots] += g_v**2
                step_b += error.sum() ** 2
                self.weights[slots] -= (0.2 * g_w / np.sqrt(step_w[slots])).astype(np.float32)
                self.factors[slots] -= (0.05 * g_v / np.sqrt(step_v[slots])).astype(np.float32)
                self.bias -= 0.2 * error.sum() / np.sqrt(step_b)


def train(texts: list[str | None], good: np.ndarray, seed: int = 0) -> FactorizationMachine:
    """A model of the labelled texts; without any, one that scores everything 0.5."""
    rng = np.random.default_rng(seed)
    factors = rng.normal(0, 0.01, (SLOTS, FACTORS)).astype(np.float32)
    model = FactorizationMachine(0.0, np.zeros(SLOTS, dtype=np.float32), factors)
    if len(texts):
        share = (good.sum() + 1) / (len(good) + 2)
        model.bias = float(np.log(share / (1 - share)))
        model.fit(texts, good.astype(np.float64), rng)
    return model


def is_held_out(doc_id: F.Column) -> F.Column:
    """One fold in ``FOLDS`` never teaches the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document.

    Only documents outside the held-out fold with a label of 0 or 1 teach, and
    only their texts do. An empty table gives an empty result.
    """
    taught = labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    order = F.xxhash64(F.col("doc_id"), F.lit(1))
    chosen = taught.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(order, "doc_id").limit(FIT_ROWS)
    rows = documents.select("doc_id", "text").join(broadcast_checked(chosen), "doc_id").select("doc_id", "text", "quality")
    sample = rows.toArrow().sort_by("doc_id")
    model = train(sample["text"].to_pylist(), sample["quality"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            found = model.score(features(part["text"].to_pylist()))
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": found})

    scored = documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
