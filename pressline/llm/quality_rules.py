"""Rule-based quality filter whose cutoffs carry a statistical guarantee.

Every document gets a few shares between 0 and 1: how much of it is symbols,
shouting, repeated lines or repeated phrases. Each share has its own cutoff in
each stratum (language), and a document breaks the rules when any share reaches
its cutoff.

The cutoffs come from labelled documents. ``PATH`` is a fixed sequence of steps,
each of which tightens the cutoff of one share and keeps the others. For each
stratum and each step, the exact binomial tail gives the probability of seeing so
few good documents rejected by all cutoffs together if the true rate of false
rejection were above ``max_false_rejection``. The last step for which that
probability stays below ``error / strata`` wins. The division corrects for testing
several strata at once. Within a stratum every step rejects what the one before it
rejects, so the tail probability only grows along the path, and that sequence
needs no further correction. A stratum with too few labels to prove anything gets
no cutoffs, and rejects nothing beyond the base rules.

Everything here is built from Spark column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressline.llm.text import SPACES, words
from pressline.operators.joins import broadcast_checked

LANGUAGES = ("en", "fr", "de", "es")
CUTOFFS = tuple(c / 20 for c in range(20, 0, -1))
#: Prose of any language has a smaller share of capitals.
LOUD = 0.2
#: (share, cutoff) of every step. Shares that good texts hardly have come first, because
#: the path ends at the first step that rejects too many of them. Repetition is common in
#: good texts, so it comes after symbols and shouting.
PATH = (
    *(("symbols", c) for c in CUTOFFS),
    *(("loud", c) for c in CUTOFFS if c >= LOUD),
    *((share, c) for c in CUTOFFS for share in ("dup_lines", "repeat_words")),
    *(("loud", c) for c in CUTOFFS if c < LOUD),
)
MIN_WORDS = 50

#: Up to so many labelled documents are found by a broadcast.
BROADCAST_IDS = 1_000_000
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(w: Column) -> Column:
    """Sorted three-word windows of the word array ``w`` as (hash, position)."""
    window = lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("p"))
    windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), window)
    return F.when(F.size(w) >= 3, F.sort_array(windows))


def _first_step(name: str, share: Column) -> Column:
    """The first step of ``PATH`` whose cutoff for the share ``name`` is reached, or null."""
    steps = [(i, c) for i, (n, c) in enumerate(PATH) if n == name]
    missed = F.filter(F.array(*[F.lit(c) for _, c in steps]), lambda c: c > share)
    return F.get(F.array(*[F.lit(i) for i, _ in steps]), F.size(missed))


def measure(documents: DataFrame, *carried: Column) -> DataFrame:
    """Counts and shares of every whole text, beside the ``carried`` columns.

    A null text counts as empty. ``n_dup_lines`` counts lines that hold a word
    and equal an earlier line; ``n_repeat_words`` counts words inside three-word
    windows that occur at least twice in the text, the first occurrence included.
    ``first_step`` is the first step of ``PATH`` that rejects the text, or null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    carried_names = [f"_carried{i}" for i in range(len(carried))]
    base = documents.select(
        *[c.alias(n) for c, n in zip(carried, carried_names)],
        words(text).alias("w"),
        F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0).alias("lines"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.length(text).alias("length"),
        F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")).alias("plain_length"),
        F.length(F.regexp_replace(text, r"[A-Z!]+", "")).alias("quiet_length"),
    )
    grams = base.select(
        *carried_names,
        "word_chars",
        F.size("w").cast("long").alias("n_words"),
        (F.col("length") - F.col("plain_length")).cast("long").alias("n_symbols"),
        (F.col("length") - F.col("quiet_length")).cast("long").alias("n_loud"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("w")).alias("g"),
    )
    same = lambda x, i: (x["h"] == F.get("g", i - 1)["h"]) | (x["h"] == F.get("g", i + 1)["h"])
    spread = F.transform(F.filter("g", same), lambda x: F.array(x["p"], x["p"] + 1, x["p"] + 2))
    counted = grams.select(
        *carried_names,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.greatest(F.size(F.array_distinct(F.flatten(spread))), F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_loud",
        "n_lines",
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    first_step = F.least(
        _first_step("symbols", share("n_symbols", "word_chars")),
        _first_step("loud", share("n_loud", "word_chars")),
        _first_step("dup_lines", share("n_dup_lines", "n_lines")),
        _first_step("repeat_words", share("n_repeat_words", "n_words")),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    row = F.struct(*_COUNTS, first_step.alias("first_step"), failed.alias("base_failed"))
    # Filters on a generated row stay above it. Pushed into the steps above, they
    # would split the text anew for every word.
    return counted.select(*carried_names, F.inline(F.array(row)))


def stratum_of(lang: Column, languages: Sequence[str] = LANGUAGES) -> Column:
    """The language, or ``other`` for a null or unlisted one, so the number of strata is fixed."""
    return F.when(lang.isin(*languages), lang).otherwise(F.lit("other"))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), or 1 where k is not below the mean.

    Below the mean the terms grow towards k, so they are summed downwards from
    the largest one, whose logarithm is exact enough for any n.
    """
    odds = (1 - rate) / rate
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    log_choose = F.aggregate(steps, F.lit(0.0), lambda acc, i: acc + F.log((n - i + 1).cast("double") / i))
    log_top = log_choose + k * math.log(rate) + (n - k) * math.log1p(-rate)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def down(acc: Column, j: Column) -> Column:
        i = k - j + 1
        term = acc["term"] * i / (n - i + 1) * odds
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    total = F.aggregate(steps, start, down, lambda acc: acc["total"])
    return F.when(k < n * rate, F.exp(log_top) * total).otherwise(1.0)


def fit_cutoffs(
    measured: DataFrame,
    max_false_rejection: float = 0.02,
    error: float = 0.1,
    strata: int = len(LANGUAGES) + 1,
) -> DataFrame:
    """``(stratum, last_step)`` from rows of ``(stratum, first_step, good)``.

    The cutoffs of a stratum are those of ``PATH`` up to its last step. Only good
    documents decide, because only they can be rejected wrongly. Strata whose
    labels prove no step are absent.
    """
    sizes = measured.where("good").groupBy("stratum", "first_step").agg(F.count("*").alias("size"))
    counts = sizes.groupBy("stratum").agg(
        F.sum("size").alias("n"), F.collect_list(F.struct("first_step", "size")).alias("sizes")
    )
    tests = counts.select("stratum", "n", "sizes", F.explode(F.sequence(F.lit(0), F.lit(len(PATH) - 1))).alias("step"))
    rejected = F.filter("sizes", lambda x: x["first_step"] <= F.col("step"))
    k = F.aggregate(rejected, F.lit(0).cast("long"), lambda total, x: total + x["size"])
    tests = tests.select("stratum", "n", "step", k.alias("k"))
    proven = binomial_tail(F.col("k"), F.col("n"), max_false_rejection) <= error / strata
    return tests.where(proven).groupBy("stratum").agg(F.max("step").alias("last_step"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``. ``cutoffs`` has at most one row per stratum, a fixed number, so it is broadcast."""
    over = F.coalesce(F.col("first_step") <= F.col("last_step"), F.lit(False))
    joined = measured.join(F.broadcast(cutoffs), "stratum", "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~over).drop("last_step")


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: the counts, ``base_failed`` and ``kept``.

    The texts are read once: their counts are checkpointed and serve both the
    cutoffs and the verdicts. ``labels`` needs ``doc_id`` and ``quality`` (1 is
    good); null labels decide nothing. Repeated documents each get a row. Empty
    tables give an empty result.
    """
    measured = (
        measure(documents, F.col("doc_id"), stratum_of(F.col("lang")))
        .withColumnsRenamed({"_carried0": "doc_id", "_carried1": "stratum"})
        .checkpoint()
    )
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = fit_cutoffs(measured.join(good, "doc_id", "left_semi").withColumn("good", F.lit(True)))
    return judge(measured, cutoffs).select("doc_id", *_COUNTS, "base_failed", "kept")


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns, whatever they are called.

    The cutoffs need the counts of labelled documents only. The verdicts stay beside
    their texts instead of being joined back, so no text is shuffled.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    labelled = documents.join(broadcast_checked(good, BROADCAST_IDS), "doc_id", "left_semi")
    sample = measure(labelled, stratum_of(F.col("lang"))).withColumnRenamed("_carried0", "stratum")
    cutoffs = fit_cutoffs(sample.withColumn("good", F.lit(True)))
    measured = measure(documents, F.struct("*"), stratum_of(F.col("lang"))).withColumnsRenamed(
        {"_carried0": "document", "_carried1": "stratum"}
    )
    return judge(measured, cutoffs).where("kept").select("document.*")
