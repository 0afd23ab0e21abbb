"""Mix sources to target weights by repeating or thinning their documents.

The mix has as many words as the corpus. Each source gets its share by weight,
but never more than ``max_repeats`` times what it has; what it cannot take goes
to the others by weight. A source's repetition rate is its target over its size:
each document is taken ``floor(rate)`` times, and once more with a probability
equal to the fraction, drawn from a hash of the document so that reruns agree.
Where a source has few documents, or a few hold most of its words, one draw can end
far from the target. So each source tries a fixed set of hash seeds and uses the one
whose documents come closest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressline.llm.text import word_count
from pressline.operators.joins import broadcast_checked

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Hash seeds that every source tries.
SEEDS = 64


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources take the ``weights`` in turn, in code-point order with null last.
    Sharing out what capped sources leave, until none is above its cap, ends at
    one common level of words per unit of weight, with every capped source below
    it. Sorting sources by the level at which they fill up gives that level
    directly. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights))
    sources = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left_over = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left_over / F.sum("weight").over(after))
    # The level holds from the first source that it does not fill up; later rows only show lower ones.
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    common = F.max(open_level).over(everything)
    return levels.withColumn("common", common).select(
        "source",
        "source_size",
        F.least(F.col("cap"), F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def copies(key: Column, source_size: Column, target: Column, seed: Column) -> Column:
    """How often a document is taken; 0 where its source has no words."""
    rate = F.coalesce(F.try_divide(target, source_size), F.lit(0.0))
    draw = F.pmod(F.xxhash64(key, seed.cast("int")), F.lit(1 << 53)) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_draws(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """``source_targets`` with the ``seed`` that each source uses, from rows of ``(doc_id, source, size)``.

    The totals of all seeds come from one grouped sum. ``seed`` is the first one tried.
    """
    targets = source_targets(sizes).withColumnRenamed("source", "target_source").checkpoint()
    joined = sizes.join(broadcast_checked(targets), F.col("source").eqNullSafe(F.col("target_source")))
    taken = lambda k: F.col("size") * copies(F.col("doc_id"), F.col("source_size"), F.col("target"), F.lit(k))
    tried = range(seed, seed + SEEDS)
    totals = joined.groupBy("target_source", "source_size", "target").agg(*[F.sum(taken(k)).alias(f"taken{k}") for k in tried])
    misses = [F.struct(F.abs(F.col(f"taken{k}") - F.col("target")).alias("by"), F.lit(k).alias("seed")) for k in tried]
    return totals.select("target_source", "source_size", "target", F.array_min(F.array(*misses))["seed"].alias("seed"))


def mix_plan(documents: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: its size in words and how many of them the mix takes.

    A null or blank text has size 0. Rows that repeat a ``doc_id`` share its
    draw. The texts are read once, for their sizes.
    """
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    draws = broadcast_checked(source_draws(sizes, seed).checkpoint())
    joined = sizes.join(draws, F.col("source").eqNullSafe(F.col("target_source")))
    taken = F.col("size") * copies(F.col("doc_id"), F.col("source_size"), F.col("target"), F.col("seed"))
    return joined.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns.

    Blank documents follow their source's rate like any other.
    """
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    draws = broadcast_checked(source_draws(sizes, seed).checkpoint())
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("key"), F.col("source").alias("from"))
    joined = rows.join(draws, F.col("from").eqNullSafe(F.col("target_source")))
    n = copies(F.col("key"), F.col("source_size"), F.col("target"), F.col("seed"))
    repeated = joined.withColumn("n", n).where("n > 0")
    return repeated.select("document", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))).select("document.*")
