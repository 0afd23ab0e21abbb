"""Grouped aggregates: sums, rollups to years, scores, completeness and pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressline.functions.numeric import exact_rational_key, round_ratio
from pressline.functions.text import trend_items


def composite_score(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    scale: int = 3,
    key_scale: int = 12,
    input_scale: int = 2,
) -> DataFrame:
    """Equal-weight mean of several per-group averages, exactly.

    Each average skips its own NULLs; the score is NULL when any average is.
    Returns ``score`` rounded half-up to ``scale`` digits and ``score_key``,
    the score rounded to ``key_scale`` digits as a long, for ranking by the
    exact value. With averages ``S_i / c_i`` the mean is
    ``Σ_i S_i·Π_{j≠i} c_j / (k·Π c_j)``, computed on integers.
    """
    aggs = []
    for i, m in enumerate(metrics):
        aggs += [F.sum(m).alias(f"_s{i}"), F.count(m).alias(f"_c{i}")]
    g = df.groupBy(*keys).agg(*aggs)
    k = len(metrics)
    s = [F.col(f"_s{i}") for i in range(k)]
    c = [F.col(f"_c{i}").cast("decimal(20,0)") for i in range(k)]
    num = None
    for i in range(k):
        term = s[i]
        for j in range(k):
            if j != i:
                term = term * c[j]
        num = term if num is None else num + term
    den = F.lit(k).cast("decimal(2,0)")
    for j in range(k):
        den = den * c[j]
    any_missing = F.lit(False)
    for j in range(k):
        any_missing = any_missing | (F.col(f"_c{j}") == 0)
    score = F.when(~any_missing, round_ratio(num, den, scale, 38, input_scale))
    key = F.when(~any_missing, exact_rational_key(num, den, key_scale, input_scale))
    return g.select(*keys, *[F.col(f"_s{i}") for i in range(k)], *[F.col(f"_c{i}") for i in range(k)],
                    score.alias("score"), key.alias("score_key"))


def pivot_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    values: Sequence[int],
    measure: str,
    name: str,
) -> DataFrame:
    """Spread periods over columns named ``name.format(period)``; an absent period is NULL.

    The period list is given, so Spark needs no extra pass to discover it.
    """
    aggs = [
        F.max(F.when(F.col(period) == v, F.col(measure))).alias(name.format(v)) for v in values
    ]
    return df.groupBy(*keys).agg(*aggs)
