"""Sorting and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressline.operators.windows import rank_overall, rank_within


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """At most ``k`` rows by ``order``; include tie-breakers in ``order``.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k and one
    small merge, never a full sort.
    """
    return df.orderBy(*order).limit(k)
