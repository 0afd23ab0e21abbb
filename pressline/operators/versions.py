"""Latest-version reduction: keep one row per key, the greatest by an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order``, NULL counting as lowest.

    Remaining columns break any further tie, so identical rows collapse and
    the result does not depend on row order or batching. This is a grouped
    ``max`` over a struct rather than a ranking window: partial aggregation
    runs before the shuffle, so a key or a group of identical copies holding
    a large share of the rows never lands whole in one task.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    reduced = df.groupBy(*keys).agg(packed)
    return reduced.select(*keys, *[F.col("_latest")[c].alias(c) for c in order + rest]).select(
        *df.columns
    )
