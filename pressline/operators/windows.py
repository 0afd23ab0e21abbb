"""Ranks within groups, over a whole table, and spread over value ranges.

Windows are applied to aggregated rows (one per entity and period), so a
partition holds one entity's periods, never a raw fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, descending: bool) -> Column:
    c = F.col(metric)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def rank_within(keys: Sequence[str], metric: str, descending: bool = True) -> Column:
    """Rank per group; ties share a rank and leave gaps, NULL metrics rank last."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(_order(metric, descending)))


def rank_overall(metric: str, descending: bool = True) -> Column:
    """Rank across the whole input; only for inputs with one row per entity."""
    return F.rank().over(Window.orderBy(_order(metric, descending)))


def rank_by_ranges(df: DataFrame, keys: Sequence[str], metric: str, bucket: Column, name: str) -> DataFrame:
    """Add the descending rank of ``metric`` within ``keys``, without one task per group.

    ``bucket`` must never fall as ``metric`` rises. Rows are ranked within their
    bucket, and the number of rows in higher buckets is added. NULL metrics rank last.
    """
    rows = df.withColumn("_bucket", F.when(F.col(metric).isNotNull(), bucket.cast("double")))
    sizes = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    higher = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    above = sizes.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_size").over(higher), F.lit(0)).alias("_above"),
    )
    match = F.col("_bucket").eqNullSafe(F.col("_of"))
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    rank = (rank_within([*keys, "_bucket"], metric) + F.col("_above")).cast("int")
    return rows.join(above, match).withColumn(name, rank).select(*df.columns, name)


def number_by_ranges(df: DataFrame, order: Sequence[Column], bucket: Column, name: str, total: str) -> DataFrame:
    """Number all rows from 1 in ``order`` and add their ``total``, without one task for the whole table.

    ``bucket`` must never rise along ``order``, and have few values. Rows are numbered within
    their bucket, after all rows of higher buckets.
    """
    rows = df.withColumn("_bucket", bucket.cast("double"))
    sizes = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy(F.lit(0))
    higher = whole.orderBy(F.col("_bucket").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_size").over(higher), F.lit(0)).alias("_above"),
        F.sum("_size").over(whole).alias(total),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = rows.join(starts, F.col("_bucket").eqNullSafe(F.col("_of"))).withColumn(name, within + F.col("_above"))
    return numbered.select(*df.columns, name, total)
