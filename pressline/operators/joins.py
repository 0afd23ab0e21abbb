"""Joins: dimensions, group totals, period pairs and the edition-to-city bridge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in rows, that a join hands to every executor as a broadcast.
BROADCAST_ROW_LIMIT = 100_000


def rows_up_to(df: DataFrame, limit: int) -> int:
    """Row count of ``df`` when it is at most ``limit``, else ``limit + 1``; reads at most that many rows."""
    return df.limit(limit + 1).count()


def broadcast_bounded(side: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast for a side proven to hold at most ``row_bound`` rows.

    Beyond ``limit`` the side is returned unhinted, so Spark picks a shuffle
    join (or a broadcast of its own, if the runtime size allows it).
    """
    return F.broadcast(side) if row_bound <= limit else side


def broadcast_checked(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension after checking its size; beyond ``limit`` rows it joins by shuffle."""
    return broadcast_bounded(side, rows_up_to(side, limit), limit)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str | None = None,
    how: str = "inner",
    broadcast: bool | None = None,
) -> DataFrame:
    """Attach dimension columns to fact rows on an exact key match.

    ``broadcast=True`` broadcasts the dimension once ``broadcast_checked`` has
    found it within ``BROADCAST_ROW_LIMIT`` rows. Growing dimensions such as
    the city list are left to Spark: the planner broadcasts them only while
    their estimated size stays under ``spark.sql.autoBroadcastJoinThreshold``,
    and adaptive execution re-checks the real size at run time, falling back
    to a shuffle join beyond it.
    """
    dim_key = dim_key or fact_key
    right = broadcast_checked(dim) if broadcast else dim
    if dim_key == fact_key:
        return fact.join(right, on=fact_key, how=how)
    return fact.join(right, fact[fact_key] == right[dim_key], how)


def join_periods(
    df: DataFrame,
    key: Sequence[str] | str,
    value: str,
    before,
    after,
    before_name: str,
    after_name: str,
) -> DataFrame:
    """Put two periods of the same entity side by side; an entity needs both.

    Repeated rows in either period pair up with every row of the other, as an
    inner self-join does.
    """
    keys = [key] if isinstance(key, str) else list(key)
    left = df.where(before).select(*keys, F.col(value).alias(before_name))
    right = df.where(after).select(*keys, F.col(value).alias(after_name))
    return left.join(right, keys, "inner")


def edition_city_pairs(current_sales: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Edition-to-city bridge: ``(edition_id, city_id, sales_rows)``.

    ``sales_rows`` counts the current-sales rows of the pair over all months.
    With ``cities`` given, only pairs whose city id is in the city list stay.
    The bridge has one row per pair, so it is small next to the facts.
    """
    pairs = current_sales.groupBy("edition_id", "city_id").agg(F.count(F.lit(1)).alias("sales_rows"))
    if cities is not None:
        pairs = pairs.join(cities.select("city_id"), "city_id", "left_semi")
    return pairs
