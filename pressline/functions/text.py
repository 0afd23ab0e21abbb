"""Text built from numbers: ``period:value`` items and ordered trend strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_label(period: str | Column, value: str | Column) -> Column:
    """``period:value``; NULL when either part is NULL.

    Values should be longs or decimals so the text is plain, without
    exponents or grouping separators.
    """
    return F.concat(_col(period).cast("string"), F.lit(":"), _col(value).cast("string"))


def trend_items(period: str | Column, value: str | Column, sep: str = " -> ") -> Column:
    """Aggregate expression: ``period:value`` items in ascending period order.

    Items with a NULL value are left out; NULL when none remain. Use it inside
    ``groupBy(...).agg(...)`` on already aggregated rows (one row per period).
    """
    item = F.when(_col(value).isNotNull(), F.struct(_col(period).alias("p"), concat_label(period, value).alias("t")))
    items = F.array_sort(F.collect_list(item))
    return F.when(F.size(items) > 0, F.array_join(F.transform(items, lambda x: x["t"]), sep))
