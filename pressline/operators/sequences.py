"""Previous row in a long ordered sequence, without one task per sequence.

A city's sales rows ordered by month and edition form one sequence. A plain
``lag`` over ``partitionBy(city)`` sends a whole city to one task, and one
city may hold a large share of all rows. Here the sequence is split by month:
``lag`` runs inside each (entity, month) block, each block is summarised by
its last value, and a second ``lag`` over those one-row-per-month summaries
supplies the previous value for each block's first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_sequence(
    df: DataFrame,
    entity: Sequence[str],
    block: str,
    position: str,
    value: str,
    out: str = "prev_value",
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row ordered by ``(block, position)`` within ``entity``.

    ``(entity, block, position)`` must identify a row. The previous row's
    value is taken even when it is NULL; the first row of an entity gets NULL.
    """
    entity = list(entity)
    in_block = Window.partitionBy(*entity, block).orderBy(position)
    rows = df.withColumn("_prev_in_block", F.lag(value).over(in_block)).withColumn(
        "_first_in_block", F.lag(position).over(in_block).isNull()
    )
    last_of_block = df.groupBy(*entity, block).agg(
        F.max(F.struct(F.col(position), F.col(value)))[value].alias("_last")
    )
    by_block = Window.partitionBy(*entity).orderBy(block)
    carried = last_of_block.select(
        *entity, block, F.lag("_last").over(by_block).alias("_prev_block_last")
    )
    joined = rows.join(carried, [*entity, block], "inner")
    prev = F.when(F.col("_first_in_block"), F.col("_prev_block_last")).otherwise(F.col("_prev_in_block"))
    return joined.withColumn(out, prev).drop("_prev_in_block", "_first_in_block", "_prev_block_last")
