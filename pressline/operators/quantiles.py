"""Exact per-group quantiles without gathering a group into one task.

Rows are range-partitioned on ``(group keys, value)`` and sorted inside each
partition, so a very large group is spread over many tasks in value order.
Each row's position inside its partition comes from
``monotonically_increasing_id`` (the partition index sits in the upper bits,
the row's position in the lower bits). A small table of per-partition block
sizes turns positions into ranks within the group; only the few rows at the
wanted ranks are then gathered.

The numbered rows are checkpointed to the session's checkpoint folder: every
later step reads the same positions, and a lost executor cannot renumber
them by recomputing a partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressline.runtime import checkpoint_root


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    partitions: int | None = None,
) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and one double column per named probability.

    The ``p``-quantile is the linear interpolation at 0-based position
    ``(n - 1)·p`` of the ascending values, repeated values counted each time.
    """
    keys = list(keys)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    ordered = base.repartitionByRange(n_parts, *keys, "_v").sortWithinPartitions(*keys, "_v")
    checkpoint_root(spark)
    placed = ordered.select(
        *keys,
        "_v",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_local"),
    ).checkpoint()
    blocks = placed.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    totals = blocks.groupBy(*keys).agg(F.sum("_cnt").alias("n"))

    wanted = []
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(pos).cast("long")
        hi = F.least(lo + 1, F.col("n") - 1)
        wanted.append(F.struct(F.lit(name).alias("q"), lo.alias("r"), F.lit("lo").alias("side")))
        wanted.append(F.struct(F.lit(name).alias("q"), hi.alias("r"), F.lit("hi").alias("side")))
    targets = totals.select(*keys, F.explode(F.array(*wanted)).alias("t")).select(
        *keys, "t.q", "t.r", "t.side"
    )
    # Translate wanted ranks into (partition, local position) pairs on the small tables.
    located = targets.join(blocks, keys).where(
        (F.col("r") >= F.col("_offset")) & (F.col("r") < F.col("_offset") + F.col("_cnt"))
    ).select(*keys, "q", "side", "_pid", (F.col("_first") + F.col("r") - F.col("_offset")).alias("_local"))
    picked = placed.join(located, [*keys, "_pid", "_local"], "inner")
    # One row per (group, quantile) with its lo and hi values.
    per_q = picked.groupBy(*keys, "q").agg(
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("_hi"),
    )
    frac_cols = []
    out = totals
    for name, p in probs.items():
        q = per_q.where(F.col("q") == name).select(*keys, F.col("_lo").alias(f"_lo_{name}"), F.col("_hi").alias(f"_hi_{name}"))
        out = out.join(q, keys, "left")
        pos = (F.col("n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo_v = F.col(f"_lo_{name}").cast("double")
        hi_v = F.col(f"_hi_{name}").cast("double")
        frac_cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return out.select(*keys, "n", *frac_cols)
