"""A forecast of category revenue, tested on a year that has passed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressline.plans.revenue import category_quarter_change

def category_revenue_backtest(prepared: DataFrame, categories: DataFrame, year: int = 2024) -> DataFrame:
    """Each category's quarterly revenue of ``year``: forecast from earlier quarters only, actual, and a year before.

    The forecast takes the category's average of the same quarter in the two years before,
    moved on by the yearly growth of all categories together: a single category's quarters
    swing more from chance than its growth differs from that of the others. Growth into
    the forecast year is damped by a square root, since no year's rate lasts. Only categories with
    revenue in all eight quarters before are forecast.
    """
    quarters = category_quarter_change(prepared, categories).where(F.col("year").between(year - 2, year))
    of = lambda y: F.max(F.when(F.col("year") == y, F.col("revenue_inr")))
    table = quarters.groupBy("category_name", "quarter_num").agg(
        of(year).alias("actual_inr"), of(year - 1).alias("naive_inr"), of(year - 2).alias("older_inr")
    )
    # One row per category and quarter, and a forecast row for each of the four even if the year itself has none.
    per_category = Window.partitionBy("category_name")
    full = F.count(F.when(F.col("naive_inr").isNotNull() & F.col("older_inr").isNotNull(), 1)).over(per_category)
    used = table.withColumn("_full", full).where("_full = 4")
    everything = Window.partitionBy(F.lit(0))
    newer, older = (F.sum(c).over(everything).cast("double") for c in ("naive_inr", "older_inr"))
    growth = F.when((newer > 0) & (older > 0), newer / older).otherwise(F.lit(1.0))
    rows = used.withColumn("_growth", growth)
    last, before = F.col("naive_inr").cast("double"), F.col("older_inr").cast("double")
    forecast = F.sqrt("_growth") * (last + before * F.col("_growth")) / 2
    return rows.select("category_name", "quarter_num", forecast.alias("forecast_inr"), "actual_inr", "naive_inr")
