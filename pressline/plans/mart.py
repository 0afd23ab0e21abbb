"""Figures from several sources side by side: the city-year table and the order of a digital relaunch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.functions.timeutil import year_range
from pressline.operators.windows import number_by_ranges
from pressline.plans.circulation import yearly_city_circulation
from pressline.plans.readiness import readiness_score_by_year, readiness_scores
from pressline.plans.revenue import yearly_city_revenue

MEASURES = {
    "net_circulation": "bigint",
    "copies_sold": "bigint",
    "revenue_inr": "decimal(28,2)",
    "readiness_score": "decimal(8,3)",
    "pilot_users": "bigint",
}


def city_year_mart(
    current: DataFrame,
    prepared: DataFrame,
    readiness: DataFrame,
    reach: DataFrame,
    cities: DataFrame,
    first: int = 2019,
    last: int = 2024,
) -> DataFrame:
    """Print circulation, ad revenue, digital readiness and pilot reach per known city and year.

    A city and year has a row if any source has one; measures of the other sources are NULL.
    Every source has one row per city and year, so stacking them and taking each measure's
    only value aligns all of them with one shuffle.
    """
    pilot = reach.where(year_range("month_date", first, last)).groupBy("city_id", F.year("month_date").alias("year"))
    sources = [
        yearly_city_circulation(current, cities, first, last),
        yearly_city_revenue(prepared, current, cities, first, last),
        readiness_score_by_year(readiness, first, last),
        pilot.agg(F.sum("users_reached").alias("pilot_users")),
    ]
    aligned = [
        s.select("city_id", "year", *[F.col(m) if m in s.columns else F.lit(None).cast(t).alias(m) for m, t in MEASURES.items()])
        for s in sources
    ]
    stacked = reduce(DataFrame.unionByName, aligned)
    table = stacked.groupBy("city_id", F.col("year").cast("int").alias("year")).agg(*[F.max(m).alias(m) for m in MEASURES])
    named = table.join(cities.select("city_id", "city", "state", "tier"), "city_id")
    return named.select("city_id", "year", "city", "state", "tier", *MEASURES)


def digital_relaunch_phases(
    current: DataFrame,
    prepared: DataFrame,
    readiness: DataFrame,
    cities: DataFrame,
    first: int = 2019,
    last: int = 2024,
    phases: int = 3,
) -> DataFrame:
    """Cities that lost print circulation from ``first`` to ``last``, in equal phases, digitally readiest first.

    Equal scores go by copies lost, then by city id.
    """
    ends = F.col("year").isin(first, last)

    def lost(table: DataFrame, measure: str, name: str) -> DataFrame:
        at = lambda year: F.max(F.when(F.col("year") == year, F.col(measure)))
        return table.where(ends).groupBy("city_id").agg((at(first) - at(last)).alias(name))

    copies = lost(yearly_city_circulation(current, cities, first, last), "net_circulation", "copies_lost")
    revenue = lost(yearly_city_revenue(prepared, current, cities, first, last), "revenue_inr", "revenue_lost")
    scores = readiness_scores(readiness.where(F.col("year") == last), ["city_id"]).where(F.col("score_key").isNotNull())
    candidates = copies.where("copies_lost > 0").join(scores.select("city_id", "score", "score_key"), "city_id")
    order = [F.desc("score_key"), F.desc("copies_lost"), F.asc("city_id")]
    numbered = number_by_ranges(candidates, order, F.floor("score"), "number", "total")
    placed = numbered.join(revenue, "city_id", "left").join(cities.select("city_id", "city"), "city_id")
    return placed.select(
        "city_id",
        "city",
        F.col("score").cast("decimal(8,3)").alias("readiness_score"),
        "copies_lost",
        F.col("revenue_lost").cast("decimal(28,2)").alias("revenue_lost"),
        F.expr(f"int(1 + (number - 1) * {phases} div total)").alias("phase"),
    )
