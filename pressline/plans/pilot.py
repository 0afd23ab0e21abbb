"""Digital pilot reports: reach, conversion, cost and engagement ranks per platform.

Platforms are grouped exactly as stored, so a trailing space makes a
separate platform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.functions.numeric import round_ratio
from pressline.operators.windows import rank_by_ranges, rank_overall, rank_within
from pressline.operators.joins import broadcast_checked


def platform_engagement(pilot: DataFrame, year: int = 2021) -> DataFrame:
    """Users reached per platform in one year, months compared as text, lowest first.

    The raw month label is compared with ``YYYY-01-01`` and ``YYYY-12-31`` as
    text, so ``YYYY-01`` sorts before the lower bound and drops out.
    """
    kept = pilot.where(F.col("launch_month").between(f"{year}-01-01", f"{year}-12-31"))
    g = kept.groupBy("platform").agg(F.sum("users_reached").alias(f"engagement_metric_{year}"))
    return g.withColumn("engagement_rank_asc", rank_overall(f"engagement_metric_{year}", descending=False)).orderBy(
        "engagement_rank_asc", "platform"
    )


def platform_engagement_calendar(loaded_pilot: DataFrame, year: int = 2021) -> DataFrame:
    """Users reached per platform in one calendar year (January included), lowest first."""
    kept = loaded_pilot.where(F.year("month_date") == year)
    g = kept.groupBy("platform").agg(F.sum("users_reached").alias(f"engagement_metric_{year}"))
    return g.withColumn("engagement_rank_asc", rank_overall(f"engagement_metric_{year}", descending=False)).orderBy(
        "engagement_rank_asc", "platform"
    )


def platform_engagement_all_years(loaded_pilot: DataFrame) -> DataFrame:
    """Users reached per platform for every calendar year, ranked lowest first within the year."""
    g = loaded_pilot.where(F.col("month_date").isNotNull()).groupBy(
        F.year("month_date").alias("year"), "platform"
    ).agg(F.sum("users_reached").alias("engagement_metric"))
    return g.withColumn("engagement_rank_asc", rank_within(["year"], "engagement_metric", descending=False))


def platform_monthly_engagement(loaded_pilot: DataFrame) -> DataFrame:
    """Monthly reach, downloads, conversion and bounce rate per platform."""
    g = loaded_pilot.where(F.col("month_date").isNotNull()).groupBy("platform", "month_date").agg(
        F.sum("users_reached").alias("users_reached"),
        F.sum("downloads_or_accesses").alias("downloads_or_accesses"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("avg_bounce_rate").alias("_bs"),
        F.count("avg_bounce_rate").alias("_bc"),
    )
    return g.select(
        "platform",
        "month_date",
        "users_reached",
        "downloads_or_accesses",
        "row_count",
        round_ratio("downloads_or_accesses", "users_reached", 4, 10).alias("conversion_rate"),
        round_ratio("_bs", "_bc", 2, 7, input_scale=2).alias("avg_bounce_rate"),
    )


def platform_cost_per_user(loaded_pilot: DataFrame, year: int = 2021) -> DataFrame:
    """Development plus marketing cost per user reached in one calendar year, cheapest first."""
    g = loaded_pilot.where(F.year("month_date") == year).groupBy("platform").agg(
        F.sum(F.col("dev_cost") + F.col("marketing_cost")).alias("total_cost"),
        F.sum("users_reached").alias("users_reached"),
    )
    out = g.withColumn("cost_per_user", round_ratio("total_cost", "users_reached", 2, 18))
    return out.withColumn("cost_rank", rank_overall("cost_per_user", descending=False))


def category_pilot_engagement(loaded_pilot: DataFrame, categories: DataFrame, year: int = 2021) -> DataFrame:
    """Pilot reach and user-weighted bounce rate per known ad category in one calendar year."""
    dim = broadcast_checked(categories.select("ad_category_id", F.col("standard_ad_category").alias("category_name")))
    rows = loaded_pilot.where(F.year("month_date") == year).join(dim, "ad_category_id", "inner")
    has_bounce = F.col("avg_bounce_rate").isNotNull()
    g = rows.groupBy("category_name").agg(
        F.count_distinct("platform").alias("platform_count"),
        F.sum("users_reached").alias("users_reached"),
        F.sum(F.when(has_bounce, F.col("avg_bounce_rate") * F.col("users_reached"))).alias("_num"),
        F.sum(F.when(has_bounce, F.col("users_reached"))).alias("_den"),
    )
    return g.select(
        "category_name",
        "platform_count",
        "users_reached",
        round_ratio("_num", "_den", 2, 7, input_scale=2).alias("weighted_bounce_rate"),
    )


def city_pilot_engagement(reach: DataFrame, cities: DataFrame, year: int = 2021) -> DataFrame:
    """People that the digital pilot reached in every known city in one calendar year, lowest first.

    Cities that it never reached count 0 users and share the first rank. ``top_platform`` reached
    the most users in the city; of equal ones it is the first by name.
    """
    months = F.col("month_date").between(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date"))
    per_platform = reach.where(months).groupBy("city_id", "platform").agg(
        F.sum("users_reached").alias("users"), F.sum("downloads_or_accesses").alias("downloads")
    )
    used = F.col("users") > 0
    per_city = per_platform.groupBy("city_id").agg(
        F.sum("users").alias("users_reached"),
        F.sum("downloads").alias("downloads_or_accesses"),
        F.count_if(used).alias("platforms"),
        F.min(F.when(used, F.struct(-F.col("users"), "platform")))["platform"].alias("top_platform"),
    )
    counts = ["users_reached", "downloads_or_accesses", "platforms"]
    known = cities.select("city_id", "city").join(per_city, "city_id", "left").fillna(0, counts)
    fewest = known.withColumn("fewest", -F.col("users_reached"))
    ranked = rank_by_ranges(fewest, [], "fewest", F.floor(F.col("fewest") / 1000), "engagement_rank")
    return ranked.select("city_id", "city", *counts, "top_platform", "engagement_rank")
