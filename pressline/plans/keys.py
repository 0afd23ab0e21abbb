"""Repair of mistyped reference keys in the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.functions.labels import strip_ws
from pressline.operators.joins import broadcast_checked

#: Fact table, its reference column, and the table and column it refers to.
REFERENCES = [
    ("edition_sales", "city_id", "city_dim", "city_id"),
    ("city_readiness", "city_id", "city_dim", "city_id"),
    ("pilot_city_reach", "city_id", "city_dim", "city_id"),
    ("ad_bookings", "ad_category", "ad_category_dim", "ad_category_id"),
    ("digital_pilot", "ad_category_id", "ad_category_dim", "ad_category_id"),
]


def _plain(column: str):
    """A key without outer white space and case."""
    return F.lower(strip_ws(column))


def key_repairs(facts: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``(raw_value, repaired_value, row_count)`` of every value of ``column`` that is no key.

    A value is repaired if exactly one key equals it but for case and outer white space.
    """
    known = keys.select(F.col(key).alias("raw_value")).distinct()
    unknown = facts.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    unknown = unknown.join(known, "raw_value", "left_anti").withColumn("plain", _plain("raw_value"))
    alike = known.groupBy(_plain("raw_value").alias("plain")).agg(
        F.count(F.lit(1)).alias("keys"), F.min("raw_value").alias("repaired_value")
    )
    return unknown.join(alike.where("keys = 1"), "plain", "left").select("raw_value", "repaired_value", "row_count")


def repaired(facts: DataFrame, column: str, repairs: DataFrame) -> DataFrame:
    """``facts`` with repaired values in ``column``; all rows and other columns stay as they are."""
    found = repairs.where(F.col("repaired_value").isNotNull())
    found = broadcast_checked(found.select(F.col("raw_value").alias("_raw"), F.col("repaired_value").alias("_repaired")))
    joined = facts.join(found, F.col(column) == F.col("_raw"), "left")
    return joined.withColumn(column, F.coalesce("_repaired", column)).select(*facts.columns)
