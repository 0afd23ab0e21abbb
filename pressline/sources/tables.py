"""Declared schemas of the input tables and a loader that applies them.

Columns are read by name with the declared types, so a file with extra
columns or a different column order still loads, and a type drift fails the
read instead of silently changing arithmetic downstream.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampType()
_MONEY = T.DecimalType(18, 2)
_PCT = T.DecimalType(5, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "city_dim": _schema(("city_id", _S), ("city", _S), ("state", _S), ("tier", _S)),
    "ad_category_dim": _schema(
        ("ad_category_id", _S),
        ("standard_ad_category", _S),
        ("category_group", _S),
        ("example_brands", _S),
    ),
    "currency_rates": _schema(("currency", _S), ("inr_per_unit", T.DecimalType(12, 6))),
    "ad_bookings": _schema(
        ("edition_id", _S),
        ("ad_category", _S),
        ("quarter", _S),
        ("ad_revenue", _MONEY),
        ("currency", _S),
        ("comments", _S),
        ("received_at", _TS),
    ),
    "edition_sales": _schema(
        ("edition_id", _S),
        ("city_id", _S),
        ("month_date", _D),
        ("normalized_month", _S),
        ("copies_sold", _L),
        ("copies_returned", _L),
        ("net_circulation", _L),
        ("loaded_at", _TS),
    ),
    "city_readiness": _schema(
        ("row_index", _L),
        ("city_id", _S),
        ("quarter", _S),
        ("literacy_rate", _PCT),
        ("smartphone_penetration", _PCT),
        ("internet_penetration", _PCT),
    ),
    "digital_pilot": _schema(
        ("row_index", _L),
        ("platform", _S),
        ("launch_month", _S),
        ("ad_category_id", _S),
        ("dev_cost", _L),
        ("marketing_cost", _L),
        ("users_reached", _L),
        ("downloads_or_accesses", _L),
        ("avg_bounce_rate", _PCT),
        ("cumulative_feedback_from_customers", _S),
    ),
    "edition_dim": _schema(("edition_id", _S), ("edition_name", _S), ("home_city_id", _S)),
    "pilot_city_reach": _schema(
        ("platform", _S),
        ("city_id", _S),
        ("month_date", _D),
        ("users_reached", _L),
        ("downloads_or_accesses", _L),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazy access to the tables of one folder; each is read on first use."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
