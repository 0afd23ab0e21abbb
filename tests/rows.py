"""Build small DataFrames with the declared table schemas from tuples or dicts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pressline.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def dec(s) -> Decimal | None:
    return None if s is None else Decimal(str(s))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def sales(spark, rows):
    """Sales rows from dicts; ``normalized_month`` and ``loaded_at`` default from ``month_date``."""
    out = []
    for r in rows:
        r = dict(r)
        m = r["month_date"] if isinstance(r["month_date"], dt.date) else d(r["month_date"])
        r["month_date"] = m
        r.setdefault("normalized_month", m.strftime("%Y-%m"))
        r.setdefault("loaded_at", dt.datetime(m.year, m.month, 20, tzinfo=UTC))
        r.setdefault("copies_sold", None)
        r.setdefault("copies_returned", None)
        out.append(r)
    return table(spark, "edition_sales", out)


def cities(spark, rows):
    return table(spark, "city_dim", [dict(city_id=i, city=c, state="S", tier="Tier 1") for i, c in rows])


def categories(spark, rows):
    return table(
        spark,
        "ad_category_dim",
        [dict(ad_category_id=i, standard_ad_category=n, category_group=g, example_brands="A, B") for i, n, g in rows],
    )


def rates(spark):
    # Invented test rates.
    return table(
        spark,
        "currency_rates",
        [dict(currency="INR", inr_per_unit=dec(1)), dict(currency="USD", inr_per_unit=dec(80)), dict(currency="EUR", inr_per_unit=dec(90))],
    )


def bookings(spark, rows):
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("currency", "INR")
        r.setdefault("received_at", ts("2020-01-01T00:00:00"))
        r["ad_revenue"] = dec(r.get("ad_revenue"))
        out.append(r)
    return table(spark, "ad_bookings", out)
