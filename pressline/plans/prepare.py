"""Preparation: the tables every report starts from.

* current sales: the latest loaded version of every edition and month;
* prepared revenue: advertising lines with a parsed quarter and a rupee amount;
* loaded readiness, pilot and city tables with parsed labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.functions.labels import (
    clean_name,
    normalize_currency,
    parse_month,
    parse_quarter,
    strip_ws,
    tier_number,
)
from pressline.operators.versions import latest_version
from pressline.operators.joins import broadcast_checked

SALES_KEY = ["edition_id", "month_date"]
# Which version of an edition-month wins: latest load, then the greatest
# counts, then the greatest city id; NULL is lowest in each.
SALES_VERSION_ORDER = ["loaded_at", "net_circulation", "copies_sold", "copies_returned", "city_id"]


def current_edition_sales(sales: DataFrame) -> DataFrame:
    """Latest version of every (edition_id, month_date); identical rows collapse."""
    return latest_version(sales, SALES_KEY, SALES_VERSION_ORDER)


def prepare_ad_revenue(bookings: DataFrame, rates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per advertising line with ``year``, ``quarter_num`` and ``ad_revenue_in_inr``.

    Unparseable quarters give NULL year and quarter; an unknown or missing
    currency keeps its row with a NULL rupee amount (see ``convert_currency``).
    """
    year, quarter_num = parse_quarter("quarter")
    lines = bookings.select(
        "edition_id",
        "ad_category",
        "quarter",
        year.alias("year"),
        quarter_num.alias("quarter_num"),
        "ad_revenue",
        normalize_currency("currency").alias("currency"),
        "comments",
        "received_at",
        *keep,
    )
    converted = convert_currency(lines, rates, "ad_revenue", "currency", "ad_revenue_in_inr")
    return converted.select(
        "edition_id",
        "ad_category",
        "quarter",
        "year",
        "quarter_num",
        "ad_revenue",
        "currency",
        "ad_revenue_in_inr",
        "comments",
        "received_at",
        *keep,
    )


def convert_currency(df: DataFrame, rates: DataFrame, amount: str, currency: str, out: str) -> DataFrame:
    """Add ``out``: ``amount`` in rupees at the rate of its row's ``currency``, rounded half-up to paise.

    ``rates`` holds ``(currency, inr_per_unit)``, one row per currency. It is
    broadcast once its size is checked; past the limit it joins by shuffle.
    A currency without a rate, or a NULL one, keeps its row with a NULL amount.
    """
    rate = broadcast_checked(rates.select(F.col("currency").alias("_rate_currency"), F.col("inr_per_unit").alias("_rate")))
    joined = df.join(rate, df[currency] == rate["_rate_currency"], "left")
    value = F.round(F.col(amount) * F.col("_rate"), 2).cast("decimal(18,2)")
    return joined.withColumn(out, value).drop("_rate_currency", "_rate")


def load_city_readiness(readiness: DataFrame) -> DataFrame:
    """Readiness rows without the export index and with a parsed quarter; all rows kept."""
    year, quarter_num = parse_quarter("quarter")
    return readiness.select(
        "city_id",
        "quarter",
        year.alias("year"),
        quarter_num.alias("quarter_num"),
        "literacy_rate",
        "smartphone_penetration",
        "internet_penetration",
    )


def load_digital_pilot(pilot: DataFrame) -> DataFrame:
    """Pilot rows without the export index, with ``month_date`` and ``normalized_month``."""
    month_date, normalized = parse_month("launch_month")
    return pilot.select(
        "platform",
        "launch_month",
        month_date.alias("month_date"),
        normalized.alias("normalized_month"),
        "ad_category_id",
        "dev_cost",
        "marketing_cost",
        "users_reached",
        "downloads_or_accesses",
        "avg_bounce_rate",
        "cumulative_feedback_from_customers",
    )


def load_city_dim(cities: DataFrame) -> DataFrame:
    """City rows keyed by a present, unique city_id, with cleaned name, state and tier."""
    kept = (
        cities.where(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("city", "state", "tier")).alias("_r"))
        .where(F.col("_n") == 1)
        .select("city_id", "_r.city", "_r.state", "_r.tier")
    )
    return kept.select(
        "city_id",
        "city",
        "state",
        "tier",
        clean_name("city").alias("city_clean"),
        F.upper(strip_ws("state")).alias("state_clean"),
        tier_number("tier").alias("tier_num"),
    )
