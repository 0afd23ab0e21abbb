"""Data-quality audits of the raw exports.

Audits that count distinct rows first group identical rows together
(``groupBy`` over every column treats NULLs as equal) and carry each group's
row count upward, so identical copies are reduced map-side before any
shuffle and every later step works on distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.functions.labels import normalize_currency, parse_month, parse_quarter, yes_no
from pressline.functions.labels import clean_name
from pressline.functions.timeutil import at_least_days_after, days_after, month_close, quarter_close
from pressline.plans.prepare import SALES_KEY, SALES_VERSION_ORDER
from pressline.operators.joins import broadcast_checked


def _distinct_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _weighted(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("_copies")).otherwise(F.lit(0))).cast("long")


def sales_quality_audit(sales: DataFrame, cities: DataFrame) -> DataFrame:
    """One-row summary: duplicates, restatements, missing values, mismatches, unknown cities, late loads."""
    d = _distinct_with_counts(sales)
    known = cities.select(F.col("city_id").alias("_known")).distinct()
    d = d.join(known, d["city_id"] == known["_known"], "left")
    sold, ret, net = F.col("copies_sold"), F.col("copies_returned"), F.col("net_circulation")
    per_key = d.groupBy(*SALES_KEY).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        _weighted(F.col("city_id").isNull()).alias("null_city"),
        _weighted(sold.isNull()).alias("null_sold"),
        _weighted(ret.isNull()).alias("null_returned"),
        _weighted(net.isNull()).alias("null_net"),
        _weighted(sold.isNotNull() & ret.isNotNull() & net.isNotNull() & (net != sold - ret)).alias("net_mismatch"),
        _weighted(F.col("city_id").isNotNull() & F.col("_known").isNull()).alias("unknown_city"),
        _weighted(at_least_days_after("loaded_at", month_close("month_date"), 60)).alias("late_rows"),
    )
    return per_key.agg(
        F.sum("rows").cast("long").alias("total_rows"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("duplicate_rows"),
        F.count(F.when(F.col("versions") > 1, F.lit(1))).alias("restated_keys"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
            for c in ["null_city", "null_sold", "null_returned", "null_net", "net_mismatch", "unknown_city", "late_rows"]
        ],
    )


def bookings_quality_audit(bookings: DataFrame, rates: DataFrame, categories: DataFrame) -> DataFrame:
    """One-row summary of advertising lines: repeats, unparsed quarters, missing amounts and rates, lateness."""
    d = _distinct_with_counts(bookings)
    year, qn = parse_quarter("quarter")
    d = d.select("*", year.alias("_year"), qn.alias("_qn"), normalize_currency("currency").alias("_cur"))
    rate = broadcast_checked(rates.select(F.col("currency").alias("_rate_cur"), "inr_per_unit"))
    cats = broadcast_checked(categories.select(F.col("ad_category_id").alias("_cat")).distinct())
    d = d.join(rate, d["_cur"] == rate["_rate_cur"], "left").join(cats, d["ad_category"] == cats["_cat"], "left")
    amount = F.col("ad_revenue")
    return d.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        _weighted(F.col("_year").isNull()).alias("unparsed_quarter"),
        _weighted(amount.isNull()).alias("null_amount"),
        _weighted(amount.isNotNull() & F.col("inr_per_unit").isNull()).alias("no_rate"),
        _weighted(F.col("_cat").isNull()).alias("unknown_category"),
        _weighted(F.col("_year").isNotNull() & ((F.col("_year") < 2019) | (F.col("_year") > 2024))).alias("outside_years"),
        _weighted(
            F.col("_year").isNotNull() & at_least_days_after("received_at", quarter_close("_year", "_qn"), 90)
        ).alias("late_rows"),
        _weighted(amount < 0).alias("negative_amount"),
    )


def quarter_label_parse(bookings: DataFrame, readiness: DataFrame) -> DataFrame:
    """Every distinct raw quarter label with its parse and its row count in each table."""
    b = bookings.groupBy(F.col("quarter").alias("label")).agg(F.count(F.lit(1)).alias("booking_rows"))
    r = readiness.groupBy(F.col("quarter").alias("label")).agg(F.count(F.lit(1)).alias("readiness_rows"))
    # NULL labels are not label texts; both tables promise a quarter on every row.
    joined = b.where(F.col("label").isNotNull()).join(r.where(F.col("label").isNotNull()), "label", "full")
    year, qn = parse_quarter("label")
    return joined.select(
        "label",
        year.alias("year"),
        qn.alias("quarter_num"),
        F.coalesce("booking_rows", F.lit(0)).alias("booking_rows"),
        F.coalesce("readiness_rows", F.lit(0)).alias("readiness_rows"),
    )


def currency_normalization(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Every distinct raw currency value with its code, rate, rows, raw amount and converted rows."""
    g = bookings.groupBy(F.col("currency").alias("raw_currency")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("ad_revenue").cast("decimal(28,2)").alias("raw_amount"),
        F.count("ad_revenue").alias("_with_amount"),
    )
    g = g.withColumn("currency", normalize_currency("raw_currency"))
    rate = broadcast_checked(rates.select(F.col("currency").alias("_rate_cur"), "inr_per_unit"))
    j = g.join(rate, g["currency"] == rate["_rate_cur"], "left")
    return j.select(
        "raw_currency",
        "currency",
        "inr_per_unit",
        "row_count",
        "raw_amount",
        F.when(F.col("inr_per_unit").isNotNull(), F.col("_with_amount")).otherwise(F.lit(0)).alias("converted_rows"),
    )


def month_label_parse(pilot: DataFrame, year: int = 2021) -> DataFrame:
    """Every distinct pilot month label: calendar month, rows, and both in-year tests."""
    g = pilot.groupBy("launch_month").agg(F.count(F.lit(1)).alias("row_count"))
    month_date, normalized = parse_month("launch_month")
    g = g.select("launch_month", month_date.alias("month_date"), normalized.alias("normalized_month"), "row_count")
    in_text = F.col("launch_month").between(f"{year}-01-01", f"{year}-12-31")
    return g.select(
        "*",
        yes_no(in_text).alias("in_text_range"),
        yes_no(F.year("month_date") == year).alias("in_calendar_year"),
    )


def city_name_collisions(cities: DataFrame) -> DataFrame:
    """Cleaned city names shared by two or more city ids."""
    g = cities.select("city_id", "city", clean_name("city").alias("city_clean")).groupBy("city_clean").agg(
        F.count_distinct("city_id").alias("city_count"),
        F.count_distinct("city").alias("spellings"),
        F.min("city_id").alias("min_city_id"),
    )
    return g.where(F.col("city_count") >= 2)


def unknown_key_report(
    sales: DataFrame, readiness: DataFrame, bookings: DataFrame, pilot: DataFrame, cities: DataFrame, categories: DataFrame
) -> DataFrame:
    """Reference values that match no key of the table they point to, with row counts."""
    city_keys = cities.select(F.col("city_id").alias("value")).distinct()
    cat_keys = categories.select(F.col("ad_category_id").alias("value")).distinct()
    edition_keys = sales.select(F.col("edition_id").alias("value")).distinct()
    checks = [
        ("edition_sales.city_id", sales, "city_id", city_keys),
        ("city_readiness.city_id", readiness, "city_id", city_keys),
        ("ad_bookings.ad_category", bookings, "ad_category", cat_keys),
        ("digital_pilot.ad_category_id", pilot, "ad_category_id", cat_keys),
        ("ad_bookings.edition_id", bookings, "edition_id", edition_keys),
    ]
    parts = []
    for source, df, col, keys in checks:
        counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        parts.append(counts.join(keys, "value", "left_anti").select(F.lit(source).alias("source"), "value", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def net_circulation_mismatch(current: DataFrame) -> DataFrame:
    """Current rows whose net circulation differs from copies sold minus returned."""
    sold, ret, net = F.col("copies_sold"), F.col("copies_returned"), F.col("net_circulation")
    rows = current.where(sold.isNotNull() & ret.isNotNull() & net.isNotNull() & (net != sold - ret))
    return rows.select(
        "edition_id",
        "month_date",
        "city_id",
        "copies_sold",
        "copies_returned",
        "net_circulation",
        (net - (sold - ret)).alias("difference"),
    )


def sales_restatement_log(sales: DataFrame) -> DataFrame:
    """Edition-months loaded in more than one distinct version, with the spread and the version kept."""
    d = sales.distinct()
    rest = [c for c in d.columns if c not in SALES_KEY and c not in SALES_VERSION_ORDER]
    g = d.groupBy(*SALES_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min("net_circulation").alias("min_net"),
        F.max("net_circulation").alias("max_net"),
        F.max(F.struct(*SALES_VERSION_ORDER, *rest))["net_circulation"].alias("current_net"),
    )
    return g.where(F.col("versions") >= 2)


def late_sales_arrivals(sales: DataFrame) -> DataFrame:
    """Per sales month: rows, rows loaded 60 days or more after the month closed, and the longest delay."""
    close = month_close("month_date")
    return sales.groupBy("month_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(at_least_days_after("loaded_at", close, 60), F.lit(1))).alias("late_rows"),
        F.max(days_after("loaded_at", close)).alias("max_delay_days"),
    )


def late_booking_lines(prepared: DataFrame, days: int = 90) -> DataFrame:
    """Per edition and quarter with late lines: lines received ``days`` days or more after the quarter closed.

    The revenue side of ``late_sales_arrivals``: a late line changes a
    quarter's revenue after it was first reported. The default threshold is
    the one ``bookings_quality_audit`` counts late lines with. Lines with an unreadable
    quarter or no receipt time cannot be judged and take no part. Each row
    gives the quarter's lines, its late lines and their rupee amount, and
    the longest delay in whole days. One grouped aggregate with map-side
    combining, so a hot edition costs one row per task in the shuffle.
    """
    close = quarter_close("year", "quarter_num")
    rows = prepared.where(F.col("year").isNotNull() & F.col("received_at").isNotNull())
    late = at_least_days_after("received_at", close, days)
    g = rows.groupBy("edition_id", "year", "quarter_num").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.sum(F.when(late, F.col("ad_revenue_in_inr"))).cast("decimal(28,2)").alias("late_revenue_inr"),
        F.max(days_after("received_at", close)).alias("max_delay_days"),
    )
    return g.where(F.col("late_lines") > 0).select(
        "edition_id",
        F.col("year").cast("int").alias("year"),
        F.col("quarter_num").cast("int").alias("quarter_num"),
        "line_count",
        "late_lines",
        "late_revenue_inr",
        "max_delay_days",
    )
