"""Streaming jobs end with the same tables as their batch definitions, across stops and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from pressline.plans.prepare import current_edition_sales, prepare_ad_revenue
from pressline.sources.tables import read_table
from pressline.sources.versioned import VersionedTable
from pressline.streaming.jobs import (
    booking_quarantine_stream,
    current_sales_stream,
    monthly_city_circulation_from,
    on_time,
    on_time_circulation_stream,
    quarterly_revenue_stream,
)
from pressline.streaming.store import CurrentSalesTable
from tests.compare import as_bag
from tests.conftest import data_dir


def _split(df, n: int, folder: str):
    """Write ``df`` as ``n`` parquet files, one per batch, in load-time order scrambled by a hash."""
    os.makedirs(folder, exist_ok=True)
    parts = df.withColumn("_part", F.abs(F.hash(*df.columns)) % n)
    out = []
    for i in range(n):
        path = os.path.join(folder, f"part_{i}")
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _feed(parts, source):
    """Expose finished parts to the stream's source folder one file at a time."""
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(parts):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(source, f"batch_{i:03d}.parquet"))


def test_current_sales_stream_survives_restart(spark):
    sales = read_table(spark, data_dir("odd"), "edition_sales")
    work = tempfile.mkdtemp(prefix="pressline-stream-")
    parts = _split(sales, 4, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    _feed(parts[:2], source)
    q = current_sales_stream(spark, source, f"{work}/table", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    # Stop, more files arrive, restart from the saved progress.
    for i, p in enumerate(parts[2:], start=2):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(source, f"batch_{i:03d}.parquet"))
    q = current_sales_stream(spark, source, f"{work}/table", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = CurrentSalesTable(spark, f"{work}/table").read()
    assert as_bag(got.collect()) == as_bag(current_edition_sales(sales).collect())


def test_quarterly_totals_stream_counts_each_line_once(spark):
    folder = data_dir("odd")
    bookings = read_table(spark, folder, "ad_bookings")
    rates = read_table(spark, folder, "currency_rates")
    work = tempfile.mkdtemp(prefix="pressline-stream-")
    parts = _split(bookings, 3, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    _feed(parts[:1], source)
    quarterly_revenue_stream(spark, source, rates, f"{work}/totals", f"{work}/ckpt", max_files_per_trigger=1).awaitTermination()
    for i, p in enumerate(parts[1:], start=1):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(source, f"batch_{i:03d}.parquet"))
    quarterly_revenue_stream(spark, source, rates, f"{work}/totals", f"{work}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = VersionedTable(spark, f"{work}/totals").read()
    expected = prepare_ad_revenue(bookings, rates).groupBy("year", "quarter_num", "ad_category").agg(
        F.sum("ad_revenue_in_inr").cast("decimal(28,2)").alias("revenue_inr"), F.count(F.lit(1)).alias("line_count")
    )
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_quarantine_plus_prepared_equals_input(spark):
    folder = data_dir("odd")
    bookings = read_table(spark, folder, "ad_bookings")
    work = tempfile.mkdtemp(prefix="pressline-stream-")
    parts = _split(bookings, 3, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    _feed(parts, source)
    q = booking_quarantine_stream(
        spark,
        source,
        read_table(spark, folder, "currency_rates"),
        read_table(spark, folder, "ad_category_dim"),
        f"{work}/prepared",
        f"{work}/quarantine",
        f"{work}/ckpt",
        max_files_per_trigger=1,
    )
    q.awaitTermination()
    quarantined = spark.read.parquet(f"{work}/quarantine").drop("batch_id")
    prepared = spark.read.parquet(f"{work}/prepared").drop("batch_id")
    assert quarantined.count() + prepared.count() == bookings.count()
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= {"bad_quarter", "no_amount", "unknown_category"}
    assert prepared.where(F.col("year").isNull() | F.col("ad_revenue_in_inr").isNull()).count() == 0


def test_on_time_stream_routes_late_rows(spark):
    sales = read_table(spark, data_dir("odd"), "edition_sales")
    work = tempfile.mkdtemp(prefix="pressline-stream-")
    parts = _split(sales, 3, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    _feed(parts, source)
    on_time_circulation_stream(spark, source, f"{work}/table", f"{work}/late", f"{work}/ckpt", max_files_per_trigger=1).awaitTermination()
    late = spark.read.parquet(f"{work}/late").drop("batch_id")
    assert as_bag(late.collect()) == as_bag(sales.where(~on_time()).collect())
    got = monthly_city_circulation_from(CurrentSalesTable(spark, f"{work}/table").read())
    expected = monthly_city_circulation_from(current_edition_sales(sales.where(on_time())))
    assert as_bag(got.collect()) == as_bag(expected.collect())
