"""Streaming jobs over the sales and advertising exports.

Each job reads its source folder with ``readStream`` and keeps progress in a
checkpoint folder, so a stopped job resumes from where it stopped. Writes
inside ``foreachBatch`` are keyed by the batch id and overwrite, so a batch
replayed after a failure replaces its own earlier output instead of adding
to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressline.functions.timeutil import MICROS_PER_DAY, date_micros, epoch_micros, month_close
from pressline.plans.prepare import prepare_ad_revenue
from pressline.sources.tables import SCHEMAS
from pressline.sources.versioned import VersionedTable
from pressline.streaming.store import CurrentSalesTable
from pressline.operators.joins import broadcast_checked


def read_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the parquet files of ``source`` with the declared schema of ``table``.

    ``source`` is a folder of parquet files, or a single parquet file, which
    is then picked from its folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _start(df_writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


# ---------------------------------------------------------------- current sales


def current_sales_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a current sales table up to date from a stream of loaded sales rows.

    Each micro-batch is merged as an addition of its own. Late rows are
    never dropped: the merge compares load times, not arrival order.
    """
    table = CurrentSalesTable(spark, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, version=batch_id, writer="stream")

    stream = read_stream(spark, source, "edition_sales", max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(upsert), checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- bookings quarantine

QUARANTINE_REASONS = ["bad_quarter", "no_amount", "unknown_category"]


def classify_bookings(bookings: DataFrame, rates: DataFrame, categories: DataFrame) -> DataFrame:
    """Prepared booking rows plus ``raw_currency`` and ``reason``, the first failed check (NULL when valid)."""
    prepared = prepare_ad_revenue(
        bookings.withColumn("raw_currency", F.col("currency")), rates, keep=["raw_currency"]
    )
    cats = broadcast_checked(categories.select(F.col("ad_category_id").alias("_cat")).distinct())
    j = prepared.join(cats, prepared["ad_category"] == cats["_cat"], "left")
    reason = (
        F.when(F.col("year").isNull(), F.lit(QUARANTINE_REASONS[0]))
        .when(F.col("ad_revenue_in_inr").isNull(), F.lit(QUARANTINE_REASONS[1]))
        .when(F.col("_cat").isNull(), F.lit(QUARANTINE_REASONS[2]))
    )
    return j.withColumn("reason", reason).drop("_cat")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Invalid lines with their raw columns unchanged and the reason."""
    raw = [F.col("raw_currency").alias("currency") if c == "currency" else F.col(c) for c in SCHEMAS["ad_bookings"].fieldNames()]
    return classified.where(F.col("reason").isNotNull()).select(*raw, "reason")


def valid_rows(classified: DataFrame) -> DataFrame:
    """Valid lines in the prepared revenue layout."""
    return classified.where(F.col("reason").isNull()).drop("reason", "raw_currency")


def booking_quarantine_stream(
    spark: SparkSession,
    source: str,
    rates: DataFrame,
    categories: DataFrame,
    prepared_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append valid booking lines to the prepared table and quarantine the rest with a reason."""

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = classify_bookings(batch, rates, categories).persist()
        try:
            valid_rows(classified).write.mode("overwrite").parquet(f"{prepared_path}/batch_id={batch_id}")
            quarantine_rows(classified).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    stream = read_stream(spark, source, "ad_bookings", max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(route), checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- quarterly totals


def quarterly_revenue_stream(
    spark: SparkSession,
    source: str,
    rates: DataFrame,
    totals_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running rupee revenue and line count per (year, quarter, raw category).

    A streaming aggregation without a watermark: no line is dropped for
    arriving late, and the state store (in the checkpoint) carries the
    running totals across restarts. The group count is bounded by years ×
    quarters × categories, so every batch writes the complete result. It takes the
    place of the last one in the ``VersionedTable`` at ``totals_path`` only once it is
    whole, so readers always find a result.
    """
    table = VersionedTable(spark, totals_path)
    stream = read_stream(spark, source, "ad_bookings", max_files_per_trigger)
    prepared = prepare_ad_revenue(stream, rates)
    totals = prepared.groupBy("year", "quarter_num", "ad_category").agg(
        F.sum("ad_revenue_in_inr").cast("decimal(28,2)").alias("revenue_inr"),
        F.count(F.lit(1)).alias("line_count"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- on-time circulation

ON_TIME_DAYS = 90


def on_time(loaded_at: str = "loaded_at", month_date: str = "month_date", days: int = ON_TIME_DAYS):
    """True when the row was loaded before the month's close plus ``days`` days, 00:00 UTC."""
    limit = date_micros(month_close(month_date)) + F.lit(days * MICROS_PER_DAY)
    return epoch_micros(loaded_at) < limit


def on_time_circulation_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    late_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge on-time sales rows into a current table and send late rows to a side output."""
    table = CurrentSalesTable(spark, table_path)

    def route(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_on_time", on_time())
        flagged.where(~F.col("_on_time")).drop("_on_time").write.mode("overwrite").parquet(
            f"{late_path}/batch_id={batch_id}"
        )
        table.merge(flagged.where(F.col("_on_time")).drop("_on_time"), version=batch_id, writer="stream")

    stream = read_stream(spark, source, "edition_sales", max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(route), checkpoint, available_now, processing_time)


def monthly_city_circulation_from(current: DataFrame) -> DataFrame:
    """Monthly net circulation and distinct editions per (city_id as stored, month)."""
    return current.groupBy("city_id", "month_date").agg(
        F.sum("net_circulation").alias("net_circulation"),
        F.count_distinct("edition_id").alias("edition_count"),
    )
