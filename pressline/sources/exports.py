"""Write tables as CSV exports, and load exports into typed tables with every record accounted for.

An export has one header line. Fields that hold commas, quotes or line breaks stand in
quotes. An empty field is NULL and a quoted empty field is empty text. Some exports
lead with a leftover row number under a blank heading, which loading drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.sources.tables import SCHEMAS, table_path

#: Exported tables, and whether they lead with a row number.
EXPORTED = {
    "city_dim": False,
    "ad_category_dim": False,
    "ad_bookings": False,
    "city_readiness": True,
    "digital_pilot": True,
}
ROW_NUMBER = "row_index"
#: Tells a quoted empty field from an empty one while reading.
QUOTED_EMPTY = "\x00quoted empty\x00"
RECORD = "_rejected_record"
#: What an import tells of each table.
TOTALS = ["row_count", "rejected_count", "null_count", "text_chars"]
#: A file whose fields may hold line breaks is read by one task, so files are kept to so many rows.
FILE_ROWS = 1_000_000


def write_export(table: DataFrame, path: str) -> None:
    """Write a table as CSV files under ``path``; a ``row_index`` comes first, under a blank heading."""
    columns = sorted(table.columns, key=lambda c: c != ROW_NUMBER)
    named = table.select(*columns).toDF(*("" if c == ROW_NUMBER else c for c in columns))
    write = named.write.option("header", True).option("escape", '"').option("emptyValue", '""').option("nullValue", "")
    write = write.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    write = write.option("timeZone", "UTC").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    write.option("maxRecordsPerFile", FILE_ROWS).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All records of an export with the columns of ``schema``, by position.

    A record that has too few or too many fields, or a value that doesn't fit its type,
    has its text in ``RECORD``; this is NULL for all others. A ``row_index`` is dropped.
    """
    # The row number means nothing, so any text does.
    fields = [T.StructField(f.name, T.StringType() if f.name == ROW_NUMBER else f.dataType) for f in schema]
    read = spark.read.schema(T.StructType([*fields, T.StructField(RECORD, T.StringType())]))
    read = read.option("header", True).option("multiLine", True).option("escape", '"').option("timeZone", "UTC")
    read = read.option("emptyValue", QUOTED_EMPTY).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RECORD)
    # Without this, a record is only checked in the columns that a query happens to use.
    records = read.option("columnPruning", False).csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    restored = {c: F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)) for c in texts}
    return records.withColumns(restored).drop(ROW_NUMBER)


def import_exports(spark: SparkSession, exports_dir: str, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Load ``<name>.csv`` exports into typed tables that every report can start from, and account for their records.

    The tables are written as ``<tables_dir>/<name>.parquet``, which must not exist yet, and
    the records that don't fit under ``<tables_dir>/rejected/<name>``, with their text and
    what could be read of them. One row per table: ``row_count`` and ``rejected_count``, and over the loaded rows ``null_count``
    and ``text_chars``, the number of characters in text columns.
    """
    counts = []
    for name in names or EXPORTED:
        records = read_export(spark, f"{exports_dir}/{name}.csv", SCHEMAS[name])
        fits = F.col(RECORD).isNull()
        loaded = [f for f in records.schema if f.name != RECORD]
        nulls = [F.col(f.name).isNull().cast("long") for f in loaded]
        chars = [F.coalesce(F.length(f.name), F.lit(0)).cast("long") for f in loaded if isinstance(f.dataType, T.StringType)]
        # Both are NULL for a record that doesn't fit.
        measured = records.withColumns({"_nulls": F.when(fits, sum(nulls)), "_chars": F.when(fits, sum(chars))})
        counted = Observation()
        seen = measured.observe(
            counted,
            F.count("_nulls").alias("row_count"),
            F.count(RECORD).alias("rejected_count"),
            F.coalesce(F.sum("_nulls"), F.lit(0)).alias("null_count"),
            F.coalesce(F.sum("_chars"), F.lit(0)).alias("text_chars"),
        )
        seen.where(fits).drop(RECORD, "_nulls", "_chars").write.parquet(table_path(tables_dir, name))
        totals = counted.get
        # Most exports have no record that doesn't fit, and need no second reading.
        rejected = records.where(~fits) if totals["rejected_count"] else records.limit(0)
        rejected.write.parquet(f"{tables_dir}/rejected/{name}")
        counts.append((name, *(totals[c] for c in TOTALS)))
    # One row per table, not data rows.
    return spark.createDataFrame(counts, ", ".join(["table_name string", *(f"{c} long" for c in TOTALS)]))
