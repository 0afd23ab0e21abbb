"""CSV readers for exports as the newsroom systems write them.

Spark's CSV reader already copes with a UTF-8 byte-order mark, CRLF or LF
line ends, quoted commas and empty fields. Exports that carry a leftover
unnamed row-number column are read positionally and the column is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False
) -> DataFrame:
    """Read a headered CSV with a declared schema; empty fields become NULL.

    ``multiline`` lets a quoted field span lines. Such a file cannot be split
    across tasks, so it is off unless the export needs it.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_indexed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    index_name: str = "row_index",
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV whose first column is an unnamed export row number, and drop it.

    The schema is applied by position, so the blank header cell does not
    matter. ``schema`` describes the data columns only.
    """
    full = T.StructType([T.StructField(index_name, T.LongType(), True)] + list(schema.fields))
    return read_csv(spark, path, full, multiline=multiline).drop(index_name)
