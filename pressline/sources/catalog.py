"""Expose tables to Spark SQL under their names, and read them back by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view named by its key."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def scan_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """Read a registered table, optionally under an alias for self-joins."""
    df = spark.table(name)
    return df.alias(alias) if alias else df
