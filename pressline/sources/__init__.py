"""Readers for the newspaper tables: declared schemas, parquet, CSV and catalog views."""

from pressline.sources.tables import SCHEMAS, Tables, read_table
from pressline.sources.csv import read_csv, read_indexed_csv
from pressline.sources.catalog import register_tables, scan_table

__all__ = [
    "SCHEMAS",
    "Tables",
    "read_table",
    "read_csv",
    "read_indexed_csv",
    "register_tables",
    "scan_table",
]
