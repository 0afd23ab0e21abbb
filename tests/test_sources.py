"""CSV exports: byte-order mark, CRLF, blank index header, quoted commas and newlines, empty fields."""

import os
import tempfile

from pyspark.sql import types as T

from pressline.sources import read_csv, read_indexed_csv, register_tables, scan_table


def _write(text: str, newline: str = "\n") -> str:
    folder = tempfile.mkdtemp(prefix="pressline-csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


def test_read_csv_with_bom_crlf_quotes_and_empty_field(spark):
    # Invented category rows for the test.
    path = _write(
        'ad_category_id,standard_ad_category,category_group,example_brands\n'
        'A001,Government,Public Sector,"Brand One, Brand Two"\n'
        'A002,FMCG,,"Brand Three"\n',
        newline="\r\n",
    )
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["ad_category_id", "standard_ad_category", "category_group", "example_brands"]])
    rows = read_csv(spark, path, schema).collect()
    assert [tuple(r) for r in rows] == [
        ("A001", "Government", "Public Sector", "Brand One, Brand Two"),
        ("A002", "FMCG", None, "Brand Three"),
    ]


def test_read_indexed_csv_drops_blank_index_and_keeps_multiline_text(spark):
    # Invented pilot rows for the test; the feedback spans two lines.
    path = _write(
        ',platform,launch_month,users_reached,feedback\n'
        '0,Web App,2021-01,10,"Good, but slow\nneeds offline mode"\n'
        '1,Web App,2021-02,12,\n'
    )
    schema = T.StructType(
        [
            T.StructField("platform", T.StringType()),
            T.StructField("launch_month", T.StringType()),
            T.StructField("users_reached", T.LongType()),
            T.StructField("feedback", T.StringType()),
        ]
    )
    df = read_indexed_csv(spark, path, schema, multiline=True)
    assert df.columns == ["platform", "launch_month", "users_reached", "feedback"]
    rows = df.collect()
    assert len(rows) == 2
    assert rows[0].feedback == "Good, but slow\nneeds offline mode"
    assert rows[0].launch_month == "2021-01"
    assert rows[1].feedback is None


def test_scan_table_by_name(spark):
    df = spark.createDataFrame([(1,)], "x int")
    register_tables({"tiny_view": df})
    assert scan_table(spark, "tiny_view", "t").collect()[0].x == 1
