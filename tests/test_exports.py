"""CSV exports and their import, and stored tables. All rows are made up."""

import os
import tempfile

from pressline.sources.exports import RECORD, import_exports, read_export, write_export
from pressline.sources.tables import SCHEMAS, Tables
from pressline.sources.versioned import VersionedTable
from tests.rows import bookings, ts

PILOT_HEADER = (
    ",platform,launch_month,ad_category_id,dev_cost,marketing_cost,users_reached,"
    "downloads_or_accesses,avg_bounce_rate,cumulative_feedback_from_customers\n"
)


def folder() -> str:
    return tempfile.mkdtemp(prefix="pressline-exports-")


def test_texts_survive_a_round_trip(spark):
    texts = [None, "", " ", "a,b", 'say "x"', "two\nlines", "a\r\nb", "a\rb", "\\", "#", "ünï 😀", " outer ", "''"]
    rows = spark.createDataFrame([(t, i, ts("2024-03-01T10:20:30.123456")) for i, t in enumerate(texts)], "t string, i long, at timestamp")
    path = folder() + "/x.csv"
    write_export(rows, path)
    back = read_export(spark, path, rows.schema)
    assert sorted((r.i, r.t, r.at) for r in back.collect()) == sorted((r.i, r.t, r.at) for r in rows.collect())


def test_every_record_is_accounted_for(spark):
    source = folder()
    records = [
        '0,Web App,2021-01,A001,5,6,70,8,12.50,"Good, but slow\nneeds offline mode"',
        "1,Web App,2021-02,A001,5,6,70,8,,",
        "2,Web App,2021-03,A001,5,6,many,8,12.50,text",  # no number
        "3,Web App,2021-04,A001,5,6",  # too few fields
        "4,Web App,2021-05,A001,5,6,70,8,12.50,text,more",  # too many fields
        'x,Web App,2021-06,A001,5,6,70,8,12.50,""',
    ]
    with open(os.path.join(source, "digital_pilot.csv"), "w", encoding="utf-8-sig", newline="") as file:
        file.write(PILOT_HEADER + "\n".join(records) + "\n")
    target = folder()
    counts = import_exports(spark, source, target, ["digital_pilot"]).collect()
    rows = spark.read.parquet(f"{target}/digital_pilot.parquet").orderBy("launch_month").collect()
    assert [r.launch_month for r in rows] == ["2021-01", "2021-02", "2021-06"]
    assert [r.cumulative_feedback_from_customers for r in rows] == ["Good, but slow\nneeds offline mode", None, ""]
    chars = sum(len(v) for r in rows for v in r if isinstance(v, str))
    assert [tuple(r) for r in counts] == [("digital_pilot", 3, 3, 2, chars)]
    assert spark.read.parquet(f"{target}/rejected/digital_pilot").count() == 3
    # Reports start from the imported table.
    assert Tables(spark, target).digital_pilot.where("users_reached = 70").count() == 3


def test_exports_of_tables_load_as_they_were(spark):
    source, target = folder(), folder()
    lines = bookings(spark, [dict(edition_id="E1", ad_category=" A1", quarter="", ad_revenue="-1.50", comments="x\ny")] * 2)
    write_export(lines, f"{source}/ad_bookings.csv")
    import_exports(spark, source, target, ["ad_bookings"])
    assert spark.read.schema(SCHEMAS["ad_bookings"]).parquet(f"{target}/ad_bookings.parquet").collect() == lines.collect()


def test_exports_without_records_load_as_empty_tables(spark):
    source, target = folder(), folder()
    write_export(bookings(spark, []), f"{source}/ad_bookings.csv")
    open(f"{source}/city_dim.csv", "w").close()
    counts = import_exports(spark, source, target, ["ad_bookings", "city_dim"]).collect()
    assert [tuple(r) for r in counts] == [("ad_bookings", 0, 0, 0, 0), ("city_dim", 0, 0, 0, 0)]
    tables = Tables(spark, target)
    assert tables.ad_bookings.count() == tables.city_dim.count() == 0
    assert spark.read.parquet(f"{target}/rejected/city_dim").columns == [*SCHEMAS["city_dim"].names, RECORD]


def test_totals_are_taken_while_loading(spark):
    source, target = folder(), folder()
    lines = [dict(edition_id=e, ad_category="A1", quarter="Q1-2021") for e in ("E1", "E1", None)]
    write_export(bookings(spark, lines), f"{source}/ad_bookings.csv")
    counts = import_exports(spark, source, target, ["ad_bookings"])
    # Nothing is left to read.
    leaves = counts._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert not any(leaves.apply(i).toString().startswith("Relation") for i in range(leaves.size()))
    assert [tuple(r) for r in counts.collect()] == [("ad_bookings", 3, 0, 7, 40)]


def test_parts_of_a_stored_table_are_replaced(spark):
    table = VersionedTable(spark, folder() + "/table")
    values = lambda rows: sorted(r.x for r in rows.collect())
    assert table.parts() == {}
    assert values(table.replace(spark.createDataFrame([(1,), (2,)], "x int"), "2023")) == [1, 2]
    before = table.read()
    table.replace(spark.createDataFrame([(3,)], "x int"), "2024")
    table.replace(spark.createDataFrame([(9,)], "x int"), "2023")
    assert values(table.read()) == [3, 9] and values(table.read(["2024"])) == [3]
    assert values(before) == [1, 2]  # a reader that has begun keeps its rows
