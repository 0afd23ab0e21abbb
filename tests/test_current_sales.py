"""The current-sales merge: latest version wins, and it is order-, batch- and retry-independent."""

import os
import tempfile

from pressline.plans.prepare import current_edition_sales
from pressline.sources.tables import read_table
from pressline.streaming.store import CurrentSalesTable
from tests import rows as R
from tests.compare import as_bag
from tests.conftest import data_dir


def test_latest_load_then_counts_then_city_win(spark):
    # Invented versions of one edition-month.
    rows = [
        dict(edition_id="E1", city_id="C1", month_date="2020-01-01", net_circulation=5, loaded_at=R.ts("2020-02-01T00:00:00")),
        dict(edition_id="E1", city_id="C1", month_date="2020-01-01", net_circulation=3, loaded_at=R.ts("2020-03-01T00:00:00")),
        dict(edition_id="E1", city_id="C2", month_date="2020-01-01", net_circulation=3, loaded_at=R.ts("2020-03-01T00:00:00")),
        dict(edition_id="E1", city_id=None, month_date="2020-01-01", net_circulation=None, loaded_at=R.ts("2020-03-01T00:00:00")),
        dict(edition_id="E2", city_id="C1", month_date="2020-01-01", net_circulation=None, loaded_at=R.ts("2020-03-01T00:00:00")),
        dict(edition_id="E2", city_id="C1", month_date="2020-01-01", net_circulation=None, loaded_at=R.ts("2020-03-01T00:00:00")),
    ]
    got = {(r.edition_id, r.city_id, r.net_circulation) for r in current_edition_sales(R.sales(spark, rows)).collect()}
    assert got == {("E1", "C2", 3), ("E2", "C1", None)}


def test_result_does_not_depend_on_order_or_partitioning(spark):
    sales = read_table(spark, data_dir("odd"), "edition_sales")
    a = as_bag(current_edition_sales(sales).collect())
    b = as_bag(current_edition_sales(sales.repartition(13).orderBy("loaded_at")).collect())
    assert a == b


def test_merging_batches_in_any_split_equals_one_merge(spark):
    sales = read_table(spark, data_dir("odd"), "edition_sales")
    expected = as_bag(current_edition_sales(sales).collect())
    parts = sales.randomSplit([0.3, 0.3, 0.4], seed=11)
    table = CurrentSalesTable(spark, tempfile.mkdtemp(prefix="pressline-current-"))
    for p in reversed(parts):
        table.merge(p)
    assert as_bag(table.read().collect()) == expected
    # Merging a batch again, or replaying a merge version, changes nothing.
    table.merge(parts[0])
    table.merge(parts[0], version=3)
    table.compact()
    table.merge(parts[0], version=3)
    assert len(table.parts()) == 1
    assert as_bag(table.read().collect()) == expected


def test_empty_table_reads_empty(spark):
    table = CurrentSalesTable(spark, os.path.join(tempfile.mkdtemp(prefix="pressline-empty-"), "t"))
    assert table.read().count() == 0


def test_a_stream_and_direct_merges_keep_each_others_rows(spark):
    # Invented editions: two stream batches with a direct merge between them.
    table = CurrentSalesTable(spark, os.path.join(tempfile.mkdtemp(prefix="pressline-writers-"), "t"))
    row = lambda e: R.sales(spark, [dict(edition_id=e, city_id="C1", month_date="2020-01-01", net_circulation=1, loaded_at=R.ts("2020-02-01T00:00:00"))])
    table.merge(row("E1"), version=0, writer="stream")
    table.merge(row("E2"))
    table.merge(row("E3"), version=1, writer="stream")
    assert sorted(r.edition_id for r in table.read().collect()) == ["E1", "E2", "E3"]
