"""The report pack publishes what its reports return on their own, and sums the large tables once."""

import tempfile

import pytest

from pressline import jobs
from pressline.plans.pack import REPORTS, publish_report_pack, shared_inputs, shared_sums
from pressline.sources.tables import Tables, table_path
from tests.compare import as_bag
from tests.rows import bookings, categories, cities, dec, rates, sales, table

CITY_SUMS = {
    "multi_year_variation_screen",
    "strict_print_decline",
    "circulation_trend",
    "revenue_trend",
    "revenue_trend_deduped",
    "endpoint_comparison",
    "endpoint_comparison_deduped",
}


@pytest.fixture(scope="module")
def root(spark):
    """Made-up tables with missing keys, repeated lines, a shared city name and labels that don't parse."""
    folder = tempfile.mkdtemp(prefix="pressline-pack-")
    homes = {"E1": "C1", "E2": "C2", "E3": "C3", "E4": None, "E5": "C9", None: "C1"}
    sold = [
        dict(edition_id=e, city_id=c, month_date=f"{year}-0{month}-01", copies_sold=90, copies_returned=9, net_circulation=net)
        for i, (e, c) in enumerate(homes.items())
        for year in range(2018, 2025)
        for month, net in ((1, 9000 - 7 * year + i), (2, None))
    ]
    sold.append(dict(edition_id="E1", city_id="C2", month_date="2020-05-01", net_circulation=5))
    lines = [
        dict(edition_id=e, ad_category=c, quarter=q.format(year), ad_revenue=amount, currency=currency)
        for e in homes
        for year in range(2018, 2025)
        for c, q, amount, currency in (("A1", "Q1-{}", year, "INR"), ("A9", "{}-Q4", "2.55", "USD"), (None, "Q5-{}", 3, "INR"), ("A2", "Q2-{}", 4, None))
    ]
    tables = {
        "edition_sales": sales(spark, sold),
        "ad_bookings": bookings(spark, lines + lines[:9]),
        "city_dim": cities(spark, [("C1", "Agra"), ("C2", "Pune"), ("C3", "Agra"), ("C4", None)]),
        "ad_category_dim": categories(spark, [("A1", "Retail", "G1"), ("A2", "Cars", "G2")]),
        "currency_rates": rates(spark),
        "city_readiness": table(
            spark,
            "city_readiness",
            [
                dict(city_id=c, quarter=q, literacy_rate=dec(70), smartphone_penetration=dec(50), internet_penetration=v)
                for c in ("C1", "C2", None)
                for q, v in (("Q1-2021", dec(40)), ("Q4-2021", dec(45)), ("TBD", None))
            ],
        ),
        "digital_pilot": table(
            spark, "digital_pilot", [dict(platform=p, launch_month=m, users_reached=5) for p in ("Web", None) for m in ("2021-01", "2021-3", "soon")]
        ),
    }
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(table_path(folder, name))
    return folder


def test_published_reports_equal_the_single_reports(spark, root):
    output = tempfile.mkdtemp(prefix="pressline-pack-")
    counts = {r.report: r.row_count for r in publish_report_pack(spark, root, output).collect()}
    assert list(counts) == [name for name, _ in REPORTS]
    for name, count in counts.items():
        alone = getattr(jobs, name)(spark, root).collect()
        assert as_bag(spark.read.parquet(f"{output}/{name}").collect()) == as_bag(alone), name
        assert count == len(alone), name
    assert all(counts[name] for name in CITY_SUMS)


def test_city_sums_are_not_worked_out_again_for_each_report(spark, root):
    inputs = shared_inputs(spark, Tables(spark, root), tempfile.mkdtemp(prefix="pressline-pack-"))
    sums = [s.persist() for s in shared_sums(inputs)]
    try:
        for name, build in REPORTS:
            leaves = build(inputs)._jdf.queryExecution().optimizedPlan().collectLeaves()
            read = [leaves.apply(i).toString() for i in range(leaves.size())]
            facts = [r for r in read if r.startswith("Relation") and ("net_circulation" in r or "ad_revenue" in r)]
            assert not facts or name not in CITY_SUMS, name
    finally:
        for s in sums:
            s.unpersist()
