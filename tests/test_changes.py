"""Reports on changes and markets, with results worked out by hand. All rows are made up."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pressline import jobs
from pressline.plans.archive import store_years, yearly_reports
from pressline.plans.backtest import category_revenue_backtest
from pressline.plans.changes import (
    circulation_as_published,
    circulation_change_breakdown,
    edition_survival_curve,
    edition_zones_and_moves,
)
from pressline.plans.feedback import pilot_feedback_themes
from pressline.plans.keys import key_repairs, repaired
from pressline.plans.mart import city_year_mart, digital_relaunch_phases
from pressline.plans.prepare import current_edition_sales, load_city_readiness, load_digital_pilot, prepare_ad_revenue
from pressline.plans.revenue import home_market_revenue_cube
from pressline.sources.versioned import VersionedTable
from tests.conftest import data_dir
from tests.rows import bookings, categories, cities, d, dec, rates, sales, table, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, str(v)) for v in r])


def sold(edition, city, month, net, **more):
    return dict(edition_id=edition, city_id=city, month_date=d(month), net_circulation=net, copies_sold=net, **more)


def test_published_circulation_ignores_later_loads(spark):
    loaded = sales(
        spark,
        [
            sold("E1", "C1", "2023-05-01", 100),
            sold("E1", "C1", "2023-05-01", 80, loaded_at=ts("2024-03-01T00:00:00")),  # just too late
            sold("E2", "C1", "2023-06-01", 10, loaded_at=ts("2024-02-29T23:59:59")),  # just in time
            sold("E3", "C2", "2023-06-01", 7, loaded_at=ts("2024-06-01T00:00:00")),
            sold("E4", "unknown", "2023-06-01", 5),
        ],
    )
    found = circulation_as_published(loaded, cities(spark, [("C1", "A"), ("C2", "B")]))
    assert rows(found) == [("C1", 2023, 110, 90, -20), ("C2", 2023, None, 7, None)]


def test_change_breakdown(spark):
    current = sales(
        spark,
        [
            sold("stays", "C1", "2020-01-01", 100),
            sold("stays", "C1", "2021-01-01", 70),
            sold("closes", "C1", "2020-01-01", 20),
            sold("opens", "C1", "2021-02-01", 5),
            sold("moves", "C1", "2020-01-01", 9),
            sold("moves", "C2", "2021-01-01", 8),
            sold("empty", "C2", "2021-01-01", None),
        ],
    )
    found = circulation_change_breakdown(current, cities(spark, [("C1", "A"), ("C2", "B")]), 2020, 2022)
    assert rows(found) == [
        ("C1", 2021, -29, 5, -30, -54),
        ("C1", 2022, -75, 0, 0, -75),
        ("C2", 2021, 0, 8, 0, 8),
        ("C2", 2022, -8, 0, 0, -8),
    ]


def test_survival(spark):
    current = sales(
        spark,
        [
            sold("old", "C1", "2020-01-01", 1),
            sold("old", "C1", "2020-12-01", 1),
            sold("two months", "C1", "2020-02-01", 1),
            sold("two months", "C1", "2020-03-01", None),
            sold("four months", "C1", "2020-02-01", 1),
            sold("four months", "C1", "2020-05-01", 1),
            sold("running", "C1", "2020-10-01", 1),
            sold("running", "C1", "2020-12-01", 1),
            sold("perhaps late", "C1", "2020-09-01", 1),  # three months before the end: still within grace
        ],
    )
    found = edition_survival_curve(current, grace=3).orderBy("month_of_life").collect()
    assert [tuple(r)[:3] for r in found] == [(1, 4, 0), (2, 3, 1), (3, 2, 0), (4, 1, 1)]
    assert [r.survival for r in found] == pytest.approx([1, 2 / 3, 2 / 3, 0])


def test_zones_and_moves(spark):
    histories = {
        "moved": ["H", "H", "A", "A"],
        "twice": ["H", "A", "B"],
        "back": ["H", "A", "H"],
        "zoned": ["A", "H", "A"],
        "home": ["H", "H"],
    }
    current = sales(spark, [sold(e, c, f"2020-0{i + 1}-01", 1) for e, cs in histories.items() for i, c in enumerate(cs)])
    editions = table(spark, "edition_dim", [dict(edition_id=e, edition_name=e, home_city_id="H") for e in histories])
    found = edition_zones_and_moves(current, editions, cities(spark, [("H", "h"), ("A", "a"), ("B", "b")])).collect()
    assert sorted((r.edition_id, r.city_id, r.months, r.home_months, r.kind) for r in found) == [
        ("back", "A", 1, 2, "Zoned"),
        ("moved", "A", 2, 2, "Moved"),
        ("twice", "A", 1, 1, "Moved"),
        ("twice", "B", 1, 1, "Moved"),
        ("zoned", "A", 2, 1, "Zoned"),
    ]
    assert next((r.first_month, r.last_month) for r in found if r.edition_id == "moved") == (d("2020-03-01"), d("2020-04-01"))


def prepared(spark, lines):
    made = [dict(edition_id=e, ad_category=c, quarter=q, ad_revenue=a) for e, c, q, a in lines]
    return prepare_ad_revenue(bookings(spark, made), rates(spark))


def test_cube_tells_subtotals_from_unknown(spark):
    lines = [("E1", "A1", "Q1-2020", 10), ("E1", "A1", "Q1-2020", 10), ("E2", "A1", "Q2-2020", 5), ("E1", "A9", "Q1-2021", None)]
    editions = table(spark, "edition_dim", [dict(edition_id="E1", home_city_id="C1"), dict(edition_id="E2", home_city_id=None)])
    cube = home_market_revenue_cube(
        prepared(spark, lines), categories(spark, [("A1", "Cars", "Brands")]), editions, cities(spark, [("C1", "A")])
    )
    found = {(r.year, r.state_key, r.category_group): (r.revenue_inr, r.line_count) for r in cube.collect()}
    assert len(found) == cube.count()
    assert found[None, None, None] == (25, 4)
    assert found[2020, None, None] == (25, 3) and found[2021, None, None] == (None, 1)
    assert found[None, "UNKNOWN", None] == (5, 1) and found[None, None, "UNKNOWN"] == (None, 1)
    assert found[2020, "S", "Brands"] == (20, 2)


def test_mart_keeps_cities_that_a_source_lacks(spark):
    places = cities(spark, [("C1", "A"), ("C2", "B"), ("C3", "C")])
    current = sales(spark, [sold("E1", "C1", "2020-01-01", 10)])
    surveys = [dict(city_id="C2", quarter="2020-Q1", literacy_rate=dec(80), smartphone_penetration=dec(70), internet_penetration=dec(60))]
    reach = [dict(platform="P", city_id=c, month_date=d("2021-01-01"), users_reached=4, downloads_or_accesses=1) for c in ("C1", "C1", "no")]
    mart = city_year_mart(
        current,
        prepared(spark, [("E1", "A1", "Q1-2020", 7)]),
        load_city_readiness(table(spark, "city_readiness", surveys)),
        table(spark, "pilot_city_reach", reach),
        places,
    )
    assert [(r[0], r[1], *r[5:]) for r in rows(mart)] == [
        ("C1", 2020, 10, 10, Decimal("7.00"), None, None),
        ("C1", 2021, None, None, None, None, 8),
        ("C2", 2020, None, None, None, Decimal("70.000"), None),
    ]


def test_relaunch_phases(spark):
    names = [f"C{i}" for i in range(7)]
    current = [sold(f"E{c}", c, f"{y}-01-01", n - (y > 2019) * i) for i, c in enumerate(names) for y, n in ((2019, 50), (2024, 50))]
    surveys = [
        dict(city_id=c, quarter="2024-Q1", literacy_rate=dec(s), smartphone_penetration=dec(s), internet_penetration=dec(s))
        for c, s in zip(names, [99, 40, 90, 40, 40, 60, 70])
    ]
    found = digital_relaunch_phases(
        sales(spark, current),
        prepared(spark, [("EC2", "A1", "Q1-2019", 9), ("EC2", "A1", "Q1-2024", 10), ("EC3", "A1", "Q1-2019", 9)]),
        load_city_readiness(table(spark, "city_readiness", surveys)),
        cities(spark, [(c, c) for c in names]),
        phases=4,
    )
    # C0 lost nothing. Order: C2, C6, C5, then the ties C4, C3, C1 by copies lost.
    assert {r.city_id: r.phase for r in found.collect()} == {"C2": 1, "C6": 1, "C5": 2, "C4": 3, "C3": 3, "C1": 4}
    assert {r.city_id: r.revenue_lost for r in found.collect() if r.revenue_lost is not None} == {"C2": -1}


def test_key_repairs(spark):
    keys = spark.createDataFrame([("A1",), ("a1",), ("B2",)], "id string")
    facts = spark.createDataFrame([(v, i) for i, v in enumerate([" b2", " b2", "B2", "A1", " A1", "zz", None])], "k string, n int")
    repairs = key_repairs(facts, "k", keys, "id")
    assert rows(repairs) == [(" A1", None, 1), (" b2", "B2", 2), ("zz", None, 1)]
    fixed = repaired(facts, "k", repairs)
    assert [r.k for r in fixed.orderBy("n").collect()] == ["B2", "B2", "B2", "A1", " A1", "zz", None]
    assert key_repairs(fixed, "k", keys, "id").where("repaired_value is not null").count() == 0


def test_forecast_sees_no_later_data(spark):
    lines = [("E1", c, f"Q{q}-{y}", 100 * q + (y - 2019) * 10) for c in ("A1", "A2") for y in range(2019, 2025) for q in range(1, 5)]
    lines = [x for x in lines if x[1:3] != ("A2", "Q3-2022")]  # a gap in the years before
    names = categories(spark, [("A1", "Cars", "G"), ("A2", "Food", "G")])
    forecast = lambda given: {(r.category_name, r.quarter_num): r.forecast_inr for r in category_revenue_backtest(prepared(spark, given), names).collect()}
    found = forecast(lines)
    assert set(found) == {("Cars", q) for q in range(1, 5)}
    assert found == forecast([x for x in lines if not x[2].endswith("2024")] + [("E1", "A1", "Q1-2024", 1e6)])


@pytest.mark.parametrize("year", [2021, 2022, 2023, 2024])
@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_forecast_is_as_good_as_last_year(spark, sample, year):
    known = jobs.category_revenue_backtest(spark, data_dir(sample), year=year).where("actual_inr is not null")
    error = lambda c: F.sum(F.abs(F.col(c) - F.col("actual_inr")))
    forecast, naive = known.agg(error("forecast_inr"), error("naive_inr")).first()
    assert forecast <= naive


def test_archive_replaces_one_year_only(spark):
    folder = tempfile.mkdtemp(prefix="pressline-archive-")
    places = cities(spark, [("C1", "A")])
    empty = load_city_readiness(table(spark, "city_readiness", [])), load_digital_pilot(table(spark, "digital_pilot", []))

    def run(drop, first, last):
        current = sales(spark, [sold("E1", "C1", f"{y}-0{m}-01", 100 - m * drop) for y in (2020, 2021) for m in (1, 2)])
        reports = lambda year: yearly_reports(current, places, *empty, year, 5, 1, 4)
        return rows(store_years(lambda name: VersionedTable(spark, f"{folder}/{name}"), reports, first, last))

    assert [r for r in run(10, 2020, 2021) if r[0] == "top_monthly_drops"] == [("top_monthly_drops", y, "A", 10) for y in (2020, 2021)]
    assert [r for r in run(30, 2021, 2022) if r[0] == "top_monthly_drops"] == [("top_monthly_drops", 2021, "A", 30)]
    assert sorted(r.drop_amount for r in VersionedTable(spark, f"{folder}/top_monthly_drops").read().collect()) == [10, 30]


def test_feedback_themes(spark):
    texts = [
        "Negative: the app crashed twice, and too many ads.",
        "App crashed again; liked the crossword",
        "Praised the crossword. Readers asked for offline reading",
        None,
    ]
    pilot = [dict(platform="Web", launch_month=f"2021-0{i + 1}", cumulative_feedback_from_customers=t) for i, t in enumerate(texts)]
    pilot.append(pilot[0])
    found = pilot_feedback_themes(load_digital_pilot(table(spark, "digital_pilot", pilot)), min_months=1).collect()
    themes = {(r.tone, r.theme): r.months for r in found}
    assert themes["praise", "crossword"] == 2 and themes["complaint", "ads"] == 1 and themes["request", "offline reading"] == 1
    assert themes["complaint", "app crashed"] == 1 and themes["remark", "app crashed"] == 1
    assert next(r.share_of_months for r in found if r.theme == "ads") == pytest.approx(1 / 3)


def test_jobs_take_parameters(spark):
    found = jobs.print_efficiency_leaderboard(spark, data_dir("sf0.001"), year=2022, max_rank=1)
    assert "efficiency_rank_2022" in found.columns
    assert found.count() >= 1
