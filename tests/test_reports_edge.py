"""Report semantics on small invented inputs (every row here is made up for the test)."""

from decimal import Decimal

from pyspark.sql import functions as F

from pressline.plans import circulation as circ
from pressline.plans import pilot as pil
from pressline.plans import prepare as prep
from pressline.plans import readiness as rdy
from pressline.plans import revenue as rev
from tests import rows as R


def _net(spark, series, city="C1", edition="E1"):
    return [dict(edition_id=edition, city_id=city, month_date=m, net_circulation=v) for m, v in series]


def test_drops_between_consecutive_rows_only(spark):
    cities = R.cities(spark, [("C1", "alpha")])
    s = R.sales(spark, _net(spark, [("2020-01-01", 100), ("2020-03-01", 70), ("2020-04-01", 70), ("2020-05-01", 90)]))
    got = [tuple(r) for r in circ.top_monthly_drops(prep.current_edition_sales(s), cities).collect()]
    assert got == [("alpha", "2020-03", 100, 70, 30)]


def test_drops_ignore_rows_before_the_range(spark):
    cities = R.cities(spark, [("C1", "alpha")])
    s = R.sales(spark, _net(spark, [("2018-12-01", 500), ("2019-01-01", 100)]))
    assert circ.top_monthly_drops(prep.current_edition_sales(s), cities).count() == 0


def test_drop_ties_cut_by_city_then_month(spark):
    cities = R.cities(spark, [("C1", "beta"), ("C2", "alpha")])
    rows = _net(spark, [("2020-01-01", 10), ("2020-02-01", 5), ("2020-03-01", 10), ("2020-04-01", 5)], "C1", "E1")
    rows += _net(spark, [("2021-01-01", 10), ("2021-02-01", 5), ("2021-03-01", 10), ("2021-04-01", 5)], "C2", "E2")
    got = [(r.city_name, r.month_yyyy_mm) for r in circ.top_monthly_drops(prep.current_edition_sales(R.sales(spark, rows)), cities).collect()]
    assert got == [("alpha", "2021-02"), ("alpha", "2021-04"), ("beta", "2020-02")]


def test_drops_follow_month_then_edition_order_across_editions(spark):
    cities = R.cities(spark, [("C1", "alpha")])
    rows = [
        dict(edition_id="E2", city_id="C1", month_date="2020-01-01", net_circulation=50),
        dict(edition_id="E1", city_id="C1", month_date="2020-01-01", net_circulation=80),
        dict(edition_id="E1", city_id="C1", month_date="2020-02-01", net_circulation=None),
        dict(edition_id="E2", city_id="C1", month_date="2020-02-01", net_circulation=10),
    ]
    got = [tuple(r) for r in circ.top_monthly_drops(prep.current_edition_sales(R.sales(spark, rows)), cities, k=5).collect()]
    # Order: (Jan,E1)=80, (Jan,E2)=50, (Feb,E1)=NULL, (Feb,E2)=10. Only 80 -> 50 is a drop.
    assert got == [("alpha", "2020-01", 80, 50, 30)]


def _revenue(spark, lines, cats):
    b = R.bookings(spark, lines)
    return prep.prepare_ad_revenue(b, R.rates(spark)), R.categories(spark, cats)


def test_concentration_keeps_tied_leaders_and_flags_rounded_share(spark):
    cats = [("A001", "Gov", "G"), ("A002", "FMCG", "C")]
    p, c = _revenue(spark, [
        dict(edition_id="E", ad_category="A001", quarter="Q1-2020", ad_revenue=50),
        dict(edition_id="E", ad_category="A002", quarter="Q2-2020", ad_revenue=50),
    ], cats)
    got = sorted(tuple(r) for r in rev.category_concentration(p, c).collect())
    assert got == [
        (2020, "FMCG", Decimal("50.00"), Decimal("100.00"), Decimal("50.00"), "No"),
        (2020, "Gov", Decimal("50.00"), Decimal("100.00"), Decimal("50.00"), "No"),
    ]
    p, c = _revenue(spark, [
        dict(edition_id="E", ad_category="A001", quarter="Q1-2020", ad_revenue=50004),
        dict(edition_id="E", ad_category="A002", quarter="Q2-2020", ad_revenue=49996),
    ], cats)
    r = rev.category_concentration(p, c).collect()[0]
    assert (r.category_name, r.pct_of_year_total, r.exceeds_50_pct) == ("Gov", Decimal("50.00"), "No")


def test_concentration_total_includes_unknown_categories(spark):
    p, c = _revenue(spark, [
        dict(edition_id="E", ad_category="A001", quarter="Q1-2020", ad_revenue=40),
        dict(edition_id="E", ad_category="A099", quarter="Q1-2020", ad_revenue=60),
    ], [("A001", "Gov", "G")])
    r = rev.category_concentration(p, c).collect()[0]
    assert (r.category_name, r.pct_of_year_total, r.total_revenue_year) == ("Gov", Decimal("40.00"), Decimal("100.00"))


def test_efficiency_ranks_rounded_ratio_with_gaps_and_null_last(spark):
    cities = R.cities(spark, [("C1", "a"), ("C2", "b"), ("C3", "c"), ("C4", "d")])
    rows = [
        dict(edition_id="E1", city_id="C1", month_date="2024-01-01", copies_sold=100000, copies_returned=0, net_circulation=90001),
        dict(edition_id="E2", city_id="C2", month_date="2024-01-01", copies_sold=100000, copies_returned=0, net_circulation=90004),
        dict(edition_id="E3", city_id="C3", month_date="2024-01-01", copies_sold=10, copies_returned=0, net_circulation=8),
        dict(edition_id="E4", city_id="C4", month_date="2024-01-01", copies_sold=0, copies_returned=0, net_circulation=0),
    ]
    out = circ.print_efficiency_leaderboard(prep.current_edition_sales(R.sales(spark, rows)), cities, max_rank=5)
    got = [(r.city, r.efficiency_ratio, r.efficiency_rank_2024) for r in out.collect()]
    assert got == [("a", Decimal("0.9000"), 1), ("b", Decimal("0.9000"), 1), ("c", Decimal("0.8000"), 3), ("d", None, 4)]


def test_efficiency_skips_incomplete_rows_in_denominator_only(spark):
    cities = R.cities(spark, [("C1", "a")])
    rows = [
        dict(edition_id="E1", city_id="C1", month_date="2024-01-01", copies_sold=90, copies_returned=10, net_circulation=80),
        dict(edition_id="E1", city_id="C1", month_date="2024-02-01", copies_sold=50, copies_returned=None, net_circulation=40),
    ]
    r = circ.print_efficiency_leaderboard(prep.current_edition_sales(R.sales(spark, rows)), cities).collect()[0]
    assert (r.copies_printed_2024, r.net_circulation_2024, r.efficiency_ratio) == (100, 120, Decimal("1.2000"))


def _readiness(spark, rows):
    full = []
    for i, (city, q, lit, smart, net) in enumerate(rows):
        full.append(dict(row_index=i, city_id=city, quarter=q, literacy_rate=R.dec(lit), smartphone_penetration=R.dec(smart), internet_penetration=R.dec(net)))
    return prep.load_city_readiness(R.table(spark, "city_readiness", full))


def test_internet_growth_needs_both_quarters(spark):
    cities = R.cities(spark, [("C1", "a"), ("C2", "b")])
    r = _readiness(spark, [("C1", "2021-Q1", 1, 1, "10.00"), ("C1", "2021-Q4", 1, 1, "12.50"), ("C2", "2021-Q1", 1, 1, 5)])
    got = [tuple(x) for x in rdy.internet_growth(r, cities).collect()]
    assert got == [("a", Decimal("10.00"), Decimal("12.50"), Decimal("2.500"))]


def test_readiness_ranking_leaves_gap_for_unknown_city_and_rounds_exactly(spark):
    cities = R.cities(spark, [("C1", "a")])
    rows = [("C9", f"2021-Q{q}", 90, 90, 90) for q in range(1, 5)]
    # Twelve rates summing to 600.03 give a score of exactly 50.0025.
    rows += [("C1", "2021-Q1", "50.03", 50, 50)] + [("C1", f"2021-Q{q}", 50, 50, 50) for q in range(2, 5)]
    got = [tuple(x) for x in rdy.readiness_ranking(_readiness(spark, rows), cities).collect()]
    assert got == [("a", Decimal("50.003"), 2)]


def test_platform_engagement_text_versus_calendar(spark):
    rows = [
        dict(row_index=0, platform="P", launch_month="2021-01", ad_category_id="A001", dev_cost=1, marketing_cost=1, users_reached=10, downloads_or_accesses=1),
        dict(row_index=1, platform="P", launch_month="2021-12", ad_category_id="A001", dev_cost=1, marketing_cost=1, users_reached=5, downloads_or_accesses=1),
        dict(row_index=2, platform="P ", launch_month=" 2021-3", ad_category_id="A001", dev_cost=1, marketing_cost=1, users_reached=7, downloads_or_accesses=1),
    ]
    pilot = R.table(spark, "digital_pilot", rows)
    text = sorted(tuple(r) for r in pil.platform_engagement(pilot).collect())
    cal = sorted(tuple(r) for r in pil.platform_engagement_calendar(prep.load_digital_pilot(pilot)).collect())
    assert text == [("P", 5, 1)]
    assert cal == [("P", 15, 2), ("P ", 7, 1)]


def _yearly(spark, values, city="C1", edition="E1"):
    return [dict(edition_id=edition, city_id=city, month_date=f"{y}-06-01", net_circulation=v) for y, v in values]


def test_strict_decline(spark):
    cities = R.cities(spark, [("C1", "a"), ("C2", "b"), ("C3", "c")])
    rows = _yearly(spark, zip(range(2019, 2025), [6, 5, 4, 3, 2, 1]), "C1", "E1")
    rows += _yearly(spark, zip(range(2019, 2025), [6, 5, 5, 3, 2, 1]), "C2", "E2")
    rows += _yearly(spark, zip(range(2020, 2025), [5, 4, 3, 2, 1]), "C3", "E3")
    got = dict(tuple(r) for r in circ.strict_print_decline(prep.current_edition_sales(R.sales(spark, rows)), cities).collect())
    assert got == {"a": "Yes", "b": "No", "c": "No"}


def test_circulation_trend_is_ordered(spark):
    cities = R.cities(spark, [("C1", "a")])
    rows = _yearly(spark, [(2020, 9), (2019, 10)])
    got = circ.circulation_trend(prep.current_edition_sales(R.sales(spark, rows)), cities).collect()[0]
    assert got.circulation_trend == "2019:10 -> 2020:9"


def test_revenue_trend_counts_per_sales_row_or_once(spark):
    cities = R.cities(spark, [("C1", "a")])
    rows = [dict(edition_id="E1", city_id="C1", month_date=f"2020-0{m}-01", net_circulation=1) for m in (1, 2, 3)]
    cur = prep.current_edition_sales(R.sales(spark, rows))
    p = prep.prepare_ad_revenue(R.bookings(spark, [dict(edition_id="E1", ad_category="A001", quarter="Q2-2019", ad_revenue=100)]), R.rates(spark))
    assert rev.revenue_trend(p, cur, cities).collect()[0].revenue_trend == "2019:300.00"
    assert rev.revenue_trend(p, cur, cities, dedupe_bridge=True).collect()[0].revenue_trend == "2019:100.00"


def test_weighted_bridge_equals_literal_join(spark):
    cities = R.cities(spark, [("C1", "a"), ("C2", "b")])
    rows = [dict(edition_id="E1", city_id="C1", month_date=f"2020-0{m}-01", net_circulation=1) for m in (1, 2, 3)]
    rows += [dict(edition_id="E1", city_id="C2", month_date="2020-05-01", net_circulation=1)]
    rows += [dict(edition_id="E2", city_id="C2", month_date="2020-05-01", net_circulation=1)]
    cur = prep.current_edition_sales(R.sales(spark, rows))
    lines = [
        dict(edition_id="E1", ad_category="A001", quarter="Q2-2019", ad_revenue=100),
        dict(edition_id="E1", ad_category="A001", quarter="Q2-2019", ad_revenue=100),
        dict(edition_id="E2", ad_category="A001", quarter="2020-Q1", ad_revenue="7.5"),
        dict(edition_id="E3", ad_category="A001", quarter="2020-Q1", ad_revenue=1),
    ]
    p = prep.prepare_ad_revenue(R.bookings(spark, lines), R.rates(spark))
    weighted = {(r.city_id, r.year): r.revenue_inr for r in rev.city_year_revenue(p, cur, cities, (2019, 2024), dedupe=False).collect()}
    literal = (
        p.join(cur.select("edition_id", "city_id"), "edition_id")
        .join(cities.select("city_id"), "city_id")
        .groupBy("city_id", "year")
        .agg(F.sum("ad_revenue_in_inr").alias("v"))
    )
    assert weighted == {(r.city_id, r.year): r.v for r in literal.collect()}


def test_endpoint_missing_year_is_no_change(spark):
    cities = R.cities(spark, [("C1", "a")])
    cur = prep.current_edition_sales(R.sales(spark, _yearly(spark, [(2019, 10)])))
    lines = [
        dict(edition_id="E1", ad_category="A001", quarter="Q1-2019", ad_revenue=100),
        dict(edition_id="E1", ad_category="A001", quarter="Q1-2024", ad_revenue=50),
    ]
    p = prep.prepare_ad_revenue(R.bookings(spark, lines), R.rates(spark))
    r = rev.endpoint_comparison(cur, p, cities).collect()[0]
    assert (r.circulation_trend, r.revenue_trend, r.overall_trend) == ("No Change", "Decrease", "Mixed Trend")
    assert (r.circulation_2019, r.circulation_2024) == (10, None)


def test_variation_screen_passes_rising_series_and_rejects_constant(spark):
    cities = R.cities(spark, [("C1", "a"), ("C2", "b")])
    rows = _yearly(spark, zip(range(2019, 2025), [1, 2, 3, 4, 5, 6]), "C1", "E1")
    rows += _yearly(spark, zip(range(2019, 2025), [5, 5, 5, 5, 5, 5]), "C2", "E2")
    cur = prep.current_edition_sales(R.sales(spark, rows))
    lines = [dict(edition_id=e, ad_category="A001", quarter=f"Q1-{y}", ad_revenue=y - 2000) for e in ("E1", "E2") for y in range(2019, 2025)]
    p = prep.prepare_ad_revenue(R.bookings(spark, lines), R.rates(spark))
    got = [r.city for r in rev.multi_year_variation_screen(cur, p, cities).collect()]
    assert got == ["a"]


def test_convert_currency_keeps_rows_without_a_rate(spark):
    from pressline.plans.prepare import convert_currency
    from tests.rows import dec, table

    rates = table(spark, "currency_rates", [
        {"currency": "INR", "inr_per_unit": dec("1")},
        {"currency": "USD", "inr_per_unit": dec("83.125")},
    ])
    lines = spark.createDataFrame(
        [(1, dec("10.00"), "USD"), (2, dec("0.02"), "USD"), (3, dec("5.00"), "INR"),
         (4, dec("7.00"), "GBP"), (5, dec("9.00"), None), (6, None, "INR")],
        "id int, amount decimal(18,2), cur string",
    )
    got = {r.id: r.inr for r in convert_currency(lines, rates, "amount", "cur", "inr").collect()}
    # 0.02 * 83.125 = 1.6625 rounds half-up to 1.66
    assert got == {1: dec("831.25"), 2: dec("1.66"), 3: dec("5.00"), 4: None, 5: None, 6: None}
    assert convert_currency(lines, rates, "amount", "cur", "inr").columns == ["id", "amount", "cur", "inr"]


def test_edition_lifecycle_tells_gaps_from_stops(spark):
    from pressline.plans.circulation import edition_lifecycle
    from pressline.plans.prepare import current_edition_sales
    from tests.rows import sales

    rows = [
        # E1 reports to the end with two missing months in between.
        *[dict(edition_id="E1", city_id="C1", month_date=m, net_circulation=10) for m in
          ["2020-01-01", "2020-02-01", "2020-05-01", "2020-06-01"]],
        # E2 stops two months before the end and moves city once.
        dict(edition_id="E2", city_id="C1", month_date="2020-01-01", net_circulation=5),
        dict(edition_id="E2", city_id="C2", month_date="2020-03-01", net_circulation=5),
        dict(edition_id="E2", city_id="C2", month_date="2020-04-01", net_circulation=5),
        # A restated month counts once.
        dict(edition_id="E2", city_id="C2", month_date="2020-04-01", net_circulation=6,
             loaded_at=R.ts("2020-06-01T00:00:00")),
        # A single month at the end.
        dict(edition_id="E3", city_id=None, month_date="2020-06-01", net_circulation=1),
    ]
    got = {r.edition_id: r.asDict() for r in edition_lifecycle(current_edition_sales(sales(spark, rows))).collect()}
    assert got["E1"] == dict(edition_id="E1", first_month="2020-01", last_month="2020-06", months_reported=4,
                             months_missed=2, city_count=1, months_since_last=0, active_at_end="Yes")
    assert got["E2"] == dict(edition_id="E2", first_month="2020-01", last_month="2020-04", months_reported=3,
                             months_missed=1, city_count=2, months_since_last=2, active_at_end="No")
    assert got["E3"] == dict(edition_id="E3", first_month="2020-06", last_month="2020-06", months_reported=1,
                             months_missed=0, city_count=0, months_since_last=0, active_at_end="Yes")


def test_readiness_quarter_coverage_lists_missing_quarters(spark):
    from pressline.plans.prepare import load_city_readiness
    from pressline.plans.readiness import readiness_quarter_coverage
    from tests.rows import cities, dec, table

    def row(city, quarter):
        return dict(row_index=0, city_id=city, quarter=quarter, literacy_rate=dec(1),
                    smartphone_penetration=dec(1), internet_penetration=dec(1))

    readiness = table(spark, "city_readiness", [
        # C1: 2020-Q3 and 2021-Q1 missing across the year end, 2020-Q2 twice, one label unreadable.
        row("C1", "2020-Q2"), row("C1", "Q2-2020"), row("C1", "4th Qtr 2020"), row("C1", "2021-Q2"),
        row("C1", "spring 2020"),
        # C2: every quarter present.
        row("C2", "2019-Q4"), row("C2", "1st Qtr 2020"),
        # C3: nothing readable.
        row("C3", "n/a"),
        # C9 is not in the city list.
        row("C9", "2020-Q1"), row("C9", "2022-Q1"),
    ])
    city_list = cities(spark, [("C1", "Alpha"), ("C2", "Beta"), ("C3", "Gamma")])
    got = {r.city_id: r.asDict() for r in readiness_quarter_coverage(load_city_readiness(readiness), city_list).collect()}
    assert set(got) == {"C1", "C2", "C3"}
    assert got["C1"] == dict(city_id="C1", city="Alpha", first_quarter="2020-Q2", last_quarter="2021-Q2",
                             quarters_reported=3, quarters_missing=2, missing_quarters=["2020-Q3", "2021-Q1"],
                             unparsed_rows=1)
    assert got["C2"]["missing_quarters"] == [] and got["C2"]["quarters_missing"] == 0
    assert got["C3"] == dict(city_id="C3", city="Gamma", first_quarter=None, last_quarter=None,
                             quarters_reported=0, quarters_missing=0, missing_quarters=[], unparsed_rows=1)


def test_revenue_per_thousand_copies_brute_force(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from pressline.plans.prepare import current_edition_sales, prepare_ad_revenue
    from pressline.plans.revenue import revenue_per_thousand_copies
    from tests.rows import bookings, cities, rates, sales

    sales_rows = [
        dict(edition_id="E1", city_id="C1", month_date="2020-01-01", net_circulation=3000),
        dict(edition_id="E1", city_id="C1", month_date="2020-02-01", net_circulation=1000),
        dict(edition_id="E2", city_id="C1", month_date="2020-01-01", net_circulation=3),
        dict(edition_id="E3", city_id="C2", month_date="2020-01-01", net_circulation=0),
        dict(edition_id="E4", city_id="C3", month_date="2021-01-01", net_circulation=7),
        dict(edition_id="E9", city_id="C9", month_date="2020-01-01", net_circulation=50),
    ]
    lines = [
        dict(edition_id="E1", ad_category="A", quarter="2020-Q1", ad_revenue="100.01"),
        dict(edition_id="E1", ad_category="A", quarter="Q3-2020", ad_revenue="2", currency="USD"),
        dict(edition_id="E1", ad_category="A", quarter="2020-Q2", ad_revenue="5", currency="GBP"),
        dict(edition_id="E2", ad_category="A", quarter="2020-Q4", ad_revenue="0.05"),
        dict(edition_id="E3", ad_category="A", quarter="2020-Q1", ad_revenue="9"),
        dict(edition_id="E9", ad_category="A", quarter="2020-Q1", ad_revenue="9"),
    ]
    city_list = cities(spark, [("C1", "Alpha"), ("C2", "Beta"), ("C3", "Gamma")])
    cur = current_edition_sales(sales(spark, sales_rows))
    prepared = prepare_ad_revenue(bookings(spark, lines), rates(spark))
    got = {(r.city_id, r.year): r for r in revenue_per_thousand_copies(prepared, cur, city_list).collect()}

    # Brute force: C1 2020 net 4003; revenue 100.01 + 2*80 + 0.05 (E1 and E2 each map to C1 once).
    revenue = Decimal("100.01") + Decimal("160.00") + Decimal("0.05")
    expected = (revenue * 1000 / Decimal(4003)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    c1 = got[("C1", 2020)]
    assert (c1.net_circulation, c1.revenue_inr, c1.line_count, c1.unconverted_lines) == (4003, revenue, 4, 1)
    assert c1.revenue_per_thousand_copies == expected
    c2 = got[("C2", 2020)]
    assert (c2.revenue_inr, c2.revenue_per_thousand_copies) == (Decimal("9.00"), None)
    c3 = got[("C3", 2021)]
    assert (c3.revenue_inr, c3.line_count, c3.revenue_per_thousand_copies) == (Decimal("0.00"), 0, Decimal("0.00"))
    assert set(got) == {("C1", 2020), ("C2", 2020), ("C3", 2021)}


def test_city_revenue_concentration_brute_force(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from pressline.plans.prepare import current_edition_sales, prepare_ad_revenue
    from pressline.plans.revenue import city_revenue_concentration
    from tests.rows import bookings, cities, rates, sales

    # One edition per city, except E5, which is sold in C1 and C5 and counts in both.
    sales_rows = [dict(edition_id=f"E{i}", city_id=f"C{i}", month_date="2020-01-01", net_circulation=1) for i in range(1, 7)]
    sales_rows.append(dict(edition_id="E5", city_id="C1", month_date="2020-02-01", net_circulation=1))
    amounts = {"E1": "50", "E2": "30", "E3": "30", "E4": "10", "E5": "5"}
    lines = [dict(edition_id=e, ad_category="A", quarter="2020-Q1", ad_revenue=a) for e, a in amounts.items()]
    # C6 has only a line without a rate, so it has no rupee amount and is left out.
    lines.append(dict(edition_id="E6", ad_category="A", quarter="2020-Q1", ad_revenue="99", currency="GBP"))
    city_list = cities(spark, [(f"C{i}", f"City {i}") for i in range(1, 7)])
    cur = current_edition_sales(sales(spark, sales_rows))
    prepared = prepare_ad_revenue(bookings(spark, lines), rates(spark))
    (row,) = city_revenue_concentration(prepared, cur, city_list).collect()

    per_city = {"C1": Decimal(55), "C2": Decimal(30), "C3": Decimal(30), "C4": Decimal(10), "C5": Decimal(5)}
    total = sum(per_city.values())
    top3 = sum(sorted(per_city.values(), reverse=True)[:3])
    hhi = sum(float(v / total) ** 2 for v in per_city.values())
    assert (row.year, row.city_count, row.total_revenue_inr, row.top_3_revenue_inr) == (2020, 5, total, top3)
    assert row.top_3_share_pct == (top3 * 100 / total).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert abs(row.herfindahl_index - hhi) < 1e-12


def test_return_rate_spikes_brute_force(spark):
    import statistics

    from pressline.plans.circulation import return_rate_spikes
    from pressline.plans.prepare import current_edition_sales
    from tests.rows import sales

    months = [f"2021-{m:02d}-01" for m in range(1, 9)]
    counts = {
        # E1: steady near 10%, one month at 30%.
        "E1": [(100, 10), (100, 11), (100, 9), (100, 30), (100, 10), (100, 10)],
        # E2: even number of months; a month at double the median but only 2 points above it is not a spike.
        "E2": [(100, 2), (100, 2), (100, 4), (100, 2)],
        # E3: zero returns usually, then 20%.
        "E3": [(50, 0), (50, 0), (50, 0), (50, 10)],
        # E4: rows without counts or without sales take no part.
        "E4": [(None, 5), (0, 3), (100, None), (100, 5), (100, 50)],
    }
    rows = [
        dict(edition_id=e, city_id="C1", month_date=months[i], copies_sold=s, copies_returned=r, net_circulation=1)
        for e, values in counts.items()
        for i, (s, r) in enumerate(values)
    ]
    # A restated month replaces the earlier load: E1's first month becomes 40%.
    rows.append(dict(edition_id="E1", city_id="C1", month_date=months[0], copies_sold=100, copies_returned=40,
                     net_circulation=1, loaded_at=R.ts("2021-12-01T00:00:00")))
    current = current_edition_sales(sales(spark, rows))
    got = {(r.edition_id, r.month): (r.return_rate, r.usual_return_rate, r.months_rated)
           for r in return_rate_spikes(current).collect()}

    counts["E1"][0] = (100, 40)
    expected = {}
    for e, values in counts.items():
        rated = [(i, r / s) for i, (s, r) in enumerate(values) if s is not None and r is not None and s > 0]
        median = statistics.median([x for _, x in rated])
        for i, x in rated:
            if x >= 2 * median and x - median >= 0.05:
                expected[(e, months[i][:7])] = (round(x, 4), round(median, 4), len(rated))
    assert got == expected
    assert ("E1", "2021-04") in got and ("E3", "2021-04") in got and not any(k[0] == "E2" for k in got)


def test_category_mix_by_tier_brute_force(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from pressline.plans.prepare import current_edition_sales, prepare_ad_revenue
    from pressline.plans.revenue import category_mix_by_tier
    from tests.rows import bookings, categories, rates, sales, table

    city_list = table(spark, "city_dim", [
        dict(city_id="C1", city="A", state="S", tier="Tier 1"),
        dict(city_id="C2", city="B", state="S", tier="Tier 2"),
        dict(city_id="C3", city="C", state="S", tier="Tier 2"),
    ])
    # E1 is sold in C1 and C2, so its lines count in both tiers; E2 only in C3; E9 in no known city.
    sales_rows = [
        dict(edition_id="E1", city_id="C1", month_date="2020-01-01", net_circulation=1),
        dict(edition_id="E1", city_id="C2", month_date="2020-02-01", net_circulation=1),
        dict(edition_id="E2", city_id="C3", month_date="2020-01-01", net_circulation=1),
        dict(edition_id="E9", city_id="C9", month_date="2020-01-01", net_circulation=1),
    ]
    lines = [
        dict(edition_id="E1", ad_category="K1", quarter="2020-Q1", ad_revenue="60"),
        dict(edition_id="E1", ad_category="K2", quarter="2020-Q2", ad_revenue="1", currency="USD"),
        dict(edition_id="E2", ad_category="K1", quarter="2020-Q3", ad_revenue="10"),
        dict(edition_id="E2", ad_category="K9", quarter="2020-Q3", ad_revenue="20"),
        dict(edition_id="E2", ad_category="K1", quarter="2020-Q4", ad_revenue="7", currency="GBP"),
        dict(edition_id="E9", ad_category="K1", quarter="2020-Q1", ad_revenue="500"),
    ]
    cats = categories(spark, [("K1", "Retail", "G"), ("K2", "Auto", "G")])
    cur = current_edition_sales(sales(spark, sales_rows))
    prepared = prepare_ad_revenue(bookings(spark, lines), rates(spark))
    got = {(r.tier, r.ad_category): (r.category_name, r.revenue_inr, r.line_count, r.share_pct)
           for r in category_mix_by_tier(prepared, cur, city_list, cats).collect()}

    def pct(part, total):
        return (Decimal(part) * 100 / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    # Tier 1: E1 only (60 + 80). Tier 2: E1 through C2 (60 + 80) and E2 (10 + 20).
    assert got == {
        ("Tier 1", "K1"): ("Retail", Decimal("60.00"), 1, pct(60, 140)),
        ("Tier 1", "K2"): ("Auto", Decimal("80.00"), 1, pct(80, 140)),
        ("Tier 2", "K1"): ("Retail", Decimal("70.00"), 2, pct(70, 170)),
        ("Tier 2", "K2"): ("Auto", Decimal("80.00"), 1, pct(80, 170)),
        ("Tier 2", "K9"): (None, Decimal("20.00"), 1, pct(20, 170)),
    }


def test_late_booking_lines_threshold_and_exclusions(spark):
    from pressline.plans.prepare import prepare_ad_revenue
    from pressline.plans.quality import late_booking_lines
    from tests.rows import bookings, rates

    # 2020-Q1 closes on 2020-04-01; 90 days later is 2020-06-30 00:00 UTC.
    lines = [
        dict(edition_id="E1", ad_category="A", quarter="2020-Q1", ad_revenue="10", received_at=R.ts("2020-06-30T00:00:00")),
        dict(edition_id="E1", ad_category="A", quarter="Q1-2020", ad_revenue="20", received_at=R.ts("2020-06-29T23:59:59")),
        dict(edition_id="E1", ad_category="A", quarter="2020-Q1", ad_revenue="1", currency="USD", received_at=R.ts("2021-01-01T12:00:00")),
        dict(edition_id="E1", ad_category="A", quarter="2020-Q1", ad_revenue="5", received_at=None),
        # Received in time: its quarter has no late line and is left out.
        dict(edition_id="E2", ad_category="A", quarter="2020-Q2", ad_revenue="5", received_at=R.ts("2020-07-02T00:00:00")),
        dict(edition_id="E3", ad_category="A", quarter="late 2020", ad_revenue="5", received_at=R.ts("2023-01-01T00:00:00")),
    ]
    prepared = prepare_ad_revenue(bookings(spark, lines), rates(spark))
    got = [r.asDict() for r in late_booking_lines(prepared).collect()]
    # 2021-01-01 12:00 is 275.5 days after 2020-04-01.
    assert got == [dict(edition_id="E1", year=2020, quarter_num=1, line_count=3, late_lines=2,
                        late_revenue_inr=Decimal("90.00"), max_delay_days=275)]


def test_edition_city_switches_brute_force(spark):
    from pressline.plans.circulation import edition_city_switches
    from pressline.plans.prepare import current_edition_sales
    from tests.rows import sales

    cities_by_month = {
        # Moves once, with a gap in reporting.
        "E1": {"2020-01": "C1", "2020-02": "C1", "2020-05": "C2", "2020-06": "C2"},
        # Zoned: alternates between two cities.
        "E2": {"2020-01": "C1", "2020-02": "C3", "2020-03": "C1"},
        # A month without a city is a change both ways.
        "E3": {"2020-01": "C4", "2020-02": None, "2020-03": "C4"},
        "E4": {"2020-01": "C5"},
    }
    rows = [dict(edition_id=e, city_id=c, month_date=f"{m}-01", net_circulation=1)
            for e, months in cities_by_month.items() for m, c in months.items()]
    # A restated month moves E4's only month to C6: still no switch, it has one month.
    rows.append(dict(edition_id="E4", city_id="C6", month_date="2020-01-01", net_circulation=1,
                     loaded_at=R.ts("2021-01-01T00:00:00")))
    got = [tuple(r) for r in edition_city_switches(current_edition_sales(sales(spark, rows))).collect()]

    expected = []
    for e, months in cities_by_month.items():
        ordered = sorted(months.items())
        for (pm, pc), (m, c) in zip(ordered, ordered[1:]):
            if pc != c:
                gap = (int(m[:4]) - int(pm[:4])) * 12 + int(m[5:]) - int(pm[5:])
                expected.append((e, m, pm, pc, c, gap))
    assert len(got) == len(expected) and set(got) == set(expected)
    assert ("E1", "2020-05", "2020-02", "C1", "C2", 3) in got


def test_tier_readiness_gap_brute_force(spark):
    from fractions import Fraction

    from pressline.plans.prepare import current_edition_sales, load_city_readiness
    from pressline.plans.readiness import tier_readiness_gap
    from tests.rows import dec, sales, table

    city_list = table(spark, "city_dim", [
        dict(city_id="C1", city="A", state="S", tier="Tier 1"),
        dict(city_id="C2", city="B", state="S", tier="Tier 2"),
        dict(city_id="C3", city="C", state="S", tier="Tier 2"),
    ])
    survey = [
        ("C1", "2020-Q1", "80.10", "60.00", "70.05"),
        ("C1", "2020-Q2", "81.00", None, "71.00"),
        ("C2", "2020-Q1", "50.00", "40.25", "30.00"),
        ("C3", "2020-Q3", "55.55", "45.00", "35.10"),
        # Not in the city list.
        ("C9", "2020-Q1", "99.00", "99.00", "99.00"),
    ]
    readiness = table(spark, "city_readiness", [
        dict(row_index=i, city_id=c, quarter=q, literacy_rate=dec(a), smartphone_penetration=dec(b),
             internet_penetration=dec(n))
        for i, (c, q, a, b, n) in enumerate(survey)
    ])
    sales_rows = [
        dict(edition_id="E1", city_id="C1", month_date="2020-01-01", copies_sold=100, copies_returned=20, net_circulation=90),
        dict(edition_id="E2", city_id="C2", month_date="2020-01-01", copies_sold=200, copies_returned=10, net_circulation=190),
        # Missing returns: its net still counts, its printed copies do not.
        dict(edition_id="E3", city_id="C3", month_date="2020-02-01", copies_sold=50, copies_returned=None, net_circulation=45),
        dict(edition_id="E9", city_id="C9", month_date="2020-01-01", copies_sold=10, copies_returned=0, net_circulation=10),
    ]
    got = {r.tier: r for r in tier_readiness_gap(
        load_city_readiness(readiness), current_edition_sales(sales(spark, sales_rows)), city_list).collect()}

    def score(rows):
        means = []
        for k in range(3):
            vals = [Fraction(r[k]) for r in rows if r[k] is not None]
            means.append(sum(vals) / len(vals))
        return sum(means) / 3

    tier1 = score([s[2:] for s in survey[:2]])
    tier2 = score([s[2:] for s in survey[2:4]])
    assert set(got) == {"Tier 1", "Tier 2"}
    assert abs(Fraction(got["Tier 1"].readiness_score) - tier1) <= Fraction(1, 2000)
    assert abs(Fraction(got["Tier 2"].readiness_score) - tier2) <= Fraction(1, 2000)
    assert (got["Tier 1"].copies_printed, got["Tier 1"].net_circulation) == (120, 90)
    assert (got["Tier 2"].copies_printed, got["Tier 2"].net_circulation) == (210, 235)
    assert got["Tier 1"].efficiency_ratio == Decimal("0.7500")
    assert got["Tier 2"].efficiency_ratio == Decimal("1.1190")
    assert (got["Tier 1"].readiness_rank, got["Tier 2"].readiness_rank) == (1, 2)
    assert (got["Tier 1"].efficiency_rank, got["Tier 2"].efficiency_rank) == (2, 1)
    assert (got["Tier 1"].rank_gap, got["Tier 2"].rank_gap) == (-1, 1)
