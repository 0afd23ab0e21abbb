"""Column expressions: label parsing, currency, names and exact rounding."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pressline.functions import (
    clean_name,
    direction_label,
    joint_direction_label,
    normalize_currency,
    parse_month,
    parse_quarter,
    round_ratio,
    tier_number,
)
from pressline.plans.prepare import prepare_ad_revenue
from tests import rows as R


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_quarter_shapes(spark):
    labels = ["2031-Q2", "Q1-2032", "4th Qtr 2033", "junk", " q3-2021 ", "Q5-2021", "1nd Qtr 2020", "", "2021-q4", "3RD QTR 2019"]
    y, q = parse_quarter("v")
    got = [(r.v, r.y, r.q) for r in one_col(spark, labels).select("v", y.alias("y"), q.alias("q")).collect()]
    assert got == [
        ("2031-Q2", 2031, 2),
        ("Q1-2032", 2032, 1),
        ("4th Qtr 2033", 2033, 4),
        ("junk", None, None),
        (" q3-2021 ", 2021, 3),
        ("Q5-2021", None, None),
        ("1nd Qtr 2020", None, None),
        ("", None, None),
        ("2021-q4", 2021, 4),
        ("3RD QTR 2019", 2019, 3),
    ]


def test_parse_month(spark):
    labels = ["2021-01", "2021-1", " 2021-12", "2021-13", "2021-00", "21-01", "2021-01-01", None]
    m, n = parse_month("v")
    got = [(r.m.isoformat() if r.m else None, r.n) for r in one_col(spark, labels).select(m.alias("m"), n.alias("n")).collect()]
    assert got == [
        ("2021-01-01", "2021-01"),
        ("2021-01-01", "2021-01"),
        ("2021-12-01", "2021-12"),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_currency_conversion(spark):
    b = R.bookings(
        spark,
        [
            dict(edition_id="E1", ad_category="A001", quarter="Q1-2020", ad_revenue="2", currency="USD"),
            dict(edition_id="E1", ad_category="A001", quarter="Q1-2020", ad_revenue="5", currency=" in rupees "),
            dict(edition_id="E1", ad_category="A001", quarter="Q1-2020", ad_revenue="1", currency="XYZ"),
            dict(edition_id="E1", ad_category="A001", quarter="Q1-2020", ad_revenue="1", currency=None),
        ],
    )
    got = [(r.currency, r.ad_revenue_in_inr) for r in prepare_ad_revenue(b, R.rates(spark)).collect()]
    assert got == [("USD", Decimal("160.00")), ("INR", Decimal("5.00")), ("XYZ", None), (None, None)]


def test_normalize_currency_ignores_case_and_spaces(spark):
    vals = ["inr", " USD", "Eur", "in rupees ", "AED", None]
    got = [r.c for r in one_col(spark, vals).select(normalize_currency("v").alias("c")).collect()]
    assert got == ["INR", "USD", "EUR", "INR", "AED", None]


def test_clean_name_and_tier(spark):
    vals = ["  kovsi   KANG ganj ", "ānanda ṇagar", "Ananda nagar", "X"]
    got = [r.c for r in one_col(spark, vals).select(clean_name("v").alias("c")).collect()]
    assert got == ["Kovsi Kang Ganj", "Ānanda Ṇagar", "Ananda Nagar", "X"]
    tiers = ["Tier 1", "Tier 12", "tier 2", "Tier x", "Tier 3 "]
    got = [r.t for r in one_col(spark, tiers).select(tier_number("v").alias("t")).collect()]
    assert got == [1, 12, None, None, None]


def test_direction_labels(spark):
    df = spark.createDataFrame([(1, 2, 5, 4), (2, 1, 5, 4), (None, 1, 1, 2), (3, 3, 2, 1), (1, 2, 1, 2)], "a long, b long, c long, e long")
    x = direction_label("a", "b")
    y = direction_label("c", "e")
    got = [tuple(r) for r in df.select(x, y, joint_direction_label(x, y)).collect()]
    assert got == [
        ("Increase", "Decrease", "Mixed Trend"),
        ("Decrease", "Decrease", "Both Declined"),
        ("No Change", "Increase", "Mixed Trend"),
        ("No Change", "Decrease", "Mixed Trend"),
        ("Increase", "Increase", "Both Improved"),
    ]


def _half_up(fr: Fraction, digits: int) -> Decimal:
    scaled = fr * 10**digits
    sign = -1 if scaled < 0 else 1
    a = abs(scaled)
    n = a.numerator // a.denominator
    if (a - n) >= Fraction(1, 2):
        n += 1
    return (Decimal(sign * n) / Decimal(10**digits)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**12), 10**12)),
        min_size=1,
        max_size=60,
    )
)
def test_round_ratio_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_ratio("n", "d", 4, 38).alias("r")).collect()
    for r in got:
        if r.d == 0:
            assert r.r is None
        else:
            assert r.r == _half_up(Fraction(r.n, r.d), 4), (r.n, r.d, r.r)


def test_round_ratio_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 2), (-5, 2), (0, 3), (1, 0), (None, 2)], "n long, d long")
    got = [r.r for r in df.select(round_ratio("n", "d", 2, 10).alias("r")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("2.50"), Decimal("-2.50"), Decimal("0.00"), None, None]
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d"), 0, 10).alias("r")).collect()]
    assert got == [Decimal(0), Decimal(0), Decimal(3), Decimal(-3), Decimal(0), None, None]
