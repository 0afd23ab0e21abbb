"""Quarterly shares of category revenue, on small rows with results worked out by hand."""

from decimal import Decimal

import pytest

from pressline.plans.revenue import category_quarter_seasonality


def test_shares_weigh_years_equally(spark):
    rows = [
        ("A1", 2020, 1, "10.00"),
        ("A2", 2020, 1, "20.00"),  # the same category under another id
        ("A1", 2020, 4, "70.00"),
        ("A1", 2021, 2, "5.00"),
        ("A1", 2021, 3, None),
        ("A1", 2018, 3, "900.00"),  # outside the years
        ("B", 2020, 1, "4.00"),
        ("B", 2020, 2, "-4.00"),  # adds up to 0, so the year is not used
        ("unknown", 2020, 1, "1.00"),
        (None, None, None, "1.00"),
    ]
    prepared = spark.createDataFrame(
        [(a, y, q, None if v is None else Decimal(v)) for a, y, q, v in rows],
        "ad_category string, year int, quarter_num int, ad_revenue_in_inr decimal(18,2)",
    )
    categories = spark.createDataFrame(
        [("A1", "Autos", "Goods"), ("A2", "Autos", "Goods"), ("B", "Books", "Goods")],
        "ad_category_id string, standard_ad_category string, category_group string",
    )
    found = {(r[0], r[1]): tuple(r[2:]) for r in category_quarter_seasonality(prepared, categories).collect()}
    assert set(found) == {("Autos", q) for q in (1, 2, 3, 4)}
    for quarter, share in {1: 15.0, 2: 50.0, 3: 0.0, 4: 35.0}.items():
        assert found["Autos", quarter] == (pytest.approx(share), 2, pytest.approx(50.0))
    assert category_quarter_seasonality(prepared.limit(0), categories).count() == 0
