"""How fast cities are going digital, and what the pilot reached in them: small cases and a plain Python version."""

from datetime import date
from fractions import Fraction

import pytest

from pressline import jobs
from pressline.plans.pilot import city_pilot_engagement
from pressline.plans.prepare import load_city_readiness
from pressline.plans.readiness import METRICS
from pressline.sources.tables import Tables
from tests.conftest import data_dir


def _slopes(survey, names):
    rates = {}
    for r in survey:
        if r.year is not None and 2019 <= r.year <= 2024 and r.city_id in names:
            quarter = rates.setdefault(r.city_id, {}).setdefault(4 * r.year + r.quarter_num, {})
            for m in METRICS:
                if r[m] is not None:
                    quarter.setdefault(m, []).append(Fraction(r[m]))
    found = {}
    for city, quarters in rates.items():
        points = [(t, sum(sum(v) / len(v) for v in q.values()) / 3) for t, q in quarters.items() if len(q) == 3]
        if len(points) >= 3:
            mid = Fraction(sum(t for t, _ in points), len(points))
            slope = sum((t - mid) * y for t, y in points) / sum((t - mid) ** 2 for t, _ in points)
            found[city] = (len(points), slope)
    return found


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_readiness_trajectory_matches_plain_python(spark, sample):
    t = Tables(spark, data_dir(sample))
    expected = _slopes(load_city_readiness(t.city_readiness).collect(), {r.city_id for r in t.city_dim.collect()})
    rows = jobs.city_readiness_trajectory(spark, data_dir(sample)).collect()
    assert {r.city_id for r in rows} == set(expected)
    for r in rows:
        n, slope = expected[r.city_id]
        assert r.quarters_used == n and r.slope == pytest.approx(float(slope), abs=1e-9)
        assert r.slope_rank == 1 + sum(s > slope for _, s in expected.values())


def test_pilot_engagement_per_city(spark):
    cities = spark.createDataFrame([("C1", "Pune"), ("C2", "Pune"), ("C3", "Agra"), ("C4", "Kota")], "city_id string, city string")
    rows = [
        ("App", "C1", date(2021, 1, 1), 500, 20),
        ("App", "C1", date(2021, 1, 1), 500, 20),  # a repeated row counts again
        ("Web", "C1", date(2021, 12, 1), 1000, 5),
        ("Web", "C1", date(2022, 1, 1), 9000, 5),
        ("Web", "C2", date(2021, 5, 1), 0, 0),
        ("Web", "C4", date(2021, 5, 1), 7, 1),
        ("Web", "c4", date(2021, 5, 1), 70, 1),
        ("Web", None, date(2021, 5, 1), 70, 1),
    ]
    reach = spark.createDataFrame(
        rows, "platform string, city_id string, month_date date, users_reached long, downloads_or_accesses long"
    )
    assert {tuple(r) for r in city_pilot_engagement(reach, cities).collect()} == {
        ("C1", "Pune", 2000, 45, 2, "App", 4),
        ("C2", "Pune", 0, 0, 0, None, 1),
        ("C3", "Agra", 0, 0, 0, None, 1),
        ("C4", "Kota", 7, 1, 1, "Web", 3),
    }
