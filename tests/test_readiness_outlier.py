"""Highly ready cities that the digital pilot hardly reached, against a brute-force version."""

from fractions import Fraction

import pytest

from pressline.plans.prepare import load_city_readiness
from pressline.plans.readiness import METRICS, readiness_engagement_outlier
from pressline.sources.tables import Tables
from tests.conftest import data_dir


def _brute_force(survey, reach, names, top_share, low_ratio):
    values, users = {}, {}
    for r in survey:
        for m in METRICS:
            if r.year is not None and r.city_id in names and r[m] is not None:
                values.setdefault((r.year, r.city_id), {}).setdefault(m, []).append(Fraction(r[m]))
    for r in reach:
        users.setdefault(r.month_date.year, {}).setdefault(r.city_id, []).append(r.users_reached)
    found = set()
    for year, by_city in users.items():
        scores = {
            c: sum(sum(v) / len(v) for v in x.values()) for (y, c), x in values.items() if y == year and len(x) == len(METRICS)
        }
        reached = {c: sum(by_city.get(c, [])) for c in scores}
        for city, score in scores.items():
            rank = 1 + sum(s > score for s in scores.values())
            high = rank == 1 or rank <= len(scores) * top_share
            if high and reached[city] < low_ratio * sum(reached.values()) / len(scores):
                found.add((year, city, rank, len(scores), reached[city]))
    return found


@pytest.mark.parametrize("sample", ["sf0.01", "odd", "sf0.1"])
def test_matches_brute_force(spark, sample):
    t = Tables(spark, data_dir(sample))
    survey = load_city_readiness(t.city_readiness)
    names = {r.city_id for r in t.city_dim.collect()}
    for top_share, low_ratio in ((0.1, 0.5), (0.5, 0.9)):
        rows = readiness_engagement_outlier(survey, t.pilot_city_reach, t.city_dim, top_share, low_ratio).collect()
        found = {(r.year, r.city_id, r.readiness_rank, r.cities_ranked, r.users_reached) for r in rows}
        expected = _brute_force(survey.collect(), t.pilot_city_reach.collect(), names, top_share, low_ratio)
        assert found == expected and len(rows) == len(found)
    assert found  # cities of one year differ in engagement, so some stand out
