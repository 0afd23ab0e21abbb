"""Every report with reference SQL gives the same rows as that SQL over the same tables."""

import pytest

from pressline import jobs
from pressline.plans.reference_sql import reference_sql
from tests.compare import as_bag, diff, duck
from tests.conftest import data_dir

SQL = reference_sql()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, sample):
    folder = data_dir(sample)
    result = getattr(jobs, name)(spark, folder)
    got = result.collect()
    con = duck(folder)
    rel = con.sql(SQL[name])
    expected = rel.fetchall()
    assert list(result.columns) == list(rel.columns), (result.columns, rel.columns)
    assert as_bag(got) == as_bag(expected), diff(got, expected)
