"""Broadcast hints are given only to sides whose size has been checked."""

from pressline.operators.joins import broadcast_bounded, broadcast_checked, rows_up_to


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_up_to_stops_past_the_limit(spark):
    df = spark.range(50)
    assert rows_up_to(df, 100) == 50
    assert rows_up_to(df, 10) == 11


def test_small_side_is_hinted(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    joined = big.join(broadcast_checked(small, limit=10), "k")
    assert "BROADCAST" in _plan(joined).upper()
    assert joined.count() == 5


def test_side_over_the_limit_is_left_to_the_planner(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    other = spark.range(500).withColumnRenamed("id", "k")
    joined = big.join(broadcast_checked(other, limit=10), "k")
    assert "BROADCAST" not in _plan(joined).upper()
    assert joined.count() == 500


def test_bound_decides_without_reading(spark):
    side = spark.range(3)
    assert broadcast_bounded(side, 3, limit=3) is not side
    assert broadcast_bounded(side, 4, limit=3) is side
