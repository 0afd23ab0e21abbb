"""Physical plans: no Python in the hot path, no Cartesian products, filters reach the scan."""

import pytest

from pressline import jobs
from tests.conftest import data_dir

REPORTS = [
    "top_monthly_drops",
    "category_concentration",
    "print_efficiency_leaderboard",
    "multi_year_variation_screen",
    "internet_growth",
    "readiness_ranking",
    "platform_engagement",
    "platform_engagement_calendar",
    "strict_print_decline",
    "circulation_trend",
    "revenue_trend",
    "revenue_trend_deduped",
    "endpoint_comparison",
    "endpoint_comparison_deduped",
    "city_year_direction",
    "yearly_city_revenue",
    "longest_monthly_decline_run",
    "sales_quality_audit",
    "bookings_quality_audit",
    "edition_lifecycle",
    "revenue_per_thousand_copies",
    "readiness_quarter_coverage",
    "city_revenue_concentration",
    "return_rate_spikes",
    "category_mix_by_tier",
    "late_booking_lines",
    "edition_city_switches",
    "tier_readiness_gap",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_month_range_reaches_parquet_scan(spark):
    plan = _plan(jobs.print_efficiency_leaderboard(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(month_date), GreaterThanOrEqual(month_date,2024-01-01)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.platform_engagement(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<platform:string,launch_month:string,users_reached:bigint>" in plan


def test_latest_version_aggregates_before_the_shuffle(spark):
    plan = _plan(jobs.monthly_city_circulation(spark, data_dir("sf0.001")))
    assert "partial_max" in plan
