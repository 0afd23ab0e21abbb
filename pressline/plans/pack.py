"""Run every headline report with its default parameters and publish each one.

Current sales and prepared revenue feed most reports, so they are written
once to the job's work folder and read back; every report then starts from
those files instead of recomputing the merge and the currency conversion.
City sums that several reports have in common are likewise worked out once.
Each report is written to ``<output>/<report>`` with overwrite, so a rerun
replaces the previous output rather than adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pressline.plans import circulation as circ
from pressline.plans import pilot as pil
from pressline.plans import prepare as prep
from pressline.plans import readiness as rdy
from pressline.plans import revenue as rev
from pressline.runtime import new_work_dir
from pressline.sources.tables import Tables

Inputs = dict[str, DataFrame]

# Report name and how to build it from the shared inputs, in publishing order.
REPORTS: list[tuple[str, Callable[[Inputs], DataFrame]]] = [
    ("top_monthly_drops", lambda i: circ.top_monthly_drops(i["current"], i["cities"])),
    ("category_concentration", lambda i: rev.category_concentration(i["prepared"], i["categories"])),
    ("print_efficiency_leaderboard", lambda i: circ.print_efficiency_leaderboard(i["current"], i["cities"])),
    (
        "multi_year_variation_screen",
        lambda i: rev.multi_year_variation_screen(i["current"], i["prepared"], i["cities"]),
    ),
    ("internet_growth", lambda i: rdy.internet_growth(i["readiness"], i["cities"])),
    ("readiness_ranking", lambda i: rdy.readiness_ranking(i["readiness"], i["cities"])),
    ("platform_engagement", lambda i: pil.platform_engagement(i["pilot_raw"])),
    ("platform_engagement_calendar", lambda i: pil.platform_engagement_calendar(i["pilot"])),
    ("strict_print_decline", lambda i: circ.strict_print_decline(i["current"], i["cities"])),
    ("circulation_trend", lambda i: circ.circulation_trend(i["current"], i["cities"])),
    ("revenue_trend", lambda i: rev.revenue_trend(i["prepared"], i["current"], i["cities"])),
    (
        "revenue_trend_deduped",
        lambda i: rev.revenue_trend(i["prepared"], i["current"], i["cities"], dedupe_bridge=True),
    ),
    ("endpoint_comparison", lambda i: rev.endpoint_comparison(i["current"], i["prepared"], i["cities"])),
    (
        "endpoint_comparison_deduped",
        lambda i: rev.endpoint_comparison(i["current"], i["prepared"], i["cities"], dedupe_bridge=True),
    ),
]


def shared_inputs(spark: SparkSession, tables: Tables, work: str) -> Inputs:
    """Read the tables and materialize the two expensive shared preparations."""
    prep.current_edition_sales(tables.edition_sales).write.mode("overwrite").parquet(f"{work}/current_sales")
    prep.prepare_ad_revenue(tables.ad_bookings, tables.currency_rates).write.mode("overwrite").parquet(
        f"{work}/prepared_revenue"
    )
    return {
        "current": spark.read.parquet(f"{work}/current_sales"),
        "prepared": spark.read.parquet(f"{work}/prepared_revenue"),
        "cities": tables.city_dim,
        "categories": tables.ad_category_dim,
        "readiness": prep.load_city_readiness(tables.city_readiness),
        "pilot_raw": tables.digital_pilot,
        "pilot": prep.load_digital_pilot(tables.digital_pilot),
    }


def shared_sums(inputs: Inputs) -> list[DataFrame]:
    """City sums that several reports have in their plans.

    While these are persisted, Spark reads them wherever a report needs the same sums,
    and does not go through the sales and advertising lines again.
    """
    current, prepared, cities = inputs["current"], inputs["prepared"], inputs["cities"]
    return [
        circ.yearly_city_net(current, cities),
        circ.end_years_city_net(current, cities),
        rev.city_revenue_sums(prepared, current, cities),
    ]


def publish_report_pack(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write every report under ``output_dir`` and return ``(report, row_count)`` per report."""
    work = new_work_dir(spark, "report_pack")
    inputs = shared_inputs(spark, Tables(spark, tables_dir), work)
    sums = [s.persist(StorageLevel.DISK_ONLY) for s in shared_sums(inputs)]
    counts = []
    try:
        for name, build in REPORTS:
            target = f"{output_dir.rstrip('/')}/{name}"
            build(inputs).write.mode("overwrite").parquet(target)
            counts.append((name, spark.read.parquet(target).count()))
    finally:
        for s in sums:
            s.unpersist()
    # A fixed list of report names and counts, not data rows.
    return spark.createDataFrame(counts, "report string, row_count bigint")
