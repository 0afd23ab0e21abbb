"""Runnable jobs: one function per report, each taking ``(spark, tables_dir)``.

``tables_dir`` holds one parquet dataset per table (``<name>.parquet``). Each
job reads what it needs with declared schemas, builds the report and returns the
DataFrame without running it, except for jobs whose purpose is to write a table
(they write it and return the table read back). Keyword arguments go on to the
report, such as ``year=2022`` or ``k=10``; without them it uses its defaults.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressline.plans import archive, backtest, changes, feedback, keys, mart
from pressline.plans import circulation as circ
from pressline.plans import pilot as pil
from pressline.plans import prepare as prep
from pressline.plans import quality as qa
from pressline.plans import readiness as rdy
from pressline.plans import revenue as rev
from pressline.runtime import new_work_dir, output_root, state_dir
from pressline.sources.tables import Tables
from pressline.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _current(t: Tables) -> DataFrame:
    return prep.current_edition_sales(t.edition_sales)


def _prepared(t: Tables) -> DataFrame:
    return prep.prepare_ad_revenue(t.ad_bookings, t.currency_rates)


def _write_and_reload(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- preparation


def prepare_ad_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Write the prepared revenue table and report unparsed quarters and unconverted amounts."""
    t = _t(spark, root)
    written = _write_and_reload(spark, _prepared(t), "prepared_revenue")
    counts = written.agg(
        F.count(F.when(F.col("year").isNull(), 1)).alias("unparsed_quarter"),
        F.count(F.when(F.col("ad_revenue_in_inr").isNull(), 1)).alias("no_rupee_amount"),
    ).first()
    log.warning("prepared revenue: %d unparsed quarters, %d rows without a rupee amount", counts[0], counts[1])
    return written


def load_city_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Write the loaded readiness table (index dropped, quarter parsed)."""
    t = _t(spark, root)
    return _write_and_reload(spark, prep.load_city_readiness(t.city_readiness), "city_readiness")


def load_digital_pilot(spark: SparkSession, root: str) -> DataFrame:
    """Write the loaded pilot table (index dropped, month parsed)."""
    t = _t(spark, root)
    return _write_and_reload(spark, prep.load_digital_pilot(t.digital_pilot), "digital_pilot")


def load_city_dim(spark: SparkSession, root: str) -> DataFrame:
    """Write the city table keyed by unique city id with cleaned name, state and tier."""
    t = _t(spark, root)
    return _write_and_reload(spark, prep.load_city_dim(t.city_dim), "city_dim")


def current_edition_sales(spark: SparkSession, root: str) -> DataFrame:
    """Merge the loaded sales into a persistent current sales table and return it."""
    from pressline.streaming.store import CurrentSalesTable

    t = _t(spark, root)
    table = CurrentSalesTable(spark, state_dir(spark, "current_sales"))
    table.merge(t.edition_sales)
    return table.read()


# ---------------------------------------------------------------- circulation


def top_monthly_drops(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.top_monthly_drops(_current(t), t.city_dim, **parameters)


def print_efficiency_leaderboard(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.print_efficiency_leaderboard(_current(t), t.city_dim, **parameters)


def print_efficiency_by_year(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.print_efficiency_by_year(_current(t), t.city_dim, **parameters)


def strict_print_decline(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.strict_print_decline(_current(t), t.city_dim, **parameters)


def yearly_decline_steps(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.yearly_decline_steps(_current(t), t.city_dim, **parameters)


def circulation_trend(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.circulation_trend(_current(t), t.city_dim, **parameters)


def yearly_city_circulation(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.yearly_city_circulation(_current(t), t.city_dim, **parameters)


def circulation_year_pivot(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.circulation_year_pivot(_current(t), t.city_dim, **parameters)


def edition_city_switches(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.edition_city_switches(_current(t), **parameters)


def return_rate_spikes(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.return_rate_spikes(_current(t), **parameters)


def edition_lifecycle(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.edition_lifecycle(_current(t), **parameters)


def city_year_coverage(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.city_year_coverage(_current(t), t.city_dim, **parameters)


def circulation_by_tier_year(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.circulation_by_tier_year(_current(t), t.city_dim, **parameters)


def circulation_by_state_year(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.circulation_by_state_year(_current(t), t.city_dim, **parameters)


def monthly_city_circulation(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return circ.monthly_city_circulation(_current(_t(spark, root)), **parameters)


def edition_month_over_month(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return circ.edition_month_over_month(_current(_t(spark, root)), **parameters)


def return_rate_by_city_month(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.return_rate_by_city_month(_current(t), t.city_dim, **parameters)


def longest_monthly_decline_run(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return circ.longest_monthly_decline_run(_current(t), t.city_dim, **parameters)


def edition_city_bridge(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return circ.edition_city_bridge(_current(_t(spark, root)), **parameters)


# ---------------------------------------------------------------- revenue


def category_concentration(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.category_concentration(_prepared(t), t.ad_category_dim, **parameters)


def category_share_by_year(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.category_share_by_year(_prepared(t), t.ad_category_dim, **parameters)


def category_quarter_seasonality(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.category_quarter_seasonality(_prepared(t), t.ad_category_dim, **parameters)


def revenue_by_category_group_year(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.revenue_by_category_group_year(_prepared(t), t.ad_category_dim, **parameters)


def edition_quarter_revenue(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return rev.edition_quarter_revenue(_prepared(_t(spark, root)), **parameters)


def category_quarter_change(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.category_quarter_change(_prepared(t), t.ad_category_dim, **parameters)


def top_editions_by_year(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return rev.top_editions_by_year(_prepared(_t(spark, root)), **parameters)


def revenue_by_currency_year(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return rev.revenue_by_currency_year(_prepared(_t(spark, root)), **parameters)


def city_revenue_concentration(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.city_revenue_concentration(_prepared(t), _current(t), t.city_dim, **parameters)


def category_mix_by_tier(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.category_mix_by_tier(_prepared(t), _current(t), t.city_dim, t.ad_category_dim, **parameters)


def revenue_per_thousand_copies(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.revenue_per_thousand_copies(_prepared(t), _current(t), t.city_dim, **parameters)


def yearly_city_revenue(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.yearly_city_revenue(_prepared(t), _current(t), t.city_dim, **parameters)


def revenue_trend(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.revenue_trend(_prepared(t), _current(t), t.city_dim, **parameters)


def revenue_trend_deduped(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.revenue_trend(_prepared(t), _current(t), t.city_dim, dedupe_bridge=True, **parameters)


def revenue_year_pivot(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.revenue_year_pivot(_prepared(t), _current(t), t.city_dim, **parameters)


def multi_year_variation_screen(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.multi_year_variation_screen(_current(t), _prepared(t), t.city_dim, **parameters)


def endpoint_comparison(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.endpoint_comparison(_current(t), _prepared(t), t.city_dim, **parameters)


def endpoint_comparison_deduped(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.endpoint_comparison(_current(t), _prepared(t), t.city_dim, dedupe_bridge=True, **parameters)


def city_year_direction(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.city_year_direction(_current(t), _prepared(t), t.city_dim, **parameters)


# ---------------------------------------------------------------- readiness


def _readiness(t: Tables) -> DataFrame:
    return prep.load_city_readiness(t.city_readiness)


def internet_growth(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rdy.internet_growth(_readiness(t), t.city_dim, **parameters)


def readiness_quarter_coverage(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rdy.readiness_quarter_coverage(_readiness(t), t.city_dim, **parameters)


def tier_readiness_gap(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rdy.tier_readiness_gap(_readiness(t), _current(t), t.city_dim, **parameters)


def readiness_ranking(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rdy.readiness_ranking(_readiness(t), t.city_dim, **parameters)


def readiness_score_by_year(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return rdy.readiness_score_by_year(_readiness(_t(spark, root)), **parameters)


def quarterly_internet_change(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return rdy.quarterly_internet_change(_readiness(_t(spark, root)), **parameters)


def readiness_vs_efficiency(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rdy.readiness_vs_efficiency(_readiness(t), _current(t), t.city_dim, **parameters)


def readiness_engagement_outlier(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rdy.readiness_engagement_outlier(_readiness(t), t.pilot_city_reach, t.city_dim, **parameters)


def city_readiness_trajectory(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rdy.city_readiness_trajectory(_readiness(t), t.city_dim, **parameters)


def readiness_out_of_range(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return rdy.readiness_out_of_range(_t(spark, root).city_readiness, **parameters)


# ---------------------------------------------------------------- pilot


def _pilot(t: Tables) -> DataFrame:
    return prep.load_digital_pilot(t.digital_pilot)


def city_pilot_engagement(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return pil.city_pilot_engagement(t.pilot_city_reach, t.city_dim, **parameters)


def platform_engagement(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return pil.platform_engagement(_t(spark, root).digital_pilot, **parameters)


def platform_engagement_calendar(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return pil.platform_engagement_calendar(_pilot(_t(spark, root)), **parameters)


def platform_engagement_all_years(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return pil.platform_engagement_all_years(_pilot(_t(spark, root)), **parameters)


def platform_monthly_engagement(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return pil.platform_monthly_engagement(_pilot(_t(spark, root)), **parameters)


def platform_cost_per_user(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return pil.platform_cost_per_user(_pilot(_t(spark, root)), **parameters)


def category_pilot_engagement(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return pil.category_pilot_engagement(_pilot(t), t.ad_category_dim, **parameters)


# ---------------------------------------------------------------- quality


def sales_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return qa.sales_quality_audit(t.edition_sales, t.city_dim)


def bookings_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return qa.bookings_quality_audit(t.ad_bookings, t.currency_rates, t.ad_category_dim)


def quarter_label_parse(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return qa.quarter_label_parse(t.ad_bookings, t.city_readiness)


def currency_normalization(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return qa.currency_normalization(t.ad_bookings, t.currency_rates)


def month_label_parse(spark: SparkSession, root: str) -> DataFrame:
    return qa.month_label_parse(_t(spark, root).digital_pilot)


def city_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return qa.city_name_collisions(_t(spark, root).city_dim)


def unknown_key_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return qa.unknown_key_report(
        t.edition_sales, t.city_readiness, t.ad_bookings, t.digital_pilot, t.city_dim, t.ad_category_dim
    )


def net_circulation_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return qa.net_circulation_mismatch(_current(_t(spark, root)))


def sales_restatement_log(spark: SparkSession, root: str) -> DataFrame:
    return qa.sales_restatement_log(_t(spark, root).edition_sales)


def late_booking_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return qa.late_booking_lines(_prepared(t))


def late_sales_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return qa.late_sales_arrivals(_t(spark, root).edition_sales)


# ---------------------------------------------------------------- streams


def _table_source(root: str, name: str) -> str:
    from pressline.sources.tables import table_path

    return table_path(root, name)


def stream_current_edition_sales(spark: SparkSession, root: str) -> DataFrame:
    """Run the current-sales stream over the sales table to the end; return the table."""
    from pressline.streaming.jobs import current_sales_stream
    from pressline.streaming.store import CurrentSalesTable

    work = state_dir(spark, "stream_current_sales")
    q = current_sales_stream(spark, _table_source(root, "edition_sales"), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return CurrentSalesTable(spark, f"{work}/table").read()


def stream_booking_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Run the booking validation stream to the end; return the quarantine table."""
    from pressline.streaming.jobs import booking_quarantine_stream

    t = _t(spark, root)
    work = state_dir(spark, "stream_bookings")
    q = booking_quarantine_stream(
        spark,
        _table_source(root, "ad_bookings"),
        t.currency_rates,
        t.ad_category_dim,
        f"{work}/prepared",
        f"{work}/quarantine",
        f"{work}/checkpoint",
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/quarantine").drop("batch_id")


def stream_quarterly_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the quarterly revenue stream to the end; return the totals table."""
    from pressline.streaming.jobs import quarterly_revenue_stream

    t = _t(spark, root)
    work = state_dir(spark, "stream_quarterly_revenue")
    q = quarterly_revenue_stream(
        spark, _table_source(root, "ad_bookings"), t.currency_rates, f"{work}/totals", f"{work}/checkpoint"
    )
    q.awaitTermination()
    return VersionedTable(spark, f"{work}/totals").read()


def stream_monthly_city_circulation_on_time(spark: SparkSession, root: str) -> DataFrame:
    """Run the on-time circulation stream to the end; return monthly totals per city id."""
    from pressline.streaming.jobs import monthly_city_circulation_from, on_time_circulation_stream
    from pressline.streaming.store import CurrentSalesTable

    work = state_dir(spark, "stream_on_time")
    q = on_time_circulation_stream(
        spark, _table_source(root, "edition_sales"), f"{work}/table", f"{work}/late", f"{work}/checkpoint"
    )
    q.awaitTermination()
    return monthly_city_circulation_from(CurrentSalesTable(spark, f"{work}/table").read())


# ---------------------------------------------------------------- analytics


def approx_distinct_editions_by_city_year(spark: SparkSession, root: str) -> DataFrame:
    from pressline.plans import analytics as an

    t = _t(spark, root)
    return an.approx_distinct_editions_by_city_year(_current(t), t.city_dim)


def approx_median_booking_by_category_year(spark: SparkSession, root: str) -> DataFrame:
    from pressline.plans import analytics as an

    t = _t(spark, root)
    return an.approx_median_booking_by_category_year(_prepared(t), t.ad_category_dim)


def approx_heavy_hitter_editions(spark: SparkSession, root: str) -> DataFrame:
    from pressline.plans import analytics as an

    return an.approx_heavy_hitter_editions(_t(spark, root).ad_bookings)


def edition_city_market_groups(spark: SparkSession, root: str) -> DataFrame:
    from pressline.plans import analytics as an

    t = _t(spark, root)
    return an.edition_city_market_groups(_current(t), t.city_dim)


def circulation_linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    from pressline.plans import analytics as an

    t = _t(spark, root)
    return an.circulation_linear_forecast(_current(t), t.city_dim)


def booking_outliers(spark: SparkSession, root: str) -> DataFrame:
    from pressline.plans import analytics as an

    t = _t(spark, root)
    return an.booking_outliers(_prepared(t), t.ad_category_dim)


def circulation_changepoints(spark: SparkSession, root: str) -> DataFrame:
    from pressline.plans import analytics as an

    t = _t(spark, root)
    return an.circulation_changepoints(_current(t), t.city_dim)


def readiness_city_clusters(spark: SparkSession, root: str) -> DataFrame:
    from pressline.plans import analytics as an

    t = _t(spark, root)
    return an.readiness_city_clusters(_readiness(t), t.city_dim)


def city_decline_classifier(spark: SparkSession, root: str) -> DataFrame:
    from pressline.plans import analytics as an

    t = _t(spark, root)
    return an.city_decline_classifier(_current(t), _prepared(t), _readiness(t), t.city_dim)


def publish_report_pack(spark: SparkSession, root: str) -> DataFrame:
    """Publish every headline report under ``spark.pressline.outputDir`` (or a fresh work folder)."""
    from pressline.plans.pack import publish_report_pack as publish

    return publish(spark, root, output_root(spark))


# ---------------------------------------------------------------- changes and markets


def circulation_as_published(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return changes.circulation_as_published(t.edition_sales, t.city_dim, **parameters)


def circulation_change_breakdown(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return changes.circulation_change_breakdown(_current(t), t.city_dim, **parameters)


def edition_survival_curve(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return changes.edition_survival_curve(_current(_t(spark, root)), **parameters)


def edition_zones_and_moves(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return changes.edition_zones_and_moves(_current(t), t.edition_dim, t.city_dim)


def home_market_revenue_cube(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return rev.home_market_revenue_cube(_prepared(t), t.ad_category_dim, t.edition_dim, t.city_dim, **parameters)


def category_revenue_backtest(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return backtest.category_revenue_backtest(_prepared(t), t.ad_category_dim, **parameters)


def pilot_feedback_themes(spark: SparkSession, root: str, **parameters) -> DataFrame:
    return feedback.pilot_feedback_themes(_pilot(_t(spark, root)), **parameters)


def digital_relaunch_phases(spark: SparkSession, root: str, **parameters) -> DataFrame:
    t = _t(spark, root)
    return mart.digital_relaunch_phases(_current(t), _prepared(t), _readiness(t), t.city_dim, **parameters)


# ---------------------------------------------------------------- stored tables


def publish_city_year_mart(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Write the city-year table in place of the one from the last run, and return it."""
    t = _t(spark, root)
    table = VersionedTable(spark, state_dir(spark, "city_year_mart"))
    return table.replace(mart.city_year_mart(_current(t), _prepared(t), _readiness(t), t.pilot_city_reach, t.city_dim, **parameters))


def yearly_report_backfill(
    spark: SparkSession, root: str, first: int = 2019, last: int = 2024, k: int = 10, from_q: int = 1, to_q: int = 4
) -> DataFrame:
    """Store the single-year reports of every year in the archive and return their figures."""
    t = _t(spark, root)
    folder = state_dir(spark, "yearly_reports")
    current = _write_and_reload(spark, _current(t), "current_sales")
    readiness, pilot = _readiness(t), _pilot(t)
    return archive.store_years(
        lambda name: VersionedTable(spark, f"{folder}/{name}"),
        lambda year: archive.yearly_reports(current, t.city_dim, readiness, pilot, year, k, from_q, to_q),
        first,
        last,
    )


def repair_reference_keys(spark: SparkSession, root: str) -> DataFrame:
    """Write copies of the fact tables with repaired city and category ids, and list every value that was no key."""
    t = _t(spark, root)
    folder = new_work_dir(spark, "repaired")
    found = []
    for table, column, dimension, key in keys.REFERENCES:
        facts = getattr(t, table)
        keys.key_repairs(facts, column, getattr(t, dimension), key).write.parquet(f"{folder}/repairs/{table}")
        repairs = spark.read.parquet(f"{folder}/repairs/{table}")
        keys.repaired(facts, column, repairs).write.parquet(f"{folder}/{table}.parquet")
        found.append(repairs.select(F.lit(f"{table}.{column}").alias("source"), "raw_value", "repaired_value", "row_count"))
    return reduce(DataFrame.unionByName, found)
