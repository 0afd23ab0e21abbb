"""Print circulation reports over current sales.

Every function takes current sales (see ``plans.prepare.current_edition_sales``)
and, where cities are named, the city list. Rows whose city id is not in the
city list drop at the join; city ids and names compare exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressline.functions.labels import strip_ws, yes_no
from pressline.functions.numeric import round_ratio
from pressline.functions.text import trend_items
from pressline.functions.timeutil import year_range
from pressline.operators.aggregates import pivot_periods
from pressline.operators.joins import join_dimension
from pressline.operators.quantiles import group_quantiles
from pressline.operators.sequences import previous_in_sequence
from pressline.operators.topk import top_k
from pressline.operators.windows import rank_by_ranges, rank_overall, rank_within


def _parse_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def known_city_sales(current: DataFrame, cities: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Current sales of known cities, optionally limited to a year range, with ``city``."""
    rows = current if first is None else current.where(year_range("month_date", first, last))
    return join_dimension(rows, cities.select("city_id", "city"), "city_id")


def city_net_by_period(current: DataFrame, cities: DataFrame, period: str | Column, name: str) -> DataFrame:
    """Net circulation per known city and period: ``(city_id, city, <name>, net)``.

    Sales are summed per city id first, so that a city with very many rows never
    passes through the join.
    """
    period = F.col(period) if isinstance(period, str) else period
    summed = current.groupBy("city_id", period.alias(name)).agg(F.sum("net_circulation").alias("net"))
    return join_dimension(summed, cities.select("city_id", "city"), "city_id").select("city_id", "city", name, "net")


def yearly_city_net(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    rows = current.where(year_range("month_date", first, last))
    return city_net_by_period(rows, cities, F.year("month_date"), "year")


def end_years_city_net(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """Net circulation per known city for the first and the last year of a range only."""
    # Two date ranges, unlike a test of the year, reach the scan.
    rows = current.where(year_range("month_date", first, first) | year_range("month_date", last, last))
    return city_net_by_period(rows, cities, F.year("month_date"), "year")


def _printed(sold: str = "copies_sold", returned: str = "copies_returned"):
    both = F.col(sold).isNotNull() & F.col(returned).isNotNull()
    return F.sum(F.when(both, F.col(sold) + F.col(returned)))


# ---------------------------------------------------------------- drops


def top_monthly_drops(
    current: DataFrame,
    cities: DataFrame,
    start: str | dt.date = "2019-01-01",
    end: str | dt.date = "2024-12-31",
    k: int = 3,
) -> DataFrame:
    """The ``k`` largest falls in net circulation between consecutive rows of a city.

    Rows of cities sharing a name form one sequence, ordered by month and
    edition; the previous row is taken as it is (gaps are not filled, a NULL
    previous value means no drop). Ties are cut by city name, month, edition.
    """
    start_d, end_d = _parse_date(start), _parse_date(end)
    rows = known_city_sales(
        current.where(F.col("month_date").between(F.lit(start_d), F.lit(end_d))), cities
    ).select("city", "month_date", "edition_id", "normalized_month", "net_circulation")
    seq = previous_in_sequence(rows, ["city"], "month_date", "edition_id", "net_circulation", "prev_net_circulation")
    drops = seq.where(
        F.col("prev_net_circulation").isNotNull() & F.col("net_circulation").isNotNull()
    ).withColumn("drop_amount", F.col("prev_net_circulation") - F.col("net_circulation")).where(
        F.col("drop_amount") > 0
    )
    best = top_k(
        drops,
        [F.col("drop_amount").desc(), F.col("city").asc(), F.col("month_date").asc(), F.col("edition_id").asc()],
        k,
    )
    return best.select(
        F.col("city").alias("city_name"),
        F.col("normalized_month").alias("month_yyyy_mm"),
        "prev_net_circulation",
        "net_circulation",
        "drop_amount",
    )


# ---------------------------------------------------------------- efficiency


def print_efficiency_by_year(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """Net circulation over copies printed per known city and year, ranked within the year."""
    agg = current.where(year_range("month_date", first, last)).groupBy(
        "city_id", F.year("month_date").alias("year")
    ).agg(_printed().alias("copies_printed"), F.sum("net_circulation").alias("net_circulation"))
    joined = join_dimension(agg, cities.select("city_id", "city"), "city_id")
    ratio = round_ratio("net_circulation", "copies_printed", 4, 10)
    rated = joined.withColumn("efficiency_ratio", ratio)
    out = rank_by_ranges(rated, ["year"], "efficiency_ratio", F.floor(F.col("efficiency_ratio") * 100), "efficiency_rank")
    return out.select(
        "city_id",
        "city",
        "year",
        "copies_printed",
        "net_circulation",
        "efficiency_ratio",
        "efficiency_rank",
    )


def print_efficiency_leaderboard(current: DataFrame, cities: DataFrame, year: int = 2024, max_rank: int = 5) -> DataFrame:
    """Cities of one year ranked by net circulation over copies printed; every city ranked ``max_rank`` or better."""
    agg = current.where(year_range("month_date", year, year)).groupBy("city_id").agg(
        _printed().alias("copies_printed"), F.sum("net_circulation").alias("net")
    )
    joined = join_dimension(agg, cities.select("city_id", "city"), "city_id")
    ranked = joined.withColumn("efficiency_ratio", round_ratio("net", "copies_printed", 4, 10)).withColumn(
        "rank", rank_overall("efficiency_ratio")
    )
    return (
        ranked.where(F.col("rank") <= max_rank)
        .orderBy("rank", "city")
        .select(
            "city",
            F.col("copies_printed").alias(f"copies_printed_{year}"),
            F.col("net").alias(f"net_circulation_{year}"),
            "efficiency_ratio",
            F.col("rank").alias(f"efficiency_rank_{year}"),
        )
    )


# ---------------------------------------------------------------- yearly series


def yearly_city_circulation(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """Yearly print totals, distinct months and distinct editions per known city."""
    rows = current.where(year_range("month_date", first, last))
    summed = rows.groupBy("city_id", F.year("month_date").alias("year")).agg(
        F.sum("net_circulation").alias("net_circulation"),
        F.sum("copies_sold").alias("copies_sold"),
        F.sum("copies_returned").alias("copies_returned"),
        F.count_distinct("month_date").alias("months"),
        F.count_distinct("edition_id").alias("editions"),
    )
    named = join_dimension(summed, cities.select("city_id", "city"), "city_id")
    return named.select(
        "city_id", "city", "year", "net_circulation", "copies_sold", "copies_returned", "months", "editions"
    )


def _yearly_net(current: DataFrame, cities: DataFrame, first: int, last: int, keys: list[str]) -> DataFrame:
    return yearly_city_net(current, cities, first, last).groupBy(*keys, "year").agg(F.sum("net").alias("net"))


def strict_print_decline(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """'Yes' for a city name present in every year of the range whose yearly net falls at every step."""
    yearly = _yearly_net(current, cities, first, last, ["city"])
    prev = F.lag("net").over(Window.partitionBy("city").orderBy("year"))
    steps = yearly.withColumn("step", F.when(F.col("net") < prev, 1).otherwise(0))
    n = last - first + 1
    per_city = steps.groupBy("city").agg(
        F.count(F.lit(1)).alias("years"), F.sum("step").alias("steps")
    )
    flag = yes_no((F.col("years") == n) & (F.col("steps") == n - 1))
    return per_city.select(F.col("city").alias("city_name"), flag.alias("is_declining_print"))


def yearly_decline_steps(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """Per city id and year: the previous present year, its net circulation, and whether this year fell below it."""
    yearly = yearly_city_circulation(current, cities, first, last).select("city_id", "year", "net_circulation")
    w = Window.partitionBy("city_id").orderBy("year")
    prev_net = F.lag("net_circulation").over(w)
    out = yearly.select(
        "city_id",
        "year",
        "net_circulation",
        F.lag("year").over(w).alias("prev_year"),
        prev_net.alias("prev_net_circulation"),
    )
    step = F.when(F.col("net_circulation") < F.col("prev_net_circulation"), 1).otherwise(0)
    return out.withColumn("decline_step", step)


def circulation_trend(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """One ordered ``year:net`` string per known city id."""
    yearly = _yearly_net(current, cities, first, last, ["city_id", "city"])
    return yearly.groupBy("city_id", "city").agg(trend_items("year", "net").alias("circulation_trend"))


def circulation_year_pivot(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """One row per known city id with yearly net circulation in ``net_YYYY`` columns."""
    yearly = _yearly_net(current, cities, first, last, ["city_id", "city"])
    return pivot_periods(yearly, ["city_id", "city"], "year", list(range(first, last + 1)), "net", "net_{}")


def city_year_coverage(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """Distinct years and months with sales per known city, and whether every year is present."""
    rows = current.where(year_range("month_date", first, last))
    counted = rows.groupBy("city_id").agg(
        F.count_distinct(F.year("month_date")).alias("years_present"),
        F.count_distinct("month_date").alias("months_present"),
    )
    named = join_dimension(counted, cities.select("city_id", "city"), "city_id")
    g = named.select("city_id", "city", "years_present", "months_present")
    return g.withColumn("complete", yes_no(F.col("years_present") == last - first + 1))


def edition_lifecycle(current: DataFrame) -> DataFrame:
    """First and last reported month of every edition, with months reported and missed.

    ``months_missed`` counts the calendar months between the first and last
    report without a row, so a reporting gap can be told from a closure: a
    closed edition stops before the data ends (``active_at_end`` is ``No``)
    and ``months_since_last`` says how long ago. The end of the data is the
    latest month of all current sales, taken from the per-edition rows. One grouped aggregate per edition, combined map-side,
    so an edition with many rows costs one row per task in the shuffle.
    """
    rows = current.where(F.col("edition_id").isNotNull() & F.col("month_date").isNotNull())
    # Current sales hold one row per (edition, month), so a row count is the month count.
    per_edition = rows.groupBy("edition_id").agg(
        F.min("month_date").alias("first_month"),
        F.max("month_date").alias("last_month"),
        F.count(F.lit(1)).alias("months_reported"),
        F.count_distinct("city_id").alias("city_count"),
    )
    # A scalar subquery: computed once, then used as a constant in every task.
    data_end = per_edition.agg(F.max("last_month")).scalar()
    spanned = F.months_between("last_month", "first_month").cast("long") + 1
    return per_edition.select(
        "edition_id",
        F.date_format("first_month", "yyyy-MM").alias("first_month"),
        F.date_format("last_month", "yyyy-MM").alias("last_month"),
        F.col("months_reported").cast("long").alias("months_reported"),
        (spanned - F.col("months_reported")).alias("months_missed"),
        F.col("city_count").cast("long").alias("city_count"),
        F.months_between(data_end, "last_month").cast("long").alias("months_since_last"),
        yes_no(F.col("last_month") == data_end).alias("active_at_end"),
    )


def circulation_by_tier_year(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """Yearly net circulation per city tier with distinct city and edition counts."""
    rows = join_dimension(
        current.where(year_range("month_date", first, last)), cities.select("city_id", "tier"), "city_id"
    )
    return rows.groupBy("tier", F.year("month_date").alias("year")).agg(
        F.sum("net_circulation").alias("net_circulation"),
        F.count_distinct("city_id").alias("city_count"),
        F.count_distinct("edition_id").alias("edition_count"),
    )


def circulation_by_state_year(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """Yearly net circulation per state, states compared trimmed and upper-cased."""
    dim = cities.select("city_id", F.upper(strip_ws("state")).alias("state_key"))
    rows = join_dimension(current.where(year_range("month_date", first, last)), dim, "city_id")
    return rows.groupBy("state_key", F.year("month_date").alias("year")).agg(
        F.sum("net_circulation").alias("net_circulation"),
        F.count_distinct("city_id").alias("city_count"),
    )


# ---------------------------------------------------------------- monthly series


def monthly_city_circulation(current: DataFrame) -> DataFrame:
    """Monthly print totals per city id as reported (NULL id is its own group)."""
    return current.groupBy("city_id", "month_date").agg(
        F.sum("copies_sold").alias("copies_sold"),
        F.sum("copies_returned").alias("copies_returned"),
        F.sum("net_circulation").alias("net_circulation"),
        F.count_distinct("edition_id").alias("edition_count"),
    )


def _month_index(c: str):
    return F.year(c) * 12 + F.month(c) - 1


def edition_month_over_month(current: DataFrame) -> DataFrame:
    """Each edition's net circulation against its previous reported month, gaps not filled.

    An edition has one current row per month, so each window partition holds
    at most one row per month of one edition.
    """
    w = Window.partitionBy("edition_id").orderBy("month_date")
    prev_month = F.lag("month_date").over(w)
    prev_net = F.lag("net_circulation").over(w)
    out = current.select(
        "edition_id",
        "month_date",
        "city_id",
        "net_circulation",
        prev_month.alias("prev_month_date"),
        prev_net.alias("prev_net_circulation"),
    )
    return out.withColumn("change", F.col("net_circulation") - F.col("prev_net_circulation")).withColumn(
        "months_gap", (_month_index("month_date") - _month_index("prev_month_date")).cast("int")
    )


def return_rate_by_city_month(current: DataFrame, cities: DataFrame) -> DataFrame:
    """Share of dispatched copies returned, per known city and month."""
    both = F.col("copies_sold").isNotNull() & F.col("copies_returned").isNotNull()
    g = current.groupBy("city_id", "month_date").agg(
        F.sum(F.when(both, F.col("copies_sold"))).alias("copies_sold"),
        F.sum(F.when(both, F.col("copies_returned"))).alias("copies_returned"),
        F.count(F.when(~both, F.lit(1))).alias("rows_skipped"),
    )
    return join_dimension(g, cities.select("city_id"), "city_id").select(
        "city_id",
        "month_date",
        "copies_sold",
        "copies_returned",
        round_ratio("copies_returned", "copies_sold", 4, 10).alias("return_rate"),
        "rows_skipped",
    )


def edition_city_switches(current: DataFrame) -> DataFrame:
    """Months in which an edition reports under a different city than in its previous reported month.

    Tells zoned editions, which alternate between cities, from editions that
    moved once, and checks the edition-to-city bridge the revenue reports
    rely on. A change to or from a missing city counts: cities compare
    null-safely. Current sales hold one row per (edition, month), so each
    edition's window is bounded by the calendar, not by the data size.
    """
    rows = current.where(F.col("edition_id").isNotNull() & F.col("month_date").isNotNull())
    by_edition = Window.partitionBy("edition_id").orderBy("month_date")
    seq = rows.select(
        "edition_id",
        "month_date",
        "city_id",
        F.lag("month_date").over(by_edition).alias("_prev_month"),
        F.lag("city_id").over(by_edition).alias("from_city_id"),
    )
    switched = seq.where(F.col("_prev_month").isNotNull() & ~F.col("city_id").eqNullSafe(F.col("from_city_id")))
    return switched.select(
        "edition_id",
        F.date_format("month_date", "yyyy-MM").alias("month"),
        F.date_format("_prev_month", "yyyy-MM").alias("previous_month"),
        "from_city_id",
        F.col("city_id").alias("to_city_id"),
        F.months_between("month_date", "_prev_month").cast("long").alias("months_since_previous"),
    )


def return_rate_spikes(current: DataFrame, factor: float = 2.0, min_excess: float = 0.05) -> DataFrame:
    """Edition-months whose return rate is far above that edition's usual rate.

    The return rate is returned copies over sold copies, as in
    ``return_rate_by_city_month``, for rows with both counts and some copies
    sold. An edition's usual rate is the exact median of its monthly rates.
    A month is reported when its rate is at least ``factor`` times that
    median and at least ``min_excess`` above it, which points at
    over-printing or distribution trouble in that month. The medians come
    from ``group_quantiles``, which spreads a long-running edition over many
    tasks; they are one row per edition and join back to the months by
    shuffle, since the edition count grows with the data.
    """
    rows = current.where(
        F.col("edition_id").isNotNull()
        & F.col("copies_sold").isNotNull()
        & F.col("copies_returned").isNotNull()
        & (F.col("copies_sold") > 0)
    ).select(
        "edition_id",
        "city_id",
        "month_date",
        "copies_sold",
        "copies_returned",
        (F.col("copies_returned").cast("double") / F.col("copies_sold").cast("double")).alias("return_rate"),
    )
    usual = group_quantiles(rows, ["edition_id"], "return_rate", {"usual_return_rate": 0.5}).select(
        "edition_id", F.col("n").alias("months_rated"), "usual_return_rate"
    )
    joined = rows.join(usual, "edition_id")
    spike = (F.col("return_rate") >= F.lit(factor) * F.col("usual_return_rate")) & (
        F.col("return_rate") - F.col("usual_return_rate") >= F.lit(min_excess)
    )
    return joined.where(spike).select(
        "edition_id",
        "city_id",
        F.date_format("month_date", "yyyy-MM").alias("month"),
        "copies_sold",
        "copies_returned",
        F.round("return_rate", 4).alias("return_rate"),
        F.round("usual_return_rate", 4).alias("usual_return_rate"),
        F.col("months_rated").cast("long").alias("months_rated"),
    )


def longest_monthly_decline_run(
    current: DataFrame, cities: DataFrame, start: str = "2019-01", end: str = "2024-12"
) -> DataFrame:
    """Per known city, the longest run of consecutive calendar months of falling net circulation.

    A month declines when it and the calendar month before it both have a
    non-NULL total and it is strictly lower; the month before may precede
    ``start``. ``run_end_month`` is the end of the earliest longest run.
    """
    s = dt.date.fromisoformat(f"{start}-01")
    e_first = dt.date.fromisoformat(f"{end}-01")
    e = dt.date(e_first.year + (e_first.month == 12), e_first.month % 12 + 1, 1) - dt.timedelta(days=1)
    before = dt.date(s.year - (s.month == 1), (s.month - 2) % 12 + 1, 1)
    rows = current.where(F.col("month_date").between(F.lit(before), F.lit(e)))
    monthly = city_net_by_period(rows, cities, "month_date", "month_date")
    w = Window.partitionBy("city_id").orderBy("month_date")
    idx = _month_index("month_date")
    m = monthly.select(
        "city_id",
        "month_date",
        "net",
        idx.alias("idx"),
        F.lag(idx).over(w).alias("prev_idx"),
        F.lag("net").over(w).alias("prev_net"),
    )
    in_range = F.col("month_date") >= F.lit(s)
    declining = (
        (F.col("prev_idx") == F.col("idx") - 1)
        & F.col("net").isNotNull()
        & F.col("prev_net").isNotNull()
        & (F.col("net") < F.col("prev_net"))
    )
    m = m.where(in_range).withColumn("declining", declining)
    present = m.select("city_id").distinct()
    decl = m.where("declining")
    # Consecutive decline months share idx - row_number within the city.
    runs = (
        decl.withColumn("grp", F.col("idx") - F.row_number().over(Window.partitionBy("city_id").orderBy("idx")))
        .groupBy("city_id", "grp")
        .agg(F.count(F.lit(1)).alias("length"), F.max("month_date").alias("end_month"))
    )
    best = runs.groupBy("city_id").agg(
        F.max(F.struct(F.col("length"), (-F.unix_date("end_month")).alias("neg_end"))).alias("b")
    ).select(
        "city_id",
        F.col("b.length").cast("int").alias("longest_run"),
        F.date_from_unix_date(-F.col("b.neg_end")).alias("run_end_month"),
    )
    out = present.join(best, "city_id", "left")
    return out.select(
        "city_id",
        F.coalesce(F.col("longest_run"), F.lit(0)).alias("longest_run"),
        "run_end_month",
    )


# ---------------------------------------------------------------- bridge


def edition_city_bridge(current: DataFrame) -> DataFrame:
    """Every (edition_id, city_id) pair of current sales with its row count and month span."""
    return current.groupBy("edition_id", "city_id").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.min("month_date").alias("first_month"),
        F.max("month_date").alias("last_month"),
    )
