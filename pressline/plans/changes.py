"""What changed in print circulation: restated figures, opened and closed editions, zones and moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressline.functions.timeutil import date_micros, epoch_micros, year_range
from pressline.plans.prepare import SALES_KEY, SALES_VERSION_ORDER


def circulation_as_published(
    sales: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024, close_month: int = 3
) -> DataFrame:
    """Yearly net circulation per known city when the year's books closed, beside today's.

    The books of a year close on the first day of ``close_month`` of the next one. The
    published figure takes the latest version of each edition and month among the
    rows loaded by then, so later loads never change it. Both versions come from one pass over ``sales``.
    """
    close = F.make_date(F.year("month_date") + 1, F.lit(close_month), F.lit(1))
    version = F.struct(*SALES_VERSION_ORDER)
    versions = sales.where(year_range("month_date", first, last)).groupBy(*SALES_KEY).agg(
        F.max(F.when(epoch_micros("loaded_at") < date_micros(close), version)).alias("published"),
        F.max(version).alias("current"),
    )
    none = F.lit(None).cast("long")
    figures = F.array(
        F.struct(F.col("published.city_id"), F.col("published.net_circulation").alias("published"), none.alias("current")),
        F.struct(F.col("current.city_id"), none.alias("published"), F.col("current.net_circulation").alias("current")),
    )
    per_city = versions.select(F.year("month_date").alias("year"), F.inline(figures)).groupBy("city_id", "year").agg(
        F.sum("published").alias("published_circulation"), F.sum("current").alias("current_circulation")
    )
    return per_city.join(cities.select("city_id"), "city_id", "left_semi").withColumn(
        "drift", F.col("current_circulation") - F.col("published_circulation")
    )


def circulation_change_breakdown(current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """Each known city's yearly change of net circulation from closed, opened and continuing editions.

    An edition that changes city closes in one and opens in the other. Every yearly
    figure counts once for its own year and once as the next year's previous figure, so
    years are set side by side without a self-join.
    """
    yearly = current.where(year_range("month_date", first, last)).groupBy(
        "city_id", "edition_id", F.year("month_date").alias("of_year")
    ).agg(F.coalesce(F.sum("net_circulation"), F.lit(0)).alias("net"))
    none = F.lit(None).cast("long")
    sides = F.array(
        F.struct(F.col("of_year").alias("year"), none.alias("before"), F.col("net").alias("after")),
        F.struct((F.col("of_year") + 1).alias("year"), F.col("net").alias("before"), none.alias("after")),
    )
    both = yearly.select("city_id", "edition_id", F.inline(sides)).where(F.col("year").between(first + 1, last))
    both = both.groupBy("city_id", "edition_id", "year").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    zero = F.lit(0)
    total = lambda c: F.coalesce(F.sum(c), zero)
    changes = both.groupBy("city_id", "year").agg(
        total(F.when(F.col("after").isNull(), -F.col("before"))).alias("closed_change"),
        total(F.when(F.col("before").isNull(), F.col("after"))).alias("opened_change"),
        total(F.col("after") - F.col("before")).alias("continuing_change"),
        total(F.coalesce("after", zero) - F.coalesce("before", zero)).alias("net_change"),
    )
    return changes.join(cities.select("city_id"), "city_id", "left_semi")


def edition_survival_curve(current: DataFrame, grace: int = 3) -> DataFrame:
    """Share of newly opened editions still publishing after each month of life (Kaplan-Meier).

    An edition is closed if it last reported more than ``grace`` months before the table's
    last month. Others are still running: they count as at risk up to their age. Editions that
    report in the table's first month may be older and are left out.
    """
    month = (F.year("month_date") * 12 + F.month("month_date")).alias("month")
    lives = current.groupBy("edition_id").agg(F.min(month).alias("opened"), F.max(month).alias("ended"))
    # From here on there is one row for each pair of months at most.
    spans = lives.groupBy("opened", "ended").agg(F.count(F.lit(1)).alias("editions"))
    whole = Window.partitionBy(F.lit(0))
    spans = spans.withColumns({"start": F.min("opened").over(whole), "end": F.max("ended").over(whole)})
    new = spans.where("opened > start").withColumn("age", F.col("ended") - F.col("opened") + 1)
    ages = new.groupBy("age").agg(
        F.sum("editions").alias("reached"),
        F.coalesce(F.sum(F.when(F.col("ended") < F.col("end") - grace, F.col("editions"))), F.lit(0)).alias("closed"),
    )
    months = ages.agg(F.max("age").alias("oldest")).select(F.explode(F.expr("sequence(1, oldest)")).alias("month_of_life"))
    table = months.join(ages, F.col("age") == F.col("month_of_life"), "left")
    older = whole.orderBy(F.desc("month_of_life"))
    at_risk = F.sum("reached").over(older.rowsBetween(Window.unboundedPreceding, 0))
    table = table.select("month_of_life", at_risk.alias("at_risk"), F.coalesce("closed", F.lit(0)).alias("closed"))
    so_far = whole.orderBy("month_of_life").rowsBetween(Window.unboundedPreceding, 0)
    return table.withColumn("survival", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far))


def edition_zones_and_moves(current: DataFrame, editions: DataFrame, cities: DataFrame) -> DataFrame:
    """Cities other than its registered home that an edition reports under, as a zone or a move.

    It has moved if it reports no other city meanwhile and later returns to none that it
    reported before. An edition has one row a month, so its whole history fits in one row.
    """
    registered = editions.where(F.col("home_city_id").isNotNull()).select("edition_id", "home_city_id")
    known = current.select("edition_id", "city_id", "month_date").join(cities.select("city_id"), "city_id", "left_semi")
    histories = known.groupBy("edition_id").agg(F.collect_list(F.struct("month_date", "city_id")).alias("reports"))
    histories = histories.join(registered, "edition_id")
    abroad = F.array_remove(F.array_distinct(F.col("reports.city_id")), F.col("home_city_id"))
    rows = histories.withColumn("city_id", F.explode(abroad))
    months_in = lambda city: F.filter("reports", lambda r: r.city_id == F.col(city))
    rows = rows.withColumns({"here": months_in("city_id"), "home": months_in("home_city_id")}).withColumns(
        {"first_month": F.array_min("here.month_date"), "last_month": F.array_max("here.month_date")}
    )
    before = F.filter("reports", lambda r: r.month_date < F.col("first_month"))
    later = F.filter("reports", lambda r: r.month_date > F.col("last_month"))
    meanwhile = F.exists(
        "reports", lambda r: r.month_date.between(F.col("first_month"), F.col("last_month")) & (r.city_id != F.col("city_id"))
    )
    back = F.arrays_overlap(before["city_id"], later["city_id"])
    return rows.select(
        "edition_id",
        "city_id",
        "home_city_id",
        "first_month",
        "last_month",
        F.size("here").cast("long").alias("months"),
        F.size("home").cast("long").alias("home_months"),
        F.when(meanwhile | back, "Zoned").otherwise("Moved").alias("kind"),
    )
