"""Advertising revenue reports over prepared revenue.

Prepared revenue (see ``plans.prepare.prepare_ad_revenue``) has no city. It
reaches cities through the editions' current sales: the edition-to-city
bridge. Revenue is always summed per edition first, so the large fact table
is reduced before it meets the bridge, and a hot edition is one row per year
by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressline.functions.labels import direction_label, joint_direction_label, strip_ws, yes_no
from pressline.functions.numeric import percent_of_total, round_ratio
from pressline.functions.text import trend_items
from pressline.operators.aggregates import pivot_periods
from pressline.operators.joins import broadcast_checked, edition_city_pairs, join_dimension
from pressline.operators.windows import rank_within

MONEY = "decimal(28,2)"
#: Stands for the state or category group of lines that have none.
UNKNOWN = "UNKNOWN"


def _categories(categories: DataFrame, *cols: str | Column) -> DataFrame:
    # The category list is a handful of rows; it is broadcast once its size is checked.
    return broadcast_checked(categories.select("ad_category_id", *cols))


def category_year_sums(prepared: DataFrame) -> DataFrame:
    """Rupee revenue per (year, raw category) over rows with a parsed year."""
    return prepared.where(F.col("year").isNotNull()).groupBy("year", "ad_category").agg(
        F.sum("ad_revenue_in_inr").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def category_share_by_year(prepared: DataFrame, categories: DataFrame) -> DataFrame:
    """Every known category's yearly revenue, its share of the year's total and its rank.

    The yearly total includes unknown categories. Both come from one scan:
    the per-(year, raw category) sums carry their year's total as a window
    over those few rows, before the category names are attached.
    """
    sums = category_year_sums(prepared).withColumn(
        "_total", F.sum("revenue").over(Window.partitionBy("year"))
    )
    named = join_dimension(
        sums, _categories(categories, "standard_ad_category"), "ad_category", "ad_category_id"
    ).groupBy("year", F.col("standard_ad_category").alias("category_name")).agg(
        F.sum("revenue").cast(MONEY).alias("category_revenue"),
        F.max("_total").cast(MONEY).alias("total_revenue_year"),
    )
    return named.select(
        F.col("year").cast("int").alias("year"),
        "category_name",
        "category_revenue",
        "total_revenue_year",
        percent_of_total("category_revenue", "total_revenue_year").alias("pct_of_year_total"),
        rank_within(["year"], "category_revenue").alias("category_rank"),
    )


def category_quarter_seasonality(
    prepared: DataFrame, categories: DataFrame, first: int = 2019, last: int = 2024
) -> DataFrame:
    """Each known category's average share of its yearly revenue per calendar quarter.

    Every year with revenue weighs the same, and a quarter without amounts counts
    as 0. ``spread`` is the gap between a category's strongest and weakest quarter:
    large for seasonal categories, near 0 for steady ones.
    """
    quarters = range(1, 5)
    sums = prepared.where(F.col("year").between(first, last)).groupBy("ad_category", "year").agg(
        *[F.sum(F.when(F.col("quarter_num") == q, F.col("ad_revenue_in_inr"))).alias(f"_q{q}") for q in quarters]
    )
    named = join_dimension(
        sums, _categories(categories, "standard_ad_category"), "ad_category", "ad_category_id"
    ).groupBy(F.col("standard_ad_category").alias("category_name"), "year")
    years = named.agg(*[F.coalesce(F.sum(f"_q{q}"), F.lit(0)).alias(f"_q{q}") for q in quarters])
    used = years.withColumn("_total", sum(F.col(f"_q{q}") for q in quarters)).where("_total > 0")
    share = lambda q: F.col(f"_q{q}").cast("double") * 100 / F.col("_total").cast("double")
    averages = used.groupBy("category_name").agg(
        *[F.avg(share(q)).alias(f"_q{q}") for q in quarters], F.count("*").alias("years_used")
    )
    shares = [f"_q{q}" for q in quarters]
    rows = F.array(*[F.struct(F.lit(q).alias("quarter_num"), F.col(f"_q{q}").alias("avg_share")) for q in quarters])
    return averages.select(
        "category_name", "years_used", (F.greatest(*shares) - F.least(*shares)).alias("spread"), F.inline(rows)
    ).select("category_name", "quarter_num", "avg_share", F.col("years_used").cast("int").alias("years_used"), "spread")


def category_concentration(prepared: DataFrame, categories: DataFrame, threshold: float = 50) -> DataFrame:
    """Each year's leading category (all tied leaders), its share, and whether it exceeds ``threshold``."""
    shares = category_share_by_year(prepared, categories).where(F.col("category_rank") == 1)
    return shares.orderBy("year", "category_name").select(
        "year",
        "category_name",
        "category_revenue",
        "total_revenue_year",
        "pct_of_year_total",
        yes_no(F.col("pct_of_year_total") > F.lit(threshold)).alias("exceeds_50_pct"),
    )


def revenue_by_category_group_year(prepared: DataFrame, categories: DataFrame) -> DataFrame:
    """Yearly revenue and line count per category group; unknown categories form a NULL group."""
    sums = category_year_sums(prepared)
    joined = join_dimension(
        sums, _categories(categories, "category_group"), "ad_category", "ad_category_id", how="left"
    )
    return joined.groupBy("year", "category_group").agg(
        F.sum("revenue").cast(MONEY).alias("revenue_inr"), F.sum("lines").alias("line_count")
    )


def edition_quarter_revenue(prepared: DataFrame) -> DataFrame:
    """Revenue, lines and unconverted lines per edition and parsed quarter."""
    return prepared.where(F.col("year").isNotNull()).groupBy("edition_id", "year", "quarter_num").agg(
        F.sum("ad_revenue_in_inr").cast(MONEY).alias("revenue_inr"),
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("ad_revenue_in_inr").isNull(), F.lit(1))).alias("unconverted_lines"),
    )


def category_quarter_change(prepared: DataFrame, categories: DataFrame) -> DataFrame:
    """Each known category's quarterly revenue against its latest earlier quarter with rows."""
    q = prepared.where(F.col("year").isNotNull()).groupBy("ad_category", "year", "quarter_num").agg(
        F.sum("ad_revenue_in_inr").alias("revenue")
    )
    named = join_dimension(
        q, _categories(categories, "standard_ad_category"), "ad_category", "ad_category_id"
    ).groupBy(F.col("standard_ad_category").alias("category_name"), "year", "quarter_num").agg(
        F.sum("revenue").cast(MONEY).alias("revenue_inr")
    )
    w = Window.partitionBy("category_name").orderBy("year", "quarter_num")
    out = named.select(
        "category_name",
        "year",
        "quarter_num",
        "revenue_inr",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("quarter_num").over(w).alias("prev_quarter_num"),
        F.lag("revenue_inr").over(w).alias("prev_revenue_inr"),
    )
    return out.withColumn(
        "change", (F.col("revenue_inr") - F.col("prev_revenue_inr")).cast("decimal(29,2)")
    )


def top_editions_by_year(prepared: DataFrame, first: int = 2019, last: int = 2024, k: int = 10) -> DataFrame:
    """Per year, editions ranked ``k`` or better by revenue, ties kept."""
    g = prepared.where(F.col("year").between(first, last)).groupBy("year", "edition_id").agg(
        F.sum("ad_revenue_in_inr").cast(MONEY).alias("revenue_inr")
    )
    ranked = g.withColumn("revenue_rank", rank_within(["year"], "revenue_inr"))
    return ranked.where(F.col("revenue_rank") <= k)


def revenue_by_currency_year(prepared: DataFrame) -> DataFrame:
    """Yearly lines and amounts per normalized currency, raw and in rupees."""
    return prepared.where(F.col("year").isNotNull()).groupBy("year", "currency").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("ad_revenue").cast(MONEY).alias("raw_amount"),
        F.sum("ad_revenue_in_inr").cast(MONEY).alias("revenue_inr"),
    )


# ---------------------------------------------------------------- revenue by city


def edition_year_revenue(prepared: DataFrame) -> DataFrame:
    """Revenue, lines and unconverted lines per (edition, year)."""
    return prepared.groupBy("edition_id", "year").agg(
        F.sum("ad_revenue_in_inr").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("ad_revenue_in_inr").isNull(), F.lit(1))).alias("unconverted"),
    )


def city_revenue_sums(prepared: DataFrame, current: DataFrame, cities: DataFrame) -> DataFrame:
    """Revenue sums per (known city id, year) reached through the edition-to-city bridge.

    Columns ending in ``_per_pair`` count each revenue line once per (edition, city)
    pair of current sales. Those ending in ``_per_row`` count it once per current-sales row of
    the pair, as a literal join of revenue lines to sales rows would count it.
    """
    joined = edition_year_revenue(prepared).join(edition_city_pairs(current, cities), "edition_id", "inner")
    sums = []
    for counted, weight in (("per_pair", F.lit(1)), ("per_row", F.col("sales_rows"))):
        sums += [
            F.sum(F.col("revenue") * weight).cast(MONEY).alias(f"revenue_inr_{counted}"),
            F.sum(F.col("lines") * weight).alias(f"line_count_{counted}"),
            F.sum(F.col("unconverted") * weight).alias(f"unconverted_lines_{counted}"),
        ]
    return joined.groupBy("city_id", "year").agg(*sums)


def city_year_revenue(
    prepared: DataFrame,
    current: DataFrame,
    cities: DataFrame,
    years: list[int] | tuple[int, int],
    dedupe: bool,
) -> DataFrame:
    """Revenue per (known city id, year) for a year range or list.

    With ``dedupe`` each revenue line counts once per (edition, city) pair,
    without it once per current-sales row of the pair.

    The years are chosen last, so that reports on other years have the same sums in
    their plans and can share them. Spark moves the test of the year ahead of both
    aggregates and leaves out the sums that are not selected.
    """
    wanted = F.col("year").between(*years) if isinstance(years, tuple) else F.col("year").isin(list(years))
    counted = "per_pair" if dedupe else "per_row"
    return city_revenue_sums(prepared, current, cities).where(wanted).select(
        "city_id",
        "year",
        *[F.col(f"{name}_{counted}").alias(name) for name in ("revenue_inr", "line_count", "unconverted_lines")],
    )


def yearly_city_revenue(
    prepared: DataFrame, current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024
) -> DataFrame:
    """Yearly revenue per known city, each line counted once per edition-city pair."""
    rev = city_year_revenue(prepared, current, cities, (first, last), dedupe=True)
    return join_dimension(rev, cities.select("city_id", "city"), "city_id").select(
        "city_id", "city", "year", "revenue_inr", "line_count", "unconverted_lines"
    )


def city_revenue_concentration(
    prepared: DataFrame, current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024, k: int = 3
) -> DataFrame:
    """Per year, how much of the city-attributed revenue the ``k`` largest cities carry.

    Revenue reaches known cities through the edition-to-city bridge, each
    line once per (edition, city) pair, so an edition sold in two cities
    counts in both and the base is the sum over cities. Columns: the number
    of cities with a rupee amount, that base, the top-``k`` sum and its share
    on a 0-100 scale (half-up, 2 decimals), and the Herfindahl index, the sum
    of squared city shares (1 when one city carries everything). The window
    runs over one aggregated row per (city, year), so a year's partition is
    bounded by the city list, not by the fact rows.
    """
    rev = city_year_revenue(prepared, current, cities, (first, last), dedupe=True).where(
        F.col("revenue_inr").isNotNull()
    )
    by_year = Window.partitionBy("year")
    order = Window.partitionBy("year").orderBy(F.col("revenue_inr").desc(), F.col("city_id"))
    ranked = rev.select(
        "year",
        "revenue_inr",
        F.row_number().over(order).alias("_pos"),
        F.try_divide(
            F.col("revenue_inr").cast("double"), F.sum(F.col("revenue_inr").cast("double")).over(by_year)
        ).alias("_share"),
    )
    per_year = ranked.groupBy("year").agg(
        F.count(F.lit(1)).alias("city_count"),
        F.sum("revenue_inr").cast(MONEY).alias("total_revenue_inr"),
        F.sum(F.when(F.col("_pos") <= k, F.col("revenue_inr"))).cast(MONEY).alias(f"top_{k}_revenue_inr"),
        F.sum(F.col("_share") * F.col("_share")).alias("herfindahl_index"),
    )
    return per_year.select(
        "year",
        "city_count",
        "total_revenue_inr",
        f"top_{k}_revenue_inr",
        percent_of_total(f"top_{k}_revenue_inr", "total_revenue_inr").alias(f"top_{k}_share_pct"),
        "herfindahl_index",
    )


def category_mix_by_tier(
    prepared: DataFrame, current: DataFrame, cities: DataFrame, categories: DataFrame, first: int = 2019, last: int = 2024
) -> DataFrame:
    """Each ad category's yearly share of rupee revenue within each city tier.

    Shows whether smaller markets buy different advertising. Revenue is
    summed per (edition, year, category) first, so the large fact table is
    reduced before it meets the edition-to-city bridge; a line then counts
    once per (edition, city) pair, as in ``yearly_city_revenue``, and takes
    its city's tier. Lines without a rupee amount are left out. A category
    missing from the category list keeps its rows with a NULL name. The
    tier-year total is a window over the aggregated (tier, year, category)
    rows, which the city tiers and categories bound.
    """
    per_edition = prepared.where(
        F.col("year").between(first, last) & F.col("ad_revenue_in_inr").isNotNull()
    ).groupBy("edition_id", "year", "ad_category").agg(
        F.sum("ad_revenue_in_inr").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    bridge = edition_city_pairs(current, cities).select("edition_id", "city_id")
    tiers = cities.select("city_id", "tier")
    by_tier = (
        per_edition.join(bridge, "edition_id")
        .join(tiers, "city_id")
        .groupBy("tier", "year", "ad_category")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue_inr"), F.sum("lines").alias("line_count"))
        .withColumn("_total", F.sum("revenue_inr").over(Window.partitionBy("tier", "year")))
    )
    names = _categories(categories, F.col("standard_ad_category").alias("category_name"))
    named = by_tier.join(names, by_tier["ad_category"] == names["ad_category_id"], "left")
    return named.select(
        "tier",
        F.col("year").cast("int").alias("year"),
        "ad_category",
        "category_name",
        "revenue_inr",
        F.col("line_count").cast("long").alias("line_count"),
        percent_of_total("revenue_inr", F.col("_total").cast(MONEY)).alias("share_pct"),
    )


def revenue_per_thousand_copies(
    prepared: DataFrame, current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024
) -> DataFrame:
    """Yearly rupee revenue per thousand copies of net circulation, per known city.

    This is the yield an advertising sales team prices against. Revenue
    reaches a city through the edition-to-city bridge, each line once per
    (edition, city) pair, as in ``yearly_city_revenue``; circulation is the
    city's yearly net total. Both sides are reduced to one row per
    (city, year) before they meet, so the join is small whatever the fact
    sizes. A city-year with circulation but no revenue line has revenue 0.
    Lines without a rupee amount (no rate for their currency) are left out
    of the revenue and counted in ``unconverted_lines``. The yield is
    rounded half-up to paise and is NULL when the net total is not positive.
    """
    from pressline.plans.circulation import yearly_city_net

    net = yearly_city_net(current, cities, first, last).withColumnRenamed("net", "net_circulation")
    rev = city_year_revenue(prepared, current, cities, (first, last), dedupe=True)
    joined = net.join(rev, ["city_id", "year"], "left")
    revenue = F.when(F.col("line_count").isNull(), F.lit(0).cast(MONEY)).otherwise(F.col("revenue_inr"))
    per_thousand = round_ratio(revenue * 1000, "net_circulation", 2, 28, input_scale=2)
    return joined.select(
        "city_id",
        "city",
        "year",
        "net_circulation",
        revenue.alias("revenue_inr"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        F.coalesce(F.col("unconverted_lines"), F.lit(0)).cast("long").alias("unconverted_lines"),
        F.when(F.col("net_circulation") > 0, per_thousand).alias("revenue_per_thousand_copies"),
    )


def revenue_trend(
    prepared: DataFrame,
    current: DataFrame,
    cities: DataFrame,
    first: int = 2019,
    last: int = 2024,
    dedupe_bridge: bool = False,
) -> DataFrame:
    """One ordered ``year:amount`` string of rupee revenue per known city id."""
    rev = city_year_revenue(prepared, current, cities, (first, last), dedupe_bridge)
    named = join_dimension(rev, cities.select("city_id", "city"), "city_id")
    return named.groupBy("city_id", "city").agg(trend_items("year", "revenue_inr").alias("revenue_trend"))


def revenue_year_pivot(
    prepared: DataFrame, current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024
) -> DataFrame:
    """One row per known city id with yearly revenue in ``revenue_YYYY`` columns."""
    yearly = yearly_city_revenue(prepared, current, cities, first, last)
    return pivot_periods(
        yearly, ["city_id", "city"], "year", list(range(first, last + 1)), "revenue_inr", "revenue_{}"
    )


def multi_year_variation_screen(
    current: DataFrame, prepared: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024
) -> DataFrame:
    """City names present in every year whose yearly circulation and revenue both vary.

    Both series are keyed by the stored city name, so cities sharing a name
    merge. A rising series passes too: the test is minimum below maximum.
    """
    from pressline.plans.circulation import yearly_city_net

    names = cities.select("city_id", "city")
    circ = yearly_city_net(current, cities, first, last).groupBy("city", "year").agg(F.sum("net").alias("circ"))
    rev = join_dimension(
        city_year_revenue(prepared, current, cities, (first, last), dedupe=True), names, "city_id"
    ).groupBy("city", "year").agg(F.sum("revenue_inr").alias("rev"))
    both = circ.join(rev, ["city", "year"], "inner")
    per_city = both.groupBy("city").agg(
        F.count_distinct("year").alias("years"),
        (F.min("circ") < F.max("circ")).alias("print_varies"),
        (F.min("rev") < F.max("rev")).alias("revenue_varies"),
    )
    kept = per_city.where(
        (F.col("years") == last - first + 1) & F.col("print_varies") & F.col("revenue_varies")
    )
    return kept.select(
        "city",
        F.lit("Yes").alias("is_declining_print"),
        F.lit("Yes").alias("is_declining_ad_revenue"),
        F.lit("Yes").alias("is_declining_both"),
    )


def endpoint_comparison(
    current: DataFrame,
    prepared: DataFrame,
    cities: DataFrame,
    first: int = 2019,
    last: int = 2024,
    dedupe_bridge: bool = False,
) -> DataFrame:
    """First year against last for circulation and revenue per city name, with direction labels.

    Per name and year the largest city-id sum is used. Only names with both
    circulation and revenue sums appear.
    """
    from pressline.plans.circulation import end_years_city_net

    names = cities.select("city_id", "city")
    ends = [first, last]
    circ_ids = end_years_city_net(current, cities, first, last).withColumnRenamed("net", "value")
    circ = pivot_periods(circ_ids, ["city"], "year", ends, "value", "circulation_{}")
    rev_ids = join_dimension(
        city_year_revenue(prepared, current, cities, ends, dedupe_bridge), names, "city_id"
    ).select("city", "year", F.col("revenue_inr").alias("value"))
    rev = pivot_periods(rev_ids, ["city"], "year", ends, "value", "revenue_{}")
    joined = circ.join(rev, "city", "inner")
    c0, c1 = F.col(f"circulation_{first}"), F.col(f"circulation_{last}")
    r0, r1 = F.col(f"revenue_{first}"), F.col(f"revenue_{last}")
    circ_dir = direction_label(c0, c1)
    rev_dir = direction_label(r0, r1)
    return joined.orderBy("city").select(
        F.col("city").alias("city_name"),
        c0.cast("long").alias(f"circulation_{first}"),
        c1.cast("long").alias(f"circulation_{last}"),
        circ_dir.alias("circulation_trend"),
        r0.cast(MONEY).alias(f"revenue_{first}"),
        r1.cast(MONEY).alias(f"revenue_{last}"),
        rev_dir.alias("revenue_trend"),
        joint_direction_label(circ_dir, rev_dir).alias("overall_trend"),
    )


def city_year_direction(
    current: DataFrame, prepared: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024
) -> DataFrame:
    """Per known city id and year, circulation and revenue against the year before, with labels.

    Each yearly value is emitted for its own year and as the previous value
    of the next year, and every city gets every year of the range from a
    generated sequence, so one aggregation lines them up without self-joins.
    """
    from pressline.plans.circulation import yearly_city_circulation

    circ = yearly_city_circulation(current, cities, first, last).select(
        "city_id", "year", F.col("net_circulation").alias("v")
    )
    rev = yearly_city_revenue(prepared, current, cities, first, last).select(
        "city_id", "year", F.col("revenue_inr").alias("v")
    )
    null_long = F.lit(None).cast("long")
    null_money = F.lit(None).cast(MONEY)

    def emit(df: DataFrame, is_circ: bool) -> DataFrame:
        # Slots: c = circulation, cp = circulation of the year before, r and rp alike.
        def row(year, cur, prev):
            slots = {
                "c": cur if is_circ else null_long,
                "cp": prev if is_circ else null_long,
                "r": null_money if is_circ else cur,
                "rp": null_money if is_circ else prev,
            }
            return F.struct(year.alias("year"), *[v.alias(k) for k, v in slots.items()])

        v = F.col("v")
        this_year = row(F.col("year"), v, null_long if is_circ else null_money)
        next_year = row(F.col("year") + 1, null_long if is_circ else null_money, v)
        return df.select("city_id", F.explode(F.array(this_year, next_year)).alias("e")).select("city_id", "e.*")

    facts = emit(circ, True).unionByName(emit(rev, False))
    ids = facts.select("city_id").distinct()
    grid = ids.select(
        "city_id", F.explode(F.array(*[F.lit(y) for y in range(first + 1, last + 1)]).cast("array<int>")).alias("year")
    ).select(
        "city_id",
        "year",
        null_long.alias("c"),
        null_long.alias("cp"),
        null_money.alias("r"),
        null_money.alias("rp"),
    )
    lined = facts.where(F.col("year").between(first + 1, last)).unionByName(grid)
    g = lined.groupBy("city_id", "year").agg(
        F.max("c").alias("circulation"),
        F.max("cp").alias("circulation_prev"),
        F.max("r").alias("revenue"),
        F.max("rp").alias("revenue_prev"),
    )
    cdir = direction_label("circulation_prev", "circulation")
    rdir = direction_label("revenue_prev", "revenue")
    return g.select(
        "city_id",
        F.col("year").cast("int").alias("year"),
        "circulation",
        "circulation_prev",
        cdir.alias("circulation_direction"),
        "revenue",
        "revenue_prev",
        rdir.alias("revenue_direction"),
        joint_direction_label(cdir, rdir).alias("overall_trend"),
    )


def home_market_revenue_cube(
    prepared: DataFrame, categories: DataFrame, editions: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024
) -> DataFrame:
    """Rupee revenue by year, edition's home state and category group, with all subtotals.

    A column that is summed over is NULL. Lines whose edition, city or category is not
    known count under ``UNKNOWN``, so every subtotal equals the sum of its parts. Lines are summed per
    edition and category before any join.
    """
    summed = prepared.where(F.col("year").between(first, last)).groupBy("edition_id", "ad_category", "year").agg(
        F.sum("ad_revenue_in_inr").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    states = cities.select(F.col("city_id").alias("home_city_id"), F.upper(strip_ws("state")).alias("state_key"))
    homes = editions.select("edition_id", "home_city_id").join(states, "home_city_id").select("edition_id", "state_key")
    groups = categories.select(F.col("ad_category_id").alias("ad_category"), "category_group")
    named = summed.join(homes, "edition_id", "left").join(groups, "ad_category", "left")
    known = named.fillna(UNKNOWN, ["state_key", "category_group"]).withColumn("year", F.col("year").cast("int"))
    return known.cube("year", "state_key", "category_group").agg(
        F.sum("revenue").cast(MONEY).alias("revenue_inr"), F.sum("lines").alias("line_count")
    )
