"""Digital-readiness reports over the loaded quarterly survey.

Scores are exact: an average is a sum over a count, and the composite score
is the mean of three such averages computed on integers, rounded half-up
only for display. Ranking uses the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressline.functions.numeric import round_ratio
from pressline.operators.aggregates import composite_score
from pressline.operators.joins import join_dimension, join_periods
from pressline.operators.windows import rank_by_ranges, rank_within

METRICS = ["literacy_rate", "smartphone_penetration", "internet_penetration"]


def internet_growth(readiness: DataFrame, cities: DataFrame, year: int = 2021, from_q: int = 1, to_q: int = 4) -> DataFrame:
    """Change in internet penetration per known city between two quarters of one year."""
    before = (F.col("year") == year) & (F.col("quarter_num") == from_q)
    after = (F.col("year") == year) & (F.col("quarter_num") == to_q)
    a, b = f"internet_rate_q{from_q}_{year}", f"internet_rate_q{to_q}_{year}"
    pairs = join_periods(readiness, "city_id", "internet_penetration", before, after, a, b)
    named = join_dimension(pairs, cities.select("city_id", "city"), "city_id")
    delta = (F.col(b) - F.col(a)).cast("decimal(7,3)")
    return named.select("city", a, b, delta.alias("delta_internet_rate")).orderBy(
        F.col("delta_internet_rate").desc_nulls_last(), "city"
    )


def readiness_scores(readiness: DataFrame, keys: list[str]) -> DataFrame:
    return composite_score(readiness, keys, METRICS, scale=3)


def readiness_ranking(readiness: DataFrame, cities: DataFrame, year: int = 2021, k: int = 5) -> DataFrame:
    """Top ``k`` known cities of one year by composite readiness score.

    All city ids are ranked before the city join, so unknown ids leave gaps.
    """
    scored = readiness_scores(readiness.where(F.col("year") == year), ["city_id"])
    ranked = rank_by_ranges(scored, [], "score_key", F.floor("score"), "rank")
    named = join_dimension(ranked, cities.select("city_id", "city"), "city_id")
    best = named.orderBy("rank", "city", "city_id").limit(k)
    return best.select(
        F.col("city").alias("city_name"),
        F.col("score").cast("decimal(8,3)").alias(f"readiness_score_{year}"),
        F.col("rank").alias("readiness_rank_desc"),
    )


def readiness_score_by_year(readiness: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """Averages, composite score and within-year rank for every city id and year."""
    scored = readiness_scores(readiness.where(F.col("year").between(first, last)), ["city_id", "year"])
    avgs = [
        round_ratio(f"_s{i}", f"_c{i}", 4, 9, input_scale=2).alias(name)
        for i, name in enumerate(["avg_literacy", "avg_smartphone", "avg_internet"])
    ]
    ranked = rank_by_ranges(scored, ["year"], "score_key", F.floor("score"), "readiness_rank")
    return ranked.select(
        "city_id",
        F.col("year").cast("int").alias("year"),
        *avgs,
        F.col("score").cast("decimal(8,3)").alias("readiness_score"),
        "readiness_rank",
    )


def quarterly_internet_change(readiness: DataFrame) -> DataFrame:
    """Quarter-over-quarter change of average internet penetration per city id; gaps not bridged."""
    g = readiness.where(F.col("year").isNotNull()).groupBy("city_id", "year", "quarter_num").agg(
        F.sum("internet_penetration").alias("s"), F.count("internet_penetration").alias("c")
    )
    w = Window.partitionBy("city_id").orderBy("year", "quarter_num")
    idx = F.col("year") * 4 + F.col("quarter_num")
    g = g.select(
        "*",
        F.lag(idx).over(w).alias("pidx"),
        F.lag("s").over(w).alias("ps"),
        F.lag("c").over(w).alias("pc"),
    )
    adjacent = F.col("pidx") == idx - 1
    num = F.col("s") * F.col("pc") - F.col("ps") * F.col("c")
    den = F.col("c") * F.col("pc")
    delta = F.when(adjacent & (F.col("c") > 0) & (F.col("pc") > 0), round_ratio(num, den, 3, 9, input_scale=2))
    return g.select(
        "city_id",
        "year",
        "quarter_num",
        round_ratio("s", "c", 4, 9, input_scale=2).alias("internet_rate"),
        delta.alias("delta_internet_rate"),
    )


def readiness_vs_efficiency(
    readiness: DataFrame, current: DataFrame, cities: DataFrame, year: int = 2021
) -> DataFrame:
    """Known cities' readiness score beside print efficiency for one year, with both ranks and the gap."""
    from pressline.plans.circulation import print_efficiency_by_year

    scored = readiness_scores(readiness.where(F.col("year") == year), ["city_id"]).select("city_id", "score", "score_key")
    eff = print_efficiency_by_year(current, cities, year, year).select("city_id", "city", "efficiency_ratio")
    both = eff.join(scored, "city_id", "inner").where(
        F.col("score_key").isNotNull() & F.col("efficiency_ratio").isNotNull()
    )
    by_score = rank_by_ranges(both, [], "score_key", F.floor("score"), "readiness_rank")
    by_both = rank_by_ranges(by_score, [], "efficiency_ratio", F.floor(F.col("efficiency_ratio") * 100), "efficiency_rank")
    ranked = by_both.select(
        "city_id",
        "city",
        F.col("score").cast("decimal(8,3)").alias("readiness_score"),
        "efficiency_ratio",
        "readiness_rank",
        "efficiency_rank",
    )
    return ranked.withColumn("rank_gap", F.col("readiness_rank") - F.col("efficiency_rank"))


def readiness_out_of_range(raw_readiness: DataFrame) -> DataFrame:
    """Readiness values below 0 or above 100, per city, raw quarter, metric and value."""
    stacked = raw_readiness.select(
        "city_id",
        "quarter",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])
        ).alias("m"),
    ).select("city_id", "quarter", "m.metric", "m.value")
    bad = stacked.where((F.col("value") < 0) | (F.col("value") > 100))
    return bad.groupBy("city_id", "quarter", "metric", "value").agg(F.count(F.lit(1)).alias("row_count"))


def city_readiness_trajectory(readiness: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024) -> DataFrame:
    """Known cities ranked by how fast they are going digital: the fitted change of their score per quarter.

    A straight line is fitted to each city's composite scores by least squares over the calendar, so
    missing quarters leave gaps. Quarters without all three rates are left out, and so are
    cities with fewer than 3 scored quarters. The sums are exact, so cities with equal slopes share a rank.
    """
    surveyed = readiness.where(F.col("year").between(first, last))
    scores = readiness_scores(surveyed, ["city_id", "year", "quarter_num"]).where(F.col("score_key").isNotNull())
    whole = lambda column: F.sum(column.cast("decimal(20,0)")).cast("decimal(19,0)")
    t, y = (F.col("year") - first) * 4 + F.col("quarter_num"), F.col("score_key")
    sums = scores.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n"), whole(t).alias("t"), whole(t * t).alias("tt"), whole(y).alias("y"), whole(t * y).alias("ty")
    )
    rise = F.col("n") * F.col("ty") - F.col("t") * F.col("y")
    run = F.col("n") * F.col("tt") - F.col("t") * F.col("t")
    fitted = sums.where("n >= 3").withColumn("slope", rise.cast("double") / run.cast("double") / F.lit(1e12))
    keyed = fitted.withColumn("slope_key", F.round("slope", 9))
    named = join_dimension(keyed, cities.select("city_id", "city"), "city_id")
    ranked = rank_by_ranges(named, [], "slope_key", F.floor(F.col("slope_key") * 100), "slope_rank")
    return ranked.select("city_id", "city", F.col("n").cast("int").alias("quarters_used"), "slope", "slope_rank")


def readiness_engagement_outlier(
    readiness: DataFrame, reach: DataFrame, cities: DataFrame, top_share: float = 0.1, low_ratio: float = 0.5
) -> DataFrame:
    """Cities whose digital readiness is high while the digital pilot reached few of their people.

    For every year with both a survey and pilot months, a known city counts as highly
    ready when its composite score is within the top ``top_share`` of that year's scored cities (the
    first-ranked city always is). It is an outlier when the pilot reached fewer than
    ``low_ratio`` times the year's mean users per scored city there. Cities that the pilot never
    reached have 0 users.
    """
    users = reach.where(F.col("month_date").isNotNull()).groupBy("city_id", F.year("month_date").alias("year")).agg(
        F.sum("users_reached").alias("users_reached")
    )
    scored = readiness_scores(readiness.where(F.col("year").isNotNull()), ["city_id", "year"])
    named = join_dimension(scored, cities.select("city_id", "city"), "city_id").where(F.col("score_key").isNotNull())
    in_pilot = named.join(users.select("year").distinct(), "year", "left_semi")
    both = in_pilot.join(users, ["city_id", "year"], "left").fillna(0, ["users_reached"])
    ranked = rank_by_ranges(both, ["year"], "score_key", F.floor("score"), "readiness_rank")
    years = both.groupBy("year").agg(F.count(F.lit(1)).alias("cities_ranked"), F.sum("users_reached").alias("_users"))
    rows = ranked.join(years, "year").withColumn("mean_users", round_ratio("_users", "cities_ranked", 2, 20))
    high = (F.col("readiness_rank") == 1) | (F.col("readiness_rank") <= F.col("cities_ranked") * F.lit(top_share))
    return rows.where(high & (F.col("users_reached") < F.col("mean_users") * F.lit(low_ratio))).select(
        F.col("year").cast("int").alias("year"),
        "city_id",
        "city",
        F.col("score").cast("decimal(8,3)").alias("readiness_score"),
        "readiness_rank",
        "cities_ranked",
        "users_reached",
        "mean_users",
    )


def readiness_quarter_coverage(readiness: DataFrame, cities: DataFrame) -> DataFrame:
    """Per known city, the survey quarters missing between its first and last surveyed quarter.

    A score that jumps or a series that looks flat can then be traced to a
    missing survey. Rows whose quarter label did not parse are counted in
    ``unparsed_rows`` and take no part in the span. The missing quarters
    come out as ``yyyy-Qn`` labels in calendar order; a city's list is
    bounded by the number of calendar quarters it spans, not by its rows,
    because rows are reduced to distinct (city, quarter) pairs first.
    """
    known = readiness.join(cities.select("city_id").distinct(), "city_id", "left_semi")
    idx = F.col("year") * 4 + F.col("quarter_num") - 1
    per_quarter = known.groupBy("city_id", idx.alias("q")).agg(F.count(F.lit(1)).alias("rows"))
    per_city = per_quarter.groupBy("city_id").agg(
        F.min("q").alias("first_q"),
        F.max("q").alias("last_q"),
        F.count("q").alias("quarters_reported"),
        F.sum(F.when(F.col("q").isNull(), F.col("rows")).otherwise(F.lit(0))).alias("unparsed_rows"),
        F.collect_list("q").alias("seen"),
    )

    def label(q: Column) -> Column:
        return F.concat((F.floor(q / 4)).cast("string"), F.lit("-Q"), (q % 4 + 1).cast("string"))

    span = F.sequence(F.col("first_q"), F.col("last_q"))
    missing = F.array_sort(F.array_except(span, F.col("seen")))
    named = join_dimension(per_city, cities.select("city_id", "city"), "city_id")
    return named.select(
        "city_id",
        "city",
        F.when(F.col("first_q").isNotNull(), label(F.col("first_q"))).alias("first_quarter"),
        F.when(F.col("last_q").isNotNull(), label(F.col("last_q"))).alias("last_quarter"),
        F.col("quarters_reported").cast("long").alias("quarters_reported"),
        F.when(F.col("first_q").isNull(), F.lit(0)).otherwise(F.size(missing)).cast("long").alias("quarters_missing"),
        F.when(F.col("first_q").isNull(), F.array().cast("array<string>"))
        .otherwise(F.transform(missing, label))
        .alias("missing_quarters"),
        F.col("unparsed_rows").cast("long").alias("unparsed_rows"),
    )


def tier_readiness_gap(
    readiness: DataFrame, current: DataFrame, cities: DataFrame, first: int = 2019, last: int = 2024
) -> DataFrame:
    """Per city tier and year: composite readiness score beside print efficiency, ranked across tiers.

    Shows where digital readiness outruns print. The score is the exact
    equal-weight mean of the tier's average literacy, smartphone and
    internet rates over its survey rows of the year; efficiency is net
    circulation over copies printed (sold plus returned, rows with both
    counts) of the tier's current sales, half-up to 4 decimals. Both are
    ranked within the year, highest first, and ``rank_gap`` is the
    readiness rank minus the efficiency rank. Only tier-years with both
    measures appear; rows of cities outside the city list drop out.
    """
    tiers = cities.select("city_id", "tier")
    surveyed = join_dimension(readiness.where(F.col("year").between(first, last)), tiers, "city_id")
    scored = readiness_scores(surveyed, ["tier", "year"]).select("tier", "year", "score", "score_key")
    both_counts = F.col("copies_sold").isNotNull() & F.col("copies_returned").isNotNull()
    sold = join_dimension(
        current.where(F.col("month_date").between(F.lit(f"{first}-01-01").cast("date"), F.lit(f"{last}-12-31").cast("date"))),
        tiers,
        "city_id",
    )
    printed = sold.groupBy("tier", F.year("month_date").alias("year")).agg(
        F.sum(F.when(both_counts, F.col("copies_sold") + F.col("copies_returned"))).alias("copies_printed"),
        F.sum("net_circulation").alias("net_circulation"),
    )
    joined = scored.join(printed, ["tier", "year"], "inner").withColumn(
        "efficiency_ratio", round_ratio("net_circulation", "copies_printed", 4, 10)
    ).where(F.col("score_key").isNotNull() & F.col("efficiency_ratio").isNotNull())
    ranked = joined.select(
        "tier",
        F.col("year").cast("int").alias("year"),
        F.col("score").cast("decimal(8,3)").alias("readiness_score"),
        "copies_printed",
        "net_circulation",
        "efficiency_ratio",
        rank_within(["year"], "score_key").alias("readiness_rank"),
        rank_within(["year"], "efficiency_ratio").alias("efficiency_rank"),
    )
    return ranked.withColumn("rank_gap", F.col("readiness_rank") - F.col("efficiency_rank"))
