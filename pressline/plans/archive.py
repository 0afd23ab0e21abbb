"""Single-year reports for a range of years, kept in an archive that reruns replace year by year."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.plans.circulation import print_efficiency_leaderboard, top_monthly_drops
from pressline.plans.pilot import platform_engagement_calendar
from pressline.plans.readiness import internet_growth, readiness_ranking
from pressline.sources.versioned import VersionedTable

#: For each report, the columns that name its subject and hold its figure; ``{year}`` stands for the report's year.
FIGURES = {
    "top_monthly_drops": ("city_name", "drop_amount"),
    "print_efficiency_leaderboard": ("city", "efficiency_ratio"),
    "internet_growth": ("city", "delta_internet_rate"),
    "readiness_ranking": ("city_name", "readiness_score_{year}"),
    "platform_engagement_calendar": ("platform", "engagement_metric_{year}"),
}


def yearly_reports(
    current: DataFrame, cities: DataFrame, readiness: DataFrame, pilot: DataFrame, year: int, k: int, from_q: int, to_q: int
) -> dict[str, DataFrame]:
    """The reports of one year by name."""
    return {
        "top_monthly_drops": top_monthly_drops(current, cities, dt.date(year, 1, 1), dt.date(year, 12, 31), k),
        "print_efficiency_leaderboard": print_efficiency_leaderboard(current, cities, year, k),
        "internet_growth": internet_growth(readiness, cities, year, from_q, to_q),
        "readiness_ranking": readiness_ranking(readiness, cities, year, k),
        "platform_engagement_calendar": platform_engagement_calendar(pilot, year),
    }


def store_years(
    archive: Callable[[str], VersionedTable], reports: Callable[[int], dict[str, DataFrame]], first: int, last: int
) -> DataFrame:
    """Write the reports of every year in full and return their figures as ``(report, year, subject, value)``.

    ``archive`` gives the stored table of a report. A year that is there already is replaced, others stay.
    """

    years = {year: reports(year) for year in range(first, last + 1)}

    def store(name: str) -> list[DataFrame]:
        stored, figures = archive(name), []
        for year, built in years.items():
            rows = stored.replace(built[name], str(year))
            subject, value = (F.col(c.format(year=year)) for c in FIGURES[name])
            figure = value.cast("decimal(28,4)").alias("value")
            figures.append(rows.select(F.lit(name).alias("report"), F.lit(year).alias("year"), subject.alias("subject"), figure))
        return figures

    # Each report has a table of its own, so the reports can be written at the same time.
    with ThreadPoolExecutor(len(FIGURES)) as threads:
        return reduce(DataFrame.unionByName, chain.from_iterable(threads.map(store, FIGURES)))
