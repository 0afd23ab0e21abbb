"""Calendar arithmetic that does not depend on the session time zone.

Load and receipt times are instants; period closes are midnight UTC. Both are
compared as microseconds since the epoch, so results are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC of a timestamp."""
    return F.unix_micros(_col(ts))


def date_micros(d: str | Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on a date."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY)


def month_close(month_date: str | Column) -> Column:
    """First day of the month after ``month_date``."""
    return F.add_months(F.trunc(_col(month_date), "month"), 1)


def quarter_close(year: str | Column, quarter_num: str | Column) -> Column:
    """First day after the quarter ends."""
    start = F.make_date(_col(year), (_col(quarter_num) - 1) * 3 + 1, F.lit(1))
    return F.add_months(start, 3)


def days_after(ts: str | Column, close_date: str | Column) -> Column:
    """Whole days, rounded down, from 00:00 UTC of ``close_date`` to ``ts``."""
    diff = epoch_micros(ts) - date_micros(close_date)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("long")


def at_least_days_after(ts: str | Column, close_date: str | Column, days: int) -> Column:
    """True when ``ts`` is ``days`` days or more after 00:00 UTC of ``close_date``."""
    return epoch_micros(ts) >= date_micros(close_date) + F.lit(days * MICROS_PER_DAY)


def year_range(col: str | Column, first: int, last: int) -> Column:
    """Inclusive year range on a date column, written as a date range.

    A range on the stored column reaches the parquet scan as pushed filters;
    ``year(col) BETWEEN ...`` would not.
    """
    return _col(col).between(F.lit(dt.date(first, 1, 1)), F.lit(dt.date(last, 12, 31)))
