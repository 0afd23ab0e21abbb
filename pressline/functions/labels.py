"""Parsing and cleaning of the free-text labels found in the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted quarter label shapes, matched after trimming and upper-casing:
# Qn-YYYY, YYYY-Qn and "Nth Qtr YYYY" with N one of 1st, 2nd, 3rd, 4th.
QUARTER_FIRST = r"Q([1-4])-([0-9]{4})"
YEAR_FIRST = r"([0-9]{4})-Q([1-4])"
ORDINAL_QTR = r"(?:(1)ST|(2)ND|(3)RD|(4)TH) QTR ([0-9]{4})"
# One pattern for all three shapes with surrounding white space allowed; any
# other text matches the last alternative, which captures nothing.
QUARTER_LABEL = rf"^\s*(?:{QUARTER_FIRST}|{YEAR_FIRST}|{ORDINAL_QTR})\s*$|(?s:.+)"
# Capture groups holding the year, and the quarter number, in any shape.
QUARTER_YEAR_GROUPS = "$2$3$9"
QUARTER_NUM_GROUPS = "$1$4$5$6$7$8"

# Month labels of the digital pilot: yyyy-MM or yyyy-M, month 1 to 12.
MONTH_LABEL = r"^([0-9]{4})-(0[1-9]|1[0-2]|[1-9])$"

# Raw currency spellings that mean another code once trimmed and upper-cased.
CURRENCY_ALIASES = {"IN RUPEES": "INR"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_quarter(label: str | Column) -> tuple[Column, Column]:
    """Return ``(year, quarter_num)`` int columns parsed from a quarter label.

    Case and surrounding white space are ignored. Labels of any other shape,
    such as ``Q5-2021`` or ``TBD``, give NULL for both. Each output needs a
    single regular-expression pass: groups that did not take part in the
    match are replaced by nothing.
    """
    s = F.upper(_col(label))
    year = F.nullif(F.regexp_replace(s, QUARTER_LABEL, QUARTER_YEAR_GROUPS), F.lit("")).cast("int")
    quarter = F.nullif(F.regexp_replace(s, QUARTER_LABEL, QUARTER_NUM_GROUPS), F.lit("")).cast("int")
    return year, quarter


def parse_month(label: str | Column) -> tuple[Column, Column]:
    """Return ``(month_date, normalized_month)`` from a ``yyyy-MM``/``yyyy-M`` label.

    The label is trimmed first; anything else gives NULL for both.
    """
    s = strip_ws(label)
    ok = s.rlike(MONTH_LABEL)
    month_date = F.when(
        ok,
        F.make_date(
            F.regexp_extract(s, MONTH_LABEL, 1).cast("int"),
            F.regexp_extract(s, MONTH_LABEL, 2).cast("int"),
            F.lit(1),
        ),
    )
    return month_date, F.date_format(month_date, "yyyy-MM")


def normalize_currency(raw: str | Column) -> Column:
    """Trim and upper-case a currency value and resolve known aliases; NULL stays NULL."""
    s = F.upper(strip_ws(raw))
    out = s
    for alias, code in CURRENCY_ALIASES.items():
        out = F.when(s == alias, F.lit(code)).otherwise(out)
    return out


def clean_name(c: str | Column) -> Column:
    """Display form of a name: trimmed, single inner spaces, each word capitalised.

    Case mapping follows Unicode, so ``ānanda`` becomes ``Ānanda``.
    """
    collapsed = F.regexp_replace(strip_ws(c), r"\s+", " ")
    return F.initcap(collapsed)


def tier_number(tier: str | Column) -> Column:
    """Whole number after ``Tier `` in a tier label, NULL for any other shape."""
    pattern = r"^Tier ([0-9]+)$"
    t = _col(tier)
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1)).try_cast("int")


def yes_no(condition: Column) -> Column:
    """'Yes' when the condition is true, 'No' when false or NULL."""
    return F.when(condition, F.lit("Yes")).otherwise(F.lit("No"))


def direction_label(before: str | Column, after: str | Column) -> Column:
    """'Increase', 'Decrease', or 'No Change' (also when either side is NULL)."""
    b, a = _col(before), _col(after)
    return (
        F.when(a > b, F.lit("Increase"))
        .when(a < b, F.lit("Decrease"))
        .otherwise(F.lit("No Change"))
    )


def joint_direction_label(first: str | Column, second: str | Column) -> Column:
    """Combine two direction labels into 'Both Declined', 'Both Improved' or 'Mixed Trend'."""
    x, y = _col(first), _col(second)
    return (
        F.when((x == "Decrease") & (y == "Decrease"), F.lit("Both Declined"))
        .when((x == "Increase") & (y == "Increase"), F.lit("Both Improved"))
        .otherwise(F.lit("Mixed Trend"))
    )
