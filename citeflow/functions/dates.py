"""Completion of partial citation dates.

A citation date element has optional ``Year``, ``Month`` and ``Day`` text.
The rules:

* a missing day or month is 1, a missing year is 1900;
* a two-character month is a number, a three-character month an English
  abbreviation in any case; a month of any other length makes the whole date
  the run date (``as_of``);
* a day has one or two digits; a day 29-31 past the month's end becomes the
  month's last day;
* a month outside 1-12, a day outside 1-31, an unknown abbreviation or a
  year that is not a number makes the date bad, and a bad date is null.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeflow.functions.text import strip_ws

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


class ResolvedDate(NamedTuple):
    value: Column
    bad: Column


def _month_number(month: Column) -> Column:
    lowered = F.lower(month)
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(MONTH_ABBREVIATIONS, start=1))):
        expr = F.when(lowered == name, F.lit(i)).otherwise(expr)
    return expr


def date_parts(element: Column) -> Column:
    """Trimmed ``Year``, ``Month``, ``Day`` text with defaults, and whether the element exists.

    Returned as one struct (``present, y, m, d``) so a plan can compute it once
    per row and resolve the date from plain column references.
    """
    return F.struct(
        element.isNotNull().alias("present"),
        F.coalesce(strip_ws(element["Year"]), F.lit("1900")).alias("y"),
        F.coalesce(strip_ws(element["Month"]), F.lit("01")).alias("m"),
        F.coalesce(strip_ws(element["Day"]), F.lit("01")).alias("d"),
    )


def resolve_parts(parts: Column, as_of: Column) -> ResolvedDate:
    """Resolve a date from ``date_parts`` output (a null struct means no element)."""
    year, month, day = parts["y"], parts["m"], parts["d"]
    mlen = F.length(month)
    month_num = (
        F.when((mlen == 2) & month.rlike(r"^[0-9]{2}$"), month.try_cast("int"))
        .when(mlen == 3, _month_number(month))
    )
    year_ok = year.rlike(r"^[0-9]{1,4}$") & (year.try_cast("int") >= 1)
    day_ok = day.rlike(r"^[0-9]{1,2}$") & day.try_cast("int").between(1, 31)
    month_ok = month_num.between(1, 12)
    parsed_len = (mlen == 2) | (mlen == 3)
    ok = F.coalesce(year_ok & day_ok & month_ok, F.lit(False))

    # Inputs are clamped so make_date cannot fail; `ok` guards the result.
    safe_year = F.greatest(F.coalesce(year.try_cast("int"), F.lit(1900)), F.lit(1))
    safe_month = F.least(F.greatest(F.coalesce(month_num, F.lit(1)), F.lit(1)), F.lit(12))
    safe_day = F.least(F.greatest(F.coalesce(day.try_cast("int"), F.lit(1)), F.lit(1)), F.lit(31))
    first = F.make_date(F.least(safe_year, F.lit(9999)), safe_month, F.lit(1))
    clamped = F.least(F.date_add(first, safe_day - 1), F.last_day(first))

    present = F.coalesce(parts["present"], F.lit(False))
    value = (
        F.when(~present, F.lit(None).cast("date"))
        .when(~parsed_len, as_of)
        .when(ok, clamped)
    )
    bad = present & parsed_len & ~ok
    return ResolvedDate(value, bad)


def resolve_date(element: Column, as_of: Column) -> ResolvedDate:
    """Resolve one ``STRUCT<Year, Month, Day>`` date element.

    A null element gives a null date that is not bad.
    """
    return resolve_parts(F.when(element.isNotNull(), date_parts(element)), as_of)


def as_date(as_of) -> Column:
    """Turn a date, ISO text or Column into a DATE column."""
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")
