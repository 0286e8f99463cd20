"""Date parsing and age arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import clean_text, col

# Accepted date layouts, each optionally followed by a space and HH:mm:ss.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy", "yyyyMMdd")

# Reference day for ages unless a caller passes another one.
DEFAULT_AS_OF = "2026-04-28"


# Shape of each accepted layout, used to pick the one parse to attempt.
_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "dd-MMM-yyyy": r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}",
    "yyyyMMdd": r"^[0-9]{8}",
}


def parse_timestamp(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS, cleaned: bool = False) -> Column:
    """Parse mixed-format date text; values in no accepted layout become null.

    The layout is chosen from the text's shape, so each value is parsed at
    most twice (with and without a time) instead of once per layout.  Pass
    ``cleaned=True`` for text already trimmed with null tokens removed (a
    column computed in an earlier projection), which keeps generated code small.
    """
    t = col(c) if cleaned else clean_text(c)
    expr = None
    for f in formats:
        shape = _SHAPES.get(f)
        attempt = F.coalesce(F.try_to_timestamp(t, F.lit(f + " HH:mm:ss")), F.try_to_timestamp(t, F.lit(f)))
        if shape is None:
            expr = attempt if expr is None else F.coalesce(expr, attempt)
            continue
        timed = F.try_to_timestamp(t, F.lit(f + " HH:mm:ss"))
        plain = F.try_to_timestamp(t, F.lit(f))
        branch = F.when(t.rlike(shape + r" [0-9]{2}:[0-9]{2}:[0-9]{2}$"), timed).when(t.rlike(shape + "$"), plain)
        expr = branch if expr is None else F.coalesce(expr, branch)
    return expr


def parse_date(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS, cleaned: bool = False) -> Column:
    return F.to_date(parse_timestamp(c, formats, cleaned))


def as_of_date(as_of: str | _dt.date | None = None) -> Column:
    return F.lit(str(as_of or DEFAULT_AS_OF)).cast("date")


def age_years(dob: str | Column, as_of: str | _dt.date | None = None) -> Column:
    """Whole days from birth to ``as_of`` divided by 365.25."""
    return F.datediff(as_of_date(as_of), col(dob)) / F.lit(365.25)


# Age bands: label and [low, high) edges in years; the last band also holds 120.
AGE_BANDS = (
    ("0-17", 0, 18),
    ("18-29", 18, 30),
    ("30-44", 30, 45),
    ("45-59", 45, 60),
    ("60-74", 60, 75),
    ("75+", 75, 120),
)


def age_band(age: Column) -> Column:
    """Band label for an age in years; null, negative or over-120 ages give null."""
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = (age >= lo) & ((age < hi) if hi < 120 else (age <= hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def month_period(ts: str | Column) -> Column:
    return F.date_format(col(ts), "yyyy-MM")
