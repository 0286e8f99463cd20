"""Text cleaning expressions shared by every dataset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character; extracts hold no-break spaces around names.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# Texts that mean "missing" once surrounding white space is removed (exact case).
NULL_TOKENS = ("", "NA", "N/A", "null", "None")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (``trim`` alone takes spaces only)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def clean_text(c: str | Column) -> Column:
    """Trimmed text, with the missing-value tokens turned into null."""
    t = trim_ws(c)
    return F.when(~t.isin(*NULL_TOKENS), t)


def is_blank(c: str | Column) -> Column:
    """True when the value is null or a missing-value token after trimming."""
    return clean_text(c).isNull()


def nan_to_null(c: str | Column) -> Column:
    """Double column with NaN replaced by null (NaN compares greater than any number in Spark)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def yes_no(c: str | Column) -> Column:
    """Y/YES/TRUE -> true, N/NO/FALSE -> false (any case, trimmed), else null."""
    t = F.upper(trim_ws(c))
    return F.when(t.isin("Y", "YES", "TRUE"), F.lit(True)).when(t.isin("N", "NO", "FALSE"), F.lit(False))


def slug(c: str | Column, blank: str | None = "unknown") -> Column:
    """Partition-safe key: trimmed, lower-cased, space, ``/`` and ``-`` become ``_``.

    ``blank`` is what a null or empty value becomes (``None`` keeps it null).
    """
    t = F.lower(trim_ws(c))
    key = F.translate(t, " /-", "___")
    if blank is None:
        return key
    return F.when(col(c).isNull() | (t == ""), F.lit(blank)).otherwise(key)


def plain_number(c: str | Column) -> Column:
    """A double as decimal text with a fractional digit and no exponent."""
    text = col(c).cast("string")
    digits = F.regexp_replace(col(c).try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)
