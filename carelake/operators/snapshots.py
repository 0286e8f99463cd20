"""Snapshot selection and exact-repeat removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_date(df: DataFrame, column: str = "ingest_date"):
    """Greatest snapshot date (a single aggregate row reaches the driver)."""
    return df.agg(F.max(column)).first()[0]


def latest(df: DataFrame, column: str = "ingest_date", date: str | None = None) -> DataFrame:
    """Rows of the newest snapshot.

    The date is resolved first so the filter is a literal that Parquet
    row-group statistics and partition pruning can use.  Callers holding a
    derived table pass ``date`` (taken from its source tables) so the derived
    plan is not run once just to find it.
    """
    d = date if date is not None else latest_date(df, column)
    if d is None:
        return df.limit(0)
    return df.where(F.col(column) == F.lit(d))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats.  Lineage columns are part of the row, so repeats are
    removed within one file and snapshot only."""
    return df.dropDuplicates()
