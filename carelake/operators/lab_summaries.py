"""Monthly summaries of lab values, from which quantiles of any span of months are read without the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import month_period, parse_timestamp
from carelake.functions.text import nan_to_null, slug
from carelake.operators.snapshots import latest

#: Size of a sketch: ranks are off by about 0.3 % of the values at most, at some 10 KB per test and month.
SKETCH_SIZE = 1000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def monthly_sketches(labs: DataFrame) -> DataFrame:
    """(test_key, month, sketch): a KLL sketch of the newest snapshot's values per test and month of collection.

    Each task sketches its own rows first, so a test with most of the rows is no burden.
    """
    values = latest(labs).where("test_name is not null").select(
        slug("test_name").alias("test_key"), F.trunc(parse_timestamp("collection_date"), "month").alias("month"),
        nan_to_null("test_value").alias("value")).dropna()
    return values.groupBy("test_key", "month").agg(F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def rolling_quantiles(sketches: DataFrame, months: int = 12) -> DataFrame:
    """(test_key, month, n, p25, p50, p75) over each month with results and the ``months - 1`` before it.

    ``n`` is exact; the quartiles are delivered values whose ranks are near the wanted ones.
    """
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
    windows = (sketches.select("test_key", ends.alias("month"), "sketch")
               .join(sketches.select("test_key", "month"), ["test_key", "month"], "left_semi")
               .groupBy("test_key", "month").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    return windows.select("test_key", month_period("month").alias("month"), F.kll_sketch_get_n_double("sketch").alias("n"),
                          *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUARTILES.items()))
