"""Exact quantiles per group without holding a whole group in one task.

Quantiles are interpolated linearly at position ``p * (n - 1)`` of the sorted
non-null values, the rule of SQL ``percentile_cont``.  Rows are first counted
per distinct value, which combines on the map side, so equal values cost one
row however many they are.  The distinct values of a group are then cut into
ranges; running counts over the ranges tell where each target rank lies, and
only inside a range are values put in order.

The counts are written once, since several steps read them, and so is the result, one
row per group: joining it back to the rows then needs no shuffle where it is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import stored

RANGES = 64


def _null_safe_join(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Inner join on ``by`` where null keys match each other."""
    renamed = right.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(by)],
                           *[c for c in right.columns if c not in by])
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(by)))
    return left.join(renamed, same).drop(*[f"_key{i}" for i in range(len(by))])


def quantiles(df: DataFrame, by: list[str], value: str | Column, probs: dict[str, float]) -> DataFrame:
    """One row per group with a non-null value: ``by`` columns, ``n`` and one
    double column per entry of ``probs`` (name -> probability)."""
    v = F.col(value) if isinstance(value, str) else value
    keys = by or ["_all"]
    rows = df.select(*by, *([] if by else [F.lit(1).alias("_all")]), v.cast("double").alias("_v"))
    counts = stored(rows.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
                    .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_count")), "value-counts")

    cuts = F.percentile_approx("_v", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)
    placed = _null_safe_join(counts, counts.groupBy(*keys).agg(F.sum("_count").alias("n"), cuts.alias("_cuts")), keys)
    placed = placed.select(*keys, "_v", "_count", "n", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))).alias("_range"))

    ranges = placed.groupBy(*keys, "_range").agg(F.sum("_count").alias("_inside"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*keys, "_range", F.coalesce(F.sum("_inside").over(earlier), F.lit(0)).alias("_before"))
    upto = F.sum("_count").over(Window.partitionBy(*keys, "_range").orderBy("_v"))
    ranked = (_null_safe_join(placed, ranges, [*keys, "_range"])
              .withColumn("_upto", F.col("_before") + upto).withColumn("_from", F.col("_upto") - F.col("_count")))

    aggs = [F.first("n").alias("n")]
    for i, p in enumerate(probs.values()):
        rank = F.floor(F.lit(p) * (F.col("n") - 1))
        for name, at in (("low", rank), ("high", F.least(rank + 1, F.col("n") - 1))):
            aggs.append(F.max(F.when((F.col("_from") <= at) & (at < F.col("_upto")), F.col("_v"))).alias(f"_{name}{i}"))
    out = [*by, "n"]
    for i, (name, p) in enumerate(probs.items()):
        place = F.lit(p) * (F.col("n") - 1)
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        out.append((low + (place - F.floor(place)) * (high - low)).alias(name))
    return stored(ranked.groupBy(*keys).agg(*aggs).select(*out), "quantiles")


def iqr_fences(df: DataFrame, by: list[str], value: str | Column, k: float = 1.5,
               center: str = "quartiles") -> DataFrame:
    """Per-group fences.  ``center='quartiles'``: [q1 - k IQR, q3 + k IQR];
    ``center='median'``: [median - k IQR, median + k IQR]."""
    q = quantiles(df, by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    if center == "median":
        lo, hi = F.col("median") - k * iqr, F.col("median") + k * iqr
    else:
        lo, hi = F.col("q1") - k * iqr, F.col("q3") + k * iqr
    return q.select(*by, "n", "q1", "median", "q3", lo.alias("lower_fence"), hi.alias("upper_fence"))
