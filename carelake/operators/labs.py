"""Lab result operators: test keys, interquartile fences, per-patient summaries,
statistics, trends and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import sqltext as S

from carelake.functions.dates import month_period, parse_timestamp
from carelake.functions.text import clean_text, nan_to_null, slug, trim_ws
from carelake.operators.quantiles import iqr_fences, quantiles
from carelake.operators.snapshots import distinct_rows, latest
from carelake.session import stored

# Tokens for the monthly trend rows and the histogram charts, with the
# reference range drawn beside each histogram.
TREND_TOKENS = ("hba1c", "creatinine")
REFERENCE_RANGES = {"hba1c": (4.0, 5.7), "creatinine": (0.7, 1.3)}
HIGH_HBA1C = 7.0


def lab_test_slugs(labs: DataFrame) -> DataFrame:
    """Each raw test name, its partition-safe key and its row count."""
    return (labs.groupBy("test_name").agg(F.count(F.lit(1)).alias("row_count"))
            .select("test_name", slug("test_name", "unknown").alias("test_key"), "row_count"))


def flag_outliers(rows: DataFrame, by: list[str], key: str = "test_key", value: str = "value",
                  k: float = 1.5) -> DataFrame:
    """Adds q1, q3, lower_fence, upper_fence and is_outlier to each row.

    Fences are computed per ``by + [key]`` over all non-null values; the
    fence table has one row per snapshot and test and joins back to the rows.
    A row without a value has no fences. The rows are written once, so keep
    only the columns that are needed.
    """
    rows = stored(rows, "lab-rows")
    fences = iqr_fences(rows, by + [key], value, k=k)
    v, bounds = F.col(value), ("q1", "q3", "lower_fence", "upper_fence")
    out = rows.join(fences.select(*by, key, *bounds), by + [key], "left")
    flag = F.coalesce((v < F.col("lower_fence")) | (v > F.col("upper_fence")), F.lit(False))
    return out.withColumn("is_outlier", flag).withColumns({c: F.when(v.isNotNull(), F.col(c)) for c in bounds})


def lab_rows(labs: DataFrame) -> DataFrame:
    """Distinct lab rows with the derived columns most operators need."""
    return distinct_rows(labs).select(
        "*",
        slug("test_name").alias("test_key"),
        nan_to_null("test_value").alias("value"),
        parse_timestamp("collection_date").alias("collected_at"),
        clean_text("patient_id").alias("pid"),
    )


def lab_outlier_flags(labs: DataFrame) -> DataFrame:
    rows = lab_rows(labs).select("lab_result_id", "ingest_date", "_source_file", "patient_id", "test_key", "value")
    return flag_outliers(rows, ["ingest_date"]).select(
                          "lab_result_id", "ingest_date", "_source_file", "patient_id", "test_key", "value",
                          "q1", "q3", "lower_fence", "upper_fence", "is_outlier")


def labs_per_patient(labs: DataFrame) -> DataFrame:
    """Per snapshot and patient: count, latest result and outlier count."""
    rows = lab_rows(labs).select("ingest_date", "pid", "collected_at", "lab_result_id", "test_name", "test_key", "value")
    flagged = flag_outliers(rows, ["ingest_date"]).where(F.col("pid").isNotNull())
    latest_key = F.struct(F.col("collected_at").isNotNull().alias("dated"), F.col("collected_at"),
                          F.col("lab_result_id"), F.col("value"), trim_ws("test_name").alias("test"))
    agg = flagged.groupBy("ingest_date", "pid").agg(
        F.count(F.lit(1)).alias("labs_count"),
        F.max(latest_key).alias("_last"),
        F.count_if(F.col("is_outlier")).alias("abnormal_lab_count"))
    return agg.select("ingest_date", F.col("pid").alias("patient_id"), "labs_count",
                      F.col("_last.collected_at").alias("latest_lab_date"),
                      F.col("_last.value").alias("latest_lab_value"),
                      F.col("_last.test").alias("latest_lab_test"),
                      "abnormal_lab_count")


def latest_lab_per_patient(labs: DataFrame) -> DataFrame:
    """Each patient's most recent result per snapshot; dated rows win."""
    rows = labs.select("ingest_date", clean_text("patient_id").alias("pid"), "lab_result_id",
                       parse_timestamp("collection_date").alias("collection_date"),
                       slug("test_name", None).alias("test_key"),
                       nan_to_null("test_value").alias("test_value")).where(F.col("pid").isNotNull())
    key = F.struct(F.col("collection_date").isNotNull().alias("dated"), "collection_date", "lab_result_id",
                   F.col("test_value").isNotNull().alias("valued"), "test_value", "test_key")
    best = rows.groupBy("ingest_date", "pid").agg(F.max(key).alias("_b"))
    return best.select("ingest_date", F.col("pid").alias("patient_id"), "_b.lab_result_id",
                       "_b.collection_date", "_b.test_key", "_b.test_value")


def lab_statistics(labs: DataFrame) -> DataFrame:
    """Per-test statistics with outlier counts plus monthly trend rows (newest snapshot)."""
    rows = stored(lab_rows(latest(labs)).where(F.col("test_name").isNotNull())
                  .select("test_name", "test_key", "value", "collected_at"), "lab-rows")
    valued = rows.where(F.col("value").isNotNull())
    q = quantiles(valued, ["test_key"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    q = q.select("test_key", "median", (F.col("q1") - 1.5 * iqr).alias("lo"), (F.col("q3") + 1.5 * iqr).alias("hi"))
    joined = valued.join(q, "test_key")
    stats = joined.groupBy("test_key").agg(
        F.avg("value").alias("mean"), F.first("median").alias("median"),
        F.stddev_samp("value").alias("std"), F.count("value").alias("count"),
        F.count_if((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).alias("out_of_range_count"))
    stat_rows = stats.select(F.lit("stat").alias("record_type"), F.col("test_key").alias("test_name"),
                             F.lit(None).cast("string").alias("period"), "mean", "median", "std", "count",
                             "out_of_range_count")
    name = F.lower(F.col("test_name"))
    token = F.explode(F.array(*[F.when(name.contains(t), F.lit(t)) for t in TREND_TOKENS]))
    trend = (rows.where(F.col("collected_at").isNotNull())
             .select(token.alias("token"), month_period("collected_at").alias("period"), "value")
             .where(F.col("token").isNotNull())
             .groupBy("token", "period").agg(F.avg("value").alias("mean"))
             .where(F.col("mean").isNotNull()))
    trend_rows = trend.select(F.lit("trend").alias("record_type"), F.col("token").alias("test_name"), "period",
                              "mean", F.lit(None).cast("double").alias("median"),
                              F.lit(None).cast("double").alias("std"), F.lit(None).cast("long").alias("count"),
                              F.lit(None).cast("long").alias("out_of_range_count"))
    return stat_rows.unionByName(trend_rows)


def lab_outliers_by_site(labs: DataFrame) -> DataFrame:
    """Share of interquartile outliers per performing lab and test (newest snapshot)."""
    rows = lab_rows(latest(labs)).select("ingest_date", "test_key", "value", clean_text("site_name").alias("site"))
    agg = flag_outliers(rows, ["ingest_date"]).groupBy("site", "test_key").agg(
        F.count(F.lit(1)).alias("results"), F.count("value").alias("valued"),
        F.count_if("is_outlier").alias("outliers"))
    return agg.select(F.col("site").alias("site_name"), "test_key", "results", "valued", "outliers",
                      F.try_divide(100.0 * F.col("outliers"), F.col("valued")).alias("outlier_pct"))


def approx_lab_quantiles(labs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and median per test from one streaming-summary pass (rank error <= n / accuracy)."""
    rows = latest(labs).where(F.col("test_name").isNotNull()).select(
        slug("test_name", "unknown").alias("test_key"), nan_to_null("test_value").alias("v"))
    agg = rows.where(F.col("v").isNotNull()).groupBy("test_key").agg(
        F.count("v").alias("n"), F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.select("test_key", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"))


def equal_bins(values: DataFrame, by: list[str], value: str, bins: int = 20) -> DataFrame:
    """Histogram in ``bins`` equal-width bins between each group's min and max.

    A group whose values are all equal is widened by 0.5 on each side; the
    last bin is closed.  Empty bins are present with count 0.
    """
    v = F.col(value)
    rng = values.groupBy(*by).agg(F.min(v).alias("_min"), F.max(v).alias("_max"))
    rng = rng.select(*by,
                     F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                     F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    if by:
        joined = values.join(rng, by)
    else:
        # A single global range: read its one row and bin with literals.
        row = rng.first()
        if row is None or row["lo"] is None:
            return values.sparkSession.createDataFrame(
                [], "bin int, bin_low double, bin_high double, count bigint")
        rng = rng.select(F.lit(row["lo"]).alias("lo"), F.lit(row["hi"]).alias("hi"), F.lit(row["w"]).alias("w"))
        joined = values.select(v, F.lit(row["lo"]).alias("lo"), F.lit(row["w"]).alias("w"))
    b = F.least(F.floor((v - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins))
    counts = joined.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*by, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, by + ["bin"], "left")
    return out.select(*by, "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
                      F.when(F.col("bin") == bins, F.col("lo") + bins * F.col("w"))
                      .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def lab_histograms(labs: DataFrame) -> DataFrame:
    rows = lab_rows(latest(labs)).where(F.col("value").isNotNull())
    name = F.lower(F.col("test_name"))
    token = F.explode(F.array(*[F.when(name.contains(t), F.lit(t)) for t in TREND_TOKENS]))
    tokens = stored(rows.select(token.alias("test"), "value").where(F.col("test").isNotNull()), "lab-rows")
    hist = equal_bins(tokens, ["test"], "value")
    ref = F.create_map(*[x for t, (lo, hi) in REFERENCE_RANGES.items() for x in (F.lit(t), F.array(F.lit(lo), F.lit(hi)))])
    return hist.select("test", F.col("bin").cast("int").alias("bin"), "bin_low", "bin_high", "count",
                       ref[F.col("test")][0].alias("ref_low"), ref[F.col("test")][1].alias("ref_high"))


# Expected results in DuckDB SQL.
LAB_TEST_SLUGS_SQL = f"""
SELECT test_name, {S.slug('test_name')} AS test_key, count(*) AS row_count FROM lab_results GROUP BY test_name
"""

_FLAG_ROWS = f"""
rows AS (SELECT *, {S.slug('test_name')} AS test_key, {S.nan_null('test_value')} AS value
         FROM (SELECT DISTINCT * FROM lab_results)),
fences AS (SELECT ingest_date, test_key, q[1] AS q1, q[2] AS q3,
                  q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence
           FROM (SELECT ingest_date, test_key, quantile_cont(value, [0.25, 0.75]) AS q
                 FROM rows WHERE value IS NOT NULL GROUP BY ALL)),
flagged AS (SELECT r.*, f.q1, f.q3, f.lower_fence, f.upper_fence,
                   coalesce(r.value < f.lower_fence OR r.value > f.upper_fence, false) AS is_outlier
            FROM rows r LEFT JOIN fences f
              ON r.ingest_date = f.ingest_date AND r.test_key = f.test_key AND r.value IS NOT NULL)
"""

LAB_OUTLIER_FLAGS_SQL = f"""
WITH {_FLAG_ROWS}
SELECT lab_result_id, ingest_date, _source_file, patient_id, test_key, value, q1, q3, lower_fence, upper_fence,
       is_outlier FROM flagged
"""

LABS_PER_PATIENT_SQL = f"""
WITH {_FLAG_ROWS},
p AS (SELECT *, {S.clean('patient_id')} AS pid, {S.ts('collection_date')} AS coll FROM flagged),
a AS (SELECT ingest_date, pid, count(*) AS labs_count, count(*) FILTER (WHERE is_outlier) AS abnormal_lab_count
      FROM p WHERE pid IS NOT NULL GROUP BY ALL),
l AS (SELECT * FROM (SELECT ingest_date, pid, coll, value, {S.trim('test_name')} AS test,
                            row_number() OVER (PARTITION BY ingest_date, pid
                                               ORDER BY coll DESC NULLS LAST, lab_result_id DESC,
                                                        value DESC NULLS LAST, test DESC NULLS LAST) AS r
                     FROM p WHERE pid IS NOT NULL) WHERE r = 1)
SELECT a.ingest_date, a.pid AS patient_id, labs_count, l.coll AS latest_lab_date, l.value AS latest_lab_value,
       l.test AS latest_lab_test, abnormal_lab_count
FROM a JOIN l USING (ingest_date, pid)
"""

LATEST_LAB_PER_PATIENT_SQL = f"""
WITH p AS (SELECT ingest_date, {S.clean('patient_id')} AS pid, lab_result_id, {S.ts('collection_date')} AS coll,
                  {S.slug('test_name', None)} AS test_key, {S.nan_null('test_value')} AS v FROM lab_results)
SELECT ingest_date, patient_id, lab_result_id, collection_date, test_key, test_value FROM (
  SELECT ingest_date, pid AS patient_id, lab_result_id, coll AS collection_date, test_key, v AS test_value,
         row_number() OVER (PARTITION BY ingest_date, pid ORDER BY coll DESC NULLS LAST, lab_result_id DESC,
                            v DESC NULLS LAST) AS r
  FROM p WHERE pid IS NOT NULL) WHERE r = 1
"""

LAB_STATISTICS_SQL = f"""
WITH rows AS (SELECT *, {S.slug('test_name')} AS test_key, {S.nan_null('test_value')} AS value,
                     {S.ts('collection_date')} AS coll
              FROM (SELECT DISTINCT * FROM {S.latest('lab_results')}) WHERE test_name IS NOT NULL),
q AS (SELECT test_key, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM rows WHERE value IS NOT NULL GROUP BY ALL),
stat AS (SELECT 'stat' AS record_type, r.test_key AS test_name, NULL::VARCHAR AS period, avg(value) AS mean,
                median(value) AS median, stddev_samp(value) AS std, count(value) AS count,
                count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
                  AS out_of_range_count
         FROM rows r JOIN q USING (test_key) WHERE value IS NOT NULL GROUP BY r.test_key),
tok AS (SELECT 'hba1c' AS token UNION ALL SELECT 'creatinine'),
trend AS (SELECT 'trend' AS record_type, token AS test_name, strftime(coll, '%Y-%m') AS period, avg(value) AS mean,
                 NULL::DOUBLE AS median, NULL::DOUBLE AS std, NULL::BIGINT AS count, NULL::BIGINT AS out_of_range_count
          FROM rows JOIN tok ON lower(test_name) LIKE '%' || token || '%'
          WHERE coll IS NOT NULL GROUP BY token, period HAVING avg(value) IS NOT NULL)
SELECT * FROM stat UNION ALL SELECT * FROM trend
"""

LAB_OUTLIERS_BY_SITE_SQL = f"""
WITH rows AS (SELECT *, {S.slug('test_name')} AS test_key, {S.nan_null('test_value')} AS value,
                     {S.clean('site_name')} AS site
              FROM (SELECT DISTINCT * FROM {S.latest('lab_results')})),
q AS (SELECT test_key, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM rows WHERE value IS NOT NULL AND test_key IS NOT NULL GROUP BY ALL)
SELECT site AS site_name, r.test_key, count(*) AS results, count(value) AS valued,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers,
       100.0 * count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
         / nullif(count(value), 0) AS outlier_pct
FROM rows r LEFT JOIN q USING (test_key) WHERE r.test_key IS NOT NULL GROUP BY site, r.test_key
"""

LAB_HISTOGRAMS_SQL = f"""
WITH tok AS (SELECT 'hba1c' AS test, 4.0::DOUBLE AS ref_low, 5.7::DOUBLE AS ref_high
             UNION ALL SELECT 'creatinine', 0.7::DOUBLE, 1.3::DOUBLE),
v AS (SELECT test, {S.nan_null('test_value')} AS value
      FROM (SELECT DISTINCT * FROM {S.latest('lab_results')}) JOIN tok ON lower(test_name) LIKE '%' || test || '%'),
r AS (SELECT test, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM v WHERE value IS NOT NULL GROUP BY test),
g AS (SELECT r.test, b.bin, lo, (hi - lo) / 20 AS w FROM r, range(1, 21) b(bin)),
c AS (SELECT v.test, least(floor((value - lo) / ((hi - lo) / 20))::INT + 1, 20) AS bin, count(*) AS n
      FROM v JOIN r USING (test) WHERE value IS NOT NULL GROUP BY ALL)
SELECT g.test, g.bin::INT AS bin, lo + (g.bin - 1) * w AS bin_low,
       CASE WHEN g.bin = 20 THEN lo + 20 * w ELSE lo + g.bin * w END AS bin_high,
       coalesce(c.n, 0) AS count, tok.ref_low, tok.ref_high
FROM g JOIN tok USING (test) LEFT JOIN c ON c.test = g.test AND c.bin = g.bin
"""
