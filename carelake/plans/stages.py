"""The staged flow: landing, cleaning, unification, marts, anomalies,
quality report and chart data, each writing its zone of the lake.

Stages run in order and can be started or stopped at a named stage; those after
unification read the merged patients that it wrote.  Every table is written with dynamic partition overwrite, so re-running a stage
replaces only the snapshots it processed.
"""

from __future__ import annotations

import os
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.codes import note_category_rule
from carelake.operators import anomalies, cleaning, marts, patients, profiles, quality, unified
from carelake.operators import labs as lab_ops
from carelake.operators.histories import EVENT_TIMES
from carelake.session import ship_code, stored
from carelake.sources import extracts as X
from carelake.sources import landing as land
from carelake.sources.tables import Tables

STAGES = ("landing", "cleaning", "unification", "marts", "anomalies", "quality", "charts")


def _write(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("ingest_date",)) -> str:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path


def write_snapshot_table(df: DataFrame, root: str, name: str, snapshot: str) -> str:
    """A consumption table under its snapshot; written with its schema even when empty."""
    df.drop("ingest_date").write.mode("overwrite").parquet(os.path.join(root, "consumption", name, f"ingest_date={snapshot}"))
    return os.path.join(root, "consumption", name)


def write_whole_snapshots(df: DataFrame, path: str, snapshots: list[str], partition_by: str | None = None) -> str:
    """Replaces each snapshot as a whole, so that a value of ``partition_by`` that is gone leaves no rows behind."""
    for snapshot in snapshots:
        (df.where(F.col("ingest_date") == snapshot).drop("ingest_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(*([partition_by] if partition_by else []))
         .parquet(f"{path}/ingest_date={snapshot}"))
    return path


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of the lake; its snapshot is text again, as in the landed tables."""
    return spark.read.parquet(path).withColumn("ingest_date", F.col("ingest_date").cast("string"))


def write_report(df: DataFrame, path: str, dataset: str, source: DataFrame) -> str:
    """A profile as JSON lines, each with the size, newest arrival and newest file of its source."""
    rows, generated, source_file = source.agg(F.count("*"), F.max("_ingestion_time"),
                                              F.max_by("_source_file", F.struct("_ingestion_time", "_source_file"))).first()
    meta = F.struct(F.lit(dataset).alias("dataset"), F.lit(rows).cast("long").alias("row_count"),
                    F.lit(str(generated) if generated else "unknown").alias("generated"),
                    F.lit(source_file).alias("source_file"))
    df.withColumn("_metadata", meta).repartition(1).write.mode("overwrite").json(path)
    return path


def publish_facts(tables: dict[str, DataFrame], lake_root: str) -> dict[str, str]:
    """Writes each cleaned fact table to the consumption zone and returns the paths by dataset.

    ``tables``: landed tables by name. Snapshots that the tables hold are replaced, others stay.
    """
    paths = {}
    for name, df in tables.items():
        spec = quality.CLEAN_SPECS[name]
        rows = cleaning.clean(df, spec)
        if spec is cleaning.NOTES:
            rows = rows.withColumn("standard_category", note_category_rule("note_category"))
        paths[spec.dataset] = _write(rows, os.path.join(lake_root, "consumption", f"{spec.dataset}_transformed"))
    return paths


def published_snapshots(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows, patients and first and last event of each snapshot of the published fact tables."""
    parts = [read_zone_table(spark, path).groupBy(F.lit(dataset).alias("dataset"), "ingest_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("patient_id").alias("patients"),
        F.min(EVENT_TIMES[dataset]).alias("first_event"), F.max(EVENT_TIMES[dataset]).alias("last_event"))
        for dataset, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def run_all_stages(spark: SparkSession, base_dir: str, lake_root: str, start: str | None = None,
                   stop: str | None = None, run_date=None) -> DataFrame:
    """Run the stages from ``start`` to ``stop`` (inclusive) and return one row
    per table written: (stage, table_name, path, rows)."""
    t = Tables(spark, base_dir)
    first = STAGES.index(start) if start else 0
    last = STAGES.index(stop) if stop else len(STAGES) - 1
    todo = STAGES[first:last + 1]
    written: list[tuple[str, str, str, DataFrame]] = []

    def out(stage, name, df, path):
        written.append((stage, name, path, df))

    snap_people = (t.alpha_patients.select("ingest_date").unionByName(t.beta_patients.select("ingest_date"))
                   .agg(F.max("ingest_date")).first()[0])
    people = patients.unify_site_patients(t.alpha_patients, t.beta_patients)
    uni = unified.build_unified_patients(t.alpha_patients, t.beta_patients, t.lab_results, t.diagnoses,
                                         t.medications, t.variants)
    facts = {"labs": t.lab_results, "diagnoses": t.diagnoses, "medications": t.medications,
             "variants": t.variants}
    if "landing" in todo:
        files = t.landing_files
        day = run_date or files.agg(F.max(F.to_date("modification_time"))).first()[0]
        report = land.land_incoming_files(files, day, os.path.join(lake_root, "raw"))
        out("landing", "landing_report", report, os.path.join(lake_root, "raw"))
        log = spark.read.parquet(os.path.join(lake_root, "raw", land.METRICS)).withColumnRenamed("logged_at", "run_time")
        log.coalesce(1).write.mode("overwrite").json(os.path.join(lake_root, "logs", "ingestion"))
    metrics = None
    if "cleaning" in todo:
        refined = os.path.join(lake_root, "refined")
        for name, spec in quality.CLEAN_SPECS.items():
            df = cleaning.clean(getattr(t, name), spec)
            path = os.path.join(refined, spec.dataset)
            if spec is cleaning.LABS:
                days = [r[0] for r in t.lab_results.select("ingest_date").distinct().collect()]
                write_whole_snapshots(df, path, days, "test_key")
            else:
                _write(df, path)
            out("cleaning", spec.dataset, df, path)
        site = patients.clean_site_patients(t.alpha_patients, t.beta_patients)
        out("cleaning", "patients", site, _write(site, os.path.join(refined, "patients")))
        # Written once: the totals, the log and the quality report read it, and each would clean all tables anew.
        metrics = stored(quality.cleaning_metrics({n: getattr(t, n) for n in quality.DATE_COLUMNS}, people), "cleaning-metrics")
        totals = metrics.rollup("dataset").agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_out").alias("rows_out"),
                                               F.sum("duplicates_removed").alias("duplicates_removed"),
                                               F.sum("nulls_handled").alias("nulls_handled"))
        totals.coalesce(1).write.mode("overwrite").json(os.path.join(lake_root, "logs", "cleaning_totals"))
        out("cleaning", "cleaning_metrics", metrics, _write(metrics, os.path.join(lake_root, "logs", "cleaning")))
    if "unification" in todo:
        cons = os.path.join(lake_root, "consumption")
        out("unification", "patients_unified", people, _write(people, os.path.join(cons, "patients_unified")))
        out("unification", "patients_unified_analytics", uni,
            _write(uni, os.path.join(cons, "patients_unified_analytics")))
    if last > STAGES.index("unification"):
        people, uni = (read_zone_table(spark, os.path.join(lake_root, "consumption", name))
                       for name in ("patients_unified", "patients_unified_analytics"))
    if "marts" in todo:
        snap = snap_people
        cohort = unified.high_risk_patients(unified.high_risk_patient_ids(t.lab_results, t.variants), uni, snap)
        labs_snap = t.lab_results.agg(F.max("ingest_date")).first()[0]
        for name, df, s in [
            ("patient_summary", marts.patient_summary(people, snapshot=snap), snap),
            ("lab_statistics", lab_ops.lab_statistics(t.lab_results), labs_snap),
            ("diagnosis_frequency", marts.diagnosis_frequency(t.diagnoses),
             t.diagnoses.agg(F.max("ingest_date")).first()[0]),
            ("variant_hotspots", marts.variant_hotspots(t.variants), t.variants.agg(F.max("ingest_date")).first()[0]),
            ("high_risk_patients", cohort, snap),
        ]:
            out("marts", name, df, write_snapshot_table(df, lake_root, name, s))
        reports = os.path.join(lake_root, "reports")
        both_sites = t.alpha_patients.select("_ingestion_time", "_source_file").unionByName(
            t.beta_patients.select("_ingestion_time", "_source_file"))
        site_people = cleaning.typed(patients.site_rows(t.alpha_patients, t.beta_patients), cleaning.PATIENTS)
        for name, df, src in [("notes", profiles.profile_notes(t.clinical_notes), t.clinical_notes),
                              ("diagnoses", profiles.profile_diagnoses(t.diagnoses), t.diagnoses),
                              ("variants", profiles.profile_variants(t.variants), t.variants),
                              ("labs", profiles.profile_labs(t.lab_results), t.lab_results),
                              ("medications", profiles.profile_medications(t.medications), t.medications),
                              ("patients", profiles.profile_patients(site_people.dropDuplicates()), both_sites),
                              ("unified", profiles.profile_unified(uni, snapshot=snap), both_sites)]:
            out("marts", f"profile_{name}", df, write_report(df, os.path.join(reports, name), name, src))
    if "anomalies" in todo:
        table = anomalies.detect_anomalies(people, t.lab_results, facts, snapshot=snap_people)
        out("anomalies", "anomaly_detection", table,
            write_snapshot_table(table, lake_root, "anomaly_detection", snap_people))
    if "quality" in todo:
        rep = quality_report(spark, base_dir, people, metrics)
        out("quality", "quality_report", rep, _write(rep, os.path.join(lake_root, "logs", "quality"), ("section",)))
    if "charts" in todo:
        charts = os.path.join(lake_root, "charts")
        cohort = unified.high_risk_patients(unified.high_risk_patient_ids(t.lab_results, t.variants), uni,
                                            snap_people)
        for name, df in [("age_histogram", marts.age_histogram(people, snapshot=snap_people)),
                         ("lab_histograms", lab_ops.lab_histograms(t.lab_results)),
                         ("variant_scatter", marts.variant_scatter(t.variants)),
                         ("high_risk_split", marts.high_risk_split(cohort, uni, snap_people))]:
            df.write.mode("overwrite").parquet(os.path.join(charts, name))
            out("charts", name, df, os.path.join(charts, name))
    # Rows are counted from what was written (Parquet answers from its
    # footers) rather than by running each plan again.
    records = []
    for stage, name, path, df in written:
        if name == "landing_report":
            n = df.count()
        elif stage == "marts" and name.startswith("profile_"):
            n = spark.read.json(path).count()
        else:
            n = spark.read.parquet(path).count()
        records.append((stage, name, path, n))
    pdf = pd.DataFrame(records, columns=["stage", "table_name", "path", "rows"])
    return spark.createDataFrame(pdf, "stage string, table_name string, path string, rows long")


def quality_report(spark: SparkSession, base_dir: str, people: DataFrame | None = None,
                   metrics: DataFrame | None = None) -> DataFrame:
    """The data-quality report as long rows (section, dataset, source_file,
    ingest_date, metric, column_name, value, generated).

    ``people``, ``metrics``: the merged patients and the cleaning metrics, if they are at hand already."""
    t = Tables(spark, base_dir)
    tables = {n: getattr(t, n) for n in quality.DATE_COLUMNS}
    if people is None:
        # Three reports need them, for nothing but their ids.
        people = stored(patients.unify_site_patients(t.alpha_patients, t.beta_patients).select("ingest_date", "patient_id"), "patient-ids")
    facts = {"labs": t.lab_results, "diagnoses": t.diagnoses, "medications": t.medications,
             "variants": t.variants}
    files = t.landing_files
    day = files.agg(F.max(F.to_date("modification_time"))).first()[0]
    generated = files.agg(F.max("modification_time")).first()[0]
    cols = ["section", "dataset", "source_file", "ingest_date", "metric", "column_name", "value"]
    planned = land.plan_landing(files, day)
    ing = land.ingestion_metrics(files, day, planned).select(
        F.lit("ingestion").alias("section"), "dataset", F.lit(None).cast("string").alias("source_file"),
        F.lit(str(day)).alias("ingest_date"), "metric", "column_name", F.col("value").cast("double"))
    met = metrics if metrics is not None else quality.cleaning_metrics(tables, people)
    orph = quality.orphan_counts(people, facts, by_file=True)
    met = met.join(orph.withColumnRenamed("orphan_ids", "orphan_ids_by_source"),
                   ["dataset", "_source_file", "ingest_date"], "left") \
        .withColumn("orphan_ids_by_source", F.coalesce("orphan_ids_by_source", F.lit(0)))
    metric_names = ["rows_in", "rows_out", "duplicates_removed", "nulls_handled", "encoding_fixed",
                    "orphan_ids_by_source"]
    cleaning_rows = met.select(F.lit("cleaning").alias("section"), "dataset", F.col("_source_file").alias("source_file"),
                               "ingest_date", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                                           F.col(m).cast("double").alias("value"))
                                                                  for m in metric_names])).alias("m")) \
        .select("section", "dataset", "source_file", "ingest_date", "m.metric",
                F.lit(None).cast("string").alias("column_name"), "m.value")
    prof = quality.quality_profile(tables).select(
        F.lit("file_profile").alias("section"), F.col("table_name").alias("dataset"),
        F.col("_source_file").alias("source_file"), "ingest_date", "metric", "column_name",
        F.col("value").cast("double"))
    drift = land.schema_drift(files, day, planned).select(
        F.lit("schema_drift").alias("section"), "dataset", F.col("path").alias("source_file"),
        F.lit(str(day)).alias("ingest_date"), F.lit("columns_differing").alias("metric"),
        F.concat_ws(",", F.array_union("only_in_base", "only_in_other")).alias("column_name"),
        (F.size("only_in_base") + F.size("only_in_other")).cast("double").alias("value"))
    orphans = quality.orphan_counts(people, facts).select(
        F.lit("orphans").alias("section"), "dataset", F.lit(None).cast("string").alias("source_file"),
        "ingest_date", F.lit("orphan_ids").alias("metric"), F.lit(None).cast("string").alias("column_name"),
        F.col("orphan_ids").cast("double").alias("value"))
    out = ing.select(*cols)
    for part in (cleaning_rows, prof, drift, orphans):
        out = out.unionByName(part.select(*cols))
    return out.withColumn("generated", F.lit(generated).cast("timestamp"))


def _manifest_rows(batches):
    for pdf in batches:
        rows, schemas = [], []
        for path, content in zip(pdf["path"], pdf.pop("content")):
            count, schema = None, None
            if path.endswith(".parquet"):
                try:
                    count, columns = X.parquet_footer(content)
                    schema = [{"name": f.name, "dtype": str(f.type)} for f in columns]
                except Exception:
                    pass
            rows.append(count)
            schemas.append(schema)
        yield pdf.assign(row_count=pd.array(rows, dtype="Int64"), schema=schemas)


def zone_manifest(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every data file of the raw, refined and consumption zones: relative
    path, modification time, SHA-256, and Parquet row count and schema.

    The zones may lie in any store that Spark reads; a missing zone is an error."""
    ship_code()
    parts = []
    for zone in ("raw", "refined", "consumption"):
        path = os.path.join(lake_root, zone)
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(path))
        parts.append(files.withColumn("zone", F.lit(zone)))
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    # Each file is read once, where it is hashed; its content goes nowhere else.
    listed = files.select("zone", "path", F.unix_micros("modificationTime").alias("modified"), "length", F.sha2("content", 256).alias("sha256"), "content") \
        .mapInPandas(_manifest_rows, "zone string, path string, modified long, length long, sha256 string, "
                                     "row_count long, schema array<struct<name:string,dtype:string>>")
    rel = F.concat_ws("/", "zone", F.element_at(F.split("path", F.concat(F.lit("/"), "zone", F.lit("/"))), -1))
    return listed.select("zone", rel.alias("path"), F.timestamp_micros("modified").alias("modification_time"), "length", "sha256",
                                          "row_count", "schema").orderBy("path")
