"""Named jobs: each reads the landed tables under ``base_dir`` and returns a
lazy DataFrame.  These are the entry points a scheduler or notebook calls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import anomalies, cleaning, cohorts, facts, histories, lab_summaries, labs as lab_ops, marts
from carelake.operators import notes as note_ops, patients
from carelake.operators import profiles, quality, unified
from carelake.session import new_work_dir, stored
from carelake.sources import landing as land
from carelake.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# Patients -------------------------------------------------------------------

def flatten_beta_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return patients.flatten_beta(_t(spark, base_dir).beta_patients)


def clean_site_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return patients.clean_site_patients(t.alpha_patients, t.beta_patients)


def patient_match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return patients.patient_match_keys(t.alpha_patients, t.beta_patients)


def unify_site_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return patients.unify_site_patients(t.alpha_patients, t.beta_patients)


def cross_site_merge_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return patients.cross_site_merge_pairs(t.alpha_patients, t.beta_patients)


def upsert_current_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each snapshot merged into a stored table of current patients, oldest first."""
    t, table = _t(spark, base_dir), new_work_dir(spark, "current-patients")
    days = t.alpha_patients.select("ingest_date").union(t.beta_patients.select("ingest_date")).distinct()
    for day in sorted(r[0] for r in days.collect() if r[0]) or [""]:
        here = F.col("ingest_date") == day
        current = patients.merge_current_patients(t.alpha_patients.where(here), t.beta_patients.where(here), table)
    return current


# Cleaning -------------------------------------------------------------------

def clean_lab_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean(_t(spark, base_dir).lab_results, cleaning.LABS)


def clean_diagnoses(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean(_t(spark, base_dir).diagnoses, cleaning.DIAGNOSES)


def clean_medications(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean(_t(spark, base_dir).medications, cleaning.MEDICATIONS)


def clean_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean(_t(spark, base_dir).variants, cleaning.VARIANTS)


def clean_clinical_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean(_t(spark, base_dir).clinical_notes, cleaning.NOTES)


# Labs -----------------------------------------------------------------------

def lab_test_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_ops.lab_test_slugs(_t(spark, base_dir).lab_results)


def lab_outlier_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_ops.lab_outlier_flags(_t(spark, base_dir).lab_results)


def labs_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_ops.labs_per_patient(_t(spark, base_dir).lab_results)


def latest_lab_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_ops.latest_lab_per_patient(_t(spark, base_dir).lab_results)


def lab_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_ops.lab_statistics(_t(spark, base_dir).lab_results)


def lab_outliers_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_ops.lab_outliers_by_site(_t(spark, base_dir).lab_results)


def approx_lab_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_ops.approx_lab_quantiles(_t(spark, base_dir).lab_results)


def lab_trend_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.lab_trend_by_site(_t(spark, base_dir).lab_results)


def rolling_lab_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of each test over rolling years, read from stored monthly summaries."""
    sketches = lab_summaries.monthly_sketches(_t(spark, base_dir).lab_results)
    return lab_summaries.rolling_quantiles(stored(sketches, "lab-summaries"))


def lab_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_ops.lab_histograms(_t(spark, base_dir).lab_results)


# Facts ----------------------------------------------------------------------

def diagnoses_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.diagnoses_per_patient(_t(spark, base_dir).diagnoses)


def medications_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.medications_per_patient(_t(spark, base_dir).medications)


def variants_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.variants_per_patient(_t(spark, base_dir).variants)


def pathogenic_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.pathogenic_variants(_t(spark, base_dir).variants)


# Unified record and cohort ---------------------------------------------------

def _people(t: Tables) -> DataFrame:
    return patients.unify_site_patients(t.alpha_patients, t.beta_patients)


def _snapshot(t: Tables) -> str | None:
    """Newest snapshot of the patient extracts, which is the newest unified snapshot."""
    both = t.alpha_patients.select("ingest_date").unionByName(t.beta_patients.select("ingest_date"))
    return both.agg(F.max("ingest_date")).first()[0]


def _unified(t: Tables) -> DataFrame:
    return unified.build_unified_patients(t.alpha_patients, t.beta_patients, t.lab_results, t.diagnoses,
                                          t.medications, t.variants)


def build_unified_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return _unified(_t(spark, base_dir))


def high_risk_patient_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return unified.high_risk_patient_ids(t.lab_results, t.variants)


def high_risk_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    snapshot = _snapshot(t)
    return unified.high_risk_patients(unified.high_risk_patient_ids(t.lab_results, t.variants),
                                      unified.risk_records(_people(t), t.lab_results, t.variants, snapshot), snapshot)


def patient_fact_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cohorts.patient_fact_coverage(_people(t), {"lab": t.lab_results, "diagnosis": t.diagnoses,
                                                      "medication": t.medications, "variant": t.variants})


def variant_gene_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the members of each gene's cohort under the shared work folder, and counts them."""
    t = _t(spark, base_dir)
    path = new_work_dir(spark, "variant-gene-cohorts")
    cohorts.gene_cohort_members(_people(t), t.lab_results, t.variants, _snapshot(t)).write.parquet(path)
    return cohorts.variant_gene_cohorts(spark.read.parquet(path))


# Histories -------------------------------------------------------------------

def medication_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return histories.medication_episodes(_t(spark, base_dir).medications)


def lab_change_by_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return histories.lab_change_by_drug(histories.medication_episodes(t.medications), t.lab_results)


def patient_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return histories.patient_timeline(patients.patient_match_keys(t.alpha_patients, t.beta_patients),
                                      _facts(t) | {"notes": t.clinical_notes}, _snapshot(t))


def snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of all landed tables between snapshots; site B's patients are compared in flat columns."""
    t = _t(spark, base_dir)
    tables = _tables(t) | {"beta_patients": patients.flatten_beta(t.beta_patients)}
    return reduce(DataFrame.unionByName, [histories.snapshot_changes(df, name) for name, df in tables.items()])


def possible_duplicate_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return patients.possible_duplicate_patients(_people(t), _snapshot(t))


# Marts and charts --------------------------------------------------------------

def patient_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return marts.patient_summary(patients.unify_site_patients(t.alpha_patients, t.beta_patients),
                                 snapshot=_snapshot(t))


def diagnosis_chapters(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.diagnosis_chapters(_t(spark, base_dir).diagnoses)


def diagnosis_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.diagnosis_frequency(_t(spark, base_dir).diagnoses)


def approx_chapter_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.approx_chapter_patients(_t(spark, base_dir).diagnoses)


def variant_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.variant_hotspots(_t(spark, base_dir).variants)


def variant_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.variant_scatter(_t(spark, base_dir).variants)


def age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return marts.age_histogram(_people(t), snapshot=_snapshot(t))


def high_risk_split(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    people, snap = _people(t), _snapshot(t)
    known = people.where(F.col("patient_id").isNotNull()).withColumn("_people", F.lit(1))
    cohort = unified.high_risk_patient_ids(t.lab_results, t.variants).join(
        known.where(F.col("ingest_date") == snap).select("patient_id", "_people"), "patient_id", "left")
    return marts.high_risk_split(cohort, people, snap)


# Anomalies ---------------------------------------------------------------------

def _facts(t: Tables) -> dict[str, DataFrame]:
    return {"labs": t.lab_results, "diagnoses": t.diagnoses, "medications": t.medications,
            "variants": t.variants}


def _stored_people(t: Tables) -> DataFrame:
    """Ids and birth dates of the newest merged patients, written once for the rules that share them."""
    path = new_work_dir(t.spark, "people")
    _people(t).where(F.col("ingest_date") == _snapshot(t)).select("patient_id", "date_of_birth", "ingest_date").write.parquet(path)
    return t.spark.read.parquet(path)


def anomaly_impossible_age(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return anomalies.impossible_age(_people(t), snapshot=_snapshot(t))


def anomaly_missing_critical(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return anomalies.missing_critical(_people(t), snapshot=_snapshot(t))


def anomaly_extreme_lab(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies.extreme_lab(_t(spark, base_dir).lab_results)


def anomaly_duplicate_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies.duplicate_visit(_t(spark, base_dir).lab_results)


def anomaly_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return anomalies.orphans(_stored_people(t), _facts(t), snapshot=_snapshot(t))


def detect_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return anomalies.detect_anomalies(_stored_people(t), t.lab_results, _facts(t), snapshot=_snapshot(t))


# Profiles ----------------------------------------------------------------------

def profile_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.profile_notes(_t(spark, base_dir).clinical_notes)


def profile_diagnoses(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.profile_diagnoses(_t(spark, base_dir).diagnoses)


def profile_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.profile_variants(_t(spark, base_dir).variants)


def profile_labs(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.profile_labs(_t(spark, base_dir).lab_results)


def profile_medications(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.profile_medications(_t(spark, base_dir).medications)


def profile_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    typed_rows = cleaning.typed(patients.site_rows(t.alpha_patients, t.beta_patients), cleaning.PATIENTS)
    return profiles.profile_patients(typed_rows.dropDuplicates())


def profile_unified(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return profiles.profile_unified(_unified(t), snapshot=_snapshot(t))


# Notes -------------------------------------------------------------------------

def note_category_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return note_ops.note_category_labels(_t(spark, base_dir).clinical_notes)


def note_category_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return note_ops.note_category_agreement(_t(spark, base_dir).clinical_notes)


def note_category_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return note_ops.note_category_model(_t(spark, base_dir).clinical_notes, new_work_dir(spark, "note-model"))


def standardize_note_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return note_ops.standardize_note_category(_t(spark, base_dir).clinical_notes)


# Quality -----------------------------------------------------------------------

def _tables(t: Tables) -> dict[str, DataFrame]:
    return {"alpha_patients": t.alpha_patients, "beta_patients": t.beta_patients, "lab_results": t.lab_results,
            "diagnoses": t.diagnoses, "medications": t.medications, "variants": t.variants,
            "clinical_notes": t.clinical_notes}


def cleaning_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.cleaning_metrics(_tables(t), patients.unify_site_patients(t.alpha_patients, t.beta_patients))


def date_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.date_parse_failures(_tables(_t(spark, base_dir)))


def quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_profile(_tables(_t(spark, base_dir)))


def orphan_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.orphan_counts(_people(t), _facts(t))


def orphans_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.orphan_counts(_people(t), _facts(t), by_file=True)


def _run_date(landing: DataFrame):
    """Landing date of a run over these files: the day of the newest arrival."""
    return landing.agg(F.max(F.to_date("modification_time"))).first()[0]


def schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    files = _t(spark, base_dir).landing_files
    return land.schema_drift(files, _run_date(files))


def quality_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    people = patients.unify_site_patients(t.alpha_patients, t.beta_patients)
    metrics = quality.cleaning_metrics(_tables(t), people)
    orphans = quality.orphan_counts(people, _facts(t))
    drift = land.schema_drift(t.landing_files, _run_date(t.landing_files))
    return quality.quality_overview(metrics, orphans, drift)


def ingestion_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    files = _t(spark, base_dir).landing_files
    return land.ingestion_metrics(files, _run_date(files))


# Incoming files ----------------------------------------------------------------

def route_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return land.route_files(_t(spark, base_dir).landing_files)


def detect_file_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    return land.detect_file_encoding(_t(spark, base_dir).landing_files)


def parse_csv_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return land.parse_csv_extracts(_t(spark, base_dir).landing_files)


def parse_json_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return land.parse_json_extracts(_t(spark, base_dir).landing_files)


def normalize_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return land.normalize_column_names(_t(spark, base_dir).landing_files)


def landing_file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return land.landing_file_manifest(_t(spark, base_dir).landing_files)


def land_incoming_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands into a fresh raw zone under the shared work folder."""
    files = _t(spark, base_dir).landing_files
    return land.land_incoming_files(files, _run_date(files), new_work_dir(spark, "raw"))


def _refine_landed(spark: SparkSession, base_dir: str, datasets: tuple[str, ...]) -> dict[str, DataFrame]:
    """Lands all incoming files in a fresh lake and refines the given datasets there."""
    from carelake.plans import refining
    files, root = _t(spark, base_dir).landing_files, new_work_dir(spark, "lake")
    land.land_incoming_files(files, _run_date(files), f"{root}/raw")
    refining.refining_report(spark, files, root, datasets).write.mode("overwrite").json(f"{root}/logs/refining")
    return refining.refine_raw_zone(spark, root, datasets)


def refine_landed_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return _refine_landed(spark, base_dir, ("patients",))["patients"].drop("source_site", "ingest_date")


def refine_landed_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    from carelake.plans import refining
    return refining.typed_facts(_refine_landed(spark, base_dir, tuple(refining.FACT_ITEMS)))


def process_landed_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Takes all incoming files through a fresh lake, up to one record per person."""
    from carelake.plans import delivery
    files = _t(spark, base_dir).landing_files
    return delivery.process_delivery(files, _run_date(files), new_work_dir(spark, "lake"))


# The staged flow -----------------------------------------------------------------

def run_all_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs every stage into a fresh lake under the shared work folder."""
    from carelake.plans import stages
    return stages.run_all_stages(spark, base_dir, new_work_dir(spark, "lake"))


def publish_clinical_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the cleaned fact tables into a fresh lake, and tells what each snapshot holds."""
    from carelake.plans import stages
    t = _t(spark, base_dir)
    facts_by_name = {n: df for n, df in _tables(t).items() if not n.endswith("_patients")}
    return stages.published_snapshots(spark, stages.publish_facts(facts_by_name, new_work_dir(spark, "lake")))


def zone_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the zones from landing through unification, then lists their files."""
    from carelake.plans import stages
    root = new_work_dir(spark, "lake")
    stages.run_all_stages(spark, base_dir, root, stop="unification")
    return stages.zone_manifest(spark, root)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from carelake.plans import stages
    return stages.quality_report(spark, base_dir)
