"""Per-dataset cleaning: trim, null tokens, types, per-file fills, exact repeats.

Each dataset is described by a ``CleanSpec``.  Cleaning runs as one lazy plan:
typed columns, one grouped median pass per file (and test for labs) joined
back to the rows, constant fills, then exact-repeat removal within a file and
snapshot.  Fill counts are carried in a helper column so the cleaning report
is an aggregate of the same plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import sqltext as S

from carelake.functions.dates import parse_date, parse_timestamp
from carelake.functions.text import NULL_TOKENS, nan_to_null, slug, trim_ws, yes_no
from carelake.operators.quantiles import quantiles

FILE_KEYS = ("_source_file", "ingest_date")


@dataclass(frozen=True)
class CleanSpec:
    dataset: str
    output: tuple[str, ...]
    lower: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    booleans: tuple[str, ...] = ()
    unknown: tuple[str, ...] = ()
    median: tuple[str, ...] = ()
    false_fill: tuple[str, ...] = ()
    group_extra: tuple[str, ...] = ()
    derived: dict = field(default_factory=dict)


LABS = CleanSpec(
    dataset="labs",
    output=("lab_result_id", "patient_id", "test_name", "test_key", "test_value", "test_unit",
            "collection_date", "ordering_physician", "site_name", "_source_file", "ingest_date"),
    timestamps=("collection_date",),
    numbers=("test_value",),
    median=("test_value", "collection_date"),
    unknown=("test_unit", "ordering_physician", "site_name"),
    group_extra=("test_key",),
)

DIAGNOSES = CleanSpec(
    dataset="diagnoses",
    output=("diagnosis_id", "patient_id", "icd10_code", "description", "diagnosis_date",
            "diagnosing_physician", "is_primary", "severity", "status", "_source_file", "ingest_date"),
    lower=("severity", "status"),
    timestamps=("diagnosis_date",),
    booleans=("is_primary",),
    median=("diagnosis_date",),
    false_fill=("is_primary",),
    unknown=("icd10_code", "description", "diagnosing_physician", "severity", "status"),
)

MEDICATIONS = CleanSpec(
    dataset="medications",
    output=("medication_id", "patient_id", "medication_name", "dosage", "route", "frequency",
            "start_date", "end_date", "prescribing_physician", "status", "_source_file", "ingest_date"),
    lower=("status",),
    timestamps=("start_date", "end_date"),
    median=("start_date", "end_date"),
    unknown=("medication_name", "dosage", "route", "frequency", "prescribing_physician", "status"),
)

VARIANTS = CleanSpec(
    dataset="variants",
    output=("variant_id", "patient_id", "gene", "chromosome", "position", "ref_allele", "alt_allele",
            "variant_type", "allele_frequency", "read_depth", "clinical_significance", "sample_date",
            "sequencing_platform", "_source_file", "ingest_date"),
    timestamps=("sample_date",),
    numbers=("position", "allele_frequency", "read_depth"),
    median=("position", "allele_frequency", "read_depth", "sample_date"),
    unknown=("gene", "chromosome", "ref_allele", "alt_allele", "variant_type", "clinical_significance",
             "sequencing_platform"),
)

NOTES = CleanSpec(
    dataset="notes",
    output=("note_id", "patient_id", "note_category", "expected_category", "note_date", "author",
            "word_count", "is_addendum", "_source_file", "ingest_date"),
    lower=("note_category", "expected_category"),
    timestamps=("note_date",),
    numbers=("word_count",),
    booleans=("is_addendum",),
    median=("word_count", "note_date"),
    false_fill=("is_addendum",),
    unknown=("note_category", "expected_category", "author"),
)

PATIENTS = CleanSpec(
    dataset="patients",
    output=("source_site", "patient_id", "first_name", "last_name", "date_of_birth", "sex", "blood_group",
            "admission_dt", "discharge_dt", "site", "contact_phone", "contact_email", "_source_file",
            "ingest_date"),
    timestamps=("admission_dt", "discharge_dt"),
    dates=("date_of_birth",),
    median=("admission_dt", "discharge_dt"),
    unknown=("blood_group", "site", "contact_phone", "contact_email"),
)

SPECS = {s.dataset: s for s in (LABS, DIAGNOSES, MEDICATIONS, VARIANTS, NOTES, PATIENTS)}


def typed(df: DataFrame, spec: CleanSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns cleaned and typed, nothing filled yet; ``keep`` columns pass through.

    Runs as three projections (trim, null tokens, types) so each text is
    cleaned once and the generated code stays small.
    """
    texts = [c for c in spec.output if c not in FILE_KEYS and c != "test_key" and c not in spec.numbers]
    src = set(df.columns)
    first = []
    for c in spec.output:
        if c == "test_key":
            continue
        if c in texts:
            first.append(trim_ws(F.col(c).cast("string")).alias(c))
        elif c in src:
            first.append(F.col(c))
    stage = df.select(*first, *keep)
    stage = stage.select(*[(F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)).alias(c) if c in texts else F.col(c))
                           for c in stage.columns])
    cols = []
    for c in spec.output:
        if c in FILE_KEYS:
            cols.append(F.col(c))
        elif c == "test_key":
            cols.append(slug(F.col("test_name"), "unknown").alias(c))
        elif c in spec.numbers:
            cols.append(nan_to_null(F.col(c).cast("double")).alias(c))
        elif c in spec.timestamps:
            cols.append(parse_timestamp(c, cleaned=True).alias(c))
        elif c in spec.dates:
            cols.append(parse_date(c, cleaned=True).alias(c))
        elif c in spec.booleans:
            cols.append(yes_no(c).alias(c))
        elif c in spec.lower:
            cols.append(F.lower(c).alias(c))
        else:
            cols.append(F.col(c))
    return stage.select(*cols, *keep)


def _as_number(c: str, spec: CleanSpec):
    if c in spec.timestamps:
        return F.unix_micros(F.col(c)).cast("double")
    return F.col(c)


def fill(clean: DataFrame, spec: CleanSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the per-file fills; adds ``_nulls_filled`` (cells filled in the row)."""
    by = list(FILE_KEYS) + list(spec.group_extra)
    out = clean
    if spec.median:
        long = clean.select(*by, F.explode(F.array(*[
            F.struct(F.lit(c).alias("_col"), _as_number(c, spec).alias("_val")) for c in spec.median
        ])).alias("_m")).select(*by, "_m._col", "_m._val")
        med = quantiles(long, by + ["_col"], "_val", {"_median": 0.5})
        wide = (med.groupBy(*by).pivot("_col", list(spec.median))
                .agg(F.first("_median")))
        wide = wide.select(*by, *[F.col(c).alias(f"_med_{c}") for c in spec.median])
        out = out.join(wide, by, "left")
    filled_flags = []
    cols = []
    for c in spec.output:
        if c in spec.median:
            m = F.col(f"_med_{c}")
            if c in spec.timestamps:
                m = F.timestamp_micros(F.round(m).cast("long"))
            e = F.coalesce(F.col(c), m)
        elif c in spec.false_fill:
            e = F.coalesce(F.col(c), F.lit(False))
        elif c in spec.unknown:
            e = F.coalesce(F.col(c), F.lit("unknown"))
        else:
            cols.append(F.col(c))
            continue
        filled_flags.append((F.col(c).isNull() & e.isNotNull()).cast("int"))
        cols.append(e.alias(c))
    n_filled = sum(filled_flags[1:], filled_flags[0]) if filled_flags else F.lit(0)
    return out.select(*cols, *keep, n_filled.alias("_nulls_filled"))


def clean(df: DataFrame, spec: CleanSpec) -> DataFrame:
    """Cleaned dataset: filled, with exact repeats within a file and snapshot removed."""
    return fill(typed(df, spec), spec).drop("_nulls_filled").dropDuplicates()


def cleaning_report(df: DataFrame, spec: CleanSpec, dataset: str | None = None) -> DataFrame:
    """Rows in and out, nulls filled and repeats removed per file and snapshot.

    ``dataset`` names the rows; by default it is the ``_dataset`` lineage value.
    """
    filled = fill(typed(df, spec), spec)
    # One pass: exact repeats are counted per distinct row, and files are summed from those. With
    # numbers alone to aggregate, Spark does it by hashing; a text among them would have all rows sorted.
    distinct = filled.groupBy(*spec.output).agg(F.count(F.lit(1)).alias("_rows"), F.sum("_nulls_filled").alias("_filled"))
    files = distinct.groupBy(*FILE_KEYS).agg(F.sum("_rows").alias("rows_in"), F.count(F.lit(1)).alias("rows_out"),
                                             F.sum("_filled").alias("nulls_handled"))
    if dataset:
        files = files.withColumn("dataset", F.lit(dataset))
    else:
        names = df.select(*[F.col(c).alias(f"_of{c}") for c in FILE_KEYS], "_dataset").distinct().groupBy(*[f"_of{c}" for c in FILE_KEYS]).agg(
            F.min("_dataset").alias("dataset"))
        files = files.join(names, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in FILE_KEYS]))
    return (files.select("dataset", *FILE_KEYS, "rows_in", "rows_out",
                    (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"),
                    F.col("nulls_handled").cast("long").alias("nulls_handled"),
                    F.lit(0).alias("encoding_fixed")))


# Expected result of cleaning lab results in DuckDB SQL.
CLEAN_LAB_RESULTS_SQL = f"""
WITH t AS (SELECT {S.clean('lab_result_id')} AS lab_result_id, {S.clean('patient_id')} AS patient_id,
                  {S.clean('test_name')} AS test_name, {S.slug(S.clean('test_name'))} AS test_key,
                  {S.nan_null('test_value')} AS test_value, {S.clean('test_unit')} AS test_unit,
                  {S.ts('collection_date')} AS collection_date, {S.clean('ordering_physician')} AS ordering_physician,
                  {S.clean('site_name')} AS site_name, _source_file, ingest_date FROM lab_results),
m AS (SELECT _source_file, ingest_date, test_key, quantile_cont(test_value, 0.5) AS mv,
             quantile_cont(epoch_us(collection_date), 0.5) AS mc FROM t GROUP BY ALL)
SELECT DISTINCT lab_result_id, patient_id, test_name, t.test_key, coalesce(test_value, mv) AS test_value,
       coalesce(test_unit, 'unknown') AS test_unit,
       coalesce(collection_date, make_timestamp(round(mc)::BIGINT)) AS collection_date,
       coalesce(ordering_physician, 'unknown') AS ordering_physician, coalesce(site_name, 'unknown') AS site_name,
       t._source_file, t.ingest_date
FROM t JOIN m ON t._source_file = m._source_file AND t.ingest_date = m.ingest_date AND t.test_key = m.test_key
"""


def clean_sql(table: str, spec: CleanSpec) -> str:
    """DuckDB SQL stating what ``clean`` returns for ``table`` under ``spec``."""
    exprs = []
    for c in spec.output:
        if c in FILE_KEYS:
            e = c
        elif c == "test_key":
            e = S.slug(S.clean("test_name"))
        elif c in spec.numbers:
            e = S.nan_null(f"{c}::DOUBLE")
        elif c in spec.timestamps:
            e = S.ts(c)
        elif c in spec.dates:
            e = f"{S.ts(c)}::DATE"
        elif c in spec.booleans:
            e = S.yes_no(S.clean(c))
        elif c in spec.lower:
            e = f"lower({S.clean(c)})"
        else:
            e = S.clean(c)
        exprs.append(f"{e} AS {c}")
    keys = list(FILE_KEYS) + list(spec.group_extra)
    meds = [f"quantile_cont({'epoch_us(' + c + ')' if c in spec.timestamps else c}, 0.5) AS m_{c}"
            for c in spec.median]
    outs = []
    for c in spec.output:
        if c in spec.median:
            m = f"make_timestamp(round(m_{c})::BIGINT)" if c in spec.timestamps else f"m_{c}"
            outs.append(f"coalesce(t.{c}, {m}) AS {c}")
        elif c in spec.false_fill:
            outs.append(f"coalesce(t.{c}, false) AS {c}")
        elif c in spec.unknown:
            outs.append(f"coalesce(t.{c}, 'unknown') AS {c}")
        else:
            outs.append(f"t.{c}")
    join = " AND ".join(f"t.{k} = m.{k}" for k in keys)
    med_cte = (f", m AS (SELECT {', '.join(keys)}, {', '.join(meds)} FROM t GROUP BY ALL)" if meds else "")
    frm = f"t JOIN m ON {join}" if meds else "t"
    return (f"WITH t AS (SELECT {', '.join(exprs)} FROM {table}){med_cte}\n"
            f"SELECT DISTINCT {', '.join(outs)} FROM {frm}")


CLEAN_DIAGNOSES_SQL = clean_sql("diagnoses", DIAGNOSES)
CLEAN_MEDICATIONS_SQL = clean_sql("medications", MEDICATIONS)
CLEAN_VARIANTS_SQL = clean_sql("variants", VARIANTS)
CLEAN_CLINICAL_NOTES_SQL = clean_sql("clinical_notes", NOTES)
