"""Patient extracts: flattening, cleaning, cross-site matching and merging.

Winner selection everywhere is a grouped ``min`` over an ordering struct, an
aggregate Spark combines on the map side, so a person or id with very many
rows never has to meet in one task in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import sqltext as S

from carelake.operators.cleaning import PATIENTS, fill, typed
from carelake.session import stored
from carelake.sources.tables import read_written

FLAT_COLUMNS = ("patient_id", "first_name", "last_name", "date_of_birth", "sex", "blood_group",
                "admission_dt", "discharge_dt", "site", "contact_phone", "contact_email")

# Nested site B fields and their flat site A names.
BETA_MAPPING = (
    ("patient_id", "patient_id"),
    ("name.given", "first_name"),
    ("name.family", "last_name"),
    ("birthdate", "date_of_birth"),
    ("gender", "sex"),
    ("bloodtype", "blood_group"),
    ("encounter.admissiondate", "admission_dt"),
    ("encounter.dischargedate", "discharge_dt"),
    ("encounter.facility", "site"),
    ("contact.phone", "contact_phone"),
    ("contact.email", "contact_email"),
)

# Columns scored for completeness when choosing a person's record.
COMPLETENESS = ("patient_id", "first_name", "last_name", "date_of_birth", "sex", "blood_group",
                "admission_dt", "discharge_dt", "contact_phone", "contact_email", "site")

UNIFIED_COLUMNS = ("patient_id", "source_site", "first_name", "last_name", "date_of_birth", "sex",
                   "blood_group", "site")


def flatten_beta(beta: DataFrame, lineage: tuple[str, ...] = ("_source_file", "ingest_date")) -> DataFrame:
    """Site B rows in site A's flat columns; values copied unchanged."""
    cols = [F.col(src).alias(dst) for src, dst in BETA_MAPPING]
    return beta.select(*cols, *lineage)


def site_rows(alpha: DataFrame, beta: DataFrame,
              lineage: tuple[str, ...] = ("_source_file", "_ingestion_time", "ingest_date")) -> DataFrame:
    """Both sites' raw rows in one shape, tagged with ``source_site``."""
    a = alpha.select(F.lit("alpha").alias("source_site"), *FLAT_COLUMNS, *lineage)
    b = flatten_beta(beta, lineage).select(F.lit("beta").alias("source_site"), *FLAT_COLUMNS, *lineage)
    return a.unionByName(b)


def clean_site_patients(alpha: DataFrame, beta: DataFrame) -> DataFrame:
    spec = PATIENTS
    return fill(typed(site_rows(alpha, beta), spec), spec).drop("_nulls_filled").dropDuplicates()


def match_key(first: Column, last: Column, dob: Column, sex: Column, patient_id: Column) -> Column:
    """Cross-site person key ``first|last|dob|sex``, else ``id:<patient_id>``.

    Inputs are typed columns: texts trimmed with null tokens removed, ``dob``
    a parsed date.
    """
    f = F.lower(first)
    la = F.lower(last)
    d = F.date_format(dob, "yyyy-MM-dd")
    s = F.lower(sex)
    sx = F.coalesce(F.when(s == "female", F.lit("f")).when(s == "male", F.lit("m")).otherwise(s), F.lit(""))
    full = F.concat_ws("|", f, la, d, sx)
    return (F.when(f.isNotNull() & la.isNotNull() & d.isNotNull(), full)
            .when(patient_id.isNotNull(), F.concat(F.lit("id:"), patient_id)))


def _keyed(rows: DataFrame) -> DataFrame:
    t = typed(rows, PATIENTS)
    return t.withColumn("match_key", match_key(F.col("first_name"), F.col("last_name"), F.col("date_of_birth"),
                                               F.col("sex"), F.col("patient_id")))


def patient_match_keys(alpha: DataFrame, beta: DataFrame) -> DataFrame:
    rows = _keyed(site_rows(alpha, beta))
    return rows.select("source_site", "patient_id", "_source_file", "ingest_date", "match_key")


def keyed_patients(alpha: DataFrame, beta: DataFrame) -> DataFrame:
    """Typed, unfilled site rows with their match key; exact repeats within a
    file and snapshot kept once."""
    return _keyed(site_rows(alpha, beta)).dropDuplicates()


def _score(cols=COMPLETENESS) -> Column:
    return sum((F.col(c).isNotNull().cast("int") for c in cols[1:]), F.col(cols[0]).isNotNull().cast("int"))


def _filled(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("unknown")) if c in PATIENTS.unknown else F.col(c)


def _ranked(df: DataFrame) -> DataFrame:
    """Adds ``_rank``: a struct whose minimum is the record to keep."""
    order = [(-_score()).alias("neg_score"), F.col("patient_id").isNull().alias("pid_null"),
             F.col("patient_id").alias("pid"), (F.col("source_site") != "alpha").alias("not_alpha"),
             F.col("_source_file").alias("file")]
    ties = []
    for c in UNIFIED_COLUMNS:
        ties += [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}")]
    row = F.struct(*[F.col(c) for c in PATIENTS.output]).alias("row")
    return df.withColumn("_rank", F.struct(*order, *ties, row))


def unify_site_patients(alpha: DataFrame, beta: DataFrame) -> DataFrame:
    """One row per person and snapshot: the most complete record of each match key."""
    keyed = _ranked(keyed_patients(alpha, beta))
    grouped = (keyed.where(F.col("match_key").isNotNull())
               .groupBy("ingest_date", "match_key")
               .agg(F.min("_rank").alias("_best"), F.count(F.lit(1)).alias("merged_rows")))
    grouped = grouped.select("ingest_date", "match_key", "merged_rows",
                             *[F.col(f"_best.row.{c}").alias(c) for c in PATIENTS.output if c != "ingest_date"])
    alone = keyed.where(F.col("match_key").isNull()).select(
        "ingest_date", "match_key", F.lit(1).cast("long").alias("merged_rows"),
        *[c for c in PATIENTS.output if c != "ingest_date"])
    both = grouped.unionByName(alone)
    return both.select("ingest_date", "match_key", *[_filled(c).alias(c) for c in UNIFIED_COLUMNS],
                       "merged_rows")


def cross_site_merge_pairs(alpha: DataFrame, beta: DataFrame) -> DataFrame:
    """Every distinct row merged away, beside the row kept for its person."""
    keyed = _ranked(keyed_patients(alpha, beta)).where(F.col("match_key").isNotNull())
    kept = (keyed.groupBy("ingest_date", "match_key")
            .agg(F.min("_rank").alias("_best"), F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= 2))
    pairs = keyed.join(kept, ["ingest_date", "match_key"])
    merged = pairs.where(~F.col("_rank.row").eqNullSafe(F.col("_best.row")))
    return merged.select(
        "ingest_date", "match_key",
        F.col("_best.row.patient_id").alias("kept_patient_id"),
        F.col("_best.row.source_site").alias("kept_source_site"),
        F.col("patient_id").alias("merged_patient_id"),
        F.col("source_site").alias("merged_source_site"),
        F.col("_source_file").alias("merged_source_file"),
        (F.col("_best.row.source_site") != F.col("source_site")).alias("cross_site"))


def _one_letter_less(name: str) -> Column:
    """The name itself, and the name without each of its characters: names one edit apart share one of these."""
    n = F.col(name)
    shorter = F.transform(F.sequence(F.lit(1), F.length(n)), lambda i: F.concat(F.substr(n, F.lit(1), i - 1), F.substr(n, i + 1)))
    return F.array_distinct(F.concat(F.array(n), shorter))


def possible_duplicate_patients(people: DataFrame, snapshot: str) -> DataFrame:
    """Pairs of merged patients with equal birth dates whose first and last names are at most one edit apart.

    Candidates meet on shortened names rather than on the birth date alone, which many patients may share.
    A patient has dozens of these, so they carry no more than a number; names are looked up for the pairs found.
    """
    named = (people.where(F.col("ingest_date") == F.lit(snapshot)).dropna(subset=["first_name", "last_name", "date_of_birth"])
             .select("match_key", "patient_id", "date_of_birth", F.lower("first_name").alias("first"), F.lower("last_name").alias("last")))
    named = stored(named.withColumn("id", F.monotonically_increasing_id()), "named-patients")
    entries = (named.withColumn("part", F.explode(_one_letter_less("first"))).withColumn("rest", F.explode(_one_letter_less("last")))
               .select("id", F.xxhash64("date_of_birth", "part", "rest").alias("meets")))
    # Spark takes the entries to be as few as the patients and would send them all to every executor.
    met = (entries.hint("merge").join(entries.withColumnRenamed("id", "other"), "meets").where("id < other").select("id", "other").distinct())
    person = F.struct("match_key", "patient_id", "date_of_birth", "first", "last")
    pairs = (met.join(named.select("id", person.alias("p")), "id").join(named.select(F.col("id").alias("other"), person.alias("q")), "other")
             .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).where("a.match_key < b.match_key and a.date_of_birth = b.date_of_birth"))
    edits = {c: F.levenshtein(F.col(f"a.{c}"), F.col(f"b.{c}"), 1) for c in ("first", "last")}
    sex = [F.substring_index(f"{side}.match_key", "|", -1) for side in "ab"]
    return (pairs.select(F.col("a.match_key").alias("match_key_a"), F.col("b.match_key").alias("match_key_b"),
                         F.col("a.patient_id").alias("patient_id_a"), F.col("b.patient_id").alias("patient_id_b"), "a.date_of_birth",
                         edits["first"].alias("first_name_edits"), edits["last"].alias("last_name_edits"), (sex[0] == sex[1]).alias("same_sex"))
            .where("first_name_edits >= 0 and last_name_edits >= 0").distinct())


CURRENT_COLUMNS = ("patient_id", "source_site", "ingest_date", "first_name", "last_name", "date_of_birth",
                   "sex", "blood_group", "site")


def current_rank(df: DataFrame) -> Column:
    """Ordering struct whose minimum is the newest, most complete delivery."""
    order = [(-F.datediff(F.to_date("ingest_date"), F.lit("1970-01-01").cast("date"))).alias("d"),
             (-F.unix_micros("_ingestion_time")).alias("t"),
             (-_score()).alias("s")]
    ties = []
    for c in CURRENT_COLUMNS[1:]:
        ties += [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}")]
    row = F.struct(*[F.col(c) for c in CURRENT_COLUMNS]).alias("row")
    return F.struct(*order, *ties, row)


def typed_with_arrival(alpha: DataFrame, beta: DataFrame) -> DataFrame:
    rows = site_rows(alpha, beta)
    return typed(rows, PATIENTS, keep=("_ingestion_time",))


def current_patients(spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
    """Number and rows (patient_id, _rank) of the newest complete version of a stored table; 0 and None before the first."""
    versions = read_written(spark, f"{table}/_versions")
    newest = versions.agg(F.max("version")).first()[0] if versions is not None else 0
    return newest, spark.read.parquet(f"{table}/version={newest}") if newest else None


def merge_current_patients(alpha: DataFrame, beta: DataFrame, table: str) -> DataFrame:
    """Merges deliveries into the stored table: matched ids take the newer row, new ids are added, none is removed.

    Returns the table, one row per patient id. Each merge writes a new version, which counts
    once it is listed; a merge that stops half-way leaves the table as it was, and one
    that is repeated changes nothing.
    """
    spark = alpha.sparkSession
    rows = typed_with_arrival(alpha, beta).where(F.col("patient_id").isNotNull())
    rows = rows.select("patient_id", current_rank(rows).alias("_rank"))
    version, held = current_patients(spark, table)
    best = (rows if held is None else rows.union(held)).groupBy("patient_id").agg(F.min("_rank").alias("_rank"))
    best.write.mode("overwrite").parquet(f"{table}/version={version + 1}")
    spark.range(version + 1, version + 2).toDF("version").coalesce(1).write.mode("append").parquet(f"{table}/_versions")
    _, current = current_patients(spark, table)
    return current.select(*[F.col(f"_rank.row.{c}").alias(c) for c in CURRENT_COLUMNS])


# Expected results in DuckDB SQL.
FLATTEN_BETA_SQL = """
SELECT patient_id, name.given AS first_name, name.family AS last_name, birthdate AS date_of_birth, gender AS sex,
       bloodtype AS blood_group, encounter.admissiondate AS admission_dt, encounter.dischargedate AS discharge_dt,
       encounter.facility AS site, contact.phone AS contact_phone, contact.email AS contact_email, _source_file,
       ingest_date FROM beta_patients
"""


def _key_sql(first: str, last: str, dob: str, sex: str, pid: str) -> str:
    f, la, s = f"lower({S.clean(first)})", f"lower({S.clean(last)})", f"lower({S.clean(sex)})"
    d = f"strftime({S.ts(dob)}::DATE, '%Y-%m-%d')"
    sx = f"coalesce(CASE WHEN {s} = 'female' THEN 'f' WHEN {s} = 'male' THEN 'm' ELSE {s} END, '')"
    return (f"CASE WHEN {f} IS NOT NULL AND {la} IS NOT NULL AND {d} IS NOT NULL "
            f"THEN concat_ws('|', {f}, {la}, {d}, {sx}) "
            f"WHEN {S.clean(pid)} IS NOT NULL THEN 'id:' || {S.clean(pid)} END")


PATIENT_MATCH_KEYS_SQL = f"""
SELECT 'alpha' AS source_site, {S.clean('patient_id')} AS patient_id, _source_file, ingest_date,
       {_key_sql('first_name', 'last_name', 'date_of_birth', 'sex', 'patient_id')} AS match_key FROM alpha_patients
UNION ALL
SELECT 'beta', {S.clean('patient_id')}, _source_file, ingest_date,
       {_key_sql('name.given', 'name.family', 'birthdate', 'gender', 'patient_id')} FROM beta_patients
"""
