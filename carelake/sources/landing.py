"""Incoming extract files: routing, encoding, parsing, manifest and landing
into the raw zone.

The files arrive as rows of (path, modification_time, length, content).
Routing, hashing and counting are Spark expressions; decoding one file's
bytes runs in Arrow batches on executors, files spread over tasks by path.
"""

from __future__ import annotations

import datetime as dt
import functools
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.codes import EXTENSIONS, PATIENT_ID_ALIASES, extension, file_name, route_dataset
from carelake.session import ship_code, side_by_side, stored
from carelake.sources import extracts as X
from carelake.sources.tables import LINEAGE, read_written

#: Tables beside the datasets of the raw zone; Spark passes over names with an underscore when it reads the zone.
LOG, METRICS = "_landing_log", "_landing_metrics"
RECORD_SCHEMA = "path string, record long, fields map<string,string>, columns array<string>, error string"


def route_files(landing: DataFrame) -> DataFrame:
    name = file_name("path")
    return landing.select("path", name.alias("file_name")).select(
        "path", "file_name", extension("file_name").alias("extension"),
        extension("file_name").isin(*EXTENSIONS).alias("supported"),
        route_dataset("file_name").alias("dataset"))


def _spread(df: DataFrame) -> DataFrame:
    """Spread whole files over tasks by path before decoding them; few small files take few tasks."""
    ship_code()
    return df.repartition("path")


def detect_file_encoding(landing: DataFrame) -> DataFrame:
    text = landing.where(extension(file_name("path")).isin(".csv", ".json"))
    raw = F.col("content").cast("string")
    valid = F.is_valid_utf8(raw)
    return text.select(
        "path", F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
        F.when(valid, 0).otherwise(1).alias("encoding_fixed"),
        F.when(valid, F.char_length(raw)).otherwise(F.length("content")).cast("long").alias("decoded_chars"))


def _each_file(rows_of, columns: list[str]):
    """Runs ``rows_of(path, bytes)`` on one file after another, so that a task holds one file's rows."""
    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = list(rows_of(path, bytes(content) if content is not None else b""))
                if rows:
                    yield pd.DataFrame(rows, columns=columns)
    return run


def parse_csv_extracts(landing: DataFrame) -> DataFrame:
    """One row per data record and header column of every CSV file; missing-value texts are null."""
    files = landing.where(extension(file_name("path")) == ".csv").select("path", X.csv_lines(X.text("content")).alias("lines"))
    # Outer generators: for plain ones the optimizer would evaluate the parsed texts once more in a filter.
    records = files.select("path", X.csv_fields(F.get("lines", F.lit(0))).alias("header"),
                           F.posexplode_outer("lines").alias("record", "line")).where("record > 0")
    cells = records.select("path", F.col("record").cast("long").alias("record"), X.csv_fields(F.col("line")).alias("fields"),
                           F.posexplode_outer("header").alias("place", "column_name"))
    value = F.get("fields", F.col("place"))
    return cells.select("path", "record", (F.col("place") + 1).alias("column_position"), "column_name",
                        F.when(~value.isin(*sorted(X.CSV_NA)), value).alias("value"))


def _json_fields(path: str, data: bytes):
    for i, record in enumerate(X.json_records(X.decode(data)[0]) or [], start=1):
        for k, v in X.flatten(record).items():
            yield path, i, k, v


def parse_json_extracts(landing: DataFrame) -> DataFrame:
    files = _spread(landing.where(extension(file_name("path")) == ".json").select("path", "content"))
    return files.mapInPandas(_each_file(_json_fields, ["path", "record", "field", "value"]), "path string, record long, field string, value string")


def _patient_alias(names: list[str]) -> int | None:
    for alias in PATIENT_ID_ALIASES:
        if alias in names:
            return names.index(alias)
    return None


def _headers(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            ext = os.path.splitext(path.rsplit("/", 1)[-1].lower())[1]
            if content is None or len(content) == 0:
                continue
            try:
                if ext == ".csv":
                    raw = X.csv_header(X.decode(bytes(content))[0]) or []
                else:
                    raw = list(X.parquet_table(bytes(content)).schema.names)
            except Exception:
                continue
            names = [X.normalize_name(n) for n in raw]
            pid = _patient_alias(names)
            for i, (r, n) in enumerate(zip(raw, names)):
                out.append((path, i + 1, r, n, i == pid))
        yield pd.DataFrame(out, columns=["path", "column_position", "raw_name", "column_name", "is_patient_id"])


def normalize_column_names(landing: DataFrame) -> DataFrame:
    files = _spread(landing.where(extension(file_name("path")).isin(".csv", ".parquet")).select("path", "content"))
    return files.mapInPandas(_headers, "path string, column_position int, raw_name string, column_name string, "
                                       "is_patient_id boolean")


def _footer_rows(batches):
    for pdf in batches:
        counts = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                counts.append(X.parquet_rows(bytes(content)))
            except Exception:
                counts.append(None)
        yield pd.DataFrame({"path": pdf["path"], "row_count": pd.array(counts, dtype="Int64")})


def landing_file_manifest(landing: DataFrame) -> DataFrame:
    base = landing.select("path", F.length("content").cast("long").alias("length"), "modification_time",
                          F.sha2("content", 256).alias("sha256"))
    parquet = _spread(landing.where(extension(file_name("path")) == ".parquet").select("path", "content"))
    footers = parquet.mapInPandas(_footer_rows, "path string, row_count long")
    same = base.groupBy("sha256").agg(F.count(F.lit(1)).alias("same_content_files"))
    return (base.join(footers, "path", "left").join(same, "sha256")
            .select("path", "length", "modification_time", "sha256", "row_count", "same_content_files"))


# Landing ---------------------------------------------------------------------

def landed_columns(names: list[str]) -> list[str]:
    """Column names in the raw zone: normalized, the first patient id alias as patient_id.

    A name that is taken, by another column or by the lineage, gets a number.
    """
    norm = [X.normalize_name(n) for n in names]
    pid = _patient_alias(norm)
    out: list[str] = [""] * len(norm)
    taken = {*LINEAGE, "_source_path", "dataset"}
    for i in sorted(range(len(norm)), key=lambda i: i != pid):
        name, n = "patient_id" if i == pid else norm[i], 2
        while name in taken:
            name, n = f"{norm[i]}_{n}", n + 1
        out[i] = name
        taken.add(name)
    return out


def _file_records(path: str, data: bytes) -> tuple[list[str], list[dict]]:
    """Column names as the file has them, and each record's values by the number of their column."""
    ext = os.path.splitext(path.rsplit("/", 1)[-1].lower())[1]
    if not data:
        raise ValueError("empty file")
    if ext == ".csv":
        found = list(X.csv_records(X.decode(data)[0]))
        header = found[0][0] if found else []
        return header, [{i: None if i >= len(row) or row[i] in X.CSV_NA else row[i] for i in range(len(header))} for _, row in found]
    if ext == ".json":
        parsed = X.json_records(X.decode(data)[0])
        if parsed is None:
            raise ValueError("unparseable json")
        flat = [X.flatten(r) for r in parsed]
        place = {name: i for i, name in enumerate(dict.fromkeys(k for r in flat for k in r))}
        return list(place), [{place[k]: v for k, v in r.items()} for r in flat]
    if ext == ".parquet":
        table = X.parquet_table(data)
        columns = [[None if v is None else str(v) for v in c.to_pylist()] for c in table.columns]
        return table.column_names, [dict(enumerate(r)) for r in zip(*columns)]
    if ext == ".xlsx":
        header, *rows = X.workbook_rows(data)
        return header, [{i: row[i] if i < len(row) else None for i in range(len(header))} for row in rows]
    raise ValueError("unsupported extension")


def _records(path: str, data: bytes):
    """One row per record with its columns' landed names; a failing file gives one row with ``error`` set.

    Columns that share a name all land, each under a name of its own.
    """
    try:
        names, records = _file_records(path, data)
        if not records:
            raise ValueError("no records")
    except Exception as exc:
        return [(path, None, None, None, f"{type(exc).__name__}: {exc}")]
    final = landed_columns(names)
    return [(path, i, {final[k]: v for k, v in r.items()}, final, None) for i, r in enumerate(records, start=1)]


def parsed_records(files: DataFrame) -> DataFrame:
    return _spread(files.select("path", "content")).mapInPandas(
        _each_file(_records, ["path", "record", "fields", "columns", "error"]), RECORD_SCHEMA)


def landing_log(spark: SparkSession, raw_root: str) -> DataFrame | None:
    """What every landing run did with each file: path, file_name, dataset, status, row_count, ingest_date, logged_at.

    None before the first run. A file's rows belong to the raw zone once the log says that it landed.
    """
    return read_written(spark, os.path.join(raw_root, LOG))


def landed_names(spark: SparkSession, raw_root: str) -> DataFrame:
    """File names that the log has as landed, with their days; no data file is opened."""
    log = landing_log(spark, raw_root)
    if log is None:
        return spark.createDataFrame([], "file_name string, ingest_date date")
    return log.where(F.col("status") == "landed").select("file_name", F.col("ingest_date").cast("date").alias("ingest_date")).distinct()


def plan_landing(landing: DataFrame, run_date, already: DataFrame | None = None):
    """(report, records): the per-file outcome and the records to write."""
    routed = route_files(landing).where("supported")
    if isinstance(run_date, Column):
        routed = routed.join(landing.select("path", run_date.cast("date").alias("ingest_date")).distinct(), "path")
    else:
        routed = routed.withColumn("ingest_date", F.lit(str(run_date)).cast("date"))
    # Written once, since decoding is dear and every report reads the records.
    recs = stored(parsed_records(landing.where(extension(file_name("path")).isin(*EXTENSIONS))), "landing-records")
    per_file = recs.groupBy("path").agg(F.count("record").alias("n"), F.max("error").alias("error"))
    report = routed.join(per_file, "path", "left")
    if already is not None:
        report = report.join(already.withColumn("_done", F.lit(True)), ["file_name", "ingest_date"], "left")
    else:
        report = report.withColumn("_done", F.lit(None).cast("boolean"))
    failed = F.col("dataset").isNull() | F.col("error").isNotNull() | (F.coalesce("n", F.lit(0)) == 0)
    status = (F.when(failed, F.lit("failed")).when(F.col("_done"), F.lit("skipped")).otherwise(F.lit("landed")))
    report = report.select("path", "file_name", "dataset", status.alias("status"),
                           F.when(status == "landed", F.col("n")).cast("long").alias("row_count"), "ingest_date")
    return report, recs


def land_incoming_files(landing: DataFrame, run_date, raw_root: str | None = None,
                        ingestion_time: dt.datetime | None = None) -> DataFrame:
    """Route, parse and land every supported file for ``run_date``: a day, or a column of ``landing`` with each file's.

    With ``raw_root`` the landed records go to the raw zone, and files whose name
    already landed for that day are skipped.  Each file has a folder of its own
    there, and counts as landed once the log names it, which happens after all
    records are written. So a run can stop at any time and be started again, also on
    stores that copy files instead of renaming them: a file that the log doesn't name
    is landed anew, over what is left of it.  Returns the per-file report.
    """
    spark = landing.sparkSession
    already = landed_names(spark, raw_root) if raw_root else None
    report, recs = plan_landing(landing, run_date, already)
    if raw_root is None:
        return report.drop("file_name")
    # The outcome is fixed before any record is written, so that the log can't change it.
    report = stored(report, "landing-report")
    stamp = F.lit(ingestion_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)).cast("timestamp")
    metrics = dataset_metrics(report, recs).withColumn("logged_at", stamp).coalesce(1).write.mode("append").partitionBy("ingest_date")
    side_by_side(spark, [lambda: write_landed(report, recs, landing, raw_root, stamp), lambda: metrics.parquet(os.path.join(raw_root, METRICS))])
    report.withColumn("logged_at", stamp).coalesce(1).write.mode("append").partitionBy("ingest_date").parquet(os.path.join(raw_root, LOG))
    return report.drop("file_name")


def write_landed(report: DataFrame, recs: DataFrame, landing: DataFrame, raw_root: str, stamp) -> None:
    to_land = report.where(F.col("status") == "landed").select("path", "file_name", "dataset", "ingest_date")
    batch = landing.select("path", F.substring(F.sha2("content", 256), 1, 12).alias("_batch_id"))
    # The list of files goes to the records: these can be small enough on disk for Spark to send them around instead.
    rows = recs.where(F.col("error").isNull()).join(F.broadcast(to_land.join(batch, "path")), "path")
    # Column sets per dataset are schema metadata, small enough for the driver.
    shapes = rows.select("dataset", F.explode("columns").alias("c")).distinct().collect()
    by_dataset: dict[str, list[str]] = {}
    for r in shapes:
        by_dataset.setdefault(r["dataset"], []).append(r["c"])

    def write(dataset: str, cols: list[str]) -> None:
        part = rows.where(F.col("dataset") == dataset)
        out = part.select(*[F.col("fields")[c].alias(c) for c in sorted(cols)],
                          F.col("file_name").alias("_source_file"), F.col("path").alias("_source_path"),
                          stamp.alias("_ingestion_time"), F.lit(dataset).alias("_dataset"), "_batch_id",
                          F.col("ingest_date").cast("string").alias("ingest_date"))
        # Overwriting by partition replaces the folders of these files only.
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date", "_source_file")
         .parquet(os.path.join(raw_root, f"dataset={dataset}")))

    side_by_side(recs.sparkSession, [functools.partial(write, *found) for found in sorted(by_dataset.items())])


def read_raw_zone(spark: SparkSession, raw_root: str, dataset: str | None = None) -> DataFrame | None:
    """The records of all landed files, or of one dataset's; None if there are none.

    What an unfinished run has left behind doesn't show.
    """
    rows = read_written(spark, os.path.join(raw_root, f"dataset={dataset}") if dataset else raw_root)
    log = landing_log(spark, raw_root)
    if rows is None or log is None:
        return None
    landed = log.where("status = 'landed'").select(F.col("ingest_date").cast("string").alias("_day"), F.col("file_name").alias("_name")).distinct()
    return rows.join(landed, (rows["ingest_date"].cast("string") == F.col("_day")) & (rows["_source_file"] == F.col("_name")), "left_semi")


def ingestion_metrics(landing: DataFrame, run_date, planned: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per dataset: files landed and failed, records, exact repeats and null
    counts per column, for one landing run on a fresh raw zone.

    ``planned``: what ``plan_landing`` returned for these files, if it is at hand already."""
    report, recs = planned or plan_landing(landing, run_date)
    unsupported = route_files(landing).agg(F.count_if(~F.col("supported")).alias("value")).select(
        F.lit(None).cast("string").alias("dataset"), F.lit("files_unsupported").alias("metric"),
        F.lit(None).cast("string").alias("column_name"), F.col("value").cast("long").alias("value"))
    return dataset_metrics(report, recs).drop("ingest_date").where("metric != 'files_skipped'").unionByName(unsupported)


def dataset_metrics(report: DataFrame, recs: DataFrame) -> DataFrame:
    """(ingest_date, dataset, metric, column_name, value): what a landing run read, from its report and records."""
    day = ["ingest_date", "dataset"]
    landed = report.where(F.col("status") == "landed").select("path", *day)
    rows = recs.where(F.col("error").isNull()).join(F.broadcast(landed), "path")
    files = report.groupBy(*day).agg(F.count_if(F.col("status") == "landed").alias("files_landed"),
                                       F.count_if(F.col("status") == "failed").alias("files_failed"),
                                       F.count_if(F.col("status") == "skipped").alias("files_skipped"))
    files = files.where(F.col("dataset").isNotNull())
    counts = rows.groupBy(*day).agg(F.count(F.lit(1)).alias("records"))
    entries = rows.select(*day, "path", F.array_sort(F.map_entries("fields")).alias("e"))
    dups = (entries.groupBy(*day, "path", "e").agg(F.count(F.lit(1)).alias("c"))
            .groupBy(*day).agg(F.sum(F.col("c") - 1).alias("dups")))
    present = rows.select(*day, F.explode("fields").alias("k", "v")).where(F.col("v").isNotNull()) \
        .groupBy(*day, "k").agg(F.count(F.lit(1)).alias("filled"))
    names = rows.select(*day, F.explode("columns").alias("k")).distinct()
    nulls = (names.join(present, [*day, "k"], "left").join(counts, day)
             .select(*day, F.lit("null_count").alias("metric"), F.col("k").alias("column_name"),
                     (F.col("records") - F.coalesce("filled", F.lit(0))).alias("value"))
             .where(F.col("value") > 0))
    stats = files.join(counts, day, "left").join(dups, day, "left")
    longs = stats.select(*day, F.explode(F.array(
        F.struct(F.lit("files_landed").alias("metric"), F.col("files_landed").cast("long").alias("value")),
        F.struct(F.lit("files_failed").alias("metric"), F.col("files_failed").cast("long").alias("value")),
        F.struct(F.lit("files_skipped").alias("metric"), F.col("files_skipped").cast("long").alias("value")),
        F.struct(F.lit("rows_in").alias("metric"), F.coalesce("records", F.lit(0)).cast("long").alias("value")),
        F.struct(F.lit("rows_out").alias("metric"), F.coalesce("records", F.lit(0)).cast("long").alias("value")),
        F.struct(F.lit("duplicate_rows").alias("metric"), F.coalesce("dups", F.lit(0)).cast("long").alias("value")),
    )).alias("m")).select(*day, "m.metric", F.lit(None).cast("string").alias("column_name"), "m.value")
    return longs.unionByName(nulls.select(*day, "metric", "column_name", F.col("value").cast("long")))


def schema_drift(landing: DataFrame, run_date, planned: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per dataset, each landed file's columns against the base file (smallest path); ``planned`` as in ``ingestion_metrics``."""
    report, recs = planned or plan_landing(landing, run_date)
    landed = report.where(F.col("status") == "landed").select("path", "dataset")
    cols = (recs.where(F.col("error").isNull()).select("path", F.explode("columns").alias("c"))
            .groupBy("path").agg(F.array_sort(F.collect_set("c")).alias("cols")))
    files = landed.join(cols, "path")
    base = files.groupBy("dataset").agg(F.min("path").alias("base_path"))
    base = base.join(files.select(F.col("path").alias("base_path"), F.col("cols").alias("base_cols")), "base_path")
    other = files.join(base, "dataset").where(F.col("path") != F.col("base_path"))
    return other.select("dataset", "base_path", "path",
                        F.array_sort(F.array_except("base_cols", "cols")).alias("only_in_base"),
                        F.array_sort(F.array_except("cols", "base_cols")).alias("only_in_other"))


# Expected result of routing in DuckDB SQL.
ROUTE_FILES_SQL = """
SELECT path, n AS file_name, coalesce(regexp_extract(lower(n), '(\\.[^.]*)$', 1), '') AS extension,
       coalesce(regexp_extract(lower(n), '(\\.[^.]*)$', 1), '') IN ('.csv', '.xlsx', '.xls', '.parquet', '.json')
         AS supported,
       CASE WHEN contains(lower(n), 'note') THEN 'notes'
            WHEN contains(lower(n), 'diagnos') OR contains(lower(n), 'icd') THEN 'diagnoses'
            WHEN contains(lower(n), 'variant') OR contains(lower(n), 'genomic') THEN 'variants'
            WHEN contains(lower(n), 'lab') OR contains(lower(n), 'test') THEN 'labs'
            WHEN contains(lower(n), 'patient') THEN 'patients'
            WHEN contains(lower(n), 'medication') THEN 'medications' END AS dataset
FROM (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS n FROM landing_files)
"""
