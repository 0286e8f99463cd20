"""Merging, anomaly rules, quality counts and landing on hand-made rows, with answers worked out by hand."""

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from carelake.functions.text import plain_number
from carelake.operators import cleaning, patients
from carelake.plans import stages
from carelake.sources import landing
from tests.test_operators import ALPHA, BETA, T0, _files, lab_rows

DAY = "2026-04-28"


def alpha_row(pid, first, last, born, sex="F", site="North"):
    return (pid, first, last, born, sex, "A+", None, None, None, None, site, "a.csv", T0, "patients", "b", DAY)


def test_any_white_space_around_names_is_ignored(spark):
    # Invented patients for the test; their names carry no-break and ideographic spaces.
    alpha = spark.createDataFrame([alpha_row("PA1", " Ann　", "Lee", "1980-01-02")], ALPHA)
    beta = spark.createDataFrame([("PB1", "1980-01-02", "F", "A+", ("ann", " LEE "), None, None, "b.json", T0, "patients",
                                   "b", DAY)], BETA)
    merged = patients.unify_site_patients(alpha, beta).collect()
    assert [(r.match_key, r.merged_rows) for r in merged] == [("ann|lee|1980-01-02|f", 2)]


def test_numbers_as_plain_decimals(spark):
    df = spark.createDataFrame([(v,) for v in (12345678.5, 20000000.0, 0.00012, 5.0, -1e10, None)], "v double")
    assert [r[0] for r in df.select(plain_number("v")).collect()] == ["12345678.5", "20000000.0", "0.00012", "5.0", "-10000000000.0", None]


FACT = "patient_id string, ingest_date string, _source_file string"
PEOPLE = "patient_id string, date_of_birth date, ingest_date string"


@pytest.fixture(scope="module")
def people(spark):
    born = dt.date(1990, 1, 1)
    return spark.createDataFrame([("P1", born, DAY), ("P2", dt.date(1850, 1, 1), DAY), (None, born, DAY), ("P4", None, DAY),
                                  ("P5", born, "2026-04-27")], PEOPLE)


def test_cleaning_report_counts_fills_before_repeats_go(spark):
    df = lab_rows(spark, [1.0, 3.0, None])
    row = cleaning.cleaning_report(df.unionByName(df), cleaning.LABS).first()
    assert (row.dataset, row.rows_in, row.rows_out, row.duplicates_removed, row.nulls_handled) == ("labs", 6, 3, 3, 2)


def test_columns_that_share_a_name_are_all_landed(spark, tmp_path):
    f = _files(spark, [("in/lab_results_1.csv", b"patient_id,patient_ref,dataset,Test Name\nP1,REF1,d," + b"x" * 200_000 + b"\n")])
    assert landing.land_incoming_files(f, DAY, str(tmp_path / "raw")).first().status == "landed"
    row = spark.read.parquet(str(tmp_path / "raw")).first()
    assert (row.patient_id, row.patient_id_2, row.dataset_2, len(row.test_name)) == ("REF1", "P1", "d", 200_000)


def test_csv_quotes_blank_lines_and_uneven_records(spark):
    # Made up for the test, with stray quotes and a quoted field that never ends.
    text = 'a,"b ""x""",c\r\n"1,2","line\nbreak",NA\n\n,"","q"t"\n5" tube,x,y,z\r1\né," NA ",\n' + "w" * 100_000 + ',"' + '""' * 20_000 + '"\n"open,\n""'
    header, *records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    want = {(i, k + 1, name): None if k >= len(r) or r[k] in ("", "NA") else r[k]
            for i, r in enumerate(records, 1) for k, name in enumerate(header)}
    for encoding in ("utf-8", "latin-1"):
        rows = landing.parse_csv_extracts(_files(spark, [("a.csv", text.encode(encoding)), ("b.csv", b""), ("c.csv", b"a,b\n")])).collect()
        assert {(r.record, r.column_position, r.column_name): r.value for r in rows} == want and len(rows) == len(want)


def test_a_new_run_replaces_whole_snapshots_and_empty_tables_keep_columns(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, DAY), ("b", 2, DAY), ("a", 3, "2026-04-27")], "test_key string, n int, ingest_date string")
    path = stages.write_whole_snapshots(rows, str(tmp_path / "labs"), [DAY, "2026-04-27"], "test_key")
    stages.write_whole_snapshots(rows.where("n = 1"), path, [DAY], "test_key")
    assert {tuple(r) for r in stages.read_zone_table(spark, path).select("n", "ingest_date").collect()} == {(1, DAY), (3, "2026-04-27")}
    empty = stages.write_snapshot_table(rows.limit(0), str(tmp_path), "cohort", DAY)
    assert set(stages.read_zone_table(spark, empty).columns) == {"test_key", "n", "ingest_date"}


def test_json_text_of_arrays_and_unusual_line_breaks(spark):
    text = '{"a": [1, 2.50, "x", {"b": null}], "c": "one\u0085two three"}\n{"a": []}'
    out = {(r.record, r.field): r.value for r in landing.parse_json_extracts(_files(spark, [("a.json", text.encode())])).collect()}
    assert out == {(1, "a"): '[1,2.50,"x",{"b":null}]', (1, "c"): "one\u0085two three", (2, "a"): "[]"}


def test_manifest_reads_each_file_where_it_lies(spark, tmp_path):
    for zone in ("raw", "refined", "consumption"):
        spark.range(3).coalesce(1).write.parquet(f"{tmp_path}/{zone}/t")
    files = stages.zone_manifest(spark, str(tmp_path))
    assert [(r.zone, r.path.split("/")[1], r.row_count, [(c.name, c.dtype) for c in r.schema]) for r in files.collect()] == [
        (zone, "t", 3, [("id", "int64")]) for zone in ("consumption", "raw", "refined")]
    assert all(dt.datetime.now() - r.modification_time < dt.timedelta(hours=1) for r in files.collect())
    assert "hashpartitioning(path" not in files._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reports_group_rows_by_hashing(spark):
    labs = lab_rows(spark, [1.0, 1.0, None])
    report = cleaning.cleaning_report(labs.withColumn("_dataset", F.lit("labs")), cleaning.LABS)
    assert {r.dataset for r in report.collect()} == {"labs"} and sum(r.rows_in for r in report.collect()) == 3
    assert "SortAggregate(key=[lab_result_id" not in report._jdf.queryExecution().executedPlan().toString()


def test_the_quality_report_takes_cleaning_metrics_that_are_at_hand(spark, sf001, monkeypatch):
    known = spark.createDataFrame([("labs", "a.csv", DAY, 5, 4, 1, 3, 0)], "dataset string, _source_file string, ingest_date string, "
                                  "rows_in long, rows_out long, duplicates_removed long, nulls_handled long, encoding_fixed int")
    people = spark.createDataFrame([(DAY, "P1")], "ingest_date string, patient_id string")
    monkeypatch.setattr(stages.quality, "cleaning_metrics", None)
    rows = stages.quality_report(spark, sf001, people, known).where("section = 'cleaning'").collect()
    assert {r.metric: r.value for r in rows} == {"rows_in": 5, "rows_out": 4, "duplicates_removed": 1, "nulls_handled": 3,
                                                 "encoding_fixed": 0, "orphan_ids_by_source": 0}
