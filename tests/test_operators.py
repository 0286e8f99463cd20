"""Operators on small rows built here, with hand-computed answers."""

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.functions.codes import icd10_chapter, note_category_rule
from carelake.functions.dates import age_band, parse_timestamp
from carelake.functions.text import clean_text
from carelake.operators import  labs, patients
from carelake.operators.quantiles import quantiles
from carelake.sources import landing

T0 = dt.datetime(2026, 4, 28, 1, 0, tzinfo=dt.timezone.utc)
LAB_SCHEMA = ("lab_result_id string, patient_id string, test_name string, test_value double, test_unit string, "
              "collection_date string, ordering_physician string, site_name string, _source_file string, "
              "_ingestion_time timestamp, _dataset string, _batch_id string, ingest_date string")


def lab_rows(spark, values, test="HbA1c", pid="P1", date="2026-01-01"):
    rows = [(f"LR{i:03d}", pid, test, v, "u", date, "dr", "lab", "f.parquet", T0, "labs", "b", "2026-04-28")
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LAB_SCHEMA)


def test_interquartile_fences_flag_only_the_far_value(spark):
    out = labs.lab_outlier_flags(lab_rows(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])).collect()
    r = out[0]
    assert (r.q1, r.q3, r.lower_fence, r.upper_fence) == (2.0, 4.0, -1.0, 7.0)
    assert sorted(x.value for x in out if x.is_outlier) == [100.0]
    assert [x.is_outlier for x in out if x.value is None] == [False]


def test_quantiles_match_numpy_on_large_and_small_groups(spark):
    rng = random.Random(7)
    rows = [("big", float(rng.randint(0, 5000))) for _ in range(6000)]
    rows += [("equal", 7.0)] * 3000 + [("equal", 1.0), ("equal", 9.5)]
    rows += [("small", float(v)) for v in (5, 1, 3)] + [("one", 2.5), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in quantiles(df, ["g"], "v", {"a": 0.25, "b": 0.5, "c": 0.9}).collect()}
    for g in ("big", "equal", "small", "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.9)):
            assert getattr(got[g], name) == pytest.approx(np.quantile(vals, p), abs=1e-9)
    assert "nulls" not in got


def test_latest_lab_prefers_dated_rows(spark):
    df = lab_rows(spark, [5.0], date="2020-01-01").unionByName(
        lab_rows(spark, [9.0], date=None).withColumn("lab_result_id", F.lit("LR999")))
    r = labs.latest_lab_per_patient(df).collect()[0]
    assert (r.lab_result_id, r.test_value) == ("LR000", 5.0)


def test_note_rules_in_order(spark):
    titles = ["intake eval", "d/c summary", "lab results review", "morning note", "psych consult requested",
              "daily note", "post-operative note", "blood work assessment", None]
    want = ["admission", "discharge", "lab_review", "nursing", "consultation", "progress", "procedure", "other",
            "other"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert [r[0] for r in df.select(note_category_rule("t")).collect()] == want


def test_icd10_chapters(spark):
    codes = ["D48.9", "D49.0", "H59", "H60", "e11.9", "U07.1", None, " j18.9 ", "??"]
    want = ["Neoplasms", "Blood/immune", "Eye", "Ear", "Endocrine/metabolic", "unknown", "unknown", "Respiratory",
            "unknown"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    assert [r[0] for r in df.select(icd10_chapter("c")).collect()] == want


def test_age_bands_edges(spark):
    df = spark.createDataFrame([(a,) for a in (17.99, 18.0, 120.0, 121.0, -1.0, None)], "a double")
    assert [r[0] for r in df.select(age_band(F.col("a"))).collect()] == ["0-17", "18-29", "75+", None, None, None]


def test_null_tokens_and_trimming(spark):
    df = spark.createDataFrame([(v,) for v in (" NA ", "N/A", "na", "\t", " x\t", None)], "v string")
    assert [r[0] for r in df.select(clean_text("v")).collect()] == [None, None, "na", None, "x", None]


def test_date_layouts(spark):
    vals = ["2020-01-05", "01/05/2020", "05-JAN-2020", "20200105", "2020-01-05 08:44:32", "02/30/2020", "x", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_timestamp("v")).collect()]
    day = dt.datetime(2020, 1, 5)
    assert got[:4] == [day] * 4 and got[4] == dt.datetime(2020, 1, 5, 8, 44, 32) and got[5:] == [None] * 3


def _files(spark, items):
    rows = [(p, T0, len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_csv_values_stay_under_their_own_headers(spark):
    f = _files(spark, [("in/labs_a.csv", b"id,value\n1,x\n2,NA\n"), ("in/labs_b.csv", b"value,id\ny,3\n")])
    cells = {(r.path, r.record, r.column_name): r.value for r in landing.parse_csv_extracts(f).collect()}
    assert cells[("in/labs_a.csv", 2, "value")] is None
    assert cells[("in/labs_b.csv", 1, "id")] == "3" and cells[("in/labs_b.csv", 1, "value")] == "y"


def test_json_layouts_give_the_same_records(spark):
    recs = [{"id": 1, "name": {"given": "Ann"}}, {"id": 2, "name": {"given": None}}]
    nd = "\n".join(json.dumps(r) for r in recs).encode()
    f = _files(spark, [("a.json", nd), ("b.json", json.dumps(recs).encode()),
                       ("c.json", json.dumps(recs, indent=2).encode()), ("d.json", b'[{"id": 1, ')])
    out = landing.parse_json_extracts(f).collect()
    for p in ("a.json", "b.json", "c.json"):
        mine = {(r.record, r.field): r.value for r in out if r.path == p}
        assert mine == {(1, "id"): "1", (1, "name.given"): "Ann", (2, "id"): "2", (2, "name.given"): None}
    assert not [r for r in out if r.path == "d.json"]


def test_landing_twice_skips_the_second_time(spark, tmp_path):
    f = _files(spark, [("in/lab_results_1.csv", b"lab_result_id,patient_ref\nL1,P1\nL1,P1\n"),
                       ("in/notes.txt", b"x"), ("in/patients_empty.csv", b"")])
    raw = str(tmp_path / "raw")
    first = {r.path: r for r in landing.land_incoming_files(f, "2026-04-28", raw).collect()}
    assert first["in/lab_results_1.csv"].status == "landed" and first["in/lab_results_1.csv"].row_count == 2
    assert first["in/patients_empty.csv"].status == "failed" and "in/notes.txt" not in first
    again = {r.path: r.status for r in landing.land_incoming_files(f, "2026-04-28", raw).collect()}
    assert again["in/lab_results_1.csv"] == "skipped"
    landed = spark.read.parquet(raw)
    assert landed.count() == 2 and "patient_id" in landed.columns


ALPHA = ("patient_id string, first_name string, last_name string, date_of_birth string, sex string, "
         "blood_group string, admission_dt string, discharge_dt string, contact_phone string, contact_email string, "
         "site string, _source_file string, _ingestion_time timestamp, _dataset string, _batch_id string, "
         "ingest_date string")
BETA = ("patient_id string, birthdate string, gender string, bloodtype string, "
        "name struct<given:string,family:string>, "
        "encounter struct<admissiondate:string,dischargedate:string,facility:string>, "
        "contact struct<phone:string,email:string>, _source_file string, _ingestion_time timestamp, "
        "_dataset string, _batch_id string, ingest_date string")


def test_two_sites_of_one_person_become_one_row(spark):
    # Invented patients for the test.
    alpha = spark.createDataFrame([
        ("PA1", "Ann", "Lee", "1980-01-02", "F", "A+", None, None, None, None, "North", "a.csv", T0, "patients",
         "b", "2026-04-28"),
        ("PA2", None, None, None, "M", None, None, None, None, None, None, "a.csv", T0, "patients", "b",
         "2026-04-28"),
        ("PA3", None, None, None, "M", None, None, None, None, None, None, "a.csv", T0, "patients", "b",
         "2026-04-28")], ALPHA)
    beta = spark.createDataFrame([
        ("PB1", "01/02/1980", "female", "A+", (" ann ", "LEE"), None, ("555", None), "b.json", T0, "patients", "b",
         "2026-04-28")], BETA)
    out = patients.unify_site_patients(alpha, beta).collect()
    assert len(out) == 3
    ann = [r for r in out if r.match_key == "ann|lee|1980-01-02|f"][0]
    assert ann.merged_rows == 2 and ann.patient_id == "PA1"
    pairs = patients.cross_site_merge_pairs(alpha, beta).collect()
    assert [(p.kept_patient_id, p.merged_patient_id, p.cross_site) for p in pairs] == [("PA1", "PB1", True)]
