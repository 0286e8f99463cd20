"""Landed files refined into one shape; file contents are made up for the tests."""

import datetime as dt
import glob
import shutil

from pyspark.sql import functions as F
from carelake.sources import landing
from carelake.streaming.files import landing_report
from tests.test_operators import _files

DAY = "2026-04-28"
SITE_A = b"Patient-ID,Surname,Given Name,DOB,gender,site\nP1, Lee ,Ann,01/31/1980,F,North\nP1,Lee,Ann,01/31/1980,F,North\nNA,Ray,,soon,,\n"
SWAPPED = b"GENDER,dob,given name,SURNAME,site,patient-id\nF,01/31/1980,Ann,Lee,North,P1\n,soon,,Ray,,NA\n"
SITE_B = b'{"patient_ref": "", "patient": "P7", "name": {"given": "Bo", "family": "Li"}, "encounter": {"facility": "South", "admissiondate": "20260102"}}'


def test_a_stopped_landing_starts_again_without_half_files(spark, tmp_path):
    files = _files(spark, [("in/a_patients.csv", SITE_A), ("in/b_patients.json", SITE_B)])
    raw = str(tmp_path / "raw")
    landing.land_incoming_files(files.where("path like '%csv'"), DAY, raw)
    # What a run leaves that stops before its files' folders are moved into place, or with half of one copied.
    part = glob.glob(f"{raw}/dataset=patients/ingest_date=*/_source_file=*")[0]
    for folder in (".spark-staging-1/", ""):
        shutil.copytree(part, f"{raw}/dataset=patients/{folder}ingest_date={DAY}/_source_file=b_patients.json")
    assert {r["_source_file"] for r in landing.read_raw_zone(spark, raw).collect()} == {"a_patients.csv"}
    for want in ({"skipped", "landed"}, {"skipped"}):
        assert {r.status for r in landing.land_incoming_files(files, DAY, raw).collect()} == want
        assert {(r["_source_file"], r["count"]) for r in landing.read_raw_zone(spark, raw).groupBy("_source_file").count().collect()} == {
            ("a_patients.csv", 3), ("b_patients.json", 1)}


def test_columns_with_one_name_all_land(spark, tmp_path):
    raw = str(tmp_path / "raw")
    files = _files(spark, [("in/a_labs.csv", b"Value,Patient,value,patient\n1,P1,2,P2\n")])
    landing.land_incoming_files(files, DAY, raw)
    row = landing.read_raw_zone(spark, raw).first()
    assert (row["value"], row["value_2"], row["patient_id"], row["patient"]) == ("1", "2", "P1", "P2")


def test_landing_keeps_a_log(spark, tmp_path):
    raw = str(tmp_path / "raw")
    files = _files(spark, [("in/a_labs.csv", b"lab,value\nL1,1\nL1,1\nL2,\n"), ("in/b_labs.csv", b"")])
    for _ in range(2):
        landing.land_incoming_files(files, DAY, raw)
    log = landing.landing_log(spark, raw).groupBy("status").count().collect()
    assert {(r["status"], r["count"]) for r in log} == {("landed", 1), ("failed", 2), ("skipped", 1)}
    metrics = spark.read.parquet(f"{raw}/{landing.METRICS}").groupBy("metric").sum("value").collect()
    assert {r[0]: r[1] for r in metrics} == {"files_landed": 1, "files_failed": 2, "files_skipped": 1, "rows_in": 3, "rows_out": 3,
                                             "duplicate_rows": 1, "null_count": 1}
    # A batch that a stream replays after a stop is logged as skipped, and the report keeps what came first.
    report = {r.path: (r.status, r.row_count) for r in landing_report(spark, raw).collect()}
    assert report == {"in/a_labs.csv": ("landed", 3), "in/b_labs.csv": ("failed", None)}


def test_files_of_several_days_land_in_one_run(spark, tmp_path):
    raw = str(tmp_path / "raw")
    files = _files(spark, [("in/a_labs.csv", b"lab,unit\nL1,u\n"), ("in/b_labs.csv", b"lab,value\nL2,2\nL3,3\n"), ("in/c_notes.csv", b"note\nN1\n")])
    day = F.when(F.col("path") == "in/a_labs.csv", "2026-04-27").otherwise("2026-04-28")
    for status in ("landed", "skipped"):
        report = landing.land_incoming_files(files, day, raw).collect()
        assert sorted((r.path, r.status, r.ingest_date.day) for r in report) == [
            ("in/a_labs.csv", status, 27), ("in/b_labs.csv", status, 28), ("in/c_notes.csv", status, 28)]
    rows = landing.read_raw_zone(spark, raw, "labs").collect()
    assert sorted((r.lab, str(r.ingest_date)) for r in rows) == [("L1", "2026-04-27"), ("L2", "2026-04-28"), ("L3", "2026-04-28")]
