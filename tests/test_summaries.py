"""Unified records, profiles, stored tables and streams on small rows, with answers worked out by hand.

All patients and results are made up for the tests.
"""

import datetime as dt
import os

import pytest

from carelake.operators import patients
from carelake.sources import landing
from tests.test_operators import ALPHA, BETA, T0, _files, lab_rows
from tests.test_patients_and_quality import DAY, alpha_row

LINEAGE = "_source_file string, _ingestion_time timestamp, _dataset string, _batch_id string, ingest_date string"
DIAGNOSES = f"diagnosis_id string, patient_id string, icd10_code string, severity string, status string, is_primary string, {LINEAGE}"
MEDICATIONS = f"medication_id string, patient_id string, medication_name string, status string, {LINEAGE}"
VARIANTS = f"variant_id string, patient_id string, gene string, clinical_significance string, {LINEAGE}"
NOTES = f"note_id string, note_category string, author string, word_count long, is_addendum string, {LINEAGE}"


def rows(spark, schema, values, day=DAY):
    return spark.createDataFrame([(*v, "f", T0, "d", "b", day) for v in values], schema)


def test_unnamed_tests_have_fences_of_their_own(spark):
    from carelake.operators import labs
    frame = lab_rows(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None], test=" ").unionByName(lab_rows(spark, [1000.0], test=None))
    out = labs.lab_outlier_flags(frame).collect()
    assert {r.test_key for r in out} == {"unknown"} and sorted(r.value for r in out if r.is_outlier) == [1000.0]
    assert [(r.q1, r.lower_fence) for r in out if r.value is None] == [(None, None)]


def test_current_patients_are_merged_into_a_stored_table(spark, tmp_path):
    table, none = str(tmp_path / "current"), spark.createDataFrame([], BETA)

    def delivery(day, *people):
        return spark.createDataFrame([(*alpha_row(*p)[:-1], day) for p in people], ALPHA)

    first = delivery("2026-04-27", ("PA1", "Ann", "Lee", "1980-01-02"), ("PA2", "Bo", "Li", None))
    second = delivery("2026-04-28", ("PA1", "Anna", "Lee", "1980-01-02"), ("PA3", "Cy", "Ray", None), (None, "No", "Id", None))
    want = {("PA1", "Anna", "2026-04-28"), ("PA2", "Bo", "2026-04-27"), ("PA3", "Cy", "2026-04-28")}
    assert patients.merge_current_patients(first, none, table).count() == 2
    # The second merge comes after one that stopped half-way, and is repeated; so is an older delivery.
    second.limit(0).write.parquet(f"{table}/version=2")
    for again in (second, second, first):
        out = patients.merge_current_patients(again, none, table)
        assert {(r.patient_id, r.first_name, r.ingest_date) for r in out.collect()} == want


def test_schema_drift_compares_with_the_first_file(spark):
    files = _files(spark, [("in/a_labs.csv", b"Lab ID,value\n1,2\n"), ("in/b_labs.csv", b"value,unit,lab-id\n1,u,2\n"), ("in/c_labs.json", b'{"value": 1}')])
    out = {r.path: (r.base_path, r.only_in_base, r.only_in_other) for r in landing.schema_drift(files, DAY).collect()}
    assert out == {"in/b_labs.csv": ("in/a_labs.csv", [], ["unit"]), "in/c_labs.json": ("in/a_labs.csv", ["lab_id"], [])}
