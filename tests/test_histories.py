"""Episodes, timelines, snapshot differences and likely duplicates on rows made up for the tests."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from carelake.operators import patients
from carelake.plans import stages
from tests.test_operators import lab_rows

DAY, BEFORE = "2026-04-28", "2026-04-27"
ORDER = "medication_id string, patient_id string, medication_name string, start_date string, end_date string, _source_file string, ingest_date string"


def orders(spark, rows, day=DAY):
    return spark.createDataFrame([(f"M{i}", *r, "f", day) for i, r in enumerate(rows)], ORDER)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def edits(a: str, b: str) -> int:
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    swaps = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return 1 if swaps or any(b[:i] + b[i + 1:] == a for i in range(len(b))) else 2


def test_likely_duplicates_match_a_search_of_all_pairs(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("aé𝒳", k=rng.randint(1, 4))) for _ in range(60)]
    people = sorted({(f"{a}|{b}|{sex}", a, b, sex) for a, b, sex in zip(names, reversed(names), itertools.cycle("mf"))})
    born = dt.date(1980, 1, 1)
    df = spark.createDataFrame([(k, "P", a.upper(), b, born, DAY) for k, a, b, _ in people] + [("x", "P", None, "a", born, DAY)],
                               "match_key string, patient_id string, first_name string, last_name string, date_of_birth date, ingest_date string")
    want = {(p[0], q[0], edits(p[1], q[1]), edits(p[2], q[2]), p[3] == q[3]) for p, q in itertools.combinations(people, 2)
            if edits(p[1], q[1]) < 2 and edits(p[2], q[2]) < 2}
    got = patients.possible_duplicate_patients(df, DAY).collect()
    assert {(r.match_key_a, r.match_key_b, r.first_name_edits, r.last_name_edits, r.same_sex) for r in got} == want and len(got) == len(want) > 5


def test_shortened_names_are_never_sent_to_every_executor(spark):
    df = spark.createDataFrame([("a|b|m", "P", "a", "b", dt.date(1980, 1, 1), DAY)],
                               "match_key string, patient_id string, first_name string, last_name string, date_of_birth date, ingest_date string")
    assert "SortMergeJoin [meets" in plan_of(patients.possible_duplicate_patients(df, DAY))


def test_publishing_one_snapshot_leaves_the_others(spark, tmp_path):
    day = lab_rows(spark, [1.0, 2.0])
    both = day.unionByName(day.withColumn("ingest_date", F.lit("2020-01-01")))
    stages.publish_facts({"lab_results": both}, str(tmp_path))
    for _ in range(2):
        paths = stages.publish_facts({"lab_results": day.limit(1)}, str(tmp_path))
    got = {r.ingest_date: r.row_count for r in stages.published_snapshots(spark, paths).collect()}
    assert sorted(got.values()) == [1, 2] and got["2020-01-01"] == 2
