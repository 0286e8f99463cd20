"""Rolling quartiles from monthly sketches, against all values of each window."""

import math
import random

from carelake.operators import lab_summaries

SCHEMA = "test_name string, test_value double, collection_date string, ingest_date string"


def test_quartiles_of_rolling_years(spark):
    rng = random.Random(5)
    held = [(m, round(rng.gauss(5, 2), 2)) for m in rng.choices([0, 1, 3, 11, 12, 13, 30], k=30_000)]
    date = lambda m: f"{2020 + m // 12}-{m % 12 + 1:02d}-15"
    rows = [(" HbA1c", v, date(m), "2026-01-02") for m, v in held]
    rows += [("HbA1c", None, date(5), "2026-01-02"), ("HbA1c", math.nan, date(5), "2026-01-02"), ("HbA1c", 1.0, "soon", "2026-01-02"),
             (None, 1.0, date(5), "2026-01-02"), ("HbA1c", 1.0, date(5), "2026-01-01"), ("", 7.0, date(5), "2026-01-02")]
    got = lab_summaries.rolling_quantiles(lab_summaries.monthly_sketches(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {(r.test_key, r.month) for r in got} == {("unknown", "2020-06"), *(("hba1c", date(m)[:7]) for m, _ in held)}
    for r in got:
        end = (int(r.month[:4]) - 2020) * 12 + int(r.month[5:]) - 1
        window = sorted(v for m, v in held if end - 11 <= m <= end) if r.test_key == "hba1c" else [7.0]
        assert r.n == len(window) and r.p25 <= r.p50 <= r.p75
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i for i, v in enumerate(window, start=1) if v == value]
            assert ranks and min(abs(i - math.ceil(q * len(window))) for i in ranks) <= 1 + 0.01 * len(window)


def test_no_lab_values(spark):
    assert lab_summaries.rolling_quantiles(lab_summaries.monthly_sketches(spark.createDataFrame([], SCHEMA))).count() == 0
