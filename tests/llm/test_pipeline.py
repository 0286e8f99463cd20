"""The stages of the corpus pipeline, in a row."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from carelake.session import work_root


@pytest.fixture
def folder(spark, documents, prose, odd_rows, tmp_path):
    """Made-up documents: sound prose, copies of it, a shared passage, and poor text that the labels mark."""
    shared = prose(60, 99)
    rows = [*odd_rows, *((100 + i, prose(120, 1000 + i)) for i in range(40)), *((200 + i, prose(120, 1000 + i)) for i in range(5)),
            *((300 + i, f"{prose(90, 50 + i)} {shared}") for i in range(4)), *((400 + i, "$$$ %%% ### " * (30 + i)) for i in range(30))]
    documents([(*r, ["web", "books"][i % 2]) for i, r in enumerate(rows)]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 400), 0) for i in [*range(100, 130), *range(400, 425)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_take_effect_in_turn(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for number, (name, apply) in enumerate(corpus_pipeline.STAGES):
        apply(spark, docs, folder).write.parquet(f"{folder}/{number}")
        before, docs = docs, spark.read.parquet(f"{folder}/{number}")
        seen[name] = docs
        if name != "packing":
            assert docs.columns == before.columns
    ids = {name: Counter(r.doc_id for r in frame.select("doc_id").collect()) for name, frame in seen.items()}
    assert not any(i >= 400 for i in ids["quality classifier"] if i)
    assert all(ids["quality classifier"][i] == 1 for i in range(100, 140))
    distinct = ids["near duplicates"]
    assert all(distinct[i] == 1 for i in [7, *range(100, 140), *range(300, 304)]) and not any(distinct[i] for i in range(200, 205))
    texts = {r.doc_id: r.text or "" for r in seen["repeated passages"].collect()}
    assert [len(texts[i].split()) for i in range(300, 304)] == [90] * 4 and len(texts[7].split()) == 80
    assert set(ids["packing"]) == set(ids["source mix"]) <= set(distinct)


def test_run_leaves_only_its_result(spark, folder):
    root = work_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    assert corpus_pipeline.run(spark, folder).where("length > 0").count() > 40
    left = set(os.listdir(root)) - before
    assert [name for name in left if not name.startswith(("rdd-", "packing-"))] == []
