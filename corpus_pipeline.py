"""Corpus preparation, from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where sf_dir is the folder of tables, and returns
the documents that go on, with the columns of the input; the last returns packed pieces.
A stage's result has to be written before the next stage starts, since that deletes the
work files behind it.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from carelake.llm import mixing, near_duplicates, packing, quality_classifier, substring_dedup
from carelake.llm.queries import grade_labels, table
from carelake.session import discard, new_work_dir, recorded_work_dirs

#: Work folders behind the result of the latest stage.
_work: list[str] = []


def stage(function: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that first deletes what the one before it has left."""
    @functools.wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _work)
        with recorded_work_dirs(_work):
            return function(spark, docs, sf_dir)
    return run_stage


@stage
def sound_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely poor text than not."""
    model = quality_classifier.train_grades(docs, grade_labels(table(spark, sf_dir, "labels")), n_grades=3)
    graded = quality_classifier.graded_documents(docs, model, least_grade=1)
    return graded.where(F.coalesce(F.col("p_good") >= 0.5, F.lit(True))).select(*docs.columns)


@stage
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


@stage
def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts long passages that several documents share; a document that loses all its text stays, empty."""
    cut = substring_dedup.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@stage
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or samples documents so that their sources reach their target shares."""
    return mixing.mixed_documents(docs)


@stage
def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", sound_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", documents_without_repeats),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on the documents table; each stage's result is written and read again, and deleted after the next."""
    docs, before = table(spark, sf_dir, "documents"), []
    for name, apply in STAGES:
        result = []
        with recorded_work_dirs(result):
            folder = new_work_dir(spark, name.replace(" ", "-"))
        apply(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        discard(spark, before)
        before = result
    discard(spark, _work)
    return docs
