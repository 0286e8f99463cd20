"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carelake.session import new_work_dir


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents, the same in every run.

    ``labels`` has doc_id and an integer label; null labels don't count, and of several
    labels for a document the smallest does. The labels drawn are few enough to broadcast.
    """
    drawn = (labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    path = new_work_dir(docs.sparkSession, "labelled")
    docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").write.parquet(path)
    return docs.sparkSession.read.parquet(path)
