"""Both sites' patient deliveries as streams merged into a current table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.cleaning import PATIENTS, typed
from carelake.operators.patients import CURRENT_COLUMNS, current_rank, flatten_beta, FLAT_COLUMNS
from carelake.session import work_root
from carelake.streaming.common import file_stream, run_available


def _site(df: DataFrame, site: str, nested: bool) -> DataFrame:
    lineage = ("_source_file", "_ingestion_time", "ingest_date")
    flat = flatten_beta(df, lineage) if nested else df.select(*FLAT_COLUMNS, *lineage)
    return flat.select(F.lit(site).alias("source_site"), *FLAT_COLUMNS, *lineage)


def stream_patient_upsert(spark: SparkSession, alpha_dir: str, beta_dir: str, state_dir: str,
                          alpha_schema, beta_schema, files_per_trigger: int = 1) -> DataFrame:
    """Merge each batch into the current table: matched ids updated when the
    new row wins, new ids inserted, none deleted.

    A batch only adds its best row per patient, and reading the table takes the
    best of these. Nothing is overwritten, so a stop at any point loses no patient,
    and neither a replayed batch nor the batches' order changes the result.
    """
    table = os.path.join(state_dir, "current")
    work_root(spark)
    a = _site(file_stream(spark, alpha_dir, alpha_schema, files_per_trigger), "alpha", False)
    b = _site(file_stream(spark, beta_dir, beta_schema, files_per_trigger), "beta", True)
    rows = typed(a.unionByName(b), PATIENTS, keep=("_ingestion_time",)).where(F.col("patient_id").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = batch.withColumn("_rank", current_rank(batch)).groupBy("patient_id").agg(F.min("_rank").alias("_rank"))
        best.write.mode("append").parquet(table)

    run_available(rows, state_dir, merge)
    return current_table(spark, table)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    t = spark.read.parquet(table).groupBy("patient_id").agg(F.min("_rank").alias("_rank"))
    return t.select(*[F.col(f"_rank.row.{c}").alias(c) for c in CURRENT_COLUMNS])
