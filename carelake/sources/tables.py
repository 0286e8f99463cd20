"""The landed clinical tables, one Parquet dataset per source."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PATIENT_TABLES = ("alpha_patients", "beta_patients")
FACT_TABLES = ("lab_results", "diagnoses", "medications", "variants")
NOTE_TABLE = "clinical_notes"
LANDING_TABLE = "landing_files"
ALL_TABLES = PATIENT_TABLES + FACT_TABLES + (NOTE_TABLE,)

# Dataset name of each fact table as used in reports.
FACT_DATASETS = {"lab_results": "labs", "diagnoses": "diagnoses",
                 "medications": "medications", "variants": "variants"}

LINEAGE = ("_source_file", "_ingestion_time", "_dataset", "_batch_id", "ingest_date")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """A Parquet table that a job adds to, or None before its first rows; other read errors are raised.

    With a schema no file is opened to learn the columns.
    """
    try:
        return spark.read.schema(schema).parquet(path) if schema else spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class Tables:
    """Lazy access to the tables under one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
