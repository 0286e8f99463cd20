"""Incoming files landed continuously as they arrive."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.landing import land_incoming_files, landing_log
from carelake.streaming.common import file_stream, run_available


def stream_land_incoming_files(spark: SparkSession, source_dir: str, state_dir: str, schema,
                               files_per_trigger: int = 1) -> DataFrame:
    """Land each new file once, dated by the UTC day of its modification time.

    Each batch lands its files in one run, or per arrival day if a path came more than once; landing skips a name already
    landed for that day, so a batch replayed after a restart adds nothing.
    The outcomes come from the log of the raw zone, which is written with the
    landing itself, so no stop can part them.
    """
    raw = os.path.join(state_dir, "raw")
    files = file_stream(spark, source_dir, schema, files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        day, now = F.to_date("modification_time"), dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        n, paths, days = batch.agg(F.count("path"), F.count_distinct("path"), F.collect_set(day)).first()
        if n == paths:
            land_incoming_files(batch, day, raw, now)
            return
        for each in sorted(days):
            land_incoming_files(batch.where(day == F.lit(each)), each, raw, now)

    run_available(files, state_dir, land)
    return landing_report(spark, raw)


def landing_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """The first outcome of each path other than being skipped, which is what a replayed batch logs."""
    first = F.min_by(F.struct("dataset", "status", "row_count", "ingest_date"), F.struct(F.col("status") == "skipped", "logged_at"))
    return landing_log(spark, raw_root).groupBy("path").agg(first.alias("first")).select("path", "first.*")
