"""Shared plumbing: run a file stream to the end of what is available."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, source_dir: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """New Parquet files of ``source_dir`` in arrival (modification time) order."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(source_dir))


def run_available(stream: DataFrame, state_dir: str, batch_fn, output_mode: str = "append") -> None:
    """Process every file available now, batch by batch, then stop.

    The checkpoint under ``state_dir`` records offsets and operator state,
    so a restart resumes after the last committed batch.
    """
    q = (stream.writeStream.outputMode(output_mode)
         .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
         .foreachBatch(batch_fn).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
