"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the engine is tuned for: adaptive execution re-plans joins at run
# time (a small side measured after its shuffle becomes a broadcast; skewed
# partitions are split), timestamps are read and written in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "carelake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a fresh temporary folder; a cluster
    session must name a shared folder, since executors cannot see a
    machine-local one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="carelake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


#: Lists that take down the work folders made while they are in use, innermost last.
_records: list[list[str]] = []


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder under the shared work root."""
    path = f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    for record in _records:
        record.append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame as written to the work folder, for results that are read several times.

    Spark then computes it once, and knows its size when it plans a join with it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def side_by_side(spark: SparkSession, actions: list[Callable[[], object]], at_once: int = 4) -> list:
    """Results of actions that don't need each other, a few at a time, so that small Spark jobs don't leave a cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]]


@contextmanager
def recorded_work_dirs(record: list[str]) -> Iterator[None]:
    """Adds to ``record`` every work folder made within the block, so that ``discard`` can delete them later."""
    _records.append(record)
    try:
        yield
    finally:
        _records.remove(record)


def discard(spark: SparkSession, record: list[str]) -> None:
    """Deletes recorded work folders, once nothing reads them any more, and empties the record."""
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    while record:
        path = jvm.org.apache.hadoop.fs.Path(record.pop())
        path.getFileSystem(conf).delete(path, True)


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Arrow-batch functions are then usable on executors even when the
    package is not installed there (for example when run from a checkout).
    """
    import carelake
    from pyspark import cloudpickle
    try:
        cloudpickle.register_pickle_by_value(carelake)
    except ValueError:
        pass
