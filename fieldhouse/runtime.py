"""Spark session setup, shared scratch storage and concurrent execution of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Default run timestamp for jobs and reports. It is fixed so that results are reproducible;
# the CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2024, 3, 10, 3, tzinfo=UTC)

MAX_CONCURRENT_JOBS = 16

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams never drop late rows, so state never expires. RocksDB keeps it on disk, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # One refresh generates several hundred classes; the default cache holds only a hundred.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_FILE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Keep = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("fieldhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="fieldhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/fieldhouse/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
    """Like :func:`checkpoint`, for large DataFrames: Parquet is compact and supports pruning."""
    spark = rows.sparkSession
    scratch_dir = new_work_dir(spark, "scratch")
    rows.write.partitionBy(*folders).parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def write_with_metrics[T](
    rows: DataFrame, write: Callable[[DataFrame], T], **aggregates: Column
) -> tuple[T, dict[str, Any]]:
    """Write ``rows`` unchanged and collect aggregate metrics during the write, saving a job."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return write(rows.observe(observation, *metrics)), observation.get


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Keep]:
    """Like :func:`scratch_tables`, but delete each table's shuffle files once it is written.

    A long job therefore holds the shuffle files of only one step at a time.
    """
    with (
        scratch_tables(spark) as materialize,
        session_settings(spark, {_SHUFFLE_FILE_CLEANUP_KEY: "true"}),
    ):
        yield materialize


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Keep]:
    """Yield a function that materializes DataFrames as scratch tables, which are deleted on exit.

    Any result needed after the block must be saved with :func:`checkpoint` or written as output.
    """
    scratch_dir = new_work_dir(spark, "scratch")

    def materialize(rows: DataFrame) -> DataFrame:
        table_path = f"{scratch_dir}/{uuid.uuid4().hex}"
        rows.write.parquet(table_path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(table_path)

    try:
        yield materialize
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``rows`` to another session of the same application, so that its settings apply."""
    view_name = f"fieldhouse_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` with their current partitioning, and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. All finish before the first error is raised."""
    jobs = list(jobs)
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
