"""Readers for the response log, which has one row per delivery of a polled response."""

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.model.feeds import LOG_SCHEMA
from fieldhouse.operators.frames import repartition_small_scan
from fieldhouse.sources.files import Folder


def log_path(data_dir: str) -> str:
    """Return the path of the log in a data directory, next to the store's tables."""
    return f"{data_dir.rstrip('/')}/responses.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def open_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log in a data directory."""
    return read_log(spark, log_path(data_dir))


def open_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrival times of the responses in a data directory's log, one row per delivery."""
    path = f"{data_dir.rstrip('/')}/deliveries.parquet"
    return spark.read.schema("seq bigint, arrived_at timestamp").parquet(path)


def open_log_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log, repartitioned if small, for jobs that parse bodies directly after the scan."""
    return repartition_small_scan(open_log(spark, data_dir))


def stream_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the log as a file stream. ``path`` is a directory that may grow, or a single file."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain file path, but accepts a glob that matches only that file.
    return reader.parquet(
        path if Folder(spark, path).exists() else f"{path[:-1]}[{path[-1]}]"
    )
