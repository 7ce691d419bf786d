"""Archive a poller's raw JSON Lines files as a response log partitioned by feed and fetch date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    raise_error,
    xxhash64,
)

from fieldhouse.functions.endpoints import get_feed_name
from fieldhouse.functions.times import utc_date
from fieldhouse.model.feeds import LOG_COLUMNS, LOG_SCHEMA
from fieldhouse.runtime import get_shuffle_partitions
from fieldhouse.sources.files import Folder

# Each partition's responses are split across tasks, with one slice per this many input bytes.
BYTES_PER_SLICE = 1 << 28

_PARTITION_COLUMNS = ("feed", "fetch_date")
_REQUIRED_COLUMNS = ("endpoint", "seq", "fetched_at")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(f"{LOG_SCHEMA}, feed string, fetch_date date").parquet(
        archive_dir
    )


def ingest(spark: SparkSession, input_path: str, archive_dir: str) -> DataFrame:
    """Append new responses from JSON Lines files to the archive, and return the archive.

    A line that is malformed, or lacks ``endpoint``, ``seq`` or ``fetched_at``, fails the job before
    anything is appended. Ingestion is idempotent: ingesting the same files again adds no rows.
    """
    if any(name.endswith(".parquet") for name in _list_dir(spark, archive_dir)):
        raise ValueError(f"{archive_dir} is a log without folders, not an archive")
    raw_df = spark.read.schema(LOG_SCHEMA).option("mode", "FAILFAST").json(input_path)
    validated_df = raw_df.withColumns(
        {
            name: coalesce(name, raise_error(f"A line has no {name}"))
            for name in _REQUIRED_COLUMNS
        }
    )
    responses = _with_partition_columns(validated_df)
    if _is_archive(spark, archive_dir):
        # Duplicates share the original's fetch time, so only these date partitions can contain any.
        date_range = responses.agg(F.min("fetch_date"), F.max("fetch_date")).first()
        archived_df = read_archive(spark, archive_dir).filter(
            col("fetch_date").between(*date_range)
        )
        responses = responses.join(archived_df, "seq", "left_anti")
    # Duplicates share a partition and slice, so one shuffle and sort serve both dedup and write.
    shuffle_keys = [*_PARTITION_COLUMNS, "slice"]
    sliced_df = responses.withColumn(
        "slice", pmod(xxhash64("seq"), _estimate_num_slices(spark, input_path))
    )
    _append_to_archive(
        sliced_df.repartition(*shuffle_keys)
        .dropDuplicates([*shuffle_keys, "seq"])
        .drop("slice"),
        archive_dir,
    )
    return read_archive(spark, archive_dir)


def append_to_log(responses: DataFrame, log_dir: str) -> None:
    """Append responses in the log's existing layout, whether partitioned or flat.

    Spark would ignore files written next to partition directories.
    """
    log_df = responses.select(*LOG_COLUMNS)
    if _is_archive(responses.sparkSession, log_dir):
        # Rebalancing avoids small files, but still splits a partition too large for one task.
        _append_to_archive(
            _with_partition_columns(log_df).hint("rebalance", *_PARTITION_COLUMNS),
            log_dir,
        )
    else:
        log_df.write.parquet(log_dir, "append")


def archive_summary(archive: DataFrame) -> DataFrame:
    """Return response counts, total body length and ``seq`` range for each archive partition."""
    return archive.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("n_responses"),
        count("body").alias("n_bodies"),
        coalesce(F.sum(length("body")), lit(0)).alias("body_chars"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def _with_partition_columns(responses: DataFrame) -> DataFrame:
    return responses.withColumns(
        {
            "feed": get_feed_name(col("endpoint")),
            "fetch_date": utc_date(col("fetched_at")),
        }
    )


def _estimate_num_slices(spark: SparkSession, input_path: str) -> int:
    n_bytes = (
        spark.read.format("binaryFile").load(input_path).agg(F.sum("length")).first()[0]
    )
    return min((n_bytes or 0) // BYTES_PER_SLICE + 1, get_shuffle_partitions(spark))


def _append_to_archive(df: DataFrame, archive_dir: str) -> None:
    df.write.parquet(
        archive_dir, "append", list(_PARTITION_COLUMNS), compression="zstd"
    )


def _is_archive(spark: SparkSession, log_dir: str) -> bool:
    return any(name.startswith("feed=") for name in _list_dir(spark, log_dir))


def _list_dir(spark: SparkSession, path: str) -> list[str]:
    folder = Folder(spark, path)
    return folder.names() if folder.exists() else []
