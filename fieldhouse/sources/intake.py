"""Read a log incrementally by file, so that a refresh opens only files with unprocessed responses.

The store tracks which files have been read for a set of feeds, and which endpoints are still
*pending* in each because they were out of scope. A file is opened if it is new, has been replaced,
or contains a pending endpoint that is now in scope. Late responses arrive in new files as usual.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fieldhouse.model.feeds import LOG_SCHEMA, OK, TEAM_FEED, Feed
from fieldhouse.model.tables import LEDGER, partition_by_day, derived_table
from fieldhouse.operators.frames import filter_from_min_seq, union_all
from fieldhouse.operators.payloads import is_in_feeds, select_feed_responses
from fieldhouse.sources.files import Folder, escaped
from fieldhouse.sources.store import Store

# Per set of ``feeds``: one row for each file that has been read, and one for each pending endpoint.
INTAKE = derived_table(
    "log_intake",
    ("feeds", "file", "endpoint"),
    partition_by_day("modified_date", "modified_at"),
    feeds="string",
    file="string",
    n_bytes="bigint",
    modified_at="timestamp",
    endpoint="string",
    last_seq="bigint",
)

_FILE_COLUMNS = ["file", "n_bytes", "modified_at"]
_FILE_METADATA_EXPRS = [
    "_metadata.file_path AS file",
    "_metadata.file_size AS n_bytes",
    "_metadata.file_modification_time AS modified_at",
]


class LogFiles:
    """A snapshot of a log's file listing. Only file metadata is collected to the driver."""

    def __init__(self, spark: SparkSession, path: str):
        self.sparkSession = spark
        self._options = {"basePath": path} if Folder(spark, path).exists() else {}
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        self._files = listing.selectExpr("path", *_FILE_METADATA_EXPRS)

    @contextmanager
    def unread(
        self,
        store: Store,
        feeds: Sequence[Feed],
        filter_in_scope: Callable[[DataFrame], DataFrame],
    ) -> Iterator[DataFrame]:
        """Yield the part of the log that may need processing, then record what is still pending.

        The intake state is a store table, so it is committed atomically with the loaded rows. New
        files only append to it. A date partition is rewritten only if a file was reopened.
        """
        feeds_key = ",".join(feed.name for feed in feeds)
        files_to_read = self._files.withColumn("is_new", lit(True))
        if store.has(INTAKE):
            files_to_read = self._due(
                store.read(INTAKE).filter(col("feeds") == feeds_key),
                feeds,
                filter_in_scope,
            )
        listing = files_to_read.toArrow()
        log = self._open(listing)
        yield log
        if not log.inputFiles():
            return
        files_df = self.sparkSession.createDataFrame(listing).select(
            *_FILE_COLUMNS, lit(feeds_key).alias("feeds")
        )
        intake_df = (
            union_all([files_df, _responses_by_file(log, feeds, store)])
            .groupBy(*_FILE_COLUMNS, "endpoint")
            .agg(F.max("seq").alias("last_seq"), lit(feeds_key).alias("feeds"))
        )
        if all(listing["is_new"].to_pylist()):
            store.append(INTAKE, intake_df)
        else:
            store.replace(INTAKE, files_df, intake_df)

    def since(self, store: Store, min_seq: int) -> DataFrame:
        """Read the log files that may contain responses at or after ``min_seq``."""
        last_seq = F.max("last_seq").alias("last_seq")
        older_files = (
            store.read(INTAKE)
            .groupBy(*_FILE_COLUMNS)
            .agg(last_seq)
            .filter(col("last_seq") < min_seq)
        )
        return self._open(
            self._files.join(older_files, _FILE_COLUMNS, "left_anti").toArrow()
        )

    def _due(
        self,
        intake_df: DataFrame,
        feeds: Sequence[Feed],
        filter_in_scope: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        new_files = self._files.join(
            intake_df.filter("endpoint IS NULL"), _FILE_COLUMNS, "left_anti"
        )
        pending = filter_in_scope(intake_df.withColumn("status", lit(OK)))
        # Pending team pages come into scope only when a new page moves the end of the team list.
        if (
            TEAM_FEED in feeds
            and select_feed_responses(
                self._open(new_files.toArrow()), [TEAM_FEED]
            ).isEmpty()
        ):
            pending = pending.filter(~is_in_feeds([TEAM_FEED]))
        reopened_files = self._files.join(
            pending, _FILE_COLUMNS, "left_semi"
        ).withColumn("is_new", lit(False))
        return new_files.withColumn("is_new", lit(True)).unionByName(reopened_files)

    def _open(self, files: pa.Table) -> DataFrame:
        paths = [escaped(path) for path in files["path"].to_pylist()]
        if not paths:
            return self.sparkSession.createDataFrame([], LOG_SCHEMA).filter("false")
        return (
            self.sparkSession.read.schema(LOG_SCHEMA)
            .options(**self._options)
            .parquet(*paths)
        )


def _responses_by_file(
    log: DataFrame, feeds: Sequence[Feed], store: Store
) -> DataFrame:
    """Return each response's file and ``seq``, plus its ``endpoint`` if not yet in the ledger."""
    responses = select_feed_responses(log.selectExpr("*", *_FILE_METADATA_EXPRS), feeds)
    # Take the minimum seq from the unfiltered log: it scans one column and avoids re-deriving feeds.
    outcomes = filter_from_min_seq(store.read(LEDGER), log).select("seq", "outcome")
    return responses.join(outcomes, "seq", "left").selectExpr(
        *_FILE_COLUMNS, "seq", "IF(outcome IS NULL, endpoint, NULL) AS endpoint"
    )
