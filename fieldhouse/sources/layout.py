"""Partition layout of the store's tables.

Tournament tables are partitioned as ``season=.../closing_week=.../bucket=...``. The week is the one
in which the tournament was first scheduled to end, so concurrent tournaments are co-located and
partitions for finished weeks are not rewritten. Tournaments without an assigned week, including all
from past seasons, go in week 0. Once assigned one, they move when that partition is next rewritten.
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat_ws

from fieldhouse.model.tables import Table
from fieldhouse.sources.files import Folder, escaped

NO_WEEK = 0

# Each write has its own directory above the partitions, which Spark reads as a partition column.
_WRITE_DIR_PATTERN = re.compile("/write=[0-9a-f]{32}/")
_WEEK_PATTERN = re.compile("(?<=/closing_week=)[0-9]+")


@dataclass(frozen=True)
class Layout:
    """A store's number of ``buckets``, and an optional ``tournament`` to ``closing_week`` lookup."""

    buckets: int
    weeks: DataFrame | None = None

    def labelled(self, df: DataFrame, table: Table) -> DataFrame:
        """Add the table's partition columns to ``df``."""
        if not (partitioning := table.partitioning):
            return df
        partition_exprs = {partitioning.name: partitioning.value}
        if tournament_key := partitioning.tournament:
            partition_exprs["closing_week"] = str(NO_WEEK)
            partition_exprs["bucket"] = f"pmod(hash({tournament_key}), {self.buckets})"
            if self.weeks is not None:
                weeks = self.weeks.toDF("_tournament", "_week")
                df = df.join(weeks, F.expr(f"{tournament_key} = _tournament"), "left")
                partition_exprs["closing_week"] = f"coalesce(_week, {NO_WEEK})"
        select_exprs = [f"{expr} AS {name}" for name, expr in partition_exprs.items()]
        return (
            df.drop(*partition_exprs)
            .selectExpr("*", *select_exprs)
            .drop("_tournament", "_week")
        )

    def gathered(self, df: DataFrame, table: Table) -> DataFrame:
        """Add partition columns and rebalance, to avoid small files and split large partitions."""
        output_df = self.labelled(to_storage_schema(df, table), table)
        return (
            output_df.hint("rebalance", *_get_partition_columns(table))
            if table.partitioning
            else output_df
        )

    def settled(
        self, scanned_df: DataFrame, table: Table, paths: Sequence[str]
    ) -> list[DataFrame]:
        """Split rows read from ``paths`` for rewriting, recomputing partition columns for week 0."""
        weeks = {int(week) for path in paths for week in _WEEK_PATTERN.findall(path)}
        if self.weeks is None or NO_WEEK not in weeks:
            return [scanned_df]
        reassigned_df = self.labelled(
            scanned_df.filter(f"closing_week = {NO_WEEK}"), table
        )
        return [reassigned_df, scanned_df.filter(f"closing_week <> {NO_WEEK}")]


def to_storage_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select the table's file columns, cast to their declared types. Missing columns become null."""
    input_columns = set(df.columns)
    casts = [
        f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.type}) AS {field.name}"
        for field in table.file_fields
    ]
    return df.selectExpr(*casts, *extra_columns)


def write_partitions(df: DataFrame, table: Table, table_dir: str) -> list[str]:
    """Write ``df`` to new partition directories under ``table_dir``, and return their paths."""
    write_dir = f"{table_dir}/write={uuid.uuid4().hex}"
    partition_columns = list(_get_partition_columns(table))
    to_storage_schema(df, table, *partition_columns).write.partitionBy(
        *partition_columns
    ).parquet(write_dir)
    if not partition_columns:
        return [write_dir]
    return Folder(df.sparkSession, write_dir).find(
        "/".join(f"{name}=*" for name in partition_columns)
    )


def read_partitions(
    spark: SparkSession, table: Table, paths: Sequence[str]
) -> DataFrame:
    """Read the given paths of a table, computing partition columns if the paths are unpartitioned."""
    column_types = {field.name: field.type for field in table.file_fields}
    reader = spark.read
    is_partitioned = any(map(place_of, paths))
    if is_partitioned:
        column_types |= {"write": "string"} | _get_partition_columns(table)
        reader = reader.option("basePath", _WRITE_DIR_PATTERN.split(paths[0])[0])
    if paths:
        schema = ", ".join(map(" ".join, column_types.items()))
        df = reader.schema(schema).parquet(*map(escaped, paths))
    else:
        df = to_storage_schema(spark.sql("SELECT 1 WHERE false"), table)
    return df.drop("write") if is_partitioned else Layout(buckets=1).labelled(df, table)


def partition_path_expr(table: Table) -> Column:
    """Build a row's relative partition path, such as ``day=2024-03-01``; empty if unpartitioned."""
    return concat_ws(
        "/",
        *[
            F.expr(f"concat('{name}=', {name})")
            for name in _get_partition_columns(table)
        ],
    )


def collect_partition_paths(table: Table) -> Column:
    """Aggregate rows that have partition columns into their distinct relative partition paths."""
    return collect_set(partition_path_expr(table))


def place_of(path: str) -> str:
    """Extract the relative partition path from a full path; empty if it is not a partition."""
    return "".join(_WRITE_DIR_PATTERN.split(path)[1:])


def prune_partitions(paths: Iterable[str], partitions: Iterable[str]) -> list[str]:
    """Return the paths that may contain rows of ``partitions``, including their week 0 fallbacks."""
    candidates = {
        candidate
        for partition in partitions
        for candidate in (partition, _WEEK_PATTERN.sub(str(NO_WEEK), partition))
    }
    return [path for path in paths if place_of(path) in candidates]


def _get_partition_columns(table: Table) -> dict[str, str]:
    return table.partitioning.columns if table.partitioning else {}
