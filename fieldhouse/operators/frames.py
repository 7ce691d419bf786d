"""General-purpose DataFrame helpers for unions, join hints and aggregations."""

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, max_by, struct

from fieldhouse.sources.files import Folder

# This many narrow rows (a few numbers or keys each) take up tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_MIN_SHUFFLE_BYTES = 1 << 20
_MIN_BYTES_PER_CORE = 1 << 23


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def large(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for joins where both sides grow with the number of matches.

    Their keys compress so well that Spark, estimating from file sizes, would otherwise broadcast
    millions of rows.
    """
    return rows.hint("merge")


def hint_shuffle_hash(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join of narrow rows, one per key, to wide rows partitioned by that key.

    Each task builds a hash table from its narrow rows, so the wide rows are not sorted or spilled.
    """
    return lookup_df.hint("shuffle_hash")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count narrow, materialized rows and hint a broadcast join, or sort-merge if too many."""
    return broadcast(rows) if is_broadcastable(rows.count()) else large(rows)


def is_broadcastable(n_rows: int) -> bool:
    """Check whether ``n_rows`` narrow rows are within the broadcast threshold."""
    return n_rows <= MAX_BROADCAST_ROWS


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` value.

    Uses an aggregate rather than a window, so each task shuffles only one row even for a hot key.
    """
    value_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in key)
    latest = max_by(expr(f"struct({value_cols})"), order_by)
    return rows.groupBy(*key).agg(latest.alias("latest")).select(*key, "latest.*")


def filter_from_min_seq(history_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Filter ``history_df`` to rows at or after the minimum ``seq`` of ``recent_df``.

    Returns no rows if ``recent_df`` is empty. Spark computes the bound as a scalar subquery and
    pushes it down to the scan of ``history_df``, which skips older row groups.
    """
    return history_df.filter(col("seq") >= recent_df.agg(F.min("seq")).scalar())


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by key so that the result can be joined back to rows with skewed keys.

    Grouping by a struct forces that join to reshuffle the aggregates. Adaptive query execution
    splits a skewed join key only if both sides come directly from a shuffle.
    """
    agg_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated_df = rows.groupBy(struct(*key).alias("grouped")).agg(*agg_cols)
    return aggregated_df.select("grouped.*", *aggregates)


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row without moving a whole group into one task."""
    return rows.join(aggregate_by_key(rows, key, **aggregates), list(key), "left")


def with_pushdown_barrier(
    rows: DataFrame, name: str, expensive_expr: Column
) -> DataFrame:
    """Add a column that blocks predicate pushdown, so downstream filters do not recompute it."""
    return rows.select("*", explode(array(expensive_expr)).alias(name))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files for expensive per-row work; leave others unchanged.

    Text compresses so well that files too small to give every core a split can still be costly to
    process.
    """
    spark = scan_df.sparkSession
    files = scan_df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return scan_df
    total_bytes = sum(Folder(spark, unquote(file)).size() for file in files)
    should_repartition = _MIN_SHUFFLE_BYTES < total_bytes < cores * _MIN_BYTES_PER_CORE
    return scan_df.repartition(cores) if should_repartition else scan_df
