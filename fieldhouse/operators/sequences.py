"""Running aggregates and row numbering that stay parallel under key skew.

A plain window sends all rows of a key to one task. Here the rows of a hot key are split into
consecutive blocks. Each block is scanned independently, seeded with the aggregate of the
preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from fieldhouse.operators.frames import aggregate_by_key
from fieldhouse.runtime import checkpoint, get_shuffle_partitions

# A key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS = 2_000

_NO_BLOCKS = "NULL"
_MIN_BLOCKS = 2**4
_MAX_BLOCKS = 2**12


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the values of preceding rows.

    ``running`` is the window aggregate. ``whole`` computes the same result for an unsorted block,
    given the value and the sort key.
    """

    value: Column
    running: Callable[[Column], Column]
    whole: Callable[[Column, Column], Column]


def running_last(value: Column) -> RunningAggregate:
    """Return a running aggregate for the last non-null value."""
    return RunningAggregate(
        value,
        lambda values: last(values, ignorenulls=True),
        lambda values, order: max_by(values, when(values.isNotNull(), order)),
    )


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda values, _: F.sum(values))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, lambda values, _: F.min(values))


def hot_key_blocks(rows: DataFrame, key: Sequence[str], position: str) -> str:
    """Return SQL for a block ID that increases with ``position`` for hot keys and is otherwise null.

    There are about as many blocks as shuffle partitions, and a key is hot if it exceeds one block.
    A single pass with two fixed-size sketches finds the hot keys and the quantiles of the numeric
    ``position``. The sketches only affect partitioning; they never change the result.
    """
    bits = (get_shuffle_partitions(rows.sparkSession) - 1).bit_length()
    n_blocks = min(max(2**bits, _MIN_BLOCKS), _MAX_BLOCKS)
    key_hash = f"xxhash64({', '.join(key)})"
    percentiles = ", ".join(f"{block / n_blocks}D" for block in range(n_blocks))
    n_rows, top_keys, block_starts = rows.selectExpr(
        "count(*)",
        f"approx_top_k({key_hash}, {n_blocks}, {16 * n_blocks})",
        f"percentile_approx({position}, array({percentiles}), {8 * n_blocks})",
    ).first()
    hot_threshold = max(n_rows / n_blocks, MIN_HOT_ROWS)
    hot_hashes = [
        f"{hash_value}L" for hash_value, count in top_keys if count > hot_threshold
    ]
    if not hot_hashes:
        return _NO_BLOCKS
    return f"IF({key_hash} IN ({', '.join(hot_hashes)}), {_binary_search_sql(block_starts, position)}, NULL)"


def preceding_rows_window(
    partition_by: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    block_expr: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate over the preceding rows of the same key, or null if none exist.

    The first ``order`` column must be a non-null integer. ``rows`` is read up to three times, so
    checkpoint it first if it is expensive, or pass the ``block_expr`` of a similar but cheaper
    DataFrame.
    """
    values = {name: agg.value for name, agg in aggregates.items()}
    block_expr = block_expr or hot_key_blocks(rows, key, order[0])

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg.running(col(name)).over(window)
            for name, agg in aggregates.items()
        }

    if block_expr == _NO_BLOCKS:
        return rows.withColumns(values).withColumns(
            aggregate_over(preceding_rows_window(key, order))
        )
    with_blocks = rows.withColumns(
        {**values, "_block": expr(block_expr), "_is_row": lit(True)}
    )
    sort_key = struct(*order)
    block_aggs = {
        name: agg.whole(col(name), sort_key) for name, agg in aggregates.items()
    }
    block_summaries = aggregate_by_key(
        with_blocks.filter("_block IS NOT NULL"), [*key, "_block"], **block_aggs
    )
    seed_rows = block_summaries.withColumns(
        {
            **aggregate_over(preceding_rows_window(key, ["_block"])),
            "_is_row": lit(False),
        }
    )
    return (
        with_blocks.unionByName(seed_rows, allowMissingColumns=True)
        # Force a shuffle: the window would otherwise reuse an upstream join's partitioning by key.
        .repartition(*key, "_block")
        .withColumns(
            aggregate_over(preceding_rows_window([*key, "_block"], ["_is_row", *order]))
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_row_number_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. ``order`` is as in :func:`with_running_aggregates`."""
    with_counts = with_running_aggregates(
        rows, key, order, **{output_col: running_sum(lit(1))}
    )
    return with_counts.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in a total order, using a range sort and per-partition offsets."""
    sorted_rows = checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_rows.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += n_rows
    row_number = expr(f"_id + {_bigint_array_sql(offsets)}[_part]")
    return sorted_rows.withColumn(output_col, row_number).drop("_part", "_id")


def _binary_search_sql(block_starts: Sequence[int], position: str) -> str:
    """Return SQL for the index of the last of 2^n ascending ``block_starts`` <= ``position``."""
    strides = [
        len(block_starts) >> shift for shift in range(1, len(block_starts).bit_length())
    ]
    candidate_start = f"{_bigint_array_sql(block_starts)}[found + stride]"
    step = (
        f"(found, stride) -> IF({position} >= {candidate_start}, found + stride, found)"
    )
    return f"aggregate({_bigint_array_sql(strides)}, 0L, {step})"


def _bigint_array_sql(numbers: Sequence[int]) -> str:
    return f"array({', '.join(f'{number}L' for number in numbers)})"
