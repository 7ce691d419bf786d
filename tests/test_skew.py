"""Tests that skew handling splits hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, last, spark_partition_id

from fieldhouse.operators import sequences
from fieldhouse.operators.frames import with_group_aggregates
from fieldhouse.runtime import session_settings
from tests.support import assert_rows_equal

N_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows with very unevenly spaced positions: 1/3 share a hot key, 1/6 have a null key."""
    return spark.range(N_ROWS).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id % 499) END AS key",
        "id * id * id - 1000000 AS position",
        "IF(id % 7 = 0 AND id NOT BETWEEN 5000 AND 15000, hash(id), NULL) AS value",
    )


def test_only_hot_keys_are_split_and_blocks_are_balanced(skewed):
    block_expr = sequences.hot_key_blocks(skewed, ["key"], "position")
    block_sizes = (
        skewed.groupBy("key", expr(block_expr).alias("block")).count().collect()
    )
    assert {row.key for row in block_sizes if row.block is not None} == {"hot", None}
    assert max(row["count"] for row in block_sizes) < N_ROWS / 30


def test_running_aggregates_match_window_functions(skewed):
    value = col("value")
    actual_df = sequences.with_running_aggregates(
        skewed,
        ["key"],
        ["position"],
        last=sequences.running_last(value),
        total=sequences.running_sum(value),
        least=sequences.running_min(value),
    )
    key_window = Window.partitionBy("key").orderBy("position")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        *[
            agg.over(preceding_window)
            for agg in (last(value, True), F.sum(value), F.min(value))
        ],
    )
    assert_rows_equal(actual_df, expected_df.collect())


def test_hot_key_is_split_even_when_input_is_partitioned_by_key(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = sequences.with_row_number_per_key(
            skewed.repartition("key"), ["key"], ["position"], "n"
        )
        rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == "hot"}) > 4


def test_global_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = sequences.with_global_row_number(
            skewed, ["key", "position"], "number"
        )
    sorted_rows = skewed.orderBy("key", "position").collect()
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows_equal(
        numbered_df, [(*row, number) for number, row in enumerate(sorted_rows, 1)]
    )


def test_group_aggregates_use_aqe_skew_join(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        counted_df = with_group_aggregates(skewed, ["key"], n_rows=count("*"))
        assert {row.n_rows for row in counted_df.collect() if row.key == "hot"} == {
            N_ROWS / 3
        }
        assert "skew=true" in counted_df._jdf.queryExecution().executedPlan().toString()
