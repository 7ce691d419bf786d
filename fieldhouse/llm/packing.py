"""Bin-pack document pieces into as few fixed-length training sequences as possible.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired
greedily first. Smaller pieces are then placed with best-fit decreasing. Pieces of equal length are
interchangeable, so the plan is computed once for the whole corpus from a length histogram, and its
size depends only on the capacity. Each piece is mapped to its placement by its rank.
"""

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldhouse.llm.tokens import SEQUENCE_TOKENS
from fieldhouse.operators.frames import large
from fieldhouse.runtime import checkpoint_to_parquet, get_shuffle_partitions

_UNHASHABLE_TYPE_PATTERN = re.compile("map<|variant")


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    size: int


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` based on its ``length``.

    Sequences are numbered from 0 and filled contiguously. Existing ``sequence_id`` and ``offset``
    columns are replaced; all other columns are preserved, whatever their type. Ties in length are
    broken by a hash of the row's values. Duplicate rows are placed separately, and empty input
    returns an empty result. Raises ``ValueError`` if a length is null, below 1 or above capacity.
    """
    input_df = pieces.drop("sequence_id", "offset")
    hashable_cols = [
        col("row")[name]
        for name, dtype in input_df.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    checkpointed_df = checkpoint_to_parquet(
        input_df.select("length", struct("*").alias("row")).withColumns(
            {"order": xxhash64(*hashable_cols), "copy": monotonically_increasing_id()}
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(checkpointed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    placements = [
        placement._asdict() for placement in plan_packing(histogram, capacity)
    ]
    plan_df = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, schema)
    )
    return (
        _rank_within_length(checkpointed_df)
        .join(broadcast(plan_df), "length")
        .withColumn("place", expr("rank - first_rank"))
        .filter("place >= 0 AND place < n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its ``pieces`` metadata."""
    piece = struct("offset", "length", "doc_id", "piece", "ids")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("parts")
    )
    return grouped_df.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for all pieces from a histogram of their lengths."""
    planner = _PackingPlanner(histogram, capacity)
    planner.match_large(
        [length for length in sorted(histogram) if 3 * length > capacity]
    )
    for length in sorted(histogram, reverse=True):
        planner.fit_best(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._open: list[_SequenceGroup] = []
        self._n_sequences = 0

    def match_large(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining piece with the longest one that still fits, if any."""
        while lengths := [length for length in lengths if self._left[length]]:
            longest = lengths[-1]
            candidates = lengths if self._left[longest] > 1 else lengths[:-1]
            selected = [
                longest,
                *candidates[: bisect_right(candidates, self._capacity - longest)][-1:],
            ]
            sequences = self._new(
                min(self._left[length] // selected.count(length) for length in selected)
            )
            for length in selected:
                sequences = self._put(length, sequences, 1)
            self._offer(sequences)

    def fit_best(self, length: int) -> None:
        """Place pieces by best fit. A chosen gap remains the best fit until no more pieces fit."""
        while remaining := self._left[length]:
            index = bisect_left(self._open, (length,))
            if index < len(self._open):
                gap, first, size = self._open.pop(index)
            else:
                gap, first, size = self._new(
                    max(remaining // (self._capacity // length), 1)
                )
            per_sequence = min(gap // length, remaining)
            n_used = min(size, remaining // per_sequence)
            self._offer(
                self._put(length, _SequenceGroup(gap, first, n_used), per_sequence)
            )
            self._offer(_SequenceGroup(gap, first + n_used, size - n_used))

    def _new(self, size: int) -> _SequenceGroup:
        self._n_sequences += size
        return _SequenceGroup(self._capacity, self._n_sequences - size, size)

    def _put(
        self, length: int, sequences: _SequenceGroup, per_sequence: int
    ) -> _SequenceGroup:
        rank = self._histogram[length] - self._left[length]
        n_pieces = per_sequence * sequences.size
        offset = self._capacity - sequences.gap
        self.placements.append(
            Placement(length, rank, n_pieces, per_sequence, sequences.first, offset)
        )
        self._left[length] -= n_pieces
        return sequences._replace(gap=sequences.gap - per_sequence * length)

    def _offer(self, sequences: _SequenceGroup) -> None:
        if sequences.gap and sequences.size:
            insort(self._open, sequences)


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, in an order that is stable across task retries.

    Full-length pieces may make up most of the corpus. To avoid skew, each length is salted into
    slices that are ranked separately, then offset by the row count of the preceding slices.
    """
    slice_keys = ["length", "slice"]
    n_slices = 4 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("slice", pmod("order", lit(n_slices)))
    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, slice_offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy("order", "copy")
    )
    rank = col("earlier") + row_number - 1
    return salted_df.join(large(offsets_df), slice_keys).select(
        "length", "row", rank.alias("rank")
    )
