"""Compute exact phrase (n-gram) counts for a corpus using range-partitioned weighted automata.

A phrase is keyed by its language and its words. Each text shard is pre-aggregated into one count
transducer, so a phrase is shuffled once per shard however often it occurs there. The transducer is
split at range boundaries (``fences``), and the partial transducers for each range are merged.
Boundaries are whole phrases, so even phrases starting with the same very common word are spread
over many ranges. They are sampled, but only affect load balancing: the counts are always exact.

A shard is split into at most ``fan_out`` ranges. If those would be too large for one task, their
partial transducers are merged in groups and repartitioned, over as many levels as needed.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from fieldhouse.llm.arrays import let
from fieldhouse.llm.automata import END, PrefixTree, Transducer, encode_symbols, union
from fieldhouse.llm.batches import (
    build_binary_array,
    flatten_to_bytes,
    rebatch_by_bytes,
)
from fieldhouse.llm.documents import lower_ascii
from fieldhouse.operators.frames import broadcast_if_small, large, aggregate_by_key
from fieldhouse.operators.sequences import with_global_row_number
from fieldhouse.runtime import Keep

# Phrases never cross a delimiter. Separators only split the words within a phrase.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
WORD_SEPARATORS = " \t"

_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + PHRASE_DELIMITERS + WORD_SEPARATORS).encode(),
    (
        string.ascii_lowercase
        + "\n" * len(PHRASE_DELIMITERS)
        + " " * len(WORD_SEPARATORS)
    ).encode(),
)
_SAMPLES_PER_RANGE = 32
_SAMPLE_BYTES = 64
_PARTIAL_COUNTS_SCHEMA = "range long, group long, transducer binary"


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which do not affect results. Byte sizes refer to the input text."""

    shard_bytes: int = 1 << 22
    range_bytes: int = 1 << 24
    fan_out: int = 256
    lookups_per_task: int = 1 << 18


DEFAULT_PARTITION_CONFIG = PartitionConfig()


@dataclass(frozen=True)
class _RangeBoundaries:
    """Boundary ``number`` n starts leaf range n. A parent range takes the id of its first leaf."""

    fences: DataFrame
    fan_out: int
    levels: int

    @property
    def strides(self) -> list[int]:
        """The number of leaf ranges per range at each level, from the top down."""
        return [self.fan_out**level for level in reversed(range(self.levels))]

    def inner_fences(self, stride: int) -> DataFrame:
        """Return the sorted ``fences`` (fewer than ``fan_out``) splitting each ``range`` by stride."""
        parent_stride = stride * self.fan_out
        inner = self.fences.filter(
            f"number % {stride} = 0 AND number % {parent_stride} > 0"
        )
        boundaries_df = inner.selectExpr(
            "key", f"number - number % {parent_stride} AS range"
        )
        return aggregate_by_key(
            boundaries_df, ["range"], fences=sort_array(collect_list("key"))
        )

    def top_fences(self) -> list[bytes]:
        top_row = self.inner_fences(self.strides[0]).first()
        return list(map(bytes, top_row.fences)) if top_row else []

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the leaf ``range`` of each row's ``key``, using a binary search at each level."""
        hex_literals = ", ".join(
            f"X'{boundary.hex()}'" for boundary in self.top_fences()
        )
        top_boundaries = expr(f"CAST(array({hex_literals}) AS array<binary>)")
        df = df.withColumn("range", self._passed(top_boundaries) * self.strides[0])
        for stride in self.strides[1:]:
            df = (
                df.join(large(self.inner_fences(stride)), "range", "left")
                .withColumn(
                    "range", col("range") + self._passed(col("fences")) * stride
                )
                .drop("fences")
            )
        return df

    def _passed(self, boundaries: Column) -> Column:
        def advance(position: Column, step: Column) -> Column:
            can_advance = get(boundaries, position + step - 1) <= col("key")
            return when(can_advance, position + step).otherwise(position)

        steps = [1 << bit for bit in reversed(range(self.fan_out.bit_length()))]
        return aggregate(lit(steps), lit(0), advance).cast("long")


@dataclass(frozen=True)
class PhraseCounts:
    """One serialised ``transducer`` per ``range``, holding the phrases that meet the minimum count."""

    transducers: DataFrame
    ranges: _RangeBoundaries
    sizing: PartitionConfig

    def entries(self) -> DataFrame:
        """Return each phrase's ``lang``, ``words`` and ``count``. The empty phrase counts all words."""

        def decode_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            schema = pa.schema({"key": pa.string(), "count": pa.int64()})
            for batch in batches:
                for serialised in batch["transducer"]:
                    tree = union([Transducer.from_bytes(serialised.as_py())])
                    yield from tree.entries().cast(schema).to_batches()

        return (
            self.transducers.mapInArrow(decode_entries, "key string, count long")
            .selectExpr("split(key, ' ') AS symbols", "count")
            .selectExpr(
                "string(unhex(symbols[0])) AS lang",
                "slice(symbols, 2, size(symbols) - 2) AS words",
                "count",
            )
        )

    def look_up(self, df: DataFrame, materialise: Keep) -> DataFrame:
        """Replace each row's ``words`` with their ``count`` in its ``lang``, or null if too rare.

        The lookup keys for a range are compiled into an acceptor and composed with the range's
        transducer. Hot ranges, such as that of a common word, are salted across multiple tasks.
        """

        def look_up_counts(queries: pa.Table, transducers: pa.Table) -> pa.Table:
            counts = pa.nulls(len(queries), pa.int64())
            if len(queries) and len(transducers):
                acceptor = PrefixTree.accepting(queries["key"].unique())
                matches = (
                    _deserialise_transducers(transducers)[0].compose(acceptor).entries()
                )
                keys = queries["key"].cast(matches["key"].type)
                counts = matches["count"].take(pc.index_in(keys, matches["key"]))
            return pa.table({"row": queries["row"], "count": counts})

        payload = struct(*(name for name in df.columns if name != "words")).alias("row")
        key = concat_ws(" ", F.hex("lang"), "words", lit("")).cast("binary")
        queries_df = materialise(
            self.ranges.locate(df.select(payload, key.alias("key")))
        )
        n_slices = F.ceil(count("*") / self.sizing.lookups_per_task)
        slice_counts_df = broadcast_if_small(
            materialise(aggregate_by_key(queries_df, ["range"], n_slices=n_slices))
        )
        salted_df = queries_df.join(slice_counts_df, "range").selectExpr(
            "range", "pmod(xxhash64(row), n_slices) AS slice", "key", "row"
        )
        replicated_df = self.transducers.join(slice_counts_df, "range").selectExpr(
            "range", "explode(sequence(0L, n_slices - 1)) AS slice", "transducer"
        )
        cogrouped = salted_df.groupBy("range", "slice").cogroup(
            replicated_df.groupBy("range", "slice")
        )
        schema = queries_df.selectExpr("row", "bigint(NULL) AS count").schema
        return cogrouped.applyInArrow(look_up_counts, schema).select("row.*", "count")


def count_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    materialise: Keep,
    config: PartitionConfig = DEFAULT_PARTITION_CONFIG,
) -> PhraseCounts:
    """Count the phrases of up to ``max_words`` words in ``text``, for each non-null ``lang``.

    Phrases that occur at least ``min_count`` times in total are stored using ``materialise``.
    """
    encoded_df = texts.select(
        concat(F.hex("lang"), lit(" ")).alias("lang"),
        concat(make_valid_utf8("text"), lit("\n")).cast("binary").alias("text"),
    )
    ranges = _compute_range_boundaries(encoded_df, config, materialise)
    top_stride, *finer_strides = ranges.strides
    top_boundaries = ranges.top_fences()

    def partition_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, config.shard_bytes):
            for tree in _build_shard_trees(batch, max_words, 2 * config.shard_bytes):
                yield from _partition_tree(
                    tree, top_boundaries, 0, 0, top_stride
                ).to_batches()

    def merge_counts(parts: pa.Table) -> pa.Table:
        merged = union(_deserialise_transducers(parts), min_count).minimised()
        return pa.table(
            {"range": parts["range"][:1], "transducer": [merged.to_bytes()]}
        )

    # A retried task may shard its input differently, so all of its shards go to the same group.
    group_id = spark_partition_id().cast("long") % top_stride
    parts = encoded_df.mapInArrow(partition_shards, _PARTIAL_COUNTS_SCHEMA).withColumn(
        "group", group_id
    )
    for stride in finer_strides:
        group_ids = explode(
            sequence(lit(0).cast("long"), lit(stride * ranges.fan_out - 1))
        )
        boundaries_df = ranges.inner_fences(stride).withColumn("group", group_ids)
        cogrouped = parts.groupBy("range", "group").cogroup(
            boundaries_df.groupBy("range", "group")
        )
        parts = materialise(
            cogrouped.applyInArrow(
                partial(_merge_and_repartition, stride), _PARTIAL_COUNTS_SCHEMA
            )
        )
    totals_df = parts.groupBy("range").applyInArrow(
        merge_counts, "range long, transducer binary"
    )
    return PhraseCounts(materialise(totals_df), ranges, config)


def _compute_range_boundaries(
    encoded_df: DataFrame, config: PartitionConfig, materialise: Keep
) -> _RangeBoundaries:
    """Sample phrases at evenly spaced byte offsets and use their quantiles as range boundaries."""
    n_bytes = encoded_df.agg(F.sum(length("text"))).first()[0] or 0
    min_ranges = max(n_bytes / config.range_bytes, config.fan_out)
    levels = 1
    while config.fan_out**levels < min_ranges:
        levels += 1
    fan_out = ceil(min_ranges ** (1 / levels))
    n_ranges = fan_out**levels
    sample_interval = lit(n_bytes // (n_ranges * _SAMPLES_PER_RANGE) + 1)

    def sample_excerpts(text: Column) -> Column:
        """Sample excerpts at regular offsets, wrapping around from the last word to the first."""
        first_offset = pmod(F.hash(text), sample_interval) + 1
        size = length(text)
        prefix = substring(text, 1, _SAMPLE_BYTES)
        return transform(
            when(first_offset <= size, sequence(first_offset, size, sample_interval)),
            lambda offset: concat(
                substring(text, offset, _SAMPLE_BYTES), lit(b"\n"), prefix
            ),
        )

    separator_pattern = f"[{PHRASE_DELIMITERS}{WORD_SEPARATORS}]+"
    excerpt = lower_ascii(make_valid_utf8(col("excerpt").cast("string")))
    next_words = regexp_extract(
        excerpt, f"{separator_pattern}([^{PHRASE_DELIMITERS}]*)", 1
    )
    phrase = regexp_replace(next_words, separator_pattern, " ")
    sample_df = encoded_df.select(
        "lang", explode(let(col("text"), sample_excerpts)).alias("excerpt")
    )
    keys_df = sample_df.select(
        concat("lang", phrase).cast("binary").alias("key"), "excerpt"
    )
    boundaries_df = (
        with_global_row_number(materialise(keys_df), ["key", "excerpt"], "place")
        .filter(f"place % {_SAMPLES_PER_RANGE} = 0")
        .selectExpr("key", f"place DIV {_SAMPLES_PER_RANGE} AS number")
    )
    return _RangeBoundaries(
        materialise(boundaries_df.filter(col("number") < n_ranges)), fan_out, levels
    )


def _build_shard_trees(
    batch: pa.RecordBatch, max_words: int, max_bytes: int
) -> Iterator[PrefixTree]:
    """Yield a prefix tree of phrase counts for each shard. A very long text spans several shards."""
    data, offsets = flatten_to_bytes(batch["text"])
    langs = batch["lang"].cast(pa.large_binary())
    shard_start = 0
    shard_size = max_bytes
    while shard_start < len(data):
        normalised = np.frombuffer(
            data[shard_start : shard_start + shard_size]
            .tobytes()
            .translate(_NORMALISATION_TABLE)
            + b" ",
            np.uint8,
        )
        words, word_starts = _words(normalised)
        # The last word may be truncated, so phrases that include it are deferred to the next shard.
        is_last = shard_start + shard_size >= len(data)
        n_phrases = len(words) if is_last else len(words) - max_words
        if n_phrases <= 0 and not is_last:
            shard_size *= 2
            continue
        symbols, labels = encode_symbols(pa.concat_arrays([words, langs]))
        segment_ids = np.searchsorted(
            np.flatnonzero(normalised == ord("\n")), word_starts
        )
        row_indices = (
            np.searchsorted(offsets, shard_start + word_starts[:n_phrases], "right") - 1
        )
        columns = [labels[len(words) + row_indices]]
        padding = np.full(max_words, END, np.int32)
        labels = np.append(labels, padding)
        segment_ids = np.append(segment_ids, padding)
        for window in (slice(shift, shift + n_phrases) for shift in range(max_words)):
            columns.append(
                np.where(
                    segment_ids[window] == segment_ids[:n_phrases], labels[window], END
                )
            )
        yield PrefixTree.counting(symbols, columns)
        shard_start = len(data) if is_last else shard_start + word_starts[n_phrases]
        shard_size = max_bytes


def _words(normalised: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split normalised bytes, which must end in a space, into word symbols and start offsets."""
    in_word = (normalised != ord(" ")) & (normalised != ord("\n"))
    is_boundary = np.diff(in_word, prepend=False)
    starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
    word_bytes = np.where(in_word, normalised, ord(" "))[in_word | is_boundary]
    return build_binary_array(word_bytes, ends - starts + 1), starts


def _partition_tree(
    tree: PrefixTree,
    boundaries: Sequence[bytes],
    range_id: int,
    group_id: int,
    stride: int,
) -> pa.Table:
    """Split the tree for ``range_id`` at the boundaries into a serialised transducer per subrange."""
    schema = pa.schema(
        {"range": pa.int64(), "group": pa.int64(), "transducer": pa.binary()}
    )
    serialised = {
        range_id + index * stride: subtree.minimised().to_bytes()
        for index, subtree in tree.cut(boundaries)
    }
    return pa.table(
        [[*serialised], [group_id % stride] * len(serialised), [*serialised.values()]],
        schema=schema,
    )


def _merge_and_repartition(stride: int, parts: pa.Table, inner: pa.Table) -> pa.Table:
    if not len(parts):
        return parts
    boundaries = inner["fences"][0].as_py() if len(inner) else []
    range_id = parts["range"][0].as_py()
    group_id = parts["group"][0].as_py()
    return _partition_tree(
        union(_deserialise_transducers(parts)), boundaries, range_id, group_id, stride
    )


def _deserialise_transducers(table: pa.Table) -> list[Transducer]:
    return [
        Transducer.from_bytes(serialised.as_py()) for serialised in table["transducer"]
    ]
