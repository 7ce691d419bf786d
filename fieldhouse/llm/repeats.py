"""Remove long repeated passages using suffix arrays and longest-previous-factor arrays.

A *window* is the first ``min_length`` bytes of a suffix. A single corpus-wide suffix array would
shuffle one row per byte, so it is built in independent buckets instead:

1. Identical windows have the same *anchor* (minimizer), the minimum hash of their substrings.
   Adjacent windows usually share an anchor and are shuffled together as one text *segment*.
2. A segment with a unique anchor cannot contain a repeat, so its bytes are never fetched.
3. Identical segments are deduplicated to their first occurrence before the shuffle, regardless of
   their count.
4. A bucket that still has too many windows is split using anchors of longer substrings.
5. Each task sorts its buckets' suffixes bytewise. Hashes are used only for partitioning, so results
   are exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    btrim,
    col,
    collect_list,
    expr,
    ifnull,
    inline,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from fieldhouse.llm import suffixes
from fieldhouse.llm.arrays import let, merge_spans, span, complement_spans
from fieldhouse.llm.batches import (
    flatten_to_bytes,
    find_run_starts,
    split_batches_by_bytes,
    expand_counts,
    rebatch_by_key,
)
from fieldhouse.llm.documents import KEY_TYPE, select_keyed_texts
from fieldhouse.operators.frames import large, aggregate_by_key, union_all
from fieldhouse.runtime import Keep, checkpoint, scratch_space, get_shuffle_partitions

MIN_LENGTH = 200
MAX_BUCKET_WINDOWS = 100_000

_BLOCK_BYTES = 1 << 18
_BLOCK_SEGMENTS = 128
_RUN_FIELDS = "offset int, n_windows int, anchor long, recurs boolean"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    max_bucket_windows: int = MAX_BUCKET_WINDOWS,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset. If ``keep_first`` is false, the first
    occurrence is removed too. Matches may overlap but never cross document boundaries.

    Returns each row's ``doc_id``, ``n_bytes``, the byte spans ``repeated`` (all occurrences) and
    ``later`` (all but the first), the remaining bytes ``kept``, and those bytes decoded as ``text``
    with partial UTF-8 characters dropped. Null text is treated as empty. Rows with the same id and
    text count as one document and each get its result; null ids sort last. Text is never truncated.
    Extra columns are ignored, and empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    with_spans = texts.join(
        large(_find_repeated_spans(texts, min_length, max_bucket_windows)),
        "doc",
        "left",
    )
    with_spans = with_spans.withColumns(
        {name: ifnull(name, array()) for name in ("repeated", "later")}
    )
    pieces = _extract_spans(
        complement_spans(col("later" if keep_first else "repeated"), length("text"))
    )
    return with_spans.withColumn("pieces", pieces.cast("array<string>")).select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "repeated",
        "later",
        array_join("pieces", "").cast("binary").alias("kept"),
        array_join(transform("pieces", _trim_to_valid_utf8), "").alias("text"),
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, max_bucket_windows: int
) -> DataFrame:
    """Return the ``repeated`` and ``later`` spans for each ``doc`` that contains a repeat."""
    with scratch_space(texts.sparkSession) as materialize:
        repeated_runs = union_all(
            _mark_repeated_windows(texts, window_size, max_bucket_windows, materialize)
        )
        run_span = span(
            col("start"), col("start") + col("n_windows") + (window_size - 1)
        )
        spans = repeated_runs.groupBy("doc").agg(
            merge_spans(collect_list(run_span)).alias("repeated"),
            merge_spans(collect_list(when(col("later"), run_span))).alias("later"),
        )
        return checkpoint(materialize(spans))


def _mark_repeated_windows(
    texts: DataFrame, window_size: int, max_bucket_windows: int, materialize: Keep
) -> Iterator[DataFrame]:
    """Yield runs of repeated windows, flagging all but the first occurrence as ``later``."""
    slack = window_size * 3 // 5
    segments = materialize(
        _find_candidate_segments(texts, window_size, window_size - slack, materialize)
    )
    while True:
        unique_segments = materialize(_deduplicate_segments(segments))
        duplicates = segments.join(
            large(unique_segments), ["doc", "start"], "left_anti"
        )
        yield duplicates.select(
            "doc", "start", "n_windows", lit(True).alias("later")
        ).distinct()
        bucket_sizes = aggregate_by_key(
            unique_segments, ["anchor"], size=F.sum("n_windows")
        )
        oversized = materialize(bucket_sizes.filter(col("size") > max_bucket_windows))
        # With zero slack an anchor hashes a whole window, whose duplicates were just removed.
        if not slack or oversized.isEmpty():
            yield _find_repeats_in_buckets(unique_segments, window_size)
            return
        yield _find_repeats_in_buckets(
            unique_segments.join(oversized, "anchor", "left_anti"), window_size
        )
        slack //= 5
        to_split = unique_segments.join(oversized, "anchor", "left_semi")
        segments = materialize(
            _split_segments(to_split, window_size, window_size - slack)
        )


def _find_candidate_segments(
    texts: DataFrame, window_size: int, gram_size: int, materialize: Keep
) -> DataFrame:
    """Return the segments that may contain a repeated window, with their ``text``."""
    runs = materialize(
        _explode_anchor_runs(
            texts.select("doc", "text"), ["doc"], window_size, gram_size
        )
    )
    anchors = aggregate_by_key(
        runs, ["anchor"], shared=expr("count(*) > 1 OR bool_or(recurs)")
    )
    candidate_runs = (
        runs.join(large(anchors.filter("shared")), "anchor", "left_semi")
        .groupBy("doc")
        .agg(expr("collect_set(struct(offset AS start, n_windows, anchor)) AS runs"))
    )
    spans = transform(
        "runs", lambda run: span(run.start, run.start + run.n_windows + window_size - 1)
    )
    segments = zip_with(
        "runs",
        _extract_spans(spans),
        lambda run, segment: run.withField("text", segment),
    )
    return (
        texts.join(large(candidate_runs), "doc")
        .select("doc", inline(segments))
        .withColumn("copied", lit(False))
    )


def _extract_spans(spans: Column) -> Column:
    """Extract spans of the binary ``text`` column, binding it once because each read copies it."""

    def slice_text(text: Column) -> Column:
        return transform(spans, lambda s: substring(text, s.start + 1, s.end - s.start))

    return let(col("text"), slice_text)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each segment, setting ``copied`` if it also occurs elsewhere."""
    position = struct("doc", "start")
    has_duplicates = (F.min(position) != F.max(position)) | bool_or("copied")
    return (
        segments.groupBy("anchor", "n_windows", "text")
        .agg(F.min(position).alias("place"), has_duplicates.alias("copied"))
        .select("place.*", "n_windows", "anchor", "text", "copied")
    )


def _split_segments(segments: DataFrame, window_size: int, gram_size: int) -> DataFrame:
    """Split segments using anchors computed from longer substrings."""
    parent_segments = segments.select("doc", "start", "text", "copied")
    return _explode_anchor_runs(
        parent_segments, parent_segments.columns, window_size, gram_size
    ).selectExpr(
        "doc",
        "start + offset AS start",
        "n_windows",
        "anchor",
        f"substring(text, offset + 1, n_windows + {window_size - 1}) AS text",
        "copied",
    )


def _explode_anchor_runs(
    texts: DataFrame, passthrough_cols: list[str], window_size: int, gram_size: int
) -> DataFrame:
    """Return one row per run of same-anchor windows in ``text``, with ``passthrough_cols``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            runs = suffixes.find_anchor_runs(
                *flatten_to_bytes(block["text"]), window_size, gram_size
            )
            columns = {
                name: block[name].take(runs.text) for name in passthrough_cols
            } | {
                "offset": runs.start.astype(np.int32),
                "n_windows": runs.n_windows.astype(np.int32),
                "anchor": runs.anchor,
                "recurs": runs.recurs,
            }
            yield pa.record_batch(columns)

    fields = [*texts.select(passthrough_cols).schema, *StructType.fromDDL(_RUN_FIELDS)]
    return texts.mapInArrow(explode_batches, StructType(fields))


def _find_repeats_in_buckets(segments: DataFrame, window_size: int) -> DataFrame:
    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, ["anchor"], _BLOCK_SEGMENTS):
            yield _find_repeated_windows(block, window_size)

    buckets = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "anchor"
    )
    return buckets.sortWithinPartitions("anchor").mapInArrow(
        find_partition_repeats,
        f"doc {KEY_TYPE}, start int, n_windows int, later boolean",
    )


def _find_repeated_windows(block: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Find repeats in a batch of complete buckets using a suffix array indexed in corpus order."""
    doc_id, version = block["doc"].flatten()
    block = block.take(np.lexsort([block["start"], version, doc_id]))
    data, offsets = flatten_to_bytes(block["text"])
    row_indices, window_offsets = expand_counts(block["n_windows"].to_numpy())
    suffix_array, lcp = suffixes.build_suffix_array(
        data, offsets[row_indices] + window_offsets, window_size
    )
    is_later = (
        suffixes.longest_previous_factors(suffix_array, lcp, window_size) == window_size
    )
    is_repeated = suffixes.longest_repeats(suffix_array, lcp) == window_size
    is_repeated |= np.asarray(block["copied"])[row_indices]
    run_starts = find_run_starts(row_indices, is_repeated, is_later)
    run_lengths = np.diff(run_starts, append=len(row_indices))[is_repeated[run_starts]]
    run_starts = run_starts[is_repeated[run_starts]]
    columns = {
        "doc": block["doc"].take(row_indices[run_starts]),
        "start": (
            block["start"].to_numpy()[row_indices[run_starts]]
            + window_offsets[run_starts]
        ).astype(np.int32),
        "n_windows": run_lengths.astype(np.int32),
        "later": is_later[run_starts],
    }
    return pa.record_batch(columns)


def _trim_to_valid_utf8(piece: Column) -> Column:
    trimmed = btrim(make_valid_utf8(piece), lit("\N{REPLACEMENT CHARACTER}"))
    return when(is_valid_utf8(piece), piece).otherwise(trimmed)
