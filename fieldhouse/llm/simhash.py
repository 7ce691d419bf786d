"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002).

Fingerprints within a radius of r bits agree on at least one of any r + 1 disjoint bands of their
bits, so only those in a common bucket are compared. The same holds for the bits that a bucket
leaves free, so a crowded bucket is split again and again without losing a link.
"""

from collections.abc import Iterator
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    min_by,
)

from fieldhouse.llm.batches import find_run_starts, rebatch_by_key
from fieldhouse.llm.bit_planes import BITS, find_hamming_pairs, unpack_bits
from fieldhouse.llm.documents import (
    select_keyed_rows,
    select_keyed_texts,
    semi_join_documents,
    anti_join_documents,
)
from fieldhouse.operators.contraction import merge_labels
from fieldhouse.operators.frames import large, aggregate_by_key, union_all
from fieldhouse.operators.graphs import connected_components, with_component
from fieldhouse.runtime import Keep, checkpoint, scratch_space

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
MAX_BUCKET = 4096

_BLOCK_ROWS = 8192
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The bits, as a long, that are set in the XXH64 of over half of a non-null text's shingles.

    Words are split at ASCII white space, with A to Z in lower case. A text with too few words is
    one shingle, and one without words has the fingerprint zero.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(one.as_py(), shingle_words) for one in texts],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``radius`` bits, and follow the links.

    Returns for each row its key ``doc``, ``doc_id`` and ``fingerprint``, the least id in its group
    as ``component_id``, and whether it ``is_first`` there. Null and empty texts have fingerprint
    zero and link like any other. Repeated rows each get their result. A row without an id comes
    last in its group, and a group of only such rows has a null id. All shingles of a text of any
    length vote. Other columns are ignored, and no rows give no rows.
    """
    fingerprint = simhash_fingerprint(col("text"), shingle_words).alias("fingerprint")
    with scratch_space(docs.sparkSession) as keep:
        prints = keep(select_keyed_texts(docs).select("doc", "doc_id", fingerprint))
        components = cluster_fingerprints(prints, radius)
        members = keep(with_component(prints, "fingerprint", large(components)))
        firsts = aggregate_by_key(
            members, ["component"], first=F.min("doc"), component_id=F.min("doc_id")
        )
        return checkpoint(
            members.join(large(firsts), "component").selectExpr(
                "doc",
                "doc_id",
                "fingerprint",
                "component_id",
                "doc = first AS is_first",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row, with all its columns, of each group of :func:`group_near_duplicates`.

    It is the first of the group. If that document is repeated, the row that sorts first as text
    stays. Its rows collapse in every task before they meet, so it may fill any share of the table.
    """
    groups = group_near_duplicates(docs, shingle_words, radius)
    sizes = groups.groupBy("doc", "is_first").count()
    with_surplus = checkpoint(sizes.filter("NOT is_first OR count > 1"))
    repeated_firsts = semi_join_documents(
        select_keyed_rows(docs), with_surplus.filter("is_first")
    )
    least = min_by("row", col("row").cast("string")).alias("row")
    once_each = repeated_firsts.groupBy("doc").agg(least).select("row.*")
    return anti_join_documents(docs, with_surplus).union(once_each)


def cluster_fingerprints(
    prints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """The :func:`connected_components` of the values of ``fingerprint`` within a radius."""
    # A crowded bucket then has a free bit for every band, so that each split makes progress.
    if radius < 0 or 2**radius > max_bucket:
        raise ValueError(
            "The radius must lie from 0 to the binary logarithm of max_bucket."
        )
    with scratch_space(prints.sparkSession) as keep:
        buckets = _assign_buckets(
            prints.select("fingerprint").distinct(), radius, max_bucket, keep
        )
        return connected_components(_build_edges(union_all(buckets), radius))


def _assign_buckets(
    prints: DataFrame, radius: int, max_bucket: int, keep: Keep
) -> Iterator[DataFrame]:
    """Deal distinct fingerprints to buckets: those with the same ``bits`` under a ``mask``."""
    bucket = ["mask", "bits"]
    pending, masks = prints.withColumn("mask", lit(0).cast("long")), [0]
    while masks:
        finer = [
            lit(part)
            for mask in masks
            for part in (mask, _refine_mask(mask, radius + 1))
        ]
        split = create_map(*finer).cast("map<long, array<long>>")[col("mask")]
        dealt = keep(pending.withColumn("mask", explode(split)))
        dealt = dealt.withColumn("bits", expr("fingerprint & mask"))
        sizes = aggregate_by_key(dealt, bucket, size=count("*"))
        crowded = keep(sizes.filter(col("size") > max_bucket))
        yield dealt.join(crowded, bucket, "left_anti")
        pending = dealt.join(crowded, bucket, "left_semi").drop("bits")
        masks = [row.mask for row in crowded.select("mask").distinct().collect()]


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Extend a mask by each of several bands of its free bits. Masks are signed, as longs are."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    weights = [-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in free]
    return [mask + sum(weights[band::n_bands]) for band in range(n_bands)]


def _build_edges(buckets: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect close fingerprints: at most one for each row of a bucket."""

    def spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, ["mask", "bits"], _BLOCK_ROWS):
            prints = block["fingerprint"].to_numpy()
            starts = find_run_starts(block["mask"].to_numpy(), block["bits"].to_numpy())
            labels = np.arange(len(block))
            for a, b in find_hamming_pairs(prints.view(np.uint64), starts, radius):
                labels = merge_labels(labels, a, b)
            linked = labels != np.arange(len(block))
            yield pa.record_batch({"a": prints[linked], "b": prints[labels[linked]]})

    ordered = buckets.repartition("bits", "mask").sortWithinPartitions("bits", "mask")
    return ordered.mapInArrow(spanning_edges, "a long, b long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[at:] for at in range(min(shingle_words, len(words)))]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(SEED),
    )
    votes, n_shingles = np.zeros(BITS, np.int64), 0
    for some in batched(hashes, _SHINGLE_BATCH_SIZE):
        votes += unpack_bits(np.array(some, np.uint64)).sum(axis=0, dtype=np.uint16)
        n_shingles += len(some)
    return np.packbits(2 * votes > n_shingles, bitorder="little").view(np.int64).item()
