"""Tests for SimHash deduplication and the underlying bit-sliced Hamming distance search."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from fieldhouse.llm import reports
from fieldhouse.llm.bit_planes import find_hamming_pairs
from fieldhouse.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
)
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    write_table,
)
from tests.support import assert_rows_equal


def generate_clustered_fingerprints(n_clusters, cluster_size, max_flips):
    rng = random.Random(0)
    return [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for centre in [rng.getrandbits(64) for _ in range(n_clusters)]
        for _ in range(cluster_size)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_hamming_pairs_match_brute_force_popcount(radius):
    fingerprints = generate_clustered_fingerprints(2, 200, 6)
    bucket_starts = np.array([0, 1, 3, 64, 130, 399])
    bucket_ids = np.searchsorted(bucket_starts, range(400), "right")
    expected = [
        (a, b)
        for a in range(400)
        for b in range(a)
        if bucket_ids[a] == bucket_ids[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    pair_batches = find_hamming_pairs(
        np.array(fingerprints, np.uint64), bucket_starts, radius
    )
    assert (
        sorted(pair for a, b in pair_batches for pair in zip(a, b, strict=True))
        == expected
    )


def test_splitting_skewed_buckets_preserves_clusters(spark):
    fingerprints = {
        (value + 2**63) % 2**64 - 2**63: value
        for value in generate_clustered_fingerprints(3, 150, 5)
    }
    fingerprints_df = table(
        spark, [(signed,) for signed in fingerprints], "fingerprint long"
    )
    expected = [
        pair
        for pair in plain.hamming_components(fingerprints, 3).items()
        if pair[0] != pair[1]
    ]
    assert_rows_equal(
        cluster_fingerprints(fingerprints_df, radius=3, max_bucket=20), expected
    )


def test_report_matches_brute_force(spark, tmp_path, corpus_texts):
    long_text = generate_text("long", 70_000)
    texts = dict(
        enumerate(
            [
                *corpus_texts.values(),
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} more".upper(),
            ]
        )
    )
    write_table(tmp_path, "documents", texts.items(), DOCUMENTS_SCHEMA)
    assert_rows_equal(
        reports.near_duplicates(spark, str(tmp_path)), plain.near_duplicates(texts)
    )


def test_keeps_one_row_per_duplicate_group(spark, keys_are_few):
    first, second, third = (generate_text(n, 3000) for n in range(3))
    expected = [(2, first), (3, second), (None, third), (7, None)]
    duplicates = [(5, f"{first} more"), (None, first), (3, second), (8, ""), (9, " ")]
    duplicates += [(7, None)] * 3000 + [(None, third), (8, "")] * 2
    docs_df = documents(spark, duplicates + expected).withColumn(
        "tags", create_map(lit("id"), "doc_id")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
