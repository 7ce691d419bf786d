"""Tests for finding near-duplicate embeddings with an exact range join."""

from collections import Counter

import numpy as np
import pytest

from fieldhouse.llm import pivots, range_join, reports
from fieldhouse.llm.range_join import group_similar_vectors
from fieldhouse.statements import load_report_sql
from tests.llm.samples import table, write_table
from tests.support import assert_rows_equal, run_sql

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = (
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, -float("inf")],
)


def generate_gaussian_vectors(seed, count, dim, std=1.0, mean=0.0):
    return mean + std * np.random.default_rng(seed).normal(size=(count, dim))


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_components(rows, min_cosine):
    """Find connected components by comparing all valid pairs and propagating the minimum ID."""
    expected = {vec_id: (vec_id, 0, vec_id, True) for vec_id, _, _ in rows}
    valid_rows = [
        row for row in rows if row[2] is not None and row[1] not in INVALID_VECTORS
    ]
    for group_key in {(label, len(vector)) for _, vector, label in valid_rows}:
        members = [row for row in valid_rows if (row[2], len(row[1])) == group_key]
        ids, vectors, _ = zip(*members, strict=True)
        vectors = unit(np.array(vectors, np.float32).astype(float))
        adjacency = vectors @ vectors.T >= min_cosine
        min_ids = np.array(ids)
        while (
            propagated := np.where(adjacency, min_ids, min_ids.max()).min(axis=1)
        ).tolist() != list(min_ids):
            min_ids = propagated
        for vec_id, n_links, component_id in zip(
            ids, adjacency.sum(axis=1) - 1, min_ids.tolist(), strict=True
        ):
            expected[vec_id] = (
                vec_id,
                int(n_links),
                component_id,
                vec_id == component_id,
            )
    return expected.values()


def generate_mixed_rows():
    """Generate cross-cell chains, near and exact duplicates, isolated vectors and edge cases."""
    labelled = [
        *((vector, 1) for vector in generate_gaussian_vectors(1, 400, 4).tolist()),
        *(
            (vector, 1)
            for vector in generate_gaussian_vectors(2, 250, 4, 0.02, 1.0).tolist()
        ),
        *(
            (vector, 2)
            for vector in generate_gaussian_vectors(3, 150, 16, 0.3, 1.0).tolist()
        ),
        *((vector, 2) for vector in generate_gaussian_vectors(4, 60, 16).tolist()),
        *(([1.0, 2.0, 0.0, -1.0], label) for label in [1] * 200 + [3, None, None]),
        *(([scale, 2 * scale], 1) for scale in (1e-30, 1.0, 1e30)),
        *((vector, 1) for vector in INVALID_VECTORS * 2),
    ]
    ids = np.random.default_rng(0).permutation(len(labelled)).tolist()
    return [(vec_id, *row) for vec_id, row in zip(ids, labelled, strict=True)]


@pytest.mark.parametrize(
    ("min_cosine", "block_values"),
    [(0.93, range_join.BLOCK_VALUES), (0.96, 100), (0.5, 400)],
)
def test_link_counts_and_components_match_brute_force(spark, min_cosine, block_values):
    rows = generate_mixed_rows()
    result_df = group_similar_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), min_cosine, "label", block_values
    )
    assert_rows_equal(result_df, brute_force_components(rows, min_cosine))


def test_report_matches_sql_with_broadcast_disabled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fieldhouse.operators.frames.MAX_BROADCAST_ROWS", 0)
    write_table(tmp_path, "embeddings", generate_mixed_rows()[::-3], EMBEDDINGS_SCHEMA)
    expected = run_sql(tmp_path, load_report_sql(reports.similar_embeddings))
    assert_rows_equal(reports.similar_embeddings(spark, str(tmp_path)), expected)


def test_handles_duplicate_rows_null_ids_extreme_doubles_and_conflicting_columns(spark):
    long_vector = [1.0] * 50_000
    rows = [
        (5, [1e300, 1e300]),
        (5, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (5, [1.0, -1.0]),
        (None, [-1.0, 0.0]),
        (None, None),
        (8, long_vector),
        (9, [2.0, *long_vector[1:]]),
    ]
    vectors_df = table(
        spark, rows, "vec_id long, embedding array<double>, label int, node int"
    )
    expected = [(5, 2, 5, True)] * 2 + [(None, 2, 5, False), (5, 0, 5, True)]
    expected += [(None, 0, None, True)] * 2 + [(8, 1, 8, True), (9, 1, 8, False)]
    assert_rows_equal(group_similar_vectors(vectors_df, within=None), expected)
    assert group_similar_vectors(vectors_df.limit(0)).isEmpty()


@pytest.mark.parametrize(("size", "min_cosine"), [(2, 0.999), (3, 0.99), (5, 0.93)])
def test_each_similar_pair_is_compared_in_exactly_one_cell(size, min_cosine):
    vectors = unit(generate_gaussian_vectors(size, 600, size))
    radius = pivots.cosine_to_euclidean(min_cosine)
    cells, replicas = pivots.assign_cells(
        vectors, pivots.select_pivots(vectors[:60], radius), radius
    )
    comparison_counts = (
        (cells[:, None] == cells).astype(int)
        + replicas[:, cells]
        + replicas[:, cells].T
    )
    assert (comparison_counts[vectors @ vectors.T >= min_cosine] == 1).all()
    assert comparison_counts.mean() < 0.4


def test_dense_cluster_is_assigned_to_one_core_cell_without_replication():
    vectors = unit(generate_gaussian_vectors(0, 500, 64, 0.05, 1.0))
    radius = pivots.cosine_to_euclidean(0.93)
    cells, replicas = pivots.assign_cells(
        vectors, pivots.select_pivots(vectors[:50], radius), radius
    )
    assert Counter(cells.tolist()) == {1: 500} and not replicas.any()
