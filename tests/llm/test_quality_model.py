"""Tests for the quality classifier and its factorisation machine."""

import re
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from fieldhouse.llm import factorisation, reports
from fieldhouse.llm.factorisation import SparseRows
from fieldhouse.llm.quality_model import (
    HASHED_FEATURES,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_column,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"
ROWS = SparseRows(np.array([3, 1]), np.array([0, 2, 3, 2]), np.array([0.5, -1, 2, 1]))
WEIGHTS = np.random.default_rng(0).normal(0, 0.5, (4, 3))


def test_prediction_matches_explicit_pairwise_interactions():
    entries = list(zip(ROWS.features[:3], ROWS.values[:3], strict=True))
    logit = sum(WEIGHTS[feature, 0] * value for feature, value in entries) + sum(
        WEIGHTS[a, 1:] @ WEIGHTS[b, 1:] * x * y
        for (a, x), (b, y) in combinations(entries, 2)
    )
    assert factorisation.predict_probabilities(WEIGHTS, ROWS)[0] == pytest.approx(
        1 / (1 + np.exp(-logit))
    )


def test_gradient_matches_finite_differences():
    def loss(weights):
        first, second = factorisation.predict_probabilities(weights, ROWS)
        return -(np.log(first) + np.log(1 - second)) / 2

    features, gradient = factorisation.compute_gradient(WEIGHTS, ROWS, np.array([1, 0]))
    for (row, column), expected in np.ndenumerate(gradient):
        perturbed = WEIGHTS.copy()
        perturbed[features[row], column] += 1e-6
        assert (loss(perturbed) - loss(WEIGHTS)) / 1e-6 == pytest.approx(
            expected, abs=1e-4
        )


def test_feature_interactions_learn_xor():
    rows = SparseRows(np.full(4, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8))
    xor_labels = np.array([0, 1, 1, 0])
    weights = factorisation.train_adagrad(
        factorisation.init_weights(4, 4, 0), rows, xor_labels, 300, 0
    )
    assert factorisation.predict_probabilities(weights, rows) == pytest.approx(
        xor_labels, abs=0.1
    )


@pytest.mark.parametrize("n_rows", [1, 50, 200_000])
def test_shuffled_batches_use_every_example_equally_often(n_rows):
    batches = list(factorisation.iter_shuffled_batches(n_rows, 120, seed=0))
    counts = np.bincount(np.concatenate(batches), minlength=n_rows)
    assert len(batches) >= 120 and counts.min() == counts.max() > 0


def compute_expected_features(text, source):
    data = (text or "").encode()
    words = data.lower().split()
    lines = data.split(b"\n")
    n_words = max(len(words), 1)
    squared_values = Counter()
    for word in words:
        squared_values[zlib.crc32(word) % HASHED_FEATURES] += 1 / n_words
    squared_values[
        zlib.crc32(f"source = {source or ''}".encode()) % HASHED_FEATURES
    ] += (1 / 16)
    char_classes = rb"A-Z 0-9 \x20 \n .,;: !? #*$%&@^~=+ |<>\[\]{}\\/_".split()
    statistics = [
        *(
            (len(re.findall(b"[%s]" % char_class, data)) / max(len(data), 1)) ** 0.5
            for char_class in char_classes
        ),
        np.log2(n_words) / 16,
        min(len(data) / n_words / 20, 1),
        len(set(words)) / n_words,
        (max(map(words.count, words), default=0) / n_words) ** 0.5,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    features = {index: squared**0.5 for index, squared in squared_values.items()}
    features |= enumerate([1, *statistics], HASHED_FEATURES)
    for i, value in enumerate(statistics):
        features[HASHED_FEATURES + 15 + 12 * i + min(int(value * 12), 11)] = 0.25
    return features


def test_scores_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 70),
        "BUY now!!! $5 | <b>\n" * 9,
        f"{generate_text(1, 30, 'de')}, ja.",
    ]
    rows = [(n, text, None, "shop" if n % 2 else None) for n, text in enumerate(texts)]
    weights = np.random.default_rng(0).normal(0, 0.3, (HASHED_FEATURES + 200, 5))
    expected = {}
    for doc_id, text, _, source in rows:
        terms = [
            weights[index] * value
            for index, value in compute_expected_features(text, source).items()
        ]
        logit = sum(term[0] for term in terms) + sum(
            a[1:] @ b[1:] for a, b in combinations(terms, 2)
        )
        expected[doc_id] = 1 / (1 + np.exp(-logit))
    scored_df = score_quality(
        documents(spark, rows), QualityModel(weights, ("source",))
    )
    assert collect_by_id(scored_df, "score") == pytest.approx(expected, abs=1e-5)


def test_per_class_recall_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    true_labels = read_column(data_dir, "labels", "quality")
    rows = reports.quality_scores(spark, data_dir).collect()
    assert all(row.held_out == plain.in_fold(row.doc_id, 4, 2) for row in rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.85 * len(predictions)


def test_fits_and_scores_edge_case_rows(spark):
    texts = [
        *(generate_text(n, 80) if n % 2 else "$$$ buy " * 40 for n in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, generate_text("long", 100_000))]
    labels = [(n, n % 2) for n in range(30)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (40, 0),
        (99, 1),
    ]
    docs_df = documents(spark, rows)
    model = fit_quality_model(
        docs_df, table(spark, labels, LABELS_SCHEMA), ["n_chars", "source"], 25
    )
    scored_rows = score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(
        round(row.score) == row.doc_id % 2
        for row in scored_rows
        if row.doc_id in range(40)
    )


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_by_id(
        score_quality(documents(spark, [(1, "a text")]), model), "score"
    ) == {1: 0.5}
    assert score_quality(documents(spark, []), model).isEmpty()
