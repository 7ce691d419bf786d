"""Score document quality with a factorisation machine over words, structure and metadata.

Training uses a bounded sample of the labelled documents. Shards are trained in parallel from the
same weights, and the results are averaged after each epoch. Scoring is one scan without a shuffle.
"""

import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    count,
    ifnull,
    lit,
    log2,
    pmod,
    rint,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from fieldhouse.llm import factorisation
from fieldhouse.llm.batches import split_batches_by_bytes
from fieldhouse.llm.documents import text_or_empty
from fieldhouse.llm.factorisation import SparseRows
from fieldhouse.runtime import checkpoint, write_with_metrics

MAX_EXAMPLES = 20_000
HASHED_FEATURES = 1 << 15
RANK = 8
EXAMPLES_PER_SHARD = 5_000
NUM_EPOCHS = 3
MIN_STEPS_PER_EPOCH = 120

# Byte classes whose relative frequencies are used as text statistics.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:",
    "!?",
    "#*$%&@^~=+",
    "|<>[]{}\\/_",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    int,
)
_N_STATISTICS = len(_BYTE_CLASSES) + 6
_N_BINS = 12
_BIN_VALUE = _METADATA_VALUE = 0.25
_BLOCK_BYTES = 1 << 20
_EXAMPLE_SCHEMA = "doc_id long, label double, features array<int>, values array<float>"

# Feature layout: hashed features, a bias term, the statistics, then one-hot bins per statistic.
_BIN_FEATURE_OFFSET = HASHED_FEATURES + 1 + _N_STATISTICS
_N_FEATURES = _BIN_FEATURE_OFFSET + _N_STATISTICS * _N_BINS


@dataclass(frozen=True)
class QualityModel:
    """Trained weights and the metadata columns the model expects in addition to the text."""

    weights: np.ndarray
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train a model on ``labels``, which holds a ``quality`` (0 or 1) per labelled ``doc_id``.

    At most ``max_examples`` ids are sampled by hash and deduplicated to one row each. This bounds
    the broadcast size and the number of shards, and every epoch covers the whole sample. Other
    label values and unknown ids are ignored, and multiple labels for an id are averaged. With no
    training examples, the model scores every document 0.5.
    """
    sample_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample_df, metrics = write_with_metrics(sample_df, checkpoint, size=count("*"))
    n_shards = max(ceil(metrics["size"] / EXAMPLES_PER_SHARD), 1)
    examples_df = checkpoint(
        _prepare_inputs(docs, metadata)
        .join(broadcast(sample_df), "doc_id")
        .mapInArrow(_build_example_batches, _EXAMPLE_SCHEMA)
        .groupBy("doc_id")
        .agg(F.min(struct("label", "features", "values")).alias("example"))
        .repartitionById(n_shards, pmod(F.hash("doc_id"), lit(n_shards)))
        .sortWithinPartitions("doc_id")
        .select("example.*")
    )
    weights = factorisation.init_weights(_N_FEATURES, RANK, seed=0)
    for seed in range(NUM_EPOCHS):
        weights_df = examples_df.mapInArrow(
            partial(_train_shard, weights, seed), "weights binary"
        )
        if not (
            shard_weights := [
                np.frombuffer(row.weights, np.float32) for row in weights_df.collect()
            ]
        ):
            return QualityModel(np.zeros_like(weights), tuple(metadata))
        weights = np.mean(shard_weights, axis=0).reshape(weights.shape)
    return QualityModel(weights, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1.

    Rows are scored independently on their full text, including duplicates. Null text is treated as
    empty and null metadata as its own category. Other columns are ignored, and empty input returns
    an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BLOCK_BYTES):
            scores = factorisation.predict_probabilities(
                model.weights, _featurise_batch(batch)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return _prepare_inputs(docs, model.metadata).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _prepare_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Select model inputs, encoding metadata as tags like ``licence = mit`` (numbers log2-binned)."""

    def build_tag(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        return concat(lit(f"{name} = "), ifnull(value.cast("string"), lit("")))

    return docs.select(
        col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
        array(*map(build_tag, metadata)).cast("array<binary>").alias("tags"),
    )


def _build_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BLOCK_BYTES):
        rows = _featurise_batch(batch)
        offsets = pa.array(np.append(rows.starts, len(rows.features)), pa.int32())
        columns = {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": pa.ListArray.from_arrays(offsets, rows.features),
            "values": pa.ListArray.from_arrays(offsets, rows.values),
        }
        yield pa.record_batch(columns)


def _train_shard(
    weights: np.ndarray, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(filter(len, batches)):
        shard = pa.concat_batches(batches)
        rows = SparseRows(
            shard["features"].value_lengths().to_numpy(),
            shard["features"].flatten().to_numpy(),
            shard["values"].flatten().to_numpy(),
        )
        labels = shard["label"].to_numpy()
        updated_weights = factorisation.train_adagrad(
            weights, rows, labels, MIN_STEPS_PER_EPOCH, seed
        )
        yield pa.record_batch({"weights": [updated_weights.tobytes()]})


def _featurise_batch(batch: pa.RecordBatch) -> SparseRows:
    featurised = map(
        _featurise_document, batch["text"].to_pylist(), batch["tags"].to_pylist()
    )
    features, values = zip(*featurised, strict=True)
    return SparseRows(
        np.array(list(map(len, features))),
        np.concatenate(features, dtype=np.int32),
        np.concatenate(values, dtype=np.float32),
    )


def _featurise_document(
    text: bytes, tags: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's feature indices and values. The word features have unit L2 norm."""
    words = text.lower().split()
    counts = Counter(words)
    buckets = np.fromiter(map(zlib.crc32, [*counts, *tags]), np.int64) % HASHED_FEATURES
    term_frequencies = np.fromiter(counts.values(), float) / max(len(words), 1)
    hashed_indices, buckets = np.unique_inverse(buckets)
    hashed_values = np.sqrt(
        np.bincount(
            buckets, np.append(term_frequencies, [_METADATA_VALUE**2] * len(tags))
        )
    )
    statistics = _compute_text_statistics(text, words, term_frequencies)
    bins = (
        np.minimum(statistics * _N_BINS, _N_BINS - 1).astype(int)
        + np.arange(_N_STATISTICS) * _N_BINS
    )
    return (
        np.concatenate(
            [
                hashed_indices,
                np.arange(HASHED_FEATURES, _BIN_FEATURE_OFFSET),
                _BIN_FEATURE_OFFSET + bins,
            ]
        ),
        np.concatenate(
            [hashed_values, [1], statistics, np.full(_N_STATISTICS, _BIN_VALUE)]
        ),
    )


def _compute_text_statistics(
    text: bytes, words: list[bytes], term_frequencies: np.ndarray
) -> np.ndarray:
    """Compute structural statistics for a text, each scaled to the range [0, 1]."""
    n_words = max(len(words), 1)
    lines = text.split(b"\n")
    byte_class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_repeated_bigrams = n_words - 1 - len(set(pairwise(words)))
    statistics = [
        *np.sqrt(byte_class_counts / max(len(text), 1)),
        np.log2(n_words) / 16,
        len(text) / n_words / 20,
        len(term_frequencies) / n_words,
        np.sqrt(term_frequencies.max(initial=0)),
        n_repeated_bigrams / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    return np.minimum(statistics, 1)
