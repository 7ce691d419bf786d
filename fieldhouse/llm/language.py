"""Identify languages by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams. A document's out-of-place distance from a
language is the sum of the rank differences between its own top n-grams and that profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from fieldhouse.llm.batches import (
    find_run_starts,
    split_batches_by_bytes,
    expand_counts,
)
from fieldhouse.llm.ranking import top_n_per_key
from fieldhouse.runtime import checkpoint, write_with_metrics, checkpoint_to_parquet

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
PROFILE_SIZE = 5000
DOCUMENT_PROFILE_SIZE = 300
MIN_SCORE = 0.3
# Approximate n-grams per broadcast block of profiles (about 30 MB). Each block takes one pass.
MAX_NGRAMS_PER_BLOCK = 1_500_000

_SLICE_CHARS = 1 << 18
_BLOCK_BYTES = 1 << 23
# Larger than any code point: n-grams of up to three characters get exact codes, longer ones a hash.
_RADIX = np.uint64(0x110001)


@dataclass(frozen=True)
class _ProfileBlock:
    """A subset of the language profiles, sorted by ``gram``, with at most ``size`` n-grams each."""

    names: tuple[str, ...]
    size: int
    gram: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def closest(self, text: str) -> tuple[str, float]:
        """Return the closest language and its score, ``1 - distance / maximum distance``."""
        grams, counts = _count_ngrams(text)
        if not len(grams):
            return UNDETERMINED, 0.0
        top_grams = grams[
            np.argsort(-counts, kind="stable")[: min(DOCUMENT_PROFILE_SIZE, self.size)]
        ]
        starts = np.searchsorted(self.gram, top_grams)
        doc_ranks, offsets = expand_counts(
            np.searchsorted(self.gram, top_grams, "right") - starts
        )
        entries = starts[doc_ranks] + offsets
        # An n-gram missing from a profile gets the maximum penalty (the profile size), so it adds 0.
        gram_scores = self.size - np.abs(self.rank[entries] - doc_ranks)
        scores = np.bincount(self.language[entries], gram_scores, len(self.names))
        return self.names[scores.argmax()], scores.max() / (self.size * len(top_grams))


@dataclass(frozen=True)
class LanguageProfiles:
    """The checkpointed ``rank`` of up to ``size`` most frequent ``gram`` values per ``lang``."""

    ranked: DataFrame
    size: int
    n_grams: int

    def blocks(self) -> Iterator[_ProfileBlock]:
        n_blocks = ceil(self.n_grams / MAX_NGRAMS_PER_BLOCK)
        for block_id in range(n_blocks):
            block_df = self.ranked.filter(
                pmod(xxhash64("lang"), lit(n_blocks)) == block_id
            )
            if entries := block_df.toArrow().sort_by("gram"):
                lang, gram, rank = (
                    entries[name].to_numpy() for name in ("lang", "gram", "rank")
                )
                names, language_ids = np.unique_inverse(lang)
                yield _ProfileBlock(tuple(names), self.size, gram, language_ids, rank)


def fit_language_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Count the n-grams in the full ``text`` of each labelled row and rank them per ``lang``.

    Any number of languages is supported. Rows with a null language or no letters are ignored,
    duplicate rows are counted each time, and ties are broken by n-gram code.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", _normalise_text(col("text")).alias("text")
    )
    counts = (
        labelled.mapInArrow(_count_ngrams_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    top_grams = top_n_per_key(counts, "lang", [desc("n")], "gram", size)
    zero_based = top_grams.selectExpr("lang", "gram", "rank - 1 AS rank")
    ranked, metrics = write_with_metrics(zero_based, checkpoint, n_grams=count("*"))
    return LanguageProfiles(ranked, size, metrics["n_grams"])


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and ``score`` from 0 to 1.

    The score is 1 if the ranks agree, and 0 if the language has none of the text's n-grams. Ties
    are broken by language name. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if the profiles are empty. Long texts are counted in full, one slice at a time.
    Rows are scored independently, other columns are ignored, and empty input gives empty output.
    """
    return _add_language_prediction(docs.select("doc_id", "text"), profiles).select(
        "doc_id", "guess.*"
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores above ``min_score`` in any language, preserving all columns.

    Texts without letters are always dropped. If the profiles are empty, only those are dropped.
    """
    if not profiles.n_grams:
        return docs.filter(_normalise_text(col("text")) != "")
    predictions = _add_language_prediction(
        docs.select(struct("*").alias("row"), "text"), profiles
    )
    return predictions.filter(col("guess.score") > min_score).select("row.*")


def _add_language_prediction(texts: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the best prediction across all profile blocks as ``guess``.

    Results are checkpointed between blocks, so a task holds only one block in memory.
    """
    predictions = texts.withColumn(
        "guess", expr(f"('{UNDETERMINED}' AS lang_pred, 0D AS score)")
    )
    for i, block in enumerate(profiles.blocks()):
        prediction = _predict_language_in_block(block, texts.sparkSession)
        if i:
            predictions = checkpoint_to_parquet(predictions).withColumn(
                "rival", prediction
            )
            is_better = "rival.score > guess.score OR rival.score = guess.score AND rival < guess"
            prediction = expr(f"IF({is_better}, rival, guess)")
        predictions = predictions.withColumn("guess", prediction).drop("rival")
    return predictions


def _predict_language_in_block(block: _ProfileBlock, spark: SparkSession) -> Column:
    """Predict the closest language in one profile block.

    Only the block's fields are broadcast, since its class is serialised with the task closure.
    """
    broadcast_fields = spark.sparkContext.broadcast(vars(block))

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        local_block = _ProfileBlock(**broadcast_fields.value)
        return pa.array(
            [local_block.closest(text.as_py()) for text in texts], result_type
        )

    return predict_udf(_normalise_text(col("text")))


def _normalise_text(text: Column) -> Column:
    """Return the words separated and padded by single spaces, or "" if null or without letters."""
    padded = concat(lit(" "), text, lit(" "))
    normalised = regexp_replace(padded, r"[^\p{L}\p{M}]++", " ")
    return when(text.rlike(r"\p{L}"), normalised).otherwise("")


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BLOCK_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            grams, counts = _count_ngrams("".join(texts.to_pylist()))
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
            )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count a text's lowercase n-grams slice by slice, returning their sorted codes and counts."""
    text = text.lower()
    grams, counts = np.unique(_encode_ngrams(text, 0), return_counts=True)
    for start in range(_SLICE_CHARS, len(text), _SLICE_CHARS):
        slice_grams, slice_counts = np.unique(
            _encode_ngrams(text, start), return_counts=True
        )
        grams = np.append(grams, slice_grams)
        counts = np.append(counts, slice_counts)
        order = np.argsort(grams, kind="stable")
        run_starts = find_run_starts(grams[order])
        grams = grams[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
    return grams, counts


def _encode_ngrams(text: str, start: int) -> np.ndarray:
    """Encode the n-grams that start in one slice. Spaces are only allowed at an n-gram's ends."""
    chunk = text[start : start + _SLICE_CHARS + MAX_NGRAM_LENGTH - 1]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.uint64)
    is_letter = code_points != ord(" ")
    codes, is_valid = code_points, is_letter
    codes_by_length = [codes[:_SLICE_CHARS][is_valid[:_SLICE_CHARS]]]
    for offset in range(1, MAX_NGRAM_LENGTH):
        codes = codes[:-1] * _RADIX + code_points[offset:]
        is_valid = (
            is_valid[:-1] | is_valid[1:]
            if offset == 1
            else is_valid[:-1] & is_letter[offset - 1 : -1]
        )
        codes_by_length.append(codes[:_SLICE_CHARS][is_valid[:_SLICE_CHARS]])
    return np.concatenate(codes_by_length).view(np.int64)
