"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fieldhouse.llm.batches import (
    flatten_to_bytes,
    split_batches_by_bytes,
    expand_counts,
)
from fieldhouse.llm.documents import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

_BLOCK_BYTES = 1 << 21
_MAX_CACHE_BYTES = 1 << 25
_WORDS_PER_CALL = 256


def tokenize_pieces(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split into pieces of ``max_tokens``.

    Only a document's first piece may be shorter. Returns ``doc_id``, the zero-based ``piece``
    index, its ``start`` and ``length`` in tokens, its ``ids`` as little-endian 32-bit integers, and
    their checksum ``ids_crc32``. The tokenizer file is read on the driver and shipped to the
    executors; by default it is loaded from the ``TOKENIZER_DIR`` directory.

    Null or empty text yields only the EOS token. Rows are processed independently, including
    duplicates. Other columns are ignored, and empty input produces empty output.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    use_word_cache = _supports_word_level_encoding(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _CachingWordEncoder(tokenizer)
            if use_word_cache
            else partial(_encode_texts, tokenizer)
        )
        for batch in split_batches_by_bytes(batches, _BLOCK_BYTES):
            yield _split_into_pieces(
                batch["doc_id"], encode(batch["text"]), max_tokens, eos_token_id
            )
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    texts_df = docs_df.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    pieces_df = texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_tokens: int, eos_token_id: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_token_id
    ).astype("<u4")
    row_idx, piece_idx = expand_counts(token_counts // max_tokens + 1)
    ends = token_counts[row_idx] % max_tokens + 1 + piece_idx * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    byte_offsets = np.append(0, np.cumsum(ends - starts)) * ids.itemsize
    columns = {
        "doc_id": doc_ids.take(row_idx),
        "piece": piece_idx.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": _slice_bytes(ids, byte_offsets).cast(pa.binary()),
    }
    return pa.record_batch(columns)


def _supports_word_level_encoding(config: dict) -> bool:
    """Check for plain byte-level BPE, in which a space after a word always starts a new token."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(re.fullmatch("[!-~]+", token["content"]) for token in added_tokens)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = (
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    )
    return pa.array(ids, pa.list_(pa.uint32()))


class _CachingWordEncoder:
    """Encodes texts word by word, with a per-task cache to avoid retokenizing repeated words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # A byte-level token has one character per byte, so its string length is its byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = _slice_bytes(data, word_offsets).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.take(
            np.searchsorted(word_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(token_offsets, encoded.values)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table on the batch's words, which are far fewer than the cached ones.
        batch_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx.drop_null()] = np.flatnonzero(batch_idx.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        new_words = words.take(misses)
        data, offsets = flatten_to_bytes(new_words)
        # Words that start with a space and end in non-whitespace can share one tokenizer call.
        is_batchable = (data[offsets[:-1]] == ord(" ")) & _is_word_end(
            data, offsets[1:]
        )
        standalone = new_words.filter(~is_batchable)
        batchable = new_words.filter(is_batchable)
        insert_order = np.append(misses[~is_batchable], misses[is_batchable])
        cache_idx[insert_order] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, standalone, batchable])
        new_ids = [
            _encode_texts(self._tokenizer, standalone.cast(pa.large_string())),
            self._together(batchable),
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _together(self, words: pa.Array) -> pa.ListArray:
        data, word_offsets = flatten_to_bytes(words)
        chunks = _slice_bytes(
            data, np.append(word_offsets[:-1:_WORDS_PER_CALL], len(data))
        )
        ids = _encode_texts(self._tokenizer, chunks.cast(pa.large_string())).flatten()
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        token_offsets = np.searchsorted(token_ends, word_offsets, "right")
        return pa.ListArray.from_arrays(pa.array(token_offsets, pa.int32()), ids)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces that follow non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary[spaces[_is_word_end(data, spaces)]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_word_end(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Check whether the character before each offset is guaranteed not to be whitespace."""
    last, second_last, third_last = (
        data[np.maximum(ends - lag, 0)] for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    maybe_unicode_space = (last >= 0x80) & (
        (second_last == 0xC2) | (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    return (last > ord(" ")) & ~maybe_unicode_space


def _slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
