"""Tests for tokenizing documents into pieces and packing the pieces into sequences."""

import os
import random
import struct
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldhouse.llm import reports
from fieldhouse.llm.packing import assemble_sequences, pack_pieces, plan_packing
from fieldhouse.llm.tokens import tokenize_pieces
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import assert_rows_equal


def get_remaining_capacity(placements, capacity):
    """Return the unused capacity of each sequence, sorted in ascending order.

    Also asserts that each sequence is filled contiguously from offset 0 and does not overflow.
    """
    filled = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == filled[sequence] and offset + length <= capacity
        filled[sequence] += length
    return sorted(capacity - used for used in filled.values())


@given(st.lists(st.integers(1, 30), max_size=80))
def test_packing_plan_matches_sequential_best_fit(lengths):
    placements, ranks = [], defaultdict(list)
    for length, rank, size, per_sequence, sequence, offset in plan_packing(
        Counter(lengths), 30
    ):
        ranks[length] += range(rank, rank + size)
        placements += [
            (sequence + n // per_sequence, offset + n % per_sequence * length, length)
            for n in range(size)
        ]
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert get_remaining_capacity(placements, 30) == plain.best_fit_remaining_capacity(
        lengths, 30
    )


def test_packing_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**9) for length in range(1, 2049)}
    assert len(plan_packing(histogram, 2048)) < 20_000


def test_report_matches_brute_force(spark, corpus, corpus_texts, tokenizer):
    packed_df = reports.packed_pieces(spark, corpus)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), plain.pieces(corpus_texts, tokenizer)
    )
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert get_remaining_capacity(
        placements, 2048
    ) == plain.best_fit_remaining_capacity([row.length for row in placements], 2048)


def test_per_word_encoding_matches_full_text_encoding(spark, tokenizer):
    fragments = [*"   \n\t\r\x1c\x85\xa0   　a1.é漢🙂…", "'s", "the", "<|endoftext|>"]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_text("long", 20_000)])
    )
    pieces_df = tokenize_pieces(documents(spark, texts.items()), max_tokens=16)
    assert_rows_equal(pieces_df.drop("ids"), plain.pieces(texts, tokenizer, 16))


def test_other_tokenizers_use_full_text_encoding(spark):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = dict(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50).title()]))
    pieces_df = tokenize_pieces(
        documents(spark, texts.items()).coalesce(1), tokenizer_path
    )
    assert_rows_equal(
        pieces_df.drop("ids"), plain.pieces(texts, Tokenizer.from_file(tokenizer_path))
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = {n: generate_text(n, 3 * n, "de") for n in range(40)}
    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, texts.items()), max_tokens=64), 64
    )
    pieces = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        for offset, length, doc_id, piece in sequence.pieces:
            pieces[doc_id][piece] = struct.unpack_from(
                f"<{length}I", sequence.ids, 4 * offset
            )
    for doc_id, text in texts.items():
        *ids, eos_id = [
            token_id
            for _, piece in sorted(pieces[doc_id].items())
            for token_id in piece
        ]
        assert (tokenizer.decode(ids), eos_id) == (text, 0)


def test_handles_duplicate_rows_and_conflicting_column_names(spark):
    schema = "doc_id long, length int, offset string, row string, rank string"
    packed_df = pack_pieces(
        table(spark, [(None, 3, "old", "a", "b")] * 1000, schema), 10
    )
    assert packed_df.columns == [
        "doc_id",
        "length",
        "row",
        "rank",
        "sequence_id",
        "offset",
    ]
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert get_remaining_capacity(placements, 10) == [1] * 333 + [7]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(None,), (0,), (11,), (10,)], "length int"), 10)


def test_handles_empty_input(spark):
    assert pack_pieces(tokenize_pieces(documents(spark, []))).isEmpty()


def test_preserves_unhashable_and_unorderable_columns(spark):
    pieces_df = spark.range(4).selectExpr(
        "5L AS length", "map('n', id) AS tags", "parse_json('1') v"
    )
    packed_rows = pack_pieces(pieces_df, capacity=10).collect()
    assert sorted(row.tags["n"] for row in packed_rows) == [0, 1, 2, 3]
    assert {(row.sequence_id, row.offset) for row in packed_rows} == {
        (0, 0),
        (0, 5),
        (1, 0),
        (1, 5),
    }
