"""Tests for building fill-in-the-middle (FIM) examples and restoring the original text."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fieldhouse.llm import reports
from fieldhouse.llm.displacement import SegmentMoves, to_byte_offsets
from fieldhouse.llm.infilling import (
    SentinelTokens,
    fill_in_middle,
    restore_original_text,
)
from fieldhouse.statements import load_report_sql
from tests.llm.plain import sha256
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    write_table,
)
from tests.support import assert_rows_equal, run_sql

# Texts that contain a sentinel token, or would form one if their segments were joined without
# a sentinel between them.
TEXTS_WITH_MARKERS = ("a<M>b", "<P>", "P><", "<S", "<<<>>>", "<p> <s>")


def build_expected_example(
    doc_id, text, seed=1, fim_percent=90, spm_percent=20, markers=("<P>", "<M>", "<S>")
):
    text = text or ""
    digest = sha256(f"{seed}:{doc_id}")
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or any(m in text for m in markers)
        or draws[2] % 100 >= fim_percent
    ):
        return doc_id, len(text), "plain", None, None, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        str.__add__, markers, (text[:start], text[start:end], text[end:])
    )
    if draws[3] % 100 < spm_percent:
        return doc_id, len(text), "spm", start, end - start, suffix + prefix + middle
    return doc_id, len(text), "psm", start, end - start, prefix + suffix + middle


def with_restored_text(examples_df, *markers):
    return examples_df.withColumn(
        "text", restore_original_text(col("output"), col("form"), *markers)
    )


def test_outputs_match_string_slicing_and_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, *TEXTS_WITH_MARKERS, generate_text(0, 30, "de")] * 25 + [
        "ä漢🙂x" * 400_000
    ] * 2
    rows = [*enumerate(texts, -20), (7, "twice"), (7, "twice"), (None, "without an id")]
    expected = [(*build_expected_example(*row), row[1] or "") for row in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_rows_equal(
        with_restored_text(fill_in_middle(documents(spark, rows))), expected
    )


def test_seed_rates_and_sentinels_are_configurable(spark):
    markers = ("<|prefix|>", "⟦m⟧", "\x01")
    rows = list(enumerate([generate_text(1, 9, "fi"), "a<M>b", "holds ⟦m⟧"] * 20))
    examples_df = fill_in_middle(
        documents(spark, rows), 7, 60, 50, SentinelTokens(*markers)
    )
    expected = [
        (*build_expected_example(*row, 7, 60, 50, markers), row[1]) for row in rows
    ]
    assert_rows_equal(
        with_restored_text(examples_df, SentinelTokens(*markers)), expected
    )


@pytest.mark.parametrize(
    "spelled", [("", "b", "c"), ("a", "a", "c"), ("ab", "bc", "d"), ("##",)]
)
def test_rejects_sentinels_that_can_overlap(spelled):
    with pytest.raises(ValueError, match="overlap"):
        SentinelTokens(*spelled)


def test_restore_returns_null_for_malformed_output(spark):
    # All rows except the last are intentionally malformed.
    rows = [
        (None, "plain"),
        ("text", None),
        ("text", "psm"),
        ("<P>a<S>c<M>b", "spm"),
        ("<P>a<M>b<S>c", "psm"),
        ("x<P>a<S>c<M>b", "psm"),
        ("<P>a<S>c<M>b", "other"),
        ("<P>a<S>c<M>b", "psm"),
    ]
    restored_df = with_restored_text(
        table(spark, rows, "output string, form string").coalesce(1)
    )
    assert [row.text for row in restored_df.collect()] == [None] * 7 + ["abc"]


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_df = spark.sql("SELECT 3L AS doc_id, string(X'61FF62') AS text")
    assert_rows_equal(
        fill_in_middle(invalid_df),
        [build_expected_example(3, "a\N{REPLACEMENT CHARACTER}b")],
    )
    assert with_restored_text(fill_in_middle(documents(spark, []))).isEmpty()


def test_report_matches_sql(spark, tmp_path, corpus_texts):
    texts = [*corpus_texts.values(), *EDGE_CASE_TEXTS, *TEXTS_WITH_MARKERS]
    write_table(tmp_path, "documents", enumerate(texts), DOCUMENTS_SCHEMA)
    expected = run_sql(tmp_path, load_report_sql(reports.infilling_examples))
    assert_rows_equal(reports.infilling_examples(spark, str(tmp_path)), expected)


@given(st.lists(st.binary(max_size=5), min_size=1, max_size=8))
def test_scatter_and_gather_round_trip_reversed_segments(segments):
    source = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array(list(map(len, segments)))
    moves = SegmentMoves(sizes, len(source) - np.cumsum(sizes))
    output = np.empty_like(source)
    moves.scatter(source, output)
    assert output.tobytes() == b"".join(reversed(segments))
    assert moves.gather(output).tobytes() == source.tobytes()


@given(st.text(max_size=20))
def test_converts_code_point_offsets_to_byte_offsets(text):
    byte_offsets = to_byte_offsets(
        np.frombuffer(text.encode(), np.uint8), np.arange(len(text) + 1)
    )
    assert byte_offsets.tolist() == [
        len(text[:i].encode()) for i in range(len(text) + 1)
    ]
