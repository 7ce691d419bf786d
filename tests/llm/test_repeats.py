"""Tests for repeated passage removal and the underlying suffix arrays."""

import random
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fieldhouse.llm import reports, suffixes
from fieldhouse.llm.repeats import remove_repeats
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import assert_rows_equal


@given(st.text("ab\0", min_size=6, max_size=60), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, min_length):
    windows = [text[i : i + 6] for i in range(len(text) - 5)]
    longest_matches = [
        max(
            (len(commonprefix([window, previous])) for previous in windows[:i]),
            default=0,
        )
        for i, window in enumerate(windows)
    ]
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array, lcp = suffixes.build_suffix_array(data, np.arange(len(windows)), 6)
    actual = suffixes.longest_previous_factors(suffix_array, lcp, min_length)
    assert actual.tolist() == [
        length if length >= min_length else 0 for length in longest_matches
    ]


@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=5), st.integers(1, 8))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, ngram_size
):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    runs = suffixes.find_anchor_runs(
        data, np.cumsum([0, *map(len, texts)]), 8, ngram_size
    )
    positions, anchors = [], {}
    for text_index, start, n_windows, anchor, may_repeat in zip(*runs, strict=True):
        windows = [
            texts[text_index][i : i + 8] for i in range(start, start + n_windows)
        ]
        positions += [(text_index, i) for i in range(start, start + n_windows)]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(set(windows)) == len(windows)
    assert positions == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 7)
    ]


def test_report_matches_brute_force(spark, corpus, corpus_texts):
    assert_rows_equal(
        reports.repeated_passages(spark, corpus), plain.repeated_passages(corpus_texts)
    )


def test_splitting_skewed_buckets_preserves_results(spark):
    rng = random.Random(0)
    passage = generate_text("shared", 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 8)} {passage[rng.randrange(9) :]} {generate_text(-n, 8)}"
            for n in range(60)
        ),
        *[generate_text("copied", 40)] * 30,
        "a" * 3000,
        "xyz" * 14 + "x",
        generate_text("long", 30_000) + passage,
    ]
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    deduplicated_df = remove_repeats(
        documents(spark, texts.items()), min_length=40, max_bucket_windows=30
    )
    rows_by_id = {row.doc_id: row for row in deduplicated_df.collect()}
    for doc_id, (data, repeat_mask, removal_mask) in plain.compute_repeat_masks(
        texts, 40
    ).items():
        repeated_offsets = [
            i for start, end in rows_by_id[doc_id].repeated for i in range(start, end)
        ]
        assert repeated_offsets == np.flatnonzero(repeat_mask).tolist()
        assert rows_by_id[doc_id].kept == plain.drop_masked_bytes(data, removal_mask)


def test_handles_edge_case_rows_and_split_multibyte_characters(spark):
    rows = [
        (1, "0123456789é"),
        (2, "ü0123456789è!"),
        (3, "unique text"),
        (3, "unique text"),
        (3, "same id, other text"),
        (None, "0123456789"),
        (4, "abcde"),
        (5, "fghij"),
        (6, "abcdefghij"),
    ]
    deduplicated_df = remove_repeats(documents(spark, rows), min_length=10)
    changed_texts = {2: "ü!", None: ""}
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(n, changed_texts.get(n, text)) for n, text in rows],
    )
    assert collect_by_id(deduplicated_df, "kept")[2] == "ü".encode() + b"\xa8!"


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
