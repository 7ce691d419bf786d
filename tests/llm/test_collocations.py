"""Tests for collocation mining and the automata used to count phrases."""

import random
import re
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldhouse.llm import reports
from fieldhouse.llm.automata import PrefixTree, Transducer, union
from fieldhouse.llm.collocations import (
    mine_collocations,
    score_phrase_splits,
    top_collocations,
)
from fieldhouse.llm.phrase_counts import PartitionConfig, count_phrases
from fieldhouse.runtime import scratch_space
from fieldhouse.statements import load_report_sql
from tests.llm.samples import EDGE_CASE_TEXTS, documents, table
from tests.support import assert_rows_equal, run_sql

SYMBOLS = st.sampled_from([b" ", b"a ", b"a\0 ", b"ab ", b"b ", b"\xff "])
SEQUENCES = st.lists(st.lists(SYMBOLS, min_size=1, max_size=3), max_size=25)
# Added to every input so that all automata have the same depth.
LONGEST_SEQUENCE = [b"a "] * 3


def brute_force_collocations(rows, max_words, min_count, percent):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for pos in range(len(words)):
                window = words[pos : pos + max_words]
                lang_code = "und" if lang is None else lang
                counts.update(
                    (lang_code, *window[:size]) for size in range(len(window) + 1)
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    subsumed = {
        subphrase
        for (lang, *words), count in candidates.items()
        for size in range(2, len(words))
        for pos in range(len(words) - size + 1)
        if 100 * count
        >= percent * counts[subphrase := (lang, *words[pos : pos + size])]
    }
    for (lang, *words), count in candidates.items():
        if (lang, *words) not in subsumed:
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, *words[:i]], counts[lang, *words[i:]])
                for i in split_points
            ]
            weakest_split = min(
                split_counts,
                key=lambda parts, count=count: 2_000_000 * count // sum(parts),
            )
            yield lang, " ".join(words), count, *weakest_split, counts[
                lang,
            ], 2_000_000 * count // sum(weakest_split)


def generate_random_rows():
    rng = random.Random(0)
    fragments = ["of the"] * 8 + "a A ab a\0 É é 🙂 x\xa0y".split(" ")
    fragments += ["new york city hall", "b\t\tc", "end.", "so,so", "\x0b", "a\r\nb"]
    texts = [" ".join(rng.choices(fragments, k=n)) for n in [*range(120), 9000]]
    texts += [
        *EDGE_CASE_TEXTS * 5,
        "ho " * 40,
        f"{'w' * 9000} x " * 4,
        f"far{' ' * 9000}apart." * 4,
    ]
    rows = [
        (*row, rng.choice(["en", "e n", "", "und", None])) for row in enumerate(texts)
    ]
    return [*rows, *rows[100:110], (None, "ho ho", "xx")]


@pytest.mark.parametrize(
    ("parameters", "sizing"),
    [
        ((4, 4, 80), PartitionConfig()),
        ((3, 2, 60), PartitionConfig(2000, 8000, fan_out=3, lookups_per_task=300)),
    ],
)
def test_collocations_match_brute_force(spark, parameters, sizing):
    rows = generate_random_rows()
    actual = mine_collocations(documents(spark, rows), *parameters, sizing)
    assert_rows_equal(actual, brute_force_collocations(rows, *parameters))


def test_report_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = run_sql(data_dir, load_report_sql(reports.phrase_collocations))
    assert expected
    assert_rows_equal(reports.phrase_collocations(spark, data_dir), expected)


def test_input_without_rows_or_words_yields_no_collocations(spark):
    for rows in ([], [(1, None), (2, " .")]):
        assert top_collocations(mine_collocations(documents(spark, rows))).isEmpty()


def test_phrases_with_hot_prefix_are_spread_across_range_partitions(spark):
    texts = spark.range(4000).selectExpr(
        "'en' AS lang", "concat('of the w', id, ' x') AS text"
    )
    with scratch_space(spark) as materialize:
        rows = count_phrases(
            texts, 4, 1, materialize, PartitionConfig(fan_out=32)
        ).transducers.collect()
    partition_counts = [
        sum(
            b"of the" in key
            for key in get_tree_counts(union([Transducer.from_bytes(row.transducer)]))
        )
        for row in rows
    ]
    assert sum(partition_counts) == 8001 and max(partition_counts) < 8001 / 3


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count, max_long = 2**61 + 1, 2**63 - 1
    splits = [
        (1, False, max_long - 1),
        (1, True, max_long),
        (2, False, max_long),
        (2, True, max_long),
    ]
    schema = "lang string, phrase string, a long, seam int, is_rest boolean, count long"
    splits_df = table(
        spark, [("en", "x y z", count, *split) for split in splits], schema
    )
    expected = (
        "en",
        "x y z",
        count,
        max_long - 1,
        max_long,
        2_000_000 * count // (2 * max_long - 1),
    )
    assert_rows_equal(score_phrase_splits(splits_df), [expected])


def test_ranks_by_score_then_count_then_byte_order(spark):
    ranked = [
        ("z z", 1, 9),
        ("y y", 5, 8),
        ("a\0 a", 4, 8),
        ("a b", 4, 8),
        ("\uffff x", 4, 8),
    ]
    rows = [(lang, *row) for lang in "xy" for row in [("🙂 x", 4, 8), *ranked]]
    top = top_collocations(
        table(spark, rows, "lang string, phrase string, a long, score long"), 5
    )
    assert_rows_equal(
        top, [(lang, rank, *row) for lang in "xy" for rank, row in enumerate(ranked, 1)]
    )


def build_prefix_tree(sequences):
    return PrefixTree.accepting(pa.array(map(b"".join, [LONGEST_SEQUENCE, *sequences])))


def prefix_counts(sequences):
    return Counter(
        b"".join(seq[: n + 1])
        for seq in [LONGEST_SEQUENCE, *sequences]
        for n in range(len(seq))
    )


def get_tree_counts(tree):
    return dict(zip(*tree.entries().to_pydict().values(), strict=True))


@settings(deadline=None)
@given(st.lists(SEQUENCES, min_size=1, max_size=3), SEQUENCES, st.integers(1, 3))
def test_union_sums_key_counts_within_each_range(shards, boundaries, min_count):
    boundaries = sorted(b"".join(boundary)[:5] for boundary in boundaries)
    parts = [
        part for shard in shards for part in build_prefix_tree(shard).cut(boundaries)
    ]
    transducers = [
        (n, Transducer.from_bytes(part.minimised().to_bytes())) for n, part in parts
    ]
    actual = {
        (range_id, key): count
        for range_id in dict(parts)
        for key, count in get_tree_counts(
            union([t for n, t in transducers if n == range_id], min_count)
        ).items()
    }
    totals = sum(map(prefix_counts, shards), Counter())
    assert actual == {
        (bisect_right(boundaries, k), k): n for k, n in totals.items() if n >= min_count
    }


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_compose_returns_counts_for_queried_prefixes(indexed, queries):
    actual = get_tree_counts(
        build_prefix_tree(indexed).minimised().compose(build_prefix_tree(queries))
    )
    assert actual == {
        k: n for k, n in prefix_counts(indexed).items() if k in prefix_counts(queries)
    }


def test_minimisation_merges_common_suffixes():
    minimal = build_prefix_tree(
        [[first, b"a ", b"a "] for first in (b"b ", b"c ", b"d ")]
    ).minimised()
    assert [layer.degree.tolist() for layer in minimal.layers] == [[4], [1], [1]]
