"""Tests for detecting benchmark contamination in documents. The benchmark items are synthetic."""

import random

from fieldhouse.llm import reports
from fieldhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    write_index,
)
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_column,
    table,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEM = "one two three four five six seven eight nine ten"


def test_report_matches_brute_force(spark, tmp_path, corpus, corpus_texts):
    rng = random.Random(0)

    def generate_repetitive_text(n_words):
        return " ".join(
            rng.choices(["ho", "HA,", "ÉΣ.", "éσ"], [9, 9, 1, 1], k=n_words)
        )

    edge_case_items = [
        (900, None),
        (901, "?!"),
        (902, "x"),
        (None, "42"),
        (9, BENCHMARK_ITEM),
        (9, "ho " * 12),
    ]
    items = [*read_column(corpus, "benchmark", "text").items(), *edge_case_items * 2]
    items += [(1000 + n, generate_repetitive_text(n)) for n in range(5, 25)]
    texts = [
        *corpus_texts.values(),
        *EDGE_CASE_TEXTS,
        *map(generate_repetitive_text, range(100)),
    ]
    texts += [
        f"{generate_text(0, 50_000)} {BENCHMARK_ITEM.upper().replace(' ', '_')}",
        BENCHMARK_ITEM[:-4],
        "ho " * 3000,
    ]
    texts = dict(enumerate(texts))
    write_table(tmp_path, "documents", texts.items(), DOCUMENTS_SCHEMA)
    write_table(tmp_path, "benchmark", items, BENCHMARK_SCHEMA)
    actual = reports.benchmark_overlap(spark, str(tmp_path)).drop("n_near_items")
    assert_rows_equal(actual, plain.benchmark_overlap(texts, items))


def test_proximity_matches_and_edge_case_rows_with_prebuilt_index(
    spark, tmp_path, keys_are_few
):
    exact = (10, [7], [])
    near = (0, [], [7])
    clean = (0, [], [])
    cases = [
        (1, f"so {BENCHMARK_ITEM}!", exact),
        (1, f"so {BENCHMARK_ITEM}!", exact),
        (1, "same id, other text", clean),
        (None, BENCHMARK_ITEM, exact),
        (2, BENCHMARK_ITEM.replace("five", "five and then"), near),
        (3, BENCHMARK_ITEM.replace("one two", "two one"), near),
        (4, BENCHMARK_ITEM.replace("five", "five and much much later"), clean),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    benchmark = with_conflicting_columns(
        table(spark, [(7, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
    )
    actual = find_contamination(docs, benchmark, index=write_index(docs, str(tmp_path)))
    expected = [(doc_id, *outcome) for doc_id, _, outcome in cases]
    assert_rows_equal(actual.select("doc_id", "n_hit", "items", "near_items"), expected)


def test_fully_contaminated_long_document_yields_single_span(spark):
    item = " ".join(f"word{number}" for number in range(40))
    docs = documents(spark, [(1, f"{item} " * 5_000)])
    actual = find_contamination(docs, table(spark, [(7, item)], BENCHMARK_SCHEMA))
    assert_rows_equal(
        actual.selectExpr("n_words", "n_hit", "size(spans)"), [(200_000, 200_000, 1)]
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, BENCHMARK_ITEM)])
    benchmark = table(spark, [(7, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
    assert drop_contaminated(docs, benchmark.limit(0)).collect() == docs.collect()
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
