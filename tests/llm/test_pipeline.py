"""Tests for the pipeline from raw documents to packed sequences. The email address is synthetic."""

import pytest

import corpus_pipeline
from fieldhouse.runtime import checkpoint_to_parquet
from tests.llm import plain
from tests.llm.samples import DOCUMENTS_SCHEMA, documents, generate_text, write_table
from tests.support import assert_rows_equal

QUESTION = generate_text("question", 20)


@pytest.fixture
def with_benchmark(spark, tmp_path):
    write_table(tmp_path, "benchmark", [(1, QUESTION)], "item_id long, text string")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, with_benchmark, tokenizer):
    clean_texts = {n: generate_text(n, 2000) for n in [*range(6), None]} | {
        7: generate_text(7, 150_000)
    }
    texts = clean_texts | {
        10: None,
        11: "12 34",
        12: "漢字 " * 50,
        20: clean_texts[1],
        21: f"{clean_texts[2]} more",
        30: f"{generate_text(30, 90)} {QUESTION.title()}",
        40: f"{generate_text(40, 90)} ann@example.com",
    }
    langs = dict.fromkeys(range(6), "en")
    rows = [(n, text, langs.get(n), None, len(text or "")) for n, text in texts.items()]
    docs_df = documents(spark, [*rows, rows[0]])
    dropped_ids_by_stage = [(10, 11, 12), (20, 21), (30,), ()]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=False
    ):
        output_df = checkpoint_to_parquet(stage(spark, docs_df, with_benchmark))
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        assert output_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in output_df.collect()} == set(texts)
        docs_df = output_df
    texts[40] = f"{generate_text(40, 90)} <EMAIL>"
    expected = [(n, text, len(text)) for n, text in texts.items()]
    assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, with_benchmark)
    assert_rows_equal(
        packed_df.drop("ids", "sequence_id", "offset"), plain.pieces(texts, tokenizer)
    )


def test_pipeline_packs_deduplicated_and_decontaminated_documents(
    spark, corpus, corpus_texts, tmp_path
):
    deduplicated_texts = {
        min_id: corpus_texts[min_id]
        for _, _, min_id in plain.near_duplicates(corpus_texts)
    }
    benchmark_items = spark.read.parquet(f"{corpus}/benchmark.parquet").collect()
    clean_ids = {
        row[0]
        for row in plain.benchmark_overlap(deduplicated_texts, benchmark_items)
        if not row[-1]
    }
    corpus_pipeline.main([corpus, f"{tmp_path}/sequences"], spark)
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert {
        piece.doc_id for sequence in sequences for piece in sequence.pieces
    } == clean_ids


def test_pipeline_handles_empty_input(spark, with_benchmark):
    write_table(with_benchmark, "documents", [], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, with_benchmark).isEmpty()
