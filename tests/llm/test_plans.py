"""Tests for physical plan properties that results on small data would not reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from fieldhouse.llm import reports
from fieldhouse.runtime import session_settings


@pytest.fixture
def plans_of(spark, corpus, capsys, monkeypatch):
    """Return a function that captures the plans of a report and its intermediate Parquet writes.

    Automatic broadcast joins are disabled so that the plans do not depend on size estimates.
    """
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    def capture_plans(report):
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            report(spark, corpus).explain()
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "report",
    [reports.url_verdicts, reports.benchmark_overlap, reports.quality_verdicts],
)
def test_uses_only_builtin_functions_and_equi_joins(plans_of, report):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans_of(report))


@pytest.mark.parametrize(
    "stage",
    [
        corpus_pipeline.keep_first_of_near_duplicates,
        corpus_pipeline.drop_benchmark_leaks,
    ],
)
def test_filter_shuffles_texts_only_when_dropping_many_rows(
    spark, corpus, capsys, stage, keys_are_few
):
    filtered_df = stage(spark, reports.read_table(spark, corpus, "documents"), corpus)
    assert filtered_df.collect()
    filtered_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    # With too many keys to broadcast, the keys and the texts each need one shuffle.
    assert final_plan.count("Exchange hashpartitioning") == (0 if keys_are_few else 2)


def test_pii_report_runs_each_regex_once_without_udfs_or_shuffles(plans_of):
    plan = plans_of(reports.personal_data)
    assert not re.search("Python|Exchange", plan)
    assert plan.count("regexp_extract_all(") == len(reports.RECOGNISERS)


def test_pages_are_parsed_once_without_shuffle(plans_of):
    plan = plans_of(reports.page_articles)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
