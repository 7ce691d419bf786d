"""Flat reports that run each operator on a data directory with its production parameters.

The directory contains the Parquet tables ``documents``, ``pages``, ``benchmark``, ``labels`` and
``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    sha2,
    size,
    sort_array,
    transform,
)

from fieldhouse.llm.arrays import total_span_length
from fieldhouse.llm.articles import extract_articles
from fieldhouse.llm.collocations import mine_collocations, top_collocations
from fieldhouse.llm.decontamination import find_contamination
from fieldhouse.llm.documents import in_fold
from fieldhouse.llm.infilling import fill_in_middle, restore_original_text
from fieldhouse.llm.language import fit_language_profiles, identify_languages
from fieldhouse.llm.packing import pack_pieces
from fieldhouse.llm.personal_data import RECOGNISERS, find_personal_data
from fieldhouse.llm.quality_model import fit_quality_model, score_quality
from fieldhouse.llm.quality_rules import apply_quality_rules
from fieldhouse.llm.range_join import group_similar_vectors
from fieldhouse.llm.repeats import remove_repeats
from fieldhouse.llm.simhash import group_near_duplicates
from fieldhouse.llm.tokens import tokenize_pieces
from fieldhouse.llm.url_filter import classify_pages, build_url_rules
from fieldhouse.operators.frames import repartition_small_scan

BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")
MIN_QUALITY = 0.7

# (number of folds, index of the fold held out from training)
LANGUAGE_FOLD = (3, 1)
QUALITY_FOLD = (4, 2)

# The first recognisers (email, IP, card and phone) get their own counts and a separate checksum.
_N_BASE_RECOGNIZERS = 4


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table of documents or pages with enough partitions to use every core."""
    return repartition_small_scan(read_table(spark, data_dir, table_name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeated bytes removed per document, with and without keeping the first occurrence."""
    return remove_repeats(read_texts(spark, data_dir), keep_first=False).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("repeated")).alias("n_removed"),
        size("repeated").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        total_span_length(col("later")).alias("n_removed_keeping_first"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts of the four base PII types, plus all detected spans."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    def count_matches(recogniser_index: int) -> Column:
        matches = F.filter("spans", lambda span: span["recogniser"] == recogniser_index)
        return (
            size(matches).cast("long").alias(f"n_{RECOGNISERS[recogniser_index].kind}")
        )

    base_spans = F.filter(
        "spans", lambda span: span["recogniser"] < _N_BASE_RECOGNIZERS
    )
    return find_personal_data(read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, range(_N_BASE_RECOGNIZERS)),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and the matching rule."""
    rules = build_url_rules(spark, BLOCKED_URLS, ALLOWED_URLS)
    return classify_pages(read_table(spark, data_dir, "pages"), rules)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(read_texts(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    groups = group_near_duplicates(read_texts(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's model quality score and whether it was held out from training."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(*QUALITY_FOLD)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(
        docs, fit_quality_model(docs, labels, metadata=["n_chars"])
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    items = array_join(sort_array(col("items").cast("array<string>")), ",")
    return find_contamination(read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the training sequences and its token id checksum."""
    return pack_pieces(tokenize_pieces(read_texts(spark, data_dir)).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, boilerplate counts and whether it is kept."""
    return apply_quality_rules(read_texts(spark, data_dir)).drop("text")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate count within its label and its group's minimum id."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's infilling split, with digests of the output and the restored text."""
    examples = fill_in_middle(read_texts(spark, data_dir))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restore_original_text(col("output"), col("form")), 256),
    }
    return examples.withColumns(digests).drop("output")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-scoring collocations for each language."""
    return top_collocations(mine_collocations(read_texts(spark, data_dir)))
