"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones. Empty input yields empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from fieldhouse.llm.decontamination import drop_contaminated
from fieldhouse.llm.language import fit_language_profiles, filter_by_language_score
from fieldhouse.llm.packing import assemble_sequences, pack_pieces
from fieldhouse.llm.personal_data import mask_personal_data
from fieldhouse.llm.reports import read_table
from fieldhouse.llm.simhash import drop_near_duplicates
from fieldhouse.llm.tokens import tokenize_pieces
from fieldhouse.operators.frames import repartition_small_scan
from fieldhouse.runtime import build_session, scratch_space, checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    If no document has a language label, there are no profiles and every text with a letter is kept.
    """
    return filter_by_language_score(docs, fit_language_profiles(docs))


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and recompute ``n_chars`` where the text changed. No rows are dropped."""
    masked_df = mask_personal_data(docs.select(struct("*").alias("row"), "text"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_length = when(col("text") != col("row.text"), length("text"))
        row = row.withField("n_chars", updated_length.otherwise(col("row.n_chars")))
    return masked_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into training sequences. A null text yields only an EOS token."""
    return pack_pieces(tokenize_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with scratch_space(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, repartition_small_scan(docs), sf_dir))
        return checkpoint_to_parquet(
            packing_stage(spark, repartition_small_scan(docs), sf_dir)
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(spark or build_session(), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
