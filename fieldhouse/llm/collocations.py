"""Mine collocations: phrases whose parts rarely occur separately.

A phrase's score is the minimum Dice coefficient of its left and right parts over all split points.
All counts are exact and come from the automata in :mod:`fieldhouse.llm.phrase_counts`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from fieldhouse.llm.documents import text_or_empty
from fieldhouse.llm.language import UNDETERMINED
from fieldhouse.llm.phrase_counts import (
    DEFAULT_PARTITION_CONFIG,
    PartitionConfig,
    count_phrases,
)
from fieldhouse.llm.ranking import top_n_per_key
from fieldhouse.operators.frames import broadcast_if_small, large
from fieldhouse.runtime import scratch_space, checkpoint_to_parquet

MAX_WORDS = 4
MIN_COUNT = 30
SUBSUMPTION_PERCENT = 80
TOP_PHRASES = 2000

# The score of a phrase whose parts occur nowhere else.
PERFECT_SCORE = 1_000_000

_EXACT_DECIMAL_TYPE = "decimal(20, 0)"


def mine_collocations(
    docs_df: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    partition_config: PartitionConfig = DEFAULT_PARTITION_CONFIG,
) -> DataFrame:
    """Score phrases of two to ``max_words`` words seen at least ``min_count`` times per ``lang``.

    Text is tokenized on spaces and tabs, with ASCII letters lowercased. Phrases never cross
    punctuation or line breaks. Returns each ``phrase`` with its count ``a``, the counts ``l`` and
    ``r`` of its parts at the lowest-scoring split point, the language's total word count ``n``, and
    the ``score``. Ties go to the first split point. A phrase is dropped if a longer frequent phrase
    accounts for at least ``subsumption_percent`` of its occurrences.

    Null text is treated as empty and a null language as ``und``. Text of any length is counted in
    full using bounded memory. Overlapping occurrences and duplicate rows are all counted. Other
    columns, including the ID, are ignored, and empty input produces empty output.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1.")
    lang = coalesce("lang", lit(UNDETERMINED))
    texts_df = docs_df.select(lang.alias("lang"), text_or_empty().alias("text"))
    with scratch_space(docs_df.sparkSession) as checkpoint:
        phrase_counts = count_phrases(
            texts_df, max_words, min_count, checkpoint, partition_config
        )
        frequent_df = checkpoint(phrase_counts.entries())
        word_totals_df = checkpoint(
            frequent_df.filter("size(words) = 0").selectExpr("lang", "count AS n")
        )
        parts_df = checkpoint(
            phrase_counts.look_up(
                _split_phrases(frequent_df.filter("size(words) > 1")), checkpoint
            )
        )
        return checkpoint_to_parquet(
            score_phrase_splits(parts_df)
            .join(
                large(_find_subsumed_phrases(parts_df, subsumption_percent)),
                ["lang", "phrase"],
                "left_anti",
            )
            .join(broadcast_if_small(word_totals_df), "lang")
            .select("lang", "phrase", "a", "l", "r", "n", "score")
        )


def top_collocations(collocations_df: DataFrame, top_n: int = TOP_PHRASES) -> DataFrame:
    """Return each language's top phrases with a 1-based ``rank`` by score, count, then UTF-8 bytes."""
    ranked_df = top_n_per_key(
        collocations_df, "lang", [desc("score"), desc("a")], "phrase", top_n
    )
    other_cols = [
        name for name in collocations_df.columns if name not in ("lang", "rank")
    ]
    return ranked_df.select("lang", col("rank").cast("long"), *other_cols)


def score_phrase_splits(parts_df: DataFrame) -> DataFrame:
    """Return each phrase's lowest-scoring split, given both parts' ``count`` at every ``seam``."""
    key_cols = ["lang", "phrase", "a"]
    dice_expr = f"{2 * PERFECT_SCORE} * a::{_EXACT_DECIMAL_TYPE} DIV (l::{_EXACT_DECIMAL_TYPE} + r)"
    return (
        parts_df.repartition("lang", "phrase")
        .groupBy(*key_cols, "seam")
        .agg(
            expr("max(IF(is_rest, 0, count)) AS l"),
            expr("max(IF(is_rest, count, 0)) AS r"),
        )
        .groupBy(*key_cols)
        .agg(expr(f"min(struct({dice_expr} AS score, seam, l, r)) AS weakest"))
        .select(*key_cols, "weakest.l", "weakest.r", "weakest.score")
    )


def _split_phrases(phrases_df: DataFrame) -> DataFrame:
    """Explode each phrase into two rows per split point (``seam``): its left and right ``words``."""
    splits_df = phrases_df.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS seam"
    )
    return splits_df.selectExpr(
        "*", "explode(array(false, true)) AS is_rest"
    ).selectExpr(
        "lang",
        "array_join(words, ' ') AS phrase",
        "count AS a",
        "seam",
        "is_rest",
        f"{_split_part_expr('words')} AS words",
    )


def _find_subsumed_phrases(parts_df: DataFrame, min_percent: int) -> DataFrame:
    """Find subphrases with at least ``min_percent`` of their occurrences in one longer phrase.

    Checking prefixes and suffixes is enough: a subphrase in the middle of a longer phrase is also
    a prefix or suffix of an intermediate phrase that is at least as frequent.
    """
    words_expr = _split_part_expr("split(phrase, ' ')")
    subsumed_df = parts_df.filter(
        f"100 * a::{_EXACT_DECIMAL_TYPE} >= {min_percent} * count::{_EXACT_DECIMAL_TYPE}"
    )
    return subsumed_df.selectExpr("lang", f"array_join({words_expr}, ' ') AS phrase")


def _split_part_expr(words_expr: str) -> str:
    return f"IF(is_rest, slice({words_expr}, seam + 1, size({words_expr})), slice({words_expr}, 1, seam))"
