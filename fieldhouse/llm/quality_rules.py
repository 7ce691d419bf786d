"""Judge documents by simple counts, and strip the lines that a host repeats across documents.

Only built-in functions are used. Words never leave their row: what is shuffled is one hash for
each line, keyed by host and line together, so that a large host spreads over all tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    ifnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from fieldhouse.llm.arrays import (
    total_span_length,
    index_range,
    let,
    merge_spans,
    span,
    complement_spans,
    total,
)
from fieldhouse.llm.documents import split_on_spaces, select_keyed_texts
from fieldhouse.operators.frames import large, aggregate_by_key
from fieldhouse.runtime import Keep, checkpoint, scratch_space

REPEAT_WINDOW = 3

_OTHER_WHITE_SPACE = "\t\n\v\f\r"
_NON_WHITESPACE_PATTERN = r"\S"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """When a document fails by itself, a line is boilerplate, and too little is left without it."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A line goes if it is in more documents of its host than this,
    max_line_documents: int = 20
    # or in more than this share of them and at least this many.
    max_line_share: float = 0.3
    min_line_documents: int = 3
    min_words_left: int = 25
    min_percent_left: int = 50


DEFAULT_THRESHOLDS = QualityThresholds()


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count each document's flaws, remove its host's boilerplate lines, and say if it is ``kept``.

    Returns ``doc_id``, the counts of :func:`text_counts`, whether those make it ``base_failed``,
    ``kept``, ``n_removed_lines`` and ``n_removed_words``, and the remaining ``text``. A document
    is kept unless it fails on its counts or is depleted by the removal.

    Lines are compared without regard to case, spacing and the value of numbers. Documents with
    equal texts count once, so copies do not make each other boilerplate. A null text has no words
    and fails, and rows with a null host form one host. A text of any length is counted whole.
    Repeated rows each get their result, other columns are ignored, and no rows give no rows.
    """
    texts = select_keyed_texts(docs, xxhash64(col(host)).alias("host"))
    with scratch_space(docs.sparkSession) as keep:
        removed = checkpoint(
            _find_boilerplate_lines(texts, limits, keep)
            .groupBy("doc", "host")
            .agg(sort_array(collect_set(struct("number", "n_words"))).alias("removed"))
        )
    counted = (
        texts.withColumn("counts", compute_text_counts(col("text")))
        .join(large(removed), ["doc", "host"], "left")
        .select(
            "doc_id", "text", "counts.*", ifnull("removed", array()).alias("removed")
        )
    )
    n_words = col("n_words")
    repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    failed = (n_words < limits.min_words) | repetitive
    lost = total(col("removed.n_words"))
    left = n_words - lost
    little_left = (left < limits.min_words_left) | (
        100 * left < limits.min_percent_left * n_words
    )
    return counted.select(
        *counted.drop("text", "removed").columns,
        failed.alias("base_failed"),
        (~failed & ~((lost > 0) & little_left)).alias("kept"),
        size("removed").cast("long").alias("n_removed_lines"),
        lost.alias("n_removed_words"),
        _remove_lines(col("text"), col("removed.number")).alias("text"),
    )


def compute_text_counts(text: Column) -> Column:
    """A struct of counts about a non-null text, whose words are split at ASCII white space.

    They are ``n_words``, their code points ``word_chars``, the ``n_symbols`` such as ``#`` and
    ``|``, the ``n_dup_lines`` with a word that equal an earlier line, and the ``n_repeat_words``
    inside a run of three that the text has more than once.
    """

    def counts(words: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
        )
        named = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda own: size(own) - size(array_distinct(own))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in named.items()]
        )

    return let(_words(text), counts)


def _words(text: Column) -> Column:
    for character in _OTHER_WHITE_SPACE:
        text = replace(text, lit(character), lit(" "))
    return split_on_spaces(text)


def _find_boilerplate_lines(
    texts: DataFrame, limits: QualityThresholds, keep: Keep
) -> DataFrame:
    """The ``number`` and ``n_words`` of each line of a ``doc`` that its host repeats too often."""
    words = _words(regexp_replace(lower("line"), "[0-9]+", "0"))
    lines = keep(
        texts.select(
            "doc", "host", posexplode(split("text", "\n")).alias("number", "line")
        )
        .filter(col("line").rlike(_NON_WHITESPACE_PATTERN))
        .withColumn("words", words)
        .selectExpr(
            "doc", "host", "number", "size(words) AS n_words", "xxhash64(words) AS hash"
        )
    )
    n_texts = count_distinct("doc.version")
    count = col("n_documents")
    recurring = (
        lines.groupBy("hash", "host")
        .agg(n_texts.alias("n_documents"))
        .filter(
            (count > limits.max_line_documents) | (count >= limits.min_line_documents)
        )
        .join(aggregate_by_key(lines, ["host"], n_hosted=n_texts), "host")
    )
    widespread = count > limits.max_line_share * col("n_hosted")
    boilerplate = recurring.filter((count > limits.max_line_documents) | widespread)
    return lines.join(large(boilerplate), ["hash", "host"], "left_semi")


def _count_repeated_words(words: Column) -> Column:
    """Sort the runs by a short hash packed with their position, then only the suspects by text."""

    def run_at(position: Column) -> list[Column]:
        return [get(words, position + step) for step in range(REPEAT_WINDOW)]

    def packed(position: Column) -> Column:
        return shiftleft(xxhash64(*run_at(position)), _POSITION_BITS) + position

    def spelled(code: Column) -> Column:
        position = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *run_at(position)).alias("run"), position.alias("at")
        )

    codes = transform(index_range(size(words) - (REPEAT_WINDOW - 1)), packed)
    suspects = _filter_to_duplicate_keys(
        codes, lambda code: shiftright(code, _POSITION_BITS)
    )
    repeats = _filter_to_duplicate_keys(
        transform(suspects, spelled), lambda one: one["run"]
    )
    spans = transform(repeats, lambda one: span(one["at"], one["at"] + REPEAT_WINDOW))
    return total_span_length(merge_spans(spans))


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values that share their key, which leads their sort order, with another value."""

    def beside_equal(ordered: Column) -> Column:
        def has_equal(own: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (key(own) == key(before)) | (key(own) == key(after))

        return F.filter(ordered, has_equal)

    return let(sort_array(values), beside_equal)


def _remove_lines(text: Column, numbers: Column) -> Column:
    def remaining(lines: Column, cuts: Column) -> Column:
        parts = transform(
            complement_spans(cuts, size(lines)),
            lambda part: F.slice(lines, part["start"] + 1, part["end"] - part["start"]),
        )
        return array_join(flatten(parts), "\n")

    return let(
        transform(numbers, lambda number: span(number, number + 1)),
        lambda cuts: let(split(text, "\n"), lambda lines: remaining(lines, cuts)),
    )
