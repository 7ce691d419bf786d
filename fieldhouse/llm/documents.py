"""Helpers shared by all operators for document keys, text normalisation and tokenisation."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    split,
    struct,
    translate,
    xxhash64,
)

from fieldhouse.operators.frames import broadcast_if_small

KEY_TYPE = "struct<id: long, version: long>"

_MAX_DOC_ID = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def document_key() -> Column:
    """Return the join key for per-document results, which also defines the corpus sort order.

    The key is the id plus a hash of the text. Rows with the same id and text are one document, rows
    that only share an id (or a null id) never get each other's results, and null ids sort last.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64(text_or_empty()).alias("version"))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only the key ``doc``, ``doc_id``, non-null ``text`` and any ``extra_columns``."""
    return docs.select(
        document_key().alias("doc"),
        "doc_id",
        text_or_empty().alias("text"),
        *extra_columns
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key ``doc`` and the whole ``row``, nested in a struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def semi_join_documents(keyed_docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``doc`` is in the materialised ``keys``, broadcasting the keys if small."""
    return keyed_docs.join(broadcast_if_small(keys.select("doc")), "doc", "left_semi")


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose key is a ``doc`` in the materialised ``keys``, preserving all columns.

    The keys are broadcast if small, which avoids a shuffle.
    """
    unmatched = select_keyed_rows(docs).join(
        broadcast_if_small(keys.select("doc")), "doc", "left_anti"
    )
    return unmatched.select("row.*")


def split_on_spaces(text: Column) -> Column:
    """Split on spaces and drop empty tokens. This is many times faster than a word regex."""
    return array_remove(split(text, " "), "")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given deterministic fold. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
