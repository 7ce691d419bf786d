"""Helpers that build small tables for the corpus tests. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "42 !?",
    "É ß 漢字 🙂\x00\xa0z",
    "a b\r\nA B\x0b\x0cc",
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row start end length spans score kept host hash term position copy count rank label"
    " fingerprint component piece offset guess tags words line rule verdict path address order"
).split()

_SYLLABLES = {
    "en": "th he in er an re on at en nd ing the ou wh sh ly".split(),
    "de": "sch ung ein ich ver keit ber ge zu ä ö ü ß pf tz au".split(),
    "fi": "kk aa ää ii ssa lla nen ja uu yy tt vä mi ko pu sti".split(),
}


def generate_text(seed, n_words, lang="en"):
    """Generate deterministic pseudo-words that resemble the given language."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text, ...)`` tuples.

    Omitted columns are null, and extra columns with conflicting names are added.
    """
    return with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))


def write_table(data_dir, name, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=False)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), f"{data_dir}/{name}.parquet"
    )


def read_column(data_dir, name, column):
    """Read a Parquet column into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


def collect_by_id(df, column):
    return {row[0]: row[column] for row in df.collect()}
