"""Helpers for writing small test tables and comparing results."""

import json
import math
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldhouse.model.feeds import LOG_SCHEMA
from fieldhouse.model.tables import STORE_TABLES, TABLES_BY_NAME

DEFAULT_TIMESTAMP = datetime(2023, 1, 1, tzinfo=UTC)

_JSON_COLUMNS = {
    "score_breakdown",
    "document",
    "extra_stats",
    "sort_orders",
    "extra_stats_info",
    "sort_order_info",
}
_DEFAULTS_BY_TYPE = {
    "string": "x",
    "int": 1,
    "bigint": 1,
    "boolean": False,
    "date": date(2023, 3, 1),
    "timestamp": DEFAULT_TIMESTAMP,
}


def write_rows(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_dataset(folder, responses=(), **tables):
    """Write a response log and store tables, using defaults for omitted required columns."""
    write_rows(f"{folder}/responses.parquet", responses, LOG_SCHEMA)
    for name, rows in tables.items():
        table = TABLES_BY_NAME[name]
        defaults = {
            f.name: _DEFAULTS_BY_TYPE[f.type] for f in table.stored_fields if f.required
        }
        write_rows(
            f"{folder}/{name}.parquet", [defaults | row for row in rows], table.schema
        )
    return str(folder)


def make_response(
    seq, endpoint, body, etag=None, status=200, fetched_at=DEFAULT_TIMESTAMP
):
    """Build a response log row, serializing a list or dict body as JSON."""
    return {
        "endpoint": endpoint,
        "seq": seq,
        "fetched_at": fetched_at,
        "status": status,
        "etag": etag,
        "body": json.dumps(body) if isinstance(body, list | dict) else body,
    }


def run_sql(folder, query):
    """Run a DuckDB query with the folder's tables registered as views and return rows as dicts."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def capture_physical_plans(monkeypatch):
    """Return a list that collects the physical plan of each later Parquet write or checkpoint."""
    plans = []

    def with_plan_capture(action, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(
                get_df(instance)._jdf.queryExecution().executedPlan().toString()
            )
            return action(instance, *args, **kwargs)

        return wrapper

    patched_write = with_plan_capture(
        DataFrameWriter.parquet, lambda writer: writer._df
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", patched_write)
    monkeypatch.setattr(
        DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint, lambda df: df)
    )
    return plans


def assert_rows_equal(df, expected):
    """Assert that ``df`` has the expected rows (tuples or dicts keyed by column), in any order."""
    columns = df.columns
    key_indices = [i for i, (_, dtype) in enumerate(df.dtypes) if dtype != "double"]
    key_indices = [i for i in key_indices if columns[i] not in _JSON_COLUMNS]

    def get_row_key(row):
        return repr([row[i] for i in key_indices])

    def normalize_rows(rows):
        positional_rows = [
            [row[name] for name in columns] if isinstance(row, dict) else row
            for row in rows
        ]
        normalized = [
            [_normalize_value(*cell) for cell in zip(columns, row, strict=True)]
            for row in positional_rows
        ]
        return sorted(normalized, key=get_row_key)

    actual_rows = normalize_rows(df.toArrow().to_pylist())
    expected_rows = normalize_rows(expected)
    unexpected = Counter(map(get_row_key, actual_rows)) - Counter(
        map(get_row_key, expected_rows)
    )
    missing = Counter(map(get_row_key, expected_rows)) - Counter(
        map(get_row_key, actual_rows)
    )
    differences = {"surplus": list(unexpected)[:4], "lacking": list(missing)[:4]}
    assert not any(differences.values()), f"{columns}: {differences}"
    for got, want in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_is_close, got, want)), f"{columns}: {got} is not {want}"


def assert_store_equal(store, reference_store):
    """Assert that all twelve tables match the brute-force reference, including audit timestamps."""
    for table in STORE_TABLES:
        assert_rows_equal(store.read(table), reference_store.rows(table.name))


def _normalize_value(column, value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if column in _JSON_COLUMNS and isinstance(value, str):
        try:
            return {"json": json.loads(value)}
        except ValueError:
            pass
    return value


def _is_close(got, want):
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-8)
    return got == want
