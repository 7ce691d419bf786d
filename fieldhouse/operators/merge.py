"""Keyed upserts between DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from fieldhouse.functions.json_text import same_json
from fieldhouse.model.tables import Table
from fieldhouse.operators import provenance
from fieldhouse.operators.sequences import preceding_rows_window


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    table: Table,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``incoming``, which has one row per key, into ``stored``. Nothing is deleted.

    Columns present in ``incoming`` are overwritten, even with nulls; the others are preserved.
    ``key`` defaults to the table's key. If both sides have provenance columns, the values from the
    newer response take precedence.

    In an audited table, inserted and changed rows are stamped with their incoming ``run_time``.
    ``updated_at`` uses ``revised_at`` instead where :func:`collapse_runs` has set it.
    """
    key = list(key or table.key)
    update_cols = [
        name for name in table.columns if name in incoming.columns and name not in key
    ]
    stored_cols = [
        field.name for field in table.file_fields if field.name in stored.columns
    ]
    exprs = {name: name if name in key else f"old.{name}" for name in stored_cols}
    exprs |= {
        name: f"IF(_outcome = 'unchanged', old.{name}, new.{name})"
        for name in update_cols
    }
    if table.audited:
        revised_at = "new.revised_at" if "revised_at" in incoming.columns else "NULL"
        changed_at = "IF(_outcome <> 'unchanged', new.run_time, NULL)"
        exprs["created_at"] = "coalesce(old.created_at, new.run_time)"
        exprs["updated_at"] = f"coalesce({revised_at}, {changed_at}, old.updated_at)"
    if "withdrawn_seq" in incoming.columns:
        exprs |= provenance.MERGED_PROVENANCE
        joined = _join_stored_and_incoming(
            stored, incoming, table, key, update_cols, provenance.INCOMING_WINS
        )
        joined = joined.filter("_stored OR new.source_seq IS NOT NULL")
    else:
        joined = _join_stored_and_incoming(stored, incoming, table, key, update_cols)
    return joined.selectExpr(*[f"{expr} AS {name}" for name, expr in exprs.items()])


def filter_by_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return stored rows matching ``keys``, which is broadcast to avoid a shuffle and must be small."""
    return stored.join(broadcast(keys), keys.columns, "left_semi")


def exclude_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the complement of :func:`filter_by_keys`, which a merge can pass through unshuffled."""
    return stored.join(broadcast(keys), keys.columns, "left_anti")


def with_merge_outcomes(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Add an ``outcome`` to each row of ``after``: inserted, updated or unchanged."""
    joined = _join_stored_and_incoming(
        before, after, table, table.key, table.value_columns
    ).filter("_incoming")
    non_key_cols = [f"new.{name}" for name in after.columns if name not in table.key]
    return joined.selectExpr(*table.key, *non_key_cols, "_outcome AS outcome")


def count_column_changes(
    before: DataFrame, after: DataFrame, table: Table
) -> DataFrame:
    """Return one row per column with counts of existing rows, inserted rows and changed values.

    A changed value is *filled* if it was null, *cleared* if it became null, and otherwise *replaced*.
    """
    is_matched = col("_stored") & col("_incoming")

    def build_column_stats(name: str) -> Column:
        was_null = isnull(f"old.{name}")
        is_null = isnull(f"new.{name}")
        is_changed = is_matched & ~_values_equal(table, [name])
        return struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            count("_stored").alias("n_stored"),
            count_if(isnull("_stored")).alias("n_inserted"),
            count_if(is_changed & was_null).alias("n_filled"),
            count_if(is_changed & is_null).alias("n_cleared"),
            count_if(is_changed & ~was_null & ~is_null).alias("n_replaced"),
            count_if(is_changed).alias("n_changed"),
        )

    old = before.withColumn("_stored", lit(True)).alias("old")
    new = after.withColumn("_incoming", lit(True)).alias("new")
    join_condition = [col(f"old.{name}") == col(f"new.{name}") for name in table.key]
    column_stats = array(*map(build_column_stats, table.columns)).alias("entries")
    return (
        old.join(new, join_condition, "full")
        .agg(column_stats)
        .select(inline("entries"))
    )


def collapse_runs(versions: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Collapse the row versions of multiple runs into a single equivalent upsert.

    Each key gets its latest values. ``run_time`` is that of the first run to supply values newer
    than the ``stored`` ones, and ``revised_at`` that of the last subsequent run to change them.
    Each window partition has at most one row per run.
    """
    stored_seqs = stored.filter("source_seq IS NOT NULL").selectExpr(
        *table.key, "source_seq AS held_seq"
    )
    per_run = (
        provenance.get_latest_row_versions(versions, table, apart=["run_time"])
        .join(stored_seqs, list(table.key), "left")
        .withColumn("fresh_seq", F.expr("IF(source_seq < held_seq, NULL, source_seq)"))
        .withColumn("new", struct(*table.value_columns, "source_endpoint", "fresh_seq"))
    )
    previous_version = max_by("new", "fresh_seq").over(
        preceding_rows_window(table.key, ["run_time"])
    )
    is_revised = F.expr("new.fresh_seq > old.fresh_seq") & ~_values_equal(
        table, table.value_columns
    )
    return (
        per_run.withColumns({"old": previous_version, "version": col("new")})
        .groupBy(*table.key)
        .agg(
            *provenance.provenance_aggregates(),
            F.expr("min(struct(fresh_seq IS NULL, run_time)).run_time AS run_time"),
            F.max(when(is_revised, col("run_time"))).alias("revised_at"),
        )
        .select("*", "version.*")
        .drop("version", "fresh_seq")
    )


def _join_stored_and_incoming(
    stored: DataFrame,
    incoming: DataFrame,
    table: Table,
    key: Sequence[str],
    compare_cols: list[str],
    update_condition: str = "_incoming",
) -> DataFrame:
    old = stored.withColumn("_stored", lit(True)).alias("old")
    new = incoming.withColumn("_incoming", lit(True)).alias("new")
    outcome = (
        when(col("_stored").isNull(), "inserted")
        .when(F.expr(update_condition) & ~_values_equal(table, compare_cols), "updated")
        .otherwise("unchanged")
    )
    return old.join(new, list(key), "full").select("*", outcome.alias("_outcome"))


def _values_equal(table: Table, columns: list[str]) -> Column:
    non_json_conditions = [
        f"old.{name} <=> new.{name}"
        for name in columns
        if name not in table.json_columns
    ]
    all_equal = F.expr(" AND ".join(non_json_conditions) or "true")
    for name in columns:
        if name in table.json_columns:
            all_equal &= same_json(col(f"old.{name}"), col(f"new.{name}"))
    return all_equal
