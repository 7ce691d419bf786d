"""Append-only ledger of each response's load outcome, partitioned by date."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from fieldhouse.model.tables import LEDGER, QUARANTINE, Table
from fieldhouse.operators.frames import filter_from_min_seq
from fieldhouse.operators.lateness import get_latest_entries
from fieldhouse.runtime import write_with_metrics
from fieldhouse.sources.store import Store

ROWS_LOADED = """IF(outcome = 'loaded',
    aggregate(map_values(rows_by_table), 0L, (total, n_rows) -> total + n_rows), 0)"""


@dataclass(frozen=True)
class RecordedEntries:
    """Entries appended to the ledger, with the metrics collected during the write."""

    entries: DataFrame = field(repr=False)
    n_rejected: int
    n_late: int
    n_revived: int
    n_withdrawn: int
    rows_loaded: dict[str, int]


def record(
    store: Store, entries: DataFrame, target_tables: Sequence[Table]
) -> RecordedEntries:
    """Append entries to the ledger and count the rows they load into ``target_tables``."""
    table_names = [table.name for table in target_tables]
    written_entries, metrics = write_with_metrics(
        entries,
        partial(store.append, LEDGER),
        n_rejected=count("reason"),
        n_late=expr("count_if(is_late AND revision = 0)"),
        n_revived=expr("count_if(effect > 0 AND revision > 0)"),
        n_withdrawn=expr("count_if(effect < 0)"),
        **{
            name: expr(f"sum(IF(effect > 0, rows_by_table['{name}'], 0))")
            for name in table_names
        },
    )
    return RecordedEntries(
        written_entries,
        rows_loaded={name: metrics.pop(name) or 0 for name in table_names},
        **metrics,
    )


def read_current_entries(store: Store) -> DataFrame:
    """Return the latest ledger entry for each processed response."""
    return get_latest_entries(store.read(LEDGER))


def read_rejections(store: Store) -> DataFrame:
    """Return quarantined responses, excluding rejections reversed by a late-arriving response."""
    rejected = (
        read_current_entries(store).filter("reason IS NOT NULL").select("seq", "reason")
    )
    return (
        store.read(QUARANTINE)
        .drop("reason")
        .join(rejected, "seq")
        .select(*QUARANTINE.columns)
    )


def filter_unprocessed(responses: DataFrame, store: Store) -> DataFrame:
    """Return the responses that are not in the ledger, regardless of how late they arrived.

    Entries are about as old as their responses, so the scan skips row groups from earlier runs.
    """
    if not store.has(LEDGER):
        return responses
    processed = filter_from_min_seq(store.read(LEDGER), responses).select("seq")
    return responses.join(processed, "seq", "left_anti")


def rows_loaded(store: Store, run_time: datetime) -> DataFrame:
    """Count the rows loaded into each table at ``run_time``."""
    date_partition = store.scan(LEDGER).filter(
        col("run_date") == run_time.astimezone(UTC).date()
    )
    entries = get_latest_entries(
        date_partition.filter(col("run_time") == lit(run_time))
    )
    row_counts = entries.filter("effect > 0").select(explode("rows_by_table"))
    return (
        row_counts.groupBy("key").agg(F.sum("value")).toDF("table_name", "rows_loaded")
    )
