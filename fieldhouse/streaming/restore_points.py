"""Snapshots of a tournament's rows as of a given response, used as starting points for replay.

A restore point contains everything the tournament's responses can write: its roster, standings,
alliances and etags, and every match they have listed. Snapshot rows are immutable. A late response
invalidates later restore points by removing them from ``RESTORE_POINTS``.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from fieldhouse.model.feeds import DETAIL_FEEDS, MATCH_FEED
from fieldhouse.model.tables import ETAGS, Table, partition_by_tournament, derived_table
from fieldhouse.operators.frames import get_latest_per_key, union_all
from fieldhouse.operators.normalize import tables_of
from fieldhouse.operators.scopes import with_endpoints
from fieldhouse.runtime import checkpoint, run_concurrently
from fieldhouse.sources.layout import to_storage_schema
from fieldhouse.sources.store import Store

_BY_REQUESTED = partition_by_tournament("requested")
_SNAPSHOT_TABLES = (*tables_of(*DETAIL_FEEDS), ETAGS)

# Valid restore points. Each captures a tournament's state after all responses up to ``seq``.
RESTORE_POINTS = derived_table(
    "live_restore_points",
    ("requested", "seq"),
    _BY_REQUESTED,
    requested="string",
    seq="bigint",
    point="string",
)

# Snapshot rows of all restore points. Each populates only the struct column named after its table.
SNAPSHOT_ROWS = derived_table(
    "live_saved_rows",
    ("requested", "point"),
    _BY_REQUESTED,
    requested="string",
    point="string",
    **{
        table.name: f"struct<{', '.join(f'{field.name}:{field.type}' for field in table.file_fields)}>"
        for table in _SNAPSHOT_TABLES
    },
)

# The matches listed in a tournament's responses, even if they are stored under another tournament.
OWNED_MATCHES = derived_table(
    "live_own_matches",
    ("requested", "match_key"),
    _BY_REQUESTED,
    requested="string",
    match_key="string",
)


def note_matches(store: Store, listed: DataFrame) -> None:
    """Register each ``match_key`` for inclusion in its ``requested`` tournament's snapshots."""
    store.upsert(OWNED_MATCHES, listed.select(*OWNED_MATCHES.columns).distinct())


def save(store: Store, tournaments_df: DataFrame) -> None:
    """Save a restore point for each ``requested`` tournament, which must be at its ``seq``."""
    point_id = lit(uuid.uuid4().hex).alias("point")
    requested_df = tournaments_df.select("requested")
    matches_df = store.look_up(OWNED_MATCHES, requested_df)

    def snapshot_table(table: Table) -> DataFrame:
        prefixes_df = _get_key_prefixes(table, requested_df, matches_df)
        rows_df = store.look_up(table, prefixes_df.drop("requested")).join(
            prefixes_df, table.key[0]
        )
        row_struct = struct(*(field.name for field in table.file_fields))
        return rows_df.select("requested", point_id, row_struct.alias(table.name))

    snapshot_df = union_all(
        run_concurrently(
            store.spark, [partial(snapshot_table, t) for t in _SNAPSHOT_TABLES]
        )
    )
    write_tasks = [
        partial(
            store.append, SNAPSHOT_ROWS, snapshot_df.hint("rebalance", "requested")
        ),
        partial(
            store.upsert,
            RESTORE_POINTS,
            tournaments_df.select("requested", "seq", point_id),
        ),
    ]
    run_concurrently(store.spark, write_tasks)


def resolve_restore_points(store: Store, tournaments_df: DataFrame) -> DataFrame:
    """Add the ``point`` and ``seq`` of each tournament's latest restore point before ``first_due``.

    Both are null if there is none. Any later restore points are invalidated.
    """
    points_df = store.read(RESTORE_POINTS, near=tournaments_df).join(
        tournaments_df, "requested"
    )
    valid_df = points_df.filter("seq < first_due").select(*RESTORE_POINTS.columns)
    resolved_df = checkpoint(
        tournaments_df.join(
            get_latest_per_key(valid_df, ["requested"]), "requested", "left"
        )
    )
    store.replace(RESTORE_POINTS, tournaments_df.select("requested"), valid_df)
    return resolved_df


def restore(
    store: Store, base_store: Store, points_df: DataFrame, matches_df: DataFrame
) -> None:
    """Roll tournaments back to their ``point``, given the matches they have listed since then.

    Rows missing from the snapshots had not been written yet, so they revert to ``base_store``.
    """
    point_rows_df = store.read(SNAPSHOT_ROWS, near=points_df).join(
        points_df, ["requested", "point"]
    )
    snapshot_df = checkpoint(
        point_rows_df.select("seq", *(table.name for table in _SNAPSHOT_TABLES))
    )

    def restore_table(table: Table) -> None:
        keys_df = (
            _get_key_prefixes(table, points_df.select("requested"), matches_df)
            .drop("requested")
            .distinct()
        )
        table_snapshot_df = snapshot_df.filter(f"{table.name} IS NOT NULL").select(
            "seq", f"{table.name}.*"
        )
        base_df = to_storage_schema(base_store.look_up(table, keys_df), table)
        versions_df = union_all(
            [base_df, table_snapshot_df.join(keys_df, table.key[0], "left_semi")]
        )
        store.replace(
            table, keys_df, get_latest_per_key(versions_df, table.key, struct("seq"))
        )

    run_concurrently(
        store.spark, [partial(restore_table, table) for table in _SNAPSHOT_TABLES]
    )


def _get_key_prefixes(
    table: Table, tournaments_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Map each ``requested`` tournament to its rows' values in the table's first key column."""
    if table is ETAGS:
        return with_endpoints(tournaments_df, DETAIL_FEEDS).select(
            "requested", "endpoint"
        )
    if table in tables_of(MATCH_FEED):
        return matches_df.selectExpr("requested", f"match_key AS {table.key[0]}")
    return tournaments_df.selectExpr("requested", f"requested AS {table.key[0]}")
