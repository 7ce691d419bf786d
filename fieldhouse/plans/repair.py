"""Maintenance jobs that repair or patch individual tables outside the regular refreshes."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, struct

from fieldhouse.model import feeds, tables
from fieldhouse.model.tables import Table
from fieldhouse.operators.etags import HAS_ETAG, get_latest_etags
from fieldhouse.operators.frames import (
    broadcast_if_small,
    large,
    get_latest_per_key,
    union_all,
)
from fieldhouse.operators.merge import with_merge_outcomes
from fieldhouse.operators.normalize import flatten, row_list
from fieldhouse.operators.payloads import (
    get_latest_versions,
    parse_well_formed_deliveries,
)
from fieldhouse.operators.provenance import get_latest_row_versions
from fieldhouse.operators.rules import select_with_row_key
from fieldhouse.operators.validation import ROSTERED_TABLES, TEAM_LIST_TABLES
from fieldhouse.runtime import (
    DEFAULT_RUN_TIME,
    new_work_dir,
    run_concurrently,
    checkpoint_to_parquet,
)
from fieldhouse.sources.log import open_log, open_log_for_parsing
from fieldhouse.sources.store import Store

TEAM_IDENTITY_COLUMNS = ("key", "team_number", "nickname", "name", "city")


def patch_table(
    store: Store,
    table: Table,
    rows: DataFrame,
    run_time: datetime,
    key: Sequence[str] | None = None,
) -> None:
    """Upsert and commit rows that may contain only a subset of the table's columns.

    Explicit nulls overwrite stored values, and omitted columns are preserved. ``key`` defaults to
    the table's key.
    """
    store.upsert(table, rows.withColumn("run_time", lit(run_time)), key)
    store.commit()


def replay(log: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Insert the rows that loads dropped because their team or roster entry arrived late.

    Loads never reprocess a version whose etag is stored, so this replays exactly those versions:
    rosters first, then results. Existing rows and etags are unchanged. Returns the table name and
    key of each inserted row.
    """
    etags = store.read(tables.ETAGS).select("endpoint", "etag")
    matching_responses = log.join(broadcast_if_small(etags), etags.columns, "left_semi")
    versions = parse_well_formed_deliveries(matching_responses, feeds.DETAIL_FEEDS)
    latest = checkpoint_to_parquet(
        get_latest_versions(versions, "endpoint", *map(row_list, TEAM_LIST_TABLES))
    )

    def insert_missing_rows(table: Table) -> DataFrame:
        missing_rows = checkpoint_to_parquet(
            _filter_insertable_rows(latest, table, store)
        )
        inserts = missing_rows.withColumns(
            {"run_time": lit(run_time), "effect": lit(1)}
        )
        store.upsert(table, get_latest_row_versions(inserts, table))
        return select_with_row_key(missing_rows, table, "event_key", "seq")

    rosters = insert_missing_rows(tables.ROSTERS)
    results = run_concurrently(
        store.spark, [partial(insert_missing_rows, table) for table in ROSTERED_TABLES]
    )
    store.commit()
    return union_all([rosters, *results])


def replay_dropped_rows(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Recover dropped rows into a copy of the store in ``data_dir`` and return their keys."""
    return replay(open_log(spark, data_dir), _copy_store(spark, data_dir), run_time)


def etag_checkpoint(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Advance each endpoint's etag to its latest well-formed version and return all etags.

    No rows are loaded: this marks the whole log as seen, so polls skip the versions it contains.
    """
    well_formed = parse_well_formed_deliveries(
        open_log_for_parsing(spark, data_dir).filter(HAS_ETAG), feeds.FEEDS
    )
    store = _copy_store(spark, data_dir)
    patch_table(store, tables.ETAGS, get_latest_etags(well_formed), run_time)
    return store.read(tables.ETAGS)


def upsert_partial_columns(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Patch only team numbers, names and cities from the log; return each team's merge outcome."""
    team_rows = flatten(
        parse_well_formed_deliveries(open_log(spark, data_dir), [feeds.TEAM_FEED]),
        tables.TEAMS,
    )
    versions = team_rows.dropna(subset=tables.TEAMS.required_columns).select(
        *TEAM_IDENTITY_COLUMNS, "seq", "pos"
    )
    store = _copy_store(spark, data_dir)
    before = store.read(tables.TEAMS)
    patch_table(
        store,
        tables.TEAMS,
        get_latest_per_key(versions, ["key"], struct("seq", "pos")),
        run_time,
    )
    return with_merge_outcomes(before, store.read(tables.TEAMS), tables.TEAMS).select(
        *TEAM_IDENTITY_COLUMNS, "website", "rookie_year", "outcome"
    )


def _filter_insertable_rows(
    versions: DataFrame, table: Table, store: Store
) -> DataFrame:
    """Return rows missing from the table that have all required columns and valid foreign keys."""
    rows = (
        versions.select("seq", "endpoint", "requested", inline(table.name))
        .dropna(subset=table.required_columns)
        .join(large(store.read(table)), list(table.key), "left_anti")
    )
    foreign_keys = {fk.columns: fk.parent_table for fk in table.foreign_keys}
    if table is tables.APPEARANCES:
        # A match may reference a different tournament than the requested one, so check the
        # requested tournament's roster too.
        foreign_keys["requested", "team_key"] = tables.ROSTERS
    for columns, parent in foreign_keys.items():
        parent_keys = store.read(parent).select(*parent.key).toDF(*columns)
        rows = rows.join(large(parent_keys), list(columns), "left_semi")
    tiebreakers = [
        -col(name) for name in ("pos", "seat", "pick_order") if name in rows.columns
    ]
    return get_latest_per_key(rows, table.key, struct("seq", *tiebreakers))


def _copy_store(spark: SparkSession, data_dir: str) -> Store:
    return Store.for_writing(spark, new_work_dir(spark, "store"), source=data_dir)
