"""Full, season and live refreshes that update the store from the response log."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fieldhouse.functions.endpoints import build_endpoint
from fieldhouse.model import tables
from fieldhouse.model.feeds import DETAIL_FEEDS, LISTING_FEEDS, MATCH_FEED, Feed
from fieldhouse.model.tables import Table
from fieldhouse.operators.etags import with_stored_etag
from fieldhouse.operators.frames import large, union_all
from fieldhouse.operators.merge import with_merge_outcomes
from fieldhouse.operators.payloads import select_feed_responses, with_bodies
from fieldhouse.operators.scopes import (
    Scope,
    filter_details_in_scope,
    events_in_scope,
    filter_listings_in_scope,
)
from fieldhouse.plans.ledger import filter_unprocessed
from fieldhouse.plans.loader import DEFAULT_OPTIONS, Loader, Options
from fieldhouse.runtime import DEFAULT_RUN_TIME, new_work_dir
from fieldhouse.sources.intake import LogFiles
from fieldhouse.sources.log import log_path
from fieldhouse.sources.store import Store

logger = logging.getLogger(__name__)

# Listings load first because they determine which tournaments' details are in scope.
STAGES = (LISTING_FEEDS, DETAIL_FEEDS)


def refresh(
    log: DataFrame | LogFiles,
    store_dir: str,
    output_dir: str,
    run_time: datetime,
    scope: Scope = Scope.FULL,
    feeds: Sequence[Feed] | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> Store:
    """Load the responses in scope into the store, and publish the result in ``output_dir``.

    If the two directories are the same, only changed partitions are rewritten. If ``log`` is a
    ``LogFiles``, only files with unprocessed responses are read. ``feeds`` restricts the refresh to
    a subset of its feeds. Each stage commits its rows, etags and rejections atomically, so
    rerunning an interrupted refresh with the same arguments runs only the remaining stages and
    produces the same tables.
    """
    store = Store.for_writing(log.sparkSession, output_dir, source=store_dir)
    if is_idle(store, scope, run_time):
        logger.info("No tournament is live at %s", run_time)
        return store
    loader = Loader(store, log, run_time, options)
    for stage in get_pending_stages(store, scope, run_time, feeds):
        load_stage(loader, stage, scope)
        commit_stage(store, stage, scope, run_time)
    return store


def is_idle(store: Store, scope: Scope, run_time: datetime) -> bool:
    """Return whether this is a live refresh and no tournament is running."""
    if scope is not Scope.LIVE:
        return False
    return events_in_scope(store.read(tables.EVENTS), scope, run_time).isEmpty()


def load_stage(loader: Loader, stage: Sequence[Feed], scope: Scope) -> DataFrame:
    """Load a stage's pending responses from the log and return the new ledger entries."""
    store, log = loader.store, loader.log
    filter_in_scope = partial(
        stage_intake, store, stage=stage, scope=scope, run_time=loader.run_time
    )
    log_context = (
        log.unread(store, stage, filter_in_scope)
        if isinstance(log, LogFiles)
        else nullcontext(log)
    )
    with log_context as unread:
        pending = filter_in_scope(unread)
        # An initial load needs most of the log. An incremental load needs only a small part,
        # mostly from the tail.
        if loader.history is not None:
            headers = filter_unprocessed(pending.drop("body"), store).distinct()
            pending = with_bodies(headers, lambda _: unread, stage)
        return loader.load(pending, stage)


def stage_intake(
    store: Store,
    log: DataFrame,
    stage: Sequence[Feed],
    scope: Scope,
    run_time: datetime,
) -> DataFrame:
    """Select the responses in scope for a refresh stage, given the currently stored tournaments."""
    responses = select_feed_responses(log, stage).withColumn("run_time", lit(run_time))
    if stage[0] in LISTING_FEEDS:
        return filter_listings_in_scope(responses, scope, run_time)
    return filter_details_in_scope(
        responses, store.read(tables.EVENTS), scope, run_time
    )


def get_pending_stages(
    store: Store, scope: Scope, run_time: datetime, feeds: Sequence[Feed] | None = None
) -> list[list[Feed]]:
    """Return the refresh stages that the store has not committed yet."""
    stages = [
        [feed for feed in stage if feed in (feeds or scope.feeds)] for stage in STAGES
    ]
    return [
        stage
        for stage in stages
        if stage and store.progress.get(_job_name(stage, scope)) != run_time.isoformat()
    ]


def commit_stage(
    store: Store, stage: Sequence[Feed], scope: Scope, run_time: datetime
) -> None:
    store.commit(_job_name(stage, scope), run_time.isoformat())


def find_revised_keys(
    before: Store, after: Store, table: Table, since: datetime
) -> DataFrame:
    """Return the keys of rows in ``before`` that may have been updated at or after ``since``.

    Audit timestamps distinguish updates from inserts, unless an existing row's ``created_at`` is
    null or not before ``since``. Such rows are always included.
    """
    is_older = (col("created_at") < lit(since)).eqNullSafe(True)
    updated = after.read(table).filter(is_older & (col("updated_at") >= lit(since)))
    return updated.union(before.read(table).filter(~is_older)).select(*table.key)


def find_changed_rows(
    before: Store, after: Store, table: Table, since: datetime
) -> DataFrame:
    """Return the rows changed at or after ``since``, with ``outcome`` inserted or updated.

    Only rows with a recent ``updated_at`` are compared, so cost scales with the size of the change.
    """
    candidates = after.read(table).filter(col("updated_at") >= lit(since))
    previous = before.look_up(table, find_revised_keys(before, after, table, since))
    return with_merge_outcomes(previous, candidates, table).filter(
        "outcome <> 'unchanged'"
    )


def compute_event_totals(
    store: Store, event_keys: DataFrame | None = None
) -> DataFrame:
    """Aggregate row counts and totals for each stored tournament, or those in ``event_keys``."""
    tables_by_measure = {
        "n_roster": tables.ROSTERS,
        "n_matches": tables.MATCHES,
        "n_appearances": tables.APPEARANCES,
        "n_rankings": tables.RANKINGS,
        "n_alliances": tables.ALLIANCES,
        "n_picks": tables.PICKS,
    }
    matches = store.read(tables.MATCHES).selectExpr("key AS match_key", "event_key")
    match_alliances = store.read(tables.MATCH_ALLIANCES).join(
        large(matches), "match_key"
    )
    parts = [
        store.read(table).selectExpr("event_key", f"1 AS {name}")
        for name, table in tables_by_measure.items()
    ]
    parts.append(match_alliances.selectExpr("event_key", "score AS score_total"))
    parts.append(
        store.read(tables.RANKINGS).selectExpr("event_key", "wins AS ranking_wins")
    )
    measures = [*tables_by_measure, "score_total", "ranking_wins"]
    totals = (
        union_all(parts)
        .groupBy("event_key")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )

    if event_keys is None:
        event_keys = store.read(tables.EVENTS).selectExpr("key AS event_key")
    endpoints = event_keys.withColumn(
        "endpoint", build_endpoint(MATCH_FEED, col("event_key"))
    )
    return (
        with_stored_etag(endpoints, store.read(tables.ETAGS), "matches_etag")
        .join(totals, "event_key", "left")
        .fillna(0, measures)
        .select("event_key", *measures, "matches_etag")
    )


def refresh_copy(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime,
    scope: Scope = Scope.FULL,
    feeds: Sequence[Feed] | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> Store:
    """Refresh a copy of the store in ``data_dir`` from its log, leaving the original untouched."""
    log = LogFiles(spark, log_path(data_dir))
    output_dir = new_work_dir(spark, "store")
    return refresh(log, data_dir, output_dir, run_time, scope, feeds, options)


def refresh_full(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Backfill teams, all seasons and every inactive tournament; return event totals."""
    return compute_event_totals(refresh_copy(spark, data_dir, run_time, Scope.FULL))


def refresh_year(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Refresh teams, the current season and its inactive tournaments; return event totals."""
    return compute_event_totals(refresh_copy(spark, data_dir, run_time, Scope.YEAR))


def refresh_live(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Refresh the details of active tournaments; return event totals."""
    return compute_event_totals(refresh_copy(spark, data_dir, run_time, Scope.LIVE))


def _job_name(stage: Sequence[Feed], scope: Scope) -> str:
    return f"{scope} refresh of {', '.join(feed.name for feed in stage)}"
