"""A refresh that polls the service directly."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fieldhouse.functions.endpoints import get_feed_name, extract_endpoint_param
from fieldhouse.model.feeds import HAS_FAILED, NOT_MODIFIED, TEAM_FEED, Feed
from fieldhouse.model.tables import ETAGS, LEDGER, TEAMS, derived_table
from fieldhouse.operators.etags import with_stored_etag
from fieldhouse.operators.frames import union_all
from fieldhouse.operators.normalize import with_row_lists
from fieldhouse.operators.payloads import is_in_feeds, parse_well_formed_deliveries
from fieldhouse.operators.scopes import Scope, get_latest_pages, find_page_cutoff
from fieldhouse.plans.ledger import ROWS_LOADED
from fieldhouse.plans.loader import Loader
from fieldhouse.plans.refresh import (
    commit_stage,
    is_idle,
    get_pending_stages,
    stage_intake,
)
from fieldhouse.plans.requests import build_requests
from fieldhouse.sources.fetch import BACKOFF_SECONDS, Transport, fetch
from fieldhouse.sources.files import Folder
from fieldhouse.sources.log import read_log
from fieldhouse.sources.store import Store

# The outcome of each request in the latest sync.
LAST_POLLS = derived_table(
    "last_polls",
    ("endpoint",),
    endpoint="string",
    feed="string",
    attempts="int",
    status="int",
    outcome="string",
    rows_loaded="bigint",
    final_etag="string",
)

_MAX_ENDPOINTS_IN_ERROR = 5


class FailedPolls(ConnectionError):
    """Raised when requests exhaust their retries. All other responses are loaded and committed.

    ``polls`` holds the outcome of every request, and ``failed`` holds only the failed ones.
    """

    def __init__(self, polls: DataFrame):
        self.polls = polls
        self.failed = polls.filter("outcome = 'failed'")
        sample_endpoints = [
            row.endpoint
            for row in self.failed.orderBy("endpoint").take(_MAX_ENDPOINTS_IN_ERROR)
        ]
        super().__init__(
            f"{self.failed.count()} requests failed, among them {', '.join(sample_endpoints)}"
        )


def sync(
    spark: SparkSession,
    transport: Transport,
    log_dir: str,
    store_dir: str,
    output_dir: str,
    run_time: datetime,
    scope: Scope = Scope.FULL,
    backoff_seconds: float = BACKOFF_SECONDS,
) -> Store:
    """Fetch and load stage by stage, so that a new tournament gets its details in the same run.

    Every response is appended to the log, and every request's outcome is written to
    ``LAST_POLLS``. A failed request does not block the others, but the run is recorded as failed
    and raises :class:`FailedPolls`. Rerunning a failed or interrupted sync repeats its
    unfinished stages.
    """
    store = Store.for_writing(spark, output_dir, source=store_dir)
    stages = (
        []
        if is_idle(store, scope, run_time)
        else get_pending_stages(store, scope, run_time)
    )
    polls, has_failed = [], False
    for stage in stages:
        requests = build_requests(store, stage, scope, run_time)
        first_seq = _get_last_seq(store, log_dir) + 1
        responses = fetch(
            requests, transport, log_dir, run_time, first_seq, backoff_seconds
        )
        pending = stage_intake(store, responses, stage, scope, run_time)
        ledger = Loader(store, None, run_time).load(pending, stage)
        polls.append(
            _build_poll_outcomes(
                _truncate_at_last_page(responses, stage), ledger, store
            )
        )
        store.overwrite(LAST_POLLS, union_all(polls))
        has_failed = not store.read(LAST_POLLS).filter("outcome = 'failed'").isEmpty()
        if has_failed:
            store.commit(f"{scope} sync", f"failed at {run_time.isoformat()}")
        else:
            commit_stage(store, stage, scope, run_time)
    if has_failed:
        raise FailedPolls(store.read(LAST_POLLS))
    if stages:
        store.commit(f"{scope} sync", f"finished at {run_time.isoformat()}")
    return store


def _truncate_at_last_page(responses: DataFrame, stage: Sequence[Feed]) -> DataFrame:
    """Drop team pages after the first empty one, since all pages are requested at once."""
    responses_with_feed = responses.withColumn("feed", get_feed_name(col("endpoint")))
    if TEAM_FEED not in stage:
        return responses_with_feed
    pages = get_latest_pages(
        with_row_lists(parse_well_formed_deliveries(responses, [TEAM_FEED]), [TEAMS])
    )
    page = extract_endpoint_param(col("endpoint")).try_cast("int")
    return responses_with_feed.filter(
        ~is_in_feeds([TEAM_FEED]) | (page <= find_page_cutoff(pages))
    )


def _build_poll_outcomes(
    responses: DataFrame, ledger: DataFrame, store: Store
) -> DataFrame:
    outcome_sql = f"""CASE
        WHEN {HAS_FAILED} THEN 'failed'
        WHEN status = {NOT_MODIFIED} THEN 'unchanged'
        ELSE coalesce(outcome, 'out_of_scope') END"""
    joined = responses.join(
        ledger.select("seq", "outcome", "rows_by_table"), "seq", "left"
    )
    return (
        with_stored_etag(joined, store.read(ETAGS), "final_etag")
        .withColumns({"outcome": expr(outcome_sql), "rows_loaded": expr(ROWS_LOADED)})
        .select(*LAST_POLLS.columns)
    )


def _get_last_seq(store: Store, log_dir: str) -> int:
    """Return the highest seq in the log or the ledger, or 0. New responses are numbered after it."""
    seqs = store.read(LEDGER).select("seq")
    if Folder(store.spark, log_dir).exists():
        seqs = seqs.union(read_log(store.spark, log_dir).select("seq"))
    return seqs.agg(F.max("seq")).first()[0] or 0
