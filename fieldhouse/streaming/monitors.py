"""Streaming monitors for API polling: version changes and hourly health metrics.

Duplicates and late rows can arrive at any time and none expires, so both jobs retain every ``seq``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from fieldhouse.functions.endpoints import get_feed_name
from fieldhouse.functions.times import floor_timestamp
from fieldhouse.model.feeds import HAS_FAILED, NOT_MODIFIED, OK
from fieldhouse.model.tables import partition_by_day, derived_table
from fieldhouse.operators.etags import (
    IS_NEW_VERSION,
    get_latest_etags,
    with_previous_etag,
)
from fieldhouse.operators.frames import get_latest_per_key, aggregate_by_key, union_all
from fieldhouse.operators.payloads import deduplicate_responses
from fieldhouse.runtime import checkpoint, run_concurrently
from fieldhouse.sources.store import Store
from fieldhouse.streaming.sink import (
    run_stream_to_completion,
    write_stream_to_store,
    make_upsert_handler,
)

_BY_DAY = partition_by_day("fetch_date", "fetched_at")
_VERSION_COLUMNS = {
    "seq": "bigint",
    "endpoint": "string",
    "fetched_at": "timestamp",
    "etag": "string",
    "previous_etag": "string",
}
CHANGES = derived_table("changes", ("seq",), _BY_DAY, **_VERSION_COLUMNS)
SEEN_VERSIONS = derived_table("seen_versions", ("seq",), _BY_DAY, **_VERSION_COLUMNS)
LAST_ETAGS = derived_table(
    "last_etags", ("endpoint",), endpoint="string", etag="string"
)

POLL_HEALTH = derived_table(
    "poll_health",
    ("feed", "hour_start"),
    feed="string",
    hour_start="timestamp",
    n_polls="bigint",
    n_data="bigint",
    n_unchanged="bigint",
    n_failed="bigint",
    body_chars="bigint",
)

_SECONDS_PER_HOUR = 3600


def start_changes(
    log: DataFrame, output_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Record in ``changes`` each response whose etag differs from its endpoint's previous one.

    A late response is inserted in ``seq`` order and may add, update or retract later changes. The
    history is stored in a table because, as keyed state, a hot endpoint would overload one task.
    """
    headers_df = log.filter(col("status") == OK).select(
        "seq", "endpoint", "fetched_at", "etag"
    )
    return write_stream_to_store(
        headers_df, CHANGES.name, output_dir, _recompute_changes, every_seconds
    )


def start_poll_health(
    log: DataFrame, output_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Aggregate polls, cache hits, failures and body size per feed and hour in ``poll_health``."""
    polls_df = log.select(
        "seq",
        "status",
        get_feed_name(col("endpoint")).alias("feed"),
        floor_timestamp(col("fetched_at"), _SECONDS_PER_HOUR).alias("hour_start"),
        expr(f"IF(status = {OK}, coalesce(length(body), 0), 0) AS body_chars"),
    )
    hourly_df = (
        deduplicate_responses(polls_df)
        .groupBy(*POLL_HEALTH.key)
        .agg(
            expr("count(*) AS n_polls"),
            expr(f"count_if(status = {OK}) AS n_data"),
            expr(f"count_if(status = {NOT_MODIFIED}) AS n_unchanged"),
            expr(f"count_if({HAS_FAILED}) AS n_failed"),
            expr("sum(body_chars) AS body_chars"),
        )
    )
    return write_stream_to_store(
        hourly_df,
        POLL_HEALTH.name,
        output_dir,
        make_upsert_handler(POLL_HEALTH),
        every_seconds,
    )


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the version changes of every endpoint."""
    return (
        run_stream_to_completion(spark, data_dir, start_changes)
        .read(CHANGES)
        .drop("fetched_at")
    )


def stream_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return poll volume, cache hits and failures per feed and hour."""
    return run_stream_to_completion(spark, data_dir, start_poll_health).read(
        POLL_HEALTH
    )


def _recompute_changes(store: Store, batch: DataFrame) -> None:
    """Recompute each endpoint's etag history, starting at its earliest response in the batch."""
    batch = checkpoint(batch)
    start_seqs_df = aggregate_by_key(batch, ["endpoint"], start=F.min("seq"))
    # Filter on a literal so Parquet statistics can skip all data older than the batch.
    recent_df = store.read(SEEN_VERSIONS).filter(
        col("seq") >= batch.agg(F.min("seq")).first()[0]
    )
    affected_df = recent_df.join(start_seqs_df, "endpoint").filter("seq >= start")
    # The initial etag is the one before the first affected response, or else the last known etag.
    candidate_dfs = [
        affected_df.selectExpr("endpoint", "previous_etag AS etag", "seq"),
        store.read(LAST_ETAGS).join(start_seqs_df, "endpoint", "left_semi"),
    ]
    initial_etags_df = get_latest_per_key(
        union_all(candidate_dfs), ["endpoint"], expr("struct(-seq)")
    )
    responses_df = checkpoint(
        batch.unionByName(affected_df.select(*batch.columns)).distinct()
    )
    versions_df = checkpoint(with_previous_etag(responses_df, initial_etags_df))
    keys_df = versions_df.select("seq", "fetched_at")
    run_concurrently(
        store.spark,
        [
            lambda: store.replace(SEEN_VERSIONS, keys_df, versions_df),
            lambda: store.replace(CHANGES, keys_df, versions_df.filter(IS_NEW_VERSION)),
            lambda: store.upsert(LAST_ETAGS, get_latest_etags(versions_df)),
        ],
    )
