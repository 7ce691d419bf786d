"""Polling health metrics: outages, freshness and hot endpoints."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, unix_seconds

from fieldhouse.functions.times import utc_date
from fieldhouse.model.feeds import (
    DETAIL_FEEDS,
    HAS_FAILED,
    LIVE_POLL_SECONDS,
    MAX_ATTEMPTS,
)
from fieldhouse.model.tables import EVENTS
from fieldhouse.operators.scopes import Scope, events_in_scope, with_endpoints
from fieldhouse.operators.sequences import (
    with_running_aggregates,
    hot_key_blocks,
    running_last,
)
from fieldhouse.runtime import DEFAULT_RUN_TIME
from fieldhouse.sources.log import open_log
from fieldhouse.sources.store import Store

# An endpoint is hot at 1% of a day's polls. At this sketch size the count error is under 0.05% of
# the daily total, so a threshold just below 1% avoids false negatives.
HOT_ENDPOINT_MIN_SHARE = 0.009
MAX_TRACKED_ENDPOINTS = 10_000

# A live event's endpoint may miss one poll before it counts as overdue.
OVERDUE_SECONDS = 2 * LIVE_POLL_SECONDS


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least ``MAX_ATTEMPTS`` consecutive failed polls, with their recovery times.

    Failures are grouped into runs by the endpoint's next successful response.
    """
    polls_df = open_log(spark, data_dir).selectExpr(
        "endpoint",
        "seq",
        "-seq AS recency",
        "fetched_at",
        "status",
        f"{HAS_FAILED} AS failed",
    )
    success = expr("IF(failed, NULL, struct(seq, fetched_at))")
    blocks = hot_key_blocks(polls_df, ["endpoint"], "recency")
    return (
        with_running_aggregates(
            polls_df.distinct(),
            ["endpoint"],
            ["recency"],
            blocks,
            recovery=running_last(success),
        )
        .filter("failed")
        .groupBy("endpoint", "recovery")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("n_failures"),
            count_if(col("status").isNull()).alias("n_timeouts"),
            min_by("fetched_at", "seq").alias("started_at"),
        )
        .filter(col("n_failures") >= MAX_ATTEMPTS)
        .withColumn("recovered_at", col("recovery.fetched_at"))
        .drop("recovery")
    )


def endpoint_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the last poll and last success time of each live event endpoint, as of ``run_time``.

    This identifies events whose live scores may be stale, including endpoints never polled.
    """
    live_events_df = events_in_scope(
        Store.open(spark, data_dir).read(EVENTS), Scope.LIVE, run_time
    )
    endpoints_df = with_endpoints(
        live_events_df.withColumn("requested", col("event_key")), DETAIL_FEEDS
    )
    last_polls_df = (
        open_log(spark, data_dir)
        .filter(col("fetched_at") <= lit(run_time))
        .groupBy("endpoint")
        .agg(
            expr("max(fetched_at) AS last_polled_at"),
            expr(f"max(IF({HAS_FAILED}, NULL, fetched_at)) AS last_answered_at"),
        )
    )
    age = unix_seconds(lit(run_time)) - unix_seconds("last_answered_at")
    return endpoints_df.join(last_polls_df, "endpoint", "left").select(
        "endpoint",
        "event_key",
        "feed",
        "last_polled_at",
        "last_answered_at",
        age.alias("age_seconds"),
        (age.isNull() | (age > OVERDUE_SECONDS)).alias("is_overdue"),
    )


def approx_hot_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints that account for roughly 1% or more of a day's deliveries.

    Builds a frequent-items sketch per day in a single pass, which avoids shuffling by endpoint.
    """
    top_k = int(1 / HOT_ENDPOINT_MIN_SHARE) * 2
    return (
        open_log(spark, data_dir)
        .groupBy(utc_date(col("fetched_at")).alias("fetch_date"))
        .agg(
            count("*").alias("day_total"),
            expr(
                f"approx_top_k(endpoint, {top_k}, {MAX_TRACKED_ENDPOINTS}) AS frequent"
            ),
        )
        .selectExpr(
            "fetch_date", "day_total", "inline(frequent) AS (endpoint, est_rows)"
        )
        .filter(col("est_rows") >= col("day_total") * HOT_ENDPOINT_MIN_SHARE)
        .select("fetch_date", "endpoint", "day_total", "est_rows")
    )
