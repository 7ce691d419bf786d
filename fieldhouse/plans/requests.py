"""Request planning for each refresh, and change detection on the responses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_if, expr, struct

from fieldhouse.functions.endpoints import get_feed_name
from fieldhouse.functions.lists import collect_sorted_list
from fieldhouse.model.feeds import (
    DETAIL_FEEDS,
    EVENT_FEED,
    LISTING_FEEDS,
    OK,
    TEAM_FEED,
    Feed,
)
from fieldhouse.model.tables import ETAGS, EVENTS, ROSTERS, TEAMS
from fieldhouse.operators import scopes
from fieldhouse.operators.etags import (
    get_latest_etags,
    filter_new_versions,
    with_stored_etag,
)
from fieldhouse.operators.frames import union_all
from fieldhouse.operators.normalize import with_row_lists
from fieldhouse.operators.payloads import parse_well_formed_deliveries
from fieldhouse.operators.scopes import Scope, with_endpoints
from fieldhouse.operators.sequences import with_row_number_per_key
from fieldhouse.runtime import DEFAULT_RUN_TIME, checkpoint
from fieldhouse.sources.log import open_log
from fieldhouse.sources.store import Store


def get_request_targets(
    store: Store, feed: Feed, scope: Scope, run_time: datetime
) -> DataFrame:
    """Return the pages, seasons or tournaments for which a refresh requests the feed."""
    if feed is TEAM_FEED:
        return store.spark.range(scopes.MAX_TEAM_PAGES, numPartitions=1).toDF(
            "requested"
        )
    if feed is EVENT_FEED:
        years = store.spark.range(scopes.current_season(run_time) + 1, numPartitions=1)
        seasons = years.filter(col("id").isin(scopes.seasons_in_scope(scope, run_time)))
        return seasons.toDF("requested")
    return scopes.events_in_scope(store.read(EVENTS), scope, run_time).toDF("requested")


def build_requests(
    store: Store, feeds: Sequence[Feed], scope: Scope, run_time: datetime
) -> DataFrame:
    """Return the ``endpoint`` and ``sent_etag`` of each request a refresh makes for these feeds.

    Within a feed, ``place`` sorts them by page, by season, or by tournament start date and key.
    """
    start_dates = store.read(EVENTS).selectExpr(
        "key AS requested", "unix_date(start_date) AS number"
    )

    def get_targets_with_sort_key(feed: Feed) -> DataFrame:
        targets = get_request_targets(store, feed, scope, run_time)
        if feed in LISTING_FEEDS:
            return targets.selectExpr(
                "string(requested) AS requested", "requested AS number"
            )
        return targets.join(start_dates, "requested")

    endpoints = union_all(
        with_endpoints(get_targets_with_sort_key(feed), [feed]) for feed in feeds
    ).select("endpoint", struct("feed", "number", "requested").alias("place"))
    return with_stored_etag(endpoints, store.read(ETAGS), "sent_etag")


def build_tournament_requests(store: Store) -> DataFrame:
    """Build requests for the four detail feeds of every stored tournament, active or not."""
    endpoints = with_endpoints(
        store.read(EVENTS).selectExpr("key AS requested"), DETAIL_FEEDS
    )
    return with_stored_etag(
        endpoints.select("endpoint"), store.read(ETAGS), "sent_etag"
    )


def event_scopes(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Flag whether each tournament is active in its own time zone, and which refreshes cover it.

    A tournament is active from the day before its start to the day after its end. An active
    tournament that belongs to another season is not in any scope.
    """
    scoped = scopes.with_scopes(Store.open(spark, data_dir).read(EVENTS), run_time)
    flags = ["local_date", "is_active", *(f"in_{scope}" for scope in Scope)]
    ordered = scopes.with_start_order(scoped.select("key", "start_date", *flags))
    return ordered.selectExpr("key AS event_key", *flags, "start_order")


def request_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List the endpoints each refresh scope would request, with their order and the etags to send.

    Within a refresh and feed, requests are numbered by page, by season or by tournament start
    date.
    """
    store = Store.open(spark, data_dir)
    scope_names_sql = ", ".join(f"IF(in_{scope}, '{scope}', NULL)" for scope in Scope)
    scoped_events = event_scopes(spark, data_dir, run_time).selectExpr(
        "event_key AS requested",
        "start_order",
        f"explode(array_compact(array({scope_names_sql}))) AS sync_type",
    )
    numbered = with_row_number_per_key(
        scoped_events, ["sync_type"], ["start_order"], "request_order"
    )
    parts = [with_endpoints(numbered, DETAIL_FEEDS)]
    for scope in (Scope.FULL, Scope.YEAR):
        for feed in LISTING_FEEDS:
            # At most one row per team page or season.
            sorted_targets = get_request_targets(store, feed, scope, run_time).agg(
                collect_sorted_list("requested").alias("listed")
            )
            numbered = sorted_targets.selectExpr(
                "posexplode(listed) AS (place, requested)"
            ).selectExpr(
                "requested", f"'{scope}' AS sync_type", "place + 1L AS request_order"
            )
            parts.append(with_endpoints(numbered, [feed]))
    plan = union_all(part.drop("requested") for part in parts)
    return with_stored_etag(plan, store.read(ETAGS), "etag").select(
        "sync_type", "endpoint", "feed", "etag", "request_order"
    )


def live_event_count(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the active tournaments and those in each refresh scope, per season.

    A live refresh is skipped when ``n_live`` is 0 for every season.
    """
    scoped = scopes.with_scopes(Store.open(spark, data_dir).read(EVENTS), run_time)
    return scoped.groupBy("year").agg(
        count("*").alias("n_events"),
        count_if("is_active").alias("n_active"),
        *[count_if(f"in_{scope}").alias(f"n_{scope}") for scope in Scope],
    )


def team_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team page's latest well-formed version and whether it precedes the cutoff."""
    responses = parse_well_formed_deliveries(open_log(spark, data_dir), [TEAM_FEED])
    pages = checkpoint(scopes.get_latest_pages(with_row_lists(responses, [TEAMS])))
    return pages.withColumn("is_loaded", col("page") < scopes.find_page_cutoff(pages))


def etags_for_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored etags with the latest ones in the log, and count the results per feed."""
    ok_responses = open_log(spark, data_dir).filter(col("status") == OK)
    stored = (
        Store.open(spark, data_dir).read(ETAGS).selectExpr("endpoint", "etag AS stored")
    )
    return (
        stored.join(get_latest_etags(ok_responses), "endpoint", "full")
        .groupBy(get_feed_name(col("endpoint")).alias("feed"))
        .agg(
            expr("count(stored) AS n_stored"),
            expr("count_if(stored = etag) AS n_current"),
            expr("count_if(stored <> etag) AS n_behind"),
            expr("count_if(stored IS NULL) AS n_never_loaded"),
        )
    )


def roster_sets(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the rostered teams of each tournament in scope for a full refresh.

    These are the teams whose results that refresh will keep. Tournaments without a roster are
    omitted.
    """
    store = Store.open(spark, data_dir)
    scoped_events = scopes.events_in_scope(store.read(EVENTS), Scope.FULL, run_time)
    return (
        store.read(ROSTERS)
        .join(scoped_events, "event_key", "left_semi")
        .groupBy("event_key")
        .agg(
            count("*").alias("n_teams"),
            array_join(collect_sorted_list("team_key"), ",").alias("team_keys"),
        )
    )


def changed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that contain a new version of their endpoint, without reading bodies.

    Each etag is compared with the endpoint's previous etag, starting from the stored one, so
    reverting to an earlier version is a change. A response without an etag is always a change.
    """
    return filter_new_versions(
        open_log(spark, data_dir), Store.open(spark, data_dir).read(ETAGS)
    )
