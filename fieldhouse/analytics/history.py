"""Historical analytics over the response log, since the store keeps only the latest version."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    struct,
    unix_micros,
)

from fieldhouse.functions.lists import deduplicate_by_field
from fieldhouse.functions.teams import is_real_team
from fieldhouse.model.feeds import LIVE_POLL_SECONDS, MATCH_FEED, RANKING_FEED, Feed
from fieldhouse.model.tables import RANKING_LABELS, RANKINGS
from fieldhouse.operators.frames import get_latest_per_key, union_all
from fieldhouse.operators.normalize import listed_matches, row_list
from fieldhouse.operators.payloads import (
    get_latest_versions,
    parse_well_formed_deliveries,
    parse_well_formed_responses,
)
from fieldhouse.operators.results import IS_PLAYED
from fieldhouse.operators.sequences import (
    with_running_aggregates,
    hot_key_blocks,
    running_last,
    running_sum,
)
from fieldhouse.runtime import checkpoint_to_parquet
from fieldhouse.sources.log import open_log, open_log_for_parsing

# Default start time of polling.
DEFAULT_LOG_START = datetime(2024, 2, 17, tzinfo=UTC)

_EVENT_TEAM_KEYS = ["event_key", "team_key"]


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per metric value in the current rankings, with its name and precision.

    The source sends a team's values and their labels as separate arrays, so they are matched by
    position. A value without a corresponding label has a null name.
    """
    responses_df = _load_valid_responses(spark, data_dir, RANKING_FEED)
    labels = get(row_list(RANKING_LABELS), 0).alias("info")
    unpivot_expr = """inline(array(
        struct('sort_orders' AS kind, sort_orders AS metrics, info.sort_order_info AS labels),
        struct('extra_stats' AS kind, extra_stats AS metrics, info.extra_stats_info AS labels)))"""
    return (
        get_latest_versions(responses_df, row_list(RANKINGS), labels)
        .select("info", inline(deduplicate_by_field(col("rankings"), "team_key")))
        .selectExpr(*_EVENT_TEAM_KEYS, unpivot_expr)
        .selectExpr("*", "posexplode(metrics) AS (place, metric_value)")
        .selectExpr(
            *_EVENT_TEAM_KEYS,
            "kind",
            "place + 1 AS pos",
            "get(labels, place).name AS metric_name",
            "get(labels, place).precision AS metric_precision",
            "metric_value",
        )
    )


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to the score of a match that was already reported as played.

    Each snapshot of a played match is compared with the previous one, so reverts also count.
    If a response lists a match more than once, only the first entry is used.
    """
    result_columns = ["seq", "red_score", "blue_score", "winning_alliance"]
    snapshots_df = checkpoint_to_parquet(
        parse_well_formed_responses(open_log(spark, data_dir), [MATCH_FEED])
        .select("seq", listed_matches())
        .select("seq", inline(deduplicate_by_field(col("matches"), "match_key")))
        .filter(IS_PLAYED)
        .select("match_key", *result_columns)
    )
    return (
        with_running_aggregates(
            snapshots_df,
            ["match_key"],
            ["seq"],
            old=running_last(struct(*result_columns)),
        )
        .filter("red_score <> old.red_score OR blue_score <> old.blue_score")
        .selectExpr(
            "match_key",
            "seq",
            "old.seq AS previous_seq",
            "old.red_score AS old_red",
            "old.blue_score AS old_blue",
            "red_score AS new_red",
            "blue_score AS new_blue",
            "winning_alliance <> old.winning_alliance AS winner_changed",
        )
    )


def ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each team's rank per event. The last interval is open-ended.

    An interval runs from the first response with that rank to the next one with a different rank.
    Responses that omit the team do not close it.
    """
    snapshots_df = checkpoint_to_parquet(_parse_team_ranks(open_log(spark, data_dir)))
    blocks = hot_key_blocks(snapshots_df, _EVENT_TEAM_KEYS, "seq")
    aggregates = {
        "previous_rank": running_last(col("rank")),
        "n_before": running_sum(lit(1)),
    }
    lagged_df = with_running_aggregates(
        snapshots_df, _EVENT_TEAM_KEYS, ["seq"], blocks, **aggregates
    )
    changes_df = lagged_df.filter("previous_rank IS DISTINCT FROM rank").withColumn(
        "at", col("seq")
    )
    # Each change emits the previous interval. A trailing sentinel row per team emits the last one.
    sentinels_df = snapshots_df.groupBy(*_EVENT_TEAM_KEYS).agg(
        count("*").alias("n_before"), (F.max("seq") + 1).alias("at")
    )
    interval_start = running_last(struct("seq", "rank", "fetched_at", "n_before"))
    return (
        with_running_aggregates(
            union_all([changes_df, sentinels_df]),
            _EVENT_TEAM_KEYS,
            ["at"],
            blocks,
            began=interval_start,
        )
        .filter("began IS NOT NULL")
        .selectExpr(
            *_EVENT_TEAM_KEYS,
            "began.seq AS from_seq",
            "began.rank",
            "began.fetched_at AS valid_from",
            "seq AS to_seq",
            "fetched_at AS valid_to",
            "n_before - coalesce(began.n_before, 0) AS n_sightings",
        )
    )


def rank_at_match_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appearance with the team's latest known rank as of the match start.

    This as-of join unions rankings and appearances into one timeline per team and forward-fills
    the ranking, which avoids joining every ranking version to every match.
    """
    started_matches = F.filter(
        listed_matches(), lambda match: match["actual_time"].isNotNull()
    )
    appearances_df = (
        get_latest_versions(
            _load_valid_responses(spark, data_dir, MATCH_FEED),
            started_matches.alias("matches"),
        )
        .select("requested", inline(deduplicate_by_field(col("matches"), "match_key")))
        .selectExpr(
            "requested AS event_key",
            "match_key",
            "actual_time",
            "unix_micros(actual_time) AS at",
            "explode(array_union(red_teams, blue_teams)) AS team_key",
        )
        .filter(is_real_team(col("team_key")))
    )
    rankings_df = _parse_team_ranks(open_log(spark, data_dir)).selectExpr(
        *_EVENT_TEAM_KEYS,
        "unix_micros(fetched_at) AS at",
        "struct(seq, rank) AS ranking",
    )
    timeline_df = checkpoint_to_parquet(union_all([appearances_df, rankings_df]))
    # On equal timestamps, rankings sort before appearances because their match_key is null.
    order_by = ["at", "match_key", "ranking"]
    return (
        with_running_aggregates(
            timeline_df, _EVENT_TEAM_KEYS, order_by, known=running_last(col("ranking"))
        )
        .filter("match_key IS NOT NULL")
        .selectExpr(
            "event_key",
            "match_key",
            "team_key",
            "actual_time",
            "known.rank AS rank",
            "known.seq AS ranking_seq",
        )
    )


def result_latency(
    spark: SparkSession, data_dir: str, log_start: datetime = DEFAULT_LOG_START
) -> DataFrame:
    """Summarize the latency in seconds between results being posted and fetched, per event.

    Latency is measured at the first response that shows the match as played and posted. Results
    posted before ``log_start`` are excluded because polling had not started yet.
    """
    snapshots_df = (
        _load_valid_responses(spark, data_dir, MATCH_FEED)
        .select("requested", "seq", "fetched_at", inline(listed_matches()))
        .filter(f"post_result_time IS NOT NULL AND {IS_PLAYED}")
        .select(
            "requested", "match_key", "seq", "pos", "fetched_at", "post_result_time"
        )
    )
    latency = (unix_micros("fetched_at") - unix_micros("post_result_time")) / 1e6
    return (
        get_latest_per_key(
            snapshots_df, ["requested", "match_key"], expr("struct(-seq, -pos)")
        )
        .filter(col("post_result_time") >= lit(log_start))
        .groupBy(col("requested").alias("event_key"))
        .agg(
            count("*").alias("n_matches"),
            avg(latency).alias("mean_latency"),
            F.max(latency).alias("max_latency"),
            count_if(latency <= LIVE_POLL_SECONDS).alias("n_within_poll"),
        )
    )


def _load_valid_responses(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return parse_well_formed_deliveries(open_log_for_parsing(spark, data_dir), [feed])


def _parse_team_ranks(log_df: DataFrame) -> DataFrame:
    """Extract the first non-null rank for each real team from every well-formed response."""
    ranked_teams = F.filter(
        row_list(RANKINGS), lambda ranking: ranking["rank"].isNotNull()
    )
    return (
        parse_well_formed_responses(log_df, [RANKING_FEED])
        .select("seq", "fetched_at", ranked_teams.alias("ranked"))
        .select(
            "seq", "fetched_at", inline(deduplicate_by_field(col("ranked"), "team_key"))
        )
        .select(*_EVENT_TEAM_KEYS, "seq", "fetched_at", "rank")
    )
