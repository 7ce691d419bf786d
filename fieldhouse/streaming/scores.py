"""Streaming views of the match feed.

Each view aggregates by minimum or maximum ``seq``, so results do not depend on arrival order,
duplicates or batch boundaries. This avoids the need for a watermark, which would drop late rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    inline,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fieldhouse.functions.lists import deduplicate_by_field
from fieldhouse.functions.teams import is_real_team
from fieldhouse.model.feeds import MATCH_FEED, ROSTER_FEED
from fieldhouse.model.tables import ROSTERS, partition_by_tournament, derived_table
from fieldhouse.operators.frames import get_latest_per_key
from fieldhouse.operators.normalize import listed_matches, extract_team_keys
from fieldhouse.operators.payloads import (
    is_in_feeds,
    get_latest_versions,
    parse_well_formed_deliveries,
)
from fieldhouse.operators.results import IS_PLAYED, record_counts, explode_sides
from fieldhouse.runtime import checkpoint
from fieldhouse.sources.store import Store
from fieldhouse.streaming.sink import (
    run_stream_to_completion,
    write_stream_to_store,
    make_upsert_handler,
)

SCOREBOARD = derived_table(
    "scoreboard",
    ("match_key",),
    partition_by_tournament("match_key"),
    match_key="string",
    seq="bigint",
    event_key="string",
    red_score="int",
    blue_score="int",
    winning_alliance="string",
    predicted_time="timestamp",
    is_played="boolean",
)

TEAM_RECORDS = derived_table(
    "team_records",
    ("event_key", "team_key"),
    partition_by_tournament("event_key"),
    event_key="string",
    team_key="string",
    played="bigint",
    wins="bigint",
    losses="bigint",
    ties="bigint",
    points="bigint",
)

ROSTER_WAITS = derived_table(
    "roster_waits",
    ("event_key", "team_key"),
    partition_by_tournament("event_key"),
    event_key="string",
    team_key="string",
    first_match_seq="bigint",
    first_roster_seq="bigint",
    outcome="string",
)


def get_latest_scores(log: DataFrame) -> DataFrame:
    """Return the latest version of each match from a batch or streaming log."""
    match_versions_df = (
        parse_well_formed_deliveries(log, [MATCH_FEED])
        .select("seq", inline(listed_matches()))
        .withColumn("is_played", expr(IS_PLAYED))
        .select(*SCOREBOARD.columns, "pos")
    )
    return get_latest_per_key(
        match_versions_df, SCOREBOARD.key, expr("struct(seq, -pos)")
    )


def start_scoreboard(
    log: DataFrame, output_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain the latest score of every match in the ``scoreboard`` table."""
    scores_df = get_latest_scores(log)
    return write_stream_to_store(
        scores_df,
        SCOREBOARD.name,
        output_dir,
        make_upsert_handler(SCOREBOARD),
        every_seconds,
    )


def start_team_records(
    log: DataFrame, output_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain each team's win-loss record per tournament in the ``team_records`` table.

    A tournament's latest version replaces all of its records, so corrections retract old results.
    """
    latest_df = get_latest_versions(
        parse_well_formed_deliveries(log, [MATCH_FEED]), listed_matches()
    )

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df)
        matches_df = batch_df.select(
            "requested", inline(deduplicate_by_field(col("matches"), "match_key"))
        )
        records_df = (
            explode_sides(
                matches_df.filter(IS_PLAYED).withColumn("event_key", col("requested"))
            )
            .withColumn("team_key", explode(array_distinct("teams")))
            .filter(is_real_team(col("team_key")))
            .groupBy(*TEAM_RECORDS.key)
            .agg(
                count("*").alias("played"),
                *record_counts(),
                F.sum("score").alias("points")
            )
        )
        store.replace(
            TEAM_RECORDS, batch_df.selectExpr("requested AS event_key"), records_df
        )

    return write_stream_to_store(
        latest_df, TEAM_RECORDS.name, output_dir, apply_batch, every_seconds
    )


def start_roster_waits(
    log: DataFrame,
    output_dir: str,
    every_seconds: int | None = None,
    *,
    rosters: DataFrame
) -> StreamingQuery:
    """Track teams that appear in matches but are missing from ``rosters`` in ``roster_waits``.

    The outcome says whether the team's roster entry arrived ``in_time``, ``late`` or ``never``.
    Loads drop the team's match appearances until it arrives.
    """
    key_columns = list(ROSTER_WAITS.key)
    feeds = [MATCH_FEED, ROSTER_FEED]
    first_seen_df = (
        parse_well_formed_deliveries(log, feeds)
        .withColumnRenamed("requested", "event_key")
        .withColumn("team_key", explode(array_distinct(extract_team_keys(feeds))))
        .join(rosters, key_columns, "left_anti")
        .filter(is_real_team(col("team_key")))
        .groupBy(*key_columns)
        .agg(
            F.min(when(is_in_feeds([MATCH_FEED]), col("seq"))).alias("first_match_seq"),
            F.min(when(is_in_feeds([ROSTER_FEED]), col("seq"))).alias(
                "first_roster_seq"
            ),
        )
    )
    outcome_expr = """CASE
        WHEN first_roster_seq IS NULL THEN 'never'
        WHEN first_roster_seq < first_match_seq THEN 'in_time'
        ELSE 'late' END AS outcome"""
    waits_df = first_seen_df.filter("first_match_seq IS NOT NULL").selectExpr(
        "*", outcome_expr
    )
    return write_stream_to_store(
        waits_df,
        ROSTER_WAITS.name,
        output_dir,
        make_upsert_handler(ROSTER_WAITS),
        every_seconds,
    )


def stream_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the latest score and status of every match."""
    return run_stream_to_completion(spark, data_dir, start_scoreboard).read(SCOREBOARD)


def stream_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return each team's current win-loss record per tournament."""
    return run_stream_to_completion(spark, data_dir, start_team_records).read(
        TEAM_RECORDS
    )


def stream_roster_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return teams listed in matches but not in the stored rosters."""
    start_query = partial(
        start_roster_waits, rosters=Store.open(spark, data_dir).read(ROSTERS)
    )
    return run_stream_to_completion(spark, data_dir, start_query).read(ROSTER_WAITS)
