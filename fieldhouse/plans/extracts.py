"""Flatten every well-formed version of every feed, without scope filtering, validation or merging.

Rows are identified by ``seq`` (the response) and ``pos`` (the record's position in it). Arrays are
serialized as strings so that the results can be written to any tabular sink.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from fieldhouse.functions.json_text import to_json_with_nulls
from fieldhouse.functions.teams import team_number
from fieldhouse.model import tables
from fieldhouse.model.tables import Table
from fieldhouse.operators.normalize import FEED_BY_TABLE, flatten
from fieldhouse.operators.payloads import parse_well_formed_responses
from fieldhouse.sources.log import open_log


def normalize_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams from all pages, excluding placeholders."""
    df = _read_all_versions(spark, data_dir, tables.TEAMS)
    return df.selectExpr("seq", "pos", *tables.TEAMS.columns)


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from all seasons, excluding unofficial, denylisted and cancelled ones."""
    df = _read_all_versions(spark, data_dir, tables.EVENTS)
    flat_df = df.withColumn("division_keys", array_join("division_keys", ","))
    return flat_df.selectExpr("seq", "pos", *tables.EVENTS.columns)


def normalize_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct districts of the retained events in each season listing."""
    df = _read_all_versions(spark, data_dir, tables.DISTRICTS)
    return df.selectExpr("seq", *tables.DISTRICTS.columns)


def normalize_event_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-placeholder teams on each roster, with their team numbers."""
    df = _read_all_versions(spark, data_dir, tables.ROSTERS)
    team_number_col = team_number(col("team_key")).cast("bigint")
    return df.select(
        "seq", "pos", *tables.ROSTERS.columns, team_number_col.alias("team_number")
    )


def normalize_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match headers with both the requested event key and the one in the response body."""
    df = _read_all_versions(spark, data_dir, tables.MATCHES, "requested")
    return df.selectExpr(
        "seq",
        "pos",
        "key",
        "requested AS requested_event_key",
        *tables.MATCHES.value_columns,
    )


def normalize_match_alliances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's red and blue alliances, with their scores and score breakdowns."""
    return _read_all_versions(spark, data_dir, tables.MATCH_ALLIANCES).selectExpr(
        "seq",
        "pos",
        "alliance_color",
        "match_key",
        "score",
        "score_breakdown IS NOT NULL AS has_breakdown",
        "score_breakdown",
    )


def normalize_match_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match alliance's non-placeholder teams, with surrogate and disqualified flags."""
    return _read_all_versions(spark, data_dir, tables.APPEARANCES).selectExpr(
        "seq",
        "pos",
        "alliance_color",
        "seat",
        "match_key",
        "team_key",
        *tables.APPEARANCES.value_columns,
    )


def normalize_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published ranking of each non-placeholder team."""
    df = _read_all_versions(spark, data_dir, tables.RANKINGS)
    array_columns = ("extra_stats", "sort_orders")
    return df.select(
        "seq",
        "pos",
        *[name for name in tables.RANKINGS.columns if name not in array_columns],
        *[array_size(name).alias(f"n_{name}") for name in array_columns],
        *[to_json_with_nulls(name).alias(name) for name in array_columns],
    )


def normalize_ranking_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and precisions of each event's ranking metrics."""
    return _read_all_versions(spark, data_dir, tables.RANKING_LABELS).select(
        "seq",
        "event_key",
        array_size("extra_stats_info").alias("n_extra_stats"),
        array_size("sort_order_info").alias("n_sort_orders"),
        array_join("sort_order_info.name", "|").alias("sort_order_names"),
        *[
            to_json_with_nulls(name).alias(name)
            for name in tables.RANKING_LABELS.value_columns
        ],
    )


def normalize_alliances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playoff alliances, each with a name and backup, status and record columns."""
    df = _read_all_versions(spark, data_dir, tables.ALLIANCES)
    return df.selectExpr("seq", "pos", *tables.ALLIANCES.columns)


def normalize_alliance_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alliance's non-placeholder picks, with their original pick order."""
    df = _read_all_versions(spark, data_dir, tables.PICKS)
    return df.selectExpr("seq", "pos", "pick_order", *tables.PICKS.key)


def _read_all_versions(
    spark: SparkSession, data_dir: str, table: Table, *extra_columns: str
) -> DataFrame:
    return flatten(
        parse_well_formed_responses(open_log(spark, data_dir), [FEED_BY_TABLE[table]]),
        table,
        *extra_columns,
    )
