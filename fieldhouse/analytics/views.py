"""Denormalized views that join the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct

from fieldhouse.functions.lists import collect_sorted_list
from fieldhouse.model import tables
from fieldhouse.operators.frames import large, aggregate_by_key, with_group_aggregates
from fieldhouse.operators.results import (
    IS_PLAYED,
    read_match_headers,
    read_scored_matches,
    join_events,
)
from fieldhouse.operators.scopes import with_start_order
from fieldhouse.operators.sequences import (
    with_global_row_number,
    with_row_number_per_key,
)
from fieldhouse.sources.store import Store


def district_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tournament with its district, if any, and its position in the district calendar.

    The calendar is ordered by start date, then key. ``calendar_order`` is null for tournaments
    without a district.
    """
    store = Store.open(spark, data_dir)
    events = store.read(tables.EVENTS).selectExpr(
        "key AS event_key", "name AS event_name", "year", "district_key", "start_date"
    )
    numbered_events = with_global_row_number(
        events.filter("district_key IS NOT NULL"),
        ["district_key", "start_date", "event_key"],
        "place",
    )
    districts = store.read(tables.DISTRICTS).selectExpr(
        "key AS district_key", "abbreviation", "display_name AS district_name"
    )
    return (
        with_group_aggregates(
            numbered_events, ["district_key"], n_events=count("*"), first=F.min("place")
        )
        .join(districts, "district_key", "left")
        .unionByName(events.filter("district_key IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "event_key",
            "event_name",
            "year",
            "district_key",
            "abbreviation",
            "district_name",
            "n_events AS n_district_events",
            "place - first + 1 AS calendar_order",
        )
    )


def event_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tournament's parent and divisions, and whether ``division_keys`` matches them.

    Divisions are the tournaments that reference it as their parent. The source also publishes them
    in ``division_keys``, which can drift from those references. The comparison ignores order and
    duplicates.
    """
    events = Store.open(spark, data_dir).read(tables.EVENTS)
    parents = events.selectExpr("key AS parent_event_key", "name AS parent_name")
    # Most tournaments have no parent. Filter out null join keys to avoid skew in the shuffle.
    parent_links = events.filter("parent_event_key IS NOT NULL").select(
        "key", "parent_event_key"
    )
    parent_names = parent_links.join(parents, "parent_event_key").select(
        "key", "parent_name"
    )
    children = (
        parent_links.groupBy("parent_event_key")
        .agg(collect_sorted_list("key"))
        .toDF("key", "children")
    )
    return (
        events.join(parent_names, "key", "left")
        .join(children, "key", "left")
        .withColumn("children", expr("coalesce(children, array())"))
        .selectExpr(
            "key AS event_key",
            "parent_event_key",
            "parent_name",
            "bigint(size(children)) AS n_divisions",
            "array_join(children, ',') AS divisions",
            "children = sort_array(array_distinct(array_compact(coalesce(division_keys, array()))))"
            " AS list_agrees",
        )
    )


def event_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster entry with tournament and team details, and the roster size.

    ``visit_order`` numbers a team's tournaments across all seasons by start date, then key.
    """
    store = Store.open(spark, data_dir)
    events = store.read(tables.EVENTS).selectExpr(
        "key", "name AS event_name", "year", "start_date"
    )
    ordered_events = with_start_order(events).withColumnRenamed("key", "event_key")
    entries = store.read(tables.ROSTERS).select(*tables.ROSTERS.key)
    entries = _join_team_details(entries, store, "country AS team_country")
    roster_sizes = aggregate_by_key(entries, ["event_key"], roster_size=count("*"))
    entries_with_events = entries.join(ordered_events, "event_key")
    return (
        with_row_number_per_key(
            entries_with_events, ["team_key"], ["start_order"], "visit_order"
        )
        .join(roster_sizes, "event_key")
        .select(
            "event_key",
            "team_key",
            "event_name",
            "year",
            "start_date",
            "team_number",
            "nickname",
            "team_country",
            "roster_size",
            "visit_order",
        )
    )


def match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match with its tournament and both scores.

    A score is -1 until the match is played, and null if the side is missing altogether.
    """
    store = Store.open(spark, data_dir)
    return _join_event_name_and_year(read_scored_matches(store), store).selectExpr(
        "match_key",
        "event_key",
        "event_name",
        "year",
        "comp_level",
        "set_number",
        "match_number",
        "actual_time",
        "winning_alliance",
        "red_score",
        "blue_score",
        f"{IS_PLAYED} AS is_played",
    )


def match_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appearance with its side, match, tournament and team details.

    This is the wide table for ad-hoc analysis. It includes unplayed matches, and a team that is
    stored on both sides of a match has two rows.
    """
    store = Store.open(spark, data_dir)
    headers = read_match_headers(store).drop("event_key")
    sides = store.read(tables.MATCH_ALLIANCES).join(large(headers), "match_key")
    appearances = store.read(tables.APPEARANCES).join(
        large(sides), list(tables.MATCH_ALLIANCES.key)
    )
    return _join_team_details(
        _join_event_name_and_year(appearances, store), store
    ).select(
        *tables.APPEARANCES.columns,
        "score",
        "comp_level",
        "actual_time",
        "winning_alliance",
        "event_name",
        "year",
        "team_number",
        "nickname",
    )


def event_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published standings with tournament and team details.

    Ranks come from the source and are never renumbered, so a dropped team leaves a gap.
    ``n_ranked`` is the row count per tournament.
    """
    store = Store.open(spark, data_dir)
    standings = _join_team_details(store.read(tables.RANKINGS), store)
    event_cols = ["event_key", "event_name", "year"]
    events = aggregate_by_key(
        _join_event_name_and_year(standings, store), event_cols, n_ranked=count("*")
    )
    return standings.join(events, "event_key").select(
        "event_key",
        "team_key",
        "event_name",
        "year",
        "team_number",
        "nickname",
        "rank",
        "matches_played",
        "wins",
        "losses",
        "ties",
        "dq",
        "qual_average",
        "n_ranked",
    )


def alliance_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playoff pick with its alliance's result and the tournament and team details.

    The first pick is the captain. If that team was dropped during a load, the alliance has no
    captain.
    """
    store = Store.open(spark, data_dir)
    alliances = store.read(tables.ALLIANCES).withColumnRenamed("name", "alliance_name")
    picks = store.read(tables.PICKS).join(alliances, ["event_key", "alliance_name"])
    return _join_team_details(
        _join_event_name_and_year(picks, store), store
    ).selectExpr(
        *tables.PICKS.columns,
        "pick_order = 1 AS is_captain",
        "alliance_order",
        "status",
        "level",
        "event_name",
        "year",
        "team_number",
        "nickname",
    )


def alliance_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alliance with its backup team and the team that the backup replaced.

    Alliances without a backup are included, and either team can be null independently of the other.
    """
    store = Store.open(spark, data_dir)
    alliances = store.read(tables.ALLIANCES).withColumnRenamed("name", "alliance_name")
    key_cols = ["event_key", "alliance_name"]
    result_df = alliances
    output_cols = [*key_cols, "status"]
    for direction in ("in", "out"):
        # Most alliances have no backup. A separate inner join keeps null keys out of the shuffle.
        matched_df = _join_team_details(
            alliances.selectExpr(*key_cols, f"backup_{direction} AS team_key"), store
        )
        team_details = matched_df.selectExpr(
            *key_cols,
            f"team_number AS {direction}_number",
            f"nickname AS {direction}_nickname",
        )
        result_df = result_df.join(team_details, key_cols, "left")
        output_cols += [
            f"backup_{direction}",
            f"{direction}_number",
            f"{direction}_nickname",
        ]
    return result_df.select(*output_cols)


def team_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster entry with its appearance counts, picks and ranking.

    Appearances and picks are aggregated before the joins. Appearance counts include unplayed
    matches. If a team has several picks, the earliest is returned.
    """
    store = Store.open(spark, data_dir)
    key_cols = list(tables.ROSTERS.key)
    appearances = (
        store.read(tables.APPEARANCES)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_appearances"),
            count_if("is_surrogate").alias("n_surrogate"),
            count_if("is_dq").alias("n_dq"),
        )
    )
    picks = (
        store.read(tables.PICKS)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_picks"),
            F.min(struct("pick_order", "alliance_name")).alias("best"),
        )
    )
    count_cols = ["n_appearances", "n_surrogate", "n_dq", "n_picks"]
    return (
        store.read(tables.ROSTERS)
        .join(appearances, key_cols, "left")
        .join(picks, key_cols, "left")
        .join(store.read(tables.RANKINGS), key_cols, "left")
        .select(
            *key_cols,
            *count_cols,
            "best.alliance_name",
            "best.pick_order",
            "rank",
            "matches_played",
        )
        .fillna(0, count_cols)
    )


def _join_event_name_and_year(df: DataFrame, store: Store) -> DataFrame:
    return join_events(df, store, "name AS event_name", "year")


def _join_team_details(df: DataFrame, store: Store, *extra_cols: str) -> DataFrame:
    teams = store.read(tables.TEAMS).selectExpr(
        "key AS team_key", "team_number", "nickname", *extra_cols
    )
    return df.join(teams, "team_key")
