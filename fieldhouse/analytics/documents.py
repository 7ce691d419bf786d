"""Denormalized JSON documents per event and per team, for serving without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, struct

from fieldhouse.functions.json_text import to_json_with_nulls
from fieldhouse.functions.lists import collect_sorted_list
from fieldhouse.model import tables
from fieldhouse.operators.frames import large, union_all
from fieldhouse.operators.results import PLAY_ORDER, read_match_headers, join_events
from fieldhouse.operators.sequences import with_row_number_per_key
from fieldhouse.runtime import new_work_dir, checkpoint_to_parquet
from fieldhouse.sources.store import Store

EVENTS_PER_PAGE = 8


def build_event_documents(store: Store) -> DataFrame:
    """Build a ``document`` of each event's roster, matches, rankings and alliances, with counts."""
    sides_df = _nest_children(
        store.read(tables.MATCH_ALLIANCES),
        store.read(tables.APPEARANCES),
        on=["match_key", "alliance_color"],
        name="team_keys",
        order=["team_key"],
        element="team_key",
    )
    matches_df = _nest_children(
        read_match_headers(store),
        sides_df,
        on=["match_key"],
        name="sides",
        order=["alliance_color"],
        element="struct(alliance_color, score, team_keys)",
    )
    alliances_df = _nest_children(
        store.read(tables.ALLIANCES),
        store.read(tables.PICKS).withColumnRenamed("alliance_name", "name"),
        on=["event_key", "name"],
        name="picks",
        order=["pick_order", "team_key"],
        element="team_key",
    )
    nested_fields = {
        "teams": (store.read(tables.ROSTERS), ["team_key"], "team_key"),
        "matches": (
            matches_df,
            list(PLAY_ORDER),
            "struct(match_key AS key, winning_alliance, sides)",
        ),
        "rankings": (
            store.read(tables.RANKINGS),
            ["rank", "team_key"],
            "struct(team_key, rank)",
        ),
        "alliances": (alliances_df, ["name"], "struct(name, status, picks)"),
    }
    events_df = store.read(tables.EVENTS).selectExpr(
        "key AS event_key", "key", "name", "year"
    )
    for name, (child_df, order, element) in nested_fields.items():
        events_df = _nest_children(
            events_df, child_df, ["event_key"], name, order, element
        )
    return events_df.select(
        "event_key",
        "year",
        expr("bigint(size(teams)) AS n_teams"),
        expr("bigint(size(matches)) AS n_matches"),
        expr(
            "bigint(size(flatten(flatten(matches.sides).team_keys))) AS n_appearances"
        ),
        expr("bigint(size(rankings)) AS n_rankings"),
        expr("bigint(size(alliances)) AS n_alliances"),
        expr("bigint(size(flatten(alliances.picks))) AS n_picks"),
        to_json_with_nulls(struct("key", "name", "year", *nested_fields)).alias(
            "document"
        ),
    )


def export_event_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event documents as JSON Lines partitioned by year, and return them."""
    return _write_documents(
        build_event_documents(Store.open(spark, data_dir)), output_dir
    )


def build_team_documents(store: Store, page_size: int = EVENTS_PER_PAGE) -> DataFrame:
    """Build a ``document`` for each page of a team's events in a season, with counts.

    An event is included if the team is on its roster or was part of a backup substitution.
    Pagination bounds document size and spreads teams with many events across multiple tasks.
    """
    join_keys = ["event_key", "team_key"]
    backups_by_role = {
        role: store.read(tables.ALLIANCES)
        .select("event_key", role, "name")
        .toDF(*join_keys, "name")
        for role in ("backup_in", "backup_out")
    }
    backups_by_role = {
        role: df.dropna(subset="team_key") for role, df in backups_by_role.items()
    }
    attendance_df = (
        union_all([store.read(tables.ROSTERS), *backups_by_role.values()])
        .select(*join_keys)
        .distinct()
    )
    dated_df = checkpoint_to_parquet(
        join_events(attendance_df, store, "year", "unix_date(start_date) AS day")
    )
    team_events_df = with_row_number_per_key(
        dated_df, ["team_key", "year"], ["day", "event_key"], "place"
    )
    side_keys = ["match_key", "alliance_color"]
    nested_fields = {
        "appearances": (
            store.read(tables.APPEARANCES),
            side_keys,
            f"struct({', '.join(side_keys)}, is_surrogate, is_dq)",
        ),
        "picks": (
            store.read(tables.PICKS),
            ["alliance_name"],
            "struct(alliance_name, pick_order)",
        ),
        **{role: (df, ["name"], "name") for role, df in backups_by_role.items()},
    }
    team_events_df = team_events_df.join(
        large(store.read(tables.RANKINGS).select(*join_keys, "rank")), join_keys, "left"
    )
    for name, (child_df, order, element) in nested_fields.items():
        team_events_df = _nest_children(
            team_events_df, child_df, join_keys, name, order, element
        )
    event = struct("place", struct("event_key", "rank", *nested_fields).alias("event"))
    page = expr(f"int((place - 1) DIV {page_size} + 1) AS page")
    events = collect_sorted_list(event)["event"].alias("events")
    pages_df = team_events_df.groupBy("team_key", "year", page).agg(events)
    teams_df = store.read(tables.TEAMS).selectExpr(
        "key AS team_key", "key", "team_number", "nickname"
    )
    document_struct = struct("key", "team_number", "nickname", "year", "page", "events")
    return pages_df.join(teams_df, "team_key").select(
        "team_key",
        "year",
        "page",
        expr("array_join(events.event_key, ',') AS event_keys"),
        expr("bigint(size(events)) AS n_events"),
        expr("bigint(size(flatten(events.appearances))) AS n_appearances"),
        expr("bigint(size(flatten(events.picks))) AS n_picks"),
        expr("bigint(size(array_compact(events.rank))) AS n_rankings"),
        expr(
            "bigint(size(flatten(concat(events.backup_in, events.backup_out)))) AS n_backups"
        ),
        to_json_with_nulls(document_struct).alias("document"),
    )


def export_team_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the paginated team documents as JSON Lines partitioned by year, and return them."""
    return _write_documents(
        build_team_documents(Store.open(spark, data_dir)), output_dir
    )


def _write_documents(documents_df: DataFrame, output_dir: str | None) -> DataFrame:
    output_dir = output_dir or new_work_dir(documents_df.sparkSession, "documents")
    documents_df = checkpoint_to_parquet(documents_df)
    documents_df.select("year", "document").write.partitionBy("year").text(output_dir)
    return documents_df


def _nest_children(
    parent_df: DataFrame,
    child_df: DataFrame,
    on: list[str],
    name: str,
    order: list[str],
    element: str,
) -> DataFrame:
    """Add a sorted array of child elements to each parent row, empty if it has no children."""
    sorted_children = collect_sorted_list(
        struct(*order, expr(element).alias("element"))
    )
    child_arrays_df = child_df.groupBy(*on).agg(sorted_children["element"].alias(name))
    return parent_df.join(large(child_arrays_df), on, "left").withColumn(
        name, coalesce(name, array())
    )
