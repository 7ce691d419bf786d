"""Read match results from the store.

A match is *played* if its red and blue sides both score 0 or more. A side then wins if
``winning_alliance`` is its colour, loses if it is the other colour, and otherwise ties.
Scores do not determine the result, because of tie-breaks.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fieldhouse.model.tables import (
    APPEARANCES,
    COLORS,
    EVENTS,
    LEVELS,
    MATCHES,
    MATCH_ALLIANCES,
    Table,
)
from fieldhouse.operators.frames import large

IS_PLAYED = "(red_score >= 0 AND blue_score >= 0) IS TRUE"
IS_QUALIFICATION = "comp_level = 'qm'"

# Sort key for matches within an event. ``level_order`` comes from :func:`read_match_headers`.
PLAY_ORDER = ("level_order", "set_number", "match_number", "match_key")


class TableReader(Protocol):
    def read(self, table: Table) -> DataFrame: ...


def join_events(df: DataFrame, store: TableReader, *columns: str) -> DataFrame:
    """Inner-join the stored events on ``event_key``, adding the given event columns."""
    return df.join(
        store.read(EVENTS).selectExpr("key AS event_key", *columns), "event_key"
    )


def read_match_headers(store: TableReader) -> DataFrame:
    """Read matches keyed by ``match_key``, adding ``level_order``. Unknown levels sort last."""
    level_cases = " ".join(
        f"WHEN '{level}' THEN {index}" for index, level in enumerate(LEVELS)
    )
    return store.read(MATCHES).selectExpr(
        "key AS match_key",
        *MATCHES.value_columns,
        f"CASE comp_level {level_cases} ELSE {len(LEVELS)} END AS level_order",
    )


def read_scored_matches(store: TableReader) -> DataFrame:
    """Read matches with ``red_score`` and ``blue_score``, which are null if the side is missing."""
    score_aggs = [
        expr(f"max(IF(alliance_color = '{color}', score, NULL)) AS {color}_score")
        for color in COLORS
    ]
    match_scores = store.read(MATCH_ALLIANCES).groupBy("match_key").agg(*score_aggs)
    return read_match_headers(store).join(large(match_scores), "match_key", "left")


def read_played_matches(store: TableReader) -> DataFrame:
    return read_scored_matches(store).filter("red_score >= 0 AND blue_score >= 0")


def with_lineups(matches: DataFrame, store: TableReader) -> DataFrame:
    """Add the sorted arrays ``red_teams`` and ``blue_teams``, each typically of three team keys."""
    team_aggs = [
        expr(
            f"collect_list(IF(alliance_color = '{color}', team_key, NULL)) AS {color}_teams"
        )
        for color in COLORS
    ]
    lineups = store.read(APPEARANCES).groupBy("match_key").agg(*team_aggs)
    sorted_teams = {
        f"{color}_teams": expr(f"sort_array(coalesce({color}_teams, array()))")
        for color in COLORS
    }
    return matches.join(large(lineups), "match_key", "left").withColumns(sorted_teams)


def with_side_results(df: DataFrame) -> DataFrame:
    """Add ``score``, ``other_score``, ``won`` and ``lost`` for each row's ``alliance_color``."""
    is_red = "alliance_color = 'red'"
    return df.selectExpr(
        "*",
        f"IF({is_red}, red_score, blue_score) AS score",
        f"IF({is_red}, blue_score, red_score) AS other_score",
        "winning_alliance = alliance_color AS won",
        f"winning_alliance = IF({is_red}, 'blue', 'red') AS lost",
    )


def explode_sides(lineups: DataFrame) -> DataFrame:
    """Explode matches with line-ups into one row per side, with that side's ``teams`` and result."""
    side_structs = ", ".join(
        f"struct('{color}' AS alliance_color, {color}_teams AS teams)"
        for color in COLORS
    )
    return with_side_results(lineups.selectExpr("*", f"inline(array({side_structs}))"))


def join_appearances(matches: DataFrame, store: TableReader) -> DataFrame:
    """Join red and blue appearances to scored matches, adding the result for each team's side."""
    appearances = store.read(APPEARANCES).filter(col("alliance_color").isin(*COLORS))
    projected = appearances.select(*APPEARANCES.key, "is_surrogate", "is_dq")
    return with_side_results(projected.join(large(matches), "match_key"))


def read_played_appearances(store: TableReader) -> DataFrame:
    return join_appearances(read_played_matches(store), store)


def red_result() -> Column:
    """Return the red side's result in a played match: 1 for a win, 0 for a loss, 0.5 for a tie."""
    return expr(
        "CASE winning_alliance WHEN 'red' THEN 1D WHEN 'blue' THEN 0D ELSE 0.5D END"
    )


def record_counts(prefix: str = "") -> list[Column]:
    """Return aggregates that count ``wins``, ``losses`` and ``ties`` over per-side result rows."""
    return [
        expr(f"count_if(won) AS {prefix}wins"),
        expr(f"count_if(lost) AS {prefix}losses"),
        expr(f"count_if(NOT (won OR lost)) AS {prefix}ties"),
    ]
