"""Playoff brackets. Matches have no alliance names, so these are inferred from each side's teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from fieldhouse.model.tables import ALLIANCES, COLORS, LEVELS, PICKS, MATCH_ALLIANCES
from fieldhouse.operators import results
from fieldhouse.operators.frames import large
from fieldhouse.runtime import checkpoint_to_parquet
from fieldhouse.sources.store import Store

_SERIES_KEY_COLUMNS = "event_key, comp_level, set_number"


def playoff_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alliance's record, opponent and next series for every playoff series it is in.

    A side is assigned to the alliance whose picks and backup include the most of its teams.
    Unmatched or ambiguous sides in a series are grouped into one row with a null alliance name.
    ``opponent`` is set only when a series has exactly two rows.
    """
    store = Store.open(spark, data_dir)
    is_playoff = col("comp_level").isin(*LEVELS[1:])
    matches_df = checkpoint_to_parquet(
        results.read_scored_matches(store).filter(is_playoff)
    )
    sides_df = matches_df.withColumn("alliance_color", explode(lit(list(COLORS))))
    is_played = results.IS_PLAYED
    series_records_df = (
        results.with_side_results(sides_df)
        .filter("score IS NOT NULL")
        .join(
            large(_match_sides_to_alliances(matches_df, store)),
            list(MATCH_ALLIANCES.key),
            "left",
        )
        .groupBy(
            "event_key", "comp_level", "level_order", "set_number", "alliance_name"
        )
        .agg(
            expr("count(*) AS n_sides"),
            expr(f"count_if({is_played} AND won) AS wins"),
            expr(f"count_if({is_played} AND lost) AS losses"),
            expr(f"count_if({is_played} AND NOT (won OR lost)) AS ties"),
            expr(f"sum(IF({is_played}, score, 0)) AS points"),
        )
    )
    series_window = f"OVER (PARTITION BY {_SERIES_KEY_COLUMNS} ORDER BY alliance_name)"
    opponent = f"coalesce(lag(alliance_name) {series_window}, lead(alliance_name) {series_window})"
    alliance_window = (
        "OVER (PARTITION BY event_key, alliance_name ORDER BY level_order, set_number)"
    )
    return series_records_df.repartition("event_key").selectExpr(
        "* EXCEPT (level_order)",
        f"IF(count(*) OVER (PARTITION BY {_SERIES_KEY_COLUMNS}) = 2, {opponent}, NULL) AS opponent",
        f"IF(alliance_name IS NULL, NULL, lead(comp_level) {alliance_window}) AS next_level",
        f"IF(alliance_name IS NULL, NULL, lead(set_number) {alliance_window}) AS next_set",
    )


def _match_sides_to_alliances(matches_df: DataFrame, store: Store) -> DataFrame:
    """Map each side to the ``alliance_name`` it shares the most teams with, dropping ties."""
    backups_df = store.read(ALLIANCES).select("event_key", "name", "backup_in")
    members_df = store.read(PICKS).select(*PICKS.key).union(backups_df).distinct()
    return (
        results.join_appearances(matches_df, store)
        .join(large(members_df), ["event_key", "team_key"])
        .groupBy(*MATCH_ALLIANCES.key, "alliance_name")
        .count()
        .groupBy(*MATCH_ALLIANCES.key)
        .agg(
            expr("max(struct(count, alliance_name)).alliance_name AS alliance_name"),
            expr(
                "min(struct(-count, alliance_name)).alliance_name AS first_of_the_best"
            ),
        )
        .filter("alliance_name = first_of_the_best")
    )
