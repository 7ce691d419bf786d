"""Graph analytics: connected components of teams and hierarchies of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fieldhouse.model import tables
from fieldhouse.operators.contraction import contract_edges
from fieldhouse.operators.frames import aggregate_by_key, with_group_aggregates
from fieldhouse.operators.graphs import (
    connected_components,
    trace_ancestry,
    with_component,
)
from fieldhouse.operators.results import join_events
from fieldhouse.sources.store import Store


def season_team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's connected components of teams linked by shared rosters.

    Ratings are comparable only within a component. Linking each team to its roster's minimum node
    gives the same components as linking all pairs. All seasons share one graph of
    (season, team) nodes.
    """
    store = Store.open(spark, data_dir)
    rosters_df = join_events(store.read(tables.ROSTERS), store, "year").selectExpr(
        "event_key", "year", "team_key", "concat(year, ' ', team_key) AS node"
    )
    edges_df = with_group_aggregates(
        rosters_df, ["event_key"], b=F.min("node")
    ).withColumnRenamed("node", "a")
    components_df = connected_components(contract_edges(edges_df))
    members_df = with_component(
        rosters_df.drop("event_key").distinct(), "node", components_df
    )
    non_root_counts_df = aggregate_by_key(
        components_df, ["component"], n_others=count("*")
    )
    return members_df.join(non_root_counts_df, "component", "left").selectExpr(
        "year",
        "team_key",
        "substring(component, instr(component, ' ') + 1) AS component",
        "1 + coalesce(n_others, 0) AS component_size",
    )


def event_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's root ancestor, depth, descendant count and subtree match count.

    The hierarchy can be arbitrarily deep and may contain cycles. An event whose ancestor chain
    reaches a cycle has a null root and depth.
    """
    store = Store.open(spark, data_dir)
    match_counts_df = (
        store.read(tables.MATCHES).groupBy(col("event_key").alias("key")).count()
    )
    nodes_df = (
        store.read(tables.EVENTS)
        .join(match_counts_df, "key", "left")
        .selectExpr(
            "key AS node", "parent_event_key AS parent", "coalesce(count, 0) AS weight"
        )
    )
    return trace_ancestry(nodes_df).toDF(
        "event_key", "root_key", "depth", "n_descendants", "n_family_matches"
    )
