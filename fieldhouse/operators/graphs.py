"""Graph algorithms on DataFrames. Iteration counts are logarithmic in the longest path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr

from fieldhouse.operators.frames import aggregate_by_key, with_group_aggregates
from fieldhouse.runtime import Keep, checkpoint, scratch_space


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting that minimum node itself.

    Edges have endpoints ``a`` and ``b`` of any orderable type; edges with a null endpoint are ignored.
    The large-star and small-star steps of Kiveris et al. (2014) alternate until all components
    are stars. Both use aggregations and joins, so a high-degree node is split across tasks.
    """
    directed_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS component"
    )
    with scratch_space(edges.sparkSession) as materialize:
        stars = materialize(directed_edges.distinct())
        while not _is_star_forest(stars):
            stars = materialize(_small_star(materialize(_large_star(stars))))
        return checkpoint(stars)


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node, using the output of :func:`connected_components`."""
    labelled = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return labelled.withColumn("component", coalesce("component", node_col))


def trace_ancestry(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links from each ``node`` to its root, and sum ``weight`` over its subtree.

    The result has each node's ``root`` and ``depth``, both null if its path leads into a cycle,
    its ``n_descendants``, and the ``family_weight`` of the node and its descendants. A parent that
    is not in ``nodes`` ends the path. Each iteration doubles the span of the ``ahead`` pointer and
    propagates totals to its target, so the transitive closure is never materialized.
    """
    edges = nodes.join(nodes.selectExpr("node AS parent"), "parent", "left_semi")
    initial_state = nodes.join(
        edges.selectExpr("node", "parent AS ahead"), "node", "left"
    ).selectExpr(
        "node",
        "ahead",
        "node AS root",
        "0 AS depth",
        "1L AS size",
        "bigint(weight) AS weight",
    )
    with scratch_space(nodes.sparkSession) as materialize:
        state, distance, prev_n_targets = materialize(initial_state), 1, None
        # The set of pointer targets shrinks on every iteration until only nodes on cycles remain.
        while (n_targets := state.agg(count_distinct("ahead")).first()[0]) not in (
            0,
            prev_n_targets,
        ):
            state, distance, prev_n_targets = (
                materialize(_double_pointers(state, distance)),
                distance * 2,
                n_targets,
            )
        if n_targets:
            state = _with_cycle_totals(state, edges, materialize)
        return checkpoint(
            state.selectExpr(
                "node",
                "IF(ahead IS NULL, root, NULL) AS root",
                "IF(ahead IS NULL, depth, NULL) AS depth",
                "size - 1 AS n_descendants",
                "weight AS family_weight",
            )
        )


def _large_star(stars: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to the minimum of that endpoint's neighbourhood."""
    min_neighbours = aggregate_by_key(stars, ["node"], least=F.min("component")).toDF(
        "component", "least"
    )
    joined = stars.join(min_neighbours, "component", "left")
    return joined.selectExpr("node", "coalesce(least, component) AS component")


def _small_star(stars: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_neighbour = with_group_aggregates(
        stars, ["node"], least=F.min("component")
    )
    return with_min_neighbour.selectExpr(
        "IF(component = least, node, component) AS node", "least AS component"
    ).distinct()


def _is_star_forest(stars: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = stars.selectExpr(
        "stack(2, node, true, component, false) AS (tip, points)"
    )
    degrees = endpoints.groupBy("tip").agg(
        expr("bool_or(points) AND count(*) > 1 AS open")
    )
    return degrees.filter("open").isEmpty()


def _double_pointers(state: DataFrame, distance: int) -> DataFrame:
    """Run one pointer-jumping step, extending pointers and totals to twice ``distance`` hops."""
    targets = state.selectExpr("node AS ahead", "struct(ahead, root, depth) AS there")
    jumps = state.select("node", "ahead").join(targets, "ahead").drop("ahead")
    descendant_totals = (
        state.filter("ahead IS NOT NULL")
        .groupBy(col("ahead").alias("node"))
        .agg(F.sum("size").alias("more_size"), F.sum("weight").alias("more_weight"))
    )
    return (
        state.join(jumps, "node", "left")
        .join(descendant_totals, "node", "left")
        .selectExpr(
            "node",
            "there.ahead AS ahead",
            "coalesce(there.root, root) AS root",
            f"coalesce(there.depth + {distance}, depth) AS depth",
            "size + coalesce(more_size, 0) AS size",
            "weight + coalesce(more_weight, 0) AS weight",
        )
    )


def _with_cycle_totals(
    state: DataFrame, edges: DataFrame, materialize: Keep
) -> DataFrame:
    """Correct the totals of cycle nodes: each has the rest of its component as descendants."""
    rootless = materialize(
        edges.join(
            state.filter("ahead IS NOT NULL").select("node"), "node", "left_semi"
        )
    )
    components = connected_components(rootless.selectExpr("node AS a", "parent AS b"))
    members = materialize(
        with_component(rootless.select("node", "weight"), "node", components)
    )
    cycle_totals = (
        with_group_aggregates(
            members, ["component"], all_size=count("*"), all_weight=F.sum("weight")
        )
        .join(state.selectExpr("ahead AS node").distinct(), "node", "left_semi")
        .select("node", "all_size", "all_weight")
    )
    return state.join(cycle_totals, "node", "left").withColumns(
        {
            "size": coalesce("all_size", "size"),
            "weight": coalesce("all_weight", "weight"),
        }
    )
