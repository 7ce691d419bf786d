"""Group near-duplicate embeddings using an exact range join.

1. Identical vectors are deduplicated into one *node* before the shuffle, regardless of their count.
2. Comparable vectors form a *space*, from which pivots are sampled in proportion to its size.
3. Each node is assigned to its nearest pivot's cell and replicated to every cell whose boundary is
   within range.
4. Cells are joined independently. A cell too large for one task is split into *tiles*, each pairing
   a block of its home nodes with a block of other nodes. Links within the dense *core* around a
   pivot are counted without pairwise comparison.
5. Each task emits a link count and one spanning edge per node instead of the matching pairs.

No links are missed. Pruning efficiency depends on the data: pivots skip many comparisons for
clustered or intrinsically low-dimensional vectors, and almost none for uniform high-dimensional
vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from fieldhouse.llm import pivots
from fieldhouse.llm.arrays import index_range
from fieldhouse.operators.contraction import merge_labels
from fieldhouse.operators.frames import broadcast_if_small, large, aggregate_by_key
from fieldhouse.operators.graphs import connected_components, with_component
from fieldhouse.runtime import Keep, scratch_space, checkpoint_to_parquet

MIN_COSINE = 0.93
# Approximate number of scalar values per vector block. A task compares one block with two others.
BLOCK_VALUES = 1 << 21

# Sample one pivot per block, clamped to these bounds. Larger spaces get more tiles per cell.
_FEWEST_PIVOTS, _MOST_PIVOTS = 4, 1024
_ASSIGNMENT_BATCH_SIZE = 2048
_CELL_KEYS = ["space", "cell"]


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``min_cosine``, and group them.

    Similarity is computed in double precision. Rows are compared only if they have the same vector
    dimension and the same value in the ``within`` column, if given. Returns each row's ``vec_id``,
    ``n_links`` (links to other rows), ``component_id`` (the minimum id in its connected component)
    and ``kept`` (whether the row has that id).

    A row has no links if its ``within`` value is null, or if its vector is null, empty, all zeros,
    or contains a null or non-finite element. Vectors may have any dimension. Duplicate rows link to
    each other and get the same result. A row with a null id links normally, but is kept only if all
    ids in its group are null. Extra columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie from -1 to 1.")
    prepared = _prepare_vectors(vectors, within)
    with scratch_space(vectors.sparkSession) as materialize:
        assigned = _assign_nodes_to_cells(
            prepared,
            float(pivots.cosine_to_euclidean(min_cosine)),
            block_values,
            materialize,
        )
        links = materialize(
            _find_similarity_links(assigned, min_cosine, block_values, materialize)
        )
        components = connected_components(links.selectExpr("node AS a", "partner AS b"))
        link_counts = aggregate_by_key(links, ["node"], n_others=F.sum("n_links"))
        nodes = assigned.select("node", "digest", "copies", "first_id").join(
            link_counts, "node", "left"
        )
        members = materialize(with_component(nodes, "node", large(components)))
        component_ids = aggregate_by_key(
            members, ["component"], component_id=F.min("first_id")
        )
        return checkpoint_to_parquet(
            prepared.select("vec_id", "digest")
            .join(
                large(members.join(large(component_ids), "component")), "digest", "left"
            )
            .selectExpr(
                "vec_id",
                "coalesce(copies - 1, 0) + coalesce(n_others, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
            )
            .withColumn("kept", expr("vec_id <=> component_id"))
        )


def _prepare_vectors(vectors: DataFrame, within: str | None) -> DataFrame:
    """Flag usable rows and add a 128-bit ``digest`` join key. Unusable rows match no node."""
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    df = vectors.select(
        col("vec_id").cast("long"),
        (col(within) if within else lit(0)).alias("label"),
        col("embedding").cast("array<float>" if is_float32 else "array<double>"),
    )
    # Spark sorts NaN above infinity, so the upper bound also rejects NaN.
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    is_usable = f"""label IS NOT NULL AND NOT exists(embedding, one -> one IS NULL)
        AND {max_abs} > 0 AND {max_abs} < double('inf')"""
    hash_args = "label, embedding, IF(is_usable, NULL, vec_id)"
    return df.withColumn("is_usable", expr(f"({is_usable}) IS TRUE")).withColumn(
        "digest",
        expr(
            f"(xxhash64(is_usable, {hash_args}) AS high, xxhash64({hash_args}) AS low)"
        ),
    )


def _assign_nodes_to_cells(
    vectors: DataFrame, radius: float, block_values: int, materialize: Keep
) -> DataFrame:
    """Return distinct vectors with their ``space``, home ``cell`` and nearby cells (``visits``).

    Each space is processed in blocks, with its pivots replicated to every block.
    """

    def assign_block(block: pa.Table, pivot_sample: pa.Table) -> pa.Table:
        candidates = pivots.normalise_vectors(pivot_sample.sort_by("slot")["embedding"])
        selected_pivots = pivots.select_pivots(candidates, radius)
        cells = []
        visits = []
        for start in range(0, len(block), _ASSIGNMENT_BATCH_SIZE):
            batch = pivots.normalise_vectors(
                block["embedding"].slice(start, _ASSIGNMENT_BATCH_SIZE)
            )
            home_cells, visit_mask = pivots.assign_cells(batch, selected_pivots, radius)
            offsets = np.append(0, np.cumsum(visit_mask.sum(axis=1)))
            cells.append(home_cells)
            visits.append(pa.ListArray.from_arrays(offsets, np.nonzero(visit_mask)[1]))
        assigned = block.append_column("cell", pa.chunked_array(cells, pa.int64()))
        return assigned.append_column(
            "visits", pa.chunked_array(visits, pa.list_(pa.int64()))
        )

    with scratch_space(vectors.sparkSession) as materialize_temp:
        nodes = materialize_temp(
            vectors.filter("is_usable")
            .groupBy("digest", "label", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumns(
                {"node": monotonically_increasing_id(), "size": size("embedding")}
            )
        )
        space_keys = ["label", "size"]
        n_blocks = ceil(F.sum("size") / block_values)
        space_sizes = materialize_temp(
            aggregate_by_key(nodes, space_keys, space=F.min("node"), n_blocks=n_blocks)
        )
        space_nodes = nodes.join(broadcast_if_small(space_sizes), space_keys).drop(
            *space_keys
        )
        blocks = space_nodes.withColumn(
            "block", expr("pmod(digest.low, n_blocks)")
        ).drop("n_blocks")
        cogrouped = blocks.groupBy("space", "block").cogroup(
            materialize_temp(_sample_pivot_candidates(space_nodes))
            .withColumn("block", expr("explode(sequence(0L, n_blocks - 1))"))
            .groupBy("space", "block")
        )
        schema = blocks.selectExpr(
            "*", "0L AS cell", "array(bigint(NULL)) AS visits"
        ).schema
        return materialize(
            cogrouped.applyInArrow(assign_block, schema.toNullable()).drop("block")
        )


def _sample_pivot_candidates(nodes: DataFrame) -> DataFrame:
    """Sample one node per ``slot`` of each space. Each task shuffles at most one row per slot."""
    n_slots = f"least(greatest(n_blocks, {_FEWEST_PIVOTS}), {_MOST_PIVOTS})"
    slots = nodes.withColumn("slot", expr(f"pmod(digest.high, {n_slots})"))
    sampled_embedding = min_by("embedding", "digest.low").alias("embedding")
    return slots.groupBy("space", "n_blocks", "slot").agg(sampled_embedding)


def _find_similarity_links(
    nodes: DataFrame, min_cosine: float, block_values: int, materialize: Keep
) -> DataFrame:
    """Return partial ``n_links`` counts per ``node``, each with a ``partner`` in its component."""
    explode_cells = "posexplode(array_prepend(visits, cell)) AS (stop, cell)"
    cell_nodes = nodes.selectExpr("node", "copies", "embedding", "space", explode_cells)
    cell_nodes = cell_nodes.withColumn("is_home", col("stop") == 0)

    def count_blocks(condition: Column) -> Column:
        n_values = F.sum(when(condition, size("embedding")).otherwise(0))
        return ceil(n_values / block_values).cast("int")

    cell_stats = aggregate_by_key(
        cell_nodes,
        _CELL_KEYS,
        home_blocks=count_blocks(col("is_home")),
        visitor_blocks=count_blocks(~col("is_home")),
        population=expr("sum(IF(is_home, copies, 0))"),
        partner=expr("min(IF(is_home, node, NULL))"),
    )
    cell_nodes = cell_nodes.join(
        broadcast_if_small(materialize(cell_stats.filter("population > 0"))), _CELL_KEYS
    )
    cell_nodes = cell_nodes.withColumn("in_core", col("cell") % 2 == 1)
    core_links = cell_nodes.filter(
        "is_home AND in_core AND population > copies"
    ).selectExpr("node", "population - copies AS n_links", "partner")

    def join_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(
            tile.sort_by([("is_host", "descending")]), min_cosine
        )

    tiles = _assign_to_tiles(cell_nodes).groupBy(*_CELL_KEYS, "row", "column")
    return core_links.union(
        tiles.applyInArrow(join_tile, "node long, n_links long, partner long")
    )


def _assign_to_tiles(cell_nodes: DataFrame) -> DataFrame:
    """Replicate nodes to tiles, where tile (r, c) joins home block r with visitor block c.

    Home block r is the left side of the join (``is_host``). In a shell (non-core) cell, home block
    c is also on the right side if c > r, and the left side is also self-joined if c = r.
    """
    block = col("block")
    is_home = col("is_home")
    in_shell = ~col("in_core")
    n_home_blocks = col("home_blocks")
    n_visitor_blocks = col("visitor_blocks")

    def build_assignment(row: Column, column: Column, is_host: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_host).alias("is_host")
        )

    self_join_columns = when(in_shell, sequence(block, n_home_blocks - 1)).otherwise(
        array()
    )
    tile_columns = when(
        is_home, array_union(index_range(n_visitor_blocks), self_join_columns)
    ).otherwise(array())
    tile_rows = index_range(
        when(~is_home, n_home_blocks).when(in_shell, block).otherwise(0)
    )
    assignments = concat(
        transform(tile_columns, lambda column: build_assignment(block, column, True)),
        transform(tile_rows, lambda row: build_assignment(row, block, False)),
    )
    n_blocks = when(is_home, n_home_blocks).otherwise(n_visitor_blocks)
    return (
        cell_nodes.withColumn("block", pmod(F.hash("node"), n_blocks))
        .select(
            *_CELL_KEYS, "node", "copies", "embedding", "in_core", inline(assignments)
        )
        .withColumn("among_hosts", expr("row = column AND NOT in_core"))
    )


def _compute_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare a tile's left side (``is_host`` rows, which must come first) with its right side."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    vectors = pivots.normalise_vectors(tile["embedding"])
    n_left = tile["is_host"].to_numpy().sum()
    for a, b in pivots.find_cosine_pairs(
        vectors, n_left, tile["among_hosts"][0].as_py(), min_cosine
    ):
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        labels = merge_labels(labels, a, b)
    links = pa.table({"node": nodes, "n_links": n_links, "partner": nodes[labels]})
    return links.filter(n_links > 0)
