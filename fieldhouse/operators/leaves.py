"""Statistics on the leaf values of JSON objects with an unknown schema.

Each object is parsed as a variant and flattened level by level within its row. Any nesting depth
therefore takes a single scan, and only aggregates are shuffled, never individual leaves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, expr, parse_json, rint

from fieldhouse.functions.json_text import is_json
from fieldhouse.operators.frames import with_pushdown_barrier
from fieldhouse.runtime import checkpoint, session_settings

# Keep the last value of a duplicate JSON key. Without this setting, parsing fails.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_NODE_SCHEMA = (
    "struct<path: string, steps: array<string>, value: variant, kind: string>"
)

# A node's kind is the first character of its JSON text.
_CHILDREN_SQL = """CASE node.kind
    WHEN '{' THEN transform(
        map_entries(CAST(node.value AS map<string, variant>)),
        member -> (
            concat_ws('.', node.path, member.key) AS path,
            array_append(node.steps, member.key) AS steps,
            member.value AS value,
            left(to_json(member.value), 1) AS kind))
    WHEN '[' THEN transform(
        CAST(node.value AS array<variant>),
        element -> (
            concat(node.path, '[]') AS path,
            array_append(node.steps, string(NULL)) AS steps,
            element AS value,
            left(to_json(element), 1) AS kind))
    ELSE array(node) END"""

_LEAF_SQL = """(
    node.path AS path,
    CASE node.kind
        WHEN '"' THEN 'string' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
        ELSE 'number' END AS json_type,
    node.steps AS steps,
    IF(node.kind IN ('"', 't', 'f', 'n'), NULL, CAST(node.value AS double)) AS number)"""


def parse_json_objects(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Keep rows whose ``json_col`` is exactly one JSON object, and add it as a variant column."""
    objects = df.filter(col(json_col).rlike(r"\A\s*\{") & is_json(col(json_col)))
    return with_pushdown_barrier(objects, output_col, parse_json(json_col))


def aggregate_json_leaves(df: DataFrame, group_col: str, json_col: str) -> DataFrame:
    """Aggregate the leaves of ``json_col`` by ``group_col``, ignoring anything but valid objects.

    ``path`` joins a leaf's keys with dots and marks each array level with ``[]``. ``steps`` lists
    the same keys, with a null for each array level. When summed by ``group_col``, ``path`` and
    ``json_type``, ``n_values`` counts the leaves and ``n_objects`` the objects that contain one.
    Numeric leaves also get ``lowest``, ``highest``, ``total`` and the ``all_whole`` flag.
    """
    # The number of opening brackets is an upper bound on the nesting depth.
    leaves_sql = f"""aggregate(
        sequence(1, regexp_count({json_col}, r'[\\[{{]')),
        CAST(array((NULL, array(), root, '{{')) AS array<{_NODE_SCHEMA}>),
        (nodes, level) -> IF(
            exists(nodes, node -> node.kind IN ('{{', '[')),
            flatten(transform(nodes, node -> {_CHILDREN_SQL})),
            nodes),
        nodes -> sort_array(transform(nodes, node -> {_LEAF_SQL})))"""
    flag_first_sql = """transform(leaves, (leaf, at) -> (
        leaf AS leaf,
        at = 0 OR leaf.path <> leaves[at - 1].path OR leaf.json_type <> leaves[at - 1].json_type
            AS is_first))"""
    with session_settings(df.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        objects = parse_json_objects(df.select(group_col, json_col), json_col, "root")
        return checkpoint(
            with_pushdown_barrier(objects, "leaves", expr(leaves_sql))
            .selectExpr(group_col, f"inline({flag_first_sql})")
            .select(group_col, "leaf.*", "is_first")
            .groupBy(group_col, "path", "steps", "json_type")
            .agg(
                count("*").alias("n_values"),
                count_if("is_first").alias("n_objects"),
                F.min("number").alias("lowest"),
                F.max("number").alias("highest"),
                F.sum("number").alias("total"),
                bool_and(col("number") == rint("number")).alias("all_whole"),
            )
        )
