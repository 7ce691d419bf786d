"""Profile and flatten the JSON score breakdowns, whose schema changes with each season's game."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, expr, lit, struct

from fieldhouse.functions.json_text import (
    get_envelope_value,
    is_intact,
    parse_json_envelope,
)
from fieldhouse.model.tables import MATCH_ALLIANCES
from fieldhouse.operators.frames import (
    broadcast_if_small,
    large,
    repartition_small_scan,
    union_all,
    with_pushdown_barrier,
)
from fieldhouse.operators.leaves import (
    ALLOW_DUPLICATE_KEYS_CONF,
    aggregate_json_leaves,
    parse_json_objects,
)
from fieldhouse.operators.results import read_match_headers, join_events
from fieldhouse.runtime import (
    checkpoint,
    new_work_dir,
    run_concurrently,
    checkpoint_to_parquet,
    session_settings,
)
from fieldhouse.sources.store import Store

# Maps each match phase to the breakdown field that holds its points in every season.
PHASES = {"auto": "autoPoints", "teleop": "teleopPoints", "endgame": "endgamePoints"}

_MAX_EXACT_DOUBLE_INT = 2**53
_ID_COLUMNS = ("event_key", "match_key", "alliance_color", "score")
_SQL_TYPES = {
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "string": "string",
}
_CATALOGUE_SCHEMA = "year int, column_name string, path string, data_type string, n_rows bigint, n_filled bigint"


@dataclass(frozen=True)
class DetailColumn:
    """A column in a season's table. ``members`` is the JSON path to its value."""

    name: str
    members: tuple[str, ...]
    type: str

    def value(self) -> Column:
        node = col("members")[self.members[0]]
        for key in self.members[1:]:
            node = node.try_cast("map<string,variant>")[key]
        return node.try_cast(self.type).alias(self.name)


def get_phase_points(store: Store) -> DataFrame:
    """Return each side's points per phase, dropping sides without a number for all ``PHASES``."""
    fields_ddl = ", ".join(f"{field}:double" for field in PHASES.values())
    parsed = parse_json_envelope(col("score_breakdown"), f"struct<{fields_ddl}>")
    envelope = col("envelope")
    points = [
        get_envelope_value(envelope)[field].alias(phase)
        for phase, field in PHASES.items()
    ]
    return (
        with_pushdown_barrier(
            repartition_small_scan(store.read(MATCH_ALLIANCES)), "envelope", parsed
        )
        .filter(is_intact(envelope))
        .select(*MATCH_ALLIANCES.key, *points)
        .dropna()
    )


def breakdown_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each season's breakdown fields, reporting their types, counts and numeric ranges.

    This serves as a data dictionary, which the source does not publish. A field is a path such as
    ``shelf.top`` or ``perches[]``, and has one row per observed JSON type.
    """
    return (
        aggregate_json_leaves(
            _load_sides_with_season(Store.open(spark, data_dir)),
            "year",
            "score_breakdown",
        )
        .groupBy("year", "path", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_objects").alias("n_sides"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            (F.sum("total") / F.sum("n_values")).alias("mean_value"),
        )
    )


def season_breakdown_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide, typed table of score details per season, as ``season_<year>``.

    Each table has one row per side with a breakdown and one column per field. Nested objects are
    flattened into prefixed columns, homogeneous lists become arrays, and mixed-type fields become
    strings. Returns a catalogue of the detail columns with their non-null counts.
    """
    output_dir = output_dir or new_work_dir(spark, "breakdowns")
    sides = checkpoint_to_parquet(
        _load_sides_with_season(Store.open(spark, data_dir)), folders=["year"]
    )

    def write_season(year: int, fields: list[Row]) -> DataFrame:
        columns = _infer_detail_columns(fields)
        parsed_df = parse_json_objects(
            sides.filter(col("year") == year), "score_breakdown", "root"
        )
        field_map_df = with_pushdown_barrier(
            parsed_df, "members", col("root").cast("map<string,variant>")
        )
        table = field_map_df.select(
            *_ID_COLUMNS, *[column.value() for column in columns]
        )
        path = f"{output_dir}/season_{year}"
        table.write.parquet(path)
        return _build_catalogue(
            spark.read.schema(table.schema).parquet(path), year, columns
        )

    fields_by_year = defaultdict(list)
    for field in _members(sides):
        fields_by_year[field.year].append(field)
    with session_settings(spark, ALLOW_DUPLICATE_KEYS_CONF):
        catalogues = run_concurrently(
            spark, [partial(write_season, *item) for item in fields_by_year.items()]
        )
    return (
        union_all(catalogues)
        if catalogues
        else spark.createDataFrame([], _CATALOGUE_SCHEMA)
    )


def _load_sides_with_season(store: Store) -> DataFrame:
    """Load sides that have a breakdown and a stored match, adding its ``event_key`` and ``year``.

    Both values can be parsed from almost every match key. Only irregular and orphaned keys go
    into the lookup join, which avoids shuffling the breakdowns.
    """
    parsed_origin = expr("""struct(
        substring_index(match_key, '_', 1) AS event_key,
        try_cast(left(match_key, 4) AS int) AS year)""")
    matches_df = join_events(read_match_headers(store), store, "year")
    origins_df = matches_df.select(
        "match_key", struct("event_key", "year").alias("origin")
    )
    match_keys_df = store.read(MATCH_ALLIANCES).select("match_key").distinct()
    joined_df = match_keys_df.join(large(origins_df), "match_key", "left")
    irregular_keys_df = checkpoint(
        joined_df.filter(~col("origin").eqNullSafe(parsed_origin)).selectExpr(
            "*", "origin IS NULL AS lost"
        )
    )
    return (
        repartition_small_scan(
            store.read(MATCH_ALLIANCES).filter("score_breakdown IS NOT NULL")
        )
        .join(broadcast_if_small(irregular_keys_df), "match_key", "left")
        .filter("lost IS NOT TRUE")
        .withColumn("origin", coalesce("origin", parsed_origin))
        .select("origin.*", *MATCH_ALLIANCES.columns)
    )


def _members(sides: DataFrame) -> list[Row]:
    """Collect each season's field paths and their observed shapes for schema inference.

    A path is truncated at its first array. ``nesting`` is the depth from that array to the leaf.
    """
    first_array_pos = "array_position(transform(array_append(steps, NULL), step -> step IS NULL), true)"
    is_integer = f"all_whole AND greatest(-lowest, highest) < {_MAX_EXACT_DOUBLE_INT}"
    field_shapes_df = aggregate_json_leaves(
        sides, "year", "score_breakdown"
    ).selectExpr(
        "year",
        f"slice(steps, 1, {first_array_pos} - 1) AS members",
        "size(steps) - size(members) AS nesting",
        f"IF({is_integer}, 'integer', json_type) AS kind",
    )
    shapes = collect_set(struct("nesting", "kind")).alias("shapes")
    return field_shapes_df.groupBy("year", "members").agg(shapes).collect()


def _infer_detail_columns(fields: Iterable[Row]) -> list[DetailColumn]:
    """Assign each field a unique snake_case column name and the narrowest compatible type."""
    columns, used_names = [], set(_ID_COLUMNS)
    for field in sorted(fields, key=lambda field: field.members):
        underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", "_".join(field.members))
        name = re.sub(r"\W", "_", underscored).lower()
        while not name or name in used_names:
            name += "_"
        used_names.add(name)
        columns.append(
            DetailColumn(name, tuple(field.members), _infer_column_type(field.shapes))
        )
    return columns


def _infer_column_type(shapes: list[Row]) -> str:
    json_types = {json_type for _, json_type in shapes} - {"null"}
    if "number" in json_types:
        json_types.discard("integer")
    scalar_type = _SQL_TYPES[json_types.pop()] if len(json_types) == 1 else "string"
    depths = {depth for depth, json_type in shapes if depth or json_type != "null"}
    return {(0,): scalar_type, (1,): f"array<{scalar_type}>"}.get(
        tuple(depths), "string"
    )


def _build_catalogue(
    table: DataFrame, year: int, columns: list[DetailColumn]
) -> DataFrame:
    entries = [
        struct(
            lit(year).alias("year"),
            lit(column.name).alias("column_name"),
            lit(".".join(column.members)).alias("path"),
            lit(column.type).alias("data_type"),
            expr("count(*) AS n_rows"),
            expr(f"count(`{column.name}`) AS n_filled"),
        )
        for column in columns
    ]
    return table.agg(array(*entries).alias("entries")).selectExpr("inline(entries)")
