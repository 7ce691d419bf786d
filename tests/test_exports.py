"""Test the files written by the export jobs."""

import json
from datetime import date

from fieldhouse.analytics.breakdowns import (
    breakdown_field_profile,
    season_breakdown_tables,
)
from fieldhouse.analytics.documents import export_event_documents, export_team_documents
from tests.plain import store_reports
from tests.support import assert_rows_equal, write_dataset

BREAKDOWNS = [
    {
        "autoPoints": 3,
        "speed": 1,
        "shelf": {"top": True},
        "perches": ["Low", None],
        "ramp": 0,
    },
    {
        "autoPoints": None,
        "AutoPoints": "7",
        "speed": 2.5,
        "score": [[1]],
        "ramp": "High",
    },
]


def write_season_dataset(folder, breakdowns):
    return write_dataset(
        folder,
        comp_events=[{"key": "2024a", "year": 2024}],
        comp_matches=[{"key": "m", "event_key": "2024a"}],
        match_alliances=[
            {"match_key": "m", "alliance_color": color, "score_breakdown": breakdown}
            for color, breakdown in zip(
                ("red", "blue", "green"), breakdowns, strict=False
            )
        ],
    )


def test_breakdown_fields_become_typed_columns(spark, tmp_path):
    folder = write_season_dataset(tmp_path, map(json.dumps, [*BREAKDOWNS, []]))
    catalog_df = season_breakdown_tables(spark, folder, str(tmp_path / "tables"))
    columns = {
        "auto_points": ("AutoPoints", "string", None, "7"),
        "auto_points_": ("autoPoints", "bigint", 3, None),
        "perches": ("perches", "array<string>", ["Low", None], None),
        "ramp": ("ramp", "string", "0", "High"),
        "score_": ("score", "string", None, "[[1]]"),
        "shelf_top": ("shelf.top", "boolean", True, None),
        "speed": ("speed", "double", 1.0, 2.5),
    }
    expected = [
        (2024, name, *spec[:2], 2, 2 - spec[2:].count(None))
        for name, spec in columns.items()
    ]
    assert_rows_equal(catalog_df, expected)
    _, _, red, blue = zip(*columns.values(), strict=True)
    output_df = spark.read.parquet(str(tmp_path / "tables" / "season_2024"))
    assert_rows_equal(
        output_df, [("2024a", "m", "red", 1, *red), ("2024a", "m", "blue", 1, *blue)]
    )


def test_all_fields_of_wide_breakdown_are_typed_and_cataloged(spark, tmp_path):
    wide_json = json.dumps({f"m{number:03d}": number for number in range(600)})
    catalog_df = season_breakdown_tables(
        spark, write_season_dataset(tmp_path, [wide_json]), f"{tmp_path}/tables"
    )
    assert catalog_df.filter("data_type = 'bigint' AND n_filled = 1").count() == 600
    assert spark.read.parquet(f"{tmp_path}/tables/season_2024").first()[4:] == tuple(
        range(600)
    )


def test_profiles_deeply_nested_duplicate_and_case_variant_fields(spark, tmp_path):
    nested_json = '{"d":[' * 100 + "1, 3" + "]}" * 100
    folder = write_season_dataset(
        tmp_path, [nested_json, '{"a": "first", "a": 2, "A": {"b": 1, "b": false}}']
    )
    expected = [
        (2024, ".".join(["d[]"] * 100), "number", 2, 1, 1.0, 3.0, 2.0),
        (2024, "a", "number", 1, 1, 2.0, 2.0, 2.0),
        (2024, "A.b", "boolean", 1, 1, None, None, None),
    ]
    assert_rows_equal(breakdown_field_profile(spark, folder), expected)


def test_season_tables_include_every_side_with_a_breakdown(spark, folder, tmp_path):
    catalog_df = season_breakdown_tables(spark, folder, str(tmp_path))
    for column in catalog_df.filter("path = 'teleopPoints'").collect():
        sides = store_reports.get_breakdown_objects(folder)
        expected = [
            (*key, breakdown.get(column.path))
            for year, key, breakdown in sides
            if year == column.year
        ]
        output_df = spark.read.parquet(str(tmp_path / f"season_{column.year}"))
        assert_rows_equal(
            output_df.select("match_key", "alliance_color", column.column_name),
            expected,
        )
    season_dirs = {
        f"season_{year}" for year, _, _ in store_reports.get_breakdown_objects(folder)
    }
    assert {path.name for path in tmp_path.iterdir()} == season_dirs


def test_documents_are_json_lines_partitioned_by_year(spark, awkward, tmp_path):
    export_event_documents(spark, awkward, str(tmp_path / "documents"))
    documents_df = spark.read.text(str(tmp_path / "documents")).selectExpr(
        "get_json_object(value, '$.key') AS event_key", "year", "value AS document"
    )
    assert_rows_equal(documents_df, store_reports.export_event_documents(awkward))


def test_paginates_documents_for_team_with_many_events(
    spark, tmp_path, any_key_may_be_hot
):
    keys = [f"2024e{number:03d}" for number in range(203)]
    folder = write_dataset(
        tmp_path,
        teams=[{"key": "frc1"}],
        comp_events=[
            {"key": key, "year": 2024, "start_date": date(2024, 3, 1 + number % 30)}
            for number, key in enumerate(keys)
        ],
        event_teams=[{"event_key": key, "team_key": "frc1"} for key in keys],
    )
    expected = list(store_reports.export_team_documents(folder))
    assert_rows_equal(
        export_team_documents(spark, folder, f"{tmp_path}/documents"), expected
    )
    assert (
        spark.read.text(f"{tmp_path}/documents/year=2024").count()
        == len(expected)
        == 26
    )


def test_sides_without_a_stored_match_or_tournament_are_ignored(spark, tmp_path):
    keys = ["2024a_qm1", "2024b_qm1", "2024a_qm2"]
    folder = write_dataset(
        tmp_path,
        comp_events=[{"key": "2024a", "year": 2024}],
        comp_matches=[{"key": key, "event_key": key[:5]} for key in keys[:2]],
        match_alliances=[
            {"match_key": key, "score_breakdown": '{"ramp": 1}'} for key in keys
        ],
    )
    profile_df = breakdown_field_profile(spark, folder)
    assert_rows_equal(profile_df.select("year", "path", "n_sides"), [(2024, "ramp", 1)])
