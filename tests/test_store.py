"""Tests for upserts and the store's commit and partitioning guarantees."""

import re
import shutil
from datetime import timedelta

import pytest

from fieldhouse.model.tables import ROSTERS, MATCH_ALLIANCES, TEAMS, derived_table
from fieldhouse.plans.repair import patch_table
from fieldhouse.sources.store import Store
from tests.plain.loading import NOW
from tests.support import DEFAULT_TIMESTAMP, assert_rows_equal, write_dataset

LATER = NOW + timedelta(days=1)
NUMBERS_TABLE = derived_table("numbers", ("id",), id="bigint", label="string")


@pytest.fixture
def store(spark, tmp_path):
    teams = [
        {"key": "frc1", "team_number": 1, "city": "Oslo", "website": "one"},
        {"key": "frc2", "team_number": 2, "city": "Bern", "website": "two"},
    ]
    alliances = [
        {
            "match_key": "m",
            "alliance_color": "red",
            "score_breakdown": '{"a": 1, "b": 2}',
        }
    ]
    tables = {"teams": teams, "match_alliances": alliances, "event_teams": [{}]}
    return Store.open(spark, write_dataset(tmp_path / "a store", **tables))


def numbers(spark, first_id, last_id, label):
    return spark.range(first_id, last_id + 1, numPartitions=1).selectExpr(
        "id", f"'{label}' AS label"
    )


def test_upsert_writes_explicit_nulls_and_preserves_omitted_columns(spark, store):
    source_df = spark.sql(
        "VALUES ('frc1', NULL), ('frc2', 'Bern'), ('frc3', 'Riga') AS t (key, city)"
    )
    expected = [
        ("frc1", None, "one", DEFAULT_TIMESTAMP, NOW),
        ("frc2", "Bern", "two", DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP),
        ("frc3", "Riga", None, NOW, NOW),
    ]
    for updates_df, run_time in (
        (source_df, NOW),
        (source_df, LATER),
        (source_df.filter("false"), LATER),
    ):
        patch_table(store, TEAMS, updates_df, run_time)
        stored_df = Store.open(spark, store.folder).read(TEAMS)
        assert_rows_equal(
            stored_df.select("key", "city", "website", "created_at", "updated_at"),
            expected,
        )


def test_upsert_supports_custom_merge_key(spark, store):
    patch_table(
        store,
        TEAMS,
        spark.sql("SELECT 2L team_number, 'Graz' city"),
        NOW,
        key=["team_number"],
    )
    assert_rows_equal(
        store.read(TEAMS).select("key", "city"), [("frc1", "Oslo"), ("frc2", "Graz")]
    )


def test_upsert_with_only_key_columns_is_insert_only(spark, store):
    patch_table(
        store,
        ROSTERS,
        spark.sql("VALUES ('x', 'x'), ('x', 'y') t (event_key, team_key)"),
        NOW,
    )
    assert_rows_equal(
        store.read(ROSTERS),
        [("x", "x", DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP), ("x", "y", NOW, NOW)],
    )


def test_equivalent_json_does_not_update_row(spark, store):
    equivalent_json_sql = """SELECT 'm' match_key, 'red' alliance_color, '{"b":2,"a":1}' score_breakdown"""
    patch_table(store, MATCH_ALLIANCES, spark.sql(equivalent_json_sql), NOW)
    assert_rows_equal(
        store.read(MATCH_ALLIANCES).select("updated_at"), [(DEFAULT_TIMESTAMP,)]
    )


def test_readers_see_isolated_snapshot_of_committed_writes(spark, store):
    store.upsert(NUMBERS_TABLE, numbers(spark, 1, 1, "first"))
    assert not Store.open(spark, store.folder).has(NUMBERS_TABLE)
    store.commit()
    reader = Store.open(spark, store.folder)
    store.upsert(NUMBERS_TABLE, numbers(spark, 1, 1, "second"))
    store.commit()
    assert_rows_equal(
        Store.open(spark, store.folder).read(NUMBERS_TABLE), [(1, "second")]
    )
    assert_rows_equal(reader.read(NUMBERS_TABLE), [(1, "first")])


def test_opening_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path / "nowhere"))


def test_only_affected_season_partitions_are_rewritten(spark, store):
    def make_roster_df(*event_keys):
        rows = [(key, "frc1", NOW, NOW, NOW) for key in event_keys]
        return spark.createDataFrame(rows, f"{ROSTERS.schema}, run_time timestamp")

    def write_and_get_seasons(write_fn, *args):
        old_paths = set(store.paths[ROSTERS.name])
        write_fn(ROSTERS, *args)
        new_paths = set(store.paths[ROSTERS.name]) - old_paths
        return {re.search("season=([0-9]+)", path)[1] for path in new_paths}

    assert write_and_get_seasons(store.upsert, make_roster_df("2023a", "2024a")) == {
        "0",
        "2023",
        "2024",
    }
    assert write_and_get_seasons(store.upsert, make_roster_df("2024a", "2024b")) == {
        "2024"
    }
    assert write_and_get_seasons(store.upsert, make_roster_df()) == set()
    delete_keys_df = make_roster_df("2023a").select("event_key")
    assert write_and_get_seasons(
        store.replace, delete_keys_df, make_roster_df("2023b")
    ) == {"2023"}
    assert_rows_equal(
        store.read(ROSTERS).select("event_key"), zip(["x", "2023b", "2024a", "2024b"])
    )


def test_repeated_appends_are_compacted(spark, store):
    for number in range(6):
        store.append(NUMBERS_TABLE, numbers(spark, number, number, "x"))
    assert len(store.paths[NUMBERS_TABLE.name]) == 1
    assert_rows_equal(store.read(NUMBERS_TABLE), [(number, "x") for number in range(6)])


def test_writing_to_separate_target_leaves_source_unchanged(spark, store, tmp_path):
    original_paths = sorted((tmp_path / "a store").rglob("*"))
    target_store = Store.for_writing(spark, str(tmp_path / "copy"), source=store.folder)
    patch_table(target_store, TEAMS, spark.sql("SELECT 'frc3' AS key"), NOW)
    assert sorted((tmp_path / "a store").rglob("*")) == original_paths
    assert (
        target_store.read(TEAMS).count(),
        target_store.read(MATCH_ALLIANCES).count(),
    ) == (3, 1)
    assert list(Store.open(spark, target_store.folder).paths) == [TEAMS.name]


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    patch_table(
        store,
        ROSTERS,
        spark.sql("SELECT '2024a' AS event_key, 'frc1' AS team_key"),
        NOW,
    )
    shutil.copytree(tmp_path / "a store", tmp_path / "backup")
    backup = Store.open(spark, str(tmp_path / "backup"))
    files = [
        uri for table in (TEAMS, ROSTERS) for uri in backup.read(table).inputFiles()
    ]
    assert len(files) == 3 and all("/backup/" in uri for uri in files)
