"""End-to-end tests of store state after refreshes, failures, restarts and initial loads."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from fieldhouse.model import feeds, tables
from fieldhouse.operators.normalize import tables_of
from fieldhouse.operators.scopes import Scope
from fieldhouse.plans.ledger import rows_loaded, read_current_entries
from fieldhouse.plans.loader import Options, RejectedResponseError
from fieldhouse.plans.refresh import refresh
from fieldhouse.plans.requests import event_scopes
from fieldhouse.quality.incoming import check_instants
from fieldhouse.sources.log import open_log
from fieldhouse.sources.store import Store
from tests.plain.loading import NOW, ReferenceStore, read_log
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_rows_equal,
    assert_store_equal,
    make_response,
    write_dataset,
)


class SimulatedFailure(Exception):
    pass


def team(number, **overrides):
    return {
        "key": f"frc{number}",
        "team_number": number,
        "nickname": "x",
        "name": "x",
    } | overrides


def load_team_pages(spark, tmp_path, log, **options):
    data_dir = write_dataset(tmp_path, log)
    args = (open_log(spark, data_dir), data_dir, data_dir, NOW)
    return refresh(*args, feeds=[feeds.TEAM_FEED], options=Options(**options))


def test_tables_are_written_concurrently_and_one_failure_aborts_commit(
    spark, awkward, tmp_path, monkeypatch
):
    concurrent_tables = [*tables_of(feeds.MATCH_FEED), tables.ETAGS]
    barrier = Barrier(len(concurrent_tables), timeout=60)
    original_upsert = Store.upsert

    def fail_on_alliances(store, table, df):
        if table in concurrent_tables:
            barrier.wait()
        if table is tables.MATCH_ALLIANCES:
            raise SimulatedFailure
        original_upsert(store, table, df)

    monkeypatch.setattr(Store, "upsert", fail_on_alliances)
    with pytest.raises(SimulatedFailure):
        refresh(
            open_log(spark, awkward),
            awkward,
            str(tmp_path),
            NOW,
            feeds=[feeds.MATCH_FEED],
        )
    assert (tmp_path / tables.ETAGS.name).exists()
    assert not Store.open(spark, str(tmp_path)).paths


def test_load_tolerates_cache_eviction(spark, awkward, tmp_path):
    options = Options(on_write=lambda table: spark.catalog.clearCache())
    args = (open_log(spark, awkward), awkward, str(tmp_path), NOW)
    store = refresh(*args, feeds=[feeds.MATCH_FEED], options=options)
    assert_store_equal(
        store, ReferenceStore(awkward).refresh(read_log(awkward), feeds=["matches"])
    )


@pytest.mark.parametrize("last_etag", ["A", "C"])
def test_incremental_load_with_late_response_matches_full_load(
    spark, tmp_path, last_etag
):
    first_body = [team(1, city="first"), team(3, city="first")]
    last_body = first_body if last_etag == "A" else [team(1, city="last")]
    log = [
        make_response(0, "/teams/0", []),
        make_response(1, "/teams/0", first_body, etag="A"),
        make_response(
            2, "/teams/0", [team(number, city="late") for number in (1, 2, 3)], etag="B"
        ),
        make_response(3, "/teams/0", last_body, etag=last_etag),
    ]
    full_store = load_team_pages(spark, tmp_path / "at once", log)
    log_df = open_log(spark, full_store.folder)
    store_dir = str(tmp_path / "in turn")
    for batch_df, run_time in (
        (log_df.filter("seq <> 2"), DEFAULT_TIMESTAMP),
        (log_df, NOW),
    ):
        incremental_store = refresh(
            batch_df, store_dir, store_dir, run_time, feeds=[feeds.TEAM_FEED]
        )
    for table in (tables.TEAMS, tables.ETAGS):
        dfs = [
            store.read(table).select(table.columns)
            for store in (incremental_store, full_store)
        ]
        assert_rows_equal(dfs[0], dfs[1].collect())
    assert_rows_equal(
        read_current_entries(incremental_store).select("seq"), zip([1, 2, 3])
    )


def test_late_response_does_not_overwrite_rows_when_newer_body_is_missing(
    spark, tmp_path
):
    log = [
        make_response(1, "/teams/0", [team(1, city="late"), team(2, city="late")]),
        make_response(2, "/teams/0", [team(1, city="newer")]),
    ]
    data_dir = write_dataset(tmp_path, log)
    for seq, run_time in ((2, DEFAULT_TIMESTAMP), (1, NOW)):
        batch_df = open_log(spark, data_dir).filter(f"seq = {seq}")
        store = refresh(batch_df, data_dir, data_dir, run_time, feeds=[feeds.TEAM_FEED])
    assert_rows_equal(
        store.read(tables.TEAMS).select("team_number", "city"),
        [(1, "newer"), (2, "late")],
    )


def test_changed_event_rewrites_only_its_bucket(spark, tmp_path):
    live_fields = {"year": 2024, "start_date": NOW.date(), "end_date": NOW.date()}
    events = [{"key": f"2024{code}"} | live_fields for code in "abcdefghijkl"]
    endpoints = [f"/event/{event['key']}/teams/keys" for event in events]
    log = [
        make_response(seq, endpoint, ["frc1"], etag="A")
        for seq, endpoint in enumerate(endpoints)
    ]
    log.append(make_response(99, endpoints[0], ["frc2"], etag="B"))
    data_dir = write_dataset(
        tmp_path, log, teams=[team(1), team(2)], comp_events=events
    )
    Store.for_writing(spark, data_dir, buckets=8).commit()
    log_df = open_log(spark, data_dir)
    before = refresh(
        log_df.filter("seq < 99"), data_dir, data_dir, NOW, Scope.LIVE
    ).paths
    after = refresh(
        log_df, data_dir, data_dir, NOW + timedelta(minutes=7), Scope.LIVE
    ).paths
    rewritten = [
        name for name, paths in after.items() for _ in set(paths) - set(before[name])
    ]
    assert len(before["event_teams"]) > 4
    assert sorted(rewritten) == ["etags", "event_teams", "load_ledger"]


def test_epoch_timestamp_is_stored_unchanged_or_quarantined(spark, tmp_path):
    match = {"key": "m", "event_key": "2023a", "comp_level": "qm"}
    match |= {"set_number": 1, "match_number": 1}
    match["alliances"] = {"red": {"score": 1}, "blue": {"score": 2}}
    log = [
        make_response(seq, "/event/2023a/matches", [match | {"time": seconds}])
        for seq, seconds in enumerate([1709000000000, 2**62])
    ]
    data_dir = write_dataset(tmp_path, log, comp_events=[{"key": "2023a"}])
    assert_rows_equal(
        check_instants(spark, data_dir).filter("n_values > 0"), [("time", 2, 2, 1, 0)]
    )
    store = refresh(
        open_log(spark, data_dir), data_dir, data_dir, NOW, feeds=[feeds.MATCH_FEED]
    )
    assert_rows_equal(
        store.read(tables.MATCHES).selectExpr("unix_seconds(time)"), [(1709000000000,)]
    )
    assert_rows_equal(
        store.read(tables.QUARANTINE).select("seq", "reason"), [(1, "instant")]
    )


def test_live_refresh_writes_nothing_without_live_events(spark, awkward, tmp_path):
    off_season_time = datetime(2024, 7, 1, tzinfo=UTC)
    refresh(
        open_log(spark, awkward), awkward, str(tmp_path), off_season_time, Scope.LIVE
    )
    assert not list(tmp_path.iterdir())


def test_running_event_from_previous_season_is_excluded_from_all_scopes(
    spark, tmp_path
):
    event = {"key": "2023a", "year": 2023, "end_date": date(2023, 12, 31)}
    data_dir = write_dataset(tmp_path, comp_events=[event])
    scopes_df = event_scopes(spark, data_dir, datetime(2024, 1, 1, 23, tzinfo=UTC))
    assert_rows_equal(
        scopes_df, [("2023a", date(2024, 1, 1), True, False, False, False, 1)]
    )


def test_only_accepted_responses_update_etag(spark, tmp_path):
    # The truncated JSON body is synthetic.
    log = [
        make_response(1, "/teams/0", "[{", etag="A"),
        make_response(2, "/teams/0", [team(1, city="first")], etag="A"),
        make_response(3, "/teams/0", [team(1, city="untagged")]),
        make_response(4, "/teams/0", [team(1, city="skipped")], etag="A"),
        make_response(5, "/teams/0", [team(2), team(3, name=None)], etag="B"),
        make_response(6, "/teams/1", [team(9999)], etag="C"),
        make_response(7, "/teams/2", [team(4)], etag="D"),
    ]
    store = load_team_pages(spark, tmp_path, log)
    assert_rows_equal(
        store.read(tables.TEAMS).select("key", "city"), [("frc1", "untagged")]
    )
    assert_rows_equal(
        store.read(tables.ETAGS).select("endpoint", "etag"), [("/teams/0", "A")]
    )
    outcomes = ["rejected", "loaded", "loaded", "unchanged", "rejected"]
    assert_rows_equal(
        store.read(tables.LEDGER).select("seq", "outcome"), enumerate(outcomes, 1)
    )


def test_duplicate_roster_entries_count_as_one_loaded_row(spark, tmp_path):
    log = [make_response(1, "/event/2023a/teams/keys", ["frc1", "frc2", "frc1"])]
    data_dir = write_dataset(
        tmp_path, log, teams=[{"key": "frc1"}], comp_events=[{"key": "2023a"}]
    )
    store = refresh(
        open_log(spark, data_dir), data_dir, data_dir, NOW, feeds=[feeds.ROSTER_FEED]
    )
    assert_rows_equal(rows_loaded(store, NOW), [("event_teams", 1)])
    assert_rows_equal(store.read(tables.LEDGER).select("dropped_teams"), [(["frc2"],)])


def test_strict_load_enforces_bounds_and_patterns(spark, tmp_path):
    pages = [
        [team(1, rookie_year=1992)],
        [team(2, rookie_year=1991)],
        [team(3, key="frc3B")],
    ]
    log = [
        make_response(page, f"/teams/{page}", teams) for page, teams in enumerate(pages)
    ]
    ledger_df = load_team_pages(spark, tmp_path, log, strict=True).read(tables.LEDGER)
    assert_rows_equal(
        ledger_df.select("seq", "reason"), enumerate([None, "bound", "pattern"])
    )


def test_fail_on_reject_raises_instead_of_quarantining(spark, tmp_path):
    log = [
        make_response(1, "/teams/0", [team(1)]),
        make_response(2, "/teams/1", [team(2), team(2)]),
    ]
    with pytest.raises(RejectedResponseError, match="/teams/1: repeated_key"):
        load_team_pages(spark, tmp_path, log, fail_on_reject=True)
    assert not Store.open(spark, str(tmp_path)).has(tables.TEAMS)


def add_corrupt_file(store, table):
    """Write a synthetic, invalid Parquet file alongside the table's data files."""
    Path(urlparse(store.paths[table.name][0]).path, "damaged.parquet").write_text(
        "damaged"
    )
