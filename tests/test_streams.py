"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldhouse.model.feeds import LOG_SCHEMA
from fieldhouse.model.tables import ROSTERS, STORE_TABLES
from fieldhouse.plans.ledger import read_rejections, read_current_entries
from fieldhouse.sources.log import stream_log
from fieldhouse.sources.store import Store
from fieldhouse.statements import load_report_sql
from fieldhouse.streaming import live, monitors, scores
from tests.plain import log_reports
from tests.plain.loading import NOW, ReferenceStore, read_log
from tests.support import (
    assert_rows_equal,
    assert_store_equal,
    make_response,
    run_sql,
    write_dataset,
    write_rows,
)


@pytest.fixture
def deliveries(awkward):
    """Return the response log's rows, which are in random order and include duplicates."""
    return pq.read_table(f"{awkward}/responses.parquet").to_pylist()


@pytest.fixture
def feed_stream(spark, tmp_path, monkeypatch, any_key_may_be_hot):
    """Return a function that processes batches one at a time, restarting the query for each.

    The second batch fails after the store commit but before Spark records it in the checkpoint,
    so it is replayed.
    """
    log_dir = str(tmp_path / "log")
    output_dir = str(tmp_path / "output")
    original_commit = Store.commit

    def commit_and_fail(store, *args):
        original_commit(store, *args)
        raise ConnectionError("lost after the commit")

    def run_batches(start_query, batches):
        for batch_index, batch in enumerate(batches):
            write_rows(Path(log_dir, f"{batch_index}.parquet"), batch, LOG_SCHEMA)
            if batch_index == 1:
                with monkeypatch.context() as patched:
                    patched.setattr(Store, "commit", commit_and_fail)
                    with pytest.raises(
                        StreamingQueryException, match="lost after the commit"
                    ):
                        start_query(
                            stream_log(spark, log_dir), output_dir
                        ).awaitTermination()
            start_query(stream_log(spark, log_dir), output_dir).awaitTermination()
        return Store.open(spark, output_dir)

    return run_batches


def split_into_thirds(rows):
    return [rows[0::3], rows[1::3], rows[2::3]]


def test_changes(awkward, deliveries, feed_stream):
    non_200_rows = [row for row in deliveries if row["status"] != 200]
    store = feed_stream(
        monitors.start_changes, [*split_into_thirds(deliveries), non_200_rows]
    )
    expected = run_sql(awkward, load_report_sql(monitors.stream_changes))
    assert_rows_equal(store.read(monitors.CHANGES).drop("fetched_at"), expected)


def test_poll_health(awkward, deliveries, feed_stream):
    store = feed_stream(monitors.start_poll_health, split_into_thirds(deliveries))
    expected = run_sql(awkward, load_report_sql(monitors.stream_poll_health))
    assert_rows_equal(store.read(monitors.POLL_HEALTH), expected)


def test_scoreboard(awkward, deliveries, feed_stream):
    store = feed_stream(scores.start_scoreboard, split_into_thirds(deliveries))
    assert_rows_equal(
        store.read(scores.SCOREBOARD), log_reports.stream_scoreboard(awkward)
    )


def test_team_records(awkward, deliveries, feed_stream):
    store = feed_stream(scores.start_team_records, split_into_thirds(deliveries))
    assert_rows_equal(
        store.read(scores.TEAM_RECORDS), log_reports.stream_team_records(awkward)
    )


def test_roster_waits(spark, awkward, deliveries, feed_stream):
    start_query = partial(
        scores.start_roster_waits, rosters=Store.open(spark, awkward).read(ROSTERS)
    )
    store = feed_stream(start_query, split_into_thirds(deliveries))
    assert_rows_equal(
        store.read(scores.ROSTER_WAITS), log_reports.stream_roster_wait(awkward)
    )


@pytest.mark.parametrize("first_late", [0, 750])
def test_live_load(spark, awkward, deliveries, feed_stream, first_late):
    """Check that a live load with late-arriving data matches the reference store.

    The second batch is in order; the third has late rows for two of the four live events. One of
    those two shares matches with an event that has no late rows. The late rows start either before
    all restore points or after the first one.
    """
    sorted_rows = sorted(deliveries, key=lambda row: row["seq"])
    late_rows = [
        row
        for row in sorted_rows[first_late::2]
        if re.search("live[13]", row["endpoint"])
    ]
    on_time_rows = [row for row in sorted_rows if row not in late_rows]
    batches = [
        on_time_rows[:500],
        on_time_rows[490:900],
        on_time_rows[900:] + late_rows,
    ]
    options = {"store_dir": awkward, "clock": lambda: NOW, "responses_per_point": 8}
    start_query = partial(live.start_live_load, **options)
    store = Store.for_writing(spark, feed_stream(start_query, batches).folder, awkward)

    reference = ReferenceStore(awkward).stream(read_log(awkward))
    if first_late:
        # Ignore updated_at: if one batch changes a value and the next reverts it, the restore
        # point retains the updated timestamp.
        for table in STORE_TABLES:
            assert_rows_equal(
                store.read(table).drop("updated_at"), reference.rows(table.name)
            )
    else:
        assert_store_equal(store, reference)
    rejected = [
        (seq, entry["reason"])
        for seq, entry in reference.report.items()
        if entry["reason"]
    ]
    assert_rows_equal(read_rejections(store).select("seq", "reason"), rejected)


def test_late_response_replays_from_latest_preceding_restore_point(spark, tmp_path):
    def make_matches_response(seq):
        alliance = {"score": seq, "team_keys": ["frc1", "frc2", "frc3"]}
        match = {
            "event_key": "2024a",
            "comp_level": "qm",
            "set_number": 1,
            "match_number": 1,
        }
        match |= {"alliances": {"red": alliance, "blue": alliance}}
        body = [match | {"key": f"2024a_qm{number}"} for number in (0, seq)]
        return make_response(seq, "/event/2024a/matches", body, etag=str(seq))

    def make_roster_response(seq, team_key):
        return make_response(seq, "/event/2024a/teams/keys", [team_key])

    batches = [
        [
            make_roster_response(1, "frc1"),
            make_matches_response(10),
            make_matches_response(20),
        ],
        [make_matches_response(seq) for seq in (30, 40, 50, 60)],
        [make_roster_response(55, "frc2")],
        [make_roster_response(57, "frc3")],
    ]
    event = {
        "key": "2024a",
        "year": 2024,
        "start_date": NOW.date(),
        "end_date": NOW.date(),
    }
    teams = [{"key": f"frc{number}"} for number in (1, 2, 3)]
    source_dir = write_dataset(
        tmp_path / "given", sum(batches, []), comp_events=[event], teams=teams
    )
    options = {"store_dir": source_dir, "clock": lambda: NOW, "responses_per_point": 3}
    for batch_index, batch in enumerate(batches):
        write_rows(tmp_path / "log" / f"{batch_index}.parquet", batch, LOG_SCHEMA)
        log_df = stream_log(spark, f"{tmp_path}/log")
        live.start_live_load(log_df, f"{tmp_path}/output", **options).awaitTermination()

    store = Store.for_writing(spark, f"{tmp_path}/output", source_dir)
    assert_store_equal(store, ReferenceStore(source_dir).stream(read_log(source_dir)))
    # The first late response triggers a replay from seq 20 and creates a restore point at seq 50,
    # where the second replay starts.
    expected_revisions = {1: 0, 10: 0, 20: 0, 30: 1, 40: 1, 50: 1, 55: 1, 57: 0, 60: 2}
    assert_rows_equal(
        read_current_entries(store).select("seq", "revision"),
        expected_revisions.items(),
    )


def test_running_stream_processes_new_files_as_they_arrive(
    spark, awkward, deliveries, tmp_path
):
    log_dir = tmp_path / "log"
    output_dir = str(tmp_path / "output")
    log_dir.mkdir()
    query = scores.start_scoreboard(
        stream_log(spark, str(log_dir)), output_dir, every_seconds=1
    )
    try:
        for batch_index, batch in enumerate([deliveries[::2], deliveries[1::2]]):
            write_rows(log_dir / ".unfinished", batch, LOG_SCHEMA)
            (log_dir / ".unfinished").rename(log_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    scoreboard_df = Store.open(spark, output_dir).read(scores.SCOREBOARD)
    assert_rows_equal(scoreboard_df, log_reports.stream_scoreboard(awkward))
