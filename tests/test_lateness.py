"""Test that incremental refreshes match a single full load, however the log is batched."""

import random
from datetime import timedelta

import pytest

from fieldhouse.model.feeds import MATCH_FEED, TEAM_FEED
from fieldhouse.model.tables import ETAGS, TEAMS
from fieldhouse.operators.normalize import tables_of
from fieldhouse.plans.ledger import read_rejections, read_current_entries
from fieldhouse.plans.refresh import refresh
from fieldhouse.sources.log import open_log
from tests.plain.loading import NOW
from tests.support import assert_rows_equal, make_response, write_dataset

LINEAGE_COLUMNS = ["source_seq", "source_endpoint", "first_seq", "n_responses"]


def page(city, *numbers):
    common_fields = {"nickname": "x", "name": "x", "city": city}
    return [
        {"key": f"frc{number}", "team_number": number} | common_fields
        for number in numbers
    ]


def match_list(label, *numbers):
    side = {
        "score": len(label),
        "team_keys": ["frc1"],
        "dq_team_keys": ["frc1"][: len(label) % 2],
    }
    match = {
        "event_key": "2023a",
        "comp_level": label,
        "set_number": 1,
        "match_number": 1,
    }
    return [
        match | {"key": f"m{n}", "alliances": {"red": side, "blue": side}}
        for n in numbers
    ]


def load_incrementally(spark, folder, store_name, batches, feed=TEAM_FEED):
    """Run one refresh per batch of sequence numbers, using all responses received so far."""
    log_df = open_log(spark, folder)
    received_seqs = []
    for minutes, batch in enumerate(batches):
        received_seqs += batch
        refresh_args = (
            folder,
            f"{folder}/{store_name}",
            NOW + timedelta(minutes=minutes),
        )
        store = refresh(
            log_df.filter(log_df.seq.isin(received_seqs)), *refresh_args, feeds=[feed]
        )
    return store


def assert_matches_single_load(incremental_store, full_load_store, feed=TEAM_FEED):
    for table in tables_of(feed):
        columns = [*table.columns, *LINEAGE_COLUMNS]
        assert_rows_equal(
            incremental_store.scan(table).select(columns),
            full_load_store.scan(table).select(columns).collect(),
        )
    for read_view in (
        lambda store: store.read(ETAGS).select(ETAGS.columns),
        lambda store: read_current_entries(store).select("seq", "outcome", "reason"),
        lambda store: read_rejections(store).select("seq", "reason", "body"),
    ):
        assert_rows_equal(
            read_view(incremental_store), read_view(full_load_store).collect()
        )


def test_highest_loaded_seq_takes_precedence_across_endpoints(spark, tmp_path):
    log = [
        # A late response contains a team already loaded from a newer response for another page.
        make_response(1, "/teams/0", page("old", 1)),
        make_response(2, "/teams/1", page("new", 1)),
        # A late response has the same ETag as the previous one and is skipped.
        make_response(3, "/teams/2", page("tagged", 2), etag="A"),
        make_response(4, "/teams/2", page("skipped", 2, 3), etag="A"),
        make_response(5, "/teams/2", page("last", 4), etag="B"),
        # A late response (6) makes a loaded one (8) a duplicate, so seq 7 takes precedence.
        make_response(6, "/teams/3", page("repeated", 5), etag="C"),
        make_response(7, "/teams/4", page("between", 5)),
        make_response(8, "/teams/3", page("repeated", 5), etag="C"),
    ]
    folder = write_dataset(tmp_path, log)
    store = load_incrementally(spark, folder, "in turn", [[2, 3, 5, 7, 8], [1, 4, 6]])
    expected = [(1, "new", 2), (2, "tagged", 3), (4, "last", 5), (5, "between", 7)]
    assert_rows_equal(
        store.scan(TEAMS).select("team_number", "city", "source_seq"), expected
    )
    assert_rows_equal(
        read_current_entries(store).filter("is_late").select("seq"), zip([4, 6])
    )


@pytest.mark.parametrize(
    ("seed", "feed", "owners", "listing"),
    [
        (0, TEAM_FEED, "0123", page),
        (1, MATCH_FEED, ["2023a", "2023b", "2023c"], match_list),
    ],
)
def test_random_batches_match_single_load(spark, tmp_path, seed, feed, owners, listing):
    rng, versions, log = random.Random(seed), {}, []
    for seq in range(150):
        endpoint = feed.template.format(rng.choice(owners))
        etag = rng.choice([None, "", *(f"{seq // 25}{tag}" for tag in "AAAAB")])
        random_body = listing(
            "v" * (seq + 1), *rng.sample(range(seq // 4, seq // 4 + 8), 3)
        )
        body = versions.setdefault((endpoint, etag or seq), random_body)
        # Deliberately replace some bodies with truncated JSON.
        log.append(
            make_response(seq, endpoint, body if rng.random() < 0.9 else "[{", etag)
        )
    rosters = [{"event_key": key, "team_key": "frc1"} for key in owners]
    events = [{"key": key} for key in owners]
    folder = write_dataset(tmp_path, log, comp_events=events, event_teams=rosters)
    arrival_order = rng.sample(range(len(log)), len(log))
    incremental_store = load_incrementally(
        spark, folder, "in turn", [arrival_order[n::3] for n in range(3)], feed
    )
    assert {
        row.effect
        for row in read_current_entries(incremental_store)
        .filter("revision > 0")
        .collect()
    } == {-1, 0, 1}
    assert_matches_single_load(
        incremental_store,
        load_incrementally(spark, folder, "at once", [arrival_order], feed),
        feed,
    )


def test_etag_is_not_restored_when_its_body_is_missing_from_log(spark, tmp_path):
    log = [
        make_response(1, "/teams/0", page("first", 1), etag="A"),
        make_response(2, "/teams/0", page("late", 1), etag="B"),
        make_response(3, "/teams/0", page("first", 1), etag="A"),
    ]
    folder = write_dataset(tmp_path, log)
    for days, predicate in enumerate(["seq <> 2", "seq = 2"]):
        batch_df = open_log(spark, folder).filter(predicate)
        store = refresh(
            batch_df, folder, folder, NOW + timedelta(days=days), feeds=[TEAM_FEED]
        )
    assert_rows_equal(store.read(TEAMS).select("city"), [("late",)])
    assert_rows_equal(store.read(ETAGS).select("etag"), [("B",)])
