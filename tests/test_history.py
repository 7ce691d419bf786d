"""Test history reports on small response logs with hand-computed expected results."""

from datetime import timedelta

from fieldhouse.analytics import history, polling
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_rows_equal,
    make_response,
    write_dataset,
)

MATCHES = "/event/2024a/matches"
RANKINGS = "/event/2024a/rankings"


def at_minute(minute):
    return DEFAULT_TIMESTAMP + timedelta(minutes=minute)


def make_match(red_score, blue_score, key="m", **extra_fields):
    sides = {
        "red": {"score": red_score, "team_keys": ["frc1"]},
        "blue": {"score": blue_score},
    }
    return {"key": key, "alliances": sides} | extra_fields


def make_rankings_response(seq, *ranks):
    rankings = [{"team_key": "frc1", "rank": rank} for rank in ranks]
    return make_response(
        seq, RANKINGS, {"rankings": rankings}, fetched_at=at_minute(seq)
    )


def test_score_corrections_ignore_duplicate_and_unplayed_matches(spark, tmp_path):
    versions = [
        [make_match(10, 20)],
        [make_match(-1, -1), make_match(99, 99)],
        [make_match(30, 20, winning_alliance="red")],
        [make_match(10, 20, winning_alliance="red")],
    ]
    log = [
        make_response(seq, MATCHES, body) for seq, body in enumerate(versions, 1)
    ] * 2
    expected = [("m", 3, 1, 10, 20, 30, 20, True), ("m", 4, 3, 30, 20, 10, 20, False)]
    assert_rows_equal(
        history.score_corrections(spark, write_dataset(tmp_path, log)), expected
    )


def test_rank_is_valid_until_a_different_rank_is_published(spark, tmp_path):
    versions = [[5], [], [None, 5, 9], [2], [5]]
    log = [make_rankings_response(seq, *ranks) for seq, ranks in enumerate(versions, 1)]
    periods_df = history.ranking_history(spark, write_dataset(tmp_path, log))
    expected = [(1, 5, 4, 2), (4, 2, 5, 1), (5, 5, None, 1)]
    assert_rows_equal(
        periods_df.select("from_seq", "rank", "to_seq", "n_sightings"), expected
    )


def test_uses_latest_rank_as_of_match_start(spark, tmp_path):
    start_minutes = {"before": 0, "at": 1, "between": 2, "after": 9}
    matches = [
        make_match(0, 0, key, actual_time=int(at_minute(start).timestamp()))
        for key, start in start_minutes.items()
    ]
    log = [
        make_rankings_response(1, 5),
        make_rankings_response(3, 2),
        make_response(4, MATCHES, matches),
    ]
    ranks_df = history.rank_at_match_time(spark, write_dataset(tmp_path, log))
    assert_rows_equal(
        ranks_df.select("match_key", "rank"),
        zip(start_minutes, [None, 5, 5, 2], strict=True),
    )


def test_outage_requires_three_consecutive_failures_after_deduplication(
    spark, tmp_path
):
    statuses = [500, 500, 304, None, 503, 404, 200, None, None, None]
    log = [
        make_response(seq, MATCHES, None, status=status, fetched_at=at_minute(seq))
        for seq, status in enumerate(statuses)
    ]
    outages_df = polling.endpoint_outages(spark, write_dataset(tmp_path, log * 2)).drop(
        "endpoint"
    )
    assert_rows_equal(
        outages_df,
        [(3, 5, 3, 1, at_minute(3), at_minute(6)), (7, 9, 3, 3, at_minute(7), None)],
    )
