"""Test edge cases of the column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, current_timestamp, lit

from fieldhouse.functions import endpoints, json_text, lists, teams, times
from fieldhouse.model.feeds import FEEDS
from fieldhouse.model.tables import partition_by_tournament
from tests.support import assert_rows_equal


def assert_function_results(spark, function, schema, cases):
    """Check a column function against cases of the form ``(*arguments, expected_result)``."""
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert_rows_equal(
        input_df.withColumn("result", function(*map(col, input_df.columns))), cases
    )


def test_real_team_keys(spark):
    real = ["frc254", "frc0", "frc007", "frc9969", "frc10000", "frc2147483647"]
    placeholders = ["frc9970", "frc9985", "frc9999", "frc09999"]
    malformed = [None, "", "frc", "frc254B", "FRC1", "frc1\n", " frc1", "frc-1"]
    malformed += ["frc2147483648", "frc٣"]
    cases = [(key, True) for key in real] + [(key, False) for key in placeholders]
    assert_function_results(
        spark,
        teams.is_real_team,
        "key string",
        cases + [(key, None) for key in malformed],
    )


def test_alliance_seed_is_derived_from_name_or_position(spark):
    cases = [(None, 2, 2), ("Alliance 7", 2, 7), ("", 2, None), ("Newton", 1, None)]
    cases += [
        ("Alliance 4 ", 4, None),
        ("alliance 4", 4, None),
        ("Alliance 2147483648", 1, None),
    ]

    def get_seed(name, position):
        return teams.alliance_order(teams.alliance_name(name, position))

    assert_function_results(spark, get_seed, "name string, position int", cases)


def test_extracts_season_and_tournament_from_keys_without_regex(spark):
    cases = [("2024a_qm1", 2024, "2024a"), ("/event/1900b/matches", 1900, "1900b")]
    cases += [
        ("2099/a_b", 2099, "2099"),
        ("/teams/2024", 0, ""),
        ("/events/2024", 0, ""),
    ]
    cases += [("/event//event/2024a", 0, ""), ("/event/", 0, ""), (None, None, None)]
    invalid_year_keys = [
        "",
        "1899a",
        "2100a",
        "202",
        " 2024",
        "+2024",
        "20.0",
        "2e03",
        "٢٠٢٤a",
        "a2024",
    ]
    cases += [(key, 0, key) for key in invalid_year_keys]
    partitioning = partition_by_tournament("key")
    keys_df = spark.createDataFrame([case[:1] for case in cases], "key string")
    assert_rows_equal(
        keys_df.selectExpr(
            "key", f"{partitioning.value} season", f"{partitioning.tournament} own"
        ),
        cases,
    )
    assert "regexp" not in partitioning.value + partitioning.tournament


def test_array_membership_is_never_null(spark):
    cases = [
        ("a", None, False),
        ("a", [None], False),
        ("a", [None, "a"], True),
        ("a", [], False),
    ]
    assert_function_results(
        spark, lists.is_listed, "key string, keys array<string>", cases
    )


def test_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2024-3-5",
        "2024-03-05T00:00",
        " 2024-03-05",
        "0000-01-01",
    ]
    cases = [
        ("2024-02-29", date(2024, 2, 29)),
        *((text, None) for text in invalid_dates),
    ]
    assert_function_results(spark, times.iso_date, "text string", cases)


def test_converts_epoch_seconds_to_utc_timestamps(spark):
    timestamp = datetime(2023, 11, 14, 22, 13, 20, tzinfo=UTC)
    cases = [(1700000000, timestamp), (None, None), (2**62, None)]
    assert_function_results(spark, times.from_epoch, "seconds bigint", cases)


def test_local_dates_roll_over_at_local_midnight(spark):
    cases = [
        (
            datetime(2024, 3, 10, 7, 59, 59, tzinfo=UTC),
            "America/Los_Angeles",
            date(2024, 3, 9),
        ),
        (
            datetime(2024, 3, 10, 8, tzinfo=UTC),
            "America/Los_Angeles",
            date(2024, 3, 10),
        ),
        (
            datetime(2024, 3, 11, 7, tzinfo=UTC),
            "America/Los_Angeles",
            date(2024, 3, 11),
        ),
        (datetime(2024, 3, 10, tzinfo=UTC), None, date(2024, 3, 10)),
        (datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC), "", date(1969, 12, 31)),
    ]
    assert_function_results(
        spark, times.local_date, "instant timestamp, zone string", cases
    )
    midnight_cases = [case[::-1] for case in cases[1:4]]
    assert_function_results(
        spark, times.local_midnight, "day date, zone string", midnight_cases
    )


def test_unknown_time_zone_raises(spark):
    zones_df = spark.createDataFrame([("Mars/Olympus",)], "zone string")
    with pytest.raises(Exception, match="Mars/Olympus"):
        zones_df.select(times.local_date(current_timestamp(), col("zone"))).collect()


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_endpoint_build_and_parse_round_trip(spark, feed):
    path = endpoints.build_endpoint(feed, lit(2024))
    parsed_df = spark.range(1).select(
        endpoints.get_feed_name(path), endpoints.extract_endpoint_param(path)
    )
    assert tuple(parsed_df.first()) == (feed.name, "2024")


def test_json_is_compared_by_value(spark):
    cases = [
        ('{"a": 1, "b": [2.0]}', '{"b":[2],"a":1}', True),
        ('{"a": [1, 2]}', '{"a": [2, 1]}', False),
        (None, None, True),
        (None, "null", False),
        ("{", "{", True),
        ("{", "[", False),
    ]
    assert_function_results(
        spark, json_text.same_json, "one string, other string", cases
    )
