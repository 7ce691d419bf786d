"""Test that change detection only compares rows that a refresh may have updated."""

import pytest

from fieldhouse.model.tables import TEAMS
from fieldhouse.plans.refresh import find_changed_rows
from fieldhouse.plans.repair import patch_table
from fieldhouse.sources.store import Store
from tests.plain.loading import NOW
from tests.support import assert_rows_equal, make_response, write_dataset

LISTED_CITIES = {1: "Oslo", 2: "Riga", 3: None, 4: "Oslo", 5: "Bern"}


def team(number, city):
    names = {"name": "x", "nickname": "x"}
    return {"key": f"frc{number}", "team_number": number, "city": city, **names}


@pytest.fixture
def four_teams(tmp_path):
    """Write four teams, two of which already have the refresh timestamp, like newly inserted rows."""
    stored_teams = [team(number, "Oslo") for number in (1, 2)]
    stored_teams += [
        team(number, "Oslo") | {"created_at": NOW, "updated_at": NOW}
        for number in (3, 4)
    ]
    response = make_response(
        1, "/teams/0", [team(*item) for item in LISTED_CITIES.items()]
    )
    return write_dataset(tmp_path / "given", [response], teams=stored_teams)


def test_inserted_rows_are_not_looked_up(spark, four_teams, tmp_path, monkeypatch):
    before = Store.open(spark, four_teams)
    after = Store.for_writing(spark, f"{tmp_path}/output", source=four_teams)
    cities = [(f"frc{number}", city) for number, city in LISTED_CITIES.items()]
    patch_table(
        after, TEAMS, spark.createDataFrame(cities, "key string, city string"), NOW
    )
    original_look_up = Store.look_up
    requested_keys = []

    def spy_look_up(store, table, keys):
        requested_keys.extend(row.key for row in keys.collect())
        return original_look_up(store, table, keys)

    monkeypatch.setattr(Store, "look_up", spy_look_up)
    assert_rows_equal(
        find_changed_rows(before, after, TEAMS, NOW).select("key", "outcome"),
        [("frc2", "updated"), ("frc3", "updated"), ("frc5", "inserted")],
    )
    assert sorted(requested_keys) == ["frc2", "frc3", "frc4"]
