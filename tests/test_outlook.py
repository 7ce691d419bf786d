"""Test standings probabilities by enumerating every outcome of small tournaments."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from fieldhouse.analytics.outlook import standings_outlook
from tests.plain import store_reports
from tests.plain.loading import NOW
from tests.support import assert_rows_equal, write_dataset

COLORS = ("red", "blue")


def generate_schedule(event_key, n_teams, rng):
    """Generate eight played and nine unplayed matches.

    The last match has only one side, and a team may appear on both sides of a match.
    """
    tables = defaultdict(list)
    for number in range(17):
        key = f"{event_key}_qm{number}"
        is_played = number < 8
        winner = rng.choice([*COLORS, ""])
        common_fields = {"event_key": event_key, "comp_level": "qm" if number else "f"}
        tables["comp_matches"].append(
            common_fields | {"key": key, "winning_alliance": winner}
        )
        for color in COLORS[: 1 if number == 16 else 2]:
            side = {"match_key": key, "alliance_color": color}
            tables["match_alliances"].append(side | {"score": 5 if is_played else -1})
            for team in rng.sample(range(n_teams), 2):
                appearance = {
                    "team_key": f"frc{team}",
                    "is_surrogate": rng.random() < 0.1,
                }
                tables["match_alliance_teams"].append(common_fields | side | appearance)
    return tables


def enumerate_outcomes(event_key, tables, skills):
    current_wins, unplayed = Counter(), []
    for match in tables["comp_matches"][1:]:
        appearances = [
            row
            for row in tables["match_alliance_teams"]
            if row["match_key"] == match["key"]
        ]
        sides = [
            [row for row in appearances if row["alliance_color"] == color]
            for color in COLORS
        ]
        eligible_teams = [
            [row["team_key"] for row in side if not row["is_surrogate"]]
            for side in sides
        ]
        is_played = match in tables["comp_matches"][:8]
        for color, teams in zip(COLORS, eligible_teams, strict=True):
            current_wins.update(
                dict.fromkeys(
                    teams, int(is_played and match["winning_alliance"] == color)
                )
            )
        red, blue = (
            [skills[event_key, row["team_key"]] for row in side] for side in sides
        )
        stddev = math.sqrt(sum(sigma**2 for _, sigma in red + blue) + 2 * (25 / 6) ** 2)
        skill_diff = (
            sum(mu for mu, _ in red) - sum(mu for mu, _ in blue) if red and blue else 0
        )
        p_red_win = 1 / (1 + math.exp(-skill_diff / stddev))
        if not is_played:
            unplayed.append(
                list(zip([p_red_win, 1 - p_red_win], eligible_teams, strict=True))
            )
    expected_wins = Counter()
    p_first = Counter()
    p_top8 = Counter()
    for outcome in product(*unplayed):
        probability = math.prod(p for p, _ in outcome)
        final_wins = {
            team: n + sum(team in teams for _, teams in outcome)
            for team, n in current_wins.items()
        }
        for team, team_wins in final_wins.items():
            rank = 1 + sum(other_wins > team_wins for other_wins in final_wins.values())
            expected_wins[team] += probability * team_wins
            p_first[team] += probability * (rank == 1)
            p_top8[team] += probability * (rank <= 8)
    n_remaining = Counter(
        team for match in unplayed for _, teams in match for team in teams
    )
    return [
        (
            event_key,
            t,
            current_wins[t],
            n_remaining[t],
            expected_wins[t],
            p_first[t],
            p_top8[t],
        )
        for t in current_wins
    ]


def test_probabilities_match_exhaustive_enumeration(spark, tmp_path):
    rng = random.Random(0)
    team_counts = {"2024large": 14, "2024small": 5, "2023over": 5}
    schedules = {
        key: generate_schedule(key, n_teams, rng)
        for key, n_teams in team_counts.items()
    }
    active_fields = {"year": 2024, "start_date": NOW.date(), "end_date": NOW.date()}
    store_tables = {
        "comp_events": [
            {"key": key} | (active_fields if "2024" in key else {})
            for key in team_counts
        ]
    }
    for name in schedules["2024small"]:
        store_tables[name] = [
            row for tables in schedules.values() for row in tables[name]
        ]
    folder = write_dataset(tmp_path, **store_tables)
    skills = defaultdict(lambda: (25, 25 / 3))
    skills |= {
        tuple(row[:2]): row[3:] for row in store_reports.event_skill_ratings(folder)
    }
    expected = [
        row
        for key in list(team_counts)[:2]
        for row in enumerate_outcomes(key, schedules[key], skills)
    ]

    outlook_df = standings_outlook(spark, folder, NOW)
    assert_rows_equal(
        outlook_df.select(outlook_df.columns[:5]), [row[:5] for row in expected]
    )
    probabilities = {row[:2]: row[5:] for row in outlook_df.collect()}
    assert probabilities == {
        row[:2]: pytest.approx(row[5:], abs=0.02) for row in expected
    }
