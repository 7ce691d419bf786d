"""Expected results for the store reports that are hard to express in SQL."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import batched
from statistics import fmean

import numpy as np

from tests.plain import rules
from tests.plain.feeds import parse_strict_json
from tests.plain.jobs import grouped
from tests.plain.loading import read_table

COLORS = ("red", "blue")


def read_stored_rows(folder, table):
    return list(read_table(folder, table).values())


def audit_foreign_keys(folder):
    for table, columns, parent in rules.FOREIGN_KEYS:
        keys = [
            tuple(row[name] for name in columns)
            for row in read_stored_rows(folder, table)
        ]
        has_parent = [
            key in read_table(folder, parent) for key in keys if None not in key
        ]
        yield table, ",".join(columns), parent, len(has_parent), has_parent.count(False)


def bootstrap_counts(folder):
    core_tables = ("teams", "comp_events", "comp_matches", "rankings", "alliances")
    for table in rules.PRIMARY_KEYS:
        timestamps = [row["updated_at"] for row in read_stored_rows(folder, table)]
        yield table, len(timestamps), max(
            timestamps, default=None
        ), table in core_tables and not timestamps


def play_order(match):
    level = {"qm": 0, "ef": 1, "qf": 2, "sf": 3, "f": 4}.get(match["comp_level"], 5)
    return level, match["set_number"], match["match_number"], match["key"]


def get_played_matches(folder):
    """Yield played matches in play order, with their event and per-side scores, teams and results."""
    sides = read_table(folder, "match_alliances")
    appearances = grouped(
        read_stored_rows(folder, "match_alliance_teams"), "match_key", "alliance_color"
    )
    for match in sorted(read_stored_rows(folder, "comp_matches"), key=play_order):
        keys = [(match["key"], color) for color in COLORS]
        if all(key in sides and sides[key]["score"] >= 0 for key in keys):
            red_result = {"red": 1, "blue": 0}.get(match["winning_alliance"], 0.5)
            yield match | {
                "event": read_table(folder, "comp_events")[match["event_key"],],
                "scores": [sides[key]["score"] for key in keys],
                "teams": [
                    [row["team_key"] for row in appearances[key]] for key in keys
                ],
                "results": [red_result, 1 - red_result],
            }


def _get_own_and_opponent_scores(match, side):
    return match["scores"][side], match["scores"][1 - side]


def _build_design_matrices(
    folder, group_column, get_targets=_get_own_and_opponent_scores
):
    sides_by_group = defaultdict(list)
    for match in get_played_matches(folder):
        for side, teams in enumerate(match["teams"]):
            if (
                teams
                and match["comp_level"] == "qm"
                and (scores := get_targets(match, side))
            ):
                sides_by_group[match["event"][group_column]].append((teams, scores))
    for group_key, sides in sides_by_group.items():
        teams = sorted({team for lineup, _ in sides for team in lineup})
        team_index = {team: index for index, team in enumerate(teams)}
        matrix = np.zeros((len(sides), len(teams)))
        for row, (lineup, _) in enumerate(sides):
            matrix[row, [team_index[team] for team in lineup]] = 1
        yield group_key, teams, matrix, np.array(
            [scores for _, scores in sides], dtype=float
        )


def event_power_ratings(folder, get_targets=_get_own_and_opponent_scores):
    for event, teams, matrix, scores in _build_design_matrices(
        folder, "key", get_targets
    ):
        ratings = np.linalg.solve(
            matrix.T @ matrix + 0.1 * np.eye(len(teams)), matrix.T @ scores
        )
        for team, n_sides, team_ratings in zip(
            teams, matrix.sum(axis=0), ratings.tolist(), strict=True
        ):
            yield event, team, int(n_sides), *team_ratings


def phase_power_ratings(folder):
    points_by_side = {side: points for _, side, points in _get_phase_points(folder)}
    return event_power_ratings(
        folder, lambda match, side: points_by_side.get((match["key"], COLORS[side]))
    )


def season_power_ratings(folder):
    for year, teams, matrix, scores in _build_design_matrices(folder, "year"):
        regularized_rhs = matrix.T @ scores[:, 0] + 5 * scores[:, 0].mean() / 3
        ratings = np.linalg.solve(
            matrix.T @ matrix + 5 * np.eye(len(teams)), regularized_rhs
        )
        for team, n_sides, rating in zip(
            teams, matrix.sum(axis=0), ratings.tolist(), strict=True
        ):
            yield year, team, int(n_sides), rating


def event_skill_ratings(folder):
    mu = defaultdict(lambda: 25.0)
    variance = defaultdict(lambda: (25 / 3) ** 2)
    n_matches = Counter()
    for match in get_played_matches(folder):
        sides = [
            [(match["event_key"], team) for team in teams] for teams in match["teams"]
        ]
        if all(sides) and not set(sides[0]) & set(sides[1]):
            means = [sum(mu[team] for team in side) for side in sides]
            variances = [sum(variance[team] for team in side) for side in sides]
            c = math.sqrt(sum(variances) + 2 * (25 / 6) ** 2)
            for i, side in enumerate(sides):
                p = 1 / (1 + math.exp((means[1 - i] - means[i]) / c))
                for team in side:
                    v = variance[team]
                    mu[team] += v * (match["results"][i] - p) / c
                    variance[team] *= max(
                        1 - v * variances[i] ** 0.5 * p * (1 - p) / c**3, 1e-4
                    )
                    n_matches[team] += 1
    return [
        (*team, n, mu[team], math.sqrt(variance[team])) for team, n in n_matches.items()
    ]


def career_skill_ratings(folder):
    matches_by_week = defaultdict(list)
    rating = defaultdict(lambda: 1500.0)
    history = defaultdict(list)
    for match in get_played_matches(folder):
        if all(match["teams"]):
            start = match["event"]["start_date"]
            matches_by_week[start - timedelta(days=start.weekday())].append(match)
    for week in sorted(matches_by_week):
        residuals = defaultdict(list)
        for match in matches_by_week[week]:
            mean_ratings = [
                fmean(rating[team] for team in teams) for teams in match["teams"]
            ]
            for side, teams in enumerate(match["teams"]):
                expected = 1 / (
                    1 + 10 ** ((mean_ratings[1 - side] - mean_ratings[side]) / 400)
                )
                for team in teams:
                    residuals[team].append(match["results"][side] - expected)
        for team, values in residuals.items():
            rating[team] += 200 * fmean(values)
            history[team].append(rating[team])
    return [
        (team, len(values), values[-1], max(values)) for team, values in history.items()
    ]


def season_team_components(folder):
    components = {}
    for event, entries in grouped(
        read_stored_rows(folder, "event_teams"), "event_key"
    ).items():
        year = read_table(folder, "comp_events")[event]["year"]
        nodes = [(year, entry["team_key"]) for entry in entries]
        merged = set(nodes).union(*(components.get(node, ()) for node in nodes))
        components |= dict.fromkeys(merged, merged)
    return [
        (*node, min(component)[1], len(component))
        for node, component in components.items()
    ]


def compute_hierarchy_stats(parents, weights):
    """Yield each node with its root, depth, descendant count and total subtree weight."""
    paths, subtree_weights = {}, defaultdict(list)
    for node in parents:
        path = paths[node] = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        for ancestor in path:
            subtree_weights[ancestor].append(weights[node])
    for node, path in paths.items():
        root_and_depth = (
            (None, None) if parents[path[-1]] in parents else (path[-1], len(path) - 1)
        )
        yield node, *root_and_depth, len(subtree_weights[node]) - 1, sum(
            subtree_weights[node]
        )


def event_family_roots(folder):
    parents = {
        event["key"]: event["parent_event_key"]
        for event in read_stored_rows(folder, "comp_events")
    }
    n_matches = Counter(
        match["event_key"] for match in read_stored_rows(folder, "comp_matches")
    )
    return compute_hierarchy_stats(parents, n_matches)


def get_breakdown_objects(folder):
    """Yield (season, side key, breakdown) for each score breakdown that is a JSON object."""
    for key, side in read_table(folder, "match_alliances").items():
        try:
            breakdown = parse_strict_json(side["score_breakdown"] or "")
        except ValueError:
            continue
        if isinstance(breakdown, dict):
            event_key = read_table(folder, "comp_matches")[key[:1]]["event_key"]
            yield read_table(folder, "comp_events")[event_key,]["year"], key, breakdown


def _flatten_json(value, path):
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _flatten_json(child, name if path is None else f"{path}.{name}")
    elif isinstance(value, list):
        for child in value:
            yield from _flatten_json(child, f"{path}[]")
    else:
        yield path, value


def breakdown_field_profile(folder):
    json_types = {
        str: "string",
        bool: "boolean",
        int: "number",
        float: "number",
        type(None): "null",
    }
    fields = defaultdict(list)
    for year, side, breakdown in get_breakdown_objects(folder):
        for path, value in _flatten_json(breakdown, None):
            fields[year, path, json_types[type(value)]].append((side, value))
    for field, occurrences in fields.items():
        sides, values = zip(*occurrences, strict=True)
        stats = [
            float(agg(values)) if field[2] == "number" else None
            for agg in (min, max, fmean)
        ]
        yield *field, len(values), len(set(sides)), *stats


def _get_phase_points(folder):
    for year, side, breakdown in get_breakdown_objects(folder):
        points = [
            breakdown.get(f"{phase}Points") for phase in ("auto", "teleop", "endgame")
        ]
        if all(type(value) in (int, float) for value in points):
            yield year, side, points


def phase_shares(folder):
    appearances = grouped(
        read_stored_rows(folder, "match_alliance_teams"), "match_key", "alliance_color"
    )
    totals = defaultdict(lambda: np.zeros(3))
    for year, side, points in _get_phase_points(folder):
        for appearance in appearances[side]:
            totals[year, appearance["team_key"]] += points
    return [
        (*key, *(by_phase / by_phase.sum()).tolist())
        for key, by_phase in totals.items()
        if by_phase.sum() > 0
    ]


def export_event_documents(folder):
    def group_by_parent(table, parent_columns, sort_columns):
        ordered = sorted(
            read_stored_rows(folder, table),
            key=lambda row: [row[name] for name in sort_columns],
        )
        return grouped(ordered, *parent_columns)

    def select_fields(row, *names):
        return {name: row[name] for name in names}

    def get_team_keys(rows):
        return [row["team_key"] for row in rows]

    rosters = group_by_parent("event_teams", ["event_key"], ["team_key"])
    rankings = group_by_parent("rankings", ["event_key"], ["rank", "team_key"])
    alliances = group_by_parent("alliances", ["event_key"], ["name"])
    picks = group_by_parent(
        "alliance_teams", ["event_key", "alliance_name"], ["pick_order", "team_key"]
    )
    sides = group_by_parent("match_alliances", ["match_key"], ["alliance_color"])
    appearances = group_by_parent(
        "match_alliance_teams", ["match_key", "alliance_color"], ["team_key"]
    )
    matches = grouped(
        sorted(read_stored_rows(folder, "comp_matches"), key=play_order), "event_key"
    )

    def build_sides(match):
        return [
            select_fields(side, "alliance_color", "score")
            | {
                "team_keys": get_team_keys(
                    appearances[match["key"], side["alliance_color"]]
                )
            }
            for side in sides[match["key"],]
        ]

    for key, event in read_table(folder, "comp_events").items():
        arrays = {
            "teams": get_team_keys(rosters[key]),
            "matches": [
                select_fields(match, "key", "winning_alliance")
                | {"sides": build_sides(match)}
                for match in matches[key]
            ],
            "rankings": [
                select_fields(ranking, "team_key", "rank") for ranking in rankings[key]
            ],
            "alliances": [
                select_fields(alliance, "name", "status")
                | {"picks": get_team_keys(picks[*key, alliance["name"]])}
                for alliance in alliances[key]
            ],
        }
        lineups = [
            side["team_keys"] for match in arrays["matches"] for side in match["sides"]
        ]
        yield {f"n_{name}": len(items) for name, items in arrays.items()} | {
            "event_key": event["key"],
            "year": event["year"],
            "n_appearances": sum(map(len, lineups)),
            "n_picks": sum(len(alliance["picks"]) for alliance in arrays["alliances"]),
            "document": json.dumps(
                select_fields(event, "key", "name", "year") | arrays
            ),
        }


def export_team_documents(folder):
    key_columns = ("event_key", "team_key")
    flag_columns = ("is_surrogate", "is_dq")
    appearances = grouped(
        read_stored_rows(folder, "match_alliance_teams"), *key_columns
    )
    picks = grouped(read_stored_rows(folder, "alliance_teams"), *key_columns)
    backups = {
        role: grouped(read_stored_rows(folder, "alliances"), "event_key", role)
        for role in ("backup_in", "backup_out")
    }

    def select_and_sort(rows, *names):
        ordered = sorted([row[name] for name in names] for row in rows)
        return [dict(zip(names, values, strict=True)) for values in ordered]

    def build_event_record(entry):
        return {
            "event_key": entry[0],
            "rank": read_table(folder, "rankings").get(entry, {}).get("rank"),
            "appearances": select_and_sort(
                appearances[entry], "match_key", "alliance_color", *flag_columns
            ),
            "picks": select_and_sort(picks[entry], "alliance_name", "pick_order"),
        } | {
            role: sorted(row["name"] for row in alliances[entry])
            for role, alliances in backups.items()
        }

    team_seasons = defaultdict(list)
    for entry in set(read_table(folder, "event_teams")).union(*backups.values()):
        event = read_table(folder, "comp_events")[entry[:1]]
        team_seasons[entry[1], event["year"]].append((event["start_date"], entry))
    for (team_key, year), entries in team_seasons.items():
        team = read_table(folder, "teams").get((team_key,))
        for page, page_entries in enumerate(
            batched(sorted(entries), 8) if team else (), 1
        ):
            events = [build_event_record(entry) for _, entry in page_entries]
            counts = {
                name: sum(len(e[name]) for e in events) for name in list(events[0])[2:]
            }
            document = {name: team[name] for name in ("key", "team_number", "nickname")}
            yield (
                *(
                    team_key,
                    year,
                    page,
                    ",".join(event["event_key"] for event in events),
                ),
                *(len(events), counts["appearances"], counts["picks"]),
                sum(event["rank"] is not None for event in events),
                counts["backup_in"] + counts["backup_out"],
                json.dumps(document | {"year": year, "page": page, "events": events}),
            )
