"""Primary keys, required columns, foreign keys, bounds and patterns for the twelve tables."""

import math
import re

PRIMARY_KEYS = {
    "teams": ["key"],
    "event_districts": ["key"],
    "comp_events": ["key"],
    "event_teams": ["event_key", "team_key"],
    "comp_matches": ["key"],
    "match_alliances": ["match_key", "alliance_color"],
    "match_alliance_teams": ["match_key", "alliance_color", "team_key"],
    "ranking_event_infos": ["event_key"],
    "rankings": ["event_key", "team_key"],
    "alliances": ["event_key", "name"],
    "alliance_teams": ["event_key", "alliance_name", "team_key"],
    "etags": ["endpoint"],
}

_REQUIRED_COLUMNS = {
    "teams": "team_number nickname name",
    "event_districts": "year abbreviation display_name",
    "comp_events": "name event_code event_type event_type_string year start_date end_date",
    "comp_matches": "event_key comp_level set_number match_number winning_alliance",
    "match_alliances": "score",
    "match_alliance_teams": "event_key is_surrogate is_dq",
    "rankings": "rank matches_played dq",
    "alliance_teams": "pick_order",
}

FOREIGN_KEYS = [
    ("comp_events", ["district_key"], "event_districts"),
    ("comp_events", ["parent_event_key"], "comp_events"),
    ("event_teams", ["event_key"], "comp_events"),
    ("comp_matches", ["event_key"], "comp_events"),
    ("ranking_event_infos", ["event_key"], "comp_events"),
    ("alliances", ["event_key"], "comp_events"),
    ("event_teams", ["team_key"], "teams"),
    ("alliances", ["backup_in"], "teams"),
    ("alliances", ["backup_out"], "teams"),
    ("match_alliances", ["match_key"], "comp_matches"),
    ("match_alliance_teams", ["match_key", "alliance_color"], "match_alliances"),
    ("alliance_teams", ["event_key", "alliance_name"], "alliances"),
    ("match_alliance_teams", ["event_key", "team_key"], "event_teams"),
    ("rankings", ["event_key", "team_key"], "event_teams"),
    ("alliance_teams", ["event_key", "team_key"], "event_teams"),
]

_BOUNDS = {
    "rookie_year|year": (1992, math.inf),
    "lat": (-90, 90),
    "lng": (-180, 180),
    "team_number|set_number|match_number|rank|pick_order|alliance_order": (1, math.inf),
    "round_robin_rank": (1, math.inf),
    "event_type|week|playoff_type|matches_played|dq|precision": (0, math.inf),
    "(current_level_)?(wins|losses|ties)": (0, math.inf),
}

_PATTERNS = {
    r"teams\.key|.*\.(team_key|backup_in|backup_out)": r"frc\d+",
    r"event_districts\.key|.*\.district_key": r"\d{4}[a-z]+",
    r"comp_events\.key|.*\.(parent_)?event_key": r"\d{4}[a-z0-9]+",
    r"comp_matches\.key|.*\.match_key": r"\d{4}[a-z0-9]+_(qm\d+|(ef|qf|sf|f)\d*m\d+)",
    r".*\.(comp_)?level": "qm|ef|qf|sf|f",
    r".*\.alliance_color": "red|blue",
    r".*\.winning_alliance": "red|blue|",
    r"alliances\.status": "eliminated|playing|won",
    r".*\.double_elim_round": "Finals|Round [1-5]",
}


def get_primary_key(table, row):
    return tuple(row[column] for column in PRIMARY_KEYS[table])


def find_missing_columns(table, row):
    return [
        column
        for column in PRIMARY_KEYS[table] + _REQUIRED_COLUMNS.get(table, "").split()
        if row[column] is None
    ]


def get_parent_references(table, row):
    for child, columns, parent in FOREIGN_KEYS:
        if child == table and None not in (
            key := tuple(row[column] for column in columns)
        ):
            yield columns, parent, key


def find_bounds_violations(row):
    labels = (row.get("extra_stats_info") or []) + (row.get("sort_order_info") or [])
    precisions = [("precision", label["precision"]) for label in labels if label]
    for column, value in [*row.items(), *precisions]:
        if isinstance(value, int | float):
            for column_pattern, (min_value, max_value) in _BOUNDS.items():
                if not min_value <= value <= max_value and re.fullmatch(
                    column_pattern, column
                ):
                    yield column, value


def find_pattern_violations(table, row):
    for column, value in row.items():
        if isinstance(value, str):
            for column_pattern, value_pattern in _PATTERNS.items():
                rule_applies = re.fullmatch(column_pattern, f"{table}.{column}")
                if rule_applies and not re.fullmatch(value_pattern, value, re.ASCII):
                    yield column, value
