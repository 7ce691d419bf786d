"""Generate a small dataset with a high rate of edge cases.

All data is synthetic, including the deliberately malformed response bodies and score breakdowns.
"""

import json
import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

from tests.support import make_response, write_dataset, write_rows

LOG_START = datetime(2024, 2, 27, tzinfo=UTC)
LOG_END = datetime(2024, 3, 10, 3, tzinfo=UTC)

_TEAM_KEYS = [f"frc{number}" for number in (*range(1, 13), "007", 9969, 10000)]
_LATE_TEAM_KEYS = ["frc21", "frc22", "frc23"]
_EDGE_CASE_KEYS = [
    None,
    "frc9970",
    "frc9999",
    "frc2B",
    "FRC1",
    "frc1\n",
    " frc1",
    "frc2147483648",
    5,
]

# (key, start date, time zone, parent key). Four events are live at the end of the log; one is in
# progress but belongs to another season. The parent links form a long chain, a cycle with a
# tail, and a self-loop.
_EVENTS = [
    ("2019a", date(2019, 3, 3), None, None),
    ("2019b", date(2019, 3, 4), "", "2019a"),
    ("2019c", date(2019, 3, 4), "Asia/Kolkata", "2019b"),
    ("2022a", date(2022, 3, 1), "Australia/Sydney", "2019c"),
    ("2022b", date(2022, 3, 9), None, "2022a"),
    ("2023a", date(2023, 3, 1), "America/New_York", "2023b"),
    ("2023b", date(2023, 3, 1), None, "2023c"),
    ("2023c", date(2024, 3, 9), None, "2023a"),
    ("2024-B", date(2024, 2, 28), "Pacific/Honolulu", "2023a"),
    ("2024done", date(2024, 3, 3), "", "2024-B"),
    ("2024edge", date(2024, 3, 11), "America/Los_Angeles", "2024edge"),
    ("2024live1", date(2024, 3, 8), "America/Los_Angeles", None),
    ("2024live2", date(2024, 3, 11), None, None),
    ("2024live3", date(2024, 3, 6), "Pacific/Honolulu", None),
    ("2024live4", date(2024, 3, 9), "Europe/Istanbul", None),
]
_LATE_EVENTS = [
    ("2024new", date(2024, 3, 4), None, "2024done"),
    ("2024sub", LOG_END, "", "2024new"),
]

_BREAKDOWNS = [
    None,
    {},
    {"autoPoints": "3", "teleopPoints": 4, "endgamePoints": 5},
    {"autoPoints": 0, "teleopPoints": 0, "endgamePoints": 0, "AutoPoints": 1.5},
    {"shelf": {"top": 1, "none": None}, "shelf.top": 2, "": True, "näme `x`": "é\n"},
    {"perches": ["Low", None, "High"], "grid": [[1, 2], [], [3.5]], "empty": {"a": []}},
    {"a": [{"b": {"c": [{"d": {"e": [[{"f": 1}, {"f": -2}]]}}]}}], "score": 1},
    [1, 2],
    "text",
    '{"quoted": 1}',
    7,
]
_MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "null",
    " [ ] ",
    "[null]",
    "{}",
    '{"Error": "x"}',
    '{"rankings": null}',
    "<html>",
    "[1.5]",
    "12",
    "[] []",
    "['frc1']",
    "[NaN]",
]


def write_edge_case_dataset(data_dir, seed=0):
    generator = _DataGenerator(random.Random(seed))
    log, store = generator.log(), generator.store()
    deliveries = [
        {"seq": row["seq"], "arrived_at": row["fetched_at"] + timedelta(seconds=delay)}
        for row in log
        for delay in generator.some([-420, 0, 1, 419, 86_400], 0, 2)
    ]
    write_rows(
        f"{data_dir}/deliveries.parquet", deliveries, "seq bigint, arrived_at timestamp"
    )
    return write_dataset(data_dir, log, **store)


class _DataGenerator:
    def __init__(self, rng):
        self.chance = rng

    def one_of(self, *values):
        return self.chance.choice(values)

    def mostly(self, default, *edge_cases, rate=0.04):
        return self.one_of(*edge_cases) if self.chance.random() < rate else default

    def some(self, values, min_size, max_size):
        return self.chance.sample(
            list(values), min(self.chance.randint(min_size, max_size), len(values))
        )

    def breakdown(self):
        phases = ("autoPoints", "teleopPoints", "endgamePoints")
        default = {name: self.one_of(0, 10, 25.5) for name in self.some(phases, 3, 3)}
        return self.mostly(default, *_BREAKDOWNS, rate=0.5)

    def store(self):
        tables = defaultdict(list)
        for key in [*_TEAM_KEYS, "frc0", "team"]:
            number = int(key[3:]) if key[3:].isdigit() else -1
            details = {
                "city": self.one_of(None, "Oslo"),
                "website": self.one_of(None, "w"),
            }
            tables["teams"].append({"key": key, "team_number": number} | details)
        for key, year in (("2024n", 2024), ("2024S1", 1991), ("2019idle", 2019)):
            tables["event_districts"].append(
                {"key": key, "year": year, "display_name": key}
            )
        for key, start, timezone, parent_key in _EVENTS:
            divisions = [other[0] for other in _EVENTS if other[3] == key]
            event = {
                "key": key,
                "name": f"Cup {key}",
                "year": int(key[:4]),
                "start_date": start,
                "end_date": start + timedelta(days=2),
                "timezone": timezone,
                "parent_event_key": parent_key,
                "district_key": self.one_of(None, "2024n", "2024n", "2024S1"),
                "week": self.one_of(None, -1, 0, 1),
                "lat": self.one_of(None, 90.0, 90.5),
                "division_keys": self.one_of(
                    None, [None, *divisions, *divisions], ["2019a"]
                ),
            }
            tables["comp_events"].append(event)
            self._details(tables, key, datetime(*start.timetuple()[:3], tzinfo=UTC))
        for endpoint in self.some(self._endpoints(), 50, 50):
            tables["etags"].append(
                {"endpoint": endpoint, "etag": self.one_of("A", "B", "C", "")}
            )
        return tables

    def _details(self, tables, event_key, start):
        fixed_rosters = {
            "2019a": [],
            "2019b": ["frc10000"],
            "2022b": _TEAM_KEYS[8:],
            "2022a": _TEAM_KEYS[:8],
        }
        roster = fixed_rosters.get(
            event_key, ["frc1", *self.some(_TEAM_KEYS[1:-1], 5, 12)]
        )
        tables["event_teams"] += [
            {"event_key": event_key, "team_key": team} for team in roster
        ]
        for number in range(self.one_of(2, 6, 12)):
            scheduled_at = start + timedelta(hours=self.one_of(4, 9, 14, 20))
            delay = timedelta(seconds=self.one_of(-30, 0, 0, 45, 600))
            match = {
                "key": f"{event_key}_qm{number}",
                "event_key": event_key,
                "comp_level": self.mostly(
                    "qm", "ef", "qf", "sf", "f", "pm", "aa", rate=0.4
                ),
                "set_number": self.one_of(1, 2),
                "match_number": number // 2,
                "winning_alliance": self.mostly(
                    self.one_of("red", "blue"), "", "green", rate=0.3
                ),
                "time": self.mostly(scheduled_at, None, rate=0.1),
                "actual_time": self.mostly(scheduled_at + delay, None, rate=0.1),
            }
            tables["comp_matches"].append(match)
            colors = ["red", "blue"]
            for color in self.mostly(colors, [], ["red"], [*colors, "green"], rate=0.2):
                alliance_key = {"match_key": match["key"], "alliance_color": color}
                breakdown_json = self.mostly(
                    json.dumps(self.breakdown()), None, '{"a": 1} x', "{", rate=0.15
                )
                score = self.mostly(self.chance.randint(0, 90), -1, 0, rate=0.1)
                tables["match_alliances"].append(
                    alliance_key | {"score": score, "score_breakdown": breakdown_json}
                )
                for team in self.some(roster, self.mostly(2, 0, rate=0.3), 4):
                    flags = {
                        name: self.chance.random() < 0.2
                        for name in ("is_surrogate", "is_dq")
                    }
                    participant = {"team_key": team, "event_key": event_key}
                    if team == "frc1":
                        participant["event_key"] = self.mostly(
                            event_key, "2023a", rate=0.1
                        )
                    tables["match_alliance_teams"].append(
                        alliance_key | participant | flags
                    )
        for team in self.some(roster, 0, 14):
            record = {
                name: self.one_of(None, 0, 0, 0, 1)
                for name in ("wins", "losses", "ties")
            }
            ranking = {
                "rank": self.chance.randint(0, 4),
                "sort_orders": self.one_of(None, [], [1.0]),
            }
            tables["rankings"].append(
                {"event_key": event_key, "team_key": team} | ranking | record
            )
        for name in self.some(
            ["Alliance 1", "Alliance 1 ", "Alliance 2", "", " "], 0, 5
        ):
            alliance = {
                "event_key": event_key,
                "name": name,
                "alliance_order": self.one_of(None, 0, 1, 2),
                "backup_in": self.one_of(None, "frc3"),
                "backup_out": self.one_of(None, "team"),
                "status": self.one_of(None, "won", "Won", "eliminated"),
                "level": self.one_of(None, "f", "sf"),
                "wins": self.one_of(None, -1, 3),
            }
            tables["alliances"].append(alliance)
            for team in self.some(roster, 0, 3):
                pick = {
                    "alliance_name": name,
                    "team_key": team,
                    "pick_order": self.one_of(1, 3),
                }
                tables["alliance_teams"].append({"event_key": event_key} | pick)

    def _endpoints(self):
        keys = [event[0] for event in _EVENTS[3:] + _LATE_EVENTS] + ["2024nowhere"]
        feeds = ("teams/keys", "matches", "rankings", "alliances")
        return [
            *(f"/teams/{page}" for page in (0, 1, 2, 3, 4, 50)),
            *(f"/events/{year}" for year in (1991, 2021, 2023, 2024, 2025)),
            *(f"/event/{key}/{feed}" for key in keys for feed in feeds),
            *("/status", "/teams/1\n", "/event//matches", "/event/a/b/matches"),
        ]

    def log(self):
        endpoints = self._endpoints()
        weights = [
            3 if "live" in path or path == "/events/2024" else 1 for path in endpoints
        ]
        polled = self.chance.choices(endpoints, weights, k=1200)
        rows, seq = [], 0
        for index, endpoint in enumerate(polled):
            seq += self.one_of(1, 1, 2, 10**9)
            hours = index * 290 // len(polled) + self.mostly(0, 1, 30, rate=0.1)
            status = self.mostly(200, 304, None, 500, 404, rate=0.35)
            body = (
                self._body(endpoint) if status == 200 else self.one_of(None, "trouble")
            )
            etag = self.one_of(None, "", *"ABC")
            fetched_at = min(LOG_START + timedelta(hours=hours), LOG_END)
            rows += [
                make_response(seq, endpoint, body, etag, status, fetched_at)
            ] * self.mostly(1, 2, 3)
        self.chance.shuffle(rows)
        return rows

    def _body(self, endpoint):
        *_, resource, last_segment = ["", *endpoint.removesuffix("/keys").split("/")]
        if resource == "teams":
            entries = {"3": ["frc9970"]}.get(last_segment) or self.some(
                _TEAM_KEYS + _LATE_TEAM_KEYS, 2, 6
            )
            payload = [
                self._team(key) for key in entries + self.mostly([], entries[:1])
            ]
            return self.mostly(json.dumps(payload), "<html>", "{}", rate=0.1)
        if resource == "events":
            entries = self.some(_EVENTS[6:11] + _LATE_EVENTS, 1, 5)
            payload = [self._event(*event) for event in entries]
        elif last_segment == "matches":
            payload = [
                self._match(resource, number) for number in self.some(range(7), 1, 4)
            ]
        elif last_segment == "rankings":
            payload = self._standings()
        elif last_segment == "alliances":
            payload = [self._alliance() for _ in range(self.chance.randint(1, 3))]
        else:
            payload = self._team_keys(2, 5)
        text = json.dumps(
            payload, ensure_ascii=self.one_of(True, False), indent=self.one_of(None, 1)
        )
        return self.mostly(
            text, text[:-1], text + "]", text + ',"a":1', *_MALFORMED_BODIES, rate=0.15
        )

    def _team_keys(self, min_size, max_size):
        keys = self.some(_TEAM_KEYS + _LATE_TEAM_KEYS + ["frc404"], min_size, max_size)
        return [self.mostly(key, keys[0], *_EDGE_CASE_KEYS, rate=0.15) for key in keys]

    def _team(self, key):
        return {
            "key": key,
            "team_number": self.mostly(int(key[3:]), None, "7", 2**31, 0),
            "nickname": self.mostly("x", None, "", 'Ω "bots"', 12, rate=0.15),
            "name": "x",
            "city": self.one_of(None, "Oslo"),
            "rookie_year": self.mostly(None, 1991, 1992, rate=0.2),
            "motto": {"undeclared": [1]},
        }

    def _event(self, key, start, timezone, parent_key):
        district = {
            "key": self.one_of("2024n", "2024w"),
            "year": 2024,
            "abbreviation": "x",
        }
        district["display_name"] = self.mostly("North", "north", None, rate=0.1)
        return {
            "key": self.mostly(key, None, "2020cmptx", "2024new"),
            "name": self.mostly(
                f"Cup {key}", None, "Cup Cancelled", "cancelled", rate=0.15
            ),
            "event_code": "x",
            "event_type": self.mostly(1, None, -1, -2, 7, 99, 100, rate=0.1),
            "event_type_string": "x",
            "year": int(key[:4]),
            "start_date": self.mostly(
                f"{start:%Y-%m-%d}", "2024-02-30", "2024-3-5", "20240305"
            ),
            "end_date": f"{start + timedelta(days=self.one_of(2, 2, 4)):%Y-%m-%d}",
            "timezone": timezone,
            "lng": self.one_of(None, -180, 180.5),
            "parent_event_key": self.mostly(parent_key, None, "2024nowhere"),
            "district": self.one_of(None, district),
            "division_keys": self.one_of(None, [], ["a", None, "b"]),
        }

    def _match(self, event_key, number):
        def make_alliance():
            teams = self._team_keys(1, 3)
            alliance = {
                "score": self.mostly(self.one_of(-1, 10, 10, 20), None, 1.5, rate=0.01),
                "team_keys": self.mostly(teams, None),
                "surrogate_team_keys": self.one_of(None, [], [None], teams[:1]),
                "dq_team_keys": self.one_of(None, [None, teams[-1]]),
            }
            return self.mostly(alliance, None, rate=0.01)

        other_event = {"2024live1": "2024live2", "2024live2": "2024live1"}.get(
            event_key, event_key
        )
        other_event = other_event if "live" in event_key else "2023a"
        edge_case_keys = (
            None,
            f"{other_event}_qm1",
            f"{event_key}_qm1",
            f"{event_key}_xx1",
        )
        started_at = int(LOG_START.timestamp()) + 3600 * self.one_of(
            -500, 10, 100, 200, 280
        )
        return {
            "key": self.mostly(f"{event_key}_qm{number}", *edge_case_keys, rate=0.1),
            "event_key": self.mostly(
                event_key, None, other_event, other_event, "2024nowhere", rate=0.08
            ),
            "comp_level": self.mostly("qm", "pm"),
            "set_number": 1,
            "match_number": number,
            "winning_alliance": self.one_of(None, "", "red", "blue", "tie"),
            "actual_time": self.one_of(None, started_at, started_at),
            "predicted_time": self.mostly(started_at, None, 0, 10**18, rate=0.2),
            "post_result_time": self.one_of(None, started_at + 60),
            "alliances": self.mostly(
                {"red": make_alliance(), "blue": make_alliance()}, None, [], rate=0.02
            ),
            "score_breakdown": self.one_of(
                None, {"red": self.breakdown()}, {"blue": {"a": 1}}
            ),
        }

    def _standings(self):
        def make_labels():
            label = {
                "name": self.one_of(None, "Points"),
                "precision": self.one_of(None, -1, 2),
            }
            return self.one_of(
                None, [], [label], [None, label], [label, {"name": "Auto"}]
            )

        rankings = [
            {
                "team_key": team,
                "rank": self.mostly(self.one_of(1, 1, 2), None, 0, True),
                "matches_played": 3,
                "dq": self.one_of(None, 1),
                "record": self.one_of(None, {"wins": 2, "losses": -1}),
                "extra_stats": self.one_of(None, [], [4]),
                "sort_orders": self.mostly(
                    [2.5, None, 3], None, [None], ["1"], rate=0.1
                ),
            }
            for team in self._team_keys(0, 8)
        ]
        return {
            "rankings": rankings,
            "extra_stats_info": make_labels(),
            "sort_order_info": make_labels(),
        }

    def _alliance(self):
        status = {
            "status": self.one_of("won", "unknown"),
            "record": self.one_of(None, {"wins": 4}),
            "current_level_record": {"ties": self.one_of(-1, 0)},
            "double_elim_round": self.one_of(None, "Finals", "Round 6"),
            "advanced_to_round_robin_finals": self.mostly(
                None, True, False, 1, rate=0.1
            ),
        }
        names = (
            "",
            "North",
            "Alliance 2",
            "Alliance 1 ",
            "Alliance 0",
            "Alliance 99999999999",
        )
        backups = ({"in": "frc21"}, {"out": "frc9999"}, {"in": "frc2"})
        return {
            "name": self.mostly(None, *names, rate=0.4),
            "picks": self.mostly(self._team_keys(0, 4), None),
            "backup": self.mostly(None, *backups, rate=0.2),
            "status": self.one_of(None, status),
        }
