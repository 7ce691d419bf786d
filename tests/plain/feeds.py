"""Validate individual response bodies and flatten them into table rows."""

import json
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property


def _members(strings="", integers="", **other_fields):
    return (
        dict.fromkeys(strings.split(), "text")
        | dict.fromkeys(integers.split(), "int")
        | other_fields
    )


TIMESTAMP_FIELDS = ("time", "actual_time", "predicted_time", "post_result_time")
_RECORD_SCHEMA = _members(integers="wins losses ties")
_LABEL_SCHEMA = _members("name", "precision")
_MATCH_ALLIANCE_SCHEMA = _members(
    integers="score",
    team_keys=["text"],
    surrogate_team_keys=["text"],
    dq_team_keys=["text"],
)
_TEAM_SCHEMA = _members(
    "key nickname name school_name city state_prov country postal_code website",
    "team_number rookie_year",
)
_EVENT_SCHEMA = _members(
    "key parent_event_key name event_code event_type_string start_date end_date short_name city"
    " state_prov country postal_code address location_name timezone website gmaps_place_id"
    " gmaps_url first_event_id first_event_code playoff_type_string",
    "event_type year week playoff_type",
    lat="double",
    lng="double",
    division_keys=["text"],
    district=_members("key abbreviation display_name", "year"),
)
_MATCH_SCHEMA = _members(
    "key event_key comp_level winning_alliance",
    "set_number match_number",
    **dict.fromkeys(TIMESTAMP_FIELDS, "bigint"),
    alliances={"red": _MATCH_ALLIANCE_SCHEMA, "blue": _MATCH_ALLIANCE_SCHEMA},
    score_breakdown={"red": "any", "blue": "any"},
)
_RANKING_SCHEMA = _members(
    "team_key",
    "rank matches_played dq",
    qual_average="double",
    record=_RECORD_SCHEMA,
    extra_stats=["double"],
    sort_orders=["double"],
)
_STATUS_SCHEMA = _members(
    "status level double_elim_round",
    "playoff_type round_robin_rank",
    record=_RECORD_SCHEMA,
    current_level_record=_RECORD_SCHEMA,
    playoff_average="double",
    advanced_to_round_robin_finals="boolean",
)
FEED_SCHEMAS = {
    "teams": [_TEAM_SCHEMA],
    "events": [_EVENT_SCHEMA],
    "event_teams": ["text"],
    "matches": [_MATCH_SCHEMA],
    "rankings": {
        "rankings": [_RANKING_SCHEMA],
        "extra_stats_info": [_LABEL_SCHEMA],
        "sort_order_info": [_LABEL_SCHEMA],
    },
    "alliances": [
        _members(
            "name", picks=["text"], backup=_members("in out"), status=_STATUS_SCHEMA
        )
    ],
}
ENDPOINT_PATTERNS = {
    "teams": "/teams/([0-9]+)",
    "events": "/events/([0-9]+)",
    "event_teams": "/event/([^/]+)/teams/keys",
    "matches": "/event/([^/]+)/matches",
    "rankings": "/event/([^/]+)/rankings",
    "alliances": "/event/([^/]+)/alliances",
}


def conform_to_schema(value, schema):
    """Return the value with exactly the schema's fields. Raise TypeError on a type mismatch."""
    value_type = type(value)
    if value is None or schema == "any":
        return value
    if schema == "text":
        return value if value_type is str else json.dumps(value, separators=(",", ":"))
    if value_type is list and type(schema) is list:
        return [conform_to_schema(element, schema[0]) for element in value]
    if value_type is dict and type(schema) is dict:
        return {
            name: conform_to_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        }
    if value_type in (int, float) and schema == "double":
        return float(value)
    limit = {"int": 2**31, "bigint": 2**63}.get(str(schema), 0)
    if (value_type is int and -limit <= value < limit) or (
        value_type is bool and schema == "boolean"
    ):
        return value
    raise TypeError(f"{value!r} is no {schema}")


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def get_nested(value, *path):
    for name in path:
        value = value and value.get(name)
    return value


def parse_prefixed_int(prefix, text):
    regex_match = re.fullmatch(f"{prefix}([0-9]+)", text or "")
    return int(regex_match[1]) if regex_match and int(regex_match[1]) < 2**31 else None


def is_real(team_key):
    team_number = parse_prefixed_int("frc", team_key)
    return team_number is not None and not 9970 <= team_number <= 9999


@dataclass
class Response:
    endpoint: str
    seq: int
    fetched_at: datetime
    status: int | None
    etag: str | None
    body: str | None

    def __post_init__(self):
        self.feed, self.requested, self.value, self.verdict = "other", None, None, None
        for feed, pattern in ENDPOINT_PATTERNS.items():
            if regex_match := re.fullmatch(pattern, self.endpoint):
                self.feed, self.requested = feed, regex_match[1]
        if self.status == 200 and self.feed != "other":
            self.verdict = self._judge()
        self.sound = self.verdict in ("ok", "empty")

    def _judge(self):
        if not (self.body or "").strip():
            return "missing"
        try:
            raw = parse_strict_json(self.body)
        except ValueError:
            return "malformed"
        if raw is None or raw == []:
            return "empty"
        try:
            value = conform_to_schema(raw, FEED_SCHEMAS[self.feed])
        except TypeError:
            return "mistyped"
        if self.feed == "rankings" and "rankings" not in raw:
            return "mistyped"
        self.value = value
        return "ok"

    @cached_property
    def records(self):
        """The records in the body. A null object becomes a record with every field null."""
        records, schema = self.value, FEED_SCHEMAS[self.feed]
        if self.feed == "rankings":
            records, schema = get_nested(records, "rankings"), schema["rankings"]
        if self.feed == "event_teams":
            return records or []
        return [record or dict.fromkeys(schema[0]) for record in records or []]

    @cached_property
    def rows(self):
        """The flattened body as (table name, row) pairs."""
        lineage = {"seq": self.seq, "endpoint": self.endpoint}
        table_rows = []
        if self.feed == "rankings" and self.value:
            labels = {
                name: self.value[name]
                for name in ("extra_stats_info", "sort_order_info")
            }
            table_rows.append(
                (
                    "ranking_event_infos",
                    lineage | labels | {"event_key": self.requested},
                )
            )
        for pos, record in enumerate(self.records, 1):
            for table, row in _FLATTENERS[self.feed](record, pos, self.requested):
                if table != "event_districts":
                    table_rows.append((table, lineage | {"pos": pos} | row))
                elif (table, lineage | row) not in table_rows:
                    table_rows.append((table, lineage | row))
        return table_rows

    def rows_for(self, target_table):
        return [row for table, row in self.rows if table == target_table]


def get_exclusion_reason(event):
    if None in (event["event_type"], event["key"], event["name"]):
        return "incomplete"
    if event["event_type"] in (-1, 7, 99, 100):
        return "unofficial"
    if event["key"] in ("2020cmptx", "2020cmpmi", "2020award"):
        return "denied"
    return "cancelled" if "Cancelled" in event["name"] else None


def _drop_fields(record, *names):
    return {name: value for name, value in record.items() if name not in names}


def _parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def _team(team, pos, requested):
    if team["team_number"] is not None and not 9970 <= team["team_number"] <= 9999:
        yield "teams", team


def _event(event, pos, requested):
    if get_exclusion_reason(event) is None:
        if event["district"]:
            yield "event_districts", event["district"]
        derived = {
            name: _parse_date(event[name]) for name in ("start_date", "end_date")
        }
        derived["district_key"] = get_nested(event, "district", "key")
        yield "comp_events", _drop_fields(event, "district") | derived


def _flatten_roster_entry(team_key, pos, requested):
    if is_real(team_key):
        yield "event_teams", {"event_key": requested, "team_key": team_key}


def _match(match, pos, requested):
    match_row = _drop_fields(match, "alliances", "score_breakdown")
    match_row["lost_times"] = [
        name for name in TIMESTAMP_FIELDS if abs(match[name] or 0) * 10**6 >= 2**63
    ]
    for name in TIMESTAMP_FIELDS:
        is_valid_timestamp = (
            match[name] is not None and name not in match_row["lost_times"]
        )
        match_row[name] = (
            datetime.fromtimestamp(match[name], UTC) if is_valid_timestamp else None
        )
    yield "comp_matches", match_row | {
        "winning_alliance": match["winning_alliance"] or ""
    }
    for color in ("red", "blue"):
        alliance = get_nested(match, "alliances", color)
        breakdown = get_nested(match, "score_breakdown", color)
        key = {"match_key": match["key"], "alliance_color": color}
        breakdown_json = None if breakdown is None else json.dumps(breakdown)
        yield "match_alliances", key | {
            "score": get_nested(alliance, "score"),
            "score_breakdown": breakdown_json,
        }
        for seat, team_key in enumerate(get_nested(alliance, "team_keys") or [], 1):
            if is_real(team_key):
                details = {
                    "seat": seat,
                    "team_key": team_key,
                    "event_key": match["event_key"],
                    "is_surrogate": team_key in (alliance["surrogate_team_keys"] or []),
                    "is_dq": team_key in (alliance["dq_team_keys"] or []),
                }
                yield "match_alliance_teams", key | details


def _flatten_ranking(ranking, pos, requested):
    if is_real(ranking["team_key"]):
        derived = {name: get_nested(ranking, "record", name) for name in _RECORD_SCHEMA}
        derived |= {"event_key": requested, "dq": ranking["dq"] or 0}
        yield "rankings", _drop_fields(ranking, "record") | derived


def _alliance(alliance, pos, requested):
    name = f"Alliance {pos}" if alliance["name"] is None else alliance["name"]
    status = alliance["status"] or dict.fromkeys(_STATUS_SCHEMA)
    row = {
        "event_key": requested,
        "name": name,
        "alliance_order": parse_prefixed_int("Alliance ", name),
    }
    row |= {
        f"backup_{direction}": get_nested(alliance, "backup", direction)
        for direction in ("in", "out")
    }
    row |= _drop_fields(status, "record", "current_level_record")
    for prefix in ("", "current_level_"):
        row |= {
            prefix + field: get_nested(status, f"{prefix}record", field)
            for field in _RECORD_SCHEMA
        }
    yield "alliances", row
    for pick_order, team_key in enumerate(alliance["picks"] or [], 1):
        if is_real(team_key):
            pick = {
                "alliance_name": name,
                "team_key": team_key,
                "pick_order": pick_order,
            }
            yield "alliance_teams", {"event_key": requested} | pick


_FLATTENERS = {
    "teams": _team,
    "events": _event,
    "event_teams": _flatten_roster_entry,
    "matches": _match,
    "rankings": _flatten_ranking,
    "alliances": _alliance,
}
