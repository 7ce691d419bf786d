"""Endpoints and response schemas for the API's six JSON feeds."""

from dataclasses import dataclass

from fieldhouse.model.tables import (
    DISTRICTS,
    EVENTS,
    METRIC_LABELS_SCHEMA,
    TEAMS,
    Table,
)

LOG_SCHEMA = "endpoint string, seq bigint, fetched_at timestamp, status int, etag string, body string"
LOG_COLUMNS = ("endpoint", "seq", "fetched_at", "status", "etag", "body")

OK = 200
NOT_MODIFIED = 304
# Any other status is a failure, including null, which indicates a timeout.
HAS_FAILED = f"(status IN ({OK}, {NOT_MODIFIED})) IS NOT TRUE"

# Stop retrying a request after this many consecutive failures.
MAX_ATTEMPTS = 3
LIVE_POLL_SECONDS = 7 * 60


@dataclass(frozen=True)
class Feed:
    """A group of endpoints that share a path template and response schema.

    ``template`` has one ``{}`` placeholder for the page, season or tournament, which matches the
    regex ``parameter``. The body is an array of records or, if ``list_member`` is set, an object
    with the array in that field.
    """

    name: str
    template: str
    parameter: str
    body_type: str
    list_member: str | None = None


def _json_struct_type(table: Table, **overrides: str | None) -> str:
    """Build the DDL struct type of a JSON object from a table. A None override drops the column."""
    field_types = {field.name: field.type for field in table.fields} | overrides
    return f"struct<{', '.join(f'{name}:{dtype}' for name, dtype in field_types.items() if dtype)}>"


_TEAM_SCHEMA = _json_struct_type(TEAMS, team_number="int")
_EVENT_SCHEMA = _json_struct_type(
    EVENTS,
    district_key=None,
    district=_json_struct_type(DISTRICTS),
    start_date="string",
    end_date="string",
)
_MATCH_ALLIANCE_SCHEMA = """struct<
    score:int, team_keys:array<string>,
    surrogate_team_keys:array<string>, dq_team_keys:array<string>>"""
_MATCH_SCHEMA = f"""struct<
    key:string, event_key:string, comp_level:string, set_number:int, match_number:int,
    winning_alliance:string,
    time:bigint, actual_time:bigint, predicted_time:bigint, post_result_time:bigint,
    alliances:struct<red:{_MATCH_ALLIANCE_SCHEMA}, blue:{_MATCH_ALLIANCE_SCHEMA}>,
    score_breakdown:struct<red:string, blue:string>>"""
_RECORD_SCHEMA = "struct<wins:int, losses:int, ties:int>"
_RANKING_SCHEMA = f"""struct<
    team_key:string, rank:int, matches_played:int, dq:int, qual_average:double,
    record:{_RECORD_SCHEMA}, extra_stats:array<double>, sort_orders:array<double>>"""
_STANDINGS_SCHEMA = f"""struct<
    rankings:array<{_RANKING_SCHEMA}>, extra_stats_info:{METRIC_LABELS_SCHEMA}, sort_order_info:{METRIC_LABELS_SCHEMA}>"""
_ALLIANCE_SCHEMA = f"""struct<
    name:string, picks:array<string>, backup:struct<`in`:string, `out`:string>,
    status:struct<
        status:string, level:string, record:{_RECORD_SCHEMA}, current_level_record:{_RECORD_SCHEMA},
        playoff_type:int, playoff_average:double, double_elim_round:string,
        round_robin_rank:int, advanced_to_round_robin_finals:boolean>>"""

_DIGITS_PATTERN = "[0-9]+"
_PATH_SEGMENT_PATTERN = "[^/]+"

TEAM_FEED = Feed("teams", "/teams/{}", _DIGITS_PATTERN, f"array<{_TEAM_SCHEMA}>")
EVENT_FEED = Feed("events", "/events/{}", _DIGITS_PATTERN, f"array<{_EVENT_SCHEMA}>")
ROSTER_FEED = Feed(
    "event_teams", "/event/{}/teams/keys", _PATH_SEGMENT_PATTERN, "array<string>"
)
MATCH_FEED = Feed(
    "matches", "/event/{}/matches", _PATH_SEGMENT_PATTERN, f"array<{_MATCH_SCHEMA}>"
)
RANKING_FEED = Feed(
    "rankings",
    "/event/{}/rankings",
    _PATH_SEGMENT_PATTERN,
    _STANDINGS_SCHEMA,
    list_member="rankings",
)
ALLIANCE_FEED = Feed(
    "alliances",
    "/event/{}/alliances",
    _PATH_SEGMENT_PATTERN,
    f"array<{_ALLIANCE_SCHEMA}>",
)

LISTING_FEEDS = (TEAM_FEED, EVENT_FEED)
RESULT_FEEDS = (MATCH_FEED, RANKING_FEED, ALLIANCE_FEED)
DETAIL_FEEDS = (ROSTER_FEED, *RESULT_FEEDS)
FEEDS = (*LISTING_FEEDS, *DETAIL_FEEDS)
