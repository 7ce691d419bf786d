"""Normalize parsed responses into rows of the store's tables.

A table's rows are first built as an array column on their response, so they can be validated
together without a shuffle. Each has the table's columns and ``pos``, the record's 1-based position
in the body before filtering. Nothing is validated here: nulls and duplicate keys are preserved.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from fieldhouse.functions import teams
from fieldhouse.functions.lists import is_listed
from fieldhouse.functions.times import from_epoch, is_valid_epoch_seconds, iso_date
from fieldhouse.model import feeds, tables
from fieldhouse.model.feeds import Feed
from fieldhouse.model.tables import COLORS, Table
from fieldhouse.operators.payloads import get_payload

# Events are never stored if they have an unofficial type, a denylisted key, or a name that
# contains the cancellation marker.
UNOFFICIAL_EVENT_TYPES = (-1, 7, 99, 100)
DENIED_EVENT_KEYS = ("2020cmptx", "2020cmpmi", "2020award")
CANCELLED_MARKER = "Cancelled"

_RECORD_FIELDS = ("wins", "losses", "ties")


def exclusion_reason(event: Column) -> Column:
    """Return the reason an event is excluded from the store, or null if it is included."""
    event_type = event["event_type"]
    key = event["key"]
    name = event["name"]
    return (
        when(event_type.isNull() | key.isNull() | name.isNull(), "incomplete")
        .when(event_type.isin(*UNOFFICIAL_EVENT_TYPES), "unofficial")
        .when(key.isin(*DENIED_EVENT_KEYS), "denied")
        .when(name.contains(CANCELLED_MARKER), "cancelled")
    )


def team_rows(payload: Column) -> Column:
    """Build rows for teams whose number is not a placeholder."""

    def to_row(team: Column, index: Column) -> Column:
        return _build_row(
            tables.TEAMS, team, index, team_number=team["team_number"].cast("bigint")
        )

    return F.filter(
        transform(payload, to_row), lambda t: ~teams.is_placeholder(t["team_number"])
    )


def event_rows(payload: Column) -> Column:
    """Build rows for official events. Invalid dates become null."""

    def to_row(event: Column, index: Column) -> Column:
        dates = {name: iso_date(event[name]) for name in ("start_date", "end_date")}
        return _build_row(
            tables.EVENTS, event, index, district_key=event["district"]["key"], **dates
        )

    return _filter_official_events(transform(payload, to_row))


def district_rows(payload: Column) -> Column:
    """Build rows for the distinct districts of official events. These rows have no ``pos``."""
    return array_distinct(array_compact(_filter_official_events(payload)["district"]))


def roster_rows(payload: Column) -> Column:
    """Build rows that link each real team to the requested event."""

    def to_row(team: Column, index: Column) -> Column:
        return _build_row(
            tables.ROSTERS, team, index, event_key=col("requested"), team_key=team
        )

    return _filter_real_teams(transform(payload, to_row))


def match_rows(payload: Column) -> Column:
    """Build match header rows. ``event_key`` comes from the body and may not be the requested one.

    Epoch seconds outside the timestamp range become null and are recorded in ``lost_times``.
    """

    def to_row(match: Column, index: Column) -> Column:
        times = [
            struct(lit(name).alias("column_name"), match[name].alias("seconds"))
            for name in tables.MATCHES.instant_columns
        ]
        invalid_times = F.filter(
            array(*times), lambda time: ~is_valid_epoch_seconds(time["seconds"])
        )
        return _build_row(
            tables.MATCHES,
            match,
            index,
            **_clean_match_fields(match),
            lost_times=invalid_times,
        )

    return transform(payload, to_row)


def side_rows(payload: Column) -> Column:
    """Build a red and a blue row for every match, even if its alliances are missing."""

    def to_row(match: Column, index: Column, color: str) -> Column:
        return _build_row(
            tables.MATCH_ALLIANCES,
            match["alliances"][color],
            index,
            match_key=match["key"],
            alliance_color=lit(color),
            score_breakdown=match["score_breakdown"][color],
        )

    matches = _with_quoted_breakdowns(payload, col("body"))
    return F.flatten(
        transform(matches, lambda m, i: array(*[to_row(m, i, c) for c in COLORS]))
    )


def appearance_rows(payload: Column) -> Column:
    """Build a row per real team on each side. ``seat`` is its 1-based position in the team list."""

    def to_rows(match: Column, index: Column, color: str) -> Column:
        side = match["alliances"][color]
        return transform(
            coalesce(side["team_keys"], array()),
            lambda team, seat_index: _build_row(
                tables.APPEARANCES,
                match,
                index,
                seat=seat_index + 1,
                match_key=match["key"],
                alliance_color=lit(color),
                team_key=team,
                is_surrogate=is_listed(team, side["surrogate_team_keys"]),
                is_dq=is_listed(team, side["dq_team_keys"]),
            ),
        )

    per_match = transform(
        payload, lambda m, i: concat(*[to_rows(m, i, c) for c in COLORS])
    )
    return _filter_real_teams(F.flatten(per_match))


def ranking_rows(payload: Column) -> Column:
    """Build rows for the published rankings of real teams."""

    def to_row(ranking: Column, index: Column) -> Column:
        return _build_row(
            tables.RANKINGS,
            ranking,
            index,
            event_key=col("requested"),
            dq=coalesce(ranking["dq"], lit(0)),
            **_flatten_record(ranking["record"]),
        )

    return _filter_real_teams(transform(payload["rankings"], to_row))


def ranking_label_rows(payload: Column) -> Column:
    """Build the metric label row of an object body, even if no teams are ranked. It has no ``pos``."""
    labels = [payload[name].alias(name) for name in tables.RANKING_LABELS.value_columns]
    row = struct(col("requested").alias("event_key"), *labels)
    return when(payload.isNotNull(), array(row))


def alliance_rows(payload: Column) -> Column:
    """Build a row per playoff alliance, flattening its backup, status and records into columns."""

    def to_row(alliance: Column, index: Column) -> Column:
        name = teams.alliance_name(alliance["name"], index + 1)
        status = alliance["status"]
        return _build_row(
            tables.ALLIANCES,
            status,
            index,
            event_key=col("requested"),
            name=name,
            alliance_order=teams.alliance_order(name),
            backup_in=alliance["backup"]["in"],
            backup_out=alliance["backup"]["out"],
            **_flatten_record(status["record"]),
            **_flatten_record(status["current_level_record"], prefix="current_level_"),
        )

    return transform(payload, to_row)


def pick_rows(payload: Column) -> Column:
    """Build rows for picks of real teams. Numbering precedes filtering, so dropped picks leave gaps."""

    def to_rows(alliance: Column, index: Column) -> Column:
        return transform(
            coalesce(alliance["picks"], array()),
            lambda team, pick_index: _build_row(
                tables.PICKS,
                alliance,
                index,
                event_key=col("requested"),
                alliance_name=teams.alliance_name(alliance["name"], index + 1),
                team_key=team,
                pick_order=pick_index + 1,
            ),
        )

    return _filter_real_teams(F.flatten(transform(payload, to_rows)))


# Each feed's target tables, parents first, and the functions that build their rows from a payload.
_ROW_BUILDERS: dict[Feed, dict[Table, Callable[[Column], Column]]] = {
    feeds.TEAM_FEED: {tables.TEAMS: team_rows},
    feeds.EVENT_FEED: {tables.DISTRICTS: district_rows, tables.EVENTS: event_rows},
    feeds.ROSTER_FEED: {tables.ROSTERS: roster_rows},
    feeds.MATCH_FEED: {
        tables.MATCHES: match_rows,
        tables.MATCH_ALLIANCES: side_rows,
        tables.APPEARANCES: appearance_rows,
    },
    feeds.RANKING_FEED: {
        tables.RANKING_LABELS: ranking_label_rows,
        tables.RANKINGS: ranking_rows,
    },
    feeds.ALLIANCE_FEED: {tables.ALLIANCES: alliance_rows, tables.PICKS: pick_rows},
}

FEED_BY_TABLE = {
    table: feed for feed, builders in _ROW_BUILDERS.items() for table in builders
}


def tables_of(*filling: Feed) -> list[Table]:
    """Return the tables populated by the given feeds, parents first."""
    return [table for feed in filling for table in _ROW_BUILDERS[feed]]


@cache
def row_list(table: Table) -> Column:
    """Return a parsed response's rows for the table as a non-null array named after the table."""
    feed = FEED_BY_TABLE[table]
    return coalesce(_ROW_BUILDERS[feed][table](get_payload(feed)), array()).alias(
        table.name
    )


def with_row_lists(parsed: DataFrame, target_tables: Sequence[Table]) -> DataFrame:
    """Replace ``payloads`` with one array of rows per target table."""
    return parsed.select("*", *map(row_list, target_tables)).drop("payloads")


def flatten(parsed: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Explode each response into its rows for the table, keeping ``seq`` and ``extra_cols``."""
    return parsed.select("seq", *extra_cols, inline(row_list(table)))


@cache
def listed_matches() -> Column:
    """Return a parsed response's ``matches`` that have a key, each with its result and line-ups."""

    def to_struct(match: Column, index: Column) -> Column:
        fields = {
            "pos": index + 1,
            "match_key": match["key"],
            **_clean_match_fields(match),
        }
        for color in COLORS:
            side = match["alliances"][color]
            fields[f"{color}_score"] = side["score"]
            fields[f"{color}_teams"] = coalesce(side["team_keys"], array())
        return struct(
            match["event_key"], *[value.alias(name) for name, value in fields.items()]
        )

    matches = transform(get_payload(feeds.MATCH_FEED), to_struct)
    return F.filter(matches, lambda match: match["match_key"].isNotNull()).alias(
        "matches"
    )


def extract_team_keys(detail_feeds: Sequence[Feed]) -> Column:
    """Extract all ``team_keys``, real or not, from a parsed response of the given detail feeds."""
    alliances_path = "payloads.matches.alliances"
    key_arrays_by_feed = {
        feeds.ROSTER_FEED: "array(payloads.event_teams)",
        feeds.MATCH_FEED: f"concat({alliances_path}.red.team_keys, {alliances_path}.blue.team_keys)",
        feeds.RANKING_FEED: "array(payloads.rankings.rankings.team_key)",
        feeds.ALLIANCE_FEED: "payloads.alliances.picks",
    }
    cases = " ".join(
        f"WHEN '{feed.name}' THEN {key_arrays_by_feed[feed]}" for feed in detail_feeds
    )
    return expr(f"flatten(array_compact(CASE feed {cases} END))").alias("team_keys")


def _build_row(
    table: Table, record: Column, index: Column, **derived: Column
) -> Column:
    """Build a row struct for the table, copying any column not in ``derived`` from ``record``."""
    copied_cols = [record[name] for name in table.columns if name not in derived]
    derived_cols = [
        value.alias(name) for name, value in {"pos": index + 1, **derived}.items()
    ]
    return struct(*copied_cols, *derived_cols)


def _clean_match_fields(match: Column) -> dict[str, Column]:
    timestamps = {
        name: from_epoch(match[name]) for name in tables.MATCHES.instant_columns
    }
    return {
        "winning_alliance": coalesce(match["winning_alliance"], lit("")),
        **timestamps,
    }


def _with_quoted_breakdowns(matches: Column, body: Column) -> Column:
    """Keep each side's score breakdown valid JSON even when it is a bare string.

    Parsing a JSON string as text strips its quotes. Breakdowns are nearly always objects, so a body
    is only reparsed, with the breakdowns as variants, if it may contain another type.
    """

    def has_non_object_breakdown(match: Column) -> Column:
        red_is_object, blue_is_object = (
            match["score_breakdown"][color].startswith("{") for color in COLORS
        )
        return ~red_is_object | ~blue_is_object

    def restore_quotes(match: Column, variant_match: Column) -> Column:
        for color in COLORS:
            quoted = to_json(variant_match["score_breakdown"][color])
            text = when(quoted.startswith('"'), quoted).otherwise(
                match["score_breakdown"][color]
            )
            match = match.withField(f"score_breakdown.{color}", text)
        return match

    variants = from_json(
        body, "array<struct<score_breakdown:struct<red:variant,blue:variant>>>"
    )
    needs_reparse = exists(matches, has_non_object_breakdown) | (
        matches.isNotNull() & body.contains('"{')
    )
    return when(needs_reparse, zip_with(matches, variants, restore_quotes)).otherwise(
        matches
    )


def _flatten_record(record: Column, prefix: str = "") -> dict[str, Column]:
    return {prefix + name: record[name] for name in _RECORD_FIELDS}


def _filter_official_events(events: Column) -> Column:
    return F.filter(events, lambda event: exclusion_reason(event).isNull())


def _filter_real_teams(rows: Column) -> Column:
    return F.filter(rows, lambda row: teams.is_real_team(row["team_key"]))
