"""Table definitions for the store: schemas, primary and foreign keys, and value constraints."""

from dataclasses import dataclass

AUDIT_COLUMNS = ("created_at", "updated_at")

# Patterns for the keys and codes that the API publishes. Each must match the entire value.
TEAM_KEY_PATTERN = "frc[0-9]+"
EVENT_KEY_PATTERN = "[0-9]{4}[a-z0-9]+"
DISTRICT_KEY_PATTERN = "[0-9]{4}[a-z]+"
MATCH_KEY_PATTERN = "[0-9]{4}[a-z0-9]+_(qm[0-9]+|(ef|qf|sf|f)[0-9]*m[0-9]+)"
LEVEL_PATTERN = "qm|ef|qf|sf|f"
COLOR_PATTERN = "red|blue"
WINNER_PATTERN = "red|blue|"
ALLIANCE_STATUS_PATTERN = "eliminated|playing|won"
BRACKET_STAGE_PATTERN = "Finals|Round [1-5]"

# Competition levels in playing order, the two alliance colors, and the earliest season.
LEVELS = ("qm", "ef", "qf", "sf", "f")
COLORS = ("red", "blue")
FIRST_SEASON = 1992

METRIC_LABELS_SCHEMA = "array<struct<name:string,precision:int>>"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Loads enforce ``required``; other violations are only reported.

    ``bounded_member`` applies the bounds to that field of each struct in an array.
    ``is_json`` marks strings that are compared as JSON values, ignoring whitespace.
    """

    name: str
    type: str = "string"
    required: bool = False
    pattern: str | None = None
    minimum: int | None = None
    maximum: int | None = None
    bounded_member: str | None = None
    is_json: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` reference the primary key of the ``parent`` table, unless any of them is null."""

    columns: tuple[str, ...]
    parent: str

    @property
    def parent_table(self) -> "Table":
        return TABLES_BY_NAME[self.parent]


@dataclass(frozen=True)
class Partitioning:
    """A ``<name>=<value>`` partition layout. The SQL expression ``value`` never changes for a row.

    If the SQL expression ``tournament`` is set, rows are subpartitioned by the tournament's
    closing week and hash bucket.
    """

    name: str
    type: str
    value: str
    tournament: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        """Partition column names mapped to their types."""
        subpartitions = (
            {"closing_week": "int", "bucket": "int"} if self.tournament else {}
        )
        return {self.name: self.type} | subpartitions


def partition_by_tournament(column: str) -> Partitioning:
    """Partition by season (0 if unknown), then by the tournament parsed from a key or endpoint.

    These expressions are evaluated for every row written, so they avoid regular expressions.
    """
    key = f"IF(startswith({column}, '/event/'), substr({column}, 8), {column})"
    year = f"try_cast(left({key}, 4) AS int)"
    season = (
        f"IF({year} >= 1900 AND {year} < 2100, {year}, IF({column} IS NULL, NULL, 0))"
    )
    tournament = f"substring_index(substring_index({key}, '_', 1), '/', 1)"
    return Partitioning("season", "int", season, tournament)


def partition_by_day(name: str, timestamp_col: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    epoch_days = f"int(floor(unix_seconds({timestamp_col}) / (24 * 3600)))"
    return Partitioning(name, "date", f"date_from_unix_date({epoch_days})")


# Lineage of an audited row: the response its current values came from, the first response that
# supplied it, the response count, whether the responses came from multiple endpoints, and whether
# the row predates all of them. These columns are null in tables that no load has written yet.
PROVENANCE_FIELDS = (
    Field("source_seq", "bigint"),
    Field("source_endpoint"),
    Field("first_seq", "bigint"),
    Field("n_responses", "bigint"),
    Field("is_shared", "boolean"),
    Field("was_stored", "boolean"),
)


@dataclass(frozen=True)
class Table:
    """A table with a primary key. ``audited`` tables end with ``created_at`` and ``updated_at``."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    partitioning: Partitioning | None = None
    audited: bool = True

    @property
    def columns(self) -> list[str]:
        """Column names, excluding the audit columns."""
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def json_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.is_json]

    @property
    def instant_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == "timestamp"]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        audit_fields = tuple(
            Field(name, "timestamp", required=True) for name in AUDIT_COLUMNS
        )
        return self.fields + audit_fields if self.audited else self.fields

    @property
    def file_fields(self) -> tuple[Field, ...]:
        """Fields in the data files: the stored fields, plus provenance fields if audited."""
        return self.stored_fields + PROVENANCE_FIELDS if self.audited else self.fields

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each stored column to its declared type."""
        return [f"CAST({field.name} AS {field.type})" for field in self.stored_fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.stored_fields)


def derived_table(
    name: str,
    key: tuple[str, ...],
    partitioning: Partitioning | None = None,
    /,
    **column_types: str,
) -> Table:
    """Define a table computed by a job, which needs no constraints or audit columns."""
    fields = tuple(Field(*column) for column in column_types.items())
    return Table(name, key, fields, partitioning=partitioning, audited=False)


def _counter_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "int", minimum=0) for name in names)


def _string_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


_EVENT_KEY_FIELD = Field("event_key", required=True, pattern=EVENT_KEY_PATTERN)
_TEAM_KEY_FIELD = Field("team_key", required=True, pattern=TEAM_KEY_PATTERN)
_MATCH_ALLIANCE_KEY_FIELDS = (
    Field("match_key", required=True, pattern=MATCH_KEY_PATTERN),
    Field("alliance_color", required=True, pattern=COLOR_PATTERN),
)
_EVENT_FK = ForeignKey(("event_key",), "comp_events")
_ROSTER_FK = ForeignKey(("event_key", "team_key"), "event_teams")

TEAMS = Table(
    "teams",
    key=("key",),
    fields=(
        Field("key", required=True, pattern=TEAM_KEY_PATTERN),
        Field("team_number", "bigint", required=True, minimum=1),
        Field("nickname", required=True),
        Field("name", required=True),
        *_string_fields(
            "school_name", "city", "state_prov", "country", "postal_code", "website"
        ),
        Field("rookie_year", "int", minimum=FIRST_SEASON),
    ),
)

DISTRICTS = Table(
    "event_districts",
    key=("key",),
    fields=(
        Field("key", required=True, pattern=DISTRICT_KEY_PATTERN),
        Field("year", "int", required=True, minimum=FIRST_SEASON),
        Field("abbreviation", required=True),
        Field("display_name", required=True),
    ),
)

EVENTS = Table(
    "comp_events",
    key=("key",),
    fields=(
        Field("key", required=True, pattern=EVENT_KEY_PATTERN),
        Field("district_key", pattern=DISTRICT_KEY_PATTERN),
        Field("parent_event_key", pattern=EVENT_KEY_PATTERN),
        Field("name", required=True),
        Field("event_code", required=True),
        Field("event_type", "int", required=True, minimum=0),
        Field("event_type_string", required=True),
        Field("year", "int", required=True, minimum=FIRST_SEASON),
        Field("start_date", "date", required=True),
        Field("end_date", "date", required=True),
        Field("week", "int", minimum=0),
        *_string_fields(
            "short_name", "city", "state_prov", "country", "postal_code", "address"
        ),
        *_string_fields("location_name", "timezone"),
        Field("lat", "double", minimum=-90, maximum=90),
        Field("lng", "double", minimum=-180, maximum=180),
        *_string_fields(
            "website",
            "gmaps_place_id",
            "gmaps_url",
            "first_event_id",
            "first_event_code",
        ),
        Field("playoff_type", "int", minimum=0),
        Field("playoff_type_string"),
        Field("division_keys", "array<string>"),
    ),
    foreign_keys=(
        ForeignKey(("district_key",), "event_districts"),
        ForeignKey(("parent_event_key",), "comp_events"),
    ),
)

ROSTERS = Table(
    "event_teams",
    key=("event_key", "team_key"),
    fields=(_EVENT_KEY_FIELD, _TEAM_KEY_FIELD),
    foreign_keys=(_EVENT_FK, ForeignKey(("team_key",), "teams")),
    partitioning=partition_by_tournament("event_key"),
)

MATCHES = Table(
    "comp_matches",
    key=("key",),
    fields=(
        Field("key", required=True, pattern=MATCH_KEY_PATTERN),
        _EVENT_KEY_FIELD,
        Field("comp_level", required=True, pattern=LEVEL_PATTERN),
        Field("set_number", "int", required=True, minimum=1),
        Field("match_number", "int", required=True, minimum=1),
        Field("winning_alliance", required=True, pattern=WINNER_PATTERN),
        Field("time", "timestamp"),
        Field("actual_time", "timestamp"),
        Field("predicted_time", "timestamp"),
        Field("post_result_time", "timestamp"),
    ),
    foreign_keys=(_EVENT_FK,),
    partitioning=partition_by_tournament("key"),
)

MATCH_ALLIANCES = Table(
    "match_alliances",
    key=("match_key", "alliance_color"),
    fields=(
        *_MATCH_ALLIANCE_KEY_FIELDS,
        Field("score", "int", required=True),
        Field("score_breakdown", is_json=True),
    ),
    foreign_keys=(ForeignKey(("match_key",), "comp_matches"),),
    partitioning=partition_by_tournament("match_key"),
)

APPEARANCES = Table(
    "match_alliance_teams",
    key=("match_key", "alliance_color", "team_key"),
    fields=(
        *_MATCH_ALLIANCE_KEY_FIELDS,
        _TEAM_KEY_FIELD,
        _EVENT_KEY_FIELD,
        Field("is_surrogate", "boolean", required=True),
        Field("is_dq", "boolean", required=True),
    ),
    foreign_keys=(
        ForeignKey(("match_key", "alliance_color"), "match_alliances"),
        _ROSTER_FK,
    ),
    partitioning=partition_by_tournament("match_key"),
)

RANKING_LABELS = Table(
    "ranking_event_infos",
    key=("event_key",),
    fields=(
        _EVENT_KEY_FIELD,
        Field(
            "extra_stats_info",
            METRIC_LABELS_SCHEMA,
            minimum=0,
            bounded_member="precision",
        ),
        Field(
            "sort_order_info",
            METRIC_LABELS_SCHEMA,
            minimum=0,
            bounded_member="precision",
        ),
    ),
    foreign_keys=(_EVENT_FK,),
    partitioning=partition_by_tournament("event_key"),
)

RANKINGS = Table(
    "rankings",
    key=("event_key", "team_key"),
    fields=(
        _EVENT_KEY_FIELD,
        _TEAM_KEY_FIELD,
        Field("rank", "int", required=True, minimum=1),
        Field("matches_played", "int", required=True, minimum=0),
        *_counter_fields("wins", "losses", "ties"),
        Field("dq", "int", required=True, minimum=0),
        Field("qual_average", "double"),
        Field("extra_stats", "array<double>"),
        Field("sort_orders", "array<double>"),
    ),
    foreign_keys=(_ROSTER_FK,),
    partitioning=partition_by_tournament("event_key"),
)

ALLIANCES = Table(
    "alliances",
    key=("event_key", "name"),
    fields=(
        _EVENT_KEY_FIELD,
        Field("name", required=True),
        Field("alliance_order", "int", minimum=1),
        Field("backup_in", pattern=TEAM_KEY_PATTERN),
        Field("backup_out", pattern=TEAM_KEY_PATTERN),
        Field("status", pattern=ALLIANCE_STATUS_PATTERN),
        Field("level", pattern=LEVEL_PATTERN),
        *_counter_fields("wins", "losses", "ties"),
        *_counter_fields(
            "current_level_wins", "current_level_losses", "current_level_ties"
        ),
        Field("playoff_type", "int", minimum=0),
        Field("playoff_average", "double"),
        Field("double_elim_round", pattern=BRACKET_STAGE_PATTERN),
        Field("round_robin_rank", "int", minimum=1),
        Field("advanced_to_round_robin_finals", "boolean"),
    ),
    foreign_keys=(
        _EVENT_FK,
        ForeignKey(("backup_in",), "teams"),
        ForeignKey(("backup_out",), "teams"),
    ),
    partitioning=partition_by_tournament("event_key"),
)

PICKS = Table(
    "alliance_teams",
    key=("event_key", "alliance_name", "team_key"),
    fields=(
        _EVENT_KEY_FIELD,
        Field("alliance_name", required=True),
        _TEAM_KEY_FIELD,
        Field("pick_order", "int", required=True, minimum=1),
    ),
    foreign_keys=(ForeignKey(("event_key", "alliance_name"), "alliances"), _ROSTER_FK),
    partitioning=partition_by_tournament("event_key"),
)

ETAGS = Table(
    "etags",
    key=("endpoint",),
    fields=(Field("endpoint", required=True), Field("etag", required=True)),
    partitioning=partition_by_tournament("endpoint"),
)

# Dependency order: parent tables before their children, and ETags after the data they mark as loaded.
DATA_TABLES = (
    TEAMS,
    DISTRICTS,
    EVENTS,
    ROSTERS,
    MATCHES,
    MATCH_ALLIANCES,
    APPEARANCES,
    RANKING_LABELS,
    RANKINGS,
    ALLIANCES,
    PICKS,
)
STORE_TABLES = (*DATA_TABLES, ETAGS)
TABLES_BY_NAME = {table.name: table for table in STORE_TABLES}

_VALIDATED_RESPONSE_TYPES = {
    "seq": "bigint",
    "endpoint": "string",
    "feed": "string",
    "etag": "string",
    "run_time": "timestamp",
    "reason": "string",
}

_RUN_DATE_PARTITIONING = partition_by_day("run_date", "run_time")

# Audit log of the load outcome for each in-scope response. A validation error (``flaw``) becomes
# the rejection ``reason`` only if the response was not skipped as unchanged. If a late-arriving
# response changes an outcome, a new entry is appended with a higher ``revision``. ``effect`` is 1
# if an entry loads the response and -1 if it retracts that load.
LEDGER = derived_table(
    "load_ledger",
    ("seq", "revision"),
    _RUN_DATE_PARTITIONING,
    **_VALIDATED_RESPONSE_TYPES,
    outcome="string",
    flaw="string",
    previous_etag="string",
    is_late="boolean",
    revision="int",
    effect="int",
    rows_by_table="map<string,bigint>",
    dropped_teams="array<string>",
)

# Rejected responses, stored with their full body for inspection.
QUARANTINE = derived_table(
    "quarantine",
    ("seq",),
    _RUN_DATE_PARTITIONING,
    **_VALIDATED_RESPONSE_TYPES,
    body="string",
)

# The week of the year in which each tournament was originally scheduled to end. Never updated.
CLOSING_WEEKS = derived_table(
    "closing_weeks", ("tournament",), tournament="string", closing_week="int"
)
