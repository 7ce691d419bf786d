"""Validate responses and decide which to load. Each response is loaded in full or not at all.

A response's validity does not depend on the other responses in its feed, and a skipped response
repeats the current etag. The outcome of sequential processing can therefore be computed in one
batch: validate each response, then forward-fill the last valid etag per endpoint.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fieldhouse.model import tables
from fieldhouse.model.tables import Table
from fieldhouse.operators import rules
from fieldhouse.operators.etags import IS_NEW_VERSION, with_previous_etag
from fieldhouse.operators.frames import hint_shuffle_hash, union_all
from fieldhouse.operators.payloads import IS_WELL_FORMED
from fieldhouse.runtime import run_concurrently

# Returns the parent table's keys whose first column matches one of the given values. If the result
# has a ``since`` column, a key with a non-null value is visible only where ``turn >= since``.
type Parents = Callable[[Table, DataFrame], DataFrame]

# Tables restricted to teams on the requested event's roster.
ROSTERED_TABLES = (tables.APPEARANCES, tables.RANKINGS, tables.PICKS)
# Tables that list teams. Rosters are restricted to teams that exist in the store.
TEAM_LIST_TABLES = (tables.ROSTERS, *ROSTERED_TABLES)

IS_VALID = "flaw IS NULL"


class _ParentLookup(NamedTuple):
    """A foreign key lookup of ``key`` in ``parent`` for each element of the SQL array ``among``.

    ``key`` refers to the element as ``one``. Unmatched values are collected in the response's
    array column named by ``finding``.
    """

    table: Table
    finding: str
    among: str
    parent: Table
    key: str = "one"

    @property
    def column(self) -> str:
        """Name of the summary column that holds the distinct values of ``among``."""
        return f"{self.table.name}_asked_for_{self.finding}"


_HEADER_COLUMNS = (
    "seq",
    "endpoint",
    "feed",
    "requested",
    "etag",
    "run_time",
    "revision",
    "turn",
)
_FINDING_COLUMNS = ("dropped_teams", "unknown_parents", "stray_teams")

# Foreign keys not checked here are guaranteed by how rows are derived and accepted for loading.
_PARENT_LOOKUPS = (
    _ParentLookup(
        tables.ROSTERS, "dropped_teams", "event_teams.team_key", tables.TEAMS
    ),
    *[
        _ParentLookup(
            table,
            "dropped_teams",
            f"{table.name}.team_key",
            tables.ROSTERS,
            "requested, one",
        )
        for table in ROSTERED_TABLES
    ],
    _ParentLookup(
        tables.EVENTS,
        "unknown_parents",
        among="array_except(comp_events.parent_event_key, comp_events.key)",
        parent=tables.EVENTS,
    ),
    _ParentLookup(
        tables.MATCHES,
        "unknown_parents",
        among="array_remove(comp_matches.event_key, requested)",
        parent=tables.EVENTS,
    ),
    _ParentLookup(
        tables.ALLIANCES,
        "unknown_parents",
        among="concat(alliances.backup_in, alliances.backup_out)",
        parent=tables.TEAMS,
    ),
    # A match may reference an event other than the requested one, so check that roster too.
    _ParentLookup(
        tables.APPEARANCES,
        "stray_teams",
        among="""IF(size(array_remove(comp_matches.event_key, requested)) = 0, array(), transform(
            filter(match_alliance_teams, seat -> seat.event_key <> requested),
            seat -> struct(seat.event_key AS event_key, seat.team_key AS team_key)))""",
        parent=tables.ROSTERS,
        key="one.event_key, one.team_key",
    ),
)


def retained_rows_sql(table: Table) -> str:
    """Return SQL for a response's array of rows for the table, excluding its ``dropped_teams``."""
    if table not in TEAM_LIST_TABLES:
        return table.name
    retained_rows = (
        f"filter({table.name}, one -> NOT array_contains(dropped_teams, one.team_key))"
    )
    return f"IF(size(dropped_teams) > 0, {retained_rows}, {table.name})"


def summarize_responses(
    responses: DataFrame,
    target_tables: Sequence[Table],
    strict: bool = False,
    **extra_exprs: str,
) -> DataFrame:
    """Reduce responses to the columns :func:`validate_responses` needs, plus SQL ``extra_exprs``.

    This is validation's only full pass over the responses' row arrays. Dropping a team may remove
    an error from a team list, so lists with errors are kept for revalidation. Error-free lists
    are set to null.
    """
    team_tables = [table for table in target_tables if table in TEAM_LIST_TABLES]
    other_tables = [table for table in target_tables if table not in TEAM_LIST_TABLES]
    exprs = {
        name: name
        for name in (*_HEADER_COLUMNS, "verdict")
        if name in responses.columns
    }
    exprs |= {
        lookup.column: f"array_compact(array_distinct({lookup.among}))"
        for lookup in _get_lookups(target_tables)
    }
    exprs |= {
        f"fails_{error}": _any_of_sql(checks)
        for error, checks in _build_error_checks(other_tables, strict).items()
    }
    exprs |= {f"n_{table.name}": f"size({table.name})" for table in other_tables}
    for table in team_tables:
        has_error = _any_of_sql(chain(*_build_error_checks([table], strict).values()))
        team_keys = f"{table.name}.team_key"
        # Deduplicate so that a team listed twice on a roster counts as one row.
        exprs[f"{table.name}_teams"] = (
            team_keys if table.value_columns else f"array_distinct({team_keys})"
        )
        exprs[table.name] = f"IF({has_error}, {table.name}, NULL)"
    return responses.selectExpr(
        *[f"{expr} AS {name}" for name, expr in (exprs | extra_exprs).items()]
    )


def validate_responses(
    summaries: DataFrame,
    target_tables: Sequence[Table],
    get_parent_keys: Parents,
    strict: bool = False,
) -> DataFrame:
    """Validate responses for ``target_tables`` using the output of :func:`summarize_responses`.

    Each response gets ``dropped_teams`` (teams that are unknown or not on the requested roster),
    ``rows_by_table`` (counts of the remaining rows) and ``flaw`` (its first error, if any). Bound
    and pattern violations are errors only if ``strict`` is set, both here and for the summaries.
    """
    team_tables = [table for table in target_tables if table in TEAM_LIST_TABLES]
    error_checks = {
        error: [f"fails_{error}", *checks]
        for error, checks in _build_error_checks(team_tables, strict).items()
    }
    error_checks["unsound"] += [f"NOT {IS_WELL_FORMED}"]
    unmatched_teams = "array_except(stray_teams, dropped_teams)"
    error_checks["reference"] += [
        f"size(unknown_parents) + size({unmatched_teams}) > 0"
    ]
    when_clauses = [
        f"WHEN {_any_of_sql(checks)} THEN '{error}'"
        for error, checks in error_checks.items()
    ]
    row_counts = ", ".join(
        f"'{table.name}', {_row_count_sql(table)}" for table in target_tables
    )
    return (
        _with_lookup_misses(summaries, target_tables, get_parent_keys)
        .withColumns(
            {table.name: F.expr(retained_rows_sql(table)) for table in team_tables}
        )
        .selectExpr(
            "seq",
            "endpoint",
            "feed",
            "etag",
            "run_time",
            "revision" if "revision" in summaries.columns else "0 AS revision",
            "dropped_teams",
            f"map_filter(map({row_counts}), (name, n_rows) -> n_rows > 0) AS rows_by_table",
            f"CASE {' '.join(when_clauses)} END AS flaw",
        )
    )


def assign_outcomes(
    validated: DataFrame, etags: DataFrame, block_expr: str
) -> DataFrame:
    """Add each validated response's ``outcome``: ``unchanged``, ``rejected`` or ``loaded``."""
    return with_previous_etag(validated, etags, IS_VALID, block_expr).selectExpr(
        "*",
        f"IF({IS_NEW_VERSION}, IF({IS_VALID}, 'loaded', 'rejected'), 'unchanged') AS outcome",
        f"IF({IS_NEW_VERSION}, flaw, NULL) AS reason",
    )


def _build_error_checks(
    target_tables: Sequence[Table], strict: bool
) -> dict[str, list[str]]:
    """Map every error type, most severe first, to its SQL checks on these tables' row arrays."""
    has_lost_time = "exists(comp_matches, one -> size(one.lost_times) > 0)"
    return {
        "unsound": [],
        "required": [rules.has_missing_required_sql(table) for table in target_tables],
        # Duplicate keys cannot conflict in a table that has only key columns.
        "repeated_key": [
            rules.has_duplicate_key_sql(table)
            for table in target_tables
            if table.value_columns
        ],
        "reference": [],
        "instant": [has_lost_time] if tables.MATCHES in target_tables else [],
        "bound": (
            _build_violation_checks(target_tables, rules.is_out_of_bounds)
            if strict
            else []
        ),
        "pattern": (
            _build_violation_checks(target_tables, rules.is_off_pattern)
            if strict
            else []
        ),
    }


def _any_of_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"


def _get_lookups(target_tables: Sequence[Table]) -> list[_ParentLookup]:
    return [lookup for lookup in _PARENT_LOOKUPS if lookup.table in target_tables]


def _with_lookup_misses(
    responses: DataFrame, target_tables: Sequence[Table], get_parent_keys: Parents
) -> DataFrame:
    """Add arrays of unmatched foreign keys. They are null if every lookup matched.

    The lookup shuffles only each response's distinct keys and the subset of each parent table
    that could match them, not the responses' row arrays.
    """
    lookups = _get_lookups(target_tables)
    if not lookups:
        return responses.withColumns(
            dict.fromkeys(_FINDING_COLUMNS, lit(None).cast("array<string>"))
        )

    def read_stored_keys(parent: Table) -> DataFrame:
        lookup_keys = _explode_lookup_keys(
            responses, [lookup for lookup in lookups if lookup.parent is parent]
        )
        parent_keys = get_parent_keys(
            parent, lookup_keys.selectExpr(f"parent_key[0] AS {parent.key[0]}")
        )
        join_key_exprs = [
            f"'{parent.name}' AS stored",
            f"array({', '.join(parent.key)}) AS held",
        ]
        return parent_keys.selectExpr("*", *join_key_exprs).drop(*parent.key)

    read_tasks = [
        partial(read_stored_keys, parent)
        for parent in dict.fromkeys(lookup.parent for lookup in lookups)
    ]
    stored_keys = union_all(run_concurrently(responses.sparkSession, read_tasks))
    join_condition = "parent = stored AND parent_key = held"
    if "since" in stored_keys.columns:
        join_condition += " AND (since IS NULL OR since <= turn)"
    finding_aggs = [
        F.expr(
            f"collect_set(IF(finding = '{name}', element_at(parent_key, -1), NULL)) AS {name}"
        )
        for name in _FINDING_COLUMNS
    ]
    unmatched_keys = (
        _explode_lookup_keys(responses, lookups)
        .join(hint_shuffle_hash(stored_keys), F.expr(join_condition), "left_anti")
        .groupBy("seq")
        .agg(*finding_aggs)
    )
    return responses.join(hint_shuffle_hash(unmatched_keys), "seq", "left")


def _explode_lookup_keys(
    responses: DataFrame, lookups: Sequence[_ParentLookup]
) -> DataFrame:
    """Explode each response into one row per ``parent_key`` to look up in a ``parent`` table."""
    lookup_arrays = ", ".join(
        f"""transform({lookup.column}, one -> struct('{lookup.finding}' AS finding,
            '{lookup.parent.name}' AS parent, array({lookup.key}) AS parent_key))"""
        for lookup in lookups
    )
    return responses.selectExpr("*", f"inline(concat({lookup_arrays}))")


def _build_violation_checks(
    target_tables: Sequence[Table], rule: rules.Rule
) -> list[str]:
    violations = (rules.violating_values_sql(table, rule) for table in target_tables)
    return [
        f"size({values}) > 0"
        for by_column in violations
        for values in by_column.values()
    ]


def _row_count_sql(table: Table) -> str:
    if table not in TEAM_LIST_TABLES:
        return f"n_{table.name}"
    teams = f"{table.name}_teams"
    retained_teams = f"filter({teams}, team -> NOT array_contains(dropped_teams, team))"
    return f"size(IF(size(dropped_teams) > 0, {retained_teams}, {teams}))"
