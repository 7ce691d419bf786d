"""Shared load logic: parse, validate and merge responses, then update the etags."""

import logging
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit

from fieldhouse.functions.endpoints import extract_endpoint_param
from fieldhouse.model import tables
from fieldhouse.model.feeds import (
    LISTING_FEEDS,
    RESULT_FEEDS,
    ROSTER_FEED,
    TEAM_FEED,
    Feed,
)
from fieldhouse.model.tables import (
    ETAGS,
    LEDGER,
    QUARANTINE,
    ROSTERS,
    STORE_TABLES,
    Table,
)
from fieldhouse.operators.etags import HAS_ETAG
from fieldhouse.operators.frames import (
    is_broadcastable,
    hint_shuffle_hash,
    large,
    filter_from_min_seq,
    union_all,
)
from fieldhouse.operators.lateness import (
    get_loaded_in_spans,
    build_ledger_entries,
    find_newer_responses,
)
from fieldhouse.operators.merge import collapse_runs
from fieldhouse.operators.normalize import FEED_BY_TABLE, tables_of, with_row_lists
from fieldhouse.operators.payloads import (
    IS_WELL_FORMED,
    is_in_feeds,
    parse_responses,
    with_bodies,
    deduplicate_responses,
)
from fieldhouse.operators.provenance import (
    key_digest,
    collapse_superseded_responses,
    get_latest_row_versions,
    find_successor_spans,
)
from fieldhouse.operators.scopes import filter_before_page_cutoff, current_season
from fieldhouse.operators.sequences import hot_key_blocks
from fieldhouse.operators.validation import (
    IS_VALID,
    validate_responses,
    retained_rows_sql,
    summarize_responses,
)
from fieldhouse.plans.ledger import RecordedEntries, record
from fieldhouse.runtime import (
    Keep,
    cached,
    checkpoint,
    write_with_metrics,
    run_concurrently,
    scratch_tables,
)
from fieldhouse.sources.intake import LogFiles
from fieldhouse.sources.store import Store

logger = logging.getLogger(__name__)

# Feeds that are validated together. Each phase is checked against the tables of earlier phases.
_LOAD_PHASES = (LISTING_FEEDS, (ROSTER_FEED,), RESULT_FEEDS)
# Columns that link a row to its source response until it is merged.
_LINEAGE_COLUMNS = ("endpoint", "seq", "oldest_seq", "run_time", "effect", "turn")
# Writing untouched seasons separately costs a second scan, so they must hold at least this
# fraction of the tournaments.
_MIN_QUIET_FRACTION = 0.25

type _Write = Callable[[], None]


class _ParsedResponses(NamedTuple):
    """Responses with their row lists, which only merges read, and their narrow summaries."""

    lists: DataFrame
    summaries: DataFrame


class _ValidatedPhase(NamedTuple):
    """A phase's recorded ledger entries, the entries accepted for merging, and pending writes."""

    recorded: RecordedEntries
    taken: DataFrame
    writes: list[_Write]


class RejectedResponseError(ValueError):
    """Raised when a response is rejected and ``fail_on_reject`` is set."""


@dataclass(frozen=True)
class Options:
    """Options that control validation and writes during a load.

    ``strict`` also rejects responses that violate a declared bound or pattern. ``fail_on_reject``
    aborts the load, with nothing committed, instead of quarantining. A dry run, whose store is
    discarded, may restrict ``merged_tables``.

    Tables are written concurrently, since none is visible before the commit. With ``on_write``,
    a feed's tables are written sequentially instead, parents first and etags last. The callback
    runs after each write and can abort the load between two tables by raising an error.
    """

    strict: bool = False
    fail_on_reject: bool = False
    merged_tables: Collection[Table] = STORE_TABLES
    on_write: Callable[[Table], None] | None = None


DEFAULT_OPTIONS = Options()
# Merges only the tables that validation depends on.
DRY_RUN_OPTIONS = Options(merged_tables=(tables.TEAMS, tables.EVENTS, ROSTERS))


@dataclass
class Loader:
    """Writes responses into a store. The caller commits, which publishes them atomically.

    A loader processes each feed once, using a snapshot of the ledger taken at construction.
    ``log`` is used to re-read the bodies of previously validated responses. Without it, the caller
    guarantees that no response is late-arriving. ``run_time`` determines the current season.

    Results are normally validated against all rosters in the same load. If the responses have a
    ``turn`` column, each sees only the roster entries stored by the end of its own turn.
    ``arrivals`` does the same for other parent tables: it holds the keys of stored rows and
    ``since``, the first turn at which they are visible. ``many_runs`` indicates that responses
    span multiple runs, in which case each response's ``run_time`` is its turn.

    The ``on_judged`` callback receives a phase's ledger entries, its responses with their row
    lists, and its feeds. It runs while the row lists are cached, so it need not parse them again.
    """

    store: Store
    log: DataFrame | LogFiles | None
    run_time: datetime
    options: Options = DEFAULT_OPTIONS
    many_runs: bool = False
    arrivals: dict[Table, DataFrame] = field(default_factory=dict)
    on_judged: Callable[[DataFrame, DataFrame, Sequence[Feed]], None] | None = None
    history: DataFrame | None = field(init=False)

    def __post_init__(self):
        may_be_late = self.log is not None and self.store.has(LEDGER)
        self.history = self.store.read(LEDGER) if may_be_late else None

    def load(self, responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        """Load the feeds' responses, each with its ``run_time``; return the new ledger entries."""
        spark = self.store.spark
        # Deduplication leaves the cache partitioned by seq, so later joins on seq do not shuffle
        # these rows again. Lost blocks are recomputed from the log.
        row_lists = _parse_row_lists(deduplicate_responses(responses), feeds)
        with (
            cached(row_lists),
            scratch_tables(spark) as materialize,
            ExitStack() as stack,
        ):
            setup_tasks = [partial(self._summarized, row_lists, feeds, materialize)]
            if feeds[-1] not in LISTING_FEEDS:
                setup_tasks.append(self._place_tournaments)
            parsed, *_ = run_concurrently(spark, setup_tasks)
            lookup_tasks = [
                partial(hot_key_blocks, parsed.summaries, ["endpoint"], "seq"),
                partial(self.store.read, ETAGS, near=parsed.summaries),
                partial(self._overtakers, parsed.summaries),
                partial(self._quiet_seasons, parsed.summaries, feeds),
            ]
            blocks, etags, newer, untouched_seasons = run_concurrently(
                spark, lookup_tasks
            )
            stack.enter_context(self.store.sparing(untouched_seasons))
            phases, writes = [], []
            for phase_feeds in filter(
                None,
                ([feed for feed in phase if feed in feeds] for phase in _LOAD_PHASES),
            ):
                run_concurrently(spark, writes)
                phases.append(
                    self._judge_wave(
                        parsed, phase_feeds, newer, etags, blocks, materialize
                    )
                )
                writes = phases[-1].writes
            entries = union_all(phase.recorded.entries for phase in phases)
            n_rejected = sum(phase.recorded.n_rejected for phase in phases)
            etag_updates = union_all(phase.taken for phase in phases).filter(HAS_ETAG)
            final_writes = [
                partial(
                    self._quarantine,
                    responses,
                    entries,
                    n_rejected,
                    feeds if newer else None,
                ),
                partial(self._merge, ETAGS, etag_updates),
            ]
            for batch in (
                [writes, final_writes]
                if self.options.on_write
                else [writes + final_writes]
            ):
                run_concurrently(spark, batch)
        return entries

    def refill(self, table: Table, entries: DataFrame) -> None:
        """Backfill the table's missing rows from the valid responses of these ledger entries."""
        feeds = [FEED_BY_TABLE[table]]
        responses = self.read_again(
            entries.filter(IS_VALID).filter(is_in_feeds(feeds)), feeds
        )
        to_load = responses.withColumns(
            {"effect": lit(1), "run_time": lit(self.run_time)}
        )
        missing_rows = extract_row_versions(to_load, table).join(
            self.store.read(table), list(table.key), "left_anti"
        )
        self._merge(table, missing_rows)

    def read_again(self, entries: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        """Re-read the ledger entries' responses from the log and add their parsed row lists."""
        headers = entries.withColumn(
            "requested", extract_endpoint_param(col("endpoint"))
        )
        return _parse_row_lists(with_bodies(headers, self._log_since, feeds), feeds)

    def _log_since(self, seq: int) -> DataFrame:
        return (
            self.log.since(self.store, seq)
            if isinstance(self.log, LogFiles)
            else self.log
        )

    def _summarized(
        self, row_lists: DataFrame, feeds: Sequence[Feed], materialize: Keep
    ) -> _ParsedResponses:
        if TEAM_FEED in feeds:
            row_lists = filter_before_page_cutoff(row_lists, self.store.read(LEDGER))
        target_tables = tables_of(*feeds)
        extra_columns = {
            "key_digest": key_digest(target_tables),
            "seasons": _seasons_sql(target_tables),
        }
        summaries = summarize_responses(
            row_lists, target_tables, self.options.strict, **extra_columns
        )
        # Summaries are small and read many times, so avoid writing one file per cached partition.
        n_files = 2 * self.store.spark.sparkContext.defaultParallelism
        return _ParsedResponses(row_lists, materialize(summaries.coalesce(n_files)))

    def _place_tournaments(self) -> None:
        """Assign a permanent week partition to each tournament of this season that has none."""
        events = self.store.read(tables.EVENTS)
        scheduled = events.filter(
            col("year") >= current_season(self.run_time)
        ).selectExpr("key AS tournament", "weekofyear(end_date) AS closing_week")
        assigned = self.store.read(tables.CLOSING_WEEKS)
        self.store.upsert(
            tables.CLOSING_WEEKS, scheduled.join(assigned, "tournament", "left_anti")
        )

    def _quiet_seasons(self, summaries: DataFrame, feeds: Sequence[Feed]) -> list[int]:
        """Return the seasons that no response touches, if they are worth writing separately."""
        if all(
            self.store.owns(table) for table in tables_of(*feeds) if table.partitioning
        ):
            return []
        season_col = expr(tables.partition_by_tournament("key").value)
        event_counts = dict(
            self.store.read(tables.EVENTS).groupBy(season_col).count().collect()
        )
        touched = {
            row[0] for row in summaries.select(explode("seasons")).distinct().collect()
        }
        untouched = [season for season in event_counts if season not in touched]
        meets_threshold = sum(
            event_counts[season] for season in untouched
        ) >= _MIN_QUIET_FRACTION * sum(event_counts.values())
        return untouched if meets_threshold else []

    def _overtakers(self, responses: DataFrame) -> DataFrame | None:
        if self.history is None:
            return None
        recent = filter_from_min_seq(self.history, responses)
        newer, metrics = write_with_metrics(
            find_newer_responses(responses, recent), checkpoint, n_rows=count("*")
        )
        return newer if metrics["n_rows"] else None

    def _judge_wave(
        self,
        parsed: _ParsedResponses,
        feeds: Sequence[Feed],
        newer: DataFrame | None,
        etags: DataFrame,
        blocks: str,
        materialize: Keep,
    ) -> _ValidatedPhase:
        responses, summaries = (df.filter(is_in_feeds(feeds)) for df in parsed)
        target_tables = tables_of(*feeds)
        validated = validate_responses(
            summaries, target_tables, self._parents, self.options.strict
        )
        newer = newer and newer.filter(is_in_feeds(feeds))
        recorded = record(
            self.store,
            build_ledger_entries(validated, newer, etags, blocks),
            target_tables,
        )
        logger.info("Judged %s: %s", ", ".join(feed.name for feed in feeds), recorded)
        if self.options.fail_on_reject and recorded.n_rejected:
            rejected = recorded.entries.filter("reason IS NOT NULL").first()
            raise RejectedResponseError(
                f"Response {rejected.seq} of {rejected.endpoint}: {rejected.reason}"
            )
        accepted_entries = recorded.entries.filter("effect > 0")
        accepted_summaries = summaries.join(
            hint_shuffle_hash(accepted_entries.select("seq", "dropped_teams")), "seq"
        )
        loaded = responses.join(
            hint_shuffle_hash(
                materialize(collapse_superseded_responses(accepted_summaries))
            ),
            "seq",
        )
        has_revisions = bool(newer and recorded.n_revived + recorded.n_withdrawn)
        if has_revisions:
            revisions = recorded.entries.filter("revision > 0 AND effect <> 0")
            revised = checkpoint(self.read_again(revisions, feeds))
            # If a body is missing from the log, its etag is not stored, so a poll fetches it again.
            accepted_entries = accepted_entries.join(
                revised.filter(f"NOT {IS_WELL_FORMED}").select("seq"),
                "seq",
                "left_anti",
            )
            loaded = self._joined_by(loaded, revised)
        if recorded.n_withdrawn:
            loaded = self._joined_by(loaded, self._successors(loaded, feeds))
        unchanged_tables = (
            []
            if has_revisions
            else [t for t in target_tables if not recorded.rows_loaded[t.name]]
        )
        table_groups = (
            map(tables_of, feeds)
            if self.options.on_write
            else ([table] for table in target_tables)
        )
        writes = [
            partial(self._merge_in_turn, loaded, group, unchanged_tables)
            for group in table_groups
        ]
        if ROSTER_FEED in feeds and "turn" in loaded.columns:
            rosters = self.store.read(
                ROSTERS, near=loaded.selectExpr("requested AS event_key")
            )
            writes.append(partial(self._note_newcomers, loaded, rosters))
        if self.on_judged:
            writes.append(partial(self.on_judged, recorded.entries, responses, feeds))
        return _ValidatedPhase(recorded, accepted_entries, writes)

    def _joined_by(self, loaded: DataFrame, reloaded: DataFrame) -> DataFrame:
        reloaded = reloaded.withColumn("oldest_seq", col("seq"))
        common_columns = [name for name in loaded.columns if name in reloaded.columns]
        combined = loaded.select(*common_columns).union(
            reloaded.select(*common_columns)
        )
        return (
            combined.withColumn("turn", col("run_time")) if self.many_runs else combined
        )

    def _successors(self, loaded: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        """Re-read the loaded responses whose rows may replace those of withdrawn responses."""
        withdrawn_endpoints = loaded.filter("effect < 0").select("endpoint")
        affected = checkpoint(loaded.join(withdrawn_endpoints, "endpoint", "left_semi"))

        def find_spans(table: Table) -> DataFrame:
            latest = get_latest_row_versions(
                extract_row_versions(affected, table), table
            )
            keys = extract_row_versions(affected.filter("effect < 0"), table).select(
                *table.key
            )
            spans = find_successor_spans(latest, self.store.look_up(table, keys), table)
            return spans.withColumn("feed", lit(FEED_BY_TABLE[table].name))

        tasks = [
            partial(find_spans, table)
            for table in tables_of(*feeds)
            if table.value_columns
        ]
        if not tasks:
            return affected.filter("false")
        all_spans = union_all(run_concurrently(self.store.spark, tasks))
        spans, metrics = write_with_metrics(all_spans, checkpoint, first=F.min("low"))
        entries = get_loaded_in_spans(
            self.store.read(LEDGER).filter(col("seq") >= metrics["first"]), spans
        )
        return checkpoint(self.read_again(entries.withColumn("effect", lit(0)), feeds))

    def _parents(self, table: Table, lookup_keys: DataFrame) -> DataFrame:
        keys = self.store.look_up(table, lookup_keys).select(*table.key)
        if table not in self.arrivals:
            return keys
        return keys.join(self.arrivals[table], list(table.key), "left")

    def _note_newcomers(self, loaded: DataFrame, existing_rosters: DataFrame) -> None:
        roster_rows = extract_row_versions(loaded.filter("effect > 0"), ROSTERS)
        first_seen = roster_rows.groupBy(*ROSTERS.key).agg(F.min("turn").alias("since"))
        new_entries = first_seen.join(existing_rosters, list(ROSTERS.key), "left_anti")
        self.arrivals[ROSTERS] = checkpoint(new_entries)

    def _merge_in_turn(
        self,
        loaded: DataFrame,
        target_tables: Sequence[Table],
        unchanged_tables: Collection[Table],
    ) -> None:
        for table in target_tables:
            if table not in unchanged_tables or not self.store.owns(table):
                versions = extract_row_versions(loaded, table)
                # A run rarely has two versions of a row, so partial aggregation would not reduce
                # the shuffle. One repartition by key is reused to group the runs, order them and
                # combine them with the stored rows.
                self._merge(
                    table,
                    versions.repartition(*table.key) if self.many_runs else versions,
                )

    def _merge(self, table: Table, versions: DataFrame) -> None:
        if table not in self.options.merged_tables:
            return
        if self.many_runs:
            self.store.upsert(
                table, collapse_runs(versions, self.store.scan(table), table)
            )
        else:
            self.store.upsert(table, get_latest_row_versions(versions, table))
        logger.info("Wrote %s", table.name)
        if self.options.on_write:
            self.options.on_write(table)

    def _quarantine(
        self,
        responses: DataFrame,
        entries: DataFrame,
        n_rejected: int,
        revised_feeds: Sequence[Feed] | None,
    ) -> None:
        """Quarantine rejected responses. Bodies are not cached, so they are re-read by seq."""
        if not n_rejected and self.store.owns(QUARANTINE):
            return
        rejected = entries.filter("reason IS NOT NULL")
        rejected_seqs = (broadcast if is_broadcastable(n_rejected) else large)(
            rejected.select("seq")
        )
        bodies = responses.select("seq", "body").join(rejected_seqs, "seq", "left_semi")
        if revised_feeds:
            revised_seqs = rejected.filter("revision > 0").select("seq")
            bodies = bodies.union(
                with_bodies(revised_seqs, self._log_since, revised_feeds)
            )
        if revised_feeds or "revision" in responses.columns:
            already_quarantined = (
                self.store.read(QUARANTINE)
                .select("seq")
                .join(rejected_seqs, "seq", "left_semi")
            )
            rejected = rejected.join(already_quarantined, "seq", "left_anti")
        self.store.append(
            QUARANTINE, rejected.join(deduplicate_responses(bodies), "seq", "left")
        )


def extract_row_versions(responses: DataFrame, table: Table) -> DataFrame:
    """Explode validated responses into a table's retained rows, with their lineage columns."""
    lineage_columns = [name for name in _LINEAGE_COLUMNS if name in responses.columns]
    if table is ROSTERS:
        distinct_teams_sql = (
            f"explode(array_distinct({retained_rows_sql(table)}.team_key)) AS team_key"
        )
        return responses.selectExpr(
            *lineage_columns, "requested AS event_key", distinct_teams_sql
        )
    return responses.selectExpr(*lineage_columns, f"inline({retained_rows_sql(table)})")


def _seasons_sql(target_tables: Sequence[Table]) -> str:
    """Build SQL for the seasons of a response's rows.

    A match's key may refer to a different season than the request.
    """
    keys = "comp_matches.key" if tables.MATCHES in target_tables else "array()"
    season = tables.partition_by_tournament("one").value
    return (
        f"array_distinct(transform(concat(array(requested), {keys}), one -> {season}))"
    )


def _parse_row_lists(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return with_row_lists(parse_responses(responses, feeds), tables_of(*feeds)).drop(
        "body"
    )
