"""Load rosters, matches, rankings and alliances for live tournaments as responses arrive.

The tables always match the result of applying all received responses one by one in ``seq`` order.
In-order responses are merged directly. A late response can change the effect of subsequent ones,
so its tournament is rolled back to the last restore point before it and the journal is replayed
from there. Each batch reads and rewrites only the partitions of the tournaments it affects.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from fieldhouse.model import tables
from fieldhouse.model.feeds import DETAIL_FEEDS, LOG_SCHEMA, MATCH_FEED, OK
from fieldhouse.model.tables import LEDGER, partition_by_tournament, derived_table
from fieldhouse.operators.frames import (
    aggregate_by_key,
    union_all,
    with_group_aggregates,
)
from fieldhouse.operators.graphs import connected_components, with_component
from fieldhouse.operators.lateness import get_latest_entries
from fieldhouse.operators.payloads import (
    is_in_feeds,
    select_feed_responses,
    deduplicate_responses,
)
from fieldhouse.operators.scopes import Scope, events_in_scope, with_endpoints
from fieldhouse.plans.ledger import filter_unprocessed
from fieldhouse.plans.loader import Loader
from fieldhouse.plans.refresh import compute_event_totals, stage_intake
from fieldhouse.runtime import (
    DEFAULT_RUN_TIME,
    Keep,
    checkpoint,
    write_with_metrics,
    run_concurrently,
    scratch_space,
)
from fieldhouse.sources.files import Folder
from fieldhouse.sources.layout import Layout
from fieldhouse.sources.store import Store
from fieldhouse.streaming import restore_points
from fieldhouse.streaming.sink import run_stream_to_completion, write_stream_to_store

# Save a new restore point once a tournament has applied this many responses since the last one.
RESPONSES_PER_RESTORE_POINT = 64

# Per requested tournament: the latest applied seq and the responses since its last restore point.
APPLIED = derived_table(
    "live_applied",
    ("requested",),
    partition_by_tournament("requested"),
    requested="string",
    seq="bigint",
    n_unsaved="bigint",
)

# The matches listed in each requested tournament's responses, with the event key given for each.
LISTED_MATCHES = derived_table(
    "live_listed_matches",
    ("requested", "match_key", "event_key"),
    partition_by_tournament("match_key"),
    requested="string",
    match_key="string",
    event_key="string",
)

# A small edge list of tournaments whose responses list the same match or reference each other.
LINKS = derived_table("live_links", ("a", "b"), a="string", b="string")

_JOB_NAME = "live_load"
_JOURNAL_PARTITION_COLUMNS = ["season", "bucket"]


def start_live_load(
    log: DataFrame,
    output_dir: str,
    every_seconds: int | None = None,
    *,
    store_dir: str,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
    responses_per_point: int = RESPONSES_PER_RESTORE_POINT,
) -> StreamingQuery:
    """Stream updates for the live tournaments in ``store_dir`` into a separate ``output_dir``.

    ``clock`` supplies each batch's run time, which determines the live tournaments and timestamps
    the rows. The stream must be the only writer to the output.
    """
    spark = log.sparkSession
    if Folder(spark, store_dir).uri == Folder(spark, output_dir).uri:
        raise ValueError(
            "A replay may need the store, so the stream must write elsewhere."
        )

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        with scratch_space(spark) as materialize:
            _MicroBatch(
                store, store_dir, clock(), responses_per_point, materialize
            ).load(batch_df)

    ok_responses_df = log.filter(col("status") == OK)
    return write_stream_to_store(
        ok_responses_df, _JOB_NAME, output_dir, apply_batch, every_seconds, store_dir
    )


def stream_live_load(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stream the full log into the tournaments live at ``run_time`` and return their totals."""
    start_query = partial(start_live_load, store_dir=data_dir, clock=lambda: run_time)
    store = Store.for_writing(
        spark,
        run_stream_to_completion(spark, data_dir, start_query).folder,
        source=data_dir,
    )
    return compute_event_totals(
        store, events_in_scope(store.read(tables.EVENTS), Scope.LIVE, run_time)
    )


@dataclass(frozen=True)
class _MicroBatch:
    """Processes a single micro-batch.

    Tournaments are independent unless linked. Directly or transitively linked tournaments form a
    connected ``component`` that is ordered, snapshotted and replayed as a unit.
    """

    store: Store
    store_dir: str
    run_time: datetime
    responses_per_point: int
    keep: Keep

    def load(self, batch_df: DataFrame) -> None:
        in_scope_df = stage_intake(
            self.store, batch_df, DETAIL_FEEDS, Scope.LIVE, self.run_time
        )
        unprocessed_df = deduplicate_responses(
            filter_unprocessed(in_scope_df, self.store)
        )
        pending_df, metrics = write_with_metrics(
            unprocessed_df, self.keep, n_rows=count("*")
        )
        if not metrics["n_rows"]:
            return
        write_tasks = [
            partial(self._add_to_journal, pending_df),
            partial(_upsert_links, self.store, pending_df),
        ]
        run_concurrently(self.store.spark, write_tasks)
        members_df, metrics = write_with_metrics(
            self._members(pending_df), checkpoint, is_overtaken=bool_or("is_overtaken")
        )
        if metrics["is_overtaken"]:
            replay_df = self._rewind(members_df.filter("is_overtaken"))
            pending_df = replay_df.unionByName(
                pending_df.withColumn("revision", lit(0))
            )
        self._apply(pending_df, members_df)

    def _members(self, pending_df: DataFrame) -> DataFrame:
        """Return the tournaments in components with pending responses, with ``first_due`` seqs."""
        components_df = connected_components(self.store.read(LINKS))
        seq_dfs = [
            pending_df.selectExpr("requested", "seq AS due"),
            self.store.read(APPLIED).selectExpr("requested", "seq AS applied"),
        ]
        seqs_df = with_component(union_all(seq_dfs), "requested", components_df)
        has_late_response = F.min("due") < F.max("applied")
        bounds_df = aggregate_by_key(
            seqs_df,
            ["component"],
            first_due=F.min("due"),
            is_overtaken=has_late_response,
        )
        tournaments_df = seqs_df.select("requested", "component").distinct()
        return tournaments_df.join(
            bounds_df.filter("first_due IS NOT NULL"), "component"
        )

    def _rewind(self, members_df: DataFrame) -> DataFrame:
        """Roll tournaments back to before their late responses and return the responses to replay.

        If many responses lie between the restore point and the late response, they are replayed
        first to save a restore point there. Otherwise a steady stream of late responses would
        invalidate every new restore point.
        """
        points_df = restore_points.resolve_restore_points(self.store, members_df)
        replay_df = self.keep(self._journalled(points_df))
        base_store = Store.open(self.store.spark, self.store_dir)
        restore_points.restore(
            self.store, base_store, points_df, _extract_listed_matches(replay_df)
        )
        self.store.upsert(
            APPLIED, points_df.selectExpr("requested", "seq", "0L AS n_unsaved")
        )

        flagged_df = replay_df.join(members_df, "requested").withColumn(
            "before", expr("seq < first_due")
        )
        counted_df = with_group_aggregates(
            flagged_df, ["component"], n_before=count_if("before")
        )
        is_first_pass = col("before") & (col("n_before") >= self.responses_per_point)
        first_pass_df = counted_df.filter(is_first_pass).select(*replay_df.columns)
        if first_pass_df.isEmpty():
            return replay_df
        self._apply(first_pass_df, members_df)
        return counted_df.filter(~is_first_pass).select(*replay_df.columns)

    def _apply(self, responses: DataFrame, members_df: DataFrame) -> None:
        """Load responses newer than all applied ones, and save any restore points that are due."""
        sequenced_df = responses.withColumn("turn", col("seq"))
        Loader(self.store, None, self.run_time).load(sequenced_df, DETAIL_FEEDS)
        progress_df = self.store.read(APPLIED, near=members_df).union(
            responses.selectExpr("requested", "seq", "1L")
        )
        applied_df = aggregate_by_key(
            progress_df, ["requested"], seq=F.max("seq"), n_unsaved=F.sum("n_unsaved")
        )
        needs_snapshot = F.sum("n_unsaved") >= self.responses_per_point
        applied_df, metrics = write_with_metrics(
            with_group_aggregates(
                applied_df.join(members_df, "requested"),
                ["component"],
                last=F.max("seq"),
                is_due=needs_snapshot,
            ),
            checkpoint,
            is_due=bool_or("is_due"),
        )
        if metrics["is_due"]:
            to_snapshot_df = applied_df.filter("is_due").selectExpr(
                "requested", "last AS seq"
            )
            restore_points.save(self.store, to_snapshot_df)
        n_unsaved_expr = "IF(is_due, 0, n_unsaved) AS n_unsaved"
        self.store.upsert(
            APPLIED, applied_df.selectExpr("requested", "seq", n_unsaved_expr)
        )

    @property
    def _journal(self) -> str:
        return f"{self.store.folder}/_streams/{_JOB_NAME}_journal"

    def _filed(self, df: DataFrame) -> DataFrame:
        return Layout(self.store.buckets).labelled(df, APPLIED)

    def _add_to_journal(self, responses: DataFrame) -> None:
        """Append accepted responses to the Parquet journal. Retrying only adds duplicates."""
        journal_df = self._filed(responses.withColumn("status", lit(OK)))
        rebalanced_df = journal_df.hint("rebalance", *_JOURNAL_PARTITION_COLUMNS)
        rebalanced_df.write.parquet(self._journal, "append", _JOURNAL_PARTITION_COLUMNS)

    def _journalled(self, points_df: DataFrame) -> DataFrame:
        """Read the responses applied after each tournament's ``seq``, or all of them if it is null.

        Each response keeps its original run time.
        """
        lower_bound = coalesce("seq", lit(-(2**63))).alias("after")
        bounds_df = self._filed(points_df.select("requested", lower_bound))
        min_seq, seasons, buckets = bounds_df.agg(
            F.min("after"), *map(collect_set, _JOURNAL_PARTITION_COLUMNS)
        ).first()
        endpoints_df = with_endpoints(bounds_df, DETAIL_FEEDS).select(
            "endpoint", "after"
        )
        ledger_df = (
            self.store.read(LEDGER)
            .filter(col("seq") > min_seq)
            .join(endpoints_df, "endpoint")
        )
        applied_df = get_latest_entries(ledger_df.filter("seq > after"))
        journal_df = (
            self.store.spark.read.schema(f"{LOG_SCHEMA}, season int, bucket int")
            .parquet(self._journal)
            .filter(col("season").isin(seasons) & col("bucket").isin(buckets))
            .filter(col("seq") > min_seq)
            .drop(*_JOURNAL_PARTITION_COLUMNS)
        )
        revisions_df = applied_df.selectExpr(
            "seq", "run_time", "revision + 1 AS revision"
        )
        return deduplicate_responses(
            select_feed_responses(journal_df, DETAIL_FEEDS).join(revisions_df, "seq")
        )


def _extract_listed_matches(responses: DataFrame) -> DataFrame:
    """Extract match and event keys. Lenient parsing is safe, as extra rows only widen a replay."""
    matches_expr = (
        "inline(from_json(body, 'array<struct<key:string, event_key:string>>'))"
    )
    matches_df = responses.filter(is_in_feeds([MATCH_FEED])).selectExpr(
        "requested", matches_expr
    )
    return checkpoint(matches_df.dropna().toDF(*LISTED_MATCHES.columns).distinct())


def _upsert_links(store: Store, responses: DataFrame) -> None:
    matches_df = _extract_listed_matches(responses)
    write_tasks = [
        partial(store.upsert, LISTED_MATCHES, matches_df),
        partial(restore_points.note_matches, store, matches_df),
    ]
    run_concurrently(store.spark, write_tasks)
    listed_df = store.read(LISTED_MATCHES, near=matches_df)
    min_requested_df = aggregate_by_key(
        listed_df, ["match_key"], first=F.min("requested")
    )
    links_df = listed_df.join(min_requested_df, "match_key").selectExpr(
        "requested AS a", "explode(array(first, event_key)) AS b"
    )
    store.upsert(LINKS, links_df.filter("a <> b").distinct())
