"""A directory of Parquet tables with atomic multi-table commits.

A store starts as plain ``<table>.parquet`` files or directories. Parquet cannot be overwritten
while it is being read, so a job writes modified partitions to new directories and then updates a
single manifest that lists the current ones. A response's rows and its etag therefore become visible
together, and an interrupted job leaves the tables unchanged. Only one job may write at a time.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from fieldhouse.model.tables import CLOSING_WEEKS, Table
from fieldhouse.operators import merge
from fieldhouse.operators.frames import (
    is_broadcastable,
    broadcast_if_small,
    large,
    union_all,
)
from fieldhouse.runtime import checkpoint, write_with_metrics
from fieldhouse.sources import layout
from fieldhouse.sources.files import Folder
from fieldhouse.sources.layout import Layout

MANIFEST_FILE = "_current.json"

# By default, a new store gets one bucket per this many bytes of source data.
BYTES_PER_BUCKET = 1 << 28
MAX_BUCKETS = 512

# Once appends bring a partition to this many directories, all but the largest are compacted.
MAX_FOLDERS_PER_PARTITION = 8


@dataclass
class Store:
    """A job's view of the tables: the last committed state plus its own uncommitted writes.

    ``paths`` maps each table to its directories. ``progress`` records each job's committed offset,
    so a restarted job can skip completed work. Each week's tournaments are distributed over a
    fixed number of ``buckets``, so updating a tournament rewrites only its bucket.
    """

    spark: SparkSession
    folder: str
    paths: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, str] = field(default_factory=dict)
    buckets: int = 1
    _layouts: dict[tuple, Layout] = field(
        default_factory=dict, repr=False, compare=False
    )
    _spared_seasons: Sequence[int] = field(default=(), repr=False, compare=False)

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> "Store":
        """Open an existing store at its last committed state."""
        root = Folder(spark, store_dir)
        if not root.exists():
            raise FileNotFoundError(f"There is no store at {store_dir}")
        if root.contains(MANIFEST_FILE):
            manifest = json.loads(root.read_text(MANIFEST_FILE))
        else:
            parquet_names = [name for name in root.names() if name.endswith(".parquet")]
            manifest = {
                "paths": {
                    name.removesuffix(".parquet"): [name] for name in parquet_names
                }
            }
        for table_paths in manifest["paths"].values():
            table_paths[:] = [f"{root.uri}/{name}" for name in table_paths]
        return cls(spark, root.uri, **manifest)

    @classmethod
    def for_writing(
        cls,
        spark: SparkSession,
        store_dir: str,
        source: str | None = None,
        buckets: int | None = None,
    ) -> "Store":
        """Open a store for writing at ``store_dir``, which need not exist yet.

        Each table is read from the ``source`` store until the job has written it in full to its
        own directory. ``buckets`` is ignored after the first commit.
        """
        root = Folder(spark, store_dir)
        source_root = Folder(spark, source or store_dir)
        store = cls.open(spark, store_dir) if root.exists() else cls(spark, root.uri)
        base = store if source_root.uri == root.uri else cls.open(spark, source)
        store.paths, store.progress = (
            base.paths | store.paths,
            base.progress | store.progress,
        )
        if not root.contains(MANIFEST_FILE):
            buckets_by_size = min(source_root.size() // BYTES_PER_BUCKET, MAX_BUCKETS)
            store.buckets = buckets or max(base.buckets, buckets_by_size)
        return store

    def has(self, table: Table) -> bool:
        return table.name in self.paths

    def owns(self, table: Table) -> bool:
        """Return whether the table is in this store's directory, not just in the source store."""
        return self.has(table) and self._owns(self.paths[table.name])

    def is_partitioned(self, table: Table) -> bool:
        """Return whether this store owns the table and stores it as separate partitions."""
        return self.owns(table) and any(map(layout.place_of, self.paths[table.name]))

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. A missing table is empty.

        If ``near`` is given, partitions that cannot contain any of its rows are pruned.
        """
        return self.scan(table, near).selectExpr(
            *(column.name for column in table.stored_fields)
        )

    def scan(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but include the provenance and partition columns.

        Filters and joins on partition columns such as ``season`` let Spark prune partitions.
        """
        paths = self.paths.get(table.name, [])
        if near is not None and self.is_partitioned(table):
            partitioned_df = self._layout().labelled(near, table)
            paths = layout.prune_partitions(
                paths,
                partitioned_df.agg(layout.collect_partition_paths(table)).first()[0],
            )
        return self._scan(table, paths)

    def look_up(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return a :meth:`scan` of the table, semi-joined to ``keys_df`` on all of its columns."""
        keys_df, n_keys, paths = self._locate(table, keys_df.distinct())
        hinted_keys_df = (
            broadcast(keys_df) if is_broadcastable(n_keys) else large(keys_df)
        )
        return self._scan(table, paths).join(
            hinted_keys_df, keys_df.columns, "left_semi"
        )

    def create(self, table: Table) -> None:
        """Create a missing table as a single empty file with its declared schema."""
        self.overwrite(replace(table, partitioning=None), self.read(table))

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(
            table, self._layout().gathered(df, table), self.paths.get(table.name, [])
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows in new directories without a shuffle, and return them as stored."""
        if self.has(table) and table.partitioning and not self.is_partitioned(table):
            self.overwrite(table, self.scan(table))
        new_paths = self._write(table, self._layout().labelled(df, table), [])
        if not table.partitioning:
            self.overwrite(table, self.scan(table))
        for partition in map(layout.place_of, new_paths):
            partition_paths = [
                path
                for path in self.paths[table.name]
                if layout.place_of(path) == partition
            ]
            if len(partition_paths) >= MAX_FOLDERS_PER_PARTITION:
                small_paths = sorted(
                    partition_paths, key=lambda path: Folder(self.spark, path).size()
                )[:-1]
                self._write(
                    table,
                    self._layout().gathered(self._scan(table, small_paths), table),
                    small_paths,
                )
        return self._scan(table, new_paths).select(*table.columns)

    def upsert(
        self, table: Table, df: DataFrame, key: Sequence[str] | None = None
    ) -> None:
        """Upsert rows by key; see :func:`fieldhouse.operators.merge.upsert`.

        Partitions are derived from the table's own key, so a custom ``key`` rewrites all of them.
        """
        merge_fn = partial(merge.upsert, table=table, key=key)
        if key and table.partitioning:
            self.overwrite(table, merge_fn(self.scan(table), df))
        else:
            self._change(table, df, key or table.key, merge_fn)

    def replace(self, table: Table, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns, then insert ``df``."""

        def delete_and_insert(
            existing_df: DataFrame, delete_keys_df: DataFrame
        ) -> DataFrame:
            retained_df = existing_df.join(delete_keys_df, keys_df.columns, "left_anti")
            return layout.to_storage_schema(retained_df, table).union(
                layout.to_storage_schema(df, table)
            )

        self._change(table, keys_df, keys_df.columns, delete_and_insert)

    @contextmanager
    def sparing(self, seasons: Sequence[int]) -> Iterator[None]:
        """Declare that no write within this context modifies rows of the given seasons.

        Those rows can then bypass the merge when a table is first copied from the source store.
        """
        self._spared_seasons = seasons
        try:
            yield
        finally:
            self._spared_seasons = ()

    def commit(self, job_name: str | None = None, offset: str = "") -> None:
        """Atomically publish all pending writes and record ``offset`` as the job's progress."""
        progress = self.progress | ({job_name: offset} if job_name else {})
        # Use relative paths so that the store can be copied to another location.
        relative_paths = {
            table: [path.removeprefix(f"{self.folder}/") for path in paths]
            for table, paths in self.paths.items()
            if self._owns(paths)
        }
        manifest = {
            "paths": relative_paths,
            "progress": progress,
            "buckets": self.buckets,
        }
        Folder(self.spark, self.folder).write_text(
            MANIFEST_FILE, json.dumps(manifest, indent=1)
        )
        self.progress = progress

    def _owns(self, paths: list[str]) -> bool:
        return all(path.startswith(f"{self.folder}/") for path in paths)

    def _layout(self) -> Layout:
        cache_key = (
            tuple(self.paths[CLOSING_WEEKS.name]) if self.owns(CLOSING_WEEKS) else ()
        )
        if cache_key not in self._layouts:
            weeks_df = (
                broadcast_if_small(self.read(CLOSING_WEEKS)) if cache_key else None
            )
            self._layouts[cache_key] = Layout(self.buckets, weeks_df)
        return self._layouts[cache_key]

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        return layout.read_partitions(self.spark, table, paths)

    def _write(
        self, table: Table, partitioned_df: DataFrame, old_paths: list[str]
    ) -> list[str]:
        """Write rows to new directories that replace ``old_paths``, and return the new paths."""
        new_paths = layout.write_partitions(
            partitioned_df, table, f"{self.folder}/{table.name}"
        )
        self.paths[table.name] = sorted(
            {*self.paths.get(table.name, []), *new_paths} - {*old_paths}
        )
        return new_paths

    def _locate(self, table: Table, df: DataFrame) -> tuple[DataFrame, int, list[str]]:
        """Checkpoint ``df``, collecting its row count and affected paths in the same pass."""
        paths = self.paths.get(table.name, [])
        if not self.is_partitioned(table):
            checkpointed_df, metrics = write_with_metrics(
                df, checkpoint, n_rows=count("*")
            )
            return checkpointed_df, metrics["n_rows"], paths
        partitioned_df = self._layout().labelled(df, table)
        partitions_agg = layout.collect_partition_paths(table)
        checkpointed_df, metrics = write_with_metrics(
            partitioned_df, checkpoint, n_rows=count("*"), places=partitions_agg
        )
        result_df = checkpointed_df.drop(*table.partitioning.columns)
        return (
            result_df,
            metrics["n_rows"],
            layout.prune_partitions(paths, metrics["places"]),
        )

    def _change(
        self,
        table: Table,
        changes_df: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge changes into the rows with matching keys and rewrite the affected partitions.

        If the changes are small enough to broadcast, all other rows are copied without a shuffle.
        """
        has_target_layout = (
            self.is_partitioned(table) if table.partitioning else self.has(table)
        )
        if not has_target_layout and not self.owns(table):
            existing_df, skipped_dfs = self.scan(table), []
            if self._spared_seasons and "season" in existing_df.columns:
                is_skipped = col("season").isin(*self._spared_seasons).eqNullSafe(True)
                empty_df = self.spark.createDataFrame([], changes_df.schema).filter(
                    "false"
                )
                existing_df, skipped_dfs = existing_df.filter(~is_skipped), [
                    merge_fn(existing_df.filter(is_skipped), empty_df)
                ]
            self.overwrite(
                table, union_all([merge_fn(existing_df, changes_df), *skipped_dfs])
            )
            return
        changes_df, n_changes, paths = self._locate(table, changes_df)
        if not n_changes and self.owns(table):
            return
        existing_df = self._scan(table, paths)
        unchanged_dfs = []
        if has_target_layout and is_broadcastable(n_changes):
            keys_df = changes_df.select(*key)
            unchanged_dfs = self._layout().settled(
                merge.exclude_keys(existing_df, keys_df), table, paths
            )
            existing_df = merge.filter_by_keys(existing_df, keys_df)
        merged_df = self._layout().gathered(merge_fn(existing_df, changes_df), table)
        self._write(table, union_all([merged_df, *unchanged_dfs]), paths)
