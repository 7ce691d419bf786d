"""Write amplification report: rows a refresh wrote compared with rows it changed.

Partitions are rewritten in full, so changing one row also rewrites the unchanged rows in its
partition. If far more rows are copied than changed, the store needs more buckets.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from fieldhouse.model.tables import STORE_TABLES, Table
from fieldhouse.operators.frames import union_all
from fieldhouse.sources.layout import partition_path_expr, read_partitions
from fieldhouse.sources.store import Store


def compute_write_footprint(before: Store, after: Store, since: datetime) -> DataFrame:
    """Return one row per store table partition written by refreshes at or after ``since``.

    ``place`` is the partition path, and is empty for an unpartitioned table. Rows are counted as
    inserted, updated or carried over unchanged, based on their audit timestamps. Only those two
    columns of the new directories are read, so the report costs less than the refresh. The result
    is empty if nothing was written.
    """

    def read_written_rows(table: Table) -> DataFrame:
        old_paths, new_paths = (
            set(store.paths.get(table.name, [])) for store in (before, after)
        )
        return read_partitions(
            after.spark, table, sorted(new_paths - old_paths)
        ).select(
            lit(table.name).alias("table_name"),
            partition_path_expr(table).alias("place"),
            "created_at",
            "updated_at",
        )

    is_new, is_changed = (
        col(name) >= lit(since) for name in ("created_at", "updated_at")
    )
    return (
        union_all(map(read_written_rows, STORE_TABLES))
        .groupBy("table_name", "place")
        .agg(
            count_if(is_new).alias("n_inserted"),
            count_if(is_changed & ~is_new).alias("n_updated"),
            count_if(~is_changed & ~is_new).alias("n_carried"),
        )
    )
