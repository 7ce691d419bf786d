"""Write a stream to a store with exactly-once semantics across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldhouse.model.tables import Table
from fieldhouse.runtime import checkpoint, new_work_dir
from fieldhouse.sources.log import log_path, stream_log
from fieldhouse.sources.store import Store

# Starts a streaming query, given a stream of responses and an output directory.
type StreamJob = Callable[[DataFrame, str], StreamingQuery]
# Writes a micro-batch to a store. It must checkpoint a stateful batch to read it more than once.
type ApplyBatch = Callable[[Store, DataFrame], None]


def write_stream_to_store(
    stream_df: DataFrame,
    job_name: str,
    output_dir: str,
    apply_batch: ApplyBatch,
    every_seconds: int | None = None,
    source: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of ``stream_df`` to the store in ``output_dir`` and commit it.

    Each commit records the batch ID, so a batch replayed after a restart is not applied twice.
    If ``every_seconds`` is set, the query triggers at that interval; otherwise it processes the
    available data and stops. Tables missing from the output are read from the ``source`` store.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store.for_writing(spark, output_dir, source)
        if batch_id > int(store.progress.get(job_name, -1)):
            apply_batch(store, batch_df)
            store.commit(job_name, str(batch_id))
        else:
            # Force evaluation, because the streaming state only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_streams/{job_name}")
        .foreachBatch(commit_batch)
    )
    if every_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every_seconds} seconds").start()


def make_upsert_handler(table: Table) -> ApplyBatch:
    """Return a batch handler that upserts each micro-batch into ``table``."""
    return lambda store, batch_df: store.upsert(table, checkpoint(batch_df))


def run_stream_to_completion(
    spark: SparkSession, data_dir: str, start_query: StreamJob
) -> Store:
    """Run a streaming job over the full log in ``data_dir`` and return its output store."""
    output_dir = new_work_dir(spark, "stream")
    start_query(stream_log(spark, log_path(data_dir)), output_dir).awaitTermination()
    return Store.for_writing(spark, output_dir)
