"""Exactly-once sinks and helpers for running streaming jobs over all available input."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from deedflow.operators.merge import upsert_by_key
from deedflow.session import overridden
from deedflow.sources.folders import Folder
from deedflow.sources.scratch import Scratch
from deedflow.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_PROGRESS_RETENTION_CONF = {"spark.sql.streaming.numRecentProgressUpdates": "100000"}
_PARTITIONS_FILE = "_state_partitions"


def drain(
    spark: SparkSession,
    checkpoint: str,
    *jobs: DataStreamWriter,
    settings: Mapping[str, str] | None = None,
) -> int:
    """Run jobs concurrently from their checkpoints over all available input, then stop.

    A query copies the session config at startup, so `settings` apply only to these jobs.
    Returns the number of late rows dropped by watermarks, and logs a warning if there are any.
    """
    queries = []
    try:
        with overridden(spark, {**_PROGRESS_RETENTION_CONF, **(settings or {})}):
            for index, job in enumerate(jobs):
                job = job.option("checkpointLocation", f"{checkpoint}/{index}")
                queries.append(job.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    batches = (batch for query in queries for batch in query.recentProgress)
    num_late_rows = sum(
        op.numRowsDroppedByWatermark for batch in batches for op in batch.stateOperators
    )
    if num_late_rows:
        log.warning(
            "The watermark of %s dropped %d late rows", checkpoint, num_late_rows
        )
    return num_late_rows


def state_partitions(
    spark: SparkSession, checkpoint: str, default: int | None = None
) -> int:
    """Return a checkpoint's state partition count, initialized from `default` or the session.

    Spark fixes this count for the lifetime of a checkpoint, and salt counts must stay fixed too.
    """
    folder = Folder(spark, checkpoint)
    if not folder.holds(_PARTITIONS_FILE):
        num_partitions = default or spark.conf.get("spark.sql.shuffle.partitions")
        folder.create_text(_PARTITIONS_FILE, str(num_partitions))
    return int(folder.read_text(_PARTITIONS_FILE))


def to_parquet(df: DataFrame, location: str) -> DataStreamWriter:
    """Append a stream to a Parquet folder using Spark's built-in file sink."""
    return df.writeStream.format("parquet").option("path", location)


def append_idempotent(table: VersionedTable, df: DataFrame, batch_id: int) -> None:
    """Append rows inside `foreachBatch`, using the query and batch IDs to skip redeliveries."""
    batch_key = [
        table.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
        batch_id,
    ]
    if table.current().notes.get("last_batch") != batch_key:
        table.append(df, last_batch=batch_key)


def append_batches(
    df: DataFrame, table: VersionedTable, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Append each batch's transformed rows exactly once."""
    return df.writeStream.foreachBatch(
        lambda batch_df, batch_id: append_idempotent(
            table, transform(batch_df), batch_id
        )
    )


def merge_aggregates_into(
    aggregates: DataFrame,
    table: VersionedTable,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataStreamWriter:
    """After each batch, overwrite the table with `merge_fn(current rows, updated aggregates)`.

    The aggregates are cumulative over the whole stream, so merging a batch is idempotent.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(table.spark) as scratch:
            # Evaluating the batch updates the state store, so materialize it exactly once first.
            table.replace(merge_fn(table.read(), scratch.store(batch_df)))

    return aggregates.writeStream.outputMode("update").foreachBatch(merge_batch)


def upsert_into(
    aggregates: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table by `keys`."""
    return merge_aggregates_into(
        aggregates, table, lambda target, updates: upsert_by_key(target, updates, keys)
    )
