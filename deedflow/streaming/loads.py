"""Streaming jobs that keep the raw and audit tables up to date."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from deedflow.functions.csv_records import is_well_formed
from deedflow.functions.dates import utc_now
from deedflow.sources.csv_files import parse_lines, read_lines, stream_files
from deedflow.sources.landing import LandingFolder
from deedflow.sources.versioned import VersionedTable
from deedflow.streaming.sinks import append_idempotent, merge_aggregates_into
from deedflow.warehouse.arrivals import ARCHIVE_FOLDER
from deedflow.warehouse.audit import apply_folded, aggregate_updates
from deedflow.warehouse.loads import Load
from deedflow.warehouse.raw import apply_change_files, load_annual_files, with_loaded_at


def merge_change_files(
    changes: DataFrame, raw: VersionedTable, now: datetime | None = None
) -> DataStreamWriter:
    """Merge change files, timestamped with `now` or the batch time. A file must not span batches.

    The table tracks applied files, so a redelivered batch is a no-op. There is no watermark, so
    corrections apply to sales of any age. Rejected files are logged and recorded in table metadata.
    """
    return changes.writeStream.foreachBatch(
        lambda batch_df, _: apply_change_files(raw, batch_df, now or utc_now())
    )


def merge_archive(load_run: Load) -> DataStreamWriter:
    """Merge new CSV files from the monthly archive, once per audit row, in audit order.

    Unregistered files are registered first. Call `load_run.resume()` afterwards to record the
    outcomes and rebuild the marts. It also merges content redelivered at a previously seen path,
    which a file stream cannot detect.
    """

    def merge_batch(files: DataFrame, batch_id: int) -> None:
        load_run.adopt(files)
        load_run.merge()

    return stream_files(load_run.landing, ARCHIVE_FOLDER).writeStream.foreachBatch(
        merge_batch
    )


def merge_annual_files(
    rows: DataFrame, raw: VersionedTable, now: datetime | None = None
) -> DataStreamWriter:
    """Append new sales from annual files. A file must not span batches.

    A redelivered file is skipped, but a file restaged under the same name is applied.
    """
    return rows.writeStream.foreachBatch(
        lambda batch_df, _: load_annual_files(
            raw, batch_df, now or utc_now(), skip_redelivered=True
        )
    )


def track_audit(updates: DataFrame, audit: VersionedTable) -> DataStreamWriter:
    """Apply status updates in event-time order, regardless of arrival order.

    The state is one fixed-size aggregate per file. There is no watermark, so no update is dropped.
    """
    return merge_aggregates_into(aggregate_updates(updates), audit, apply_folded)


def ingest_files(
    landing: LandingFolder,
    subfolder: str,
    rows: VersionedTable,
    quarantine: VersionedTable,
) -> DataStreamWriter:
    """Ingest new CSV files as raw rows, quarantining malformed lines unchanged."""

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        lines = read_lines(landing, [file.path for file in files.collect()])
        well_formed = is_well_formed(col("line_text"))
        append_idempotent(
            rows,
            with_loaded_at(parse_lines(lines.filter(well_formed)), utc_now()),
            batch_id,
        )
        append_idempotent(quarantine, lines.filter(~well_formed), batch_id)

    return stream_files(landing, subfolder).writeStream.foreachBatch(ingest_batch)
