"""Incremental loading of the monthly archive, refreshing the audit and marts after every file."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row

from deedflow.sources.csv_files import list_files, stream_files
from deedflow.streaming.sinks import drain
from deedflow.warehouse.arrivals import ARCHIVE_FOLDER
from deedflow.warehouse.loads import Load, LoadReport

log = logging.getLogger(__name__)


def follow_archive(
    load_run: Load, after_file: Callable[[Row], None] | None = None
) -> LoadReport:
    """Merge, publish and audit the archive's new files one at a time, in audit order, then stop.

    The stream only signals arrivals; the audit table determines the pending work. A redelivered
    batch is therefore a no-op, and calling this again resumes an interrupted run. A restore or
    truncation starts a new checkpoint, so rolled-back files are reprocessed.

    A file that cannot be loaded or published is marked FAILED and reported, and later files still
    load. `after_file` is called with each file's `audit_id` and `s3_path` on success or failure.
    For a large backlog `merge_archive` is cheaper, since the marts are then built only once.
    """
    warehouse = load_run.warehouse
    report = LoadReport([], {})

    def process_files(files: list[Row]) -> None:
        for file in files:
            file_report = _finish(load_run, file)
            report.loaded.extend(file_report.loaded)
            report.failed.update(file_report.failed)
            if after_file:
                after_file(file)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_run.adopt(batch_df)
        batch_paths = {file.path for file in batch_df.collect()}
        pending = load_run.unfinished_files()
        num_ready = next(
            (i for i, file in enumerate(pending, 1) if file.s3_path in batch_paths), 0
        )
        process_files(pending[:num_ready])

    # The stream orders files only by modification time, so register the backlog in order first.
    load_run.adopt(list_files(load_run.landing, ARCHIVE_FOLDER))
    file_stream = stream_files(load_run.landing, ARCHIVE_FOLDER, per_batch=1)
    checkpoint = (
        warehouse.root / f"checkpoints/archive-{warehouse.raw.current().generation}"
    )
    drain(
        warehouse.spark, checkpoint, file_stream.writeStream.foreachBatch(process_batch)
    )
    # A file stream cannot detect content redelivered at a previously seen path.
    process_files(load_run.unfinished_files())
    return report


def _finish(load_run: Load, file: Row) -> LoadReport:
    try:
        return load_run.resume(up_to=file.audit_id)
    except Exception as error:
        # If the failure could not be recorded, abort so that later files do not load out of order.
        if any(
            pending.audit_id == file.audit_id for pending in load_run.unfinished_files()
        ):
            raise
        log.warning("Failed %s: %s", file.s3_path, error)
        return LoadReport([], {file.s3_path: f"{type(error).__name__}: {error}"})
