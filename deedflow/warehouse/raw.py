"""Merge staged files, identified and ordered by `_source_file`, into a stored raw table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from deedflow.functions.cleaning import upper_trim
from deedflow.functions.dates import timestamp_literal
from deedflow.operators.merge import (
    ADD,
    CHANGE,
    DELETE,
    ChangeBacklog,
    upsert_by_key,
    find_rows_to_insert,
)
from deedflow.schemas import (
    ANNUAL,
    LOADED_AT,
    MONTHLY,
    SALE_FIELDS,
    SALE_ID,
    SOURCE_FILE,
)
from deedflow.sources.scratch import Scratch
from deedflow.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

CONFLICT_MESSAGE = "the file holds conflicting actions for a stored transaction id"


@dataclass(frozen=True)
class MergeOutcome:
    """The files that a merge applied, and those it rejected for conflicting actions."""

    applied: list[str]
    rejected: list[str]


class StagedFile(NamedTuple):
    """Metadata that a table records for a merged file. The digest covers all of the file's rows."""

    name: str
    file_type: str
    row_count: int
    digest: str | None
    rejected: bool = False


def with_loaded_at(df: DataFrame, now: datetime) -> DataFrame:
    """Add the run timestamp as the `_loaded_at` column."""
    return df.withColumn(LOADED_AT, timestamp_literal(now))


def change_backlog(
    raw: DataFrame,
    changes: DataFrame,
    action: str = "record_status",
    scratch: Scratch | None = None,
) -> ChangeBacklog:
    """Evaluate change files against raw rows, keeping only the columns of `raw`."""
    return ChangeBacklog(
        raw, changes, key=SALE_ID, batch=SOURCE_FILE, action=action, scratch=scratch
    )


def merged_files(table: VersionedTable) -> list[StagedFile]:
    """Return the staged files recorded in the table's metadata, oldest first."""
    return [
        StagedFile(*entry) for entry in table.current().notes.get("merged_files", [])
    ]


def load_annual_files(
    table: VersionedTable,
    staged_df: DataFrame,
    now: datetime,
    *,
    skip_redelivered: bool = False
) -> MergeOutcome:
    """Append sales from annual files whose ids are not in the table yet, regardless of status.

    Existing rows are neither updated nor rewritten. Reloading a file duplicates its rows with a
    null id, unless `skip_redelivered` is set and the file's name and rows match an earlier load.
    """
    processed_files, files = merged_files(table), _collect_staged_files(
        staged_df, ANNUAL, skip_redelivered
    )
    if skip_redelivered:
        files = [file for file in files if file not in processed_files]
    file_names = [file.name for file in files]
    if files:
        incoming_df = with_loaded_at(
            staged_df.filter(col(SOURCE_FILE).isin(file_names)), now
        )
        inserts_df = find_rows_to_insert(
            table.read(), incoming_df, SALE_ID, SOURCE_FILE
        )
        table.append(inserts_df, merged_files=processed_files + files)
    return MergeOutcome(file_names, [])


def apply_change_files(
    table: VersionedTable,
    changes: DataFrame,
    now: datetime,
    action: str = "record_status",
) -> MergeOutcome:
    """Apply add/change/delete files in order, committing a single new table version.

    The version also records which files were processed and which of them were rejected. File names
    include a checksum, so the same file is never applied twice.
    """
    processed_files, files = merged_files(table), _collect_staged_files(
        changes, MONTHLY
    )
    skipped_names = {file.name for file in processed_files}.intersection(
        file.name for file in files
    )
    for name in sorted(skipped_names):
        log.warning("Skipped %s: the table has seen it before", name)
    files = [file for file in files if file.name not in skipped_names]
    if not files:
        return MergeOutcome([], [])

    def build_metadata(rejected: list[str]) -> dict[str, Any]:
        files_with_status = [
            file._replace(rejected=file.name in rejected) for file in files
        ]
        return {"merged_files": processed_files + files_with_status}

    incoming_df = with_loaded_at(
        changes.filter(~col(SOURCE_FILE).isin(skipped_names)), now
    )
    rejected = merge_into(table, incoming_df, SOURCE_FILE, action, build_metadata)
    for name in rejected:
        log.warning("Rejected %s: %s", name, CONFLICT_MESSAGE)
    return MergeOutcome(
        [file.name for file in files if file.name not in rejected], rejected
    )


def merge_into(
    table: VersionedTable,
    changes: DataFrame,
    batch: str,
    action: str,
    build_metadata: Callable[[list], dict[str, Any]],
) -> list:
    """Merge changes into the table using a `ChangeBacklog` and return the rejected batches.

    `build_metadata` takes the rejected batches and returns the metadata for the new version.

    Only files containing an updated or deleted id are rewritten, and inserts are appended.
    A partitioned table has one directory per partition, and rewrites those that gain or lose a row.
    """
    with Scratch(table.spark) as scratch:
        backlog_factory = partial(
            ChangeBacklog, key=SALE_ID, batch=batch, action=action, scratch=scratch
        )
        if table.partition_by:
            backlog = backlog_factory(table.read(), changes)
            affected_partitions_df = (
                backlog.versions(touched_only=True)
                .select(table.partition_by)
                .distinct()
            )
            partition_values = [value for (value,) in affected_partitions_df.collect()]
            table.replace_partitions(
                backlog.merged(), partition_values, **build_metadata(backlog.rejected)
            )
        else:
            backlog = backlog_factory(
                table.read_with_files("_file"), changes, file="_file"
            )
            table.replace_files(
                *backlog.rewrite(table.read_files), **build_metadata(backlog.rejected)
            )
    return backlog.rejected


def upsert_changes(table: VersionedTable, changes: DataFrame, now: datetime) -> None:
    """Apply the latest change for each id, whether or not the id is already in the table.

    Unlike `apply_change_files`, this never drops a correction or rejects a file. It is idempotent.
    Within a file, a delete takes precedence over a change, and a change over an addition.
    """
    valid_df = changes.withColumn("action", expr(upper_trim("record_status"))).filter(
        col(SALE_ID).isNotNull() & col("action").isin(ADD, CHANGE, DELETE)
    )
    latest_change = F.max(struct(SOURCE_FILE, "action", *SALE_FIELDS[1:])).alias(
        "last_word"
    )
    with Scratch(table.spark) as scratch:
        latest_df = (
            valid_df.groupBy(SALE_ID).agg(latest_change).select(SALE_ID, "last_word.*")
        )
        latest_df = with_loaded_at(scratch.store(latest_df), now)
        table.replace(
            upsert_by_key(table.read(), latest_df, [SALE_ID], col("action") == DELETE)
        )


def _collect_staged_files(
    df: DataFrame, file_type: str, with_digests: bool = False
) -> list[StagedFile]:
    """Collect metadata for each source file, sorted by name. Digests require scanning all columns."""
    digest = (
        F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))
        if with_digests
        else lit(None)
    )
    file_stats = (
        df.groupBy(SOURCE_FILE).agg(count("*"), digest.cast("string")).collect()
    )
    return [StagedFile(name, file_type, *stats) for name, *stats in sorted(file_stats)]
