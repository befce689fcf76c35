"""The file audit table: one row per landed file version, maintained through status updates."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from deedflow.functions.dates import timestamp_literal
from deedflow.schemas import (
    AUDIT_SCHEMA,
    AUDIT_UPDATE_SCHEMA,
    FAILED,
    FEED_SOURCE,
    LANDED,
    LOADED,
)
from deedflow.sources.inputs import create_control_table
from deedflow.sources.versioned import VersionedTable

_UPDATED_COLUMNS = (
    "status",
    "row_count",
    "error_message",
    "completed_ts",
    "updated_ts",
)


class StatusChange(NamedTuple):
    """A status update for one file. A row count or error message of None keeps the stored value."""

    audit_id: int
    status: str
    row_count: int | None = None
    error_message: str | None = None


def next_audit_id(audit: DataFrame) -> int:
    return (audit.agg(F.max("audit_id")).first()[0] or 0) + 1


def build_landed_rows(files: DataFrame, now: datetime) -> DataFrame:
    """Build audit rows for files with an `audit_id`, `file_type`, `file_checksum` and `s3_path`."""
    columns = {
        "source_name": lit(FEED_SOURCE),
        "file_name": substring_index("s3_path", "/", -1),
        "status": lit(LANDED),
        "started_ts": timestamp_literal(now),
        "updated_ts": timestamp_literal(now),
    }
    for name in ("row_count", "error_message", "completed_ts"):
        columns[name] = lit(None).cast(AUDIT_SCHEMA[name].dataType)
    return files.withColumns(columns).select(*AUDIT_SCHEMA.names)


def aggregate_updates(updates: DataFrame) -> DataFrame:
    """Aggregate updates into one row per `audit_id`, with columns named `new_<column>`.

    Each column takes its latest non-null value. As a plain aggregation, this is unaffected by
    ordering and duplicates, allows partial aggregation before the shuffle, and also works on a
    stream.
    """

    def latest_non_null(name: str) -> Column:
        order_key = when(col(name).isNotNull(), struct("updated_ts", "update_id"))
        return max_by(name, order_key).alias(f"new_{name}")

    is_completed = col("status").isin(LOADED, FAILED)
    return updates.groupBy("audit_id").agg(
        latest_non_null("status"),
        latest_non_null("row_count"),
        latest_non_null("error_message"),
        F.max(when(is_completed, col("updated_ts"))).alias("new_completed_ts"),
        F.max("updated_ts").alias("new_updated_ts"),
    )


def apply_folded(audit: DataFrame, aggregated_df: DataFrame) -> DataFrame:
    """Apply the output of `aggregate_updates` to the audit rows, ignoring unknown IDs."""
    columns = {name: coalesce(f"new_{name}", name) for name in _UPDATED_COLUMNS}
    return (
        audit.join(aggregated_df, "audit_id", "left")
        .withColumns(columns)
        .select(*audit.columns)
    )


def apply_updates(audit: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to the audit rows, ordered by `updated_ts`, then `update_id`.

    Any status transition is allowed, and a later success does not clear an earlier error message.
    """
    return apply_folded(audit, aggregate_updates(updates))


def with_statuses(
    audit: DataFrame, changes: Sequence[StatusChange], now: datetime
) -> DataFrame:
    """Return the audit rows with the status changes from one pipeline step applied."""
    rows = [(update_id, *change, now) for update_id, change in enumerate(changes)]
    updates = create_control_table(audit.sparkSession, rows, AUDIT_UPDATE_SCHEMA)
    return apply_updates(audit, updates.coalesce(1))


def record_statuses(
    audit: VersionedTable, changes: Sequence[StatusChange], now: datetime
) -> None:
    """Write the status changes from one pipeline step to the audit table in a single commit."""
    if changes:
        audit.replace(with_statuses(audit.read(), changes, now))


def requeue(audit: VersionedTable, audit_id: int, now: datetime, **notes: Any) -> None:
    """Reset a file to LANDED and clear its row count, since a count marks a completed merge."""
    requeued_df = with_statuses(audit.read(), [StatusChange(audit_id, LANDED)], now)
    row_count = when(col("audit_id") != audit_id, col("row_count"))
    audit.replace(requeued_df.withColumn("row_count", row_count), **notes)


def record_failure(
    audit: VersionedTable, audit_ids: Sequence[int], error: Exception, now: datetime
) -> None:
    """Mark files as FAILED and record the error message."""
    message = f"{type(error).__name__}: {error}"
    changes = [
        StatusChange(audit_id, FAILED, error_message=message) for audit_id in audit_ids
    ]
    record_statuses(audit, changes, now)
