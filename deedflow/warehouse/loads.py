"""Audited load pipeline that takes downloaded files to the marts in four resumable steps.

1. `land`: write new files to the landing folder and register them as LANDED.
2. `merge`: validate all LANDED files and merge them, in order, into one new version of the raw
   table. That version's metadata also records each file's outcome.
3. `audit_merge`: mark the files STAGED or FAILED based on those outcomes.
4. `publish`: rebuild the marts and mark the STAGED files LOADED.

Each step derives its pending work from persisted tables alone, so rerunning an interrupted load
resumes it. Rows and outcomes are committed together, so no file is ever merged twice.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, lit, substring_index, when

from deedflow.operators.checks import Check
from deedflow.operators.merge import ADD, find_rows_to_insert
from deedflow.schemas import (
    ANNUAL,
    FAILED,
    FEED_SOURCE,
    LANDED,
    MONTHLY,
    SALE_ID,
    SOURCE_FILE,
    STAGED,
)
from deedflow.sources.csv_files import NOT_FOUND, CsvScan, scan_csv
from deedflow.sources.inputs import create_control_table
from deedflow.sources.landing import LandingFolder
from deedflow.sources.scratch import Scratch
from deedflow.warehouse.arrivals import (
    ANNUAL_PATH,
    ARCHIVE_FOLDER,
    land_deliveries,
    register_files,
)
from deedflow.warehouse.audit import (
    StatusChange,
    build_landed_rows,
    next_audit_id,
    record_failure,
    record_statuses,
    requeue,
    with_statuses,
)
from deedflow.warehouse.catalog import Warehouse
from deedflow.warehouse.marts import Revision, marts_are_current, rebuild_marts
from deedflow.warehouse.raw import (
    CONFLICT_MESSAGE,
    StagedFile,
    merge_into,
    merged_files,
    with_loaded_at,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The result of a run: loaded file paths, and failed file paths with their error messages."""

    loaded: list[str]
    failed: dict[str, str]


class Load:
    """A single run of the load pipeline, with `now` as its run timestamp.

    A delivery is read from `lines_df` if provided, otherwise from the file at its `location`.
    A malformed or conflicting file is reported as failed without blocking later files. Any other
    error marks the in-progress files FAILED and is re-raised.

    This includes rebuilt marts failing any of the `required_tests`. The marts are not published,
    but the merged rows stay in the raw table, where a later change file can correct them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing: LandingFolder,
        now: datetime,
        required_tests: Sequence[Check] = (),
    ):
        self.warehouse = warehouse
        self.landing = landing
        self.now = now
        self.required_tests = required_tests

    def refresh_annual(
        self,
        deliveries_df: DataFrame,
        lines_df: DataFrame | None = None,
        year: int | None = None,
    ) -> LoadReport:
        """Load the delivered annual files, optionally filtered to `year`."""
        annual_df = deliveries_df.filter(col("file_type") == ANNUAL)
        return self.run(
            annual_df if year is None else annual_df.filter(col("file_year") == year),
            lines_df,
        )

    def refresh_monthly(
        self, deliveries_df: DataFrame, lines_df: DataFrame | None = None
    ) -> LoadReport:
        """Load the delivered monthly change files."""
        return self.run(deliveries_df.filter(col("file_type") == MONTHLY), lines_df)

    def run(
        self, deliveries_df: DataFrame, lines_df: DataFrame | None = None
    ) -> LoadReport:
        """Load any unfinished files, then the annual and monthly deliveries in arrival order."""
        self.land(deliveries_df, lines_df)
        return self.resume()

    def resume(self, up_to: int | None = None) -> LoadReport:
        """Finish loading registered files, merging only those with an audit id <= `up_to`."""
        with Scratch(self.warehouse.spark) as stage:
            revision = self._merge_due(up_to, stage)
            failures = self.audit_merge()
            return LoadReport(self.publish(revision), failures)

    def retry(self, audit_ids: Collection[int]) -> LoadReport:
        """Retry FAILED files. Files that failed after merging only need a mart rebuild."""
        failed_files = [
            file for file in self._files(FAILED) if file.audit_id in audit_ids
        ]
        unmerged_ids = {
            file.audit_id for file in failed_files if file.row_count is None
        }
        self._forget_outcomes(unmerged_ids)
        status_changes = [
            StatusChange(
                file.audit_id, LANDED if file.audit_id in unmerged_ids else STAGED
            )
            for file in failed_files
        ]
        record_statuses(self.warehouse.audit, status_changes, self.now)
        return self.resume()

    def reload_year(self, year: int) -> LoadReport:
        """Reload the annual file for `year`. See `reload`."""
        return self.reload(ANNUAL_PATH % (year, year))

    def reload_named(self, name: str) -> LoadReport:
        """Reload an archived or annual file by name or landing folder path. See `reload`."""
        paths = self.landing.paths(f"({ARCHIVE_FOLDER}|annual)/(.*/)?{re.escape(name)}")
        return self.reload(paths[0] if paths else name)

    def reload(self, path: str) -> LoadReport:
        """Re-merge and publish a landed file in any status, bypassing the duplicate-file check.

        The file is applied to the current table, so old corrections overwrite newer ones, deleted
        sales can reappear and inserts without an id are duplicated. The outcome is recorded on the
        file's latest audit row, which is created if needed. A missing file is reported as failed.
        """
        if not self.landing.holds(path):
            log.warning("Cannot reload %s: %s", path, NOT_FOUND)
            return LoadReport([], {path: NOT_FOUND})
        audit = self.warehouse.audit
        file_filter = (col("s3_path") == path) & (col("source_name") == FEED_SOURCE)
        (audit_id,) = audit.read().filter(file_filter).agg(F.max("audit_id")).first()
        if audit_id is None:
            register_files(audit, self.landing, [path], self.now)
        else:
            self._forget_outcomes({audit_id})
            reloaded_ids = {*audit.current().notes.get("reloaded_ids", []), audit_id}
            requeue(audit, audit_id, self.now, reloaded_ids=sorted(reloaded_ids))
        return self.resume()

    def adopt(self, files_df: DataFrame) -> None:
        """Register externally archived files (`path`, `modified`) that have no audit row yet.

        Files are ordered by the date in their names, then by modification time.
        """
        registered_df = self.warehouse.audit.read().select(col("s3_path").alias("path"))
        date_prefix = substring_index("path", "_", 1)
        new_files = (
            files_df.join(registered_df, "path", "left_anti")
            .select(date_prefix, "modified", "path")
            .collect()
        )
        paths = [file.path for file in sorted(new_files)]
        register_files(self.warehouse.audit, self.landing, paths, self.now)

    def audit_streamed(self) -> dict[str, str]:
        """Register staged files merged by streaming queries as STAGED, or FAILED if rejected.

        Returns the error message for each failed file.
        """
        audit = self.warehouse.audit
        notes = audit.current().notes
        streamed_files = merged_files(self.warehouse.raw)
        new_files = streamed_files[notes.get("streamed_files", 0) :]
        if new_files:
            first_id = next_audit_id(audit.read())
            audit_df = _build_streamed_audit_rows(
                audit.spark, dict(enumerate(new_files, start=first_id)), self.now
            )
            first_own_id = notes.get("first_own_id", first_id)
            audit.append(
                audit_df, streamed_files=len(streamed_files), first_own_id=first_own_id
            )
        return {file.name: CONFLICT_MESSAGE for file in new_files if file.rejected}

    def land(self, deliveries_df: DataFrame, lines_df: DataFrame | None = None) -> None:
        """Land and register new deliveries."""
        land_deliveries(
            self.warehouse.audit, self.landing, deliveries_df, lines_df, self.now
        )

    def merge(self, up_to: int | None = None) -> None:
        """Merge LANDED files with no outcome in the raw table yet, up to audit id `up_to`."""
        with Scratch(self.warehouse.spark) as stage:
            self._merge_due(up_to, stage)

    def audit_merge(self) -> dict[str, str]:
        """Mark merged files STAGED or FAILED, and return the error message for each failure."""
        outcomes = self._outcomes()
        processed_files = [
            file for file in self._files(LANDED) if file.audit_id in outcomes
        ]
        record_statuses(
            self.warehouse.audit,
            [outcomes[file.audit_id] for file in processed_files],
            self.now,
        )
        errors = {
            file.s3_path: outcomes[file.audit_id].error_message
            for file in processed_files
        }
        return {path: message for path, message in errors.items() if message}

    def publish(self, revision: Revision | None = None) -> list[str]:
        """Rebuild the marts if they are stale, and return the paths of files marked LOADED."""
        staged_files = self._files(STAGED)
        if staged_files or not marts_are_current(self.warehouse):
            audit_ids = [file.audit_id for file in staged_files]
            rebuild_marts(
                self.warehouse, self.now, audit_ids, self.required_tests, revision
            )
        return [file.s3_path for file in staged_files]

    def registered_files(self) -> DataFrame:
        """Return audit rows for files this pipeline landed or reloaded, not other seeded rows."""
        audit = self.warehouse.audit
        notes = audit.current().notes
        audit_id = col("audit_id")
        is_owned = (audit_id >= notes.get("first_own_id")) | audit_id.isin(
            notes.get("reloaded_ids", [])
        )
        return audit.read().filter(is_owned & (col("source_name") == FEED_SOURCE))

    def unfinished_files(self) -> list[Row]:
        """Return LANDED and STAGED files with their `audit_id` and `s3_path`, in audit id order."""
        return self._files(LANDED, STAGED)

    def _files(self, *statuses: str) -> list[Row]:
        files_df = self.registered_files().filter(col("status").isin(*statuses))
        return sorted(
            files_df.select("audit_id", "file_type", "s3_path", "row_count").collect()
        )

    def _outcomes(self) -> dict[int, StatusChange]:
        outcomes = self.warehouse.raw.current().notes.get("outcomes", [])
        return {audit_id: StatusChange(audit_id, *rest) for audit_id, *rest in outcomes}

    def _forget_outcomes(self, audit_ids: set[int]) -> None:
        outcomes = self._outcomes()
        if audit_ids & outcomes.keys():
            remaining = [
                outcome
                for outcome in outcomes.values()
                if outcome.audit_id not in audit_ids
            ]
            self.warehouse.raw.annotate(outcomes=remaining)

    def _merge_due(self, up_to: int | None, stage: Scratch) -> Revision | None:
        landed_files = self._files(LANDED)
        outcomes = self._outcomes()
        eligible_files = [
            file for file in landed_files if up_to is None or file.audit_id <= up_to
        ]
        pending_files = [
            file for file in eligible_files if file.audit_id not in outcomes
        ]
        if not pending_files:
            return None
        unaudited_outcomes = [
            outcomes[file.audit_id]
            for file in landed_files
            if file.audit_id in outcomes
        ]
        try:
            return self._merge(pending_files, unaudited_outcomes, stage)
        except Exception as error:
            committed_outcomes = self._outcomes()
            unmerged_ids = [
                file.audit_id
                for file in pending_files
                if file.audit_id not in committed_outcomes
            ]
            record_failure(self.warehouse.audit, unmerged_ids, error, self.now)
            raise

    def _merge(
        self, files: list[Row], unaudited_outcomes: list[StatusChange], stage: Scratch
    ) -> Revision:
        raw = self.warehouse.raw
        previous_version = raw.current()

        def build_notes(
            rejected: Collection[int] = (),
        ) -> dict[str, list[StatusChange]]:
            new_outcomes = [
                _get_status_change(file, scan, file.audit_id in rejected)
                for file in files
            ]
            return {"outcomes": unaudited_outcomes + new_outcomes}

        scan = scan_csv(self.landing, [file.s3_path for file in files], stage=stage)
        non_empty_files = [file for file in files if scan.row_counts.get(file.s3_path)]
        staged_df = with_loaded_at(_with_actions(scan.rows, non_empty_files), self.now)
        if not non_empty_files:
            raw.annotate(**build_notes())
        elif all(file.file_type == ANNUAL for file in non_empty_files):
            raw.append(
                find_rows_to_insert(raw.read(), staged_df, SALE_ID, "audit_id"),
                **build_notes(),
            )
        else:
            merge_into(raw, staged_df, "audit_id", "action", build_notes)
        return Revision(previous_version, scan.rows)


def _with_actions(rows: DataFrame, files: list[Row]) -> DataFrame:
    """Emit each row once per `audit_id` of its file, with an `action` (ADD for annual files)."""
    audit_ids_by_path = defaultdict(list)
    for file in files:
        audit_ids_by_path[file.s3_path].append(file.audit_id)
    audit_id_map = from_json(
        lit(json.dumps(audit_ids_by_path)), "MAP<STRING, ARRAY<BIGINT>>"
    )
    is_annual = col(SOURCE_FILE).isin(
        [file.s3_path for file in files if file.file_type == ANNUAL]
    )
    return rows.select(
        "*",
        explode(audit_id_map[col(SOURCE_FILE)]).alias("audit_id"),
        when(is_annual, ADD).otherwise(col("record_status")).alias("action"),
    )


def _build_streamed_audit_rows(
    spark: SparkSession, files_by_id: dict[int, StagedFile], now: datetime
) -> DataFrame:
    """Build audit rows for streamed files, which arrive as rows and so have no checksum."""
    file_rows = [
        (audit_id, file.file_type, None, file.name)
        for audit_id, file in files_by_id.items()
    ]
    schema = "audit_id BIGINT, file_type STRING, file_checksum STRING, s3_path STRING"
    outcomes = [
        (
            StatusChange(audit_id, FAILED, error_message=CONFLICT_MESSAGE)
            if file.rejected
            else StatusChange(audit_id, STAGED, file.row_count)
        )
        for audit_id, file in files_by_id.items()
    ]
    return with_statuses(
        build_landed_rows(create_control_table(spark, file_rows, schema), now),
        outcomes,
        now,
    )


def _get_status_change(file: Row, scan: CsvScan, rejected: bool) -> StatusChange:
    if rejected:
        log.warning("Rejected %s: %s", file.s3_path, CONFLICT_MESSAGE)
        return StatusChange(file.audit_id, FAILED, error_message=CONFLICT_MESSAGE)
    if file.s3_path in scan.refused:
        return StatusChange(
            file.audit_id, FAILED, error_message=scan.refused[file.s3_path]
        )
    return StatusChange(file.audit_id, STAGED, scan.row_counts[file.s3_path])
