"""Detect new downloads, land them and register them in the file audit table.

The window functions here run over the list of downloads, which has one row per file, not per sale.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    format_string,
    lag,
    lit,
    row_number,
    when,
)

from deedflow.schemas import ANNUAL, DELIVERY_SCHEMA, MONTHLY
from deedflow.sources.file_bytes import measure_files, move_file, write_file
from deedflow.sources.folders import Folder, qualified
from deedflow.sources.inputs import create_control_table
from deedflow.sources.landing import Downloads, LandingFolder
from deedflow.sources.scratch import Scratch
from deedflow.sources.versioned import VersionedTable
from deedflow.warehouse.audit import build_landed_rows, next_audit_id

# The layout of the landing folder.
ANNUAL_PATH = "annual/%d/pp-%d.csv"
ARCHIVE_FOLDER = "monthly/archive"
ARCHIVE_PATH = ARCHIVE_FOLDER + "/%s/%s_pp-monthly-update-new-version_%s.csv"
CURRENT_PATH = "monthly/current/pp-monthly-update-new-version.csv"
CURRENT_CHECKSUM_PATH = CURRENT_PATH + ".sha256"

_ARRIVAL_ORDER = ("fetched_at", "delivery_id")
_CURRENT_TEMP_NAME = "current"


def delivery_from_file(
    spark: SparkSession, location: str, fetched_at: datetime, year: int | None = None
) -> DataFrame:
    """Build a delivery row for a downloaded CSV file: annual if `year` is given, else monthly."""
    delivery_id = (fetched_at - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    file_type = MONTHLY if year is None else ANNUAL
    row = (delivery_id, file_type, year, fetched_at, qualified(spark, location))
    return create_control_table(
        spark, [row], f"{DELIVERY_SCHEMA.toDDL()}, location STRING"
    )


def flag_new_annual_deliveries(deliveries: DataFrame, audit: DataFrame) -> DataFrame:
    """Return annual deliveries with their `s3_path`, flagging the first per new path as `landed`.

    File content is ignored, so a republished year is not reloaded.
    """
    annual_df = deliveries.filter(
        (col("file_type") == ANNUAL) & col("file_year").isNotNull()
    )
    registered_paths = (
        audit.filter(col("s3_path").startswith("annual/"))
        .select("s3_path", lit(True).alias("registered"))
        .distinct()
    )
    arrival_rank = row_number().over(
        Window.partitionBy("file_year").orderBy(*_ARRIVAL_ORDER)
    )
    return (
        annual_df.withColumn(
            "s3_path", format_string(ANNUAL_PATH, "file_year", "file_year")
        )
        .join(registered_paths, "s3_path", "left")
        .withColumn("landed", (arrival_rank == 1) & col("registered").isNull())
        .drop("registered")
    )


def flag_new_monthly_deliveries(
    deliveries: DataFrame, current_checksum: str | None
) -> DataFrame:
    """Return monthly deliveries, setting `landed` and `s3_path` where the checksum has changed.

    Only consecutive checksums are compared, so reverting to older content counts as a new version.
    """
    arrival_window = Window.partitionBy("file_type").orderBy(*_ARRIVAL_ORDER)
    previous_checksum = lag("file_checksum", default=current_checksum).over(
        arrival_window
    )
    day = col("fetched_at").cast("date")
    path = format_string(
        ARCHIVE_PATH,
        date_format(day, "yyyy"),
        date_format(day, "yyyyMMdd"),
        "file_checksum",
    )
    return (
        deliveries.filter(col("file_type") == MONTHLY)
        .withColumn("landed", ~col("file_checksum").eqNullSafe(previous_checksum))
        .withColumn("s3_path", when(col("landed"), path))
    )


def with_audit_ids(decisions: DataFrame, audit: DataFrame) -> DataFrame:
    """Assign audit IDs to landed files in arrival order, continuing from the highest stored ID."""
    max_id = audit.agg(coalesce(F.max("audit_id"), lit(0))).scalar()
    arrival_rank = row_number().over(
        Window.partitionBy("landed").orderBy(*_ARRIVAL_ORDER)
    )
    return decisions.withColumn("audit_id", when(col("landed"), max_id + arrival_rank))


def land_deliveries(
    audit: VersionedTable,
    landing: LandingFolder,
    deliveries: DataFrame,
    lines: DataFrame | None,
    now: datetime,
) -> DataFrame:
    """Write new deliveries to the landing folder and append a LANDED audit row for each.

    A delivery's content is read from `lines` if given, otherwise from the file at its `location`.

    Returns the deliveries with `landed`, `s3_path`, `file_checksum` and `audit_id`, excluding
    monthly ones processed by an earlier run. The audit rows are committed last, so an interrupted
    run is safe to retry.
    """
    notes = audit.current().notes
    audit_df = audit.read()
    processed_ids = notes.get("settled_monthly_deliveries", [])
    is_monthly = col("file_type") == MONTHLY
    pending_df = deliveries.filter(is_monthly & ~col("delivery_id").isin(processed_ids))
    candidates = _materialize_deliveries(
        flag_new_annual_deliveries(deliveries, audit_df).unionByName(
            pending_df, allowMissingColumns=True
        )
    )

    # Hash each download and write it to a temp file in one pass, then rename the file if it is new.
    with Scratch(audit.spark) as scratch, Scratch(
        audit.spark, parent=landing
    ) as temp_dir:
        eligible_df = candidates.filter(is_monthly | col("landed"))
        downloads = _load_delivery_contents(eligible_df, lines, scratch)
        checksummed_df = _materialize_deliveries(
            downloads.with_checksums(
                candidates, _plan_temp_files(eligible_df.collect(), temp_dir)
            )
        )
        decisions = _materialize_deliveries(
            _finalize_landing_decisions(
                checksummed_df, audit_df, notes.get("current_monthly_checksum")
            )
        )
        new_files = sorted(
            decisions.filter("landed").collect(), key=lambda file: file.audit_id
        )
        new_notes = _publish_temp_files(temp_dir, landing, new_files)

    # A skipped download must not be re-evaluated after the current version changes.
    if evaluated_ids := _collect_delivery_ids(candidates.filter(is_monthly)):
        new_notes["settled_monthly_deliveries"] = processed_ids + evaluated_ids
    if new_files:
        new_notes["first_own_id"] = notes.get("first_own_id", new_files[0].audit_id)
        audit.append(
            build_landed_rows(decisions.filter("landed"), now).coalesce(1), **new_notes
        )
    elif new_notes:
        audit.annotate(**new_notes)
    return decisions


def register_files(
    audit: VersionedTable, landing: LandingFolder, paths: Sequence[str], now: datetime
) -> None:
    """Append LANDED audit rows, in the given order, for files already in the landing folder."""
    if not paths:
        return
    first_id = next_audit_id(audit.read())
    files = [
        (
            audit_id,
            ANNUAL if path.startswith("annual/") else MONTHLY,
            path,
            landing / path,
        )
        for audit_id, path in enumerate(paths, start=first_id)
    ]
    schema = "audit_id BIGINT, file_type STRING, s3_path STRING, location STRING"
    landed_df = build_landed_rows(
        measure_files(create_control_table(audit.spark, files, schema)), now
    )
    audit.append(
        landed_df, first_own_id=audit.current().notes.get("first_own_id", first_id)
    )


def _finalize_landing_decisions(
    checksummed_df: DataFrame, audit: DataFrame, current_checksum: str | None
) -> DataFrame:
    """Decide which files to land from their checksums. Skipped annual files were never hashed."""
    annual_df = checksummed_df.filter(col("file_type") == ANNUAL).withColumn(
        "file_checksum", when(col("landed"), col("file_checksum"))
    )
    return with_audit_ids(
        annual_df.unionByName(
            flag_new_monthly_deliveries(checksummed_df, current_checksum)
        ),
        audit,
    )


def _plan_temp_files(deliveries: list[Row], temp_dir: Folder) -> dict[int, list[str]]:
    """Map delivery IDs to temp paths. The latest monthly one gets a second for the current copy."""
    temp_paths = {
        file.delivery_id: [temp_dir / str(file.delivery_id)] for file in deliveries
    }
    if monthly_files := [file for file in deliveries if file.file_type == MONTHLY]:
        latest = max(
            monthly_files, key=lambda file: (file.fetched_at, file.delivery_id)
        )
        temp_paths[latest.delivery_id].append(temp_dir / _CURRENT_TEMP_NAME)
    return temp_paths


def _publish_temp_files(
    temp_dir: Folder, landing: LandingFolder, files: list[Row]
) -> dict[str, Any]:
    """Move temp files into place, update the current monthly copy and return commit metadata."""
    for file in files:
        move_file(temp_dir / str(file.delivery_id), landing / file.s3_path)
    latest_monthly = next(
        (file for file in reversed(files) if file.file_type == MONTHLY), None
    )
    if latest_monthly is None:
        return {}
    move_file(temp_dir / _CURRENT_TEMP_NAME, landing / CURRENT_PATH)
    write_file(landing / CURRENT_CHECKSUM_PATH, [latest_monthly.file_checksum.encode()])
    return {"current_monthly_checksum": latest_monthly.file_checksum}


def _load_delivery_contents(
    deliveries: DataFrame, lines: DataFrame | None, scratch: Scratch
) -> Downloads:
    if lines is None:
        locations = deliveries.select("delivery_id", "location").collect()
        return Downloads(deliveries.sparkSession, dict(locations))
    return Downloads.from_lines(
        lines.filter(col("delivery_id").isin(_collect_delivery_ids(deliveries))),
        scratch,
    )


def _materialize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Materialize deliveries on the driver so that later steps cannot recompute or change them."""
    return create_control_table(
        deliveries.sparkSession, deliveries.collect(), deliveries.schema
    )


def _collect_delivery_ids(deliveries: DataFrame) -> list[int]:
    return [row.delivery_id for row in deliveries.collect()]
