"""Queries that land downloaded files and load them into the warehouse."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from deedflow.plans import RUN_TIME
from deedflow.plans.ingest import files
from deedflow.plans.workspace import (
    create_empty_landing,
    table_from_input,
    warehouse_from_inputs,
)
from deedflow.schemas import ANNUAL, MONTHLY, SOURCE_FILE
from deedflow.sources.csv_files import scan_csv
from deedflow.sources.inputs import read_input
from deedflow.warehouse.arrivals import land_deliveries
from deedflow.warehouse.catalog import Warehouse
from deedflow.warehouse.loads import Load
from deedflow.warehouse.marts import rebuild_marts
from deedflow.warehouse.models import FACT
from deedflow.warehouse.raw import with_loaded_at


def csv_scan(spark: SparkSession, data_dir: str, now: datetime = RUN_TIME) -> DataFrame:
    """Save the downloads and read them as raw rows, skipping any file with a malformed line."""
    landing = create_empty_landing(spark)
    files.save_deliveries(landing, read_input(spark, data_dir, "delivery_lines"))
    return with_loaded_at(scan_csv(landing).rows, now)


def csv_scan_skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the downloads like `csv_scan`, skipping the first line of each file as a header."""
    landing = create_empty_landing(spark)
    files.save_deliveries(landing, read_input(spark, data_dir, "delivery_lines"))
    return scan_csv(landing, skip_header=True).rows


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded lines that are not valid 16-field records, with their line numbers."""
    return files.find_malformed_lines(read_input(spark, data_dir, "delivery_lines"))


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the downloads and return a manifest of file sizes, checksums and duplicates."""
    deliveries, lines = _read_deliveries(spark, data_dir)
    landing = create_empty_landing(spark)
    files.save_deliveries(landing, lines, deliveries)
    return files.with_first_paths(landing.manifest(), deliveries)


def annual_landing(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Land and register the first download of each new year. Return one row per annual download."""
    results = _land_by_file_type(spark, data_dir, ANNUAL, now)
    return results.select(
        "delivery_id", "s3_path", "landed", "file_checksum", "audit_id"
    )


def skipped_annual_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual downloads that landing would skip, flagging those whose content differs."""
    audit = read_input(spark, data_dir, "file_audit")
    return files.skipped_annual_versions(*_read_deliveries(spark, data_dir), audit)


def monthly_landing(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Archive and register change files with new content. Return one row per monthly download."""
    latest_audit_id = F.max("audit_id").over(Window.partitionBy("file_type"))
    is_current = (col("landed") & (col("audit_id") == latest_audit_id)).alias(
        "is_current"
    )
    return _land_by_file_type(spark, data_dir, MONTHLY, now).select(
        "delivery_id", "file_checksum", "landed", "s3_path", "audit_id", is_current
    )


def annual_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    year: int | None = None,
) -> DataFrame:
    """Run the end-to-end annual load and return the fact table."""
    warehouse = warehouse_from_inputs(spark, data_dir)
    Load(warehouse, create_empty_landing(spark), now).refresh_annual(
        *_read_deliveries(spark, data_dir), year
    )
    return warehouse.marts[FACT].read()


def monthly_refresh(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run the end-to-end monthly load and return the fact table."""
    warehouse = warehouse_from_inputs(spark, data_dir)
    Load(warehouse, create_empty_landing(spark), now).refresh_monthly(
        *_read_deliveries(spark, data_dir)
    )
    return warehouse.marts[FACT].read()


def reset_and_reload(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Truncate a populated warehouse, reload it from the downloads, and return the raw table."""
    warehouse = warehouse_from_inputs(spark, data_dir)
    rebuild_marts(warehouse, now)
    warehouse.truncate()
    load_run = Load(warehouse, create_empty_landing(spark), now)
    downloads = _read_deliveries(spark, data_dir)
    load_run.refresh_annual(*downloads)
    load_run.refresh_monthly(*downloads)
    return warehouse.raw.read()


def reload_landed_files(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME, year: int = 2025
) -> DataFrame:
    """Load all downloads, then reload the first change file and the file for `year` a day later.

    Returns the raw table.
    """
    warehouse = warehouse_from_inputs(spark, data_dir)
    landing = create_empty_landing(spark)
    load_run = Load(warehouse, landing, now)
    downloads = _read_deliveries(spark, data_dir)
    load_run.refresh_annual(*downloads)
    load_run.refresh_monthly(*downloads)

    reload_run = Load(warehouse, landing, now + timedelta(days=1))
    monthly_files = load_run.registered_files().filter(col("file_type") == MONTHLY)
    if first_file := monthly_files.orderBy("audit_id").first():
        reload_run.reload_named(first_file.file_name)
    reload_run.reload_year(year)
    return warehouse.raw.read()


def resume_stopped_loads(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a load that recovers from two interruptions and return the file audit trail.

    The first run stops after committing the merge but before auditing it. The second stops before
    rebuilding the marts. Each run reopens the warehouse, so it sees only persisted state.
    """
    warehouse = warehouse_from_inputs(spark, data_dir)
    landing = create_empty_landing(spark)
    downloads = _read_deliveries(spark, data_dir)

    load_run = Load(warehouse, landing, now)
    load_run.land(*downloads)
    load_run.merge()

    load_run = Load(
        Warehouse(spark, warehouse.root.location, warehouse.prefix), landing, now
    )
    load_run.land(*downloads)
    load_run.merge()
    load_run.audit_merge()

    load_run = Load(
        Warehouse(spark, warehouse.root.location, warehouse.prefix), landing, now
    )
    load_run.run(*downloads)

    counts_by_file = (
        load_run.warehouse.raw.read().groupBy(col(SOURCE_FILE).alias("s3_path")).count()
    )
    audit_trail = load_run.registered_files().join(counts_by_file, "s3_path", "left")
    return audit_trail.select(
        "audit_id",
        "file_type",
        "s3_path",
        "file_checksum",
        "status",
        "row_count",
        "error_message",
        coalesce("count", lit(0)).alias("raw_rows"),
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_input(spark, data_dir, "file_deliveries"),
        read_input(spark, data_dir, "delivery_lines"),
    )


def _land_by_file_type(
    spark: SparkSession, data_dir: str, file_type: str, now: datetime
) -> DataFrame:
    deliveries, lines = _read_deliveries(spark, data_dir)
    audit = table_from_input(spark, data_dir, "file_audit")
    matching_deliveries = deliveries.filter(col("file_type") == file_type)
    return land_deliveries(
        audit, create_empty_landing(spark), matching_deliveries, lines, now
    )
