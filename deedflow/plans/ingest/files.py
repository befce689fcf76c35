"""Pre-load inspection and validation of downloaded files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    format_string,
    max_by,
    row_number,
    when,
)

from deedflow.functions.csv_records import is_well_formed
from deedflow.operators.sequences import id_block
from deedflow.sources.landing import Downloads, LandingFolder
from deedflow.sources.scratch import Scratch, store
from deedflow.warehouse.arrivals import flag_new_annual_deliveries

DELIVERY_FOLDER = "deliveries"
DELIVERY_PATH = DELIVERY_FOLDER + "/%d.csv"


def delivery_paths(delivery_ids: Iterable[int]) -> dict[str, int]:
    """Map paths to delivery ids for files saved by id, bypassing the landing checks."""
    return {DELIVERY_PATH % delivery_id: delivery_id for delivery_id in delivery_ids}


def save_deliveries(
    landing: LandingFolder, lines: DataFrame, deliveries: DataFrame | None = None
) -> None:
    """Write `deliveries` to the landing folder, defaulting to every delivery in `lines`."""
    with Scratch(landing.spark) as scratch:
        downloads = Downloads.from_lines(lines, scratch)
        if deliveries is None:
            ids = downloads.delivery_ids()
        else:
            ids = [
                row.delivery_id for row in deliveries.select("delivery_id").collect()
            ]
        downloads.land(landing, delivery_paths(ids))


def with_first_paths(manifest: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add `first_path`, the path of the earliest download with the same checksum."""
    downloads = deliveries.withColumn(
        "path", format_string(DELIVERY_PATH, "delivery_id")
    )
    checksum_window = Window.partitionBy("file_checksum").orderBy(
        "fetched_at", "delivery_id"
    )
    first_path = first("path").over(checksum_window).alias("first_path")
    return manifest.join(downloads, "path").select(*manifest.columns, first_path)


def skipped_annual_versions(
    deliveries: DataFrame, lines: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return skipped annual downloads, flagging those that differ from the landed file.

    Landing deduplicates by path only, so a corrected annual file would otherwise go unnoticed.
    `content_differs` is null if the audit table has no checksum for the landed file.
    """
    flagged = flag_new_annual_deliveries(deliveries, audit)
    annual_lines = lines.join(flagged, "delivery_id", "left_semi")
    with Scratch(lines.sparkSession) as scratch:
        checksummed = store(
            Downloads.from_lines(annual_lines, scratch).with_checksums(flagged)
        )
    audit_checksums = (
        audit.join(checksummed, "s3_path", "left_semi")
        .groupBy("s3_path")
        .agg(max_by("file_checksum", "audit_id"))
    )
    landed_checksums = (
        checksummed.filter("landed")
        .select("s3_path", "file_checksum")
        .union(audit_checksums)
    )
    return (
        checksummed.filter("NOT landed")
        .join(landed_checksums.toDF("s3_path", "kept_checksum"), "s3_path")
        .select("delivery_id", "s3_path", "file_checksum", "kept_checksum")
        .withColumn("content_differs", col("file_checksum") != col("kept_checksum"))
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that would cause a file's rejection, with line numbers and per-file counts.

    Lines are counted per block, so only blocks containing a malformed line are sorted by line id.
    """
    block_keys = ["delivery_id", "block"]
    line_text = col("line_text")
    annotations = {
        "block": id_block(lines, "line_id"),
        "line_text": when(~is_well_formed(line_text), line_text),
    }
    annotated = store(lines.withColumns(annotations))

    file_window = Window.partitionBy("delivery_id")
    totals = {
        "before": F.sum("lines").over(file_window.orderBy("block")) - col("lines"),
        "file_lines": F.sum("lines").over(file_window),
        "file_bad_lines": F.sum("bad").over(file_window),
    }
    block_counts = annotated.groupBy(*block_keys).agg(
        count("*").alias("lines"), count(line_text).alias("bad")
    )
    bad_blocks = store(block_counts.withColumns(totals).filter("bad > 0"))
    line_number = col("before") + row_number().over(
        Window.partitionBy(*block_keys).orderBy("line_id")
    )
    return (
        annotated.join(bad_blocks, block_keys)
        .withColumn("line_number", line_number)
        .filter(line_text.isNotNull())
        .select(
            "delivery_id", "line_number", "line_text", "file_lines", "file_bad_lines"
        )
    )
