"""File audit reports. The data may be skewed by one source, checksum or repeatedly failing file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from deedflow.functions.dates import seconds_between
from deedflow.operators.joins import lookup
from deedflow.operators.medians import exact_medians
from deedflow.operators.sequences import (
    id_block,
    with_previous,
    with_range_blocks,
    with_running_totals,
)
from deedflow.schemas import FAILED, FEED_SOURCE, LOADED, MONTHLY, SOURCE_FILE

_FEED_COLUMNS = ["source_name", "file_type"]


def get_current_versions(audit: DataFrame) -> DataFrame:
    """Return the latest monthly file per source, with the previous checksum and version counts."""
    monthly = audit.filter(col("file_type") == MONTHLY)
    latest_first = Window.partitionBy("source_name").orderBy(desc("audit_id"))
    # Spark pushes the row_number limit down to each task before the shuffle.
    latest = (
        monthly.withColumn("age", row_number().over(latest_first))
        .filter("age <= 2")
        .withColumn("previous_checksum", lead("file_checksum").over(latest_first))
        .filter("age = 1")
        .select(
            "source_name", "audit_id", "s3_path", "file_checksum", "previous_checksum"
        )
    )
    counts = monthly.groupBy("source_name").agg(
        count("*").alias("version_count"),
        count_distinct("file_checksum").alias("distinct_contents"),
    )
    return latest.join(counts, "source_name")


def find_duplicate_files(audit: DataFrame) -> DataFrame:
    """Find files whose checksum matches an earlier file.

    The monthly duplicate check only catches consecutive duplicates in a feed (`same_as_previous`).
    """
    checksum = col("file_checksum")
    with_checksum = audit.filter(checksum.isNotNull())
    first_in_source = with_checksum.groupBy("file_checksum", "source_name").agg(
        F.min("audit_id").alias("first_in_source")
    )
    first_overall = (
        with_checksum.groupBy("file_checksum")
        .agg(F.min("audit_id").alias("first_audit_id"), count("*").alias("files"))
        .filter("files > 1")
    )
    duplicate_checksums = lookup(
        first_in_source, first_overall, ["file_checksum"], "inner"
    )

    files = with_previous(
        audit.select("audit_id", *_FEED_COLUMNS, "file_checksum"),
        _FEED_COLUMNS,
        ["audit_id"],
        id_block(audit, "audit_id"),
        ["file_checksum"],
    )
    return (
        lookup(files, duplicate_checksums, ["file_checksum", "source_name"], "inner")
        .filter("audit_id > first_audit_id")
        .selectExpr(
            "audit_id",
            "source_name",
            "file_checksum",
            "first_audit_id",
            "audit_id > first_in_source AS seen_in_source",
            "previous.file_checksum <=> file_checksum AS same_as_previous",
        )
    )


def unfinished_files(audit: DataFrame, updates: DataFrame) -> DataFrame:
    """Return files that are not LOADED, with their retry order. `audit` must be up to date.

    `loaded_since` counts newer files that have loaded. Change files are order-dependent, so take
    care when retrying one after a newer file has loaded.
    """
    is_loaded = col("status") == LOADED
    columns = ["audit_id", *_FEED_COLUMNS, "s3_path", "status"]
    ranked = with_running_totals(
        audit.select(*columns),
        _FEED_COLUMNS,
        "audit_id",
        id_block(audit, "audit_id"),
        {"retry_position": (~is_loaded).cast("int"), "loaded": is_loaded.cast("int")},
    )
    failures = (
        updates.filter(col("status") == FAILED)
        .groupBy("audit_id")
        .agg(count_distinct("update_id").alias("failures"))
    )
    return (
        ranked.filter(~is_loaded)
        .join(failures, "audit_id", "left")
        .selectExpr(
            *columns,
            "coalesce(failures, 0) AS failed_updates",
            "retry_position",
            "loaded_total - loaded AS loaded_since",
        )
    )


def summarize_load_health(audit: DataFrame) -> DataFrame:
    """Summarize outcomes, recoveries, row counts and load times per source and file type."""
    is_loaded = col("status") == LOADED
    is_failed = col("status") == FAILED
    duration = seconds_between(col("started_ts"), col("completed_ts")).cast("double")
    files = audit.withColumn("seconds", when(is_loaded, duration))
    counts = files.groupBy(*_FEED_COLUMNS).agg(
        count("*").alias("file_count"),
        count_if(is_loaded).alias("loaded"),
        count_if(is_failed).alias("failed"),
        count_if(~is_loaded & ~is_failed).alias("pending"),
        count_if(is_loaded & col("error_message").isNotNull()).alias("recovered"),
        coalesce(F.sum(when(is_loaded, col("row_count"))), lit(0)).alias("rows_loaded"),
        F.max("seconds").alias("max_seconds"),
    )
    return counts.join(
        exact_medians(files, _FEED_COLUMNS, "seconds"), _FEED_COLUMNS, "left"
    ).select(*counts.columns[:-1], col("median").alias("median_seconds"), "max_seconds")


def summarize_status_transitions(audit: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize the count and duration of each status transition.

    A file's event sequence is its audit row followed by its deduplicated updates.
    """
    event_cols = ["audit_id", "status", "updated_ts"]
    matched_updates = lookup(
        updates.select(*event_cols, "update_id").distinct(),
        audit.select("audit_id"),
        ["audit_id"],
        "left_semi",
    )
    events = (
        audit.select(*event_cols)
        .unionByName(matched_updates, allowMissingColumns=True)
        .withColumn("is_update", col("update_id").isNotNull())
    )
    order_cols = ["is_update", "updated_ts", "update_id"]
    blocked_events = with_range_blocks(events, ["audit_id", *order_cols], "block")
    transitions = with_previous(
        blocked_events, ["audit_id"], order_cols, col("block"), ["status", "updated_ts"]
    )
    seconds = seconds_between(col("previous.updated_ts"), col("updated_ts"))
    return (
        transitions.filter("is_update")
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("audit_id").alias("file_count"),
            (F.sum(seconds).cast("double") / count("*")).alias("mean_seconds"),
            F.max(seconds).cast("double").alias("max_seconds"),
        )
    )


def reconcile_lineage(raw: DataFrame, audit: DataFrame) -> DataFrame:
    """Reconcile raw rows with audit rows for each file path in either table."""
    raw_counts = raw.groupBy(col(SOURCE_FILE).alias("path")).agg(
        count("*").alias("raw_rows")
    )
    audit_summary = (
        audit.filter(col("source_name") == FEED_SOURCE)
        .groupBy(col("s3_path").alias("path"))
        .agg(
            count("*").alias("audit_rows"), max_by("status", "audit_id").alias("status")
        )
    )
    finding = (
        when(col("audit_rows") == 0, "unaudited")
        .when(col("raw_rows") == 0, "no_rows")
        .when(col("status") != LOADED, "not_loaded")
        .otherwise("ok")
    )
    return (
        raw_counts.join(audit_summary, "path", "full")
        .fillna(0)
        .withColumn("finding", finding)
    )
