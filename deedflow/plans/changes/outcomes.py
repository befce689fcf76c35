"""Merge outcome reports per change file and row. Only the id column of the raw table is read."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from deedflow.operators.joins import salted_lookup
from deedflow.operators.merge import ADD, CHANGE, DELETE, ChangeBacklog
from deedflow.operators.sequences import with_range_blocks, with_running_totals
from deedflow.schemas import SALE_FIELDS, SALE_ID, SOURCE_FILE
from deedflow.warehouse.raw import change_backlog


def count_statuses(changes: DataFrame) -> DataFrame:
    """Count rows per file and uncleaned record status, which is the value the merge uses.

    A file with shifted fields can have one status per row, so statuses are ranked in range blocks.
    """
    status = col("record_status")
    counts = changes.groupBy(SOURCE_FILE, status).agg(count("*").alias("record_count"))
    nulls_last = counts.withColumn(
        "order", struct(status.isNull().alias("missing"), status)
    )
    with_blocks = with_range_blocks(nulls_last, [SOURCE_FILE, "order"], "block")
    ranked = with_running_totals(
        with_blocks, [SOURCE_FILE], "order", col("block"), {"sort_position": lit(1)}
    )
    return ranked.select(*counts.columns, col("sort_position").cast("int"))


def action_count_columns() -> list[Column]:
    """Return aggregates that count `additions`, `changes` and `deletes` by exact status match."""
    aliases = {ADD: "additions", CHANGE: "changes", DELETE: "deletes"}
    return [
        count_if(col("record_status") == code).alias(name)
        for code, name in aliases.items()
    ]


def merge_metrics(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each file's inserted, updated, deleted and ignored counts, and the new table size."""
    backlog = change_backlog(raw.select(SALE_ID), changes)
    file_counts = changes.groupBy(SOURCE_FILE).agg(
        count("*").alias("file_rows"), *action_count_columns()
    )
    match_counts = (
        _matches(backlog)
        .groupBy(SOURCE_FILE)
        .agg(
            F.sum("additions").alias("stored_additions"),
            F.sum(col("changes") + col("deletes")).alias("matched_rows"),
            F.sum(when(col("changes") > 0, col("copies"))).alias("updated"),
            F.sum(when(col("deletes") > 0, col("copies"))).alias("deleted"),
        )
    )
    is_rejected = col(SOURCE_FILE).isin(backlog.rejected)
    metrics = {
        "inserted": col("additions") - col("stored_additions"),
        **{name: col(name) for name in ("updated", "deleted", "matched_rows")},
    }
    # An unpartitioned window is safe here because there is only one row per file.
    cumulative_delta = F.sum(col("inserted") - col("deleted")).over(
        Window.orderBy(SOURCE_FILE)
    )
    return (
        file_counts.join(match_counts, SOURCE_FILE, "left")
        .fillna(0)
        .withColumns(
            {
                name: when(is_rejected, 0).otherwise(expr)
                for name, expr in metrics.items()
            }
        )
        .select(
            SOURCE_FILE,
            "file_rows",
            is_rejected.alias("rejected"),
            "inserted",
            "updated",
            "deleted",
            F.expr("file_rows - inserted - matched_rows").alias("ignored"),
            (raw.agg(count("*")).scalar() + cumulative_delta).alias("rows_after"),
        )
    )


def find_ignored_rows(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the change rows that the merge silently ignores, each with a `reason`."""
    backlog = change_backlog(raw.select(SALE_ID), changes)
    join_keys = [SOURCE_FILE, SALE_ID]
    status = col("record_status")
    is_stored = col("copies").isNotNull()
    reason = (
        when(col(SOURCE_FILE).isin(backlog.rejected), "file_rejected")
        .when(status.isNull() | ~status.isin(ADD, CHANGE, DELETE), "unknown_status")
        .when((status == ADD) & is_stored, "already_stored")
        .when((status != ADD) & ~is_stored, "not_stored")
    )
    return (
        salted_lookup(
            changes, _matches(backlog).select(*join_keys, "copies"), join_keys
        )
        .select(*SALE_FIELDS, SOURCE_FILE, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_duplicate_ids(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ids duplicated within a file. `blocking` flags those that cause its rejection."""
    backlog = change_backlog(raw.select(SALE_ID), changes)
    join_keys = [SOURCE_FILE, SALE_ID]
    duplicates = (
        changes.filter(col(SALE_ID).isNotNull())
        .groupBy(*join_keys)
        .agg(*action_count_columns(), count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    return duplicates.join(
        _matches(backlog).select(*join_keys, "blocking"), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "additions",
        "changes",
        "deletes",
        "row_count - additions - changes - deletes AS others",
        "blocking IS NOT NULL AS stored",
        "coalesce(blocking, false) AS blocking",
    )


def _matches(backlog: ChangeBacklog) -> DataFrame:
    return backlog.matches().withColumnRenamed("batch", SOURCE_FILE)
