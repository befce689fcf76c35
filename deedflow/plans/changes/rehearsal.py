"""Dry-run merges of change files, with reconciliation of pre- and post-merge row counts."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, struct, when

from deedflow.operators.joins import prefilter_by_keys
from deedflow.operators.merge import CHANGE, ChangeBacklog
from deedflow.plans.changes.outcomes import action_count_columns
from deedflow.schemas import SALE_ID, SOURCE_FILE
from deedflow.sources.scratch import Scratch, store
from deedflow.sources.versioned import VersionedTable

# Per-id expressions that are summed into per-file metrics. Multiplying source and target row
# counts avoids materialising every matching pair.
_METRICS = {
    "additions": "additions",
    "additions_new": "if(before = 0, additions, 0)",
    "additions_existing": "additions * before",
    "changes_before": "changes * before",
    "deletes_before": "deletes * before",
    "rows_after": "after - before",
    "additions_missing": f"if({SALE_ID} IS NULL OR after = 0, additions, 0)",
    "changes_after": "changes * changed_after",
    "deletes_after": f"if({SALE_ID} IS NULL, 0, deletes * after)",
}


def dry_run_merges(
    raw: VersionedTable, backup: VersionedTable, changes: DataFrame
) -> DataFrame:
    """Back up the raw table, dry-run each file independently against it, and restore the table.

    Returns one row of counts per file. After a correct merge, every addition with a non-null id
    is present, every matched change is applied, and no deleted id remains.
    """
    backup.copy_from(raw)
    try:
        with Scratch(raw.spark) as scratch:
            return store(_reconcile_trial_merges(backup.read(), changes, scratch))
    finally:
        raw.copy_from(backup)


def _reconcile_trial_merges(
    raw: DataFrame, changes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Execute all dry runs as one merge keyed on (id, source file) and reconcile the counts."""
    change_rows = changes.select(_trial_key(), SOURCE_FILE, "record_status")
    pre_merge = scratch.store(_match_stored_rows(raw, changes))
    backlog = ChangeBacklog(
        pre_merge,
        change_rows,
        key="trial",
        batch=SOURCE_FILE,
        action="record_status",
        scratch=scratch,
    )
    post_merge = backlog.merged().fillna({"copies": 1})

    is_change = col("record_status") == CHANGE
    group_keys = [SOURCE_FILE, col("trial")[SALE_ID].alias(SALE_ID)]
    partial_counts = (
        change_rows.groupBy(*group_keys).agg(*action_count_columns()),
        pre_merge.select(*group_keys, col("copies").alias("before")),
        post_merge.select(
            *group_keys,
            col("copies").alias("after"),
            when(is_change, col("copies")).alias("changed_after"),
        ),
    )
    counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    ).fillna(0)
    counts_by_id = counts.groupBy(SOURCE_FILE, SALE_ID).agg(
        *[F.sum(name).alias(name) for name in counts.columns[len(group_keys) :]]
    )
    return (
        counts_by_id.groupBy(SOURCE_FILE)
        .agg(*[F.sum(F.expr(expr)).alias(name) for name, expr in _METRICS.items()])
        .select(
            SOURCE_FILE,
            col(SOURCE_FILE).isin(backlog.rejected).alias("rejected"),
            raw.agg(count("*")).scalar().alias("rows_before"),
            *_METRICS,
        )
        .withColumn("rows_after", col("rows_before") + col("rows_after"))
    )


def _match_stored_rows(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the raw rows matching each file's ids, as `copies` per file, id and status."""
    files_by_id = (
        changes.filter(col(SALE_ID).isNotNull())
        .groupBy(SALE_ID)
        .agg(collect_set(SOURCE_FILE).alias("files"))
    )
    return (
        prefilter_by_keys(raw, changes, SALE_ID)
        .groupBy(SALE_ID, "record_status")
        .agg(count("*").alias("copies"))
        .join(files_by_id, SALE_ID)
        .withColumn(SOURCE_FILE, explode("files"))
        .select(_trial_key(), SOURCE_FILE, "record_status", "copies")
    )


def _trial_key() -> Column:
    return when(col(SALE_ID).isNotNull(), struct(SALE_ID, SOURCE_FILE)).alias("trial")
