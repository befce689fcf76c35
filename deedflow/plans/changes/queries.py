"""Queries that merge staged files into the raw table and report on the results."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedflow.plans import RUN_TIME
from deedflow.plans.changes import drift, history, outcomes, rehearsal
from deedflow.plans.workspace import empty_table, table_from_input, table_of
from deedflow.schemas import RAW_SCHEMA, SOURCE_FILE
from deedflow.session import run_concurrently
from deedflow.sources.inputs import read_input
from deedflow.warehouse import models
from deedflow.warehouse.marts import refresh_facts, refresh_properties
from deedflow.warehouse.raw import (
    apply_change_files,
    change_backlog,
    load_annual_files,
    upsert_changes,
)
from deedflow.warehouse.restatement import restate_years


def annual_merge(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Insert missing sales from the annual files and return the raw table."""
    table = table_from_input(spark, data_dir, "price_paid_raw")
    load_annual_files(table, read_input(spark, data_dir, "annual_rows"), now)
    return table.read()


def annual_restatement(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite each year covered by an annual file and return the raw table."""
    table = table_from_input(spark, data_dir, "price_paid_raw")
    restate_years(table, read_input(spark, data_dir, "annual_rows"), now)
    return table.read()


def monthly_merge(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply all change files in publication order and return the raw table."""
    table = table_from_input(spark, data_dir, "price_paid_raw")
    apply_change_files(table, _changes(spark, data_dir), now)
    return table.read()


def monthly_upsert(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the latest change for each id and return the raw table."""
    table = table_from_input(spark, data_dir, "price_paid_raw")
    upsert_changes(table, _changes(spark, data_dir), now)
    return table.read()


def restore_raw_snapshot(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    restore_point: str = "monthly/archive/2026/20260701",
) -> DataFrame:
    """Merge the files before `restore_point`, back up, merge the rest, and roll back."""
    table = table_from_input(spark, data_dir, "price_paid_raw")
    backup = empty_table(spark, RAW_SCHEMA)
    changes = _changes(spark, data_dir)
    before_restore_point = col(SOURCE_FILE) < restore_point
    apply_change_files(table, changes.filter(before_restore_point), now)
    backup.copy_from(table)
    apply_change_files(table, changes.filter(~before_restore_point), now)
    table.copy_from(backup)
    return table.read()


def merge_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each change file independently and reconcile its pre- and post-merge counts."""
    table = table_from_input(spark, data_dir, "price_paid_raw")
    return rehearsal.dry_run_merges(
        table, empty_table(spark, RAW_SCHEMA), _changes(spark, data_dir)
    )


def change_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per change file and record status."""
    return outcomes.count_statuses(_changes(spark, data_dir))


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserted, updated, deleted and ignored row counts for each change file."""
    return outcomes.merge_metrics(_read_raw(spark, data_dir), _changes(spark, data_dir))


def ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise and return the change rows that the merge ignores, each with a reason."""
    return table_of(
        outcomes.find_ignored_rows(
            _read_raw(spark, data_dir), _changes(spark, data_dir)
        )
    ).read()


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids duplicated within a change file, flagging those that cause its rejection."""
    return outcomes.find_duplicate_ids(
        _read_raw(spark, data_dir), _changes(spark, data_dir)
    )


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise and return the version history of every sale across the change backlog."""
    return table_of(
        history.build_sale_versions(
            _read_raw(spark, data_dir), _changes(spark, data_dir)
        )
    ).read()


def net_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net insert, update or delete per id across the whole change backlog."""
    return history.compute_net_changes(
        _read_raw(spark, data_dir), _changes(spark, data_dir)
    )


def changed_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field is modified by the updates in each change file."""
    return history.count_changed_fields(
        _read_raw(spark, data_dir), _changes(spark, data_dir)
    )


def monthly_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change file's revisions to the totals of the affected months."""
    return history.compute_monthly_revisions(
        _read_raw(spark, data_dir), _changes(spark, data_dir)
    )


def annual_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids whose records differ between an annual file and the raw table."""
    return drift.annual_drift(
        _read_raw(spark, data_dir), read_input(spark, data_dir, "annual_rows")
    )


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Materialise the fact table, apply the change files directly to it, and return it."""
    transactions = models.enrich(models.clean(_read_raw(spark, data_dir)))
    facts = table_of(models.sale_facts(transactions))
    refresh_facts(facts, _changes(spark, data_dir), now)
    return facts.read()


def incremental_dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the property dimension, apply the change files, and return the changed rows."""
    raw = _read_raw(spark, data_dir)
    dimension, backlog = run_concurrently(
        spark,
        partial(table_of, models.build_property_dimension(models.clean(raw))),
        partial(change_backlog, raw, _changes(spark, data_dir)),
    )
    return refresh_properties(dimension, backlog)


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "price_paid_raw")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "monthly_changes")
