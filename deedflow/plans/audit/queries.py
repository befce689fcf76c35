"""Queries on the file audit table and pending status updates in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans.audit import reports
from deedflow.plans.workspace import table_from_input
from deedflow.sources.inputs import read_input
from deedflow.warehouse.audit import apply_updates


def audit_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit table with all status updates applied and read it back."""
    table = table_from_input(spark, data_dir, "file_audit")
    table.replace(apply_updates(table.read(), _read_audit_updates(spark, data_dir)))
    return table.read()


def current_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived version of each source's monthly file."""
    return reports.get_current_versions(_read_audit(spark, data_dir))


def duplicate_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed files that duplicate the content of an earlier file."""
    return reports.find_duplicate_files(_read_audit(spark, data_dir))


def unfinished_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that never reached LOADED, with their retry order."""
    return reports.unfinished_files(
        _read_updated_audit(spark, data_dir), _read_audit_updates(spark, data_dir)
    )


def load_health_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load outcomes and durations by source and file type."""
    return reports.summarize_load_health(_read_updated_audit(spark, data_dir))


def audit_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration of each status transition."""
    return reports.summarize_status_transitions(
        _read_audit(spark, data_dir), _read_audit_updates(spark, data_dir)
    )


def lineage_audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table's source files against the audit table."""
    raw = read_input(spark, data_dir, "price_paid_raw")
    return reports.reconcile_lineage(raw, _read_updated_audit(spark, data_dir))


def _read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "file_audit")


def _read_audit_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "audit_updates")


def _read_updated_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_updates(
        _read_audit(spark, data_dir), _read_audit_updates(spark, data_dir)
    )
