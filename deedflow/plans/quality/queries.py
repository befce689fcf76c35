"""Data quality reports for the raw table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans import AS_OF
from deedflow.plans.quality import dates, duplicates, profile, rules
from deedflow.plans.workspace import empty_table, table_of
from deedflow.sources.inputs import read_input
from deedflow.warehouse.models import clean, valid_sales


def quarantine_failing_rows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Split raw rows into valid and quarantine tables, and return the quarantined rows."""
    raw = _read_raw(spark, data_dir)
    valid_table = empty_table(spark, clean(raw).schema)
    quarantine_table = empty_table(spark, rules.QUARANTINE_SCHEMA)
    rules.validate_and_quarantine(raw, valid_table, quarantine_table, as_of)
    return quarantine_table.read()


def quality_by_source_file(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the share of rows that fail validation in each source file."""
    return rules.score_files(_read_raw(spark, data_dir), as_of)


def code_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes that are not among their column's accepted values."""
    return rules.find_domain_violations(_read_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 16 raw fields."""
    return profile.profile_fields(_read_raw(spark, data_dir))


def recover_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates that fail cleaning using day-first, month-first and month-name formats."""
    return dates.FALLBACK_DATE_FORMATS(_read_raw(spark, data_dir))


def raw_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw table's row count with its distinct id count."""
    return duplicates.summarize_key_uniqueness(_read_raw(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most duplicated ids with their row counts."""
    return duplicates.find_top_duplicate_ids(_read_raw(spark, data_dir), top)


def duplicate_id_conflicts(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Check the most duplicated ids for conflicting values."""
    return duplicates.find_id_conflicts(_read_raw(spark, data_dir), top)


def latest_row_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table to the latest row per id, write the result and read it back."""
    return table_of(duplicates.get_latest_rows(_read_raw(spark, data_dir))).read()


def double_registered_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return sales published under more than one id."""
    return duplicates.find_duplicate_registrations(
        valid_sales(_read_raw(spark, data_dir), as_of)
    )


def bulk_deals(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return portfolio sales where the total price is recorded against each unit."""
    return duplicates.find_bulk_deals(valid_sales(_read_raw(spark, data_dir), as_of))


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "price_paid_raw")
