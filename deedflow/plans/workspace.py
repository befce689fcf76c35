"""Query setup helpers that read inputs and create scratch tables, warehouses and folders."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedflow.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from deedflow.sources.landing import LandingFolder
from deedflow.sources.scratch import Scratch
from deedflow.sources.versioned import VersionedTable
from deedflow.warehouse.catalog import AUDIT_TABLE, RAW_TABLE, Warehouse
from deedflow.warehouse.models import valid_sales


def read_sales(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return valid_sales(read_input(spark, data_dir, RAW_TABLE), as_of)


def empty_table(
    spark: SparkSession, schema: StructType, partition_by: str | None = None
) -> VersionedTable:
    return VersionedTable(spark, Scratch(spark).location, schema, partition_by)


def table_of(rows: DataFrame, partition_by: str | None = None) -> VersionedTable:
    """Write `rows` to a new versioned table."""
    table = empty_table(rows.sparkSession, rows.schema, partition_by)
    table.replace(rows)
    return table


def table_from_input(
    spark: SparkSession, data_dir: str, table_name: str
) -> VersionedTable:
    """Create a table whose first version references an input without copying or modifying it."""
    table = empty_table(spark, INPUT_SCHEMAS[table_name])
    table.publish(input_path(data_dir, table_name))
    return table


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark, Scratch(spark).location, prefix=f"deedflow_{uuid4().hex[:12]}_"
    )


def warehouse_from_inputs(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the data directory's raw and audit tables."""
    warehouse = create_empty_warehouse(spark)
    warehouse.raw.publish(input_path(data_dir, RAW_TABLE))
    warehouse.audit.publish(input_path(data_dir, AUDIT_TABLE))
    return warehouse


def create_empty_landing(spark: SparkSession) -> LandingFolder:
    return LandingFolder(spark, Scratch(spark).location)
