"""Read Parquet input tables from a data directory and create small control tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow import schemas

INPUT_SCHEMAS = {
    "price_paid_raw": schemas.RAW_SCHEMA,
    "annual_rows": schemas.RAW_SCHEMA,
    "monthly_changes": schemas.RAW_SCHEMA,
    "file_deliveries": schemas.DELIVERY_SCHEMA,
    "delivery_lines": schemas.DELIVERY_LINE_SCHEMA,
    "file_audit": schemas.AUDIT_SCHEMA,
    "audit_updates": schemas.AUDIT_UPDATE_SCHEMA,
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def create_control_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small control DataFrame, such as a run's file list, with exact size statistics."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
