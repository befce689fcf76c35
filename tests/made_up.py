"""Test data builders. All sales, addresses, files and data errors are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from deedflow.schemas import (
    DELIVERY_LINE_SCHEMA,
    DELIVERY_SCHEMA,
    RAW_SCHEMA,
    SALE_FIELDS,
)
from deedflow.sources.inputs import INPUT_SCHEMAS, create_control_table, input_path

NOW = datetime(2027, 1, 1)


def sale(transaction_id: str | None, **overrides: object) -> dict:
    """Build a raw sale row from valid defaults and the given overrides."""
    return {
        "transaction_id": transaction_id,
        "price": "250000",
        "date_of_transfer": "2025-01-30 00:00",
        "postcode": "AB1 2CD",
        "property_type": "D",
        "old_new": "N",
        "duration": "F",
        "paon": "10",
        "saon": None,
        "street": "HIGH STREET",
        "locality": None,
        "town_city": "ALTON",
        "district": "EAST",
        "county": "SHIRE",
        "ppd_category_type": "A",
        "record_status": "A",
        "_source_file": "annual/2025/pp-2025.csv",
        "_loaded_at": datetime(2026, 1, 1),
    } | overrides


def raw_rows(spark: SparkSession, *sales: dict) -> DataFrame:
    return create_control_table(
        spark, [tuple(row.values()) for row in sales], RAW_SCHEMA
    )


def csv_line(row: dict) -> str:
    """Format a sale as a CSV line with every field quoted."""
    return ",".join(
        '"' + (row[name] or "").replace('"', '""') + '"' for name in SALE_FIELDS
    )


def make_deliveries(
    spark: SparkSession, *files: tuple[int | None, list]
) -> tuple[DataFrame, DataFrame]:
    """Build deliveries one day apart from (year, sales or CSV lines) pairs; year is None for monthly files."""
    deliveries, lines = [], []
    for delivery_id, (year, records) in enumerate(files, start=1):
        file_type = "ANNUAL" if year else "MONTHLY"
        deliveries.append(
            (delivery_id, file_type, year, datetime(2026, 1, delivery_id))
        )
        for record in records:
            lines.append(
                (
                    len(lines),
                    delivery_id,
                    record if isinstance(record, str) else csv_line(record),
                )
            )
    return (
        create_control_table(spark, deliveries, DELIVERY_SCHEMA),
        create_control_table(spark, lines, DELIVERY_LINE_SCHEMA),
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to the directory as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, input_path(str(data_dir), name))
    return str(data_dir)
