"""Warehouse tables and the catalog layers that expose them to SQL users."""

import posixpath
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from deedflow import schemas
from deedflow.sources.folders import Folder
from deedflow.sources.inputs import create_control_table
from deedflow.sources.versioned import Version, VersionedTable, parse_partition_value
from deedflow.warehouse import models

RAW_TABLE = "price_paid_raw"
AUDIT_TABLE = "file_audit"

LAYER_BY_TABLE = {
    RAW_TABLE: "RAW",
    AUDIT_TABLE: "CONTROL",
    models.STAGING: "STAGING",
    models.TRANSACTIONS: "INTERMEDIATE",
    models.DIM_PROPERTY: "MART",
    models.DIM_DATE: "MART",
    models.FACT: "MART",
}
FACT_PARTITION = "transaction_year"

TABLE_COMMENTS = {
    RAW_TABLE: "Published sales as the files gave them, after all merged changes.",
    AUDIT_TABLE: "One row per landed version of a file, with the state of its load.",
    models.STAGING: "The raw sales, typed and tidied. Unreadable values are null.",
    models.TRANSACTIONS: "The tidied sales with calendar parts and readable labels.",
    models.DIM_PROPERTY: "One row per address, described by its latest sale.",
    models.DIM_DATE: "One row per day from the first sale to the last.",
    models.FACT: "One row per sale, with its property, date and price.",
}

COLUMN_COMMENTS = {
    "transaction_id": "Id that the publisher gave the sale. Not enforced to be unique.",
    "price": "Amount paid, in pounds.",
    "date_of_transfer": "Day on which ownership changed.",
    "postcode": "Postcode as it was on the day of the sale.",
    "property_type": "D detached, S semi-detached, T terraced, F flat, O other.",
    "old_new": "Y for a new build, N for an established building.",
    "duration": "F freehold, L leasehold.",
    "paon": "Number or name of the building.",
    "saon": "Flat or unit within the building, if any.",
    "street": "Street of the building.",
    "locality": "Village or neighbourhood, if any.",
    "town_city": "Post town.",
    "district": "Local authority.",
    "county": "County or unitary authority.",
    "ppd_category_type": "A for a standard entry, B for an additional one.",
    "record_status": "What the record asked for: A add, C change, D delete.",
    "_source_file": "File that last wrote the row, relative to the landing folder.",
    "_loaded_at": "UTC time of the run that last wrote the row.",
    "audit_id": "Rises with each registered file, and orders the loads.",
    "source_name": "Feed that the file came from.",
    "file_name": "Last segment of the path.",
    "file_type": "ANNUAL for a year of sales, MONTHLY for a change file.",
    "file_checksum": "Hex SHA-256 of the file's bytes.",
    "s3_path": "Where the file lies, relative to the landing folder.",
    "status": "LANDED, then STAGED once merged, then LOADED once in the marts; or FAILED.",
    "row_count": "Lines read from the file.",
    "error_message": "Last error. It stays after a later success.",
    "started_ts": "UTC time of registration.",
    "completed_ts": "UTC time of the last move to LOADED or FAILED.",
    "updated_ts": "UTC time of the last change.",
    "property_key": "Hex MD5 of postcode, paon and saon.",
    "property_type_description": "The type in words, or Unknown.",
    "property_age_category": "New Build, Established or Unknown.",
    "tenure_description": "Freehold, Leasehold or Unknown.",
    "transaction_year": "Year of the sale.",
    "transaction_month": "Month of the sale, 1 to 12.",
    "transaction_month_start": "First day of the month of the sale.",
    "date_day": "A day between the first sale and the last.",
    "year": "Calendar year.",
    "quarter": "Quarter of the year, 1 to 4.",
    "month": "Month of the year, 1 to 12.",
    "month_name": "Jan to Dec.",
    "day": "Day of the month.",
    "day_name": "Sun to Sat.",
    "week": "ISO 8601 week, which may belong to the year before or after.",
    "day_of_week": "0 for Sunday to 6 for Saturday.",
}


class CatalogTable(VersionedTable):
    """A versioned table that keeps an external catalog table in sync with its current version."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        super().__init__(spark, root, schema, partition_by)
        self.name = name
        self._no_rows = Folder(spark, f"{root}/empty")

    def register(self) -> None:
        """Create the catalog table if it does not exist, and point it at the current version."""
        if not self.spark.catalog.tableExists(self.name):
            self._define()
        elif self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            # Dropping a managed table's partitions would delete its files.
            raise ValueError(f"{self.name} already exists and is not an external table")
        elif not self.partition_by:
            self._alter(f"SET LOCATION {_quote_sql_string(self._location())}")
        if self.partition_by:
            self._register_partitions()

    def _commit(
        self, last_version: Version, folders: list[str], notes: dict[str, Any]
    ) -> None:
        super()._commit(last_version, folders, notes)
        self.register()

    def _define(self) -> None:
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}"
            f" COMMENT {_quote_sql_string(COLUMN_COMMENTS[field.name])}"
            for field in self.schema
        )
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        comment = TABLE_COMMENTS[self.name.rpartition(".")[2]]
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet {partition_clause}"
            f" LOCATION {_quote_sql_string(self._location())} COMMENT {_quote_sql_string(comment)}"
        )

    def _register_partitions(self) -> None:
        """Update, add and drop partitions in place so the table stays available to readers."""
        version_tag = f"{self.current().number} in {self._versions.location}"
        if (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('version')").first().value
            == version_tag
        ):
            return

        def partition_spec(value: int | None) -> str:
            return f"PARTITION ({self.partition_by} = {'NULL' if value is None else value})"

        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        existing = {parse_partition_value(name) for (name,) in partition_rows}
        target = self.partitions()
        for value in existing & target.keys():
            self._alter(
                f"{partition_spec(value)} SET LOCATION {_quote_sql_string(target[value])}"
            )
        if to_add := target.keys() - existing:
            clauses = (
                f"{partition_spec(value)} LOCATION {_quote_sql_string(target[value])}"
                for value in to_add
            )
            self._alter(f"ADD {' '.join(clauses)}")
        if to_drop := existing - target.keys():
            self._alter(f"DROP {', '.join(map(partition_spec, to_drop))}")
        self._alter(f"SET TBLPROPERTIES ('version' = {_quote_sql_string(version_tag)})")
        self.spark.catalog.refreshTable(self.name)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _location(self) -> str:
        """Return the current data folder, or a glob matching exactly the current folders.

        A partitioned table points at an empty folder, since each partition has its own location.
        """
        folders = self.current().folders
        if self.partition_by or not folders:
            self._no_rows.create()
            return self._no_rows.location
        if len(folders) == 1:
            return folders[0]
        base_path = posixpath.commonprefix(folders).rpartition("/")[0] + "/"
        return (
            base_path
            + "{"
            + ",".join(path.removeprefix(base_path) for path in folders)
            + "}"
        )


class Warehouse:
    """The raw, audit and mart tables under one root, plus the staging and intermediate views.

    Initialisation creates any databases, tables and views missing from the catalog without
    modifying data. All state is stored under the root, so no persistent metastore is required. Each
    layer is a database named `prefix` plus the layer name, such as `mart` or `sales_mart`.

    `date_formats` lists additional date formats accepted by the views and subsequent mart builds.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        date_formats: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.prefix = prefix
        self.date_formats = date_formats
        for layer in dict.fromkeys(name.lower() for name in LAYER_BY_TABLE.values()):
            location = _quote_sql_string(self.root / layer)
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION {location}"
            )

        self.raw = self._table(RAW_TABLE, schemas.RAW_SCHEMA)
        self.audit = self._table(AUDIT_TABLE, schemas.AUDIT_SCHEMA)
        self.marts = {
            models.DIM_PROPERTY: self._table(
                models.DIM_PROPERTY, schemas.DIM_PROPERTY_SCHEMA
            ),
            models.DIM_DATE: self._table(models.DIM_DATE, schemas.DIM_DATE_SCHEMA),
            models.FACT: self._table(models.FACT, schemas.FACT_SCHEMA, FACT_PARTITION),
        }
        columns = schemas.RAW_SCHEMA.names
        self._view(
            models.STAGING, models.cleaned_columns(columns, date_formats), RAW_TABLE
        )
        self._view(
            models.TRANSACTIONS, models.enriched_columns(columns), models.STAGING
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.prefix}{LAYER_BY_TABLE[name].lower()}.{name}"

    def published_models(self) -> dict[str, DataFrame]:
        """Read the two views and three marts from the catalog, keyed by name."""
        names = (models.STAGING, models.TRANSACTIONS, *self.marts)
        return {name: self.spark.table(self.qualified(name)) for name in names}

    def seed(self, raw_df: DataFrame, audit_df: DataFrame) -> None:
        """Seed the raw and audit tables with existing data, skipping any already written to."""
        for table, df in ((self.raw, raw_df), (self.audit, audit_df)):
            if table.current().number == 0:
                table.replace(df)

    def summarise(
        self, table_names: Sequence[str] = tuple(LAYER_BY_TABLE)
    ) -> DataFrame:
        """Return the layer, type, row count and column count of each catalog table or view."""

        def summarise_table(name: str) -> DataFrame:
            df = self.spark.table(self.qualified(name))
            table = self.spark.catalog.getTable(self.qualified(name))
            return df.agg(
                lit(name).alias("model"),
                lit(LAYER_BY_TABLE[name]).alias("layer"),
                lit(_table_type(table)).alias("kind"),
                count("*").alias("row_count"),
                lit(len(df.columns)).alias("column_count"),
            )

        return reduce(DataFrame.unionByName, map(summarise_table, table_names))

    def describe(self, table_names: Sequence[str] = tuple(LAYER_BY_TABLE)) -> DataFrame:
        """Build a data dictionary from catalog metadata, with one row per column."""
        rows = []
        for name in table_names:
            table = self.spark.catalog.getTable(self.qualified(name))
            table_info = (
                LAYER_BY_TABLE[name],
                name,
                _table_type(table),
                table.description,
            )
            for position, field in enumerate(
                self.spark.table(self.qualified(name)).schema, 1
            ):
                data_type = field.dataType.simpleString()
                comment = field.metadata.get("comment")
                rows.append((*table_info, position, field.name, data_type, comment))
        schema = (
            "layer STRING, table_name STRING, kind STRING, table_description STRING,"
            " ordinal_position INT, column_name STRING, data_type STRING, column_description STRING"
        )
        return create_control_table(self.spark, rows, schema)

    def back_up(self, label: str) -> None:
        """Create a zero-copy snapshot of all five tables under the given label."""
        for name, table in self._tables().items():
            self._backup(label, name).copy_from(table)

    def restore(self, label: str) -> None:
        """Restore all five tables from a backup."""
        backups = {name: self._backup(label, name) for name in self._tables()}
        if not all(backup.current().number for backup in backups.values()):
            raise FileNotFoundError(f"there is no complete backup named {label!r}")
        for name, table in self._tables().items():
            table.copy_from(backups[name])

    def truncate(self) -> None:
        """Truncate all five tables, preserving their schemas."""
        for table in self._tables().values():
            table.truncate()

    def unused_folders(self) -> list[str]:
        """List data folders no table or backup references. They can be deleted between loads."""
        labels = Folder(self.spark, self.root / "backups").names()
        return [
            folder
            for name, table in self._tables().items()
            for folder in table.unused_folders(
                [self._backup(label, name) for label in labels]
            )
        ]

    def _tables(self) -> dict[str, CatalogTable]:
        return {**self.marts, RAW_TABLE: self.raw, AUDIT_TABLE: self.audit}

    def _backup(self, label: str, name: str) -> VersionedTable:
        schema = self._tables()[name].schema
        return VersionedTable(self.spark, self.root / f"backups/{label}/{name}", schema)

    def _table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> CatalogTable:
        root = self.root / f"{LAYER_BY_TABLE[name].lower()}/{name}"
        table = CatalogTable(
            self.spark, root, self.qualified(name), schema, partition_by
        )
        table.register()
        return table

    def _view(self, name: str, select_exprs: list[str], source: str) -> None:
        aliases = (expr.rpartition(" AS ")[2] for expr in select_exprs)
        column_defs = (
            f"{alias} COMMENT {_quote_sql_string(COLUMN_COMMENTS[alias])}"
            for alias in aliases
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} ({', '.join(column_defs)})"
            f" COMMENT {_quote_sql_string(TABLE_COMMENTS[name])}"
            f" AS SELECT {', '.join(select_exprs)} FROM {self.qualified(source)}"
        )


def _table_type(table: Table) -> str:
    return "view" if table.tableType == "VIEW" else "table"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
