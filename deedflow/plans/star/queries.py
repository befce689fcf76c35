"""Star schema queries over the raw table in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.checks import NotFuture, Positive, offending_values
from deedflow.plans import AS_OF, RUN_TIME
from deedflow.plans.star.reports import aggregate_quarterly_sales
from deedflow.plans.workspace import (
    create_empty_warehouse,
    table_of,
    warehouse_from_inputs,
)
from deedflow.schemas import SALE_ID
from deedflow.sources.inputs import input_path, read_input
from deedflow.warehouse import models
from deedflow.warehouse.catalog import AUDIT_TABLE, FACT_PARTITION, RAW_TABLE, Warehouse
from deedflow.warehouse.data_tests import (
    get_data_tests,
    build_test_models,
    run_data_tests,
)
from deedflow.warehouse.marts import rebuild_marts


def stg_price_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, cleaned and cast to their target types."""
    return models.clean(read_input(spark, data_dir, RAW_TABLE))


def preview_staging(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return up to `num_rows` arbitrary rows from the staging model."""
    return stg_price_paid(spark, data_dir).limit(num_rows)


def int_property_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the staging rows with calendar attributes and descriptive labels."""
    return models.enrich(stg_price_paid(spark, data_dir))


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the property dimension and read it back."""
    return table_of(
        models.build_property_dimension(stg_price_paid(spark, data_dir))
    ).read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and read it back."""
    return table_of(models.build_date_dimension(stg_price_paid(spark, data_dir))).read()


def fact_property_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, partitioned by year, and read it back."""
    facts = models.sale_facts(int_property_transactions(spark, data_dir))
    return table_of(facts, FACT_PARTITION).read()


def build_marts(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Publish all five models to a catalog and return each model's kind and row count."""
    warehouse = create_empty_warehouse(spark)
    warehouse.raw.publish(input_path(data_dir, RAW_TABLE))
    rebuild_marts(warehouse, now)
    return warehouse.summarise(list(warehouse.published_models()))


def quarterly_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by quarter, county and property type using the star schema."""
    return aggregate_quarterly_sales(
        models.build_star_models(read_input(spark, data_dir, RAW_TABLE))
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse's raw and audit tables and return their column metadata and row counts."""
    warehouse = create_empty_warehouse(spark)
    table_names = [RAW_TABLE, AUDIT_TABLE]
    warehouse.seed(*[read_input(spark, data_dir, name) for name in table_names])
    row_counts = warehouse.summarise(table_names).selectExpr(
        "model AS table_name", "row_count AS table_rows"
    )
    metadata = warehouse.describe(table_names).drop("kind", "table_description")
    metadata = metadata.withColumnRenamed("column_description", "comment")
    return metadata.join(row_counts, "table_name").select(
        *metadata.columns, "table_rows"
    )


def data_dictionary(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the stored table, view and column descriptions after a build and a rebuild."""
    warehouse = warehouse_from_inputs(spark, data_dir)
    rebuild_marts(warehouse, now)
    reopened_warehouse = Warehouse(spark, warehouse.root.location, warehouse.prefix)
    rebuild_marts(reopened_warehouse, now)
    return reopened_warehouse.describe().drop("ordinal_position")


def data_test_suite(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the declared data tests on the five models and return each test's failure count."""
    return run_data_tests(
        build_test_models(read_input(spark, data_dir, RAW_TABLE)), as_of
    ).results


def check_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a zero or negative price."""
    star_models = models.build_star_models(read_input(spark, data_dir, RAW_TABLE))
    return (
        Positive(models.TRANSACTIONS, "price")
        .failing_rows(star_models)
        .select(SALE_ID, "price")
    )


def check_no_future(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return sales dated after `as_of`."""
    star_models = models.build_star_models(read_input(spark, data_dir, RAW_TABLE))
    check = NotFuture(models.TRANSACTIONS, "date_of_transfer", as_of)
    return check.failing_rows(star_models).select(SALE_ID, "date_of_transfer")


def data_test_failures(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each value that fails a declared data test, with its row count."""
    star_models = build_test_models(read_input(spark, data_dir, RAW_TABLE))
    return offending_values(star_models, get_data_tests(as_of))
