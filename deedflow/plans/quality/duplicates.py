"""Duplicate detection and deduplication for transaction ids and sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
)

from deedflow.functions.addresses import identifies_property
from deedflow.operators.joins import lookup
from deedflow.operators.merge import CHANGE
from deedflow.schemas import (
    ADDRESS_COLUMNS,
    LOADED_AT,
    RAW_COLUMNS,
    SALE_FIELDS,
    SALE_ID,
    SOURCE_FILE,
)
from deedflow.warehouse.models import clean


def summarize_key_uniqueness(raw: DataFrame) -> DataFrame:
    """Return a single-row summary of id uniqueness in the raw table."""
    totals = raw.agg(
        count("*").alias("total_rows"),
        count_distinct(SALE_ID).alias("distinct_transaction_ids"),
        count_if(col(SALE_ID).isNull()).alias("null_ids"),
        count_if(col("record_status") == CHANGE).alias("changed_rows"),
    )
    return totals.selectExpr(
        "total_rows",
        "distinct_transaction_ids",
        "null_ids",
        "total_rows - null_ids - distinct_transaction_ids AS surplus_rows",
        "changed_rows",
    )


def find_top_duplicate_ids(raw: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` duplicate ids by row count, treating null as an id."""
    return (
        raw.groupBy(SALE_ID)
        .agg(count("*").alias("transaction_count"))
        .filter("transaction_count > 1")
        .orderBy(desc("transaction_count"), asc_nulls_last(SALE_ID))
        .limit(top_n)
    )


def find_id_conflicts(raw: DataFrame, top_n: int) -> DataFrame:
    """Count distinct prices, dates and postcodes for the top duplicate ids; 1 means no conflict.

    The ids are selected first, so cleaning and the three distinct counts only process their rows.
    """
    duplicate_ids = broadcast(find_top_duplicate_ids(raw, top_n).select(SALE_ID))
    return (
        clean(lookup(raw, duplicate_ids, [SALE_ID], "left_semi"))
        .groupBy(SALE_ID)
        .agg(
            count("*").alias("transaction_count"),
            count_distinct("price").alias("distinct_prices"),
            count_distinct("date_of_transfer").alias("distinct_dates"),
            count_distinct("postcode").alias("distinct_postcodes"),
        )
    )


def get_latest_rows(raw: DataFrame) -> DataFrame:
    """Return the most recently loaded row per non-null id, with the id's row count in `copies`."""
    latest = F.max(struct(LOADED_AT, SOURCE_FILE, *SALE_FIELDS[1:])).alias("latest")
    return (
        raw.filter(col(SALE_ID).isNotNull())
        .groupBy(SALE_ID)
        .agg(latest, count("*").alias("copies"))
        .select(SALE_ID, *[f"latest.{name}" for name in RAW_COLUMNS[1:]], "copies")
    )


def find_duplicate_registrations(sales: DataFrame) -> DataFrame:
    """Find double-counted sales: the same address, date and price under multiple ids."""
    natural_key = [*ADDRESS_COLUMNS, "date_of_transfer", "price"]
    sales_with_address = sales.filter(identifies_property())
    id_counts = sales_with_address.groupBy(*natural_key, SALE_ID).count()
    return (
        id_counts.groupBy(*natural_key)
        .agg(
            count(SALE_ID).alias("id_count"),
            F.min(SALE_ID).alias("first_id"),
            F.max(SALE_ID).alias("last_id"),
            F.sum("count").alias("row_count"),
        )
        .filter("id_count > 1")
    )


def find_bulk_deals(sales: DataFrame, min_units: int = 3) -> DataFrame:
    """Find units sharing a postcode, sale date and price, treating that price as the deal total."""
    return (
        sales.filter(identifies_property())
        .groupBy("postcode", "date_of_transfer", "price")
        .agg(
            count_distinct(struct("paon", "saon")).alias("unit_count"),
            count("*").alias("row_count"),
            count_if(col("ppd_category_type") == "B").alias("category_b_rows"),
        )
        .filter(col("unit_count") >= min_units)
        .withColumn("price_per_unit", col("price").cast("double") / col("unit_count"))
    )
