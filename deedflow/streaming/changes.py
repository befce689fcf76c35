"""Stateful transformations of a stream of change records."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    timestamp_seconds,
)

from deedflow.functions.addresses import identifies_property, property_key
from deedflow.functions.cleaning import outside_domain
from deedflow.functions.dates import seconds_between, timestamp_literal
from deedflow.operators.joins import as_of_join
from deedflow.operators.merge import ADD, CHANGE, DELETE
from deedflow.schemas import (
    ADDRESS_COLUMNS,
    CODE_DOMAINS,
    LOADED_AT,
    SALE_ID,
    SOURCE_FILE,
)
from deedflow.warehouse.models import clean, valid_sales

# How far a row's load time may lag the latest one seen. `drain` reports rows dropped as late.
WATERMARK_DELAY = "1 day"

# The initial watermark is the Unix epoch, so measure event time from before any valid load time.
_MIN_TIMESTAMP = datetime.min


def aggregate_monthly_totals(changes: DataFrame, as_of: date) -> DataFrame:
    """Compute running totals of added sales by month and district, including all late arrivals."""
    return (
        valid_sales(_filter_by_status(changes, ADD), as_of)
        .groupBy(col("transaction_month_start").alias("month_start"), "district")
        .agg(
            count("*").alias("sale_count"),
            F.sum("price").alias("total_value"),
            F.max("price").alias("max_price"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
    )


def count_daily_violations(changes: DataFrame) -> DataFrame:
    """Compute running counts of the rows violating each data quality rule, by load day."""
    code_columns = [name for name in CODE_DOMAINS if name != "record_status"]
    violations = {
        "null_ids": f"{SALE_ID} IS NULL",
        "bad_prices": "price IS NULL OR price <= 0",
        "bad_dates": "date_of_transfer IS NULL OR date_of_transfer > load_day",
        "bad_codes": " OR ".join(map(outside_domain, code_columns)),
        "bad_statuses": "unusable_status",
    }
    # The merge uses the raw status, so validate it before cleaning.
    is_invalid_status = expr(
        f"record_status IS NULL OR {outside_domain('record_status')}"
    )
    return (
        clean(changes.withColumn("unusable_status", is_invalid_status))
        .withColumn("load_day", col(LOADED_AT).cast("date"))
        .groupBy("load_day")
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in violations.items()
            ],
        )
    )


def distinct_rows(
    changes: DataFrame, watermark_delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Deduplicate rows. Duplicates share a load time, so the watermark can evict their state.

    Streaming deduplication has no partial aggregation before its shuffle. A salted first pass
    emulates it, reducing even the most duplicated row to one copy per input split.
    """
    watermarked_df = _with_watermark(changes, watermark_delay)
    return (
        watermarked_df.withColumn("salt", spark_partition_id())
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
        .select(*changes.columns)
    )


def early_corrections(
    changes: DataFrame,
    days: int = 90,
    watermark_delay: str = WATERMARK_DELAY,
    salts: int | None = None,
) -> DataFrame:
    """Join each addition to the changes and deletes of the same ID within the following `days`.

    Additions are salted into `salts` buckets to reduce state skew, and the far fewer corrections
    are replicated to every bucket. The watermark evicts an addition once its window has passed.

    `salts` defaults to the shuffle partition count. It must stay constant for a checkpoint, so
    pass that checkpoint's `state_partitions` unless the session's setting is fixed.
    """
    salts = salts or int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    watermarked_df = _with_watermark(
        changes.filter(col(SALE_ID).isNotNull()), watermark_delay
    )
    additions = clean(_filter_by_status(watermarked_df, ADD)).select(
        SALE_ID,
        col(LOADED_AT).alias("added_at"),
        col("price").alias("added_price"),
        col("event_time").alias("added_time"),
        (spark_partition_id() % salts).alias("salt"),
    )
    corrections = clean(_filter_by_status(watermarked_df, CHANGE, DELETE)).select(
        col(SALE_ID).alias("followed_id"),
        col("record_status").alias("followed_by"),
        col(LOADED_AT).alias("followed_at"),
        col("price").alias("followed_price"),
        col("event_time").alias("followed_time"),
        explode(sequence(lit(0), lit(salts - 1))).alias("followed_salt"),
    )
    # DST can shorten a day by an hour, so the upper event-time bound is only for state eviction.
    join_condition = expr(f"""
        followed_id = {SALE_ID} AND followed_salt = salt
        AND followed_time > added_time AND followed_time <= added_time + INTERVAL {days + 1} DAYS
        AND followed_at - added_at <= INTERVAL {days} DAYS
    """)
    return additions.join(corrections, join_condition).select(
        SALE_ID,
        "added_at",
        "added_price",
        "followed_by",
        "followed_at",
        "followed_price",
    )


def build_sale_history(raw: DataFrame) -> DataFrame:
    """Return the highest price for each property and transfer date."""
    sales = valid_sales(raw, date.max).filter(identifies_property())
    return sales.groupBy(*ADDRESS_COLUMNS, "date_of_transfer").agg(
        F.max("price").alias("price")
    )


def with_prior_sales(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich a batch's additions with each property's previous sale from `build_sale_history`."""
    additions = clean(_filter_by_status(batch, ADD))
    return as_of_join(
        additions, history, ADDRESS_COLUMNS, "date_of_transfer", "prior"
    ).select(
        SALE_ID,
        SOURCE_FILE,
        property_key().alias("property_key"),
        "date_of_transfer",
        "price",
        col("prior.date_of_transfer").alias("prior_date"),
        col("prior.price").alias("prior_price"),
    )


def _filter_by_status(changes: DataFrame, *statuses: str) -> DataFrame:
    return changes.filter(col("record_status").isin(*statuses))


def _with_watermark(changes: DataFrame, watermark_delay: str) -> DataFrame:
    seconds = seconds_between(timestamp_literal(_MIN_TIMESTAMP), col(LOADED_AT)) + 1
    events = changes.withColumn("event_time", timestamp_seconds(seconds))
    return events.withWatermark("event_time", watermark_delay)
