"""Row-level data quality rules, quarantine handling and per-file quality scores."""

from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from deedflow.functions.cleaning import outside_domain
from deedflow.operators.joins import salted_lookup, sparse_lookup
from deedflow.schemas import (
    CODE_DOMAINS,
    LOADED_AT,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SALE_ID,
    SOURCE_FILE,
)
from deedflow.session import run_concurrently
from deedflow.sources.scratch import Scratch
from deedflow.sources.versioned import VersionedTable
from deedflow.warehouse.models import clean

QUARANTINE_SCHEMA = StructType([*RAW_SCHEMA, StructField("failed_rules", StringType())])

_CODE_RULES = {
    "bad_property_type": "property_type",
    "bad_old_new": "old_new",
    "bad_duration": "duration",
    "bad_category": "ppd_category_type",
    "bad_status": "record_status",
}
_RULE_CATEGORIES = {
    "bad_ids": ("id_null", "id_repeated"),
    "bad_prices": ("price_null", "price_not_positive"),
    "bad_dates": ("date_null", "date_future"),
    "bad_codes": tuple(_CODE_RULES),
}


def validate_and_quarantine(
    raw: DataFrame,
    valid_table: VersionedTable,
    quarantine_table: VersionedTable,
    as_of: date,
) -> None:
    """Write cleaned valid rows, and quarantine invalid rows in raw form with `failed_rules`."""
    violations = [
        when(condition, name) for name, condition in _build_rules(as_of).items()
    ]
    with Scratch(raw.sparkSession) as scratch:
        cleaned = clean(raw.withColumn("original", struct(*RAW_COLUMNS)))
        validated = sparse_lookup(
            cleaned, scratch.store(_find_duplicate_ids(raw)), [SALE_ID]
        ).withColumn("failed_rules", concat_ws(",", *violations))
        invalid_rows = validated.filter("failed_rules != ''").select(
            "original.*", "failed_rules"
        )
        staged_dirs = run_concurrently(
            raw.sparkSession,
            partial(valid_table.stage, validated.filter("failed_rules = ''")),
            partial(quarantine_table.stage, invalid_rows),
        )
    for table, staged_dir in zip((valid_table, quarantine_table), staged_dirs):
        table.publish(staged_dir)


def score_files(raw: DataFrame, as_of: date) -> DataFrame:
    """Compute each source file's failing row count per rule category and overall failure rate."""
    rules = _build_rules(as_of)
    validated = salted_lookup(
        clean(raw), _find_duplicate_ids(raw), [SALE_ID]
    ).withColumns(
        {
            category: reduce(or_, (rules[name] for name in rule_names))
            for category, rule_names in _RULE_CATEGORIES.items()
        }
    )
    return (
        validated.groupBy(SOURCE_FILE)
        .agg(
            count("*").alias("row_count"),
            *[count_if(category).alias(category) for category in _RULE_CATEGORIES],
            count_if(reduce(or_, map(col, _RULE_CATEGORIES))).alias("failing_rows"),
        )
        .withColumn("failing_share", col("failing_rows") / col("row_count"))
    )


def find_domain_violations(raw: DataFrame) -> DataFrame:
    """Return cleaned codes outside their domain, with row and file counts and first load time."""
    violations = ", ".join(
        f"if({outside_domain(col_name)}, ('{col_name}' AS column_name, {col_name} AS bad_value), NULL)"
        for col_name in CODE_DOMAINS
    )
    return (
        clean(raw)
        .selectExpr(SOURCE_FILE, LOADED_AT, f"inline(array({violations}))")
        .filter("column_name IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct(SOURCE_FILE).alias("file_count"),
            F.min(LOADED_AT).alias("first_loaded_at"),
        )
    )


def _build_rules(as_of: date) -> dict[str, Column]:
    """Map each rule name to the condition under which a cleaned row fails it."""
    price = col("price")
    sale_date = col("date_of_transfer")
    return {
        "id_null": col(SALE_ID).isNull(),
        "id_repeated": col("copies").isNotNull(),
        "price_null": price.isNull(),
        "price_not_positive": price <= 0,
        "date_null": sale_date.isNull(),
        "date_future": sale_date > as_of,
        **{
            name: expr(outside_domain(col_name))
            for name, col_name in _CODE_RULES.items()
        },
    }


def _find_duplicate_ids(raw: DataFrame) -> DataFrame:
    id_counts = raw.groupBy(SALE_ID).agg(count("*").alias("copies"))
    return id_counts.filter(col(SALE_ID).isNotNull() & (col("copies") > 1))
