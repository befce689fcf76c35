"""Column profiling for the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from deedflow.schemas import SALE_FIELDS
from deedflow.sources.inputs import create_control_table
from deedflow.warehouse.models import CLEANING_RULES


def profile_fields(raw: DataFrame) -> DataFrame:
    """Profile each field's nulls, values nulled by cleaning, cardinality, maximum length and mode.

    Values of all fields are counted in a single scan, and each distinct value is cleaned only once.
    """
    unpivoted = raw.unpivot([], list(SALE_FIELDS), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    zero_count_rows = [(name, None, 0) for name in SALE_FIELDS]
    value_counts = value_counts.unionByName(
        create_control_table(raw.sparkSession, zero_count_rows, value_counts.schema)
    )

    when_clauses = " ".join(
        f"WHEN '{name}' THEN ({rule('value')}) IS NULL"
        for name, rule in CLEANING_RULES.items()
    )
    has_value = col("value").isNotNull()
    nulled_by_cleaning = has_value & expr(f"CASE column_name {when_clauses} END")
    most_frequent = F.min(
        when(has_value, struct((-col("count")).alias("rank"), "value"))
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(when(has_value, 0).otherwise(col("count"))).alias("null_count"),
        F.sum(when(nulled_by_cleaning, col("count")).otherwise(0)).alias(
            "lost_in_cleaning"
        ),
        count("value").alias("distinct_values"),
        F.max(char_length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
    )
