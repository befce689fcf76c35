"""Sale version history and change reports for a backlog of change files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, trunc, when

from deedflow.schemas import (
    CONTENT_FIELDS,
    MONEY_TYPE,
    SALE_FIELDS,
    SALE_ID,
    SOURCE_FILE,
)
from deedflow.warehouse.models import clean
from deedflow.warehouse.raw import change_backlog


def build_sale_versions(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every sale version with the file and action that ended it; raw keeps no history."""
    columns = [*SALE_FIELDS, SOURCE_FILE]
    versions = change_backlog(raw.select(*columns), changes).versions()
    return versions.selectExpr(
        *columns, "version_no", "ended_by AS ended_by_file", "ending_action AS ended_by"
    )


def compute_net_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the sale IDs whose content differs before and after applying the backlog.

    Downstream consumers only need to reload these IDs. Changes that cancel out are omitted.
    """
    content_counts = (
        _get_affected_versions(raw, changes, CONTENT_FIELDS)
        .filter(col(SALE_ID).isNotNull())
        .groupBy(SALE_ID, *CONTENT_FIELDS)
        .agg(
            count_if(col("began_by").isNull()).alias("before"),
            count_if(col("ended_by").isNull()).alias("after"),
        )
    )
    change_type = (
        when(col("rows_before") == 0, "inserted")
        .when(col("rows_after") == 0, "deleted")
        .otherwise("updated")
    )
    return (
        content_counts.groupBy(SALE_ID)
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.max(col("before") != col("after")).alias("differs"),
        )
        .filter("differs")
        .select(SALE_ID, change_type.alias("change_type"), "rows_before", "rows_after")
    )


def count_changed_fields(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the values that corrections change, set to null or populate, per file and field."""
    field_pairs_sql = ", ".join(
        f"('{name}' AS column_name, {name} AS old, successor.{name} AS new)"
        for name in CONTENT_FIELDS
    )
    return (
        _get_affected_versions(raw, changes, CONTENT_FIELDS)
        .filter("successor IS NOT NULL")
        .selectExpr(f"ended_by AS {SOURCE_FILE}", f"inline(array({field_pairs_sql}))")
        .filter("NOT old <=> new")
        .groupBy(SOURCE_FILE, "column_name")
        .agg(
            count("*").alias("changed_rows"),
            count_if(col("new").isNull()).alias("set_to_null"),
            count_if(col("old").isNull()).alias("filled_in"),
        )
    )


def compute_monthly_revisions(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each file's change to monthly sale counts and values, with running totals.

    A version contributes a positive delta to its month when it begins and a negative one when it
    ends, so a single pass over the versions avoids re-aggregating the table after every file.
    """
    versions = change_backlog(
        raw.select(SALE_ID, "price", "date_of_transfer"), changes
    ).versions()
    version_totals = (
        clean(versions)
        .groupBy(
            trunc("date_of_transfer", "month").alias("month_start"),
            "began_by",
            "ended_by",
        )
        .agg(count("*").alias("sales"), coalesce(F.sum("price"), lit(0)).alias("value"))
    )
    deltas_sql = f"""inline(array(
        (began_by AS {SOURCE_FILE}, 1 AS sign),
        (ended_by AS {SOURCE_FILE}, if(ended_by IS NULL, 0, -1) AS sign)
    ))"""
    # Original rows have a null `began_by`, which sorts first and sets each month's baseline.
    running_window = Window.partitionBy("month_start").orderBy(SOURCE_FILE)
    return (
        version_totals.selectExpr("month_start", "sales", "value", deltas_sql)
        .groupBy(SOURCE_FILE, "month_start")
        .agg(
            F.sum(col("sign") * col("sales")).alias("count_change"),
            F.sum(col("sign") * col("value")).cast(MONEY_TYPE).alias("value_change"),
        )
        .withColumns(
            {
                "count_after": F.sum("count_change").over(running_window),
                "value_after": F.sum("value_change").over(running_window),
            }
        )
        .filter(
            f"{SOURCE_FILE} IS NOT NULL AND (count_change != 0 OR value_change != 0)"
        )
    )


def _get_affected_versions(
    raw: DataFrame, changes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    return change_backlog(raw.select(SALE_ID, *fields), changes).versions(
        touched_only=True
    )
