"""Helpers for reading corpus tables, building row keys and joining results back to input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, to_json, xxhash64

from deedflow.sources.inputs import input_path

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"

# Fields are nullable to match stored keys. Otherwise a join would add a cast and another shuffle.
_ROW_KEY_TYPE = "STRUCT<no_id: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout split; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def row_key() -> Column:
    """Build a non-null key that sorts by ID, nulls last, and distinguishes texts sharing an ID."""
    key = struct(col("doc_id").isNull(), col("doc_id"), xxhash64(text_or_empty()))
    return key.cast(_ROW_KEY_TYPE).alias("row_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), text_or_empty().alias("text"))


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with added `columns`."""
    return docs.select(struct("*").alias("row"), *columns)


def wrapped_text_or_empty() -> Column:
    return coalesce(col("row.text").cast("string"), lit(""))


def unwrap_rows(
    df: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the `wrap_rows` struct and append `extra_cols`, replacing same-named columns."""
    extra_cols = extra_cols or {}
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in input_cols],
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def first_row_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the first row per key. Each task shuffles only one row per key, which avoids skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def select_rows_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Deterministically select one unchanged row of `docs` for each `row_key` in `keys_df`."""
    tiebreaker = to_json(col("row").dropFields("text"))
    deduped_df = first_row_per_key(wrap_rows(docs, row_key()), "row_key", tiebreaker)
    # Avoid a semi-join: Spark could push it below the deduplication, where keys may be skewed.
    return unwrap_rows(deduped_df.join(keys_df.select("row_key").distinct(), "row_key"))
