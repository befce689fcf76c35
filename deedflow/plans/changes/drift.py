"""Detect drift between republished annual files and the raw table.

The annual load is insert-only, so it ignores corrections and deletions in republished files.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, regexp_extract, year

from deedflow.functions.cleaning import iso_date
from deedflow.operators.joins import lookup, prefilter_by_keys
from deedflow.schemas import CONTENT_FIELDS, SALE_ID, SOURCE_FILE

_ANNUAL_PATH_PATTERN = r"^annual/([1-9][0-9]{0,3})/pp-\1\.csv\z"


def annual_drift(raw: DataFrame, annual: DataFrame) -> DataFrame:
    """Return one row per file and sale ID flagged `not_stored`, `differs` or `missing_from_file`."""
    raw_sales = raw.filter(col(SALE_ID).isNotNull())
    return _find_content_mismatches(raw_sales, annual).unionByName(
        _find_missing_from_files(raw_sales, annual)
    )


def _find_content_mismatches(raw_sales: DataFrame, annual: DataFrame) -> DataFrame:
    """Find sale IDs whose file and raw row sets differ, i.e. either exceeds their intersection."""
    content_cols = [SALE_ID, *CONTENT_FIELDS]
    file_sales = annual.filter(col(SALE_ID).isNotNull())
    candidates = prefilter_by_keys(raw_sales, file_sales, SALE_ID)
    raw_contents = candidates.groupBy(*content_cols).agg(count("*").alias("raw_rows"))
    raw_counts = raw_contents.groupBy(SALE_ID).agg(
        F.sum("raw_rows").alias("raw_rows"), count("*").alias("raw_contents")
    )
    file_counts = (
        lookup(
            file_sales.groupBy(SOURCE_FILE, *content_cols).count(),
            raw_contents,
            content_cols,
        )
        .groupBy(SOURCE_FILE, SALE_ID)
        .agg(
            F.sum("count").alias("file_rows"),
            count("*").alias("file_contents"),
            count("raw_rows").alias("shared_contents"),
        )
    )
    return (
        file_counts.join(raw_counts, SALE_ID, "left")
        .filter("shared_contents < file_contents OR shared_contents < raw_contents")
        .selectExpr(
            SOURCE_FILE,
            SALE_ID,
            "if(raw_rows IS NULL, 'not_stored', 'differs') AS finding",
            "file_rows",
            "coalesce(raw_rows, 0) AS raw_rows",
        )
    )


def _find_missing_from_files(raw_sales: DataFrame, annual: DataFrame) -> DataFrame:
    file_year = regexp_extract(SOURCE_FILE, _ANNUAL_PATH_PATTERN, 1).try_cast("int")
    year_files = annual.select(SOURCE_FILE).distinct().withColumn("year", file_year)
    sale_year = year(expr(iso_date("date_of_transfer"))).alias("year")
    join_keys = [SOURCE_FILE, SALE_ID]
    return (
        raw_sales.groupBy(SALE_ID, sale_year)
        .count()
        .withColumn("raw_rows", F.sum("count").over(Window.partitionBy(SALE_ID)))
        # Safe to broadcast: there is one path per year, and years have at most four digits.
        .join(broadcast(year_files.filter("year IS NOT NULL")), "year")
        .join(annual.select(*join_keys).distinct(), join_keys, "left_anti")
        .selectExpr(
            *join_keys, "'missing_from_file' AS finding", "0L AS file_rows", "raw_rows"
        )
    )
