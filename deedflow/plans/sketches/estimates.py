"""Mergeable sketches of prices, properties, addresses and ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    to_json,
)

from deedflow.operators.bloom import required_block_count, build_filter, probe_filter
from deedflow.operators.joins import salted_lookup
from deedflow.operators.sequences import magnitude_block, with_running_totals
from deedflow.schemas import ADDRESS_COLUMNS, MONEY_TYPE, SALE_ID
from deedflow.sources.scratch import store
from deedflow.sources.versioned import VersionedTable

_DISTRICT_YEAR_COLUMNS = ["district", "transaction_year"]
# 2 ** 14 registers give a standard error of 0.8% in at most 8 KB.
_HLL_BITS = 14
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def estimate_price_percentiles(
    sales: DataFrame, percentiles: Sequence[int], rank_error: float = 0.002
) -> DataFrame:
    """Estimate district price percentiles per year and across all years (null year) in one pass.

    The sketch stores doubles, which can lose precision for prices over 15 digits. The rare groups
    with an estimate that large fall back to exact percentiles.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    prices = percentile_approx(
        col("price").cast("double"), quantiles, int(1 / rank_error)
    )
    estimates = store(
        sales.groupingSets(
            [_DISTRICT_YEAR_COLUMNS, ["district"]], *_DISTRICT_YEAR_COLUMNS
        ).agg(count("*").alias("sale_count"), prices.alias("price"))
    ).withColumn("percentile", lit(list(percentiles)))
    exceeds_precision = array_max("price") >= 1e15
    approx_percentiles = estimates.filter(~exceeds_precision).select(
        *_DISTRICT_YEAR_COLUMNS, "sale_count", inline(arrays_zip("percentile", "price"))
    )
    approx_price = col("price").cast(MONEY_TYPE).alias("approx_price")
    output_cols = [*_DISTRICT_YEAR_COLUMNS, "percentile", "sale_count", approx_price]
    if estimates.filter(exceeds_precision).isEmpty():
        return approx_percentiles.select(*output_cols)
    exact_percentiles = _compute_exact_percentiles(
        sales, estimates.filter(exceeds_precision).drop("price")
    )
    return approx_percentiles.select(*output_cols).union(
        exact_percentiles.select(*output_cols)
    )


def _compute_exact_percentiles(sales: DataFrame, groups: DataFrame) -> DataFrame:
    rollup_years = explode(array("transaction_year", lit(None)))
    exploded_sales = sales.withColumn("transaction_year", rollup_years)
    histogram = (
        salted_lookup(exploded_sales, groups, _DISTRICT_YEAR_COLUMNS, "inner")
        .groupBy(struct(*groups.columns).alias("group"), "price")
        .count()
    )
    ranked = with_running_totals(
        histogram, ["group"], "price", magnitude_block("price"), {"rank": col("count")}
    )
    return (
        ranked.select("*", "group.*")
        .withColumn("percentile", explode("percentile"))
        .filter(
            "greatest(1, ceil(sale_count * percentile / 100)) BETWEEN rank - count + 1 AND rank"
        )
    )


def build_property_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sale count and a HyperLogLog `sketch` of addresses per district and year."""
    return sales.groupBy(*_DISTRICT_YEAR_COLUMNS).agg(
        count("*").alias("sale_count"),
        hll_sketch_agg(to_json(struct(*ADDRESS_COLUMNS)), _HLL_BITS).alias("sketch"),
    )


def estimate_distinct_properties(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from `build_property_sketches`, per year and overall (null year)."""
    district_totals = sketches.groupBy("district").agg(
        F.sum("sale_count").alias("sale_count"), hll_union_agg("sketch").alias("sketch")
    )
    return (
        sketches.unionByName(district_totals, allowMissingColumns=True)
        .withColumn("approx_properties", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def find_frequent_addresses(staging: DataFrame, one_in: int) -> DataFrame:
    """Find addresses that appear in at least 1 / `one_in` of rows, without counting every address.

    The frequent-items sketch never undercounts. With twelve counters per reportable address, it
    overcounts by less than a quarter of the threshold, regardless of row order.
    """
    num_counters = 12 * one_in
    partial_sketches = (
        staging.select(
            to_json(struct(*ADDRESS_COLUMNS)).alias("address"),
            pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("row_count"),
            expr(f"approx_top_k_accumulate(address, {num_counters})").alias("summary"),
        )
    )
    # Group by a constant: on empty input, a global aggregate would fail to combine zero sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("row_count").alias("row_count"),
        expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary"),
    )
    address = from_json("item", ", ".join(f"{name} STRING" for name in ADDRESS_COLUMNS))
    return (
        merged_sketch.selectExpr(
            "row_count", f"inline(approx_top_k_estimate(summary, {num_counters}))"
        )
        .filter(col("count") * one_in >= col("row_count"))
        .select(address.alias("address"), "count")
        .selectExpr("address.*", "count AS approx_rows")
    )


def write_id_bloom_filter(raw: DataFrame, table: VersionedTable) -> None:
    """Write a Bloom filter of the raw ids, using just over two bytes per row."""
    num_blocks = required_block_count(raw.count())
    table.replace(build_filter(raw, SALE_ID, num_blocks), blocks=num_blocks)


def probe_id_bloom_filter(changes: DataFrame, id_filter: VersionedTable) -> DataFrame:
    """Flag each id in `changes` with `maybe_stored`. False means the id is definitely new."""
    grouped_by_id = changes.filter(col(SALE_ID).isNotNull()).groupBy(SALE_ID)
    id_counts = grouped_by_id.agg(count("*").alias("change_rows"))
    num_blocks = id_filter.current().notes["blocks"]
    return probe_filter(
        id_counts, SALE_ID, id_filter.read(), num_blocks, "maybe_stored"
    )
