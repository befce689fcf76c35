"""Skew-resistant joins for data where one key accounts for a large fraction of the rows.

All joins are null-safe. `table` must have a small, bounded number of rows per key, and join keys
must have the same names and types on both sides. `how` is `left`, `inner`, `left_semi` or
`left_anti`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    last,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from deedflow.operators.bloom import required_block_count, build_filter, probe_filter
from deedflow.sources.scratch import Scratch

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 64

# Above this key count, a Bloom filter capped at 64 MB gives too many false positives.
_MAX_BLOOM_KEYS = 100_000_000
_MAX_BLOOM_BLOCKS = 2**20

HOT_KEY_ROWS = 20_000
_MAX_HOT_KEYS = 1000
_SAMPLED_SHARE = 0.01

_KEY_HASH_COLUMN = "_key_hash"


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join distinct rows, such as the output of an aggregation, to a lookup table.

    Spark broadcasts the table if it is under the session's broadcast threshold. Otherwise adaptive
    query execution (AQE) splits the hot keys of `rows` across tasks. That requires both sides to
    come directly from a shuffle, which is not the case for a plain join to an unmaterialized
    aggregate. It always holds for a null-safe join, so use this even for keys that are never null.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    table = table.withColumnsRenamed(key_aliases)
    if how != "inner":
        return rows.join(table, expr(join_condition), how).drop(*key_aliases.values())

    # Spark estimates an aggregate's size from its input, so an inner join would often broadcast
    # `rows` as the narrower side. Use a left join with a filter that references both sides, which
    # the optimizer does not rewrite to an inner join.
    is_matched = f"(true, `{keys[0]}`) <=> (_found, `{key_aliases[keys[0]]}`)"
    joined_df = rows.join(
        table.withColumn("_found", lit(True)), expr(join_condition), "left"
    )
    return joined_df.filter(is_matched).drop("_found", *key_aliases.values())


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup` with hot keys salted, for inputs that may contain many exact duplicates.

    AQE detects skew from compressed sizes, and duplicates compress to almost nothing. Hot keys are
    therefore detected by sampling `rows`, or `keys_like` if given as a cheaper source. Their rows
    are salted by input partition, and the matching table rows are replicated for each salt. The
    sample only affects load balancing, never the result.
    """
    source_df = rows if keys_like is None else keys_like
    hot_hashes = (
        []
        if _is_broadcastable(table) or _is_broadcastable(source_df)
        else _find_hot_key_hashes(source_df, keys)
    )
    if not hot_hashes:
        return lookup(rows, table, keys, how)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(
        _join_key_hash(rows, table, keys).isin(hot_hashes), 4 * num_partitions
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def sparse_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left `salted_lookup` against a table that is cheap to rescan and matches few rows.

    When the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled.
    """
    if _is_broadcastable(table):
        return lookup(rows, table, keys)
    if _is_broadcastable(rows) or (table_count := table.count()) > _MAX_BLOOM_KEYS:
        return salted_lookup(rows, table, keys)

    flagged_df = _with_bloom_flag(rows, table, keys, table_count)
    candidates_df = flagged_df.filter("_passes").select(*rows.columns)
    unmatched_df = flagged_df.filter("NOT _passes").select(*rows.columns)
    joined_df = salted_lookup(candidates_df, table, keys, keys_like=rows)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def prefilter_by_keys(rows: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose non-null key is in `reference_df`, without a shuffle.

    Uses an exact semi join if the keys' measured size fits a broadcast, and a Bloom filter
    otherwise. With too many keys for either, `rows` is returned unfiltered and the caller
    aggregates all of it, which is not sensitive to key skew.
    """
    keys_df = reference_df.select(key)
    key_count, size_bytes = keys_df.agg(
        count(key), estimate_broadcast_bytes(key)
    ).first()
    if fits_broadcast(size_bytes or 0):
        return rows.join(broadcast(keys_df), key, "left_semi")
    if key_count > _MAX_BLOOM_KEYS:
        return rows
    return (
        _with_bloom_flag(rows, keys_df, [key], key_count)
        .filter("_passes")
        .select(*rows.columns)
    )


def split_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in a materialized table and the rest, without a shuffle.

    The split uses a Bloom filter, so the first DataFrame may include false positives. For a given
    table, a key is always assigned to the same side, regardless of the input rows.
    """
    flagged_df = _with_bloom_flag(rows, table, keys, table.count())
    return tuple(
        flagged_df.filter(predicate).select(*rows.columns)
        for predicate in ("_passes", "NOT _passes")
    )


def estimate_broadcast_bytes(key: str) -> Column:
    """Return an aggregate expression estimating the key column's broadcast size in bytes."""
    return F.sum(octet_length(col(key).cast("string")) + _BYTES_PER_ENTRY)


def fits_broadcast(size: int) -> bool:
    return size <= MAX_BROADCAST_BYTES


def materialize_history(
    scratch: Scratch, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Store `history` bucketed by key hash so `as_of_join` can reuse it without shuffling it."""
    return scratch.store_bucketed(
        history.withColumn(_KEY_HASH_COLUMN, xxhash64(*keys)), _KEY_HASH_COLUMN
    )


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], day: str, output: str
) -> DataFrame:
    """Add the struct `output`: the key's latest history record strictly before the row's `day`.

    `history` must have one row per key and day. Each distinct key and day is resolved once, so work
    per key is bounded by the number of days and no many-to-many join is needed.
    """
    value_cols = [
        name for name in history.columns if name not in (*keys, _KEY_HASH_COLUMN)
    ]
    key_hash = _join_key_hash(rows, history, keys).alias(_KEY_HASH_COLUMN)
    if _KEY_HASH_COLUMN not in history.columns:
        history = history.select("*", key_hash)
    lookup_keys_df = rows.select(*keys, day).filter(col(day).isNotNull()).distinct()
    matched_history_df = history.join(
        rows.select(key_hash).distinct(), _KEY_HASH_COLUMN, "left_semi"
    )
    entries_df = matched_history_df.filter(col(day).isNotNull()).select(
        *keys, day, struct(*value_cols).alias("_entry")
    )
    is_entry = col("_entry").isNotNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(day, is_entry)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches_df = (
        lookup_keys_df.unionByName(entries_df, allowMissingColumns=True)
        .withColumn(output, last("_entry", ignorenulls=True).over(running_window))
        .filter(~is_entry & col(output).isNotNull())
        .drop("_entry")
    )
    return salted_lookup(rows, matches_df, [*keys, day])


def _with_bloom_flag(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Add `_passes`, false for keys definitely not in `table`. `size` is the table's row count."""
    num_blocks = min(required_block_count(size), _MAX_BLOOM_BLOCKS)
    key_hash = _join_key_hash(rows, table, keys).alias("_hash")
    bloom_df = broadcast(build_filter(table.select(key_hash), "_hash", num_blocks))
    return probe_filter(
        rows.select("*", key_hash), "_hash", bloom_df, num_blocks, "_passes"
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` fits the session's broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _join_key_hash(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    if rows.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(
            f"the keys {keys} must have the same types on both sides to hash alike"
        )
    return xxhash64(*keys)


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    sample_df = rows.select(*keys).sample(_SAMPLED_SHARE, seed=0)
    counts_df = sample_df.groupBy(xxhash64(*keys)).count()
    hot_keys_df = counts_df.filter(col("count") >= HOT_KEY_ROWS * _SAMPLED_SHARE)
    return [
        key_hash
        for key_hash, _ in hot_keys_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]
