"""A blocked Bloom filter stored as a DataFrame, so it does not need to fit on one machine.

Each key sets one bit in each of the eight 64-bit words of one block. At 16 bits per key, the false
positive rate is about 0.1%. There are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32

FILTER_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("block", *_WORD_COLUMNS)]
)


def required_block_count(key_count: int) -> int:
    """Return the number of blocks needed for `key_count` distinct keys."""
    return key_count // _KEYS_PER_BLOCK + 1


def build_filter(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter from the non-null keys, with one eight-word row per non-empty block."""
    hashed_df = df.filter(col(key).isNotNull()).withColumns(
        _hash_columns(key, num_blocks)
    )
    return hashed_df.groupBy("block").agg(
        *[expr(f"bit_or({mask})").alias(word) for word, mask in _bits().items()]
    )


def probe_filter(
    df: DataFrame, key: str, bloom_df: DataFrame, num_blocks: int, output_col: str
) -> DataFrame:
    """Add `output_col`, false for definitely absent keys. `df` should be unique on `key`."""
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _bits().items()
    )
    hashed_df = df.withColumns(_hash_columns(key, num_blocks, "_block"))
    joined_df = hashed_df.join(
        bloom_df.withColumnRenamed("block", "_block"), "_block", "left"
    )
    return joined_df.select(
        *df.columns, expr(f"coalesce({all_bits_set}, false)").alias(output_col)
    )


def _hash_columns(
    key: str, num_blocks: int, block_col: str = "block"
) -> dict[str, Column]:
    return {
        block_col: pmod(xxhash64(key), lit(num_blocks)),
        "_bits": xxhash64(lit(1), key),
    }


def _bits() -> dict[str, str]:
    """Return SQL for each word's single-bit mask, selected by six bits of the key's second hash."""
    return {
        word: f"shiftleft(1L, int(shiftright(_bits, {6 * index}) & 63))"
        for index, word in enumerate(_WORD_COLUMNS)
    }
