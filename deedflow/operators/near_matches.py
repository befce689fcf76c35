"""Exact similarity join for strings within edit distance two, avoiding all-pairs comparison.

If a string is split into five segments, two edits affect at most two of them and change the length
of each by at most one. The right side is therefore indexed by deletion signatures: the text left
after deleting each pair of segments. The left side probes with every signature it could derive
from. Only strings that share a signature, three fifths of their characters, are compared.

Many strings can share a signature, such as the numbered streets of one estate. These fall back to
a more selective but more expensive index, built by deleting any two individual characters.

Indexing increases shuffle volume, whereas a cheap character bitmask check rejects most pairs.
Blocking is therefore progressive: each group starts as a single bucket, and only strings in
oversized buckets move on to the three-segment index and then to the five-segment index.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    col,
    explode,
    expr,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from deedflow.operators.joins import lookup
from deedflow.sources.scratch import store

MAX_EDITS = 2
MAX_BUCKET_TEXTS = 100
# (segment count, bucket size limit as a multiple of MAX_BUCKET_TEXTS) for each index, in order.
_INDEXES = ((0, 20), (3, 20), (5, 1))


def near_matches(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    left_text: str,
    right_text: str,
) -> DataFrame:
    """Join rows in the same group within Levenshtein distance two, adding the distance as `edits`.

    An edit inserts, deletes or replaces one code point. Each side must have distinct rows, and the
    sides must share no column names except `group_cols`. Both are read more than once.
    """
    bucket_keys = [*group_cols, "_remainder"]
    left = left.withColumn("_left_set", _character_bitmask(left_text))
    right = right.withColumn("_right_set", _character_bitmask(right_text))

    def join_candidates(probe_side: DataFrame, index_side: DataFrame) -> DataFrame:
        # Never broadcast: Spark's size estimate does not account for the exploded signatures.
        return probe_side.join(index_side.hint("merge"), bucket_keys).drop("_remainder")

    candidate_dfs = []
    for segments, size_factor in _INDEXES:
        probe_df = _with_segment_deletions(left, left_text, segments, growth=(-1, 0, 1))
        index_df = _with_segment_deletions(right, right_text, segments, growth=(0,))
        bucket_sizes = index_df.groupBy(*bucket_keys).count()
        oversized = store(
            bucket_sizes.filter(col("count") > size_factor * MAX_BUCKET_TEXTS)
        )
        if oversized.isEmpty():
            candidate_dfs.append(join_candidates(probe_df, index_df))
            break
        sides = (probe_df, index_df)
        candidate_dfs.append(
            join_candidates(
                *[lookup(side, oversized, bucket_keys, "left_anti") for side in sides]
            )
        )
        overflow_dfs = (
            lookup(side, oversized, bucket_keys, "left_semi") for side in sides
        )
        left, right = (
            store(side.drop("_remainder").distinct()) for side in overflow_dfs
        )
    else:
        probe_df = _with_character_deletions(left, left_text)
        index_df = _with_character_deletions(right, right_text)
        candidate_dfs.append(join_candidates(probe_df, index_df))

    # Lower bound on the distance: an edit removes at most one distinct character and adds at most one.
    min_edits = "greatest(bit_count(_left_set & ~_right_set), bit_count(_right_set & ~_left_set))"
    edits = when(
        expr(min_edits) <= MAX_EDITS, levenshtein(left_text, right_text, MAX_EDITS)
    )
    pairs = reduce(DataFrame.unionByName, candidate_dfs).withColumn("edits", edits)
    return pairs.filter("edits >= 0").drop("_left_set", "_right_set").distinct()


def find_near_pairs(
    df: DataFrame, group_col: str, text: str, other_text: str
) -> DataFrame:
    """Self-join each group as in `near_matches`, returning each pair once with `text` < `other_text`.

    Small groups use all-pairs comparison, which gives the same result more cheaply than indexing.
    """
    df = store(df.select(group_col, text).distinct())
    df = store(
        lookup(
            df, df.groupBy(group_col).count().filter("count > 1"), [group_col], "inner"
        )
    )
    is_small = col("count") <= MAX_BUCKET_TEXTS
    small_df, large_df = (
        df.filter(condition).drop("count") for condition in (is_small, ~is_small)
    )
    pairs = small_df.join(small_df.toDF(group_col, other_text), group_col).filter(
        levenshtein(text, other_text, MAX_EDITS) > 0
    )
    if not large_df.isEmpty():
        indexed_pairs = near_matches(
            large_df,
            large_df.toDF(group_col, other_text),
            [group_col],
            text,
            other_text,
        )
        pairs = pairs.unionByName(indexed_pairs.drop("edits"))
    return pairs.filter(col(text) < col(other_text))


def _character_bitmask(text: str) -> Column:
    """Encode a string's characters as a 64-bit mask, indexed by code point modulo 64."""
    set_bit = "(bits, letter) -> bits | shiftleft(1L, ascii(letter) & 63)"
    return expr(f"aggregate(split(`{text}`, ''), 0L, {set_bit})")


def _with_segment_deletions(
    rows: DataFrame, text: str, segments: int, growth: Sequence[int]
) -> DataFrame:
    """Emit a signature row for each pair of deleted segments and their length changes in `growth`.

    For adjacent segments only the combined change matters. Zero segments give a constant signature.
    """
    if not segments:
        return rows.withColumn("_remainder", lit(0))
    deletions_sql = ", ".join(
        f"({first}, {second}, {first_delta}, {second_delta})"
        for first, second in combinations(range(segments), 2)
        for first_delta, second_delta in product(growth, repeat=2)
        if second > first + 1 or first_delta - second_delta in (0, 1)
    )
    variants = _repartition_across_cores(rows).selectExpr(
        "*",
        f"char_length(`{text}`) AS _length",
        f"inline(array({deletions_sql})) AS (_first, _second, _first_grew, _second_grew)",
    )
    original_length = "(_length - _first_grew - _second_grew)"

    def get_offset(segment: str) -> str:
        return f"int({original_length} * ({segment}) DIV {segments})"

    first_end = get_offset("_first + 1")
    second_end = get_offset("_second + 1")
    signature = f"""xxhash64(
        {original_length}, _first, _second,
        substr(`{text}`, 1, {get_offset("_first")}),
        substr(`{text}`, {first_end} + _first_grew + 1, {get_offset("_second")} - {first_end}),
        right(`{text}`, {original_length} - {second_end})
    )"""
    return variants.select(*rows.columns, expr(signature).alias("_remainder"))


def _with_character_deletions(rows: DataFrame, text: str) -> DataFrame:
    """Emit a signature row per deletion of up to two characters. Deleting past the end is a no-op."""
    variants = _repartition_across_cores(rows).withColumns(
        {"_rest": col(text), "_from": lit(1)}
    )
    for _ in range(MAX_EDITS):
        variants = variants.withColumn(
            "_from", explode(sequence("_from", char_length("_rest") + 1))
        ).withColumn("_rest", overlay("_rest", lit(""), "_from", 1))
    return variants.select(*rows.columns, xxhash64("_rest").alias("_remainder"))


def _repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism so a small input is not exploded in only a few tasks."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *rows.columns
    )
