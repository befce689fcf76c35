"""Remove repeated passages using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deedflow.llm.arrays import (
    MIX_MULTIPLIERS,
    from_binary_array,
    merge_intervals,
    lengths_to_offsets,
    outside_intervals_mask,
    concat_ranges,
    rolling_hashes,
    to_span_array,
)
from deedflow.llm.documents import (
    SPANS_TYPE,
    select_keyed_texts,
    row_key,
    unwrap_rows,
    wrap_rows,
    wrapped_text_or_empty,
)
from deedflow.llm.occurrences import COUNT_DTYPE, Fingerprints, count_occurrences
from deedflow.llm.tasks import Columns, unpack_struct, store_step, make_text_udf
from deedflow.llm.words import Words
from deedflow.operators.joins import salted_lookup
from deedflow.sources.scratch import Scratch

_SCHEMA = f"n_words BIGINT, n_removed BIGINT, removed {SPANS_TYPE}, kept_text STRING"


def remove_repeated_windows(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word covered by a window of `width` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, both within and across rows, so duplicate rows match each other and no copy is kept.
    Windows are matched against the original input and never cross document boundaries. Nothing is
    removed from a text with fewer than `width` words.

    Adds `n_words`, `n_removed`, `removed` (merged word spans, zero-based and end-exclusive) and
    `kept_text` (the remaining words joined by single spaces, or empty for null text).
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    counts_df = count_occurrences(
        select_keyed_texts(docs).toDF("key", "text"),
        partial(_fingerprint_windows, width),
        2,
    )
    repeats = (
        counts_df.toDF("row_key", "counts").filter("counts IS NOT NULL").distinct()
    )
    joined = salted_lookup(
        wrap_rows(docs, row_key()), store_step(Scratch(spark), repeats), ["row_key"]
    )
    result = make_text_udf(spark, partial(_remove_repeated_words, width), _SCHEMA)(
        wrapped_text_or_empty(), "counts"
    )
    return unwrap_rows(joined, unpack_struct(result, _SCHEMA))


def _fingerprint_windows(width: int, texts: pa.Array) -> Fingerprints:
    words = Words.of(texts)
    windows_per_text = np.maximum(words.counts - width + 1, 0)
    starts = concat_ranges(words.offsets[:-1], windows_per_text)
    primary_hashes, secondary_hashes = (
        rolling_hashes(word_hashes, width, base).take(starts)
        for word_hashes, base in zip(words.hashes(), MIX_MULTIPLIERS)
    )
    return Fingerprints(primary_hashes, secondary_hashes >> 32, windows_per_text)


def _remove_repeated_words(width: int, texts: pa.Array, counts: pa.Array) -> Columns:
    counts, offsets = from_binary_array(counts, COUNT_DTYPE)
    repeated_windows = np.flatnonzero(counts > 1)
    row_idx = np.searchsorted(offsets, repeated_windows, side="right") - 1
    starts = repeated_windows - offsets[row_idx]
    row_idx, starts, ends = merge_intervals(row_idx, starts, starts + width)

    words = Words.of(texts)
    num_removed = np.bincount(row_idx, ends - starts, len(texts)).astype(np.int64)
    keep_mask = outside_intervals_mask(
        words.offsets[row_idx] + starts,
        words.offsets[row_idx] + ends,
        len(words.values),
    )
    kept_words = pa.ListArray.from_arrays(
        lengths_to_offsets(words.counts - num_removed), words.values.filter(keep_mask)
    )
    return {
        "n_words": words.counts,
        "n_removed": num_removed,
        "removed": to_span_array(row_idx, starts, ends, len(texts)),
        "kept_text": pc.binary_join(kept_words, pa.scalar(" ", words.values.type)),
    }
