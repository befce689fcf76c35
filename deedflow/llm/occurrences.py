"""Count the corpus-wide occurrences of each text's fingerprints.

A corpus has about as many fingerprints as words, so they are shuffled as packed arrays rather than
as individual rows:

1. Each task pre-aggregates a chunk of texts and partitions its distinct hashes into buckets.
2. Each bucket sums the counts and emits totals only for hashes that occur more than once.
3. The totals are regrouped with their chunk's metadata to produce per-text counts.

A hot hash costs one entry per chunk, and a bucket emits and evicts such entries as they stream in.
Hashes are compared on 64 bits and partitioned on additional, independent bits. Chunks and buckets
have a fixed size, so the collision probability per fingerprint stays near 1e-13 at any scale.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from deedflow.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    reduce_rows,
    run_offsets,
    to_binary_array,
)
from deedflow.llm.tasks import (
    Batches,
    Columns,
    chunks,
    map_batches,
    map_groups,
    get_shuffle_partitions,
)

COUNT_DTYPE = np.dtype("<u2")

_CHUNK_BYTES = 4 << 20
_BUCKET_BYTES = 4 << 20
_BUCKETS_PER_TASK = 8
_HELD_ENTRIES = 1 << 21


class Fingerprints(NamedTuple):
    """Concatenated fingerprint hashes, their partitioning bits, and the number per text."""

    hashes: np.ndarray
    routes: np.ndarray
    sizes: np.ndarray


def count_occurrences(
    texts: DataFrame,
    fingerprint: Callable[[pa.Array], Fingerprints],
    max_count: int,
    size_like: DataFrame | None = None,
) -> DataFrame:
    """Return the `key` and fingerprint `counts`, in fingerprint order, of each (`key`, `text`) row.

    Counts are exact up to `max_count` and capped there. They are packed as `COUNT_DTYPE`, and null
    if none exceeds 1. The number of buckets is derived from the total size of the texts. Pass
    `size_like` to estimate it from a DataFrame that is cheaper to read.
    """
    if not 2 <= max_count <= np.iinfo(COUNT_DTYPE).max:
        raise ValueError("the highest count must be from 2 to 65535")
    sizing_df = texts if size_like is None else size_like
    (total_bytes,) = sizing_df.agg(F.sum(octet_length("text"))).first()
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    buckets = max(math.ceil((total_bytes or 0) / _BUCKET_BYTES), 4 * num_partitions)
    num_tasks = max(buckets // _BUCKETS_PER_TASK, num_partitions)

    key_type = texts.schema["key"].dataType.simpleString()
    totals_schema = f"""
        chunk BIGINT, places BINARY, counts BINARY, keys ARRAY<{key_type}>, sizes BINARY, lags BINARY
    """
    entries = map_batches(
        texts.select("key", "text"),
        partial(_partition_fingerprints, fingerprint, buckets, max_count),
        f"bucket BIGINT, hashes BINARY, {totals_schema}",
    )
    totals = map_groups(
        entries,
        "bucket",
        partial(_count_bucket_fingerprints, max_count, _HELD_ENTRIES),
        totals_schema,
        num_tasks,
    )
    return map_groups(
        totals,
        "chunk",
        _group_counts_by_text,
        f"key {key_type}, counts BINARY",
        num_tasks,
    )


def _partition_fingerprints(
    fingerprint: Callable, buckets: int, max_count: int, batches: Batches
) -> Iterator[Columns]:
    text_chunks = (
        batch[rows] for batch in batches for rows in chunks(batch["text"], _CHUNK_BYTES)
    )
    for chunk_id, chunk in enumerate(
        text_chunks, start=TaskContext.get().partitionId() << 24
    ):
        hashes, partition_bits, sizes = fingerprint(chunk["text"])
        order = np.argsort(hashes)
        runs = run_offsets(hashes[order])
        first_positions = np.empty(len(order), np.int64)
        first_positions[order] = np.repeat(
            reduce_rows(np.minimum, order, runs, np.int64), np.diff(runs)
        )
        lags = np.arange(len(first_positions)) - first_positions
        # Route the chunk's metadata through a dedicated bucket.
        yield {
            "bucket": [-1 - chunk_id],
            "chunk": [chunk_id],
            "keys": pa.ListArray.from_arrays([0, len(chunk)], chunk["key"]),
            "sizes": [sizes.astype("<u4").tobytes()],
            "lags": [lags.astype("<u4").tobytes()],
        }

        positions = np.flatnonzero(lags == 0)
        bucket_ids = (partition_bits[positions] % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        positions = positions[order]
        bucket_ids = bucket_ids[order]
        runs = run_offsets(bucket_ids)
        counts = np.minimum(np.bincount(first_positions)[positions], max_count)
        yield {
            "bucket": bucket_ids[runs[:-1]],
            "chunk": np.full(len(runs) - 1, chunk_id),
            "hashes": to_binary_array(hashes[positions], runs),
            "places": to_binary_array(positions.astype("<u4"), runs),
            "counts": to_binary_array(counts.astype(COUNT_DTYPE), runs),
        }


class _Entries(NamedTuple):
    """Hash counts with their chunk IDs and positions. Chunk -1 marks an already emitted entry."""

    hashes: np.ndarray
    chunks: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    def at(self, selection: np.ndarray) -> "_Entries":
        return _Entries(*[column[selection] for column in self])


def _count_bucket_fingerprints(
    max_count: int, flush_threshold: int, batches: Batches
) -> Iterator[Columns]:
    buffer, num_pending = [], 0
    for batch in batches:
        if batch["keys"][0].is_valid:
            yield batch
            continue
        hashes, offsets = from_binary_array(batch["hashes"], np.uint64)
        chunk_ids = np.repeat(batch["chunk"].to_numpy(), np.diff(offsets))
        positions = from_binary_array(batch["places"], "<u4")
        counts = from_binary_array(batch["counts"], COUNT_DTYPE)
        buffer.append(_Entries(hashes, chunk_ids, positions[0], counts[0]))
        num_pending += len(hashes)
        if num_pending > flush_threshold:
            entries, totals = _totals(buffer, max_count)
            saturated = entries._replace(counts=totals).at(totals == max_count)
            yield _pack_counts_by_chunk(saturated)
            markers = saturated.at(np.unique(saturated.hashes, return_index=True)[1])
            markers.chunks[:] = -1
            buffer = [entries.at(totals < max_count), markers]
            num_pending = 0
    if buffer:
        entries, totals = _totals(buffer, max_count)
        yield _pack_counts_by_chunk(entries._replace(counts=totals).at(totals > 1))


def _totals(buffer: list[_Entries], max_count: int) -> tuple[_Entries, np.ndarray]:
    entries = _Entries(*map(np.concatenate, zip(*buffer)))
    order = np.argsort(entries.hashes)
    runs = run_offsets(entries.hashes[order])
    sums = np.minimum(
        reduce_rows(np.add, entries.counts[order], runs, np.int64), max_count
    )
    totals = np.empty(len(order), COUNT_DTYPE)
    totals[order] = np.repeat(sums.astype(COUNT_DTYPE), np.diff(runs))
    return entries, totals


def _pack_counts_by_chunk(entries: _Entries) -> Columns:
    entries = entries.at(entries.chunks >= 0)
    runs = run_offsets(entries.chunks)
    return {
        "chunk": entries.chunks[runs[:-1]],
        "places": to_binary_array(entries.places, runs),
        "counts": to_binary_array(entries.counts, runs),
    }


def _group_counts_by_text(batches: Batches) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches))
    lags, _ = from_binary_array(rows["lags"], "<u4")
    offsets = lengths_to_offsets(from_binary_array(rows["sizes"], "<u4")[0])
    counts = np.ones(len(lags), COUNT_DTYPE)
    counts[from_binary_array(rows["places"], "<u4")[0]] = from_binary_array(
        rows["counts"], COUNT_DTYPE
    )[0]
    counts = counts[np.arange(len(lags)) - lags]
    has_duplicates = reduce_rows(np.maximum, counts, offsets, np.uint16) > 1
    counts_by_text = pc.if_else(has_duplicates, to_binary_array(counts, offsets), None)
    yield {"key": rows["keys"].flatten(), "counts": counts_by_text}
