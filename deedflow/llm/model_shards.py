"""Kneser-Ney models of any size, estimated with Spark and queried by shard.

Each block of texts looks up the hashes of its distinct n-grams in the shards and receives only
the model entries it needs. These partial models give the same probabilities as the full models.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    octet_length,
    substring,
    when,
)

from deedflow.llm import kneser_ney
from deedflow.llm.arrays import (
    from_binary_array,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from deedflow.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    store_step,
)
from deedflow.operators.joins import lookup
from deedflow.sources.scratch import Scratch

REQUEST_SCHEMA = "shard INT, block INT, hashes BINARY"
NGRAMS_PER_SHARD = 500_000

_CODE_POINT_BYTES = 4
# A slot indexes one hash array. Slots are ordered by language, then length, n-grams before contexts.
_ENTRY_DTYPE = np.dtype(
    [("hash", np.uint64), ("slot", np.uint32), ("value", np.float32)]
)


@dataclass(frozen=True)
class ShardedModels:
    """Packed entries of all models, sharded by hash. Iterating yields the language names."""

    names: Sequence[str]
    entries: DataFrame
    shards: int

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)


def estimate_sharded_models(
    counts_df: DataFrame, order: int, scratch: Scratch
) -> ShardedModels:
    """Estimate a model per `lang` from the `count` of each distinct `gram`.

    This is the distributed equivalent of `kneser_ney.estimate_model`.
    """
    names = sorted(row.lang for row in counts_df.select("lang").distinct().collect())
    count = col("count")
    size = octet_length("gram")
    with Scratch(counts_df.sparkSession) as step_scratch:
        levels = [counts_df]
        suffix = substring("gram", _CODE_POINT_BYTES + 1, size).alias("gram")
        for _ in range(order - 1):
            levels.append(
                store_step(step_scratch, levels[-1].groupBy("lang", suffix).count())
            )
        ngrams_df = reduce(DataFrame.unionByName, levels).withColumns(
            {"size": size, "context": substring("gram", 1, size - _CODE_POINT_BYTES)}
        )
        n1 = count_if(count == 1)
        n2 = count_if(count == 2)
        min_discount, max_discount = map(lit, kneser_ney.DISCOUNT_RANGE)
        discount = when(
            n1 > 0, greatest(min_discount, least(max_discount, n1 / (n1 + 2 * n2)))
        )
        discounts_df = ngrams_df.groupBy("lang", "size").agg(
            discount.otherwise(kneser_ney.DEFAULT_DISCOUNT).alias("discount")
        )
        contexts_df = ngrams_df.groupBy("lang", "size", "context").agg(
            F.sum(count).alias("total"), F.count("*").alias("followers")
        )
        contexts_df = store_step(
            step_scratch,
            lookup(contexts_df, discounts_df, ["lang", "size"]).drop("size"),
        )
        discounted_df = lookup(ngrams_df, contexts_df, ["lang", "context"]).selectExpr(
            "lang",
            "gram",
            "false AS is_context",
            "float((count - discount) / total) AS value",
        )
        backoff_df = contexts_df.selectExpr(
            "lang", "context", "true", "float(discount * followers / total)"
        )
        num_shards = math.ceil(ngrams_df.count() / NGRAMS_PER_SHARD)
        num_shards = max(num_shards, get_shuffle_partitions(counts_df.sparkSession))
        pack = partial(_pack_entries, names, order, num_shards)
        entries_df = map_batches(
            discounted_df.union(backoff_df), pack, "shard INT, entries BINARY"
        )
        return ShardedModels(names, store_step(scratch, entries_df), num_shards)


def build_lookup_requests(
    block_id: int, hashes: np.ndarray, num_shards: int
) -> Columns:
    """Build the `REQUEST_SCHEMA` rows that look up a block's distinct hashes."""
    shard_ids, blobs = _partition_by_shard(hashes, hashes, num_shards)
    return {
        "shard": shard_ids,
        "block": np.full(len(shard_ids), block_id),
        "hashes": blobs,
    }


def lookup_entries(models: ShardedModels, requests_df: DataFrame) -> DataFrame:
    """Return the `entries` of all models that match the hashes requested by each `block`."""
    combined_df = models.entries.unionByName(requests_df, allowMissingColumns=True)
    schema = "block INT, entries BINARY"
    return map_groups(
        combined_df,
        "shard",
        _lookup_shard_entries,
        schema,
        models.shards,
        order_by=["block"],
    )


def split_leading_entries(batches: Batches) -> tuple[np.ndarray, Batches]:
    """Return a group's leading `entries` and a lazy iterator over the rows with null `entries`."""
    batches = iter(batches)
    entry_chunks = []
    remainder = []
    for batch in batches:
        entry_chunks.append(from_binary_array(batch["entries"], _ENTRY_DTYPE)[0])
        if batch["entries"].null_count:
            remainder = [batch.filter(batch["entries"].is_null())]
            break
    return np.concatenate(entry_chunks), chain(remainder, batches)


def build_partial_models(
    entries: np.ndarray, names: Sequence[str], order: int
) -> dict[str, kneser_ney.Model]:
    """Build a model for each language containing only the given entries."""
    entries = entries[np.lexsort((entries["hash"], entries["slot"]))]
    slot_offsets = np.searchsorted(
        entries["slot"], np.arange(2 * order * len(names) + 1)
    )
    hashes = entries["hash"].copy()
    values = entries["value"].copy()
    arrays = (
        kneser_ney.HashArray(hashes[start:end], values[start:end])
        for start, end in pairwise(slot_offsets)
    )
    return {
        name: [kneser_ney.NgramOrder(next(arrays), next(arrays)) for _ in range(order)]
        for name in names
    }


def _pack_entries(
    names: Sequence[str], order: int, num_shards: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        code_points, offsets = from_binary_array(batch["gram"], np.uint32)
        entries = np.empty(len(batch), _ENTRY_DTYPE)
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            ngrams = code_points[offsets[row_indices, None] + np.arange(length)]
            entries["hash"][row_indices] = kneser_ney.hash_ngrams(ngrams)
        lang_indices = pc.index_in(batch["lang"], pa.array(names)).to_numpy()
        is_context = batch["is_context"].to_numpy(zero_copy_only=False)
        entries["slot"] = (
            2 * (lang_indices * order + lengths + is_context - 1) + is_context
        )
        entries["value"] = batch["value"].to_numpy()
        shard_ids, blobs = _partition_by_shard(entries, entries["hash"], num_shards)
        yield {"shard": shard_ids, "entries": blobs}


def _partition_by_shard(
    values: np.ndarray, hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, pa.Array]:
    """Partition values by hash and return the non-empty shards' ids and packed values."""
    shard_ids = (hashes % np.uint64(num_shards)).astype(np.int32)
    sort_indices = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[sort_indices])
    return shard_ids[sort_indices[offsets[:-1]]], to_binary_array(
        values[sort_indices], offsets
    )


def _lookup_shard_entries(batches: Batches) -> Iterator[Columns]:
    entries, request_batches = split_leading_entries(batches)
    entries = entries[np.lexsort((entries["slot"], entries["hash"]))]
    hashes = entries["hash"].copy()
    for batch in request_batches:
        requested_hashes, offsets = from_binary_array(batch["hashes"], np.uint64)
        for block_id, block_hashes in zip(
            batch["block"].to_pylist(), np.split(requested_hashes, offsets[1:-1])
        ):
            starts, ends = (
                np.searchsorted(hashes, block_hashes, side)
                for side in ("left", "right")
            )
            yield {
                "block": [block_id],
                "entries": [entries[concat_ranges(starts, ends - starts)].tobytes()],
            }
