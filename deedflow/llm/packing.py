"""Pack training examples into sequences under three simultaneous limits using vector bin packing.

Each sequence has a limit on tokens, segments, and tokens that contribute to the loss. Documents and
conversations are first split into pieces that fit in an empty sequence. The dot-product heuristic
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011) then fills one sequence at a time,
repeatedly choosing the piece whose demand vector best matches the remaining capacity.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from deedflow.llm.documents import first_row_per_key, text_or_empty
from deedflow.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    get_shuffle_partitions,
    store_step,
)
from deedflow.llm.tokens import TOKEN_ID_DTYPE, with_token_ids
from deedflow.operators.joins import lookup
from deedflow.operators.sequences import with_range_blocks, with_running_totals
from deedflow.sources.scratch import Scratch

_PLACEMENT_SCHEMA = "sequence_id BIGINT, offset BIGINT"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize_documents(
    docs: DataFrame, tokenizer: str, end_id: int, limits: SequenceLimits
) -> DataFrame:
    """Tokenize documents and split those that exceed the limits. All tokens count toward the loss.

    Returns one row per piece with `doc_id`, `doc_tokens`, `start` (token offset in the document),
    `length`, `loss_tokens` and `ids`. Input rows are not deduplicated. A null or empty text
    produces a single piece containing only `end_id`.
    """
    max_length = min(limits.tokens, limits.loss_tokens)
    length = least(col("doc_tokens") - col("start"), lit(max_length))
    return (
        with_token_ids(docs.select("doc_id", "text"), tokenizer, end_id)
        .withColumn("doc_tokens", _token_count())
        .withColumn(
            "start", explode(sequence(lit(0), col("doc_tokens") - 1, lit(max_length)))
        )
        .withColumns(
            {
                "length": length,
                "loss_tokens": length,
                "ids": _slice_token_ids(col("start"), length),
            }
        )
        .select("doc_id", "doc_tokens", "start", "length", "loss_tokens", "ids")
    )


def tokenize_conversations(
    turns: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits,
    loss_role: str = "assistant",
) -> DataFrame:
    """Tokenize conversations (`conv_id`, `turn`, `role`, `text`), ending each turn with `end_id`.

    Only `loss_role` turns count toward the loss. A conversation is split only if it exceeds a limit.
    Returns one row per piece with `conv_id`, `start`, `length`, `loss_tokens`, `ids` and `loss_mask`
    (one byte per token). Duplicate rows are dropped. Null turns sort first, with ties broken by role
    and then text hash. Turns with a null `conv_id` are treated as a single conversation.
    """
    keyed_turns = turns.select(
        struct(
            struct("conv_id").alias("chat"), "turn", "role", xxhash64(text_or_empty())
        ),
        col("role").eqNullSafe(loss_role).cast("int"),
        "text",
    ).toDF("place", "bears_loss", "text")
    keyed_turns = with_token_ids(
        first_row_per_key(keyed_turns, "place", col("bears_loss")), tokenizer, end_id
    )
    keyed_turns = keyed_turns.select(
        "place.chat", "place", "bears_loss", "ids", _token_count().alias("size")
    )
    sum_exprs = {"end": col("size"), "loss": col("size") * col("bears_loss")}
    blocked_turns = with_range_blocks(keyed_turns, ["place"], "block")
    turns_with_totals = with_running_totals(
        blocked_turns, ["chat"], "place", col("block"), sum_exprs
    )

    within_loss_limit = col("loss_total") <= limits.loss_tokens
    max_length = when(within_loss_limit, limits.tokens).otherwise(
        min(limits.tokens, limits.loss_tokens)
    )
    turn_slices = (
        turns_with_totals.withColumns(
            {"width": max_length, "begin": col("end") - col("size")}
        )
        .withColumn(
            "start", expr("explode(sequence(begin - begin % width, end - 1, width))")
        )
        .withColumn("skipped", expr("greatest(start - begin, 0)"))
        .withColumn("length", expr("least(end, start + width) - begin - skipped"))
    )
    loss_mask = expr("binary(repeat(char(bears_loss), int(length)))")
    return turn_slices.groupBy("chat.conv_id", "start").agg(
        F.sum("length").alias("length"),
        F.sum(col("length") * col("bears_loss")).alias("loss_tokens"),
        _joined(_slice_token_ids(col("skipped"), col("length")), "begin").alias("ids"),
        _joined(loss_mask, "begin").alias("loss_mask"),
    )


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits, pool_size: int = 2048
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` based on its `length` and `loss_tokens`.

    Pieces are hash-partitioned into pools of about `pool_size`. Pools are packed independently, so
    each wastes at most one partially filled sequence. Sequence ids are unique but not consecutive.
    Duplicate rows are all packed. Heavily duplicated rows are salted by row position to avoid skew,
    which is the only way input order can affect the result. Null sizes are treated as 0, and a
    piece that cannot fit in any sequence raises an error.
    """
    demands = [
        coalesce(name, lit(0)).cast("long") for name in ("length", "loss_tokens")
    ]
    items = pieces.drop("sequence_id", "offset").select(struct("*"), *demands)
    items = items.toDF("piece", "tokens", "loss_tokens")
    hashable_cols = [
        name for name, dtype in items.select("piece.*").dtypes if "map<" not in dtype
    ]
    row_hash = xxhash64(*[items.piece[name] for name in hashable_cols])
    scratch = Scratch(pieces.sparkSession)
    items = store_step(scratch, items.withColumn("draw", row_hash))
    num_pools = max(math.ceil(items.count() / pool_size), 1)

    hot_keys = (
        items.groupBy("draw").count().filter(col("count") > max(pool_size // 16, 1))
    )
    indexed_items = items.withColumn("position", monotonically_increasing_id())
    pooled_items = lookup(
        indexed_items, scratch.store(hot_keys.hint("rebalance")), ["draw"]
    )
    salt = when(col("count").isNotNull(), col("position"))
    pooled_items = pooled_items.withColumn(
        "pool", pmod(xxhash64("draw", salt), lit(num_pools))
    )
    packed = map_groups(
        pooled_items,
        "pool",
        partial(_pack_pool, limits),
        f"{items.select('piece').schema.toDDL()}, {_PLACEMENT_SCHEMA}",
        tasks=min(num_pools, get_shuffle_partitions(pieces.sparkSession)),
    )
    return packed.select("piece.*", "sequence_id", "offset")


def build_sequences(
    packed: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into `sequence_id`, `n_tokens`, `loss_tokens`, `offsets` and `ids`.

    `ids` is padded to the token limit unless the token count is a power of two. If present,
    `loss_mask` is concatenated and padded the same way.
    """
    padding = {"ids": np.array(pad_id, TOKEN_ID_DTYPE).tobytes(), "loss_mask": b"\0"}
    padding = {
        name: pad_bytes for name, pad_bytes in padding.items() if name in packed.columns
    }
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("loss_tokens").alias("loss_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        *[_joined(col(name), "offset").alias(name) for name in padding],
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        limits.tokens
    )
    padded_cols = {
        name: rpad(name, (padded_length * len(pad_bytes)).cast("int"), lit(pad_bytes))
        for name, pad_bytes in padding.items()
    }
    return sequences.withColumns(padded_cols)


def fill_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the item indices of each bin, given `demands` of shape (resources, items).

    Resources are normalized by bin capacity and weighted by their mean demand across all items, so
    the scarcest resource dominates the score. Ties go to the first item.
    """
    if (demands < 0).any() or (demands > capacity[:, None]).any():
        raise ValueError(
            f"a piece is negative in size or exceeds the limits {capacity.tolist()}"
        )
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    unassigned = np.ones(demands.shape[1], bool)
    while unassigned.any():
        remaining_capacity = capacity.copy()
        fits = unassigned.copy()
        items = []
        while fits.any():
            best_item = int(
                np.where(fits, remaining_capacity @ weighted_demands, -1).argmax()
            )
            items.append(best_item)
            remaining_capacity -= demands[:, best_item]
            unassigned[best_item] = fits[best_item] = False
            for resource_demands, available in zip(demands, remaining_capacity):
                fits &= resource_demands <= available
        yield items


def _pack_pool(limits: SequenceLimits, batches: Batches) -> Iterator[Columns]:
    pool = pa.concat_batches(list(batches)).sort_by("draw")
    lengths = pool["tokens"].to_numpy()
    demands = np.stack([lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()])
    sequence_ids = pool["pool"].to_numpy() << 24
    offsets = np.zeros_like(lengths)
    for bin_index, items in enumerate(fill_bins(demands, np.array(astuple(limits)))):
        sequence_ids[items] += bin_index
        offsets[items] = np.cumsum(lengths[items]) - lengths[items]
    yield {"piece": pool["piece"], "sequence_id": sequence_ids, "offset": offsets}


def _token_count() -> Column:
    return expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize}")


def _slice_token_ids(start: Column, length: Column) -> Column:
    itemsize = TOKEN_ID_DTYPE.itemsize
    return substring(
        "ids", (start * itemsize + 1).cast("int"), (length * itemsize).cast("int")
    )


def _joined(data: Column, order_by: str) -> Column:
    """Concatenate a group's bytes sorted by `order_by`. A group never exceeds one sequence."""
    parts = sort_array(collect_list(struct(order_by, data.alias("data"))))
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part.data))
