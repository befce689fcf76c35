"""Mix sources to target weights with hierarchical token budgets, using only DataFrame operations.

Documents are grouped into a hierarchy, such as domain, language, source, and the token budget is
allocated top-down by weight. Each leaf then samples its documents in a seeded order per epoch until
its budget is exhausted. Only the cutoff rank is computed, so documents are never sorted, and are
not shuffled as long as the leaf table can be broadcast.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    try_element_at,
    when,
    xxhash64,
)

from deedflow.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from deedflow.llm.words import WORD_PATTERN
from deedflow.operators.joins import lookup, salted_lookup
from deedflow.sources.scratch import Scratch

# The cutoff is narrowed down using the top 8, the top 16 and then all bits of the rank.
_RANK_SHIFTS = (56, 48, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """A level of the hierarchy: its grouping column and each value's weight relative to siblings.

    Nulls and values missing from `weights` use `default`. A zero weight excludes the whole subtree.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, name: Column) -> Column:
        weights = {key: float(weight) for key, weight in self.weights.items()}
        return lookup_or_default(name, weights, float(self.default))


def lookup_or_default(
    key: Column, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up `key` in a small mapping, returning `default` for missing or null keys."""
    if not mapping:
        return lit(default)
    map_col = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return coalesce(try_element_at(map_col, key.cast("string")), lit(default))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample `budget` tokens, or `share` of the corpus's tokens if unset, weighted by `levels`.

    Each leaf is capped at `max_epochs` times its token count. Any shortfall is redistributed to its
    siblings, and to the parent's siblings only once those are exhausted. A budget above the total
    capacity selects everything available. `tokens` is the token count expression for a document and
    defaults to its word count.

    Returns one row per sampled document and epoch, with the added columns `epoch` (zero-based),
    `n_tokens`, `n_used` and `leaf_budget`. The document at a leaf's cutoff is not truncated;
    `n_used` is the number of its tokens within the budget, so `n_used` sums to `leaf_budget`.
    Duplicate rows share a rank and are sampled together; at the cutoff, they split the remaining
    budget equally, rounded up. Documents without tokens are never selected. A null level value is
    treated as a regular node.
    """
    if not levels or min(budget or 0, share, max_epochs) < 0:
        raise ValueError(
            "mixing needs a level, and no negative budget, share or max_epochs"
        )
    if tokens is None:
        tokens = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    rows = wrap_rows(
        docs,
        array(*[col(level.column).cast("string") for level in levels]).alias("leaf"),
        xxhash64(lit(seed), col("doc_id").cast("long"), text_or_empty()).alias("draw"),
        tokens.cast("long").alias("tokens"),
    )

    scratch = Scratch(docs.sparkSession)
    doc_stats = scratch.store(rows.drop("row"))
    doc_sizes = doc_stats.filter("tokens > 0")
    leaves = scratch.store(
        doc_sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    )
    budgets = scratch.store(
        allocate_leaf_budgets(leaves, levels, budget, share, max_epochs).selectExpr(
            "leaf", "budget", "budget div supply AS epochs", "budget % supply AS rest"
        )
    )
    plan = scratch.store(
        lookup(
            budgets, _find_partial_epoch_cutoffs(scratch, doc_sizes, budgets), ["leaf"]
        )
    )
    rows_with_plan = salted_lookup(rows, plan, ["leaf"], keys_like=doc_sizes)
    scratch.free(doc_stats, leaves, budgets)

    in_partial_epoch = coalesce(_sampling_rank() <= col("last_rank"), lit(False))
    num_epochs = col("epochs") + in_partial_epoch.cast("long")
    epochs = when(
        (num_epochs > 0) & (col("tokens") > 0), sequence(lit(0), num_epochs - 1)
    )
    is_cutoff = (col("epoch") == col("epochs")) & (_sampling_rank() == col("last_rank"))
    added_columns = {
        "epoch": col("epoch"),
        "n_tokens": col("tokens"),
        "n_used": when(is_cutoff, col("last_used")).otherwise(col("tokens")),
        "leaf_budget": col("budget"),
    }
    return unwrap_rows(
        rows_with_plan.withColumn("epoch", explode(epochs)), added_columns
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None,
    share: float,
    max_epochs: float,
) -> DataFrame:
    """Allocate an integer `budget` to each (`leaf`, `supply`) row with positive capacity."""
    weights = [
        level.weight_of(col("leaf")[depth]) for depth, level in enumerate(levels)
    ]
    capacity = when(array_min(array(*weights)) > 0, floor(col("supply") * max_epochs))
    default_budget = floor(F.sum("supply").over(Window.partitionBy("parent")) * share)

    parents = None
    for depth, level in enumerate(levels):
        nodes = (
            leaves.groupBy(F.slice("leaf", 1, depth + 1).alias("node"))
            .agg(F.sum("supply").alias("supply"), F.sum(capacity).alias("capacity"))
            .withColumn("parent", F.slice("node", 1, depth))
            .withColumn("weight", level.weight_of(col("node")[depth]))
        )
        if parents is None:
            nodes = nodes.withColumn(
                "pool", default_budget if budget is None else lit(budget)
            )
        else:
            parent_budgets = parents.selectExpr("node AS parent", "budget AS pool")
            nodes = nodes.join(parent_budgets, "parent")
        parents = _allocate_child_budgets(nodes.filter("capacity > 0"))
    return parents.select(col("node").alias("leaf"), "supply", "budget")


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: each child gets min(capacity, weight * level).

    Children are ordered by how soon they reach capacity. Each yields a candidate level, assuming
    that all earlier children are saturated and the rest share the remaining budget. The true level
    is the highest candidate. Rounding cumulative sums keeps the total exact.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), "node")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("node")
    )
    remaining_budget = (
        col("pool") - F.sum("capacity").over(cumulative_window) + col("capacity")
    )
    exact_budget = least(
        "capacity", col("weight") * F.max("level").over(sibling_window)
    )
    return (
        nodes.withColumn(
            "level", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn("exact", exact_budget)
        .withColumn(
            "running", F.round(F.sum("exact").over(cumulative_window)).cast("long")
        )
        .withColumn(
            "budget", col("running") - lag("running", 1, 0).over(ordered_window)
        )
    )


def _sampling_rank() -> Column:
    """Return a document's pseudorandom rank in its leaf's final, partial epoch."""
    return xxhash64("draw", "epochs")


def _find_partial_epoch_cutoffs(
    scratch: Scratch, doc_sizes: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Return the last document's rank and used token count for each leaf with a partial epoch.

    Each pass sums tokens per rank range and keeps the range in which the budget runs out, so even a
    skewed leaf with a third of the corpus sends at most a few hundred sums to its task.
    """
    cutoffs = budgets.filter("rest > 0").select("leaf", "epochs", "rest")
    in_range = lit(True)
    for shift in _RANK_SHIFTS:
        range_totals = (
            salted_lookup(doc_sizes, cutoffs, ["leaf"], "inner")
            .filter(in_range)
            .groupBy(
                "leaf",
                "epochs",
                "rest",
                shiftright(_sampling_rank(), shift).alias("range"),
            )
            .agg(F.sum("tokens").alias("held"), count("*").alias("rows"))
        )
        tokens_before = F.sum("held").over(
            Window.partitionBy("leaf").orderBy("range")
        ) - col("held")
        remaining = range_totals.withColumn("rest", col("rest") - tokens_before)
        cutoffs = scratch.store(
            remaining.filter("rest BETWEEN 1 AND held").hint("rebalance")
        )
        in_range = shiftright(_sampling_rank(), shift) == col("range")
    return cutoffs.selectExpr(
        "leaf", "range AS last_rank", "(rest + rows - 1) div rows AS last_used"
    )
