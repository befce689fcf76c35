"""Near-duplicate detection using LSH on min-max hashes, verified against the full shingle sets.

Texts with identical sets are collapsed into one node. Nodes that share a bucket are candidates.
They are compared in tiles of bounded size, which emit only the edges that merge two components.
Candidate pairs are never materialized:

1. Candidates are partitioned into blocks of neighbours. Each block is compared with itself and with
   its pivots, the smallest nodes of its buckets. This connects nearly all of a component, however
   large, in linear time.
2. If a bucket still spans several components, its blocks are compared pairwise, skipping pairs that
   lie entirely in one component. Every candidate pair is thus compared or known to be connected.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    mode,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from deedflow.llm.documents import (
    first_row_per_key,
    select_keyed_texts,
    row_key,
    select_rows_by_keys,
    text_or_empty,
)
from deedflow.llm.minhash import (
    SimilarityConfig,
    compute_band_keys,
    merge_similar_labels,
    hash_shingles,
)
from deedflow.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    get_shuffle_partitions,
    store_step,
    make_text_udf,
)
from deedflow.operators.components import with_components
from deedflow.operators.joins import lookup, prefilter_by_keys, salted_lookup
from deedflow.sources.scratch import Scratch

_SIGNATURE_CHUNK_BYTES = 256 << 10
_ROW_BYTES = 4096
_NUM_PIVOTS = 3
_SIGNATURE_SCHEMA = "n_shingles BIGINT, set_digest BINARY, bands ARRAY<BIGINT>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id`, `kept`, `row_key` and `first_key` for each row.

    Texts are compared on their distinct word shingles after ASCII lowercasing. A text shorter than
    a shingle counts as one shingle. Null texts and texts without words never match another text.

    `component_id` is the smallest ID in the component, null only if all of its IDs are null, and
    `first_key` is that row's key. `kept` is true if `component_id` equals the row's own ID. Rows
    with the same ID but different texts are separate documents. `block_bytes` bounds memory per
    task and has no effect on the result.
    """
    scratch = Scratch(docs.sparkSession)
    signature_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_signature_columns, similarity),
        _SIGNATURE_SCHEMA,
        _SIGNATURE_CHUNK_BYTES,
    )
    weight = (octet_length(text_or_empty()).cast("long") + _ROW_BYTES).alias("weight")
    signatures = docs.select(
        row_key(), weight, signature_udf(text_or_empty()).alias("signature")
    )
    signatures = store_step(
        scratch, signatures.select("row_key", "weight", "signature.*")
    )

    with Scratch(docs.sparkSession) as temp_scratch:
        nodes = first_row_per_key(
            signatures.filter("n_shingles > 0"), "set_digest", col("row_key")
        )
        nodes = store_step(
            temp_scratch, nodes.withColumn("node", monotonically_increasing_id())
        )
        components = _NearDuplicateLinker(temp_scratch, similarity, block_bytes).groups(
            docs, nodes
        )
        first_keys = components.groupBy("group").agg(
            F.min("row_key").alias("first_key")
        )
        first_key_by_node = lookup(components, first_keys, ["group"]).select(
            "node", "first_key"
        )
        first_key_by_digest = nodes.join(first_key_by_node, "node", "left").select(
            "set_digest", coalesce("first_key", "row_key").alias("first_key")
        )
        first_key_by_digest = store_step(scratch, first_key_by_digest)

    first_key = coalesce("first_key", "row_key")
    return salted_lookup(
        signatures.drop("bands"), first_key_by_digest, ["set_digest"]
    ).select(
        "row_key.doc_id",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        first_key["doc_id"].eqNullSafe(col("row_key.doc_id")).alias("kept"),
        "row_key",
        first_key.alias("first_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate component, one with the smallest ID."""
    components = find_near_duplicates(docs, similarity)
    return select_rows_by_keys(docs, components.filter("row_key = first_key"))


class _NearDuplicateLinker:
    def __init__(
        self, scratch: Scratch, similarity: SimilarityConfig, block_bytes: int
    ):
        self._store = partial(store_step, scratch)
        self._similarity = similarity
        self._block_bytes = block_bytes

    def groups(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the `node`, `row_key` and connected component (`group`) of every candidate."""
        members = nodes.select("node", explode("bands").alias("bucket"))
        buckets = members.groupBy("bucket").agg(
            F.min("node").alias("pivot"), count("*").alias("size")
        )
        members = lookup(members, buckets.filter("size > 1"), ["bucket"], "inner")
        candidates = members.groupBy("node").agg(
            collect_list("bucket").alias("buckets"),
            F.slice(sort_array(collect_set("pivot")), 1, _NUM_PIVOTS).alias("pivots"),
        )
        candidates = self._store(candidates.join(nodes, "node"))
        texts = self._texts(docs, candidates)

        partitioned = self._in_blocks(candidates, col("pivots")[0])
        assignments = partitioned.select(
            col("block").alias("tile"), explode(array_append("pivots", col("node")))
        )
        assignments = assignments.toDF("tile", "node").distinct()
        edges = self._links(
            assignments.selectExpr("*", "node AS label", "node AS side"), texts
        )
        labelled = self._store(
            with_components(candidates.drop("bands"), "node", edges, "label")
        )

        assignments = self._store(self._open_seats(labelled))
        if assignments.isEmpty():
            return labelled.selectExpr("node", "row_key", "label AS group")
        components = with_components(
            labelled, "label", self._links(assignments, texts), "group"
        )
        return self._store(components.select("node", "row_key", "group"))

    def _texts(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        hashed_dfs = [
            df.withColumn("screen", xxhash64("row_key"))
            for df in (select_keyed_texts(docs), candidates)
        ]
        texts = first_row_per_key(
            prefilter_by_keys(*hashed_dfs, "screen"), "row_key", col("screen")
        )
        return self._store(
            texts.join(candidates, "row_key").select("node", "bands", "text")
        )

    def _in_blocks(self, nodes: DataFrame, blocking_key: Column) -> DataFrame:
        """Split each blocking key's nodes into `parts` by size and assign each node a `block`."""
        nodes = nodes.drop("parts", "block").withColumn("family", blocking_key)
        num_blocks = ceil(F.sum("weight") / self._block_bytes).alias("parts")
        nodes = lookup(nodes, nodes.groupBy("family").agg(num_blocks), ["family"])
        return nodes.withColumn(
            "block", xxhash64("family", pmod(xxhash64("node"), "parts"))
        )

    def _open_seats(self, labelled: DataFrame) -> DataFrame:
        """Return tile assignments covering all node pairs that share a bucket but not a label.

        Large components get dedicated blocks. A cell is the part of a bucket within one block.
        Cells of a bucket's most common component appear only on the right side of the join, so
        they are never paired with each other.
        """
        sized = self._in_blocks(labelled, col("label")).withColumn(
            "large", col("parts") > 1
        )
        blocking_key = xxhash64("large", expr("if(large, label, pivots[0])"))
        cells = (
            self._in_blocks(sized, blocking_key)
            .select(explode("buckets").alias("bucket"), "block", "node", "label")
            .groupBy("bucket", "block")
            .agg(
                expr("if(min(label) = max(label), min(label), NULL) AS only"),
                collect_list(struct("node", "label", "block")).alias("nodes"),
            )
        )
        cells = self._store(cells)
        dominant_labels = cells.groupBy("bucket").agg(mode("only", True).alias("main"))
        other_cells = lookup(cells, dominant_labels, ["bucket"]).filter(
            "only IS NULL OR only != main"
        )
        join_condition = expr(
            "a.bucket = b.bucket AND coalesce(a.only != b.only, true)"
        )
        tiles = (
            other_cells.alias("a")
            .join(cells.alias("b"), join_condition)
            .groupBy(expr("array_sort(array(a.block, b.block)) AS blocks"))
            .agg(
                expr(
                    "array_distinct(flatten(collect_list(a.nodes || b.nodes))) AS nodes"
                )
            )
        )
        assignments = tiles.select("blocks", inline("nodes"))
        side = "if(blocks[0] = blocks[1], node, block) AS side"
        return assignments.selectExpr("xxhash64(blocks) AS tile", "node", "label", side)

    def _links(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Return verified edges between labels, given (`tile`, `node`, `label`, `side`) rows."""
        edges = map_groups(
            assignments.join(texts, "node"),
            "tile",
            partial(_compare_tile, self._similarity),
            "label BIGINT, joined_to BIGINT",
            get_shuffle_partitions(assignments.sparkSession),
        )
        return self._store(edges)


def _compute_signature_columns(
    similarity: SimilarityConfig, texts: pa.Array
) -> Columns:
    hashes, offsets = hash_shingles(texts, similarity.shingle_words)
    bands = compute_band_keys(hashes, offsets, similarity)
    return {
        "n_shingles": np.diff(offsets),
        "set_digest": [
            xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)
        ],
        "bands": pa.FixedSizeListArray.from_arrays(bands.ravel(), similarity.bands),
    }


def _compare_tile(similarity: SimilarityConfig, batches: Batches) -> Iterator[Columns]:
    tile = pa.concat_batches(list(batches)).sort_by("node")
    labels = tile["label"].to_numpy()
    sides = tile["side"].to_numpy()
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    merged = merge_similar_labels(tile["text"], bands, labels, sides, similarity)
    yield {"label": labels[merged != labels], "joined_to": merged[merged != labels]}
