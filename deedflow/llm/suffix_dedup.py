"""Remove byte spans that also occur in an earlier document, using sharded suffix arrays.

A single corpus-wide suffix array cannot be built in parallel column by column, and would need one
iteration per byte of the longest document. Instead, documents are split into short overlapping
pieces and partitioned so that identical windows always land in the same shard:

1. Deduplicate identical texts, keeping the earliest, and split them into pieces. A window's anchor
   (minimizer) is the minimum hash of its substrings of about half the window width. A piece is a
   run of consecutive windows with the same anchor.
2. Count anchors. A piece whose anchor occurs only once has no duplicate windows and is skipped.
3. Deduplicate pieces within each chunk of texts: keep the earliest and mark later copies for
   removal. A passage thus adds one piece per chunk to a shard, however many documents contain it.
4. Partition the remaining pieces into shards by anchor. Pieces with a hot anchor are partitioned
   by individual window instead, so no shard becomes too large for its task.
5. Sort the suffixes of each shard's distinct pieces (see `bwt`). A run of suffixes with a common
   prefix of window length lists all occurrences of that window, which gives its earliest document.

Hashes only determine where a window is processed. Duplicates are detected by comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from deedflow.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    outside_intervals_mask,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    rolling_hashes,
    run_offsets,
    run_start_mask,
    to_binary_array,
    to_span_array,
)
from deedflow.llm.bwt import MAX_LENGTH, sort_suffixes
from deedflow.llm.documents import (
    SPANS_TYPE,
    first_row_per_key,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
    wrapped_text_or_empty,
)
from deedflow.llm.occurrences import COUNT_DTYPE, Fingerprints, count_occurrences
from deedflow.llm.tasks import (
    Batches,
    Columns,
    chunks,
    unpack_struct,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    store_step,
    make_text_udf,
)
from deedflow.operators.joins import salted_lookup
from deedflow.sources.scratch import Scratch

_MAX_RANK = 2**63 - 1
_HASH_CHUNK_BYTES = 1 << 16
_PIECES_PER_BATCH = 1 << 17
_SHARD_PIECES = 1 << 15
_SHARDS_PER_TASK = 4
_PIECE_DTYPE = np.dtype(
    [("text", "<i8"), ("rank", "<i8"), ("start", "<u4"), ("windows", "u1")]
)
_PIECES_SCHEMA = (
    "shard BIGINT, data BINARY, text BINARY, rank BINARY, start BINARY, windows BINARY"
)
_MATCHES_SCHEMA = "number BIGINT, spans ARRAY<BIGINT>"
_SCHEMA = f"n_bytes BIGINT, n_removed BIGINT, removed {SPANS_TYPE}, kept_bytes BINARY"


def remove_earlier_matches(
    docs: DataFrame, width: int = 50, crowded: int = 50_000
) -> DataFrame:
    """Remove every window of `width` bytes that also occurs in a document with a smaller id.

    Text is read as UTF-8. Windows overlap, never cross document boundaries and are matched against
    the original input. Rows with the same id do not match each other, and null ids sort last.
    `crowded` is the skew threshold: anchors with at least that many pieces are split across shards,
    which affects load balancing but not the result.

    Adds `n_bytes`, `n_removed`, `removed` (merged byte spans, zero-based and end-exclusive) and
    `kept_bytes` (the remaining bytes, or empty for null text). `kept_bytes` may contain partial
    UTF-8 characters.
    """
    if not 1 <= width <= _max_piece_bytes(width) <= MAX_LENGTH:
        raise ValueError(f"the width must be from 1 to {2 * MAX_LENGTH // 3}")
    spark = docs.sparkSession
    texts = docs.select(_text_digest(), _document_rank(), text_or_empty().alias("text"))
    texts = first_row_per_key(texts, "digest", col("rank"))

    with Scratch(spark) as scratch:
        keyed_texts = texts.select(struct("digest", "rank").alias("key"), "text")
        anchor_counts = count_occurrences(
            keyed_texts, partial(_anchors, width), crowded, size_like=docs
        )
        estimate_load_udf = make_text_udf(
            spark, partial(_estimate_piece_counts, width, crowded), "load BIGINT"
        )
        anchor_counts = anchor_counts.select(
            "key.digest",
            col("key.rank").alias("first_rank"),
            "counts",
            estimate_load_udf(coalesce("counts", lit(b"")))["load"].alias("load"),
            monotonically_increasing_id().alias("number"),
        )
        anchor_counts = store_step(scratch, anchor_counts)
        spans = _find_matched_spans(
            texts, anchor_counts, width, crowded, scratch.location
        )
        spans_by_digest = anchor_counts.select("digest", "first_rank", "number").join(
            spans, "number", "left"
        )
        spans_by_digest = store_step(Scratch(spark), spans_by_digest.drop("number"))

    joined = salted_lookup(
        wrap_rows(docs, _text_digest(), _document_rank()), spans_by_digest, ["digest"]
    )
    remove_spans_udf = make_text_udf(
        spark, partial(_remove_matched_spans, width), _SCHEMA
    )
    result = remove_spans_udf(
        wrapped_text_or_empty(), "spans", col("rank") > col("first_rank")
    )
    return unwrap_rows(joined, unpack_struct(result, _SCHEMA))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _document_rank() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_MAX_RANK)).alias("rank")


def _find_matched_spans(
    texts: DataFrame, anchor_counts: DataFrame, width: int, crowded: int, folder: str
) -> DataFrame:
    """Return the `spans` covering windows found in earlier texts, keyed by text `number`."""
    (estimated_pieces,) = anchor_counts.agg(F.sum("load")).first()
    num_shards = max(math.ceil((estimated_pieces or 0) / _SHARD_PIECES), 1)
    num_tasks = max(
        num_shards // _SHARDS_PER_TASK,
        min(get_shuffle_partitions(texts.sparkSession), 4 * num_shards),
    )
    candidates = texts.join(anchor_counts.filter("load > 0"), "digest")
    pieces = map_batches(
        candidates.select("number", "rank", "text", "counts"),
        partial(_deal_pieces, width, crowded, num_shards),
        f"{_PIECES_SCHEMA}, {_MATCHES_SCHEMA}",
    )
    match_shard = partial(_match_shard, width, folder, 4 * _SHARD_PIECES)
    matches = map_groups(pieces, "shard", match_shard, _MATCHES_SCHEMA, num_tasks)
    return matches.groupBy("number").agg(flatten(collect_list("spans")).alias("spans"))


def _max_windows_per_piece(width: int) -> int:
    """Return the maximum windows per piece, i.e. how many can contain the same anchor substring."""
    return (width + 1) // 2


def _max_piece_bytes(width: int) -> int:
    return width + _max_windows_per_piece(width) - 1


class _Runs(NamedTuple):
    """Runs of windows sharing an anchor, each with a row index, buffer offset and window count."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def at(self, indexer: np.ndarray | slice) -> "_Runs":
        return _Runs(*[column[indexer] for column in self])

    def split(self, max_windows: np.ndarray | int) -> "_Runs":
        max_windows = np.broadcast_to(max_windows, self.windows.shape)
        num_parts = -(-self.windows // max_windows)
        run_idx = lengths_to_row_indices(num_parts)
        runs = self.at(run_idx)
        part_offsets = concat_ranges(0, num_parts) * max_windows[run_idx]
        windows = np.minimum(runs.windows - part_offsets, max_windows[run_idx])
        return runs._replace(starts=runs.starts + part_offsets, windows=windows)


def _find_anchor_runs(width: int, data: np.ndarray, offsets: np.ndarray) -> _Runs:
    """Split texts into pieces by anchor. A text's pieces are independent of neighboring texts."""
    max_windows = _max_windows_per_piece(width)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - width + 1, _HASH_CHUNK_BYTES):
        min_hashes = rolling_hashes(
            data[start : start + _HASH_CHUNK_BYTES + width - 1], width - max_windows + 1
        )
        min_hashes *= np.uint64(GOLDEN_GAMMA)
        covered = 1
        while step := min(covered, max_windows - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_starts = run_start_mask(min_hashes)
        run_starts[
            offsets[slice(*np.searchsorted(offsets, [start, start + len(run_starts)]))]
            - start
        ] = True
        run_starts = np.flatnonzero(run_starts)
        starts.append(run_starts + start)
        anchors.append(min_hashes[run_starts])

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    row_idx = lengths_to_row_indices(np.diff(np.searchsorted(starts, offsets)))
    is_run_start = run_start_mask(row_idx, anchors)
    row_idx = row_idx[is_run_start]
    starts = starts[is_run_start]
    anchors = anchors[is_run_start]
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[row_idx + 1] - width + 1
    )
    return _Runs(row_idx, starts, np.maximum(ends - starts, 0), anchors).split(
        max_windows
    )


def _anchors(width: int, texts: pa.Array) -> Fingerprints:
    runs = _find_anchor_runs(width, *from_binary_array(texts))
    runs_per_text = np.bincount(runs.owners, minlength=len(texts))
    return Fingerprints(runs.anchors, mix64(runs.anchors), runs_per_text)


def _estimate_piece_counts(width: int, crowded: int, counts: pa.Array) -> Columns:
    """Return an upper bound on the number of pieces each text sends to the shards."""
    counts, offsets = from_binary_array(counts, COUNT_DTYPE)
    piece_counts = np.where(
        counts >= crowded, _max_windows_per_piece(width), counts > 1
    )
    return {"load": reduce_rows(np.add, piece_counts, offsets, np.int64)}


class _Chunk:
    """A batch of texts with `number` and `rank` columns, used to convert window runs into pieces."""

    def __init__(self, width: int, texts: pa.RecordBatch):
        self.data, self.offsets = from_binary_array(texts["text"])
        self._width = width
        max_bytes = _max_piece_bytes(width)
        self._numbers = texts["number"].to_numpy()
        self._ranks = texts["rank"].to_numpy()
        self._following = sliding_window_view(
            np.append(self.data, np.zeros(max_bytes, np.uint8)), max_bytes
        )

    def strings(self, runs: _Runs) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the pieces and their offsets."""
        lengths = runs.windows + self._width - 1
        piece_mask = np.arange(self._following.shape[1]) < lengths[:, None]
        return self._following[runs.starts][piece_mask], lengths_to_offsets(lengths)

    def pieces(self, runs: _Runs) -> np.ndarray:
        starts = runs.starts - self.offsets[runs.owners]
        fields = [
            self._numbers[runs.owners],
            self._ranks[runs.owners],
            starts,
            runs.windows,
        ]
        return np.rec.fromarrays(fields, dtype=_PIECE_DTYPE)

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        multipliers = mix64(np.arange(1, self._width + 1, dtype=np.uint64))
        return self._following[starts, : self._width] @ multipliers

    def later_copies(self, runs: _Runs) -> np.ndarray:
        """Return a mask of pieces for which an exact match was found in an earlier text in this chunk."""
        order = np.argsort(runs.anchors)
        group_sizes = np.diff(run_offsets(runs.anchors[order]))
        candidates = order[np.repeat(group_sizes > 1, group_sizes)]
        is_duplicate = np.zeros(len(order), bool)
        for start in range(0, len(candidates), _PIECES_PER_BATCH):
            indices = candidates[start : start + _PIECES_PER_BATCH]
            batch = runs.at(indices)
            is_duplicate[indices] = _Shard.of(
                [(to_binary_array(*self.strings(batch)), self.pieces(batch))]
            ).later()
        return is_duplicate


def _deal_pieces(
    width: int, crowded: int, num_shards: int, batches: Batches
) -> Iterator[Columns]:
    for texts in (
        batch[rows] for batch in batches for rows in chunks(batch["text"], 2 << 20)
    ):
        chunk, (counts, _) = _Chunk(width, texts), from_binary_array(
            texts["counts"], COUNT_DTYPE
        )
        candidates = _find_anchor_runs(width, chunk.data, chunk.offsets).at(counts > 1)
        is_hot = counts[counts > 1] >= crowded
        is_duplicate = chunk.later_copies(candidates)

        # Known duplicates need no further matching, so route them to pass-through shards (negative ids).
        duplicate_spans = _pieces_to_spans(
            width, chunk.pieces(candidates.at(is_duplicate))
        )
        passthrough_ids = mix64(duplicate_spans["number"].astype(np.uint64)) % (
            16 * num_shards
        )
        yield {"shard": -1 - passthrough_ids.astype(np.int64), **duplicate_spans}

        hot_anchors = np.unique(candidates.anchors[is_hot])
        candidates = candidates.at(~is_duplicate).split(
            np.where(is_hot[~is_duplicate], 1, _max_windows_per_piece(width))
        )
        for start in range(0, len(candidates.starts), _PIECES_PER_BATCH):
            runs = candidates.at(slice(start, start + _PIECES_PER_BATCH))
            partition_keys = runs.anchors.copy()
            has_hot_anchor = np.isin(runs.anchors, hot_anchors)
            partition_keys[has_hot_anchor] = chunk.window_hashes(
                runs.starts[has_hot_anchor]
            )
            shard_ids = mix64(partition_keys) % num_shards
            order = np.argsort(shard_ids, kind="stable")
            runs, shard_ids = runs.at(order), shard_ids[order]
            shard_offsets, pieces = run_offsets(shard_ids), chunk.pieces(runs)
            piece_bytes, offsets = chunk.strings(runs)
            yield {
                "shard": shard_ids[shard_offsets[:-1]],
                "data": to_binary_array(piece_bytes, offsets[shard_offsets]),
                **{
                    name: to_binary_array(pieces[name], shard_offsets)
                    for name in _PIECE_DTYPE.names
                },
            }


class _Shard(NamedTuple):
    """Dictionary-encoded pieces, with the minimum rank of each distinct string."""

    strings: pa.Array
    ranks: np.ndarray
    pieces: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, batches: list[tuple[pa.Array, np.ndarray]]) -> "_Shard":
        strings, pieces = zip(*batches)
        encoded = pa.concat_arrays(strings).dictionary_encode()
        pieces = np.concatenate(pieces)
        codes = encoded.indices.to_numpy()
        ranks = np.full(len(encoded.dictionary), _MAX_RANK)
        np.minimum.at(ranks, codes, np.ascontiguousarray(pieces["rank"]))
        return cls(encoded.dictionary, ranks, pieces, codes)

    def later(self) -> np.ndarray:
        """Return a mask of pieces that duplicate a piece with a smaller rank."""
        return self.pieces["rank"] > self.ranks[self.codes]


def _match_shard(
    width: int, folder: str, compaction_threshold: int, batches: Batches
) -> Iterator[Columns]:
    buffer, num_uncompacted = [], 0
    for batch in batches:
        if batch["spans"][0].is_valid:
            yield batch
            continue
        pieces = np.rec.fromarrays(
            [
                from_binary_array(batch[name], _PIECE_DTYPE[name])[0]
                for name in _PIECE_DTYPE.names
            ],
            dtype=_PIECE_DTYPE,
        )
        lengths = pieces["windows"].astype(np.int64) + width - 1
        buffer.append(
            (
                to_binary_array(
                    from_binary_array(batch["data"])[0], lengths_to_offsets(lengths)
                ),
                pieces,
            )
        )
        num_uncompacted += len(pieces)
        if num_uncompacted > compaction_threshold:
            # Only heavily duplicated strings make a shard this large, and their later copies can be flushed early.
            shard = _Shard.of(buffer)
            keep_mask = ~shard.later()
            yield _pieces_to_spans(width, shard.pieces[~keep_mask])
            buffer = [
                (shard.strings.take(shard.codes[keep_mask]), shard.pieces[keep_mask])
            ]
            num_uncompacted = 0
    if not buffer:
        return

    strings, ranks, pieces, codes = _Shard.of(buffer)
    earliest_ranks = _find_earliest_ranks(width, strings, ranks, folder)
    is_duplicate = earliest_ranks[codes] < pieces["rank"][:, None]
    piece_idx, boundaries = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    boundaries += pieces["start"][piece_idx]
    yield _pack_spans(
        pieces["text"][piece_idx[::2]], boundaries[::2], boundaries[1::2] + width - 1
    )


def _find_earliest_ranks(
    width: int, strings: pa.Array, ranks: np.ndarray, folder: str
) -> np.ndarray:
    """Return the minimum rank at which each window occurs, indexed by string and start offset."""
    row_idx, starts, lcp = sort_suffixes(
        *from_binary_array(strings), folder, shortest=width
    )
    group_offsets = np.append(np.flatnonzero(lcp < width), len(lcp))
    min_ranks = reduce_rows(np.minimum, ranks[row_idx], group_offsets, np.int64)
    earliest_ranks = np.full((len(strings), _max_windows_per_piece(width)), _MAX_RANK)
    earliest_ranks[row_idx, starts] = np.repeat(min_ranks, np.diff(group_offsets))
    return earliest_ranks


def _pieces_to_spans(width: int, pieces: np.ndarray) -> Columns:
    starts = pieces["start"].astype(np.int64)
    return _pack_spans(pieces["text"], starts, starts + pieces["windows"] + width - 1)


def _pack_spans(text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Columns:
    """Return one row of merged spans per text, each packed into an integer as `start << 32 | end`."""
    unique_ids, row_idx = np.unique(text_ids, return_inverse=True)
    row_idx, starts, ends = merge_intervals(row_idx, starts, ends)
    spans = pa.ListArray.from_arrays(run_offsets(row_idx), starts << 32 | ends)
    return {"number": unique_ids, "spans": spans}


def _remove_matched_spans(
    width: int, texts: pa.Array, spans: pa.Array, is_duplicate: pa.Array
) -> Columns:
    data, offsets = from_binary_array(texts)
    lengths = np.diff(offsets)
    packed_spans = spans.flatten().to_numpy()
    duplicate_rows = np.flatnonzero(
        is_duplicate.to_numpy(zero_copy_only=False) & (lengths >= width)
    )
    row_idx, starts, ends = merge_intervals(
        np.append(
            lengths_to_row_indices(spans.value_lengths().fill_null(0).to_numpy()),
            duplicate_rows,
        ),
        np.append(packed_spans >> 32, np.zeros_like(duplicate_rows)),
        np.append(packed_spans & 0xFFFFFFFF, lengths[duplicate_rows]),
    )
    num_removed = np.bincount(row_idx, ends - starts, len(texts)).astype(np.int64)
    keep_mask = outside_intervals_mask(
        offsets[row_idx] + starts, offsets[row_idx] + ends, len(data)
    )
    return {
        "n_bytes": lengths,
        "n_removed": num_removed,
        "removed": to_span_array(row_idx, starts, ends, len(texts)),
        "kept_bytes": to_binary_array(
            data[keep_mask], lengths_to_offsets(lengths - num_removed)
        ),
    }
