"""Utilities for ragged arrays, stored as a flat array of values plus row offsets."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_ROLLING_HASH_CHUNK_SIZE = 1 << 15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and those where any column changes."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype
) -> np.ndarray:
    """Reduce the values of each row with `ufunc`, returning zero for empty rows."""
    non_empty = offsets[:-1] < offsets[1:]
    result = np.zeros(len(non_empty), dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return result


def merge_intervals(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals per row, sorted by row index and start."""
    row_bits = row_indices.astype(np.int64) << 32
    starts = np.sort(row_bits + starts)
    ends = np.sort(row_bits + ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def outside_intervals_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the positions in [0, size) outside the given sorted, disjoint intervals."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def rolling_hashes(
    values: np.ndarray, width: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of each full sliding window of `width` values.

    Hashes are differences of prefix sums, so the cost does not depend on the window width.
    """
    hashes = np.empty(max(len(values) - width + 1, 0), np.uint64)
    powers, inverses = _modular_powers(base, _ROLLING_HASH_CHUNK_SIZE + width)
    for start in range(0, len(hashes), _ROLLING_HASH_CHUNK_SIZE):
        chunk_hashes = hashes[start : start + _ROLLING_HASH_CHUNK_SIZE]
        chunk_values = values[start : start + len(chunk_hashes) + width - 1]
        prefix_sums = np.zeros(len(chunk_values) + 1, np.uint64)
        np.cumsum(chunk_values * powers[: len(chunk_values)], out=prefix_sums[1:])
        np.subtract(prefix_sums[width:], prefix_sums[:-width], out=chunk_hashes)
        chunk_hashes *= inverses[: len(chunk_hashes)]
    return hashes


@lru_cache(maxsize=8)
def _modular_powers(base: int, count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, value, np.uint64))
        for value in (base, pow(base, -1, 2**64))
    ]


def from_binary_array(array: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow binary or string array, treating nulls as empty."""
    array = pc.fill_null(array.cast(pa.large_binary()), b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Build an Arrow list array from values that are already sorted by row index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=num_rows)), values
    )


def to_span_array(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        row_indices,
        num_rows,
    )
