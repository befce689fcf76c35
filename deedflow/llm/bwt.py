"""External-memory suffix sorting for string collections, using sequential file I/O.

Implements the BCR algorithm of Bauer, Cox and Rosone ("Lightweight Algorithms for Constructing and
Inverting the BWT of String Collections", 2013), with the longest common prefix (LCP) extension of
Cox et al. ("Lightweight LCP Construction for Very Large Collections of Strings", 2016).

Character positions are processed from last to first. Each iteration inserts one symbol from every
string that is long enough. It scans the previous Burrows-Wheeler transform (BWT) and LCP array
once and writes the updated arrays, one block at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np

from deedflow.llm.arrays import lengths_to_offsets
from deedflow.sources.file_bytes import resolve_filesystem

MAX_LENGTH = 255

_ALPHABET_SIZE = 256
_BLOCK_ROWS = 1 << 17
# The high byte holds a row's BWT symbol, and the low byte holds its LCP value.
_CELL_DTYPE = np.dtype("<u2")


class SortedSuffixes(NamedTuple):
    """String index, start offset and LCP with the previous suffix, for each sorted suffix."""

    strings: np.ndarray
    starts: np.ndarray
    common: np.ndarray


class _Insertion(NamedTuple):
    """One iteration's changes: ascending rows of new suffixes, their string IDs and LCP updates."""

    rows: np.ndarray
    strings: np.ndarray
    changed_rows: np.ndarray
    changed_common: np.ndarray

    def blocks(
        self, num_rows: int, block_rows: int
    ) -> Iterator[tuple[np.ndarray, "_Insertion"]]:
        """Split `num_rows` rows into blocks, yielding each one's existing-row mask and changes."""
        for start in range(0, num_rows, block_rows):
            bounds = [start, min(start + block_rows, num_rows)]
            inserted = slice(*self.rows.searchsorted(bounds))
            changed = slice(*self.changed_rows.searchsorted(bounds))
            rows = self.rows[inserted] - start
            changed_rows = self.changed_rows[changed] - start
            is_existing = np.ones(bounds[1] - start, bool)
            is_existing[rows] = False
            insertion = _Insertion(
                rows, self.strings[inserted], changed_rows, self.changed_common[changed]
            )
            yield is_existing, insertion


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    temp_dir: str,
    shortest: int = 1,
    block_rows: int = _BLOCK_ROWS,
) -> SortedSuffixes:
    """Return the sorted suffixes of at least `shortest` bytes; `offsets` delimits the strings.

    Ties are broken by string length (longest first), then by string index. Temporary files get
    unique names in `temp_dir`, which must already exist, and are deleted once read.
    """
    lengths = np.diff(offsets)
    longest = lengths.max(initial=0)
    if (
        not 1 <= shortest <= longest <= MAX_LENGTH
        or max(len(lengths), block_rows) > 1 << 23
    ):
        raise ValueError(
            f"the longest string must have {shortest} to {MAX_LENGTH} bytes"
        )

    result, num_rows, scanner = [], 0, _BlockScanner()
    with _Tape(temp_dir) as bwt, _Tape(temp_dir) as suffix_array:
        for start in range(longest, -1, -1):
            insertion, scanner = (
                scanner.next_insertion(np.flatnonzero(lengths == start)),
                _BlockScanner(),
            )
            num_rows += len(insertion.rows)
            preceding_symbols = data.take(offsets[:-1] + start - 1, mode="clip")
            suffix_ids = (np.arange(len(lengths)) << 8 | start + 1) * (
                lengths - start >= shortest
            )
            suffix_ids = suffix_ids.astype(np.uint32)

            for is_existing, (rows, string_ids, changed_rows, lcp) in insertion.blocks(
                num_rows, block_rows
            ):
                symbols = preceding_symbols.take(string_ids)
                cells = bwt.merged(is_existing, rows, symbols.astype(_CELL_DTYPE) << 8)
                cells.view(np.uint8)[2 * changed_rows] = lcp
                if start <= longest - shortest:
                    suffixes = suffix_array.merged(
                        is_existing, rows, suffix_ids.take(string_ids)
                    )
                    if not start:
                        result.append((cells.astype(np.uint8), suffixes))
                        continue
                    suffix_array.write(suffixes)
                bwt.write(cells)
                scanner.read(cells, rows, string_ids, symbols)
            bwt.turn()
            suffix_array.turn()

    lcp, suffixes = map(np.concatenate, zip(*result))
    output_rows = np.flatnonzero(suffixes)
    lcp = np.minimum.reduceat(
        lcp[: output_rows[-1] + 1], np.append(0, output_rows[:-1] + 1)
    )
    suffixes = suffixes[output_rows].astype(np.int64)
    return SortedSuffixes(suffixes >> 8, (suffixes & 0xFF) - 1, lcp)


class _Tape:
    """File-backed array in suffix order, double-buffered between consecutive iterations."""

    def __init__(self, temp_dir: str):
        self._system, self._folder = resolve_filesystem(temp_dir)
        self._reader = self._writer = self._read_path = self._written_path = None

    def __enter__(self) -> "_Tape":
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._reader is not None or self._writer is not None:
            self.turn()

    def merged(
        self, is_existing: np.ndarray, rows: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Build a block with `values` at `rows` and the next stored values (or zeros) elsewhere."""
        block = np.zeros(len(is_existing), values.dtype)
        if self._reader is not None:
            buffer = self._reader.read((len(block) - len(rows)) * block.itemsize)
            block[is_existing] = np.frombuffer(buffer, block.dtype)
        block[rows] = values
        return block

    def write(self, block: np.ndarray) -> None:
        if self._writer is None:
            self._written_path = f"{self._folder}/{uuid4().hex}"
            self._writer = self._system.open_output_stream(self._written_path)
        self._writer.write(block)

    def turn(self) -> None:
        """Delete the current input file and reopen the output file as the next input."""
        if self._reader is not None:
            self._reader.close()
            self._system.delete_file(self._read_path)
            self._reader = None
        if self._writer is not None:
            self._writer.close()
            self._read_path, self._writer = self._written_path, None
            self._reader = self._system.open_input_stream(self._read_path)


class _BlockScanner:
    """Scans one iteration's blocks in order to compute the next iteration's insert positions.

    Uses LF mapping: a new suffix with the r-th occurrence of symbol c in the BWT extends to the
    r-th suffix that starts with c. Its LCP with its neighbour is one plus the minimum LCP between
    their two occurrences of c.

    Every iteration scans all rows, so they are grouped by symbol in linear time: NumPy's stable
    sort uses radix sort for single bytes. Each update is packed into one integer as
    (symbol: 8 bits, rank: 39, LCP: 8, is_new: 1), and a block's updates are already sorted.
    """

    def __init__(self):
        self._seen = np.zeros(_ALPHABET_SIZE, np.int64)
        self._least_since = np.full(_ALPHABET_SIZE, -1, np.int16)
        self._found = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8))
        ]

    def read(
        self,
        cells: np.ndarray,
        rows: np.ndarray,
        string_ids: np.ndarray,
        symbols: np.ndarray,
    ) -> None:
        """Scan a block whose `rows` are the new suffixes of `string_ids`, preceded by `symbols`."""
        bwt = (cells >> 8).astype(np.uint8)
        order = np.argsort(bwt, kind="stable")
        bucket_starts = bwt.searchsorted(
            np.arange(_ALPHABET_SIZE, dtype=np.uint8), sorter=order
        )
        bucket_ends = np.append(bucket_starts[1:], len(order))
        present_symbols = np.flatnonzero(bucket_starts < bucket_ends)

        is_new = np.zeros(len(order), bool)
        is_new[rows] = True
        is_new = is_new.take(order)
        affected = is_new.copy()
        affected[1:] |= is_new[:-1]
        affected[bucket_starts[present_symbols]] = True
        affected = np.flatnonzero(affected)
        bucket_heads = affected.searchsorted(bucket_starts[present_symbols])
        affected_rows = order.take(affected)
        range_starts = order.take(affected - 1) + 1
        range_starts[bucket_heads] = 0

        lcp = np.full(len(cells) + 2, MAX_LENGTH, np.uint8)
        lcp[:-2] = cells
        min_lcp = _range_minima(lcp, range_starts, affected_rows)
        min_lcp[bucket_heads] = np.minimum(
            min_lcp[bucket_heads], self._least_since[present_symbols]
        )
        rank_offsets = (np.arange(_ALPHABET_SIZE) << 39) + self._seen - bucket_starts
        ranks = rank_offsets.take(bwt.take(affected_rows)) + affected
        updates = ranks << 9 | ((min_lcp + 1) << 1 | is_new.take(affected))
        self._found.append((updates, string_ids, symbols))

        self._seen += bucket_ends - bucket_starts
        np.minimum(self._least_since, lcp.min(), out=self._least_since)
        tail_starts = order[bucket_ends[present_symbols] - 1] + 1
        block_end = np.full(len(present_symbols), len(cells))
        self._least_since[present_symbols] = _range_minima(lcp, tail_starts, block_end)

    def next_insertion(self, new_string_ids: np.ndarray) -> _Insertion:
        """Return empty suffixes for `new_string_ids`, then the scanned ones extended by a symbol."""
        updates, string_ids, symbols = map(np.concatenate, zip(*self._found))
        # Each block is already sorted, so a stable sort only has to merge them.
        updates.sort(kind="stable")
        empty_suffix_rows = np.arange(
            len(string_ids), len(string_ids) + len(new_string_ids)
        )
        bucket_starts = (
            len(string_ids) + len(new_string_ids) + lengths_to_offsets(self._seen)
        )
        rows = bucket_starts.take(updates >> 48) + (updates >> 9 & (1 << 39) - 1)
        return _Insertion(
            np.append(
                empty_suffix_rows, rows.take(np.flatnonzero((updates & 1).astype(bool)))
            ),
            np.append(
                new_string_ids, string_ids.take(np.argsort(symbols, kind="stable"))
            ),
            rows,
            (updates >> 1).astype(np.uint8),
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range [start, end]. Single-element ranges are common."""
    minima = values.take(starts)
    # Reverse the ascending ranges so that `reduceat` does not also reduce the gaps between them.
    wide_ranges = np.flatnonzero(starts < ends)[::-1]
    bounds = np.empty(2 * len(wide_ranges), np.intp)
    bounds[::2], bounds[1::2] = starts[wide_ranges], ends[wide_ranges] + 1
    minima[wide_ranges] = np.minimum.reduceat(values, bounds)[::2]
    return minima.astype(np.int16)
