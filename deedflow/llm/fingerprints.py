"""Fingerprints from which the paragraphs that differ between two versions can be recovered.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests, in Base64. Each digest is added to one cell in each third of the table.
Subtracting two tables cancels the shared paragraphs, however many they are. A cell that is left
with a single digest gives it away, and taking that digest out of its other cells frees further
ones. If this peeling stalls, the difference was too large for the table.

A paragraph is a line without its outer ASCII white space. Blank lines and the order of paragraphs
do not count, but repetitions do. A null text is empty, and two empty texts have a likeness of 1.
"""

from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from xxhash import xxh3_64_intdigest

from deedflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_row_indices,
    run_start_mask,
    to_list_array,
)
from deedflow.llm.documents import text_or_empty
from deedflow.llm.tasks import Columns, unpack_struct, make_text_udf
from deedflow.llm.words import as_bytes

DEFAULT_CELLS = 24

_NUM_SUBTABLES = 3
# A cell holds four sums modulo 2**32: of ones, of both halves of the digests, and of checksums.
_COUNT, _LOW, _HIGH, _CHECK = range(4)
_FINGERPRINT_SCHEMA = "n_paragraphs BIGINT, fingerprint STRING"
_DIFFERENCE_SCHEMA = "likeness DOUBLE, removed ARRAY<BIGINT>, added ARRAY<BIGINT>"
_COMPARISON_SCHEMA = f"old_fingerprint STRING, new_fingerprint STRING, cells BIGINT, {_DIFFERENCE_SCHEMA}"


def with_fingerprints(docs: DataFrame, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Add `n_paragraphs` and a `fingerprint` of so many cells, a multiple of 3."""
    compute = partial(_compute_fingerprints, _validate_cell_count(cells))
    result = make_text_udf(docs.sparkSession, compute, _FINGERPRINT_SCHEMA)(
        text_or_empty()
    )
    return docs.withColumns(unpack_struct(result, _FINGERPRINT_SCHEMA))


def compare_fingerprints(
    rows: DataFrame, old: str, new: str, output: str, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Compare two columns of stored fingerprints, without their texts.

    The struct `output` has the digests of the `removed` and `added` paragraphs, and the `likeness`:
    shared paragraphs over all paragraphs. These are null where peeling stalls; `compare_versions`
    settles such rows. A null fingerprint is that of an empty text.
    """
    compare = make_text_udf(
        rows.sparkSession,
        partial(_compare_fingerprints, _validate_cell_count(cells)),
        _DIFFERENCE_SCHEMA,
    )
    return rows.withColumn(
        output, compare(_string_or_empty(old), _string_or_empty(new))
    )


def compare_versions(
    rows: DataFrame, old: str, new: str, output: str, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Compare two columns of texts, doubling the tables of a row until its difference peels.

    The struct `output` has the fields of `compare_fingerprints`, never null, the `cells` that were
    needed, and `old_fingerprint` and `new_fingerprint` in the first size.
    """
    compare = make_text_udf(
        rows.sparkSession,
        partial(_compare_versions, _validate_cell_count(cells)),
        _COMPARISON_SCHEMA,
    )
    return rows.withColumn(
        output, compare(_string_or_empty(old), _string_or_empty(new))
    )


def paragraph_digests(text: bytes) -> list[int]:
    """A signed 64-bit digest for each paragraph; every repetition has one of its own.

    A digest that stood twice in a table could never be peeled, so any that collide count once.
    """
    counts = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
    # As the hash's seed, a repetition's number would cancel the differences between short lines.
    numbered = (
        b"%b\n%d" % (paragraph, repetition) if repetition else paragraph
        for paragraph, count in counts.items()
        for repetition in range(count)
    )
    return [
        digest - 2**63 for digest in dict.fromkeys(map(xxh3_64_intdigest, numbered))
    ]


def _validate_cell_count(cells: int) -> int:
    if cells <= 0 or cells % _NUM_SUBTABLES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {_NUM_SUBTABLES}"
        )
    return cells


def _string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


class _Entries(NamedTuple):
    """Digests, each with the number of its table and a sign of 1 or -1."""

    rows: np.ndarray
    digests: np.ndarray
    signs: np.ndarray

    def at(self, chosen: np.ndarray) -> "_Entries":
        return _Entries(*[column[chosen] for column in self])

    @classmethod
    def joined(cls, parts: Sequence["_Entries"]) -> "_Entries":
        return cls(*map(np.concatenate, zip(*parts)))


def _checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests).astype(np.uint32)


def _insert_entries(tables: np.ndarray, entries: _Entries) -> None:
    rows, digests, signs = entries
    fields = np.column_stack(
        [np.ones_like(digests), digests, digests >> 32, _checksums(digests)]
    )
    terms = fields.astype(np.uint32) * signs.astype(np.uint32)[:, None]
    width = tables.shape[1] // _NUM_SUBTABLES
    spread = digests
    for part in range(_NUM_SUBTABLES):
        spread = mix64(spread + np.uint64(GOLDEN_GAMMA))
        cells = (rows * _NUM_SUBTABLES + part) * width + (spread % width).astype(
            np.int64
        )
        np.add.at(
            tables.reshape(-1),
            (4 * cells[:, None] + np.arange(4)).ravel(),
            terms.ravel(),
        )


def _tables(paragraphs: Sequence[list[int]], cells: int) -> np.ndarray:
    tables = np.zeros((len(paragraphs), cells, 4), "<u4")
    rows = lengths_to_row_indices(np.fromiter(map(len, paragraphs), np.int64))
    digests = np.fromiter(chain.from_iterable(paragraphs), np.int64).view(np.uint64)
    _insert_entries(tables, _Entries(rows, digests, np.ones(len(rows), np.int32)))
    return tables


def _peel_tables(tables: np.ndarray) -> tuple[np.ndarray, _Entries]:
    """Empty the tables as far as possible. Returns which ones were emptied, and what they held."""
    found, moving = [], np.arange(len(tables))
    for _ in range(tables.shape[1]):
        rows, cells = np.nonzero(np.abs(tables[moving, :, _COUNT].view(np.int32)) == 1)
        held = tables[moving[rows], cells]
        signs = held[:, _COUNT].astype(np.int32)
        held = (held * held[:, [_COUNT]]).astype(np.uint64)
        digests = held[:, _HIGH] << 32 | held[:, _LOW]
        alone = _Entries(moving[rows], digests, signs).at(
            _checksums(digests) == held[:, _CHECK]
        )
        alone = alone.at(np.lexsort((alone.digests, alone.rows)))
        alone = alone.at(run_start_mask(alone.rows, alone.digests))
        _insert_entries(tables, alone._replace(signs=-alone.signs))
        found.append(alone)
        moving = np.unique(alone.rows)
        if not len(moving):
            break
    emptied = ~tables.any(axis=(1, 2))
    entries = _Entries.joined(found)
    return emptied, entries.at(emptied[entries.rows])


def _encode_tables(tables: np.ndarray) -> list[str]:
    return [b64encode(table).decode() for table in tables]


def _decode_tables(fingerprints: pa.Array, cells: int) -> np.ndarray:
    size = 16 * cells
    tables = [b64decode(text) or bytes(size) for text in as_bytes(fingerprints)]
    if any(len(table) != size for table in tables):
        raise ValueError(f"a fingerprint does not have {cells} cells")
    return np.frombuffer(b"".join(tables), "<u4").reshape(-1, cells, 4)


def _count_entries(tables: np.ndarray) -> np.ndarray:
    return tables[:, :, _COUNT].sum(axis=1, dtype=np.int64) // _NUM_SUBTABLES


def _build_difference_columns(
    old: np.ndarray, new: np.ndarray, entries: _Entries
) -> dict[str, pa.Array]:
    entries = entries.at(np.lexsort((entries.digests.view(np.int64), entries.rows)))
    total = _count_entries(old) + _count_entries(new)
    differing = np.bincount(entries.rows, minlength=len(old))
    likeness = np.where(
        differing, (total - differing) / np.maximum(total + differing, 1), 1.0
    )
    removed = entries.at(entries.signs > 0)
    added = entries.at(entries.signs < 0)
    return {
        "likeness": pa.array(likeness),
        "removed": to_list_array(
            removed.digests.view(np.int64), removed.rows, len(old)
        ),
        "added": to_list_array(added.digests.view(np.int64), added.rows, len(old)),
    }


def _compute_fingerprints(cells: int, texts: pa.Array) -> Columns:
    tables = _tables([paragraph_digests(text) for text in as_bytes(texts)], cells)
    return {
        "n_paragraphs": _count_entries(tables),
        "fingerprint": _encode_tables(tables),
    }


def _compare_fingerprints(cells: int, *fingerprints: pa.Array) -> Columns:
    old, new = (_decode_tables(column, cells) for column in fingerprints)
    emptied, entries = _peel_tables(old - new)
    known = pa.array(np.arange(len(old)), mask=~emptied)
    return {
        name: column.take(known)
        for name, column in _build_difference_columns(old, new, entries).items()
    }


def _compare_versions(cells: int, *versions: pa.Array) -> Columns:
    paragraphs = [
        [paragraph_digests(text) for text in as_bytes(texts)] for texts in versions
    ]
    old, new = (_tables(side, cells) for side in paragraphs)
    open_rows, tables = np.arange(len(old)), old - new
    needed, found = np.zeros(len(old), np.int64), []
    while len(open_rows):
        emptied, entries = _peel_tables(tables)
        found.append(entries._replace(rows=open_rows[entries.rows]))
        needed[open_rows] = cells
        open_rows, cells = open_rows[~emptied], 2 * cells
        larger = [
            _tables([side[row] for row in open_rows], cells) for side in paragraphs
        ]
        tables = np.subtract(*larger)
    return {
        "old_fingerprint": _encode_tables(old),
        "new_fingerprint": _encode_tables(new),
        "cells": needed,
        **_build_difference_columns(old, new, _Entries.joined(found)),
    }
