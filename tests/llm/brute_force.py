"""Brute-force reference implementations of the corpus operators, over lists of (id, text)."""

import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

Docs = Sequence[tuple[int | None, str | None]]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def cut(
    items: Sequence, starts: Iterable[int], width: int
) -> tuple[list, list[tuple[int, int]]]:
    """Remove the windows at `starts` and return the remaining items and merged removed spans."""
    removal_mask = [False] * len(items)
    spans = []
    offset = 0
    for start in starts:
        removal_mask[start : start + width] = [True] * width
    for is_removed, run in groupby(removal_mask):
        start, offset = offset, offset + len(list(run))
        spans += [(start, offset)] * is_removed
    return [
        item for item, is_removed in zip(items, removal_mask) if not is_removed
    ], spans


def repeated_windows(docs: Docs, width: int) -> list[tuple]:
    tokenized_docs = [tuple(words(text)) for _, text in docs]
    counts = Counter(
        window for tokens in tokenized_docs for window in windows(tokens, width)
    )
    rows = []
    for (doc_id, _), tokens in zip(docs, tokenized_docs):
        starts = [
            i for i, window in enumerate(windows(tokens, width)) if counts[window] > 1
        ]
        remaining, spans = cut(tokens, starts, width)
        rows.append(
            (
                doc_id,
                len(tokens),
                len(tokens) - len(remaining),
                spans,
                " ".join(remaining),
            )
        )
    return rows


def earlier_matches(docs: Docs, width: int) -> list[tuple]:
    first_rank, rows = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0])):
        data, doc_rank = (text or "").encode(), rank(doc_id)
        matches = [
            first_rank.setdefault(window, doc_rank) < doc_rank
            for window in windows(data, width)
        ]
        remaining, spans = cut(
            data, [i for i, is_match in enumerate(matches) if is_match], width
        )
        rows.append(
            (doc_id, len(data), len(data) - len(remaining), spans, bytes(remaining))
        )
    return rows


def get_shingles(text: str | None, width: int) -> frozenset:
    tokens = tuple(words(ascii_lower(text)))
    return frozenset(windows(tokens, width) or [tokens] * bool(tokens))


def near_duplicates(docs: Docs, width: int, threshold_pct: int = 80) -> list[tuple]:
    shingle_sets = [get_shingles(text, width) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and clusters[a] is not clusters[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                clusters[a] |= clusters[b]
                for i in clusters[b]:
                    clusters[i] = clusters[a]
    canonical_ids = [
        min((docs[i][0] for i in cluster), key=rank) for cluster in clusters
    ]
    return [
        (doc_id, len(shingles), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingles, canonical_id in zip(
            docs, shingle_sets, canonical_ids
        )
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
