"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds, so any match must contain at least one seed
unchanged. A single Aho-Corasick pass finds all seeds, and fuzzy regular expressions then verify
the few candidate word spans around them.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    length,
    lit,
    transform,
)

from deedflow.llm.documents import text_or_empty
from deedflow.llm.tasks import Columns, unpack_struct, make_text_udf
from deedflow.llm.words import as_bytes


class Notice(NamedTuple):
    phrase: str
    label: str
    max_edits: int = 0


# Names and boilerplate phrases of common licenses. Short phrases allow fewer edits.
BASE_NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit", 1),
)
NOTICES = (
    *BASE_NOTICES,
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("gnu affero general public license", "agpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("cc by sa", "cc-by-sa"),
    Notice("public domain", "public-domain", 1),
    Notice("all rights reserved", "all-rights-reserved", 2),
)

_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_SCHEMA = """
    n_words BIGINT,
    notices ARRAY<STRUCT<
        label: STRING, phrase: STRING, edits: INT, word: BIGINT, start: BIGINT, end: BIGINT
    >>
"""


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add `n_words`, the matched `notices`, their sorted distinct `labels`, and a `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    sequence of whole words, joined by single spaces, matches a phrase if their Levenshtein distance
    is at most `max_edits`. All exact matches are reported; a fuzzy match is dropped if it overlaps
    a better match of the same phrase.

    Each match has its `label`, `phrase` and `edits`, the index of its first `word`, and its `start`
    and `end` code point offsets in the original text; all positions are zero-based. The score is
    the best match's fraction of unedited characters, or 0 if nothing matches (as for null or empty
    text).
    """
    notices = tuple(dict.fromkeys(map(_validate_notice, notices)))
    result = make_text_udf(docs.sparkSession, partial(_scan_texts, notices), _SCHEMA)(
        text_or_empty()
    )
    similarities = transform(
        result["notices"], lambda hit: 1 - hit.edits / length(hit.phrase)
    )
    summary_cols = {
        "labels": array_sort(array_distinct(result["notices"]["label"])),
        "score": coalesce(array_max(similarities), lit(0.0)),
    }
    return docs.withColumns(unpack_struct(result, _SCHEMA) | summary_cols)


def _validate_notice(notice: Notice) -> Notice:
    phrase = _normalize_words(notice.phrase.encode()).strip(" ")
    if not 0 <= notice.max_edits < len(phrase):
        raise ValueError(f"{notice} needs more characters than edits")
    return notice._replace(phrase=phrase)


def _normalize_words(text: bytes) -> str:
    """Return the normalized words joined by single spaces, with a leading and trailing space."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: Notice


def _scan_texts(notices: tuple[Notice, ...], texts: pa.Array) -> Columns:
    word_counts, matches_per_text = [], []
    for text in as_bytes(texts):
        normalized = _normalize_words(text)
        matches = sorted(_matches(notices, normalized)) if notices else []
        word_counts.append(normalized.count(" ") - 1)
        matches_per_text.append(
            list(_locate_matches(matches, normalized, text)) if matches else []
        )
    return {"n_words": word_counts, "notices": matches_per_text}


@lru_cache(maxsize=4)
def _build_seed_automaton(notices: tuple[Notice, ...]) -> ahocorasick.Automaton:
    """Build an automaton mapping each seed to its notices and its end offset in each phrase."""
    automaton = ahocorasick.Automaton()
    for notice in notices:
        num_seeds = notice.max_edits + 1
        for start, end in pairwise(
            len(notice.phrase) * i // num_seeds for i in range(num_seeds + 1)
        ):
            seed = notice.phrase[start:end]
            automaton.add_word(seed, [*automaton.get(seed, []), (notice, end)])
    automaton.make_automaton()
    return automaton


def _matches(notices: tuple[Notice, ...], normalized: str) -> Iterator[_Match]:
    def find_nearby_spaces(offset: int, radius: int) -> list[int]:
        window = range(
            max(offset - radius, 0), min(offset + radius + 1, len(normalized))
        )
        return [pos for pos in window if normalized[pos] == " "]

    verified_matches = set()
    for seed_last_pos, seed_notices in _build_seed_automaton(notices).iter(normalized):
        for notice, seed_end in seed_notices:
            for left in find_nearby_spaces(seed_last_pos - seed_end, notice.max_edits):
                for right in find_nearby_spaces(
                    left + 1 + len(notice.phrase), notice.max_edits
                ):
                    edits = _min_edit_distance(notice, normalized[left + 1 : right])
                    if edits is not None:
                        verified_matches.add(_Match(left + 1, right, edits, notice))

    covered_positions = set()
    for match in sorted(verified_matches, key=lambda match: (match.edits, match)):
        positions = {(match.notice, pos) for pos in range(match.start, match.end)}
        if match.edits == 0 or covered_positions.isdisjoint(positions):
            covered_positions |= positions
            yield match


@lru_cache(maxsize=1 << 14)
def _min_edit_distance(notice: Notice, candidate: str) -> int | None:
    for edits in range(notice.max_edits + 1):
        if regex.fullmatch(
            f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}", candidate
        ):
            return edits
    return None


def _locate_matches(
    matches: list[_Match], normalized: str, text: bytes
) -> Iterator[dict]:
    """Map sorted matches in the normalized text to word indices and spans in the original text."""
    num_words = normalized.count(" ", 0, max(match.end for match in matches))
    spans = [
        word.span()
        for word in islice(
            _WORD_PATTERN.finditer(text.decode(errors="replace")), num_words
        )
    ]
    word_index, prev_start = 0, 1
    for start, end, edits, notice in matches:
        word_index = word_index + normalized.count(" ", prev_start, start)
        prev_start = start
        yield {
            "label": notice.label,
            "phrase": notice.phrase,
            "edits": edits,
            "word": word_index,
            "start": spans[word_index][0],
            "end": spans[word_index + normalized.count(" ", start, end)][1],
        }
