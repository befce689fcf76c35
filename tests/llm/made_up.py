"""Synthetic test documents in artificial languages."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from deedflow.sources.inputs import create_control_table

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ta", "ren", "su", "no", "vi", "hal", "e"),
    "bb": ("sch", "ung", "ei", "ber", "zü", "ach", "tz", "en", "wo", "ß"),
    "cc": ("да", "ни", "ко", "ст", "ве", "ры", "по", "ло", "ж", "ум"),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "key",
    "counts",
    "digest",
    "rank",
    "leaf",
    "tokens",
    "node",
    "label",
    "_place",
    "_salt",
    "_found",
    "odd.name",
)


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in separators
    )
    return "".join(map(str.__add__, words, separators)).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def generate_edge_case_docs(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate duplicate texts, rows and ids, overlaps, nulls, special characters and a long text."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 120, "bb")
    repeated_passage = generate_text(rng, 50, "cc")
    texts = [
        generate_text(rng, rng.randint(1, 150), rng.choice(list(SYLLABLES)))
        for _ in range(30)
    ]
    texts += [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, rng.randint(0, 70))}"
        for _ in range(12)
    ]
    texts += [original] * 4 + [
        apply_random_edits(rng, original, num_edits) for num_edits in (1, 2, 4, 7, 30)
    ]
    texts += [
        original.upper(),
        original.replace(" ", "\t \r\n"),
        original[:200],
        original[150:],
    ]
    texts += [
        None,
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "one two",
        "\0" * 70,
        "\0" * 49,
    ]
    texts += [
        "ha " * 400,
        "é" * 60,
        "aé" + "é" * 40,
        "😀 a\u00a0b\u2003c\x1fd\x85e " * 12,
    ]
    texts += [
        f"{repeated_passage} {generate_text(rng, 5)} {repeated_passage}",
        f"{generate_text(rng, 30_000)} {passage}",
    ]
    ids = rng.sample(range(-20, 500), len(texts))
    duplicate_text = generate_text(rng, 80)
    extra_docs = [
        (900, duplicate_text),
        (900, duplicate_text),
        (900, passage),
        (2**62, original),
    ]
    return [
        *zip(ids, texts),
        *extra_docs,
        (None, original),
        (None, generate_text(rng, 40)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, adding each of `CONFLICTING_COLUMNS` set to its own name."""
    df = create_control_table(spark, rows, schema).coalesce(3)
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_extra_columns_preserved(rows: Iterable[Row]) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def to_multiset(rows: Iterable) -> Counter:
    """Return the rows as a multiset, converting nested rows and lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, rows))
