"""Mixing and packing settings shared by the queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32

from deedflow.llm.documents import wrap_rows
from deedflow.llm.mixing import MixtureLevel, lookup_or_default, sample_mixture
from deedflow.llm.packing import SequenceLimits, tokenize_documents
from deedflow.llm.tokens import resolve_tokenizer_path

# Documents have a source but no domain. These sources are curated; all others default to web.
SOURCES_BY_DOMAIN = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DEFAULT_DOMAIN = "web"
LEVELS = (
    MixtureLevel("domain", {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}),
    MixtureLevel(
        "lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, default=0.02
    ),
    MixtureLevel("source"),
)
BUDGET_SHARE = 0.8
SEED = 1

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
LIMITS = SequenceLimits(tokens=4096, segments=128, loss_tokens=4096)


def build_training_mixture(docs: DataFrame, max_epochs: float) -> DataFrame:
    """Run `sample_mixture` with these settings. Input columns are preserved in the `row` struct."""
    domain_by_source = {
        source: name
        for name, sources in SOURCES_BY_DOMAIN.items()
        for source in sources
    }
    domain = lookup_or_default(col("source"), domain_by_source, DEFAULT_DOMAIN).alias(
        "domain"
    )
    wrapped_docs = wrap_rows(
        docs, domain, *map(col, ("doc_id", "text", "lang", "source"))
    )
    return sample_mixture(
        wrapped_docs, LEVELS, share=BUDGET_SHARE, max_epochs=max_epochs, seed=SEED
    )


def pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `tokenize_documents` with these settings and add a checksum of each piece's token ids."""
    tokenized = tokenize_documents(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID, LIMITS
    )
    return tokenized.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "loss_tokens",
        "ids",
    )
