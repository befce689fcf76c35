"""Queries that run each operator on the full `documents` table in a data directory.

Results contain digests instead of text and token ids, so runs are cheap to store and compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    sha2,
    size,
    to_json,
)

from deedflow.llm import recipe
from deedflow.llm.documents import is_held_out, read_table
from deedflow.llm.exact_dedup import DigestIndex
from deedflow.llm.language_id import fit_language_models, identify_languages
from deedflow.llm.licenses import BASE_NOTICES, scan_licenses
from deedflow.llm.minhash import SimilarityConfig
from deedflow.llm.near_dedup import find_near_duplicates
from deedflow.llm.packing import pack_pieces
from deedflow.llm.quality import fit_quality_model, score_quality, with_statistics
from deedflow.llm.substring_dedup import remove_repeated_windows
from deedflow.llm.suffix_dedup import remove_earlier_matches
from deedflow.sources.scratch import store

QUALITY_THRESHOLD = 0.3


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 35-word windows that occur more than once."""
    return remove_repeated_windows(read_table(spark, data_dir), width=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept_text", 256).alias("kept_sha256"),
        size("removed").cast("long").alias("n_spans"),
    )


def earlier_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 50-byte windows found in an earlier document."""
    return remove_earlier_matches(read_table(spark, data_dir), width=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% similarity threshold on word bigrams."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without held-out labels."""
    features_df = store(
        with_statistics(read_table(spark, data_dir)).select("doc_id", "statistics")
    )
    model = fit_quality_model(
        features_df, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(features_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each piece's placement."""
    pieces = recipe.pieces(read_table(spark, data_dir), tokenizer_dir).drop("ids")
    packed = pack_pieces(pieces, recipe.LIMITS)
    return packed.select(*packed.drop("loss_tokens").columns, "loss_tokens")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and, separately, exact matches of the four base licenses."""
    phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices", lambda hit: (hit.edits == 0) & hit.phrase.isin(phrases)
    )
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        to_json("notices").alias("notices"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training without held-out documents."""
    docs = read_table(spark, data_dir)
    return identify_languages(
        docs, fit_language_models(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the document to keep in each group of exact duplicates, ignoring whitespace differences."""
    return DigestIndex(spark).add(read_table(spark, data_dir)).drop("row_key")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch (up to three)."""
    return recipe.build_training_mixture(
        read_table(spark, data_dir), max_epochs=3
    ).select(
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        "n_tokens",
        "n_used",
        "leaf_budget",
    )
