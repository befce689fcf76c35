"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All but
the last are filters that leave columns and values unchanged. See each stage's operator for how it
handles nulls, empty texts, duplicate rows and extra columns. An empty input produces an empty
output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from deedflow.llm import recipe
from deedflow.llm.documents import read_table, unwrap_rows
from deedflow.llm.exact_dedup import drop_exact_duplicates
from deedflow.llm.language_id import drop_unidentified, fit_language_models
from deedflow.llm.minhash import SimilarityConfig
from deedflow.llm.near_dedup import drop_near_duplicates
from deedflow.llm.packing import pack_pieces
from deedflow.llm.tasks import store_step
from deedflow.session import build_session
from deedflow.sources.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return drop_unidentified(docs, fit_language_models(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement, using the recipe's word budget and source weights."""
    return unwrap_rows(recipe.build_training_mixture(docs, max_epochs=1))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token `ids` and position in a packed sequence."""
    return pack_pieces(recipe.pieces(docs), recipe.LIMITS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    scratch = Scratch(spark)
    docs = source_df = read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = store_step(scratch, stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            scratch.free(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_folder", help="holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output)
