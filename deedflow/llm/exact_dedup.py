"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

import hashlib
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from deedflow.llm.documents import row_key, select_rows_by_keys, text_or_empty
from deedflow.llm.tasks import get_shuffle_partitions
from deedflow.llm.words import WHITESPACE
from deedflow.operators.joins import salted_lookup
from deedflow.sources.folders import Folder
from deedflow.sources.scratch import Scratch, store

_LAYOUT_FILE = "_buckets"


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace. Six byte-wise replacements are much cheaper than one regex."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


class DigestIndex:
    """Persistent index mapping the SHA-256 digest of each text seen to its retained document.

    The index is a Parquet table bucketed and sorted by digest, so joining a new batch does not
    shuffle the index. It is stored at `location` (a new scratch folder by default) and can be
    reopened by later sessions. `buckets` applies only at creation and defaults to the number of
    shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        buckets: int | None = None,
    ):
        folder = Folder(spark, location) if location else Scratch(spark)
        if not folder.holds(_LAYOUT_FILE):
            folder.create_text(
                _LAYOUT_FILE, str(buckets or get_shuffle_partitions(spark))
            )
        self.spark = spark
        self.buckets = int(folder.read_text(_LAYOUT_FILE))
        self.table = f"deedflow_digests_{hashlib.sha256(folder.location.encode()).hexdigest()[:16]}"
        escaped_location = folder.location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{escaped_location}'
        """)
        spark.catalog.refreshTable(self.table)

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return self._joined(df, "left_anti")

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Append a batch's new digests to the index and return a deduplication result per row.

        Texts are duplicates if they are identical after removing ASCII whitespace; null is treated
        as empty. A text indexed by an earlier batch retains its original document. Otherwise the
        row with the most code points is kept, with ties broken by the smallest id. Among identical
        rows, exactly one is kept.

        The result has `doc_id`, `keep_id`, `group_size` (number of equal texts in this batch),
        `kept`, `text_sha256` and `row_key`. The call is idempotent for a given batch name: a rerun
        appends only missing digests and returns the same results, so it is safe to retry.
        """
        batch = batch or uuid4().hex
        hashed_df = store(
            docs.select(
                row_key(),
                unhex(sha2(remove_whitespace(text_or_empty()), 256)).alias("digest"),
                length(text_or_empty()).alias("length"),
                monotonically_increasing_id().alias("serial"),
            )
        )
        groups_df = hashed_df.groupBy("digest").agg(
            count("*").alias("group_size"),
            F.min(struct(-col("length"), "row_key", "serial")).alias("best"),
        )
        # Materialize, or Spark pushes the anti-join below the aggregate and shuffles all duplicates.
        groups_df = store(groups_df)
        new_df = self.unseen(groups_df).select(
            "digest", "best.row_key.doc_id", lit(batch)
        )
        new_df.write.insertInto(self.table)

        joined_df = salted_lookup(
            hashed_df, self._joined(groups_df, "inner"), ["digest"]
        )
        return joined_df.select(
            "row_key.doc_id",
            "keep_id",
            "group_size",
            ((col("batch") == batch) & (col("serial") == col("best.serial"))).alias(
                "kept"
            ),
            lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        """Join to the index, matching its bucketing so that each task also writes one bucket."""
        repartitioned_df = df.repartition(self.buckets, "digest")
        return repartitioned_df.join(self.entries().hint("merge"), "digest", how)


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, batch: str | None = None
) -> DataFrame:
    """Return the rows that `DigestIndex.add` keeps, unchanged. Uses a new index by default."""
    results_df = (index or DigestIndex(docs.sparkSession)).add(docs, batch)
    return select_rows_by_keys(docs, results_df.filter("kept"))
