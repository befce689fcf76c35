"""Backfilling streaming jobs from a stored table."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from deedflow.schemas import SOURCE_FILE
from deedflow.sources.folders import Folder
from deedflow.streaming.sinks import drain, state_partitions

DEFAULT_NUM_BATCHES = 3


class Replay:
    """Replays a table as a file `stream`, in numbered batches.

    All progress is stored in `folder`, so a new replay on the same folder resumes where it stopped.
    Nothing runs after the last batch, so a job must not rely on a watermark to emit its output.
    """

    def __init__(self, rows: DataFrame, batch_number: Column, folder: str):
        spark = self._spark = rows.sparkSession
        self._waiting = Folder(spark, f"{folder}/waiting")
        self._inbox = Folder(spark, f"{folder}/inbox")
        self._checkpoint = f"{folder}/checkpoint"
        self.state_partitions = state_partitions(
            spark, self._checkpoint, _choose_state_partition_count(rows)
        )
        self._settings = {
            "spark.sql.shuffle.partitions": str(self.state_partitions),
            # Evict expired state with the next batch rather than in a separate no-data batch.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        self._inbox.create()
        if not self._waiting.holds("_SUCCESS"):
            batched_df = rows.withColumn("instalment", batch_number)
            batched_df.write.parquet(self._waiting.location, partitionBy="instalment")
        reader = spark.readStream.schema(rows.schema)
        self.stream: DataFrame = reader.parquet(
            self._inbox.location, recursiveFileLookup=True
        )

    def run(self, *jobs: DataStreamWriter) -> None:
        """Deliver each batch in order, running the jobs from their checkpoints until caught up."""
        if self._inbox.names():
            drain(self._spark, self._checkpoint, *jobs, settings=self._settings)
        for number in sorted(
            int(name.partition("=")[2]) for name in self._waiting.names()
        ):
            self._waiting.move(f"instalment={number}", self._inbox / str(number))
            drain(self._spark, self._checkpoint, *jobs, settings=self._settings)


def batch_by_file(rows: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES) -> Column:
    """Assign whole source files, in name order, to batches with roughly equal file counts."""
    file_names = sorted(
        name for (name,) in rows.select(SOURCE_FILE).distinct().collect()
    )
    end_offsets = {len(file_names) * i // num_batches for i in range(1, num_batches)}
    return _bucket_index(
        col(SOURCE_FILE), [file_names[end - 1] for end in end_offsets if end]
    )


def batch_by_range(
    number: Column, rows: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Assign rows to batches of roughly equal size, in ascending order of a numeric column."""
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    (boundaries,) = rows.agg(percentile_approx(number, percentiles, 100)).first()
    return _bucket_index(number, boundaries or [])


def _choose_state_partition_count(rows: DataFrame) -> int:
    """Cap the state partition count at the larger of the core count and the input split count.

    Every batch commits every state partition, and adaptive query execution cannot coalesce them.
    """
    spark = rows.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
    )
    return min(max_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _bucket_index(value: Column, boundaries: Sequence[Any]) -> Column:
    return sum(((value > boundary).cast("int") for boundary in boundaries), lit(0))
