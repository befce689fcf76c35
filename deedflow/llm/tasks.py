"""Helpers for running vectorized Arrow code in Spark tasks on bounded-size chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.llm.arrays import run_offsets
from deedflow.session import overridden
from deedflow.sources.scratch import Scratch

Columns = Mapping[str, pa.Array | np.ndarray | list] | pa.RecordBatch
Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 1 << 20

_STEP_SETTINGS = {
    # Each batch and its derived data are held in both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Free disk space: shuffle files are no longer needed once a step's output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A retried task may chunk its rows differently; readers must not mix the two attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_SHIP_PACKAGE_LOCK = Lock()
_shipped_to: set[str] = set()


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Wrap `func(texts, *others)` in an Arrow UDF that returns a struct column."""
    ship_package(spark)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunk_results = [
            _to_record_batch(
                func(*[column[chunk] for column in columns]), arrow_schema
            ).to_struct_array()
            for chunk in chunks(columns[0], chunk_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunk_results)

    return arrow_udf(apply, result_type)


def unpack_struct(struct: Column, schema: str) -> dict[str, Column]:
    return {name: struct[name] for name in StructType.fromDDL(schema).names}


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition's record batches through `func`."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from filter(
            len, (_to_record_batch(columns, arrow_schema) for columns in func(batches))
        )
        # Python workers are reused and would otherwise retain unused Arrow memory in later stages.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    group_col: str,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    tasks: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Group by the integer column `group_col` and stream each group's batches through `func`.

    The caller sets the number of tasks because compute cost is not proportional to input size.
    Rows within a group are sorted by the `order_by` columns, nulls first.
    """

    def split_by_group(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(run_offsets(batch[group_col].to_numpy())):
                yield batch[start:end]

    def apply_per_group(batches: Batches) -> Iterator[Columns]:
        for _, group_batches in groupby(
            split_by_group(batches), lambda batch: batch[group_col][0].as_py()
        ):
            yield from func(group_batches)

    partitioned_df = rows.repartition(tasks, group_col).sortWithinPartitions(
        group_col, *order_by
    )
    return map_batches(partitioned_df, apply_per_group, schema)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of whole texts whose start offsets fall in the same `chunk_bytes` range."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets((np.cumsum(lengths) - lengths) // chunk_bytes)
        )
    ]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store_step(scratch: Scratch, rows: DataFrame) -> DataFrame:
    """Materialize the output of a full-text processing step and clean up its shuffle files."""
    with overridden(rows.sparkSession, _STEP_SETTINGS):
        return scratch.store(rows)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIP_PACKAGE_LOCK:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        scratch = Scratch(spark)
        archive_name = f"{package_dir.name}-sources.zip"
        scratch.create_file(archive_name, zip_buffer.getvalue())
        sc.addPyFile(scratch / archive_name)
        _shipped_to.add(sc.applicationId)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Reorder and cast `columns` to match `schema`, filling missing columns with nulls."""
    if isinstance(columns, pa.RecordBatch):
        columns = dict(zip(columns.column_names, columns.columns))
    null_column = pa.nulls(len(next(iter(columns.values()))))

    def cast_column(field: pa.Field) -> pa.Array:
        values = columns.get(field.name, null_column)
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.record_batch([cast_column(field) for field in schema], schema=schema)
