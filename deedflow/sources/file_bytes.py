"""Tasks that stream file contents through a fixed-size buffer, one file per row.

Computing a SHA-256 digest and writing a single file are inherently sequential, so these tasks
are parallelized across files only. They do not parse or sort data. Unlike Spark's `binaryFile`
source, they do not buffer whole files in memory and have no file size limit.
"""

import hashlib
import posixpath
import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

_BUFFER_BYTES = 4 << 20

# Serialize these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def measure_files(files: DataFrame) -> DataFrame:
    """Add `size_bytes`, `line_count` and the hex SHA-256 `file_checksum` of each `location`.

    A location is a file, a folder of numbered part files read as one, or null for an empty file. If
    there is an array column `copies`, the bytes are written to those locations in the same pass.
    """
    stats_schema = "size_bytes BIGINT, line_count BIGINT, file_checksum STRING"
    return files.mapInArrow(
        _compute_batch_file_stats, f"{files.schema.toDDL()}, {stats_schema}"
    )


def copy_files(files: DataFrame) -> None:
    """Atomically copy each `location` (null means empty) to a single file at `destination`."""
    copied_df = files.select("location", "destination").mapInArrow(
        _copy_file_batches, "destination STRING"
    )
    copied_df.write.format("noop").mode("append").save()


def write_file(destination: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and then rename it, so that task retries are safe."""
    deque(_written(destination, chunks), maxlen=0)


def move_file(source: str, destination: str) -> None:
    """Rename a file within its file system, replacing any file at the destination."""
    filesystem, path = resolve_filesystem(destination)
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(resolve_filesystem(source)[1], path)


def _written(destination: str, chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield each chunk after writing it to a temporary file, then move that to `destination`."""
    temp_location = f"{posixpath.dirname(destination)}/_{uuid4().hex}"
    filesystem, path = resolve_filesystem(temp_location)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
            yield chunk
    move_file(temp_location, destination)


def _compute_batch_file_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats_columns = zip(*map(_compute_file_stats, batch.to_pylist()))
        for name, values in zip(
            ("size_bytes", "line_count", "file_checksum"), stats_columns
        ):
            batch = batch.append_column(name, pa.array(values))
        yield batch


def _compute_file_stats(file: dict) -> tuple[int, int, str]:
    chunks = _read_chunks(file["location"])
    for destination in file.get("copies", []):
        chunks = _written(destination, chunks)
    digest = hashlib.sha256()
    size_bytes = 0
    newline_count = 0
    has_unterminated_line = False
    for chunk in chunks:
        digest.update(chunk)
        size_bytes += len(chunk)
        newline_count += chunk.count(b"\n")
        has_unterminated_line = not chunk.endswith(b"\n")
    return size_bytes, newline_count + has_unterminated_line, digest.hexdigest()


def _copy_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            write_file(row["destination"], _read_chunks(row["location"]))
        yield batch.select(["destination"])


def _read_chunks(location: str | None) -> Iterator[bytes]:
    if location is None:
        return
    filesystem, path = resolve_filesystem(location)
    paths = [path]
    if filesystem.get_file_info(path).type == fs.FileType.Directory:
        names = (
            info.base_name for info in filesystem.get_file_info(fs.FileSelector(path))
        )
        parts = sorted(
            (name for name in names if name.startswith("part-")), key=_parse_part_number
        )
        paths = [f"{path}/{name}" for name in parts]
    for file_path in paths:
        with filesystem.open_input_stream(file_path, compression=None) as stream:
            while chunk := stream.read(_BUFFER_BYTES):
                yield chunk


def _parse_part_number(name: str) -> tuple[int, int]:
    """Parse the task ID and file counter from a name such as `part-00012-<job>.c000.txt`."""
    task_id, file_counter = re.fullmatch(r"part-(\d+)-.*[.-]c(\d+)\.txt", name).groups()
    return int(task_id), int(file_counter)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop location."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )
