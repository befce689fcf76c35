"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old data before the new data is committed. Instead, every
write goes to a new folder, and a numbered manifest then lists the folders that make up the table:

    root/data/<unique name>/part-*.parquet
    root/versions/0000000007.json

If a job fails before writing the manifest, the previous version stays current. Appends, backups,
restores and truncation copy no existing data, and nothing is ever deleted. Concurrent writers are
not supported.
"""

import json
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import accumulate
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from deedflow.session import overridden
from deedflow.sources.folders import Folder, qualified
from deedflow.sources.inputs import create_control_table
from deedflow.sources.scratch import Scratch

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# IDs and keys are hex strings, which Zstandard compresses by half and Snappy cannot compress.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Keeping one file open per partition lets a task skip the sort before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
SMALL_FILE_BYTES = 256 << 10


@dataclass(frozen=True)
class Version:
    """A table snapshot. `notes` holds job progress metadata, committed atomically with the data.

    If only some of a folder's files were replaced, `folders` lists its remaining files instead.
    `generation` increments on every restore or truncation, invalidating external checkpoints.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    generation: int = 0


class VersionedTable:
    """A versioned Parquet table, optionally partitioned by one integer column.

    Writes accept commit metadata as keyword arguments and merge it into the existing `notes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._data = Folder(spark, f"{root}/data")
        self._versions = Folder(spark, f"{root}/versions")

    def current(self) -> Version:
        """Return the latest version, or version 0 if the table has never been written."""
        names = self._versions.names()
        return (
            Version(**json.loads(self._versions.read_text(names[-1])))
            if names
            else Version()
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. Later writes do not affect the result."""
        return self._read((version or self.current()).folders)

    def read_with_files(self, column: str) -> DataFrame:
        """Read an unpartitioned table, adding each row's file URI as `column`."""
        folders = self.current().folders
        uri = col("_metadata.file_path") if folders else lit("")
        return self._read(folders).withColumn(column, uri)

    def read_files(self, uris: Collection[str]) -> DataFrame:
        return self._read([_uri_to_location(uri) for uri in uris])

    def read_appended_since(self, version: Version) -> DataFrame:
        """Read the rows appended after `version`, assuming no overwrite has happened since."""
        return self._read(
            [path for path in self.current().folders if path not in version.folders]
        )

    def partitions(self) -> dict[int | None, str]:
        """Map each current partition value to its folder."""
        return self._partitions_in(self.current().folders)

    def unused_folders(self, backups: Collection["VersionedTable"] = ()) -> list[str]:
        """List the table's data folders that neither it nor its backups currently reference."""
        referenced = {
            folder for table in (self, *backups) for folder in table.current().folders
        }
        written = {self._data / name for name in self._data.names()}
        return sorted(
            written - referenced - {path.rpartition("/")[0] for path in referenced}
        )

    def stage(self, rows: DataFrame) -> str:
        """Write rows to a new folder that is invisible to readers until it is published."""
        folder = self._data / uuid4().hex
        rows = rows.select(*self.schema.names)
        if self.partition_by:
            self._write_partitions(rows, Folder(self.spark, folder))
        else:
            self._write(rows, folder)
        return folder

    def stage_partitions(
        self, rows: DataFrame, values: Collection[int | None]
    ) -> list[str]:
        """Stage the given partitions. Return the unchanged folders, followed by the staged ones."""
        column = col(self.partition_by)
        unchanged = [
            folder for value, folder in self.partitions().items() if value not in values
        ]
        in_values = column.isin([value for value in values if value is not None])
        staged = self.stage(
            rows.filter(in_values | column.isNull() if None in values else in_values)
        )
        return [*unchanged, *self._partitions_in([staged]).values()]

    def read_staged(self, *folders: str) -> DataFrame:
        """Read staged folders so that they can be validated before publishing."""
        return self._read(list(folders))

    def publish(self, *folders: str, **notes: Any) -> None:
        """Commit staged or existing Parquet folders as the table's contents, without copying."""
        base = self.current()
        self._commit(
            base, [qualified(self.spark, path) for path in folders], base.notes | notes
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table. The new rows may be derived from the current ones."""
        base = self.current()
        self._commit(base, [self.stage(rows)], base.notes | notes)

    def replace_files(
        self, uris: Collection[str], dfs: list[DataFrame], **notes: Any
    ) -> None:
        """Replace the given files of an unpartitioned table with `dfs`, keeping the other files."""
        base = self.current()
        replaced = set(map(_uri_to_location, uris))
        affected = {
            path for file in replaced for path in accumulate(file.split("/"), _joined)
        }
        unaffected = [folder for folder in base.folders if folder not in affected]
        input_files = self._read(
            [folder for folder in base.folders if folder in affected]
        ).inputFiles()
        retained = sorted(set(map(_uri_to_location, input_files)) - replaced)
        if len(retained) + len(replaced) != len(input_files):
            raise ValueError(
                "a file to replace is not among those of the current version"
            )
        self._commit(
            base, [*unaffected, *retained, *map(self.stage, dfs)], base.notes | notes
        )

    def replace_partitions(
        self, rows: DataFrame, values: Collection[int | None], **notes: Any
    ) -> None:
        """Overwrite the given partitions with the matching `rows`, keeping the other partitions."""
        base = self.current()
        self._commit(base, self.stage_partitions(rows, values), base.notes | notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        if self.partition_by:
            raise ValueError("a partitioned table grows by replacing partitions")
        base = self.current()
        self._commit(base, [*base.folders, self.stage(rows)], base.notes | notes)

    def annotate(self, **notes: Any) -> None:
        """Commit metadata without changing any data."""
        base = self.current()
        self._commit(base, base.folders, base.notes | notes)

    def revert(self, version: Version) -> None:
        """Roll back to the data and metadata of an earlier version."""
        self._start_anew(version.folders, version.notes)

    def truncate(self) -> None:
        """Clear the table's rows and commit metadata, keeping its schema."""
        self._start_anew([], {})

    def copy_from(self, other: "VersionedTable") -> None:
        """Shallow-clone another table's current data and metadata, for a backup or restore."""
        source = other.current()
        self._start_anew(source.folders, source.notes)

    def _write(self, rows: DataFrame, location: str) -> None:
        rows.write.options(**_COMPRESSION_OPTIONS).parquet(
            location, partitionBy=self.partition_by
        )

    def _write_partitions(self, rows: DataFrame, folder: Folder) -> None:
        """Write rows without a shuffle, then compact only the partitions with small files."""
        with Scratch(self.spark, self._data) as scratch:
            temp_dir = Folder(self.spark, scratch.new_location())
            with overridden(rows.sparkSession, _CONCURRENT_WRITERS_CONF):
                self._write(rows, temp_dir.location)
            to_compact = [
                name
                for name in temp_dir.names()
                if _needs_compaction(temp_dir.file_sizes(name))
            ]
            if to_compact:
                small_files_df = self._read([temp_dir / name for name in to_compact])
                self._write(
                    small_files_df.hint("rebalance", self.partition_by), folder.location
                )
            folder.create()
            for name in set(temp_dir.names()).difference(to_compact):
                temp_dir.move(name, folder / name)

    def _start_anew(self, folders: list[str], notes: dict[str, Any]) -> None:
        base = self.current()
        self._commit(replace(base, generation=base.generation + 1), folders, notes)

    def _commit(self, base: Version, folders: list[str], notes: dict[str, Any]) -> None:
        version = Version(base.number + 1, folders, notes, base.generation)
        self._versions.create_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )

    def _partitions_in(self, folders: list[str]) -> dict[int | None, str]:
        leaf_dirs = []
        for location in folders:
            folder = Folder(self.spark, location)
            is_partition = self._written_with(location) != location
            leaf_dirs += (
                [location]
                if is_partition
                else [folder / name for name in folder.names()]
            )
        return {parse_partition_value(path): path for path in leaf_dirs}

    def _written_with(self, folder: str) -> str:
        """Return a partition folder's base path, or `folder` itself if it is not a partition."""
        parent, _, name = folder.rpartition("/")
        return (
            parent
            if self.partition_by and name.startswith(f"{self.partition_by}=")
            else folder
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_control_table(self.spark, [], self.schema)
        if not self.partition_by:
            return self.spark.read.schema(self.schema).parquet(*folders)
        # Partition discovery supports only one base path per scan.
        paths_by_base = defaultdict(list)
        for folder in folders:
            paths_by_base[self._written_with(folder)].append(folder)
        scans = (
            self.spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            for base_path, paths in paths_by_base.items()
        )
        return reduce(DataFrame.unionByName, scans).select(*self.schema.names)


def _needs_compaction(file_sizes: list[int]) -> bool:
    return len(file_sizes) > 1 and sum(file_sizes) < len(file_sizes) * SMALL_FILE_BYTES


def _joined(folder: str, name: str) -> str:
    return f"{folder}/{name}"


def _uri_to_location(uri: str) -> str:
    """Normalize a file URI to the path format that `Folder` uses."""
    return unquote(uri).replace(":///", ":/", 1)


def parse_partition_value(folder: str) -> int | None:
    """Parse the partition value from a partition folder's name or path."""
    raw_value = folder.rpartition("=")[2]
    return None if raw_value == _NULL_PARTITION else int(raw_value)
