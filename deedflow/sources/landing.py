"""Assemble downloaded lines into files in the landing folder, and list its contents."""

import hashlib
import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, instr, lit, replace, substr, url_decode

from deedflow.sources.file_bytes import copy_files, measure_files
from deedflow.sources.folders import Folder
from deedflow.sources.inputs import create_control_table
from deedflow.sources.scratch import Scratch

EMPTY_FILE_CHECKSUM = hashlib.sha256().hexdigest()


class LandingFolder(Folder):
    """A folder of source files stored as received, with the options for reading them.

    If `line_end` is None, records may end in any mix of LF and CRLF. A byte order mark is treated
    as data unless `strip_mark` is set. `quoted_breaks` allows line breaks inside quoted fields,
    which requires a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        line_end: str | None = "\n",
        strip_mark: bool = False,
        quoted_breaks: bool = False,
    ):
        super().__init__(spark, location)
        self.spark = spark
        self.line_end = line_end
        self.strip_mark = strip_mark
        self.quoted_breaks = quoted_breaks
        self.create()

    def paths(self, pattern: str = ".*") -> list[str]:
        """Return the relative paths that match a regular expression, including empty files."""
        listing = self.spark.read.format("binaryFile").load(
            self.location, recursiveFileLookup=True
        )
        prefix = self.encoded_prefix()
        paths = (unquote(uri.split(prefix, 1)[1]) for uri in listing.inputFiles())
        return sorted(path for path in paths if re.fullmatch(pattern, path))

    def manifest(self) -> DataFrame:
        """Return one row per file with its relative `path`, size, line count and checksum."""
        files = [(path, self / path) for path in self.paths()]
        listing = create_control_table(
            self.spark, files, "path STRING, location STRING"
        )
        return measure_files(listing).drop("location")

    def relative_path(self) -> Column:
        """Return an expression for each row's relative file path in a scan of this folder."""
        prefix = self.encoded_prefix()
        uri = col("_metadata.file_path")
        encoded_path = substr(uri, instr(uri, prefix) + len(prefix))
        return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


class Downloads:
    """Downloaded file contents, keyed by delivery ID and ready to be checksummed and landed."""

    def __init__(self, spark: SparkSession, locations: Mapping[int, str]):
        self._spark = spark
        self._locations = dict(locations)

    @classmethod
    def from_lines(cls, lines: DataFrame, scratch: Scratch) -> "Downloads":
        """Write downloaded lines to scratch storage in their original file order.

        Range partitioning distributes the sort across tasks, even for a single large download.
        """
        output_dir = Folder(lines.sparkSession, scratch.new_location())
        (
            lines.repartitionByRange("delivery_id", "line_id")
            .sortWithinPartitions("delivery_id", "line_id")
            .select("delivery_id", "line_text")
            .write.partitionBy("delivery_id")
            .text(output_dir.location, compression="none", lineSep="\n")
        )
        locations = {
            int(name.partition("=")[2]): output_dir / name
            for name in output_dir.names()
        }
        return cls(lines.sparkSession, locations)

    def delivery_ids(self) -> list[int]:
        return sorted(self._locations)

    def with_checksums(
        self, deliveries: DataFrame, copies: Mapping[int, list[str]] | None = None
    ) -> DataFrame:
        """Add each delivery's `file_checksum`, treating a delivery with no data as an empty file.

        Evaluating the result also writes each delivery to its destinations in `copies`.
        """
        copies = copies or {}
        delivery_ids = sorted({*self._locations, *copies})
        files = create_control_table(
            self._spark,
            [
                (id_, self._locations.get(id_), copies.get(id_, []))
                for id_ in delivery_ids
            ],
            "delivery_id BIGINT, location STRING, copies ARRAY<STRING>",
        )
        checksums = measure_files(files).select("delivery_id", "file_checksum")
        return deliveries.join(checksums, "delivery_id", "left").fillna(
            {"file_checksum": EMPTY_FILE_CHECKSUM}
        )

    def land(
        self, landing: LandingFolder, delivery_ids_by_path: Mapping[str, int]
    ) -> None:
        """Write files to the landing folder, given the delivery ID for each relative path."""
        copies = [
            (self._locations.get(delivery_id), landing / path)
            for path, delivery_id in delivery_ids_by_path.items()
        ]
        copy_files(
            create_control_table(
                self._spark, copies, "location STRING, destination STRING"
            )
        )
