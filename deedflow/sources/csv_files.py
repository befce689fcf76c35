"""Parse landed CSV files into the raw table's columns.

Files are read as text lines, so Spark can split them across tasks according to their size.
"""

import logging
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from deedflow.functions.csv_records import (
    is_well_formed_multiline,
    is_well_formed,
    null_if_token,
    split_record,
)
from deedflow.operators.joins import salted_lookup
from deedflow.operators.sequences import with_running_totals
from deedflow.schemas import SALE_FIELDS, SOURCE_FILE
from deedflow.sources.inputs import create_control_table
from deedflow.sources.landing import LandingFolder
from deedflow.sources.scratch import Scratch, store

log = logging.getLogger(__name__)

LINE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("line_text", SOURCE_FILE)]
)
NOT_FOUND = "file not found"

_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class RejectedFilesError(ValueError):
    """Raised when required files are missing or contain malformed lines."""


@dataclass(frozen=True)
class CsvScan:
    """CSV scan result: accepted rows, row counts per accepted file and rejection reasons."""

    rows: DataFrame
    row_counts: dict[str, int]
    refused: dict[str, str]

    def rows_or_raise(self) -> DataFrame:
        """Return the rows, or raise `RejectedFilesError` if any file was rejected."""
        if self.refused:
            reasons = (f"{path}: {reason}" for path, reason in self.refused.items())
            raise RejectedFilesError("; ".join(reasons))
        return self.rows


def scan_csv(
    landing: LandingFolder,
    paths: Sequence[str] | None = None,
    *,
    skip_header: bool = False,
    stage: Scratch | None = None,
) -> CsvScan:
    """Parse the given files (all CSV files by default) into the 16 sale fields and `_source_file`.

    A file that is missing or has a malformed line is logged and rejected entirely, so partial files
    are never merged. If `stage` is given, lines are validated, parsed and materialized there in a
    single pass. Otherwise, the files are parsed again each time the rows are evaluated.
    """
    paths = landing.paths(r".*\.csv") if paths is None else paths
    rejected_files = {path: NOT_FOUND for path in paths if not landing.holds(path)}
    row_counts = dict.fromkeys(sorted(set(paths) - set(rejected_files)), 0)
    lines = read_lines(landing, list(row_counts), skip_header)
    parsed_df = parse_lines(
        lines.withColumn("malformed", ~is_well_formed(col("line_text")))
    )
    if stage:
        parsed_df = stage.store(parsed_df)

    file_stats = parsed_df.groupBy(SOURCE_FILE).agg(count("*"), count_if("malformed"))
    for path, total_count, malformed_count in file_stats.collect():
        row_counts[path] = total_count
        if malformed_count:
            rejected_files[path] = (
                f"{malformed_count} of {row_counts.pop(path)} lines are malformed"
            )
    for path, reason in rejected_files.items():
        log.warning("Refused %s: %s", path, reason)
    accepted_df = parsed_df.filter(~col(SOURCE_FILE).isin(list(rejected_files))).drop(
        "malformed"
    )
    return CsvScan(accepted_df, row_counts, rejected_files)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed `line_text` into the 16 sale fields, keeping the other columns."""
    passthrough_cols = lines.drop("line_text").columns
    records = lines.select(
        split_record(col("line_text")).alias("record"), *passthrough_cols
    )
    fields = [null_if_token(col(f"record.{name}")).alias(name) for name in SALE_FIELDS]
    return records.select(*fields, *passthrough_cols)


def read_lines(
    landing: LandingFolder, paths: Sequence[str], skip_header: bool = False
) -> DataFrame:
    """Read files as `line_text` and `_source_file`, using the landing folder's read options."""
    line_sep = landing.line_end or "\n"
    file_groups = defaultdict(list)
    for path in paths:
        keep_bom = (
            not landing.strip_mark
            and landing.read_start(path, len(BOM_UTF8)) == BOM_UTF8
        )
        keep_trailing_cr = not landing.line_end and landing.read_end(path, 1) == b"\r"
        file_groups[keep_bom, keep_trailing_cr].append(landing / path)

    def read_group(
        locations: list[str], keep_bom: bool, keep_trailing_cr: bool
    ) -> DataFrame:
        text_df = landing.spark.read.text(locations, lineSep=line_sep)
        columns = [
            col("value").alias("line_text"),
            landing.relative_path().alias(SOURCE_FILE),
        ]
        if not (skip_header or keep_bom or keep_trailing_cr or landing.quoted_breaks):
            return text_df.select(*columns)
        # Row IDs depend on the scan's partitioning, so materialize them to keep them stable.
        split = col("_metadata.file_block_start")
        position = monotonically_increasing_id()
        lines = store(
            text_df.select(*columns, split.alias("split"), position.alias("position"))
        )
        if keep_trailing_cr:
            # A final CR with no LF is data. Append another so that stripping CRs preserves it.
            extra_cr = when(_is_last_line(lines), "\r").otherwise("")
            lines = lines.withColumn("line_text", concat("line_text", extra_cr))
        if skip_header:
            lines = lines.filter(~_is_first_line(lines))
        elif keep_bom:
            # Restore the byte order mark, which Spark's text reader always strips.
            bom = when(_is_first_line(lines), BOM_UTF8.decode()).otherwise("")
            lines = lines.withColumn("line_text", concat(bom, "line_text"))
        if landing.quoted_breaks:
            lines = _merge_multiline_records(lines, line_sep)
        return lines.select(*LINE_SCHEMA.names)

    dfs = [
        read_group(locations, *options) for options, locations in file_groups.items()
    ]
    records = reduce(
        DataFrame.union, dfs or [create_control_table(landing.spark, [], LINE_SCHEMA)]
    )
    if landing.line_end:
        return records
    return records.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))


def list_files(landing: LandingFolder, subfolder: str) -> DataFrame:
    """Return the relative `path` and `modified` timestamp of each CSV file under a subfolder."""
    return _load_file_listing(landing.spark.read, landing, subfolder)


def stream_files(
    landing: LandingFolder, subfolder: str, per_batch: int | None = None
) -> DataFrame:
    """Stream the `list_files` rows as files arrive, at most `per_batch` per micro-batch."""
    reader = landing.spark.readStream
    if per_batch:
        reader = reader.option("maxFilesPerTrigger", per_batch)
    return _load_file_listing(reader, landing, subfolder)


def _load_file_listing(
    reader: DataFrameReader | DataStreamReader, landing: LandingFolder, subfolder: str
) -> DataFrame:
    source_dir = LandingFolder(landing.spark, landing / subfolder)
    reader = reader.format("binaryFile").schema(_LISTING_SCHEMA)
    files = reader.load(
        source_dir.location, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files.select(
        landing.relative_path().alias("path"), col("modificationTime").alias("modified")
    )


def _is_first_line(lines: DataFrame) -> Column:
    """Return a predicate matching each file's first line: the first row of the split at byte 0."""
    first_positions = (
        lines.filter("split = 0").groupBy(SOURCE_FILE).agg(F.min("position")).collect()
    )
    return col("position").isin([pos for _, pos in first_positions])


def _is_last_line(lines: DataFrame) -> Column:
    """Return a predicate matching each file's last line."""
    last_pos = max_by("position", struct("split", "position"))
    return col("position").isin(
        [pos for _, pos in lines.groupBy(SOURCE_FILE).agg(last_pos).collect()]
    )


def _merge_multiline_records(lines: DataFrame, line_sep: str) -> DataFrame:
    """Reassemble records whose quoted fields contain any number of line breaks.

    Lines with an odd quote count alternately open and close multiline records. An unmatched quote
    would merge the rest of a file into one record, so lines are validated before being merged.
    Lines that do not form a well-formed record stay separate, leaving the first one malformed.
    """
    text = col("line_text")
    record_keys = [SOURCE_FILE, "record"]
    quote_parity = (octet_length(text) - octet_length(replace(text, lit('"')))) % 2
    totals_df = with_running_totals(
        lines, [SOURCE_FILE], "position", col("split"), {"turns": quote_parity}
    )
    prior_toggles = col("turns") - quote_parity
    starts_quoted = prior_toggles % 2 == 1
    ends_quoted = col("turns") % 2 == 1
    record_id = when(starts_quoted | ends_quoted, shiftright(prior_toggles, 1))
    lines = store(totals_df.withColumn("record", record_id))

    fragments = lines.filter("record IS NOT NULL")
    is_valid = is_well_formed_multiline(text, starts_quoted, ends_quoted).alias("sound")
    invalid_df = store(
        fragments.groupBy(*record_keys).agg(is_valid).filter("NOT sound").drop("sound")
    )
    sorted_lines = sort_array(collect_list(struct("split", "position", "line_text")))
    merged_df = (
        salted_lookup(fragments, invalid_df, record_keys, "left_anti")
        .groupBy(*record_keys)
        .agg(array_join(sorted_lines["line_text"], line_sep).alias("line_text"))
    )
    unmerged_df = salted_lookup(fragments, invalid_df, record_keys, "left_semi")
    dfs = (lines.filter("record IS NULL"), merged_df, unmerged_df)
    return reduce(DataFrame.union, [df.select(*LINE_SCHEMA.names) for df in dfs])
