"""Replace whole years of the raw table with their republished annual files.

The annual load is insert-only, so it misses the updates and deletes in a republished file.
"""

import logging
import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract, year

from deedflow.functions.cleaning import iso_date
from deedflow.operators.joins import lookup, prefilter_by_keys, salted_lookup
from deedflow.schemas import SALE_ID, SOURCE_FILE
from deedflow.sources.scratch import Scratch
from deedflow.sources.versioned import VersionedTable
from deedflow.warehouse.raw import with_loaded_at

log = logging.getLogger(__name__)

_ANNUAL_PATH_PATTERN = re.compile(r"annual/([0-9]{4})/pp-\1\.csv")


def restate_years(
    table: VersionedTable, staged_df: DataFrame, now: datetime
) -> list[str]:
    """Overwrite each year that has a staged annual file, and return the files applied.

    In ascending order, each file deletes the rows that are dated in its year, share an id with it
    or were loaded from it, then inserts all of its rows. Null ids never match, and files at other
    paths are ignored. All files are committed in one new version, and the operation is idempotent.

    Only Parquet files with deleted rows are rewritten. Full rows are joined only to the few ids
    that have moved between years, which avoids shuffling them unless there are many such ids.
    """
    names = sorted(
        name for (name,) in staged_df.select(SOURCE_FILE).dropna().distinct().collect()
    )
    year_by_file = {
        name: int(match[1])
        for name in names
        if (match := _ANNUAL_PATH_PATTERN.fullmatch(name))
    }
    for name in sorted(set(names) - set(year_by_file)):
        log.warning("Ignored %s: it is not the file of a year", name)
    if not year_by_file:
        return []

    incoming_df = staged_df.filter(col(SOURCE_FILE).isin(*year_by_file))
    is_restated = _sale_year().isin(*year_by_file.values()) | col(SOURCE_FILE).isin(
        *year_by_file
    )
    is_restated = is_restated.eqNullSafe(True)
    with Scratch(table.spark) as scratch:
        ids_df = scratch.store(_get_file_range_per_id(incoming_df))
        existing_df = table.read_with_files("_file")
        candidates_df = (
            prefilter_by_keys(existing_df, ids_df, SALE_ID)
            .filter(~is_restated)
            .select(SALE_ID, "_file")
        )
        moved_ids_df = scratch.store(
            lookup(candidates_df.distinct(), ids_df, [SALE_ID], "left_semi")
        )
        affected_files_df = (
            existing_df.filter(is_restated)
            .select("_file")
            .union(moved_ids_df.select("_file"))
            .distinct()
        )
        files = [file for (file,) in affected_files_df.collect()]

        other_years_df = table.read_files(files).filter(~is_restated)
        retained_df = salted_lookup(
            other_years_df, moved_ids_df, [SALE_ID], "left_anti"
        )
        multi_file_ids_df = scratch.store(ids_df.filter("_first_file < _last_file"))
        inserts_df = with_loaded_at(
            _drop_superseded_rows(incoming_df, multi_file_ids_df, year_by_file), now
        )
        table.replace_files(
            files, [retained_df.unionByName(inserts_df.select(*retained_df.columns))]
        )
    return list(year_by_file)


def _sale_year() -> Column:
    return year(expr(iso_date("date_of_transfer")))


def _get_file_range_per_id(incoming_df: DataFrame) -> DataFrame:
    return (
        incoming_df.filter(col(SALE_ID).isNotNull())
        .groupBy(SALE_ID)
        .agg(
            F.min(SOURCE_FILE).alias("_first_file"),
            F.max(SOURCE_FILE).alias("_last_file"),
        )
    )


def _drop_superseded_rows(
    incoming_df: DataFrame, multi_file_ids_df: DataFrame, year_by_file: dict[str, int]
) -> DataFrame:
    """Drop rows whose id appears in a later file or whose year is restated by a later file."""
    file_year = regexp_extract(SOURCE_FILE, _ANNUAL_PATH_PATTERN.pattern, 1).try_cast(
        "int"
    )
    year_superseded = _sale_year().isin(*year_by_file.values()) & (
        _sale_year() > file_year
    )
    id_superseded = col("_last_file") > col(SOURCE_FILE)
    return salted_lookup(incoming_df, multi_file_ids_df, [SALE_ID]).filter(
        ~(year_superseded | id_superseded).eqNullSafe(True)
    )
