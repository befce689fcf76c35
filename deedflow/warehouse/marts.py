"""Rebuild the marts from the raw table and refresh them incrementally from change files."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from deedflow.functions.addresses import property_key
from deedflow.operators.checks import Check, run_checks
from deedflow.operators.joins import lookup, split_by_keys
from deedflow.operators.merge import ChangeBacklog
from deedflow.schemas import ADDRESS_COLUMNS, LOADED, SALE_ID, SOURCE_FILE
from deedflow.session import run_concurrently
from deedflow.sources.scratch import Scratch
from deedflow.sources.versioned import Version, VersionedTable
from deedflow.warehouse import models
from deedflow.warehouse.audit import StatusChange, record_failure, record_statuses
from deedflow.warehouse.catalog import FACT_PARTITION, Warehouse
from deedflow.warehouse.raw import MergeOutcome, apply_change_files

# Merges above this fraction of the raw row count get a full rebuild, as little could be reused.
MAX_REVISED_SHARE = 0.2


@dataclass(frozen=True)
class Revision:
    """The raw table's latest merge: the version `before` it, and the `rows` of the merged files."""

    before: Version
    rows: DataFrame


def rebuild_marts(
    warehouse: Warehouse,
    now: datetime,
    audit_ids: Sequence[int] = (),
    required_tests: Sequence[Check] = (),
    revision: Revision | None = None,
) -> None:
    """Rebuild the three marts from the raw table, and mark the given files LOADED.

    The marts are staged concurrently and published only when all three are complete and pass the
    `required_tests`. On error, any mart already published is rolled back, the files are marked
    FAILED, and the error is re-raised.

    If `revision` is small and is the only change since the last build, the marts are built
    incrementally, reusing unaffected rows. The result is identical to a full rebuild.
    """
    previous_versions = {
        name: table.current() for name, table in warehouse.marts.items()
    }
    try:
        raw_folders = warehouse.raw.current().folders
        model_dfs = models.build_star_models(
            warehouse.raw.read(), warehouse.date_formats
        )
        if revision and _can_build_incrementally(warehouse, revision):
            folders = _stage_incremental_build(warehouse, model_dfs, revision)
        else:
            folders = _stage_full_build(warehouse, model_dfs)
        if required_tests:
            staged_dfs = {
                name: warehouse.marts[name].read_staged(*folders[name])
                for name in folders
            }
            run_checks(model_dfs | staged_dfs, required_tests).require_passed()
        for name, table in warehouse.marts.items():
            table.publish(
                *folders[name],
                **_make_build_metadata(warehouse, raw_folders, folders[name]),
            )
    except Exception as error:
        for name, table in warehouse.marts.items():
            if table.current() != previous_versions[name]:
                table.revert(previous_versions[name])
        record_failure(warehouse.audit, audit_ids, error, now)
        raise
    status_changes = [StatusChange(audit_id, LOADED) for audit_id in audit_ids]
    record_statuses(warehouse.audit, status_changes, now)


def marts_are_current(warehouse: Warehouse) -> bool:
    """Return whether every mart was built from the raw table's current data."""
    raw_folders = warehouse.raw.current().folders
    return all(
        table.current().notes.get("built_from") == raw_folders
        for table in warehouse.marts.values()
    )


def get_mart_sizes(warehouse: Warehouse, source_file: str) -> tuple[int, int, int, int]:
    """Return the fact, property and date row counts, and the count of facts from `source_file`."""
    mart_dfs = {name: table.read() for name, table in warehouse.marts.items()}
    tagged_dfs = [df.withColumn("mart", lit(name)) for name, df in mart_dfs.items()]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    mart_names = (models.FACT, models.DIM_PROPERTY, models.DIM_DATE)
    count_exprs = [count_if(col("mart") == name) for name in mart_names]
    return tuple(
        union_df.agg(*count_exprs, count_if(col(SOURCE_FILE) == source_file)).first()
    )


def refresh_facts(
    fact_table: VersionedTable, changes_df: DataFrame, now: datetime
) -> MergeOutcome:
    """Merge staged change files into the fact table without reading the raw table.

    Facts map one-to-one to raw rows and share their ids, so the same merge rules apply. The rules
    use the raw `record_status`, so it is copied to `action` before the rows are cleaned.
    """
    staging_df = models.clean(changes_df.withColumn("action", col("record_status")))
    fact_changes_df = models.sale_facts(models.enrich(staging_df), "action")
    return apply_change_files(fact_table, fact_changes_df, now, action="action")


def refresh_properties(dim_table: VersionedTable, backlog: ChangeBacklog) -> DataFrame:
    """Incrementally refresh the property dimension from a backlog of raw table changes.

    Only addresses with inserted, updated or deleted sales are recomputed. Returns the addresses
    whose sale count changed, with `rows_before`, `rows_after` and the `action` taken.
    """
    scratch = Scratch(dim_table.spark)
    row_delta = count_if(col("ended_by").isNull()) - count_if(col("began_by").isNull())
    versions_df = backlog.versions(touched_only=True).select(
        *ADDRESS_COLUMNS, "began_by", "ended_by"
    )
    affected_df = scratch.store(
        models.clean(versions_df).groupBy(*ADDRESS_COLUMNS).agg(row_delta.alias("gain"))
    )

    # A false-positive address match occurs in both splits, so its row is recomputed unchanged.
    sales_df, _ = split_by_keys(
        models.clean(backlog.merged()), affected_df, ADDRESS_COLUMNS
    )
    _, unaffected_df = split_by_keys(dim_table.read(), affected_df, ADDRESS_COLUMNS)
    refreshed_df = scratch.store(models.aggregate_properties(sales_df))
    dim_table.replace(
        unaffected_df.unionByName(refreshed_df.select(*unaffected_df.columns))
    )

    changed_df = lookup(
        affected_df.filter("gain != 0"),
        refreshed_df.select(*ADDRESS_COLUMNS, "row_count"),
        ADDRESS_COLUMNS,
    )
    rows_after = coalesce("row_count", lit(0))
    rows_before = rows_after - col("gain")
    action = (
        when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .otherwise("kept")
    )
    return changed_df.select(
        *ADDRESS_COLUMNS,
        property_key().alias("property_key"),
        action.alias("action"),
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
    )


def _make_build_metadata(
    warehouse: Warehouse, raw_folders: list[str], output_folders: list[str]
) -> dict:
    """Return a mart's build metadata: source folders, date formats and output folders."""
    formats = list(warehouse.date_formats)
    return {
        "built_from": raw_folders,
        "date_formats": formats,
        "built_into": output_folders,
    }


def _can_build_incrementally(warehouse: Warehouse, revision: Revision) -> bool:
    """Return whether the marts match a pre-revision build and the revision is small enough."""
    for table in warehouse.marts.values():
        version = table.current()
        expected = _make_build_metadata(
            warehouse, revision.before.folders, version.folders
        )
        if any(version.notes.get(key) != value for key, value in expected.items()):
            return False
    return revision.rows.count() <= MAX_REVISED_SHARE * warehouse.raw.read().count()


def _stage_full_build(
    warehouse: Warehouse, model_dfs: dict[str, DataFrame]
) -> dict[str, list[str]]:
    write_tasks = [
        partial(table.stage, model_dfs[name]) for name, table in warehouse.marts.items()
    ]
    folders = run_concurrently(warehouse.spark, *write_tasks)
    return {name: [folder] for name, folder in zip(warehouse.marts, folders)}


def _stage_incremental_build(
    warehouse: Warehouse, model_dfs: dict[str, DataFrame], revision: Revision
) -> dict[str, list[str]]:
    """Stage the marts, recomputing the properties a revision affects, and return their folders.

    All other rows are copied without a shuffle, and unaffected year partitions are not rewritten.
    """
    marts = warehouse.marts
    join_keys = ["property_key"]
    if marts_are_current(warehouse):
        return {name: table.current().folders for name, table in marts.items()}
    with Scratch(warehouse.spark) as scratch:
        affected_df = scratch.store(_get_affected_sales(warehouse, revision))
        years = [
            year for (year,) in affected_df.select(FACT_PARTITION).distinct().collect()
        ]
        matched_raw_df, _ = split_by_keys(
            models.with_property_key(warehouse.raw.read()), affected_df, join_keys
        )
        sales_df = models.clean(
            scratch.store(matched_raw_df.drop(*join_keys)), warehouse.date_formats
        )

        def replace_affected_rows(name: str, new_df: DataFrame) -> DataFrame:
            return split_by_keys(marts[name].read(), affected_df, join_keys)[
                1
            ].unionByName(new_df)

        facts_df = replace_affected_rows(
            models.FACT, models.sale_facts(models.enrich(sales_df))
        )
        properties_df = replace_affected_rows(
            models.DIM_PROPERTY, models.build_property_dimension(sales_df)
        )
        fact_folders, property_folder, date_folder = run_concurrently(
            warehouse.spark,
            partial(marts[models.FACT].stage_partitions, facts_df, years),
            partial(marts[models.DIM_PROPERTY].stage, properties_df),
            partial(marts[models.DIM_DATE].stage, model_dfs[models.DIM_DATE]),
        )
    return {
        models.FACT: fact_folders,
        models.DIM_PROPERTY: [property_folder],
        models.DIM_DATE: [date_folder],
    }


def _get_affected_sales(warehouse: Warehouse, revision: Revision) -> DataFrame:
    """Return the property key and year for a superset of the sales a revision wrote or deleted."""
    raw = warehouse.raw
    columns = [*ADDRESS_COLUMNS, "date_of_transfer"]
    if set(revision.before.folders) <= set(raw.current().folders):
        sales_df = raw.read_appended_since(revision.before)
    else:
        previous_df = raw.read(revision.before).filter(col(SALE_ID).isNotNull())
        matched_df, _ = split_by_keys(previous_df, revision.rows, [SALE_ID])
        sales_df = matched_df.select(*columns).unionByName(
            revision.rows.select(*columns)
        )
    transactions_df = models.enrich(models.clean(sales_df, warehouse.date_formats))
    return transactions_df.select(property_key().alias("property_key"), FACT_PARTITION)
