"""Merge ordered batches of rows into a table without row-level writes.

Keys are compared exactly and need not be unique; null keys never match. Regardless of the number
of batches, the table's keys are scanned once and its rows are rewritten at most once.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from deedflow.operators.joins import (
    estimate_broadcast_bytes,
    fits_broadcast,
    prefilter_by_keys,
    salted_lookup,
    sparse_lookup,
)
from deedflow.sources.scratch import Scratch

ADD, CHANGE, DELETE = "A", "C", "D"


def find_rows_to_insert(
    target_df: DataFrame, source_df: DataFrame, key: str, batch: str
) -> DataFrame:
    """Return the rows an insert-only merge would add, applying batches in ascending order.

    These are all null-key rows and, for each new key, all of its rows in its earliest batch.
    """
    has_key = col(key).isNotNull()
    first_batches = (
        source_df.filter(has_key)
        .groupBy(key)
        .agg(F.min(batch).alias("_first_batch"))
        .join(_count_existing_rows(target_df, source_df, key), key, "left_anti")
    )
    return (
        salted_lookup(source_df, first_batches, [key])
        .filter(~has_key | (col(batch) == col("_first_batch")))
        .select(*target_df.columns)
    )


def upsert_by_key(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    deleted: Column | None = None,
) -> DataFrame:
    """Upsert one source row per key, replacing all matching rows, or removing them if `deleted`.

    `source_df` is read more than once, so it should be materialized.
    """
    upserts = source_df if deleted is None else source_df.filter(~deleted)
    unchanged_df = salted_lookup(target_df, source_df.select(*keys), keys, "left_anti")
    return unchanged_df.unionByName(upserts.select(*target_df.columns))


class ChangeBacklog:
    """Pending change data capture (CDC) batches of inserts, updates and deletes for a table.

    Batches apply in ascending order, and each row is evaluated against the table state before its
    batch. `A` inserts a row whose key does not exist, `C` updates every row with its key and `D`
    deletes them; all other rows are ignored. A batch with two `C` rows, or a `C` and a `D`, for
    the same existing key is ambiguous and is rejected entirely.

    To avoid rewriting the table for each batch, the backlog builds one timeline per key: the key's
    existing row count, plus a step with the action counts of each batch that contains the key.
    Timeline length is bounded by the number of batches, even for hot keys. Only keys that already
    exist or occur in several batches need a timeline; for all others, only inserts take effect.

    `batch` and `action` name columns of `changes_df` that are optional in the target. Target
    columns missing from `changes_df` are null in inserted rows and preserved in updated rows.

    `file` names an extra target column that identifies each row's data file, which lets `rewrite`
    skip unchanged files.
    """

    def __init__(
        self,
        target_df: DataFrame,
        changes_df: DataFrame,
        *,
        key: str,
        batch: str,
        action: str,
        file: str | None = None,
        scratch: Scratch | None = None,
    ):
        self._scratch = scratch or Scratch(target_df.sparkSession)
        self._table = target_df.drop(file) if file else target_df
        self._key = key
        self._written = [
            name for name in self._table.columns if name in changes_df.columns
        ]
        self._changes = changes_df.select(
            *self._written, col(batch).alias("_batch"), col(action).alias("_action")
        )
        if file:
            grouped = prefilter_by_keys(target_df, changes_df, key).groupBy(
                key, col(file).alias("_file")
            )
            self._holders = self._scratch.store(
                grouped.agg(count("*").alias("_stored"))
            )
            existing_counts = self._holders.groupBy(key).agg(
                F.sum("_stored").alias("_stored")
            )
        else:
            existing_counts = _count_existing_rows(target_df, changes_df, key)
        self._ledger = self._scratch.store(self._timelines(existing_counts))
        self.rejected: list[Any] = self._find_rejected()

    def merged(self) -> DataFrame:
        """Return the table with all accepted batches applied."""
        return self._merged(self._table)

    def rewrite(
        self, read_files: Callable[[list[str]], DataFrame]
    ) -> tuple[list[str], list[DataFrame]]:
        """Return the files containing updated or deleted keys and the DataFrames that replace them.

        `read_files` loads a list of files. Each file is read in full once, without a shuffle: files
        are grouped so that their changed keys fit in a broadcast anti join. Updated and inserted
        rows are built from the changes alone, which must include all of the table's columns.
        """
        if self._written != self._table.columns:
            raise ValueError(
                "rewriting files needs changes with all of the table's columns"
            )
        key = self._key
        changed_keys = self._applied().filter("_stored > 0 AND size(_applied) > 0")
        affected_df = self._scratch.store(
            self._holders.join(changed_keys, key, "left_semi")
        )
        file_key_bytes = sorted(
            affected_df.groupBy("_file").agg(estimate_broadcast_bytes(key)).collect()
        )

        def read_unchanged_rows(files: list[str], key_bytes: int) -> DataFrame:
            keys_df = affected_df.filter(
                col("_file").between(files[0], files[-1])
            ).select(key)
            if fits_broadcast(key_bytes):
                return read_files(files).join(broadcast(keys_df), key, "left_anti")
            return salted_lookup(read_files(files), keys_df, [key], "left_anti")

        row_keys = affected_df.select(key, explode(sequence(lit(1), "_stored"))).select(
            key
        )
        upserts = self._merged(row_keys)
        parts = [
            read_unchanged_rows(*group)
            for group in _group_files_for_broadcast(file_key_bytes)
        ]
        last_part = parts.pop().unionByName(upserts) if parts else upserts
        return [file for file, _ in file_key_bytes], [*parts, last_part]

    def versions(self, *, touched_only: bool = False) -> DataFrame:
        """Return every row version that exists at any point while the backlog is applied.

        Adds `version_no`, numbered per key, and `began_by`, the batch that wrote the version (null
        for original rows). Non-current versions also have the closing batch `ended_by`, its
        `ending_action`, and the replacement row as the struct `successor`.
        With `touched_only`, original rows that no batch modifies are excluded.
        """
        candidates = self._with_additions(self._table)
        joined_df = sparse_lookup(candidates, self._lives(), [self._key, "_added_by"])
        versions = joined_df.filter("_arrived IS NOT FALSE").selectExpr(
            *self._corrected_columns(),
            "coalesce(version_no, 1) AS version_no",
            "coalesce(_corrected_by, _added_by) AS began_by",
            "_ending.batch AS ended_by",
            "_ending.action AS ending_action",
            "_ending.correction AS successor",
        )
        if touched_only:
            return versions.filter("began_by IS NOT NULL OR ended_by IS NOT NULL")
        return versions

    def matches(self) -> DataFrame:
        """Return one row per key and `batch` where the batch matches existing rows for that key.

        `copies` is the key's row count before the batch; `additions`, `changes` and `deletes` count
        the batch's rows for the key; `blocking` is true if they cause the batch to be rejected.
        """
        return self._matches(self._ledger, self.rejected)

    def _merged(self, existing_df: DataFrame) -> DataFrame:
        last_step = try_element_at("_applied", lit(-1))
        insert_steps = F.filter("_applied", lambda step: step.action == ADD)
        final_states = self._applied().select(
            self._key,
            last_step.action.eqNullSafe(DELETE).alias("_deleted"),
            array_max(insert_steps.batch).alias("_last_added_by"),
            last_step.correction.alias("_correction"),
        )
        is_current = (
            "_deleted IS NULL OR (NOT _deleted AND _added_by <=> _last_added_by)"
        )
        return (
            sparse_lookup(self._with_additions(existing_df), final_states, [self._key])
            .filter(is_current)
            .selectExpr(*self._corrected_columns())
        )

    def _timelines(self, existing_counts: DataFrame) -> DataFrame:
        key, action = self._key, col("_action")
        update_values = when(action == CHANGE, struct(*self._written))
        steps = (
            self._changes.filter(col(key).isNotNull())
            .groupBy(key, col("_batch").alias("batch"))
            .agg(
                count_if(action == ADD).alias("additions"),
                count_if(action == CHANGE).alias("changes"),
                count_if(action == DELETE).alias("deletes"),
                # any_value is safe: an update applies only if it is the key's only one in the batch.
                any_value(update_values, True).alias("correction"),
            )
            .withColumn("ambiguous", expr("changes > 0 AND changes + deletes > 1"))
        )
        step = struct(
            "batch", "additions", "changes", "deletes", "ambiguous", "correction"
        )
        timelines = steps.groupBy(key).agg(
            sort_array(collect_list(step)).alias("_timeline"),
            F.max("ambiguous").alias("_ambiguous"),
        )
        return (
            timelines.join(existing_counts, key, "left")
            .filter("_stored > 0 OR size(_timeline) > 1")
            .fillna({"_stored": 0})
        )

    def _find_rejected(self) -> list[Any]:
        """Find the rejected batches by fixed-point iteration.

        Whether an ambiguous key exists depends on which earlier batches were rejected, so the
        rejected set is recomputed until it converges. Each iteration resolves at least the
        earliest undecided batch and reads only the ambiguous keys.
        """
        ambiguous_timelines = self._ledger.filter("_ambiguous")
        previous_rejected: list[Any] = []
        while True:
            conflicts = self._matches(ambiguous_timelines, previous_rejected).filter(
                "blocking"
            )
            rejected = sorted(
                row.batch for row in conflicts.select("batch").distinct().collect()
            )
            if rejected == previous_rejected:
                return rejected
            previous_rejected = rejected

    def _matches(self, timelines: DataFrame, rejected: list[Any]) -> DataFrame:
        return (
            timelines.select(self._key, inline(_with_prior_row_counts(rejected)))
            .filter("copies > 0")
            .withColumnRenamed("ambiguous", "blocking")
            .drop("correction")
        )

    def _applied(self) -> DataFrame:
        """Add `_applied`: each key's effective steps as (batch, action, correction) structs."""

        def resolve_step(step: Column) -> Column:
            action = (
                when(step.batch.isin(self.rejected), None)
                .when(step.copies == 0, when(step.additions > 0, ADD))
                .when(step.deletes > 0, DELETE)
                .when(step.changes > 0, CHANGE)
            )
            return struct(
                step.batch.alias("batch"),
                action.alias("action"),
                when(step.copies > 0, step.correction).alias("correction"),
            )

        resolved_steps = transform(_with_prior_row_counts(self.rejected), resolve_step)
        applied_steps = F.filter(resolved_steps, lambda step: step.action.isNotNull())
        return self._ledger.withColumn("_applied", applied_steps)

    def _lives(self) -> DataFrame:
        """Return one row per version of each key's original rows and attempted inserts.

        A row's history consists of the updates after its insertion, up to the first delete.
        """
        insert_batches = "filter(_timeline, step -> step.additions > 0).batch"
        row_origins = self._applied().selectExpr(
            "*", f"explode(array_prepend({insert_batches}, NULL)) AS _added_by"
        )
        is_inserted = f"exists(_applied, step -> step.batch = _added_by AND step.action = '{ADD}')"
        write_steps = f"filter(_applied, step -> step.batch <= _added_by AND step.action != '{DELETE}')"
        histories = row_origins.selectExpr(
            self._key,
            "_added_by",
            f"_added_by IS NULL OR {is_inserted} AS _arrived",
            f"int(_stored > 0) + size({write_steps}) AS _first_version",
            "filter(_applied, step -> _added_by IS NULL OR step.batch > _added_by) AS _later",
        )
        update_count = f"int(array_position(array_append(_later.action, '{DELETE}'), '{DELETE}')) - 1"
        return histories.selectExpr(
            "*", f"explode(sequence(0, {update_count})) AS _age"
        ).selectExpr(
            self._key,
            "_added_by",
            "_arrived",
            "_first_version + _age AS version_no",
            "get(_later, _age - 1).batch AS _corrected_by",
            "get(_later, _age - 1).correction AS _correction",
            "get(_later, _age) AS _ending",
        )

    def _with_additions(self, existing_df: DataFrame) -> DataFrame:
        """Union existing rows with inserts from accepted batches, with their batch as `_added_by`.

        Updates are joined onto these rows rather than exploded, so the work of updating a heavily
        duplicated key is spread across many tasks.
        """
        inserts = self._changes.filter(
            (col("_action") == ADD) & ~col("_batch").isin(self.rejected)
        )
        return existing_df.unionByName(
            inserts.drop("_action").withColumnRenamed("_batch", "_added_by"),
            allowMissingColumns=True,
        )

    def _corrected_columns(self) -> list[str]:
        """Build select expressions that apply `_correction` where present, including its nulls."""
        return [
            (
                f"if(_correction IS NULL, `{name}`, _correction.`{name}`) AS `{name}`"
                if name in self._written
                else f"`{name}`"
            )
            for name in self._table.columns
        ]


def _count_existing_rows(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Count target rows per key as `_stored`, covering at least the source keys."""
    return (
        prefilter_by_keys(target_df, source_df, key)
        .groupBy(key)
        .agg(count("*").alias("_stored"))
    )


def _group_files_for_broadcast(
    file_key_bytes: Sequence[tuple[str, int]],
) -> Iterator[tuple[list[str], int]]:
    """Yield consecutive files and their total key bytes; only a single file may exceed the broadcast limit."""
    files, total_bytes = [], 0
    for file, key_bytes in file_key_bytes:
        if files and not fits_broadcast(total_bytes + key_bytes):
            yield files, total_bytes
            files, total_bytes = [], 0
        files.append(file)
        total_bytes += key_bytes
    if files:
        yield files, total_bytes


def _with_prior_row_counts(rejected: list[Any]) -> Column:
    """Add `copies`, the key's row count before the step, to each step of `_timeline`."""

    def apply_step(row_count: Column, step: Column) -> Column:
        return (
            when(row_count == 0, step.additions)
            .when(step.deletes > 0, 0)
            .otherwise(row_count)
        )

    def with_row_count(step: Column) -> Column:
        prior_steps = F.filter(
            "_timeline",
            lambda other: (other.batch < step.batch) & ~other.batch.isin(rejected),
        )
        return step.withField("copies", aggregate(prior_steps, "_stored", apply_step))

    return transform("_timeline", with_row_count)
