import random

import pytest
from pyspark.sql.functions import col

from deedflow.operators.merge import ChangeBacklog, upsert_by_key, find_rows_to_insert
from deedflow.plans.workspace import create_empty_warehouse
from deedflow.schemas import DIM_PROPERTY_SCHEMA, RAW_SCHEMA
from deedflow.sources.inputs import create_control_table, read_input
from deedflow.sources.versioned import VersionedTable
from deedflow.warehouse import models
from deedflow.warehouse.marts import refresh_facts, refresh_properties
from deedflow.warehouse.raw import (
    MergeOutcome,
    apply_change_files,
    change_backlog,
    load_annual_files,
    upsert_changes,
)
from tests.compare import assert_same_rows
from tests.made_up import NOW, raw_rows, sale

TARGET_SCHEMA = "key STRING, value STRING"
CHANGES_SCHEMA = "batch INT, action STRING, key STRING, value STRING"


def make_backlog(spark, target_rows, changes):
    return ChangeBacklog(
        create_control_table(spark, target_rows, TARGET_SCHEMA),
        create_control_table(spark, changes, CHANGES_SCHEMA),
        key="key",
        batch="batch",
        action="action",
    )


def merge_sequentially(target_rows, changes):
    rejected_batches = []
    for batch_id in sorted({batch for batch, *_ in changes}):
        batch_rows = [row for batch, *row in changes if batch == batch_id]
        existing_keys = {key for key, _ in target_rows} - {None}
        updates_and_deletes = [row for row in batch_rows if row[0] in ("C", "D")]
        edits = {
            key: [(a, v) for a, k, v in updates_and_deletes if k == key]
            for key in existing_keys
        }
        if any(
            len(key_edits) > 1 and "C" in dict(key_edits)
            for key_edits in edits.values()
        ):
            rejected_batches.append(batch_id)
            continue
        edits = {key: dict(key_edits) for key, key_edits in edits.items()} | {None: {}}
        target_rows = [
            (key, edits[key].get("C", value))
            for key, value in target_rows
            if "D" not in edits[key]
        ]
        target_rows += [
            (key, value)
            for a, key, value in batch_rows
            if a == "A" and key not in existing_keys
        ]
    return target_rows, rejected_batches


def test_merge_handles_each_action_for_existing_and_new_keys(spark):
    actions = ["A", "C", "D", "c", " D", None]
    target_rows = [(f"stored {action}", "old") for action in actions]
    changes = [
        (1, a, f"{state} {a}", "new") for a in actions for state in ("stored", "absent")
    ]
    unchanged_rows = [(f"stored {action}", "old") for action in ("A", "c", " D", None)]
    expected = [*unchanged_rows, ("stored C", "new"), ("absent A", "new")]
    assert_same_rows(make_backlog(spark, target_rows, changes).merged(), expected)

    input_dfs = create_control_table(
        spark, target_rows, TARGET_SCHEMA
    ), create_control_table(spark, changes, CHANGES_SCHEMA)
    expected_inserts = [(f"absent {action}", "new") for action in actions]
    assert_same_rows(find_rows_to_insert(*input_dfs, "key", "batch"), expected_inserts)


def test_update_writes_nulls_to_all_rows_with_matching_key(spark):
    backlog = make_backlog(
        spark, [("k", "a"), ("k", "b"), (None, "c")], [(1, "C", "k", None)]
    )
    assert_same_rows(backlog.merged(), [("k", None), ("k", None), (None, "c")])


def test_batch_ambiguity_depends_on_previous_rejections(spark):
    # Batch n is ambiguous for the key that batch n - 1 inserts, so every other batch is applied.
    changes = [
        row
        for n in range(1, 7)
        for row in [
            (n, "A", f"k{n}", "new"),
            *[(n, action, f"k{n - 1}", "x") for action in "CD"],
        ]
    ]
    backlog = make_backlog(spark, [("k0", "old")], changes)
    assert backlog.rejected == [1, 3, 5]
    assert_same_rows(
        backlog.merged(), [("k0", "old"), ("k2", "new"), ("k4", "new"), ("k6", "new")]
    )


def test_versions_track_key_across_delete_and_reinsert(spark):
    changes = [
        (1, "C", "k", "b"),
        (2, "D", "k", "x"),
        (3, "A", "k", "c"),
        (4, "C", "k", "d"),
    ]
    versions_df = make_backlog(spark, [("k", "a")], changes).versions()
    assert_same_rows(
        versions_df.select(
            "version_no", "value", "began_by", "ended_by", "ending_action"
        ),
        [
            (1, "a", None, 1, "C"),
            (2, "b", 1, 2, "D"),
            (3, "c", 3, 4, "C"),
            (4, "d", 4, None, None),
        ],
    )


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("seed", range(6))
def test_single_pass_merge_matches_sequential_merge(spark, request, seed, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(seed)
    keys = [None, *map(str, range(25))]
    target_rows = [(rng.choice(keys[:15]), f"stored {i}") for i in range(20)]
    changes = [
        (rng.randint(1, 25), *map(rng.choice, ("AAACDDx", keys, [None, str(i)])))
        for i in range(400)
    ]
    expected, rejected_batches = merge_sequentially(target_rows, changes)
    backlog = make_backlog(spark, target_rows, changes)
    assert backlog.rejected == rejected_batches != []
    assert_same_rows(backlog.merged(), expected)
    assert_same_rows(
        backlog.versions().filter("ended_by IS NULL").select("key", "value"), expected
    )


def test_upsert_by_key_is_null_safe(spark):
    target_df = create_control_table(
        spark, [(None, "a"), ("k", "b"), ("k", "c"), ("m", "d")], TARGET_SCHEMA
    )
    source_df = create_control_table(
        spark, [(None, "new"), ("k", "gone"), ("n", "new")], TARGET_SCHEMA
    )
    merged_df = upsert_by_key(
        target_df, source_df, ["key"], deleted=col("value") == "gone"
    )
    assert_same_rows(merged_df, [(None, "new"), ("m", "d"), ("n", "new")])


def test_apply_change_files_is_idempotent_and_reports_rejections(
    spark, tmp_path, caplog
):
    table = VersionedTable(spark, str(tmp_path), RAW_SCHEMA)
    conflict = sale("1", record_status="C", _source_file="b")
    inserts = [sale("1", _source_file="a"), sale(None, _source_file="a")]
    changes_df = raw_rows(spark, *inserts, conflict, conflict)

    assert apply_change_files(table, changes_df, NOW) == MergeOutcome(
        applied=["a"], rejected=["b"]
    )
    assert "Rejected b" in caplog.text
    assert apply_change_files(table, changes_df, NOW) == MergeOutcome([], [])
    assert_same_rows(
        table.read().select("transaction_id", "_loaded_at"), [("1", NOW), (None, NOW)]
    )


def test_annual_file_is_reapplied_unless_skipped_as_redelivered(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), RAW_SCHEMA)
    original = [sale("1"), sale(None)]
    restaged = [sale("2"), sale(None)]
    loads = [
        (original, ["1", None]),
        (original, ["1", None]),
        (restaged, [*"12", None, None]),
    ]
    for rows, expected_ids in loads:
        load_annual_files(table, raw_rows(spark, *rows), NOW, skip_redelivered=True)
        assert_same_rows(table.read().select("transaction_id"), zip(expected_ids))
    load_annual_files(table, raw_rows(spark, *restaged), NOW)
    assert_same_rows(
        table.read().select("transaction_id"), zip([*"12", None, None, None])
    )


@pytest.mark.parametrize("large", [False, True])
def test_rewrites_only_files_with_updated_or_deleted_ids(
    spark, request, settings, tmp_path, large
):
    if large:
        request.getfixturevalue("as_if_large")
    table = VersionedTable(spark, str(tmp_path / "100% a+b"), RAW_SCHEMA)
    settings({"spark.sql.files.maxRecordsPerFile": "3"})
    table.replace(raw_rows(spark, *map(sale, "012" + "334" + "456")).coalesce(1))
    original_files = set(table.read().inputFiles())
    assert len(original_files) == 3

    def apply_and_count_retained_files(name, *changes):
        rows = [
            sale(key, record_status=status, _source_file=name)
            for status, key in changes
        ]
        apply_change_files(table, raw_rows(spark, *rows), NOW)
        return len(original_files & set(table.read().inputFiles()))

    assert apply_and_count_retained_files("additions", "A7", "A1", "C9") == 3
    assert apply_and_count_retained_files("rejected", "C1", "D1", "D3") == 3
    assert apply_and_count_retained_files("correction", "C4", "D5") == 1
    actual = sorted(
        row.transaction_id + row.record_status for row in table.read().collect()
    )
    assert actual == ["0A", "1A", "2A", "3A", "3A", "4C", "4C", "6A", "7A"]
    assert table.unused_folders() == []


def test_upsert_is_idempotent(spark, tmp_path, awkward_data):
    table = VersionedTable(spark, str(tmp_path), RAW_SCHEMA)
    table.replace(read_input(spark, awkward_data, "price_paid_raw"))
    changes_df = read_input(spark, awkward_data, "monthly_changes")
    upsert_changes(table, changes_df, NOW)
    first_result_df = table.read()
    upsert_changes(table, changes_df.union(changes_df), NOW)
    assert_same_rows(table.read(), first_result_df)


def test_refresh_facts_applies_each_file_once_and_rewrites_only_affected_partitions(
    spark,
):
    warehouse = create_empty_warehouse(spark)
    fact_table = warehouse.marts[models.FACT]
    inserts = [
        sale(None, _source_file="a"),
        sale("1", date_of_transfer="2018-05-01", _source_file="a"),
        sale("2", date_of_transfer="2018-05-01", _source_file="a"),
    ]
    updates = [
        sale("1", date_of_transfer="2019-05-01", record_status="C", _source_file="b"),
        sale("2", date_of_transfer="unknown", record_status="C", _source_file="b"),
    ]
    refresh_facts(fact_table, raw_rows(spark, *inserts), NOW)
    old_partitions = fact_table.partitions()
    assert refresh_facts(
        fact_table, raw_rows(spark, *inserts, *updates), NOW
    ).applied == ["b"]

    assert set(fact_table.partitions()) == {2019, 2025, None}
    assert fact_table.partitions()[2025] == old_partitions[2025]
    for facts_df in (fact_table.read(), warehouse.published_models()[models.FACT]):
        years_df = facts_df.select("transaction_id", "transaction_year")
        assert_same_rows(years_df, [(None, 2025), ("1", 2019), ("2", None)])


def test_refresh_properties_matches_full_rebuild(spark, tmp_path, awkward_data):
    raw_df = read_input(spark, awkward_data, "price_paid_raw")
    backlog = change_backlog(raw_df, read_input(spark, awkward_data, "monthly_changes"))
    dimension = VersionedTable(spark, str(tmp_path), DIM_PROPERTY_SCHEMA)
    dimension.replace(models.build_property_dimension(models.clean(raw_df)))
    refresh_properties(dimension, backlog)
    assert_same_rows(
        dimension.read(),
        models.build_property_dimension(models.clean(backlog.merged())),
    )
