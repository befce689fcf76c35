"""Tests for the physical plan properties needed to handle large and skewed inputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from deedflow.operators import joins
from deedflow.operators.joins import (
    as_of_join,
    lookup,
    prefilter_by_keys,
    materialize_history,
)
from deedflow.operators.medians import exact_medians
from deedflow.operators.merge import ChangeBacklog
from deedflow.operators.sequences import id_block
from deedflow.plans import AS_OF
from deedflow.plans.audit.queries import current_file_versions
from deedflow.plans.changes.outcomes import count_statuses
from deedflow.plans.directory import discover_queries
from deedflow.plans.ingest.files import find_malformed_lines
from deedflow.plans.market.prices import roll_up_by_geography
from deedflow.plans.market.queries import top_sales_per_town
from deedflow.plans.star.queries import (
    fact_property_transactions,
    int_property_transactions,
)
from deedflow.plans.workspace import read_sales
from deedflow.sources.csv_files import scan_csv
from deedflow.sources.landing import LandingFolder
from deedflow.sources.scratch import Scratch
from deedflow.sources.versioned import VersionedTable
from deedflow.warehouse.models import sale_facts
from tests.compare import assert_matches_sql


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def hot_rows(spark, settings):
    """Return a DataFrame with a third of its rows on one key, and lower AQE thresholds to match."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(30_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_against_aggregate_uses_skew_join(hot_rows, how):
    joined_df = lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"], how)
    assert "skew=true" in get_final_plan(joined_df)


def test_merge_distributes_duplicates_and_shuffles_only_affected_rows(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(300_000, numPartitions=16)
    target_df = df.selectExpr("if(id % 3 = 0, 0, id) AS key", "'old' AS value")
    batches_df = spark.range(12).toDF("batch")
    changes_df = batches_df.selectExpr(
        "batch", "0L AS key", "'C' AS action", "'new' AS value"
    )
    merged_df = ChangeBacklog(
        target_df, changes_df, key="key", batch="batch", action="action"
    ).merged()

    tasks_df = merged_df.select("value", spark_partition_id().alias("task"))
    counts = tasks_df.groupBy("value", "task").count().collect()
    updated_counts = [count for value, _, count in counts if value == "new"]
    assert sum(updated_counts) == 100_000 and max(updated_counts) < 25_000
    # The first 32 partitions hold the join output; rows that bypass the join are in later ones.
    assert (
        sum(count for value, task, count in counts if value == "old" and task < 32)
        < 1000
    )


def test_prefilter_applies_when_keys_exceed_broadcast_limit(spark, as_if_large):
    filtered_df = prefilter_by_keys(
        spark.range(200_000), spark.range(0, 200_000, 100), "id"
    )
    assert filtered_df.filter("id % 100 = 0").count() == 2000
    assert filtered_df.count() < 3000
    assert "hashpartitioning(id" not in get_final_plan(filtered_df)


def test_rewrite_reads_each_affected_file_once_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1500)
    df = spark.range(4000, numPartitions=4).selectExpr("id AS key", "'old' AS value")
    table = VersionedTable(spark, str(tmp_path), df.schema)
    table.replace(df)
    keys_df = spark.range(0, 3000, 100)
    changes_df = keys_df.selectExpr(
        "id AS key", "'new' AS value", "0 AS batch", "'C' AS action"
    )
    column_names = {"key": "key", "batch": "batch", "action": "action", "file": "file"}
    backlog = ChangeBacklog(table.read_with_files("file"), changes_df, **column_names)
    files, parts = backlog.rewrite(table.read_files)

    scanned_files = [
        file for part in parts for file in part.inputFiles() if tmp_path.name in file
    ]
    assert (
        len(files) == len(scanned_files) == len(set(scanned_files)) == 3
        and len(parts) == 2
    )
    assert "Exchange hashpartitioning" not in get_final_plan(parts[0])
    for part in parts:
        assert (
            get_final_plan(part).count("ReadSchema: struct<key:bigint,value:string>")
            == 1
        )
    table.replace_files(files, parts)
    assert dict(table.read().groupBy("value").count().collect()) == {
        "old": 3970,
        "new": 30,
    }


def test_as_of_join_does_not_shuffle_bucketed_history(spark, as_if_large):
    sales_df = spark.range(1000).selectExpr("id % 100 AS key", "id AS day")
    history = materialize_history(Scratch(spark), sales_df, ["key"])
    plan = get_final_plan(
        as_of_join(sales_df.filter("day > 995"), history, ["key"], "day", "prior")
    )
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning(_key_hash") == 1


def test_id_blocks_are_balanced_for_sparse_and_clustered_ids(spark):
    ids_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, id, id * 10000000000) AS id"
    )
    blocks_df = ids_df.groupBy(id_block(ids_df, "id")).agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    _, min_ids, max_ids, sizes = zip(*sorted(blocks_df.collect()))
    assert len(sizes) == 64 and max(sizes) < 2 * min(sizes)
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


def test_only_blocks_with_a_malformed_line_are_sorted(spark):
    text_expr = "if(id = 7000, 'cut off', repeat(',', 15)) AS line_text"
    lines_df = spark.range(20_000).selectExpr(
        "id * 100000 AS line_id", "1L AS delivery_id", text_expr
    )
    report_df = find_malformed_lines(lines_df)
    plan = get_final_plan(report_df)
    assert report_df.collect() == [(1, 7001, "cut off", 20_000, 1)]
    assert plan.index("Sort") < plan.index("Exchange") < plan.index("BroadcastHashJoin")


def test_staged_csv_scan_reads_source_once(spark, tmp_path):
    (tmp_path / "file.csv").write_text("," * 15 + "\n")
    df = scan_csv(LandingFolder(spark, str(tmp_path)), stage=Scratch(spark)).rows
    assert df.count() == 1 and "FileScan text" not in get_final_plan(df)


@pytest.mark.parametrize(
    "name",
    [
        "annual_merge",
        "annual_restatement",
        "monthly_merge",
        "monthly_upsert",
        "merge_rehearsal",
        "ignored_changes",
        "sale_version_history",
        "annual_drift",
        "incremental_fact_refresh",
        "incremental_dim_property",
        "quarantine_failing_rows",
        "quality_by_source_file",
        "quarterly_star_report",
        "unmatched_sales",
        "unmatched_null_profile",
        "price_rank_in_town",
        "price_outliers",
        "comparable_sales",
        "stream_prior_sale",
    ],
)
def test_salted_and_prefiltered_plans_match_reference_sql(
    spark, awkward_data, as_if_large, name
):
    assert_matches_sql(
        discover_queries()[name](spark, awkward_data), awkward_data, name
    )


def test_facts_are_built_without_a_shuffle_and_pruned_by_year(spark, small_data):
    assert "Exchange" not in get_final_plan(
        sale_facts(int_property_transactions(spark, small_data))
    )
    facts_2020_df = fact_property_transactions(spark, small_data).filter(
        "transaction_year = 2020"
    )
    assert "PartitionFilters: [isnotnull(transaction_year" in get_final_plan(
        facts_2020_df
    )


def test_medians_use_single_scan_with_column_pruning(spark, small_data):
    sales_df = read_sales(spark, small_data, AS_OF)
    plan = get_final_plan(
        exact_medians(sales_df, ["district", "transaction_year"], "price")
    )
    assert plan.count("FileScan") == 1
    assert (
        "ReadSchema: struct<price:string,date_of_transfer:string,district:string>"
        in plan
    )


@pytest.mark.parametrize("query", [top_sales_per_town, current_file_versions])
def test_window_group_limit_is_applied_before_shuffle(spark, small_data, query):
    plan_lines = get_final_plan(query(spark, small_data)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_status_sort_positions_are_consecutive_across_blocks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    changes_df = spark.range(3001).selectExpr(
        "'shifted.csv' AS _source_file",
        "if(id < 3000, lpad(string(id), 4, '0'), NULL) AS record_status",
    )
    positions = {
        row.record_status: row.sort_position
        for row in count_statuses(changes_df).collect()
    }
    assert positions == {f"{i:04}": i + 1 for i in range(3000)} | {None: 3001}


def test_rollup_counts_distinct_addresses_per_area_without_window(spark):
    sales_df = spark.range(600).selectExpr(
        "string(id % 3) AS county",
        "string(id % 30) AS district",
        "string(id % 300) AS town_city",
        *[f"string(NULL) AS {name}" for name in ("postcode", "paon", "saon")],
        "CAST(id + 1 AS DECIMAL(38, 0)) AS price",
    )
    rollup_df = roll_up_by_geography(sales_df)
    assert [row.property_count for row in rollup_df.collect()] == [1] * (
        1 + 3 + 30 + 300
    )
    window_lines = [
        line for line in get_final_plan(rollup_df).splitlines() if "Window" in line
    ]
    assert not any("postcode" in line for line in window_lines)
