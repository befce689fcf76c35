"""Tests that streaming results are unaffected by micro-batch boundaries and batch redelivery."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from deedflow.plans import AS_OF
from deedflow.plans.workspace import empty_table, table_from_input
from deedflow.schemas import RAW_SCHEMA
from deedflow.sources.inputs import read_input
from deedflow.streaming import changes, loads, replay
from deedflow.streaming.replay import Replay, batch_by_file
from deedflow.streaming.sinks import (
    append_batches,
    drain,
    state_partitions,
    to_parquet,
    upsert_into,
)
from tests.compare import assert_matches_sql
from tests.made_up import NOW, raw_rows, sale

RANDOM_SPLIT_EXPR = "pmod(xxhash64(monotonically_increasing_id()), 2)"
# Batch by load time, splitting the 8 March file so that duplicates span both batches.
MID_FILE_SPLIT_EXPR = f"if(date(_loaded_at) = '2026-03-08', {RANDOM_SPLIT_EXPR}, int(_loaded_at > '2026-03-08'))"


@pytest.fixture
def redelivering(spark, awkward_data, tmp_path, monkeypatch):
    """Return a factory for replays that run every batch twice.

    This simulates a crash between the sink write and the checkpoint commit.
    """

    def drain_and_redeliver(spark, checkpoint, *jobs, settings):
        drain(spark, checkpoint, *jobs, settings=settings)
        commits_dir = Path(checkpoint, "0", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
        drain(spark, checkpoint, *jobs, settings=settings)

    def create_replay(table_name, batch_expr=None):
        df = read_input(spark, awkward_data, table_name)
        return Replay(
            df, expr(batch_expr) if batch_expr else batch_by_file(df, 2), str(tmp_path)
        )

    monkeypatch.setattr(replay, "drain", drain_and_redeliver)
    return create_replay


@pytest.mark.parametrize(
    "job, source, expected",
    [
        (loads.merge_change_files, "monthly_changes", "monthly_merge"),
        (loads.merge_annual_files, "annual_rows", "annual_merge"),
    ],
)
def test_merges_apply_each_file_exactly_once(
    spark, awkward_data, redelivering, job, source, expected
):
    raw_table = table_from_input(spark, awkward_data, "price_paid_raw")
    feed = redelivering(source)
    feed.run(job(feed.stream, raw_table, NOW))
    assert_matches_sql(raw_table.read(), awkward_data, expected)


def test_audit_handles_out_of_order_updates(spark, awkward_data, redelivering):
    audit_table = table_from_input(spark, awkward_data, "file_audit")
    feed = redelivering("audit_updates", RANDOM_SPLIT_EXPR)
    feed.run(loads.track_audit(feed.stream, audit_table))
    assert_matches_sql(audit_table.read(), awkward_data, "audit_apply_updates")


def test_totals_count_each_row_once(spark, awkward_data, redelivering):
    feed = redelivering("monthly_changes", RANDOM_SPLIT_EXPR)
    totals_df = changes.aggregate_monthly_totals(feed.stream, AS_OF)
    table = empty_table(spark, totals_df.schema)
    feed.run(upsert_into(totals_df, table, ["month_start", "district"]))
    assert_matches_sql(table.read(), awkward_data, "stream_monthly_totals")


def test_enriched_rows_are_appended_once(spark, awkward_data, redelivering):
    raw_df = read_input(spark, awkward_data, "price_paid_raw")
    enrich = partial(
        changes.with_prior_sales, history=changes.build_sale_history(raw_df)
    )
    table = empty_table(spark, enrich(raw_df).schema)
    feed = redelivering("monthly_changes", RANDOM_SPLIT_EXPR)
    feed.run(append_batches(feed.stream, table, enrich))
    assert_matches_sql(table.read(), awkward_data, "stream_prior_sale")
    assert None not in table.current().notes["last_batch"]


@pytest.mark.parametrize(
    "transform, expected",
    [
        (changes.distinct_rows, "stream_distinct_changes"),
        (changes.early_corrections, "stream_early_corrections"),
    ],
)
def test_state_is_restored_after_mid_file_restart(
    spark, awkward_data, redelivering, tmp_path, transform, expected
):
    feed = redelivering("monthly_changes", MID_FILE_SPLIT_EXPR)
    output_path = str(tmp_path / "output")
    feed.run(to_parquet(transform(feed.stream), output_path))
    assert_matches_sql(spark.read.parquet(output_path), awkward_data, expected)


def test_small_replay_limits_state_partitions_to_default_parallelism(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "2000"})
    feed = Replay(spark.range(6), lit(0), str(tmp_path))
    feed.run(to_parquet(feed.stream.distinct(), str(tmp_path / "output")))
    partitions = list(tmp_path.glob("checkpoint/0/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_checkpoint_preserves_state_partition_count(spark, tmp_path):
    assert [state_partitions(spark, str(tmp_path), count) for count in (3, 5)] == [3, 3]


def test_late_rows_dropped_by_watermark_are_reported(spark, tmp_path, caplog):
    input_dir = str(tmp_path / "inbox")
    late_counts = []
    for day in (20, 21, 1):
        raw_rows(spark, sale("1", _loaded_at=NOW.replace(day=day))).write.parquet(
            input_dir, "append"
        )
        deduped_df = changes.distinct_rows(
            spark.readStream.schema(RAW_SCHEMA).parquet(input_dir)
        )
        job = to_parquet(deduped_df, str(tmp_path / "output"))
        conf = {"spark.sql.shuffle.partitions": "1"}
        late_counts.append(
            drain(spark, str(tmp_path / "checkpoint"), job, settings=conf)
        )
    assert late_counts == [0, 0, 1] and "dropped 1 late rows" in caplog.text


def test_replay_resumes_from_failed_batch(spark, tmp_path):
    processed_batches = []

    def record_batch(batch_df, batch_id, fail_at=None):
        if batch_id == fail_at:
            raise OSError("sink unreachable")
        processed_batches.append(sorted(row.id for row in batch_df.collect()))

    def run_replay(sink):
        feed = Replay(spark.range(6), expr("id DIV 2"), str(tmp_path))
        feed.run(feed.stream.writeStream.foreachBatch(sink))

    with pytest.raises(Exception, match="sink unreachable"):
        run_replay(partial(record_batch, fail_at=1))
    run_replay(record_batch)
    assert processed_batches == [[0, 1], [2, 3], [4, 5]]
