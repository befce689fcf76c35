"""Streaming queries over a data directory, restarted before each batch of input."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_seconds

from deedflow.functions.dates import to_zoned_timestamp
from deedflow.operators.joins import materialize_history
from deedflow.plans import AS_OF, RUN_TIME
from deedflow.plans.ingest.files import DELIVERY_FOLDER, delivery_paths
from deedflow.plans.workspace import (
    create_empty_landing,
    empty_table,
    table_from_input,
    warehouse_from_inputs,
)
from deedflow.schemas import (
    ADDRESS_COLUMNS,
    LOADED_AT,
    MONTHLY,
    RAW_SCHEMA,
    SALE_FIELDS,
    SOURCE_FILE,
)
from deedflow.sources.csv_files import LINE_SCHEMA
from deedflow.sources.inputs import create_control_table, read_input
from deedflow.sources.landing import Downloads
from deedflow.sources.scratch import Scratch
from deedflow.streaming import changes, loads
from deedflow.streaming.refresh import follow_archive
from deedflow.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    Replay,
    batch_by_file,
    batch_by_range,
)
from deedflow.streaming.sinks import append_batches, drain, to_parquet, upsert_into
from deedflow.warehouse.loads import Load
from deedflow.warehouse.marts import get_mart_sizes, rebuild_marts


def stream_change_merge(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Merge a stream of change files into the raw table and return the updated table."""
    raw_table = table_from_input(spark, data_dir, "price_paid_raw")
    replay = _replay_files(read_input(spark, data_dir, "monthly_changes"))
    replay.run(loads.merge_change_files(replay.stream, raw_table, now))
    return raw_table.read()


def stream_archive_merge(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Merge a stream of archived monthly downloads and return the updated raw table."""
    load = Load(
        warehouse_from_inputs(spark, data_dir), create_empty_landing(spark), now
    )
    checkpoint = Scratch(spark).location
    lines = read_input(spark, data_dir, "delivery_lines")
    deliveries = read_input(spark, data_dir, "file_deliveries").filter(
        col("file_type") == MONTHLY
    )
    batch_col = batch_by_range(
        unix_seconds(to_zoned_timestamp(col("fetched_at"))), deliveries
    )
    for batch_id in range(DEFAULT_NUM_BATCHES):
        load.land(deliveries.filter(batch_col == batch_id), lines)
        drain(spark, checkpoint, loads.merge_archive(load))
    load.merge()
    load.audit_merge()
    return load.warehouse.raw.read()


def stream_audited_refresh(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Stream the archive file by file, returning the audit row and mart sizes after each file."""
    warehouse = warehouse_from_inputs(spark, data_dir)
    rebuild_marts(warehouse, now)
    load = Load(warehouse, create_empty_landing(spark), now)
    deliveries = read_input(spark, data_dir, "file_deliveries").filter(
        col("file_type") == MONTHLY
    )
    load.land(deliveries, read_input(spark, data_dir, "delivery_lines"))
    sizes = []

    def record_mart_sizes(file: Row) -> None:
        sizes.append((file.audit_id, *get_mart_sizes(warehouse, file.s3_path)))

    follow_archive(load, after_file=record_mart_sizes)
    size_cols = (
        "audit_id",
        "fact_rows",
        "property_rows",
        "calendar_days",
        "file_facts",
    )
    sizes_df = create_control_table(
        spark, sizes, ", ".join(f"{name} BIGINT" for name in size_cols)
    )
    audit_cols = ("audit_id", "s3_path", "status", "row_count", "error_message")
    return load.registered_files().select(*audit_cols).join(sizes_df, "audit_id")


def stream_annual_merge(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Merge a stream of annual files into the raw table and return the inserted rows."""
    raw_table = table_from_input(spark, data_dir, "price_paid_raw")
    start_version = raw_table.current()
    replay = _replay_files(read_input(spark, data_dir, "annual_rows"))
    replay.run(loads.merge_annual_files(replay.stream, raw_table, now))
    return raw_table.read_appended_since(start_version)


def stream_audit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of status updates in arrival order and return the updated audit table."""
    audit_table = table_from_input(spark, data_dir, "file_audit")
    updates = read_input(spark, data_dir, "audit_updates")
    replay = Replay(
        updates, batch_by_range(col("update_id"), updates), Scratch(spark).location
    )
    replay.run(loads.track_audit(replay.stream, audit_table))
    return audit_table.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads as they land and return loaded, quarantined and null counts per file."""
    landing = create_empty_landing(spark)
    raw_table = empty_table(spark, RAW_SCHEMA)
    quarantine_table = empty_table(spark, LINE_SCHEMA)
    job = loads.ingest_files(landing, DELIVERY_FOLDER, raw_table, quarantine_table)
    with Scratch(spark) as scratch:
        downloads = Downloads.from_lines(
            read_input(spark, data_dir, "delivery_lines"), scratch
        )
        for batch_id in range(DEFAULT_NUM_BATCHES):
            downloads.land(
                landing,
                delivery_paths(downloads.delivery_ids()[batch_id::DEFAULT_NUM_BATCHES]),
            )
            drain(spark, scratch / "checkpoint", job)

    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in SALE_FIELDS)
    loaded_df = raw_table.read()
    quarantined_df = quarantine_table.read()
    return (
        loaded_df.selectExpr(
            SOURCE_FILE, "true AS loaded", f"{null_count_sql} AS nulls"
        )
        .unionByName(
            quarantined_df.selectExpr(SOURCE_FILE, "false AS loaded", "0 AS nulls")
        )
        .groupBy(SOURCE_FILE)
        .agg(
            count_if("loaded").alias("loaded_rows"),
            count_if(~col("loaded")).alias("quarantined_lines"),
            F.sum("nulls").alias("null_fields"),
        )
    )


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Upsert and return totals of newly published sales by month and district."""
    replay = _replay_changes(spark, data_dir)
    totals = changes.aggregate_monthly_totals(replay.stream, as_of)
    return _run_upsert_stream(replay, totals, "month_start", "district")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return counts of invalid change rows by load day."""
    replay = _replay_changes(spark, data_dir)
    return _run_upsert_stream(
        replay, changes.count_daily_violations(replay.stream), "load_day"
    )


def stream_distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change rows with exact duplicates removed."""
    replay = _replay_changes(spark, data_dir)
    return _run_append_stream(replay, changes.distinct_rows(replay.stream))


def stream_early_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return inserts paired with updates or deletes that followed within 90 days."""
    replay = _replay_changes(spark, data_dir)
    pairs = changes.early_corrections(replay.stream, salts=replay.state_partitions)
    return _run_append_stream(replay, pairs)


def stream_prior_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return inserts enriched with the property key and the property's previous sale."""
    replay = _replay_changes(spark, data_dir)
    raw_df = read_input(spark, data_dir, "price_paid_raw")
    with Scratch(spark) as scratch:
        history = materialize_history(
            scratch, changes.build_sale_history(raw_df), ADDRESS_COLUMNS
        )
        enrich = partial(changes.with_prior_sales, history=history)
        table = empty_table(spark, enrich(raw_df).schema)
        replay.run(append_batches(replay.stream, table, enrich))
    return table.read()


def _replay_files(df: DataFrame) -> Replay:
    return Replay(df, batch_by_file(df), Scratch(df.sparkSession).location)


def _replay_changes(spark: SparkSession, data_dir: str) -> Replay:
    changes_df = read_input(spark, data_dir, "monthly_changes")
    load_time = unix_seconds(to_zoned_timestamp(col(LOADED_AT)))
    return Replay(
        changes_df, batch_by_range(load_time, changes_df), Scratch(spark).location
    )


def _run_upsert_stream(replay: Replay, aggregates: DataFrame, *keys: str) -> DataFrame:
    table = empty_table(aggregates.sparkSession, aggregates.schema)
    replay.run(upsert_into(aggregates, table, keys))
    return table.read()


def _run_append_stream(replay: Replay, stream_df: DataFrame) -> DataFrame:
    output_dir = Scratch(stream_df.sparkSession)
    output_dir.create()
    replay.run(to_parquet(stream_df, output_dir.location))
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        output_dir.location
    )
