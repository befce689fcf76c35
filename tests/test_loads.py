import hashlib
import os
import shutil
from datetime import date, datetime
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, length, raise_error

from deedflow.cli import main
from deedflow.operators.checks import ChecksFailed, Positive
from deedflow.plans.star.queries import data_dictionary, warehouse_setup
from deedflow.schemas import AUDIT_SCHEMA, RAW_SCHEMA
from deedflow.sources import landing
from deedflow.sources.file_bytes import measure_files
from deedflow.sources.inputs import create_control_table, read_input
from deedflow.sources.landing import LandingFolder
from deedflow.streaming.refresh import follow_archive
from deedflow.warehouse import loads, models
from deedflow.warehouse.arrivals import CURRENT_CHECKSUM_PATH, CURRENT_PATH
from deedflow.warehouse.catalog import LAYER_BY_TABLE, Warehouse
from deedflow.warehouse.data_tests import get_data_tests
from deedflow.warehouse.loads import Load, LoadReport
from deedflow.warehouse.marts import rebuild_marts, refresh_facts
from tests.compare import assert_same_rows
from tests.made_up import NOW, csv_line, make_deliveries, raw_rows, sale

ANNUAL_2025 = "annual/2025/pp-2025.csv"


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing `except Exception` handlers."""


@pytest.fixture
def start(spark, tmp_path):
    """Return a factory for load runs that share the test's folders but get a fresh catalog."""

    def create_run(required_tests=()):
        warehouse = Warehouse(
            spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex}_"
        )
        return Load(
            warehouse,
            LandingFolder(spark, str(tmp_path / "landing")),
            NOW,
            required_tests,
        )

    return create_run


def get_audit_statuses(load):
    return [
        row.status for row in load.warehouse.audit.read().orderBy("audit_id").collect()
    ]


def read_published_facts(load):
    return load.warehouse.published_models()[models.FACT].select(
        "transaction_id", "price"
    )


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_hashes_and_lands_downloads_in_single_pass(spark, start, tmp_path, monkeypatch):
    files_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            files_processed.add(len(batch))
            yield batch

    def measure_and_count(files_df):
        return measure_files(files_df.mapInArrow(count_rows, files_df.schema))

    monkeypatch.setattr(landing, "measure_files", measure_and_count)
    monkeypatch.setattr(
        landing, "copy_files", lambda copies: pytest.fail("a second pass")
    )
    load = start()
    load.land(
        *make_deliveries(
            spark, (2025, [sale("1")]), (None, [sale("2")]), (None, [sale("3")])
        )
    )

    files = load.registered_files().collect()
    assert files_processed.value == len(files) == 3
    for file in files:
        content = (tmp_path / "landing" / file.s3_path).read_bytes()
        assert hashlib.sha256(content).hexdigest() == file.file_checksum


def test_loads_annual_then_monthly_files_and_rerun_is_noop(spark, start, tmp_path):
    changes = [
        sale("1", price="1", record_status="A"),
        sale("2", price="2", record_status="C"),
        sale("3", record_status="D"),
        sale("4", price="4"),
    ]
    files = make_deliveries(
        spark,
        (2025, [sale("1"), sale("2"), sale("3")]),
        (None, changes),
        (2024, [sale("5"), "cut,off"]),
        (2024, [sale("5")]),
    )
    load = start()
    report = load.run(*files)

    content = "".join(csv_line(row) + "\n" for row in changes).encode()
    checksum = hashlib.sha256(content).hexdigest()
    file_name = f"20260102_pp-monthly-update-new-version_{checksum}.csv"
    archive_path = f"monthly/archive/2026/{file_name}"
    assert report.loaded == [ANNUAL_2025, archive_path]
    assert report.failed == {"annual/2024/pp-2024.csv": "1 of 2 lines are malformed"}
    assert_same_rows(read_published_facts(load), [("1", 250000), ("2", 2), ("4", 4)])
    assert get_audit_statuses(load) == ["LOADED", "LOADED", "FAILED"]
    file_metadata = (2, "LAND_REGISTRY", file_name, "MONTHLY", checksum, archive_path)
    assert_same_rows(
        load.warehouse.audit.read().filter("audit_id = 2"),
        [(*file_metadata, "LOADED", 4, None, NOW, NOW, NOW)],
    )
    for path in (archive_path, CURRENT_PATH):
        assert (tmp_path / "landing" / path).read_bytes() == content
    assert (tmp_path / "landing" / CURRENT_CHECKSUM_PATH).read_text() == checksum

    mtimes_before = get_file_mtimes(tmp_path)
    assert start().run(*files) == LoadReport([], {})
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_duplicate_download_stays_skipped_after_newer_content_lands(spark, start):
    deliveries_df, lines_df = make_deliveries(
        spark, *[(None, [sale(key)]) for key in "xxy"]
    )
    load = start()
    for delivery_id in (1, 2, 3):
        load.land(deliveries_df.filter(col("delivery_id") == delivery_id), lines_df)
    load.land(deliveries_df, lines_df)
    assert get_audit_statuses(load) == ["LANDED", "LANDED"]


@pytest.mark.parametrize(
    "owner, step",
    [
        ("audit", "append"),
        ("raw", "replace_files"),
        ("raw", "register"),
        ("audit", "register"),
        (models.FACT, "publish"),
    ],
)
def test_crash_recovery_merges_each_file_exactly_once(
    spark, start, monkeypatch, owner, step
):
    def simulate_crash(*args, **kwargs):
        raise SimulatedCrash

    files = make_deliveries(
        spark, (2025, [sale(None)]), (None, [sale(None, price="7")])
    )
    crashed_load = start()
    table = crashed_load.warehouse.marts.get(owner) or getattr(
        crashed_load.warehouse, owner
    )
    monkeypatch.setattr(table, step, simulate_crash)
    with pytest.raises(SimulatedCrash):
        crashed_load.run(*files)

    resumed_load = start()
    resumed_load.run(*files)
    assert get_audit_statuses(resumed_load) == ["LOADED", "LOADED"]
    assert_same_rows(read_published_facts(resumed_load), [(None, 250000), (None, 7)])


def test_failed_build_preserves_marts_and_can_be_retried(spark, start, monkeypatch):
    files = make_deliveries(spark, (2024, [sale("1")]), (2025, [sale(None, paon="11")]))
    load = start()
    assert load.refresh_annual(*files, year=2024).loaded == ["annual/2024/pp-2024.csv"]

    sale_facts = models.sale_facts
    with monkeypatch.context() as patch:
        error_col = raise_error("no space left").cast("string")
        patch.setattr(
            models,
            "sale_facts",
            lambda df: sale_facts(df).withColumn("property_key", error_col),
        )
        with pytest.raises(Exception, match="no space left"):
            load.refresh_annual(*files)
    assert get_audit_statuses(load) == ["LOADED", "FAILED"]
    assert [table.read().count() for table in load.warehouse.marts.values()] == [
        1,
        1,
        1,
    ]

    assert load.retry([2]) == LoadReport([ANNUAL_2025], {})
    assert_same_rows(read_published_facts(load), [("1", 250000), (None, 250000)])
    audit_row = load.warehouse.audit.read().filter("audit_id = 2").first()
    assert "no space left" in audit_row.error_message


def test_failed_merge_is_audited_reraised_and_can_be_retried(spark, start, monkeypatch):
    def raise_storage_error(*args, **kwargs):
        raise OSError("storage unreachable")

    load = start()
    with monkeypatch.context() as patch:
        patch.setattr(loads, "scan_csv", raise_storage_error)
        with pytest.raises(OSError):
            load.run(*make_deliveries(spark, (2025, [sale("1")])))
    assert (
        load.warehouse.audit.read().first().error_message
        == "OSError: storage unreachable"
    )
    assert get_audit_statuses(load) == ["FAILED"]
    assert load.retry([1]).loaded == [ANNUAL_2025]


def test_views_reflect_raw_table_across_backup_truncate_and_restore(spark, start):
    warehouse = start().warehouse

    def get_years():
        view = warehouse.qualified(models.TRANSACTIONS)
        return sorted(row.transaction_year for row in spark.table(view).collect())

    assert get_years() == []
    warehouse.raw.append(raw_rows(spark, sale("1")))
    warehouse.raw.append(raw_rows(spark, sale("2", date_of_transfer="2019-01-01")))
    assert get_years() == [2019, 2025]
    warehouse.back_up("before reset")
    columns = warehouse.describe().collect()
    warehouse.truncate()
    assert (get_years(), warehouse.describe().collect()) == ([], columns)
    with pytest.raises(FileNotFoundError):
        warehouse.restore("mistyped")
    warehouse.restore("before reset")
    assert get_years() == [2019, 2025]


def test_deleting_unused_folders_preserves_tables_and_backups(spark, start):
    warehouse = start().warehouse
    for key in ("dropped", "backed up", "current"):
        warehouse.raw.replace(raw_rows(spark, sale(key)))
        rebuild_marts(warehouse, NOW)
        if key == "backed up":
            warehouse.back_up("kept")
    later_sale = sale("later", date_of_transfer="2026-01-01")
    refresh_facts(warehouse.marts[models.FACT], raw_rows(spark, later_sale), NOW)

    unused_folders = warehouse.unused_folders()
    assert len(unused_folders) == 4
    for folder in unused_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    assert_same_rows(
        read_published_facts(start()), [("current", 250000), ("later", 250000)]
    )
    warehouse.restore("kept")
    assert_same_rows(read_published_facts(start()), [("backed up", 250000)])


def test_setup_describes_every_column_and_seeds_only_once(spark, start, awkward_data):
    raw_df = read_input(spark, awkward_data, "price_paid_raw")
    audit_df = read_input(spark, awkward_data, "file_audit")
    tables = [
        ("RAW", "price_paid_raw", RAW_SCHEMA, raw_df.count()),
        ("CONTROL", "file_audit", AUDIT_SCHEMA, audit_df.count()),
    ]
    expected = [
        (
            layer,
            name,
            position,
            column.name,
            column.dataType.simpleString(),
            True,
            row_count,
        )
        for layer, name, schema, row_count in tables
        for position, column in enumerate(schema, start=1)
    ]
    columns_df = warehouse_setup(spark, awkward_data)
    assert_same_rows(columns_df.withColumn("comment", length("comment") > 0), expected)

    start().warehouse.seed(raw_df, audit_df)
    reopened_warehouse = start().warehouse
    reopened_warehouse.seed(raw_df.limit(1), audit_df.limit(1))
    assert_same_rows(reopened_warehouse.raw.read(), raw_df)


def test_rebuild_preserves_table_view_and_column_descriptions(spark, awkward_data):
    columns = data_dictionary(spark, awkward_data).collect()
    tables = {
        (row.layer, row.table_name, row.kind, row.table_description) for row in columns
    }
    types = {(row.table_name, row.column_name): row.data_type for row in columns}
    views = {name for _, name, kind, _ in tables if kind == "view"}
    assert len(columns) == len(types) == 105 and all(all(row) for row in columns)
    assert len(tables) == len({description for *_, description in tables}) == 7
    assert views == {models.STAGING, models.TRANSACTIONS}
    assert (
        types[models.STAGING, "price"] == types[models.FACT, "price"] == "decimal(38,0)"
    )


def test_does_not_overwrite_managed_table_with_same_name(spark, tmp_path):
    prefix = f"test_{uuid4().hex}_"
    spark.sql(f"CREATE DATABASE {prefix}mart")
    spark.range(3).write.saveAsTable(f"{prefix}mart.{models.FACT}")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, str(tmp_path), prefix)
    assert spark.table(f"{prefix}mart.{models.FACT}").count() == 3


def test_cli_loads_file_only_if_it_differs_from_current_version(
    spark, tmp_path, capsys
):
    cli_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--prefix",
        f"test_{uuid4().hex}_",
    ]
    download = tmp_path / "download.csv"

    def load_file(line, *options):
        download.write_text(line + "\n")
        landing_args = ["--landing", str(tmp_path / "landing")]
        exit_code = main(
            ["load-file", str(download), *cli_args, *landing_args, *options]
        )
        return exit_code, capsys.readouterr().out.split()[0]

    valid_line = csv_line(sale("1"))
    assert load_file(valid_line, "--now", "2026-06-01T12:00+02:00") == (0, "LOADED")
    assert load_file(valid_line) == (0, "No")
    assert load_file("not a record") == (1, "FAILED")
    assert load_file(valid_line) == (0, "LOADED")
    loaded_at_df = spark.table(f"{cli_args[-1]}raw.price_paid_raw").select("_loaded_at")
    assert_same_rows(loaded_at_df, [(datetime(2026, 6, 1, 10),)])
    assert main(["test", *cli_args]) == 0
    assert main(["test", *cli_args, "--as-of", "2020-01-01"]) == 1


def test_cli_follow_changes_ingests_staged_files(spark, tmp_path):
    prefix = f"test_{uuid4().hex}_"
    inbox = tmp_path / "inbox"
    command = [
        "follow",
        "changes",
        str(inbox),
        "--warehouse",
        str(tmp_path),
        "--prefix",
        prefix,
    ]
    for name, status in (("a", "A"), ("b", "C")):
        rows = [
            sale(key, record_status=status, _source_file=name) for key in ("1", None)
        ]
        raw_rows(spark, *rows).write.parquet(str(inbox / name))
        assert main(command) == main(command) == 0
    raw_df = spark.table(f"{prefix}raw.price_paid_raw")
    assert_same_rows(
        raw_df.select("transaction_id", "_source_file"), [("1", "b"), (None, "a")]
    )

    conflict = sale("1", record_status="C", _source_file="c")
    raw_rows(spark, conflict, conflict).write.parquet(str(inbox / "c"))
    assert main(command) == 1
    audit_df = spark.table(f"{prefix}control.file_audit").select(
        "s3_path", "status", "row_count"
    )
    assert_same_rows(
        audit_df, [("a", "LOADED", 2), ("b", "LOADED", 2), ("c", "FAILED", None)]
    )
    assert spark.table(f"{prefix}mart.{models.FACT}").count() == 2


def test_cli_detects_crlf_line_endings_and_reloads_landed_file(spark, tmp_path):
    prefix = f"test_{uuid4().hex}_"
    download = tmp_path / "download.csv"
    cli_args = [
        "--warehouse",
        str(tmp_path),
        "--prefix",
        prefix,
        "--landing",
        str(tmp_path / "in"),
    ]
    line = csv_line(sale(None, date_of_transfer="30/01/2025")).replace('"', "")
    download.write_bytes(f"{line}\r\n".encode())
    assert main(["load-file", str(download), *cli_args]) == 0
    (file_name,) = (
        spark.table(f"{prefix}control.file_audit").select("file_name").first()
    )
    assert (
        main(["reload", "--name", file_name, "--date-format", "dd/MM/yyyy", *cli_args])
        == 0
    )
    facts_df = spark.table(f"{prefix}mart.{models.FACT}").select(
        "record_status", "date_of_transfer"
    )
    assert_same_rows(facts_df, [("A", date(2025, 1, 30))] * 2)


def test_cli_follow_archive_audits_builds_and_replays_after_restore(spark, tmp_path):
    prefix = f"test_{uuid4().hex}_"
    archive_dir = tmp_path / "landing/monthly/archive/2026"
    cli_args = [
        "--warehouse",
        str(tmp_path),
        "--prefix",
        prefix,
        "--now",
        NOW.isoformat(),
    ]
    command = ["follow", "archive", str(tmp_path / "landing"), *cli_args]
    archive_dir.mkdir(parents=True)
    lines = [
        csv_line(sale("1")),
        "not a record",
        csv_line(sale("1", record_status="C", price="7")),
    ]
    for mtime_offset, (name, line) in enumerate(zip("zyx", lines)):
        (archive_dir / f"20260330_{name}.csv").write_text(line + "\n")
        os.utime(
            archive_dir / f"20260330_{name}.csv", (0, 1_800_000_000 + mtime_offset)
        )

    def collect_tables():
        names = ("control.file_audit", "raw.price_paid_raw", f"mart.{models.FACT}")
        return [sorted(spark.table(prefix + name).collect()) for name in names]

    main(["back-up", "empty", *cli_args])
    assert (main(command), main(command)) == (1, 0)
    audit_rows, _, fact_rows = snapshot = collect_tables()
    assert [(row.file_name[9], row.status) for row in audit_rows] == [
        ("z", "LOADED"),
        ("y", "FAILED"),
        ("x", "LOADED"),
    ]
    assert [row.price for row in fact_rows] == [7]
    main(["restore", "empty", *cli_args])
    assert collect_tables() == [[], [], []]
    assert main(command) == 1 and collect_tables() == snapshot


def test_cli_follow_archive_with_together_flag_builds_marts_once(spark, tmp_path):
    prefix = f"test_{uuid4().hex}_"
    archive_dir = tmp_path / "landing/monthly/archive/2026"
    archive_dir.mkdir(parents=True)
    for day, status in enumerate("AC", start=1):
        line = csv_line(sale("1", record_status=status, price=str(day)))
        (archive_dir / f"2026030{day}_changes.csv").write_text(line + "\n")
    cli_args = ["--warehouse", str(tmp_path), "--prefix", prefix]
    assert (
        main(["follow", "archive", str(tmp_path / "landing"), "--together", *cli_args])
        == 0
    )
    fact_table = Warehouse(spark, str(tmp_path), prefix).marts[models.FACT]
    assert (fact_table.current().number, fact_table.read().first().price) == (1, 2)


def test_marts_roll_back_if_last_publish_fails(spark, start, monkeypatch):
    def raise_catalog_error(folder, **kwargs):
        raise OSError("catalog unreachable")

    warehouse = start().warehouse
    warehouse.raw.replace(raw_rows(spark, sale("1")))
    monkeypatch.setattr(warehouse.marts[models.FACT], "publish", raise_catalog_error)
    with pytest.raises(OSError):
        rebuild_marts(warehouse, NOW)
    assert all(
        spark.table(warehouse.qualified(name)).isEmpty() for name in warehouse.marts
    )
    assert all(
        spark.catalog.getTable(warehouse.qualified(name)).description
        for name in LAYER_BY_TABLE
    )


def test_required_tests_block_publishing_until_data_is_corrected(spark, start):
    deliveries_df, lines_df = make_deliveries(
        spark,
        (2025, [sale("1"), sale("2", price="0")]),
        (None, [sale("2", price="2", record_status="C")]),
    )
    load = start(get_data_tests(NOW.date()))
    with pytest.raises(
        ChecksFailed, match=r"^positive\(int_property_transactions.price\)$"
    ):
        load.refresh_annual(deliveries_df, lines_df)
    assert get_audit_statuses(load) == ["FAILED"]
    assert read_published_facts(load).isEmpty()

    load.refresh_monthly(deliveries_df, lines_df)
    assert_same_rows(read_published_facts(load), [("1", 250000), ("2", 2)])
    assert load.retry([1]) == LoadReport([ANNUAL_2025], {})
    assert get_audit_statuses(load) == ["LOADED", "LOADED"]
    assert_same_rows(read_published_facts(load), [("1", 250000), ("2", 2)])


def test_reload_overwrites_newer_changes_and_reuses_audit_row(spark, start):
    older = [sale("1", price="2", record_status="C"), sale(None, price="5")]
    newer = [sale("1", price="3", record_status="C"), sale("2", record_status="D")]
    load = start()
    files = make_deliveries(
        spark, (2025, [sale("1"), sale("2")]), (None, older), (None, newer)
    )
    archive_path = load.run(*files).loaded[1]

    assert load.reload_year(2024) == LoadReport(
        [], {"annual/2024/pp-2024.csv": "file not found"}
    )
    assert load.reload_named(archive_path.rpartition("/")[2]) == LoadReport(
        [archive_path], {}
    )
    assert load.reload_year(2025) == LoadReport([ANNUAL_2025], {})
    assert_same_rows(
        read_published_facts(load), [("1", 2), ("2", 250000), (None, 5), (None, 5)]
    )
    assert get_audit_statuses(load) == ["LOADED"] * 3


def test_retry_merges_failed_reload_of_file_with_seeded_audit_row(
    spark, start, tmp_path
):
    load = start()
    path = tmp_path / "landing" / ANNUAL_2025
    file_metadata = (7, "LAND_REGISTRY", path.name, "ANNUAL", None, ANNUAL_2025)
    audit_df = create_control_table(
        spark, [(*file_metadata, "LOADED", 1, None, NOW, NOW, NOW)], AUDIT_SCHEMA
    )
    load.warehouse.audit.replace(audit_df)
    path.parent.mkdir(parents=True)
    path.write_text("not a record\n")
    assert load.reload_year(2025).failed == {ANNUAL_2025: "1 of 1 lines are malformed"}
    assert get_audit_statuses(load) == ["FAILED"]

    path.write_text(csv_line(sale("1")) + "\n")
    assert load.retry([7]) == LoadReport([ANNUAL_2025], {})
    assert_same_rows(read_published_facts(load), [("1", 250000)])


def test_follow_archive_publishes_per_file_and_continues_after_failures(spark, start):
    changes = (("A", "1"), ("C", "0"), ("C", "3"))
    files = [
        (None, [sale("1", record_status=status, price=price)])
        for status, price in changes
    ]
    load, published_prices = start(), []
    load.land(*make_deliveries(spark, *files))

    def interrupt_stream(file):
        raise OSError("stopped")

    with pytest.raises(Exception, match="stopped"):
        follow_archive(load, interrupt_stream)
    assert get_audit_statuses(load) == ["LOADED", "LANDED", "LANDED"]

    load = start([Positive(models.TRANSACTIONS, "price")])
    report = follow_archive(
        load,
        lambda file: published_prices.append(read_published_facts(load).first().price),
    )
    assert (published_prices, len(report.loaded), len(report.failed)) == ([1, 3], 1, 1)
    assert get_audit_statuses(load) == ["LOADED", "FAILED", "LOADED"]

    tables = (load.warehouse.raw, load.warehouse.audit, *load.warehouse.marts.values())
    versions = [table.current() for table in tables]
    assert follow_archive(load) == LoadReport([], {})
    assert [table.current() for table in tables] == versions
