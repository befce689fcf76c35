from uuid import uuid4

import pytest

from deedflow.cli import main
from deedflow.schemas import RAW_SCHEMA
from deedflow.sources.versioned import VersionedTable
from deedflow.warehouse.models import FACT
from deedflow.warehouse.restatement import restate_years
from tests.compare import assert_same_rows
from tests.made_up import NOW, raw_rows, sale, write_tables

OF_2024 = "annual/2024/pp-2024.csv"
OF_2025 = "annual/2025/pp-2025.csv"
OTHER = "monthly/a.csv"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), RAW_SCHEMA)


def make_raw_sales(spark, *sales):
    return raw_rows(
        spark, *[sale(key, date_of_transfer=d, _source_file=f) for key, d, f in sales]
    )


def test_restatement_replaces_rows_by_year_id_and_source_in_file_order(spark, table):
    retained = [
        (None, "2023-01-01", OTHER),
        ("MOVED", "2023-01-01", OTHER),
        ("1", "2025", OTHER),
    ]
    deleted = [
        ("2", "2025-05-01", OTHER),
        ("moved", "2023-01-01", OTHER),
        (None, None, OF_2025),
    ]
    inserted = [
        ("3", "2026-01-01", OF_2024),
        ("both", "2024-01-01", OF_2025),
        (None, "?", OF_2024),
    ]
    inserted += [("moved", "2025-01-01", OF_2025)] * 2 + [(None, None, OF_2025)]
    superseded = [("both", "2024-01-01", OF_2024), ("4", "2025-01-01", OF_2024)]
    ignored = [("1", "2023-01-01", "annual/2023/pp-2022.csv")]
    table.replace(make_raw_sales(spark, *retained, *deleted))
    annual_df = make_raw_sales(spark, *inserted, *superseded, *ignored)

    expected = [(*row, False) for row in retained] + [(*row, True) for row in inserted]
    for _ in range(2):
        assert restate_years(table, annual_df, NOW) == [OF_2024, OF_2025]
        columns = (
            "transaction_id",
            "date_of_transfer",
            "_source_file",
            "year(_loaded_at) = 2027",
        )
        assert_same_rows(table.read().selectExpr(*columns), expected)


def test_restatement_does_not_rewrite_unaffected_files(spark, table, as_if_large):
    table.append(make_raw_sales(spark, ("1", "2023-01-01", OTHER)))
    unaffected_files = set(table.read().inputFiles())
    table.append(
        make_raw_sales(spark, ("2", "2025-01-01", OTHER), ("3", "2022-01-01", OTHER))
    )
    restate_years(table, make_raw_sales(spark, ("3", "2025-01-01", OF_2025)), NOW)
    assert unaffected_files < set(table.read().inputFiles())
    assert_same_rows(table.read().select("transaction_id"), [("1",), ("3",)])


def test_restate_command_applies_corrections_and_rebuilds_marts(spark, tmp_path):
    prefix = f"test_{uuid4().hex}_"
    corrected = [sale("1", price="7")]
    data_dir = write_tables(
        tmp_path, price_paid_raw=[sale("1"), sale("2")], annual_rows=corrected
    )
    args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", prefix]
    assert (
        main(["setup", "--seed", data_dir, *args])
        == main(["restate", data_dir, *args])
        == 0
    )
    facts_df = spark.table(f"{prefix}mart.{FACT}")
    assert_same_rows(facts_df.select("transaction_id", "price"), [("1", 7)])
