import csv
import hashlib
import random

import pytest

from deedflow.functions.csv_records import is_well_formed
from deedflow.plans.ingest.files import save_deliveries
from deedflow.schemas import DELIVERY_LINE_SCHEMA
from deedflow.sources.csv_files import RejectedFilesError, scan_csv
from deedflow.sources.inputs import create_control_table
from deedflow.sources.landing import LandingFolder
from tests.compare import assert_same_rows
from tests.made_up import csv_line, sale

# Fragments used to generate synthetic edge-case field values.
FIELD_FRAGMENTS = [*'"", \t\r\\#\0aÉ\U0001f3e0\ufeff', "NULL"]


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "landing 100% a+b"
    path.mkdir()
    return path


def test_arbitrary_values_round_trip(spark, folder):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices(FIELD_FRAGMENTS, k=rng.randint(0, 4))) for _ in range(16)]
        for _ in range(3000)
    ]
    records = [["first"] * 16, ['"' * 50_000] * 16, *records]

    def encode_field(value):
        skip_quotes = '"' not in value and "," not in value and rng.random() < 0.5
        return value if skip_quotes else '"' + value.replace('"', '""') + '"'

    text = "".join(",".join(map(encode_field, record)) + "\n" for record in records)
    (folder / "a b+%20.csv").write_bytes(text.encode())
    df = scan_csv(LandingFolder(spark, str(folder))).rows_or_raise()
    expected = [
        [None if value in ("", "NULL") else value for value in record]
        for record in records
    ]
    assert_same_rows(df, [(*record, "a b+%20.csv") for record in expected])


def test_is_well_formed_matches_strict_csv_parser(spark):
    def is_valid_record(line):
        try:
            (fields,) = csv.reader([line], strict=True)
        except (csv.Error, ValueError):
            return False
        remaining = line + ","
        for value in fields:
            quoted = remaining.startswith('"') or '"' in value
            text = ('"' + value.replace('"', '""') + '"' if quoted else value) + ","
            if not remaining.startswith(text):
                return False
            remaining = remaining.removeprefix(text)
        return len(fields) == 16

    rng = random.Random(0)
    lines = [
        '"x",' * rng.randint(13, 15)
        + "".join(rng.choices('"",a ', k=rng.randint(0, 7)))
        for _ in range(3000)
    ]
    df = create_control_table(spark, [(line,) for line in ["", *lines]], "line STRING")
    results = df.select("line", is_well_formed(df.line)).collect()
    assert [
        line for line, is_valid in results if is_valid != is_valid_record(line)
    ] == []
    assert 300 < sum(is_valid for _, is_valid in results) < 2700


def test_malformed_or_missing_file_is_rejected_entirely(spark, folder, caplog):
    valid_line = csv_line(sale("1"))
    (folder / "good.csv").write_text(f"{valid_line}\n{valid_line}")
    (folder / "gap.csv").write_text(f"{valid_line}\n\n{valid_line}\n")
    (folder / "empty.csv").write_text("")
    paths = ["good.csv", "gap.csv", "empty.csv", "absent.csv", "good.csv"]
    scan = scan_csv(LandingFolder(spark, str(folder)), paths)

    assert scan.row_counts == {"good.csv": 2, "empty.csv": 0}
    assert scan.refused == {
        "gap.csv": "1 of 3 lines are malformed",
        "absent.csv": "file not found",
    }
    assert scan.rows.count() == 2
    assert "gap.csv" in caplog.text
    with pytest.raises(RejectedFilesError, match="gap.csv"):
        scan.rows_or_raise()


def test_reads_crlf_files_with_bom_when_configured(spark, folder):
    text = "".join(csv_line(sale(key)) + "\r\n" for key in "12")
    (folder / "windows.csv").write_bytes(text.encode("utf-8-sig"))
    landing = LandingFolder(spark, str(folder), line_end="\r\n", strip_mark=True)
    df = scan_csv(landing).rows_or_raise()
    assert_same_rows(
        df.select("transaction_id", "record_status"), [("1", "A"), ("2", "A")]
    )


def test_reads_multiline_records_across_splits_when_enabled(spark, folder, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    streets = [
        'THE "OLD" LONG AND WINDING LANE,\n' * (i % 7) + "END" for i in range(20)
    ]
    streets.append("\n" * 2500)
    records = [
        csv_line(sale(str(i), street=street)) for i, street in enumerate(streets)
    ]
    (folder / "whole.csv").write_text("\n".join(records))
    (folder / "stray.csv").write_text("\n".join(['"', *[csv_line(sale("1"))] * 9]))
    scan = scan_csv(LandingFolder(spark, str(folder), quoted_breaks=True))
    assert_same_rows(
        scan.rows.selectExpr("int(transaction_id)", "street"), enumerate(streets)
    )
    assert scan.refused == {"stray.csv": "1 of 10 lines are malformed"}


def test_lf_and_crlf_terminate_records_unless_quoted(spark, folder):
    def make_record(key, value, status="A"):
        return ",".join([key, value, *[""] * 13, status])

    files = {
        "mixed": [
            make_record("1", '"a\nb"') + "\r\n",
            make_record("2", '"a\r\n""\n"""') + "\n",
            make_record("3", "a\rb", "A\r") + "\r\n",
            make_record("4", '"\n"', '"\r\n"') + "\r\n",
        ],
        "unended": [make_record("5", "a") + "\r\n", make_record("6", "a") + "\r"],
        "unclosed": [make_record("7", "a", '"A') + "\n"],
        "long": [make_record("8", '"a\n",b') + "\n"],
        "inner quote": [make_record("9", 'a"\n"') + "\n"],
        "gap": [make_record("10", "a") + "\r\n\r\n"],
        "empty": [],
    }
    for name, records in files.items():
        (folder / f"{name}.csv").write_bytes("".join(records).encode())
    scan = scan_csv(
        LandingFolder(spark, str(folder), line_end=None, quoted_breaks=True)
    )
    expected = [
        ("1", "a\nb", "A"),
        ("2", 'a\r\n"\n"', "A"),
        ("3", "a\rb", "A\r"),
        ("4", "\n", "\r\n"),
        ("5", "a", "A"),
        ("6", "a", "A\r"),
    ]
    assert_same_rows(
        scan.rows.select("transaction_id", "price", "record_status"), expected
    )
    assert set(scan.refused) == {
        "unclosed.csv",
        "long.csv",
        "inner quote.csv",
        "gap.csv",
    }


def test_header_is_skipped_once_per_file_across_splits(spark, folder, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name in "ab":
        lines = ["not a record", *[csv_line(sale(f"{name}{i}")) for i in range(60)]]
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    df = scan_csv(LandingFolder(spark, str(folder)), skip_header=True).rows_or_raise()
    expected = [(f"{name}{i}",) for name in "ab" for i in range(60)]
    assert_same_rows(df.select("transaction_id"), expected)


def test_deliveries_sorted_across_partitions_are_saved_byte_for_byte(
    spark, folder, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "100",
        }
    )
    lines = [
        (n * 7 - 900, 1 if n % 10 else 2, f"é{n}" if n % 13 else "")
        for n in range(2000)
    ]
    unsorted_df = create_control_table(
        spark, random.Random(0).sample(lines, 2000), DELIVERY_LINE_SCHEMA
    )
    landing = LandingFolder(spark, str(folder))
    save_deliveries(landing, unsorted_df)

    manifest = []
    for delivery in (1, 2):
        content = "".join(
            text + "\n" for _, delivery_id, text in lines if delivery_id == delivery
        ).encode()
        path = f"deliveries/{delivery}.csv"
        assert (folder / path).read_bytes() == content
        checksum = hashlib.sha256(content).hexdigest()
        manifest.append((path, len(content), content.count(b"\n"), checksum))
    assert_same_rows(landing.manifest(), manifest)
