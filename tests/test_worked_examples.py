"""Tests for report queries on small synthetic inputs with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from deedflow.plans.directory import discover_queries
from deedflow.plans.expected import find_sql_files
from tests.compare import assert_same_rows, expected_rows
from tests.made_up import csv_line, sale, write_tables

START = datetime(2025, 1, 1)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that checks a query and its reference SQL, if any, against expected rows."""

    def assert_query_result(query_name, expected, **tables):
        data_dir = write_tables(tmp_path, **tables)
        assert_same_rows(discover_queries()[query_name](spark, data_dir), expected)
        if query_name in find_sql_files():
            assert_same_rows(expected_rows(data_dir, query_name), expected)

    return assert_query_result


def change(source_file, status, key, **overrides):
    return sale(key, record_status=status, _source_file=source_file, **overrides)


def make_audit_record(audit_id, status, source="A", file_type="MONTHLY"):
    file_fields = {
        "source_name": source,
        "file_type": file_type,
        "s3_path": f"file {audit_id}",
    }
    return {"audit_id": audit_id, "status": status, "updated_ts": START, **file_fields}


def update(update_id, audit_id, status, offset_seconds):
    timestamp = START + timedelta(seconds=offset_seconds)
    return {
        "update_id": update_id,
        "audit_id": audit_id,
        "status": status,
        "updated_ts": timestamp,
    }


def deliveries(*files):
    """Build input tables for monthly files (lists of lines) fetched an hour apart on one day."""
    delivery_rows = [
        {
            "delivery_id": i,
            "file_type": "MONTHLY",
            "fetched_at": datetime(2026, 3, 30, 8 + i),
        }
        for i in range(len(files))
    ]
    lines = [
        {"line_id": line_index << 40, "delivery_id": i, "line_text": line}
        for i, file_lines in enumerate(files)
        for line_index, line in enumerate(file_lines)
    ]
    return {"file_deliveries": delivery_rows, "delivery_lines": lines}


def test_merge_dry_run_counts_pairs_per_file_against_original_table(check):
    existing = [
        sale("1"),
        sale("2"),
        sale("2"),
        sale("3", record_status="C"),
        sale("4"),
        sale(None),
    ]
    actions = [
        ("A", "1"),
        ("A", "5"),
        ("A", "5"),
        ("A", None),
        ("C", "2"),
        ("C", "9"),
        ("D", "4"),
    ]
    changes = [change("a", *action) for action in (*actions, ("D", "4"), ("d", "1"))]
    changes += [change("b", "C", "3"), change("b", "D", "3"), change("b", "A", "5")]
    expected = [
        ("a", False, 6, 4, 3, 1, 2, 2, 8, 1, 2, 0),
        ("b", True, 6, 1, 1, 0, 1, 1, 6, 1, 1, 1),
    ]
    check("merge_rehearsal", expected, price_paid_raw=existing, monthly_changes=changes)


def test_drift_compares_distinct_rows_and_reports_missing_sales_only_for_file_year(
    check,
):
    existing = [
        sale("same"),
        sale("same"),
        sale("more"),
        sale("more", price="1"),
        sale("null"),
    ]
    existing += [
        sale("gone", date_of_transfer="2025-12-31"),
        sale("gone", date_of_transfer="x"),
    ]
    existing += [sale("later", date_of_transfer="2026-01-01"), sale(None)]
    staged = [sale("same", record_status="C"), sale("more"), sale("null", street=None)]
    staged += [sale("new"), sale("new"), sale(None, price="2")]
    findings = [
        ("more", "differs", 1, 2),
        ("null", "differs", 1, 1),
        ("new", "not_stored", 2, 0),
        ("gone", "missing_from_file", 0, 2),
    ]
    expected = [("annual/2025/pp-2025.csv", *finding) for finding in findings]
    check("annual_drift", expected, price_paid_raw=existing, annual_rows=staged)


def test_revisions_track_sales_across_months_and_omit_net_zero_changes(check):
    existing = [sale("1", price="100"), sale("2", price="50"), sale("3", price="none")]
    changes = [
        change("a", "C", "1", price="120", date_of_transfer="2025-02-01"),
        change("b", "D", "2"),
        change("b", "A", "4", price="50"),
        change("c", "C", "3"),
        change("c", "D", "3"),
        change("d", "C", "1", price="-5", date_of_transfer="soon"),
        change("d", "D", "3"),
    ]
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    expected = [
        ("a", january, -1, -100, 2, 50),
        ("a", february, 1, 120, 1, 120),
        ("d", january, -1, 0, 1, 50),
        ("d", february, -1, -120, 0, 0),
        ("d", None, 1, -5, 1, -5),
    ]
    check(
        "monthly_total_revisions",
        expected,
        price_paid_raw=existing,
        monthly_changes=changes,
    )


def test_nowcast_compounds_growth_factors_from_earlier_months(check):
    def make_changes(sale_date, load_month, count=1, status="A"):
        loaded_at = datetime(2026, load_month, 28)
        return [
            change("f", status, None, date_of_transfer=sale_date, _loaded_at=loaded_at)
        ] * count

    changes = make_changes("2026-01-28", 1, 2) + make_changes("2026-01-01", 2, 2)
    changes += (
        make_changes("2026-01-31", 3)
        + make_changes("2026-02-10", 2)
        + make_changes("2026-02-10", 3)
    )
    changes += make_changes("2026-03-01", 3, 3)
    ignored = make_changes("2025-12-31", 1) + make_changes("2026-03-29", 3)
    ignored += make_changes("2026-03-01", 3, status="a")
    # The growth factor is (4 + 2) / (2 + 1) = 2 in the first month and 5 / 4 in the second.
    expected = [
        (date(2026, 1, 1), 2, 5, 5.0),
        (date(2026, 2, 1), 1, 2, 2.5),
        (date(2026, 3, 1), 0, 3, 7.5),
    ]
    check("late_sales_nowcast", expected, monthly_changes=changes + ignored)


def test_audit_transitions_break_ties_by_id_and_allow_negative_durations(check):
    audit = [
        make_audit_record(1, "LANDED"),
        make_audit_record(2, "LANDED"),
        make_audit_record(3, "LOADED"),
    ]
    updates = [
        update(2, 1, "LOADED", 10),
        update(1, 1, "STAGED", 10),
        update(1, 1, "STAGED", 10),
    ]
    updates += [
        update(5, 2, "STAGED", -0.5),
        update(4, 2, "STAGED", 2),
        update(3, 2, "STAGED", 9),
    ]
    expected = [
        ("LANDED", "STAGED", 2, 2, 4.75, 10.0),
        ("STAGED", "LOADED", 1, 1, 0.0, 0.0),
        ("STAGED", "STAGED", 2, 1, 4.75, 7.0),
    ]
    unmatched = [update(6, 99, "FAILED", 1)]
    check(
        "audit_transition_times",
        expected,
        file_audit=audit,
        audit_updates=updates + unmatched,
    )


def test_unfinished_loads_are_numbered_per_feed_with_sparse_ids(check):
    large_id = 1 << 60
    audit = [
        make_audit_record(1, "FAILED"),
        make_audit_record(2, "FAILED"),
        make_audit_record(large_id, "LOADED"),
    ]
    audit += [
        make_audit_record(large_id + 1, "LOADED"),
        make_audit_record(3, "STAGED", file_type="ANNUAL"),
    ]
    audit += [make_audit_record(4, "LOADED", source="B")]
    updates = [
        update(1, 1, "FAILED", 1),
        update(1, 1, "FAILED", 1),
        update(2, 1, "FAILED", 2),
    ]
    updates += [
        update(3, 2, "FAILED", 5),
        update(4, 2, "LOADED", 5),
        update(5, large_id, "STAGED", 1),
    ]
    expected = [
        (1, "A", "MONTHLY", "file 1", "FAILED", 2, 1, 2),
        (large_id, "A", "MONTHLY", f"file {large_id}", "STAGED", 0, 2, 1),
        (3, "A", "ANNUAL", "file 3", "STAGED", 0, 1, 0),
    ]
    check("unfinished_loads", expected, file_audit=audit, audit_updates=updates)


def test_indexed_values_scale_with_median_and_break_ties_by_price_then_district(check):
    def make_sale(paon, day, price, district="EAST"):
        return sale(
            None, paon=paon, date_of_transfer=day, price=str(price), district=district
        )

    # The median price in EAST is 150 in 2020 and 450 in 2025.
    sales = [make_sale("1", "2020-05-01", 100), make_sale("1", "2020-05-01", 200)]
    sales += [
        make_sale("1", "2020-05-01", 200, "WEST"),
        make_sale("1", "2020-05-01", 200, None),
    ]
    sales += [make_sale("2", "2025-12-31", 400), make_sale("2", "2026-01-01", 9)]
    sales += [
        make_sale("3", "2020-01-01", 70, "WEST"),
        make_sale("3", "2024-01-01", 0, "WEST"),
    ]
    sales += [make_sale("4", "2026-01-01", 80), make_sale(None, "2025-01-01", 500)]
    expected = [
        ("AB1 2CD", "1", None, "EAST", date(2020, 5, 1), 200, 600.0),
        ("AB1 2CD", "2", None, "EAST", date(2025, 12, 31), 400, 400.0),
        ("AB1 2CD", "3", None, "WEST", date(2020, 1, 1), 70, None),
    ]
    check("indexed_property_values", expected, price_paid_raw=sales)


def test_quarterly_report_assigns_quarters_despite_mistyped_century(check):
    days = ["1925-01-30", "2024-12-31", "2025-01-01", "2025-03-31", "never"]
    quarters = [(1925, 1, 1), (2024, 4, 1), (2025, 1, 2), (None, None, 1)]
    expected = [
        (*quarter, "SHIRE", "Detached", count, 10 * count)
        for *quarter, count in quarters
    ]
    sales = [sale(day, date_of_transfer=day, price="10") for day in days]
    check("quarterly_star_report", expected, price_paid_raw=sales)


def test_large_prices_in_other_years_cause_no_overflow_or_precision_loss(check):
    large_price = 6 * 10**37
    cases = [
        (date(2016, 1, 1), large_price, 0, None, None),
        (date(2019, 1, 1), large_price, 0, None, None),
        (date(2020, 1, 1), 3, 1, 6e37, 5e-38),
        (date(2020, 1, 2), 12, 1, 3.0, 4.0),
    ]
    sales = [
        sale("1", date_of_transfer=str(day), price=str(price))
        for day, price, *_ in cases
    ]
    check(
        "comparable_sales",
        [("1", "ALTON", "D", *row) for row in cases],
        price_paid_raw=sales,
    )


@pytest.mark.parametrize("added_at", [datetime(1969, 12, 31, 12), datetime(1970, 1, 1)])
def test_streams_accept_load_times_at_or_before_epoch(check, added_at):
    corrected_at = added_at + timedelta(hours=12)
    addition = change("a", "A", "1", price="5", _loaded_at=added_at)
    correction = change("b", "C", "1", price="6", _loaded_at=corrected_at)
    changes = [addition, correction, addition]
    expected_distinct = [tuple(row.values()) for row in (addition, correction)]
    check("stream_distinct_changes", expected_distinct, monthly_changes=changes)
    expected_pairs = [("1", added_at, 5, "C", corrected_at, 6)] * 2
    check("stream_early_corrections", expected_pairs, monthly_changes=changes)


def test_all_readers_treat_leading_byte_order_mark_as_data(check):
    quoted, unquoted = csv_line(sale("1")), "," * 15
    tables = deliveries(
        ["\ufeff" + quoted, quoted],
        ["\ufeff" + unquoted, "\ufeff" + unquoted, unquoted],
    )
    ids = ["\ufeff", "\ufeff", None]
    expected = [
        (key, *[None] * 15, "deliveries/1.csv", datetime(2027, 1, 1)) for key in ids
    ]
    check("csv_scan", expected, **tables)
    check("csv_malformed_lines", [(0, 1, "\ufeff" + quoted, 2, 1)], **tables)
    expected_counts = [("deliveries/0.csv", 1, 1, 2), ("deliveries/1.csv", 3, 0, 46)]
    check("stream_csv_ingest", expected_counts, **tables)


def test_skipped_annual_files_are_compared_with_retained_version(check):
    def checksum(text):
        return sha256(text.encode()).hexdigest()

    # The three 2020 deliveries tie on fetched_at, so the lowest ID is kept. Delivery 3 is empty.
    year_by_delivery_id = {2: 2020, 1: 2020, 3: 2020, 4: 2021, 5: 2022}
    delivery_rows = [
        {
            "delivery_id": delivery_id,
            "file_type": "ANNUAL",
            "file_year": year,
            "fetched_at": START,
        }
        for delivery_id, year in year_by_delivery_id.items()
    ]
    lines = [{"line_id": i, "delivery_id": i, "line_text": "x"} for i in (1, 2, 4, 5)]
    registered_files = [
        (1, 2021, checksum("x\n")),
        (2, 2021, checksum("newer")),
        (3, 2022, None),
    ]
    audit = [
        make_audit_record(audit_id, "LOADED")
        | {"s3_path": f"annual/{year}/pp-{year}.csv", "file_checksum": digest}
        for audit_id, year, digest in registered_files
    ]
    expected = [
        (2, "annual/2020/pp-2020.csv", checksum("x\n"), checksum("x\n"), False),
        (3, "annual/2020/pp-2020.csv", checksum(""), checksum("x\n"), True),
        (4, "annual/2021/pp-2021.csv", checksum("x\n"), checksum("newer"), True),
        (5, "annual/2022/pp-2022.csv", checksum("x\n"), None, None),
    ]
    tables = {
        "file_deliveries": delivery_rows,
        "delivery_lines": lines,
        "file_audit": audit,
    }
    check("skipped_annual_versions", expected, **tables)
