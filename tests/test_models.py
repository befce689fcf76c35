import hashlib
from collections import Counter
from datetime import date

import pytest

from deedflow.plans.quality.rules import QUARANTINE_SCHEMA, validate_and_quarantine
from deedflow.plans.star.queries import preview_staging
from deedflow.plans.workspace import empty_table
from deedflow.warehouse import models
from deedflow.warehouse.data_tests import get_data_tests, run_data_tests
from tests.compare import expected_rows
from tests.made_up import raw_rows, sale


def clean_field_values(spark, field, values):
    raw_df = raw_rows(
        spark, *[sale(str(i), **{field: value}) for i, value in enumerate(values)]
    )
    return dict(zip(values, (row[field] for row in models.clean(raw_df).collect())))


def calendar(spark, *days):
    raw_df = raw_rows(spark, *[sale("1", date_of_transfer=day) for day in days])
    return models.build_date_dimension(models.clean(raw_df)).collect()


def test_prices_round_to_integers_half_away_from_zero(spark):
    expected = {
        "250000": 250000,
        " 12 ": 12,
        "12.5": 13,
        "-12.5": -13,
        "0.4": 0,
        "0.49999999999999999999999999999999999999999": 0,
        ".5": 1,
        "5.": 5,
        "+250e3": 250000,
        "25E-1": 3,
        "0" * 50 + "7": 7,
        "9" * 38: 10**38 - 1,
        "0e99": 0,
        "1e-999999999999": 0,
    }
    assert clean_field_values(spark, "price", list(expected)) == expected


def test_unparseable_prices_become_null(spark):
    # Synthetic prices, deliberately malformed for this test.
    values = [
        "",
        " ",
        None,
        "1,000",
        "£5",
        "abc",
        "\t5",
        "5\n",
        "5\xa0",
        "٥",
        "5d",
        "NaN",
        "1e",
    ]
    values += [
        "Infinity",
        "0x10",
        ".",
        "9" * 39,
        "9" * 38 + ".5",
        "1e38",
        "1e2147483647",
    ]
    assert clean_field_values(spark, "price", values) == dict.fromkeys(values)


def test_dates_require_iso_format_and_valid_time(spark):
    # The invalid dates are synthetic and deliberately malformed for this test.
    valid = [
        "2025-01-31",
        " 2025-01-31 00:00 ",
        "2025-01-31T23:59:59",
        "2025-01-31 10:00:00.123",
    ]
    invalid = [
        "2025",
        "2025-01",
        "2025-1-31",
        "2025-02-30",
        "31/01/2025",
        "2025-01-31 junk",
        None,
    ]
    invalid += [
        "2025-01-31 24:00",
        "2025-01-31 10:60",
        "2025-01-31T",
        "2025-01-31\n",
        "0000-01-01",
    ]
    expected = dict.fromkeys(valid, date(2025, 1, 31)) | dict.fromkeys(invalid)
    assert clean_field_values(spark, "date_of_transfer", valid + invalid) == expected


def test_blank_codes_stay_empty_but_blank_names_become_null(spark):
    values = [" Ab1 ", " ", "\ta"]
    assert list(clean_field_values(spark, "postcode", values).values()) == [
        "AB1",
        "",
        "\tA",
    ]
    assert list(clean_field_values(spark, "paon", [*values, "\t"]).values()) == [
        "Ab1",
        None,
        "\ta",
        "\t",
    ]


def test_property_dimension_uses_attributes_from_latest_sale(spark):
    latest_attrs = {
        "date_of_transfer": "2025-02-02",
        "street": "HIGH ST",
        "property_type": "s",
    }
    raw_df = raw_rows(
        spark, sale("2", postcode=" ab1 2cd ", paon=" 10 ", **latest_attrs), sale("3")
    )
    (row,) = models.build_property_dimension(models.clean(raw_df)).collect()
    assert (
        row.property_key
        == hashlib.md5(b"AB1 2CD-10-_dbt_utils_surrogate_key_null_").hexdigest()
    )
    assert (row.street, row.property_type_description) == ("HIGH ST", "Semi-Detached")


def test_weeks_are_iso_and_weekdays_start_on_sunday(spark):
    sunday, monday = calendar(spark, "2024-12-30", "2024-12-29")
    assert sunday[1:] == (2024, 4, 12, "Dec", 52, 29, 0, "Sun")
    assert monday[1:] == (2024, 4, 12, "Dec", 1, 30, 1, "Mon")


def test_date_dimension_is_capped_and_empty_without_valid_dates(spark):
    days = calendar(spark, "1995-01-01", "2060-01-01")
    assert (len(days), days[-1].date_day) == (20_000, date(2049, 10, 3))
    assert calendar(spark, None, "junk") == []


def test_preview_returns_ten_cleaned_rows(spark, awkward_data):
    preview_counts = Counter(map(tuple, preview_staging(spark, awkward_data).collect()))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(expected_rows(awkward_data, "stg_price_paid"))


def test_cleans_valid_rows_and_quarantines_invalid_rows_as_raw(spark):
    raw_df = raw_rows(
        spark, sale("1", price=" 5 ", old_new=None), sale(None, price="0", duration=" ")
    )
    valid_table = empty_table(spark, models.clean(raw_df).schema)
    quarantine_table = empty_table(spark, QUARANTINE_SCHEMA)
    validate_and_quarantine(
        raw_df, valid_table, quarantine_table, as_of=date(2025, 1, 30)
    )
    assert [row[:2] for row in valid_table.read().collect()] == [("1", 5)]
    assert [
        (row.price, row.failed_rules) for row in quarantine_table.read().collect()
    ] == [("0", "id_null,price_not_positive,bad_duration")]


def test_all_data_tests_pass_on_valid_rows(spark):
    star_models = models.build_star_models(
        raw_rows(spark, sale("1"), sale("2", property_type=None))
    )
    report = run_data_tests(star_models, as_of=date(2025, 1, 30))
    assert report.passed
    assert [row.passed for row in report.results.collect()] == [True] * 29


@pytest.mark.parametrize(
    "model, name, column, culprits",
    [
        (models.STAGING, "not_null", "price", ["unpriced"]),
        (models.STAGING, "unique", "transaction_id", ["twice", "twice"]),
        (models.STAGING, "accepted_values", "duration", ["blank code"]),
        (models.TRANSACTIONS, "positive", "price", ["free"]),
        (models.TRANSACTIONS, "not_future", "date_of_transfer", ["far ahead"]),
        (models.FACT, "relationships", "date_of_transfer", ["far ahead"]),
    ],
)
def test_each_data_test_type_returns_failing_rows(spark, model, name, column, culprits):
    raw_df = raw_rows(
        spark,
        *[sale(key) for key in ("twice", "twice", None, None)],
        sale("unpriced", price="n/a", date_of_transfer=None),
        sale("blank code", duration=" "),
        sale("free", price="0"),
        sale("far ahead", date_of_transfer="2225-01-30"),
    )
    checks = {(c.model, c.name, c.column): c for c in get_data_tests(date(2026, 1, 1))}
    failing_df = checks[model, name, column].failing_rows(
        models.build_star_models(raw_df)
    )
    assert [row.transaction_id for row in failing_df.collect()] == culprits
