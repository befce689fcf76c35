from datetime import date

import pytest

from deedflow.functions.cleaning import parse_date_sql
from deedflow.plans.quality.dates import FURTHER_FORMATS, FALLBACK_DATE_FORMATS
from deedflow.warehouse.models import clean
from tests.compare import assert_same_rows
from tests.made_up import raw_rows, sale

RECOVERABLE_DATES = {
    "03/04/2025": (date(2025, 4, 3), "dd/MM/yyyy", True),
    "04/04/2025": (date(2025, 4, 4), "dd/MM/yyyy", False),
    " 29/02/2024 23:59:59.5 ": (date(2024, 2, 29), "dd/MM/yyyy", False),
    "10/10/1582": (date(1582, 10, 10), "dd/MM/yyyy", False),
    "01/31/0001T00:00": (date(1, 1, 31), "MM/dd/yyyy", False),
    "07-sEp-2025": (date(2025, 9, 7), "dd-MMM-yyyy", False),
}
# Synthetic date strings that are deliberately invalid.
UNPARSEABLE_DATES = [
    "",
    "2025",
    "3/4/2025",
    "03/04/25",
    "29/02/2025",
    "01/01/0000",
    "03/04/2025 24:00",
]
UNPARSEABLE_DATES += [
    "03/04/2025 junk",
    "03/04/2025\n",
    "\t03/04/2025",
    "07-Sept-2025",
    "07-ANF-2025",
]


@pytest.fixture
def raw(spark):
    date_strings = [*RECOVERABLE_DATES, *UNPARSEABLE_DATES, "2025-01-30 00:00", None]
    return raw_rows(
        spark, *[sale(text, date_of_transfer=text) for text in date_strings]
    )


def test_date_recovery_uses_first_matching_format_or_returns_null(raw):
    expected = RECOVERABLE_DATES | dict.fromkeys(UNPARSEABLE_DATES, (None, None, False))
    result_df = FALLBACK_DATE_FORMATS(raw).drop("transaction_id", "_source_file")
    assert_same_rows(result_df, [(text, *parsed) for text, parsed in expected.items()])


def test_clean_uses_fallback_formats_only_when_provided(raw):
    def parse_dates(*formats):
        return clean(raw, formats).select("transaction_id", "date_of_transfer").dropna()

    default_rows = [("2025-01-30 00:00", date(2025, 1, 30))]
    recovered_rows = [
        (text, parsed) for text, (parsed, _, _) in RECOVERABLE_DATES.items()
    ]
    assert_same_rows(parse_dates(), default_rows)
    assert_same_rows(parse_dates(*FURTHER_FORMATS), default_rows + recovered_rows)


@pytest.mark.parametrize(
    "date_format", ["", "dd/MM", "dd/MM/yy", "dd/dd/yyyy", "dd'MM'yyyy"]
)
def test_incomplete_or_invalid_date_format_is_rejected(date_format):
    with pytest.raises(ValueError, match="separators"):
        parse_date_sql("day", date_format)
