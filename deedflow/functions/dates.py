"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayname,
    dayofmonth,
    dayofweek,
    lit,
    make_date,
    month,
    monthname,
    quarter,
    timestamp_seconds,
    weekofyear,
    year,
)


def utc_now() -> datetime:
    """Return the current time as naive UTC. Read once per run so that its rows share a timestamp."""
    return to_naive_utc(datetime.now(UTC))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt if dt.tzinfo is None else dt.astimezone(UTC).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC `timestamp_ntz` literal."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two `timestamp_ntz` columns in fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def to_zoned_timestamp(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the timezone-aware timestamp that watermarks require."""
    return timestamp_seconds(
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)
    )


def month_index(date_col: Column | str) -> Column:
    """Return months since January of year 0. Differences count calendar months, ignoring days."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(index_col: Column | str) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return add_months(make_date(lit(0), lit(1), lit(1)), index_col)


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return a date's calendar attributes. Weeks follow ISO 8601; `day_of_week` is 0 for Sunday."""
    return {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": monthname(date_col),
        "week": weekofyear(date_col),
        "day": dayofmonth(date_col),
        "day_of_week": dayofweek(date_col) - 1,
        "day_name": dayname(date_col),
    }
