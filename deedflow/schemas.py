"""Column lists, table schemas and code domains of the property sales feed."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALE_ID = "transaction_id"
SOURCE_FILE = "_source_file"
LOADED_AT = "_loaded_at"

# Fields of a published sale, in CSV column order.
SALE_FIELDS = (
    "transaction_id",
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "old_new",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_category_type",
    "record_status",
)
# Sale attributes: all fields except the transaction ID and record status.
CONTENT_FIELDS = SALE_FIELDS[1:-1]
RAW_COLUMNS = (*SALE_FIELDS, SOURCE_FILE, LOADED_AT)
ADDRESS_COLUMNS = ("postcode", "paon", "saon")

# The publisher's codes and their descriptive labels.
PROPERTY_TYPES = {
    "D": "Detached",
    "S": "Semi-Detached",
    "T": "Terraced",
    "F": "Flat or Maisonette",
    "O": "Other",
}
PROPERTY_AGES = {"Y": "New Build", "N": "Established"}
TENURES = {"F": "Freehold", "L": "Leasehold"}
CODE_DOMAINS = {
    "property_type": tuple(PROPERTY_TYPES),
    "old_new": tuple(PROPERTY_AGES),
    "duration": tuple(TENURES),
    "ppd_category_type": ("A", "B"),
    "record_status": ("A", "C", "D"),
}
HOME_TYPES = ("D", "S", "T", "F")

# Source name, file types and load statuses used in the file audit table.
FEED_SOURCE = "LAND_REGISTRY"
ANNUAL, MONTHLY = "ANNUAL", "MONTHLY"
LANDED = "LANDED"
STAGED = "STAGED"
LOADED = "LOADED"
FAILED = "FAILED"

MONEY_TYPE = DecimalType(38, 0)


def _build_schema(*columns: str, **types: DataType) -> StructType:
    """Build a schema whose columns default to strings unless overridden in `types`."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


RAW_SCHEMA = _build_schema(*RAW_COLUMNS, _loaded_at=TimestampNTZType())

DELIVERY_SCHEMA = _build_schema(
    "delivery_id",
    "file_type",
    "file_year",
    "fetched_at",
    delivery_id=LongType(),
    file_year=IntegerType(),
    fetched_at=TimestampNTZType(),
)

DELIVERY_LINE_SCHEMA = _build_schema(
    "line_id", "delivery_id", "line_text", line_id=LongType(), delivery_id=LongType()
)

AUDIT_SCHEMA = _build_schema(
    "audit_id",
    "source_name",
    "file_name",
    "file_type",
    "file_checksum",
    "s3_path",
    "status",
    "row_count",
    "error_message",
    "started_ts",
    "completed_ts",
    "updated_ts",
    audit_id=LongType(),
    row_count=LongType(),
    started_ts=TimestampNTZType(),
    completed_ts=TimestampNTZType(),
    updated_ts=TimestampNTZType(),
)

AUDIT_UPDATE_SCHEMA = _build_schema(
    "update_id",
    "audit_id",
    "status",
    "row_count",
    "error_message",
    "updated_ts",
    update_id=LongType(),
    audit_id=LongType(),
    row_count=LongType(),
    updated_ts=TimestampNTZType(),
)

DIM_PROPERTY_SCHEMA = _build_schema(
    "property_key",
    *ADDRESS_COLUMNS,
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "property_type",
    "property_type_description",
    "property_age_category",
    "tenure_description",
)

DIM_DATE_SCHEMA = _build_schema(
    "date_day",
    "year",
    "quarter",
    "month",
    "month_name",
    "week",
    "day",
    "day_of_week",
    "day_name",
    date_day=DateType(),
    year=IntegerType(),
    quarter=IntegerType(),
    month=IntegerType(),
    week=IntegerType(),
    day=IntegerType(),
    day_of_week=IntegerType(),
)

FACT_SCHEMA = _build_schema(
    SALE_ID,
    "property_key",
    "date_of_transfer",
    "transaction_year",
    "transaction_month",
    "transaction_month_start",
    "price",
    "ppd_category_type",
    "record_status",
    SOURCE_FILE,
    LOADED_AT,
    date_of_transfer=DateType(),
    transaction_year=IntegerType(),
    transaction_month=IntegerType(),
    transaction_month_start=DateType(),
    price=MONEY_TYPE,
    _loaded_at=TimestampNTZType(),
)
