"""Address reports on the raw table and change files in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans import AS_OF
from deedflow.plans.addresses import dimension, linkage, spellings, successions
from deedflow.plans.workspace import table_of
from deedflow.schemas import ADDRESS_COLUMNS, SALE_ID, SOURCE_FILE
from deedflow.sources.inputs import read_input
from deedflow.warehouse.models import clean, build_property_dimension


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change rows whose address has no match in the property dimension."""
    return dimension.unmatched_rows(
        *_read_changes_and_dimension(spark, data_dir)
    ).select(
        SALE_ID,
        SOURCE_FILE,
        *ADDRESS_COLUMNS,
        "date_of_transfer",
        "price",
        "record_status"
    )


def unmatched_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched change rows and how many of them have null address fields."""
    return dimension.unmatched_profile(*_read_changes_and_dimension(spark, data_dir))


def top_unmatched_addresses(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the most frequent unmatched addresses in the change files."""
    return dimension.top_unmatched(*_read_changes_and_dimension(spark, data_dir), top)


def property_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses whose surrogate keys collide."""
    return dimension.key_collisions(_read_staging(spark, data_dir))


def property_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension attributes with conflicting values across sales of the same address."""
    return dimension.attribute_conflicts(_read_staging(spark, data_dir))


def dim_property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a property dimension with attribute history and read it back."""
    return table_of(dimension.property_history(_read_staging(spark, data_dir))).read()


def postcode_successions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return postcode changes between sales, flagging those where a street was recoded."""
    return successions.find_postcode_changes(_read_staging(spark, data_dir), as_of)


def district_successions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return district changes between sales, flagging mergers and renames."""
    return successions.find_district_changes(_read_staging(spark, data_dir), as_of)


def street_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for street names that look misspelt."""
    return spellings.find_street_variants(_read_staging(spark, data_dir))


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address spelling to a cluster of spellings for the same property."""
    return spellings.cluster_spellings(_read_staging(spark, data_dir))


def probabilistic_address_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs of spellings with their estimated match probability."""
    return linkage.link_spellings(_read_staging(spark, data_dir))


def linked_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address spelling with the property ID assigned by probabilistic linkage."""
    staging = _read_staging(spark, data_dir)
    return linkage.group_linked_spellings(staging, linkage.link_spellings(staging))


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_input(spark, data_dir, "price_paid_raw"))


def _read_changes_and_dimension(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    changes = clean(read_input(spark, data_dir, "monthly_changes"))
    return changes, build_property_dimension(_read_staging(spark, data_dir))
