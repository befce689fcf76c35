"""Modelling queries. Predictive models train on earlier years and score later, held-out years."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedflow.plans import AS_OF
from deedflow.plans.learning.homes import PriceModel, PropertyTypeModel
from deedflow.plans.learning.segments import segment_towns, build_town_profiles
from deedflow.plans.learning.volumes import forecast_year
from deedflow.plans.workspace import read_sales
from deedflow.schemas import PROPERTY_TYPES, SALE_ID


def price_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, held_out_from: int = 2025
) -> DataFrame:
    """Train on sales before the year `held_out_from` and predict prices from that year onwards."""
    sales = read_sales(spark, data_dir, as_of)
    is_train = col("transaction_year") < held_out_from
    predictions = PriceModel(sales.filter(is_train)).predict(sales.filter(~is_train))
    return predictions.select(
        SALE_ID, "district", "date_of_transfer", "price", "predicted_price"
    )


def property_type_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, held_out_from: int = 2025
) -> DataFrame:
    """Predict the type for sales without a valid one and all sales from `held_out_from` onwards."""
    sales = read_sales(spark, data_dir, as_of)
    has_valid_type = col("property_type").isNotNull() & col("property_type").isin(
        *PROPERTY_TYPES
    )
    is_train = has_valid_type & (col("transaction_year") < held_out_from)
    predictions = PropertyTypeModel(sales.filter(is_train)).predict(
        sales.filter(~is_train)
    )
    return predictions.select(
        SALE_ID, "date_of_transfer", "property_type", "predicted_type"
    )


def market_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, segments: int = 6
) -> DataFrame:
    """Cluster towns into market segments by price level and housing mix."""
    return segment_towns(
        build_town_profiles(read_sales(spark, data_dir, as_of)), segments
    )


def sales_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, year: int = 2024
) -> DataFrame:
    """Backtest each county's monthly sales forecast for `year` against the actual counts."""
    return forecast_year(read_sales(spark, data_dir, as_of), year)
