"""Check that the models outperform naive baselines on held-out sales without target leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from deedflow.plans.learning import queries
from deedflow.plans.learning.segments import FEATURES
from deedflow.sources.inputs import input_path
from tests.compare import assert_same_rows, expected_rows
from tests.made_up import sale, write_tables

PROPERTY_TYPES = list("DSTFO")


def load_sales(data_dir):
    columns = [
        "transaction_year",
        "transaction_month",
        "county",
        "district",
        "property_type",
    ]
    sql = f"SELECT {', '.join(columns)}, price::DOUBLE FROM result"
    rows = expected_rows(data_dir, "valid_sales", sql)
    return pd.DataFrame(rows, columns=["year", "month", *columns[2:], "price"])


def write_with_altered_later_sales(data_dir, output_dir, first_year, alter):
    rows = pq.read_table(input_path(data_dir, "price_paid_raw")).to_pylist()
    holdout_mask = [
        (row["date_of_transfer"] or "").strip() >= str(first_year) for row in rows
    ]
    altered = [
        row | alter(row) if held_out else row
        for row, held_out in zip(rows, holdout_mask)
    ]
    return write_tables(output_dir, price_paid_raw=altered)


def test_price_model_outperforms_district_median_baseline(spark, medium_data):
    sales = load_sales(medium_data)
    train = sales[sales.year < 2025]
    result = queries.price_model(spark, medium_data).toPandas()
    price = result.price.astype(float)
    medians = train.groupby("district").price.median()
    baseline = result.district.map(medians).fillna(train.price.median())
    assert len(result) == len(sales) - len(train)
    error = np.log(result.predicted_price / price).abs().median()
    assert error < 0.5 * np.log(baseline / price).abs().median()


def test_property_type_model_outperforms_majority_class_baseline(spark, medium_data):
    sales = load_sales(medium_data)
    train = sales[(sales.year < 2025) & sales.property_type.isin(PROPERTY_TYPES)]
    result = queries.property_type_model(spark, medium_data).toPandas()
    labelled = result[result.property_type.isin(PROPERTY_TYPES)]
    assert len(result) == len(sales) - len(train)
    baseline_accuracy = (labelled.property_type == train.property_type.mode()[0]).mean()
    assert (
        labelled.predicted_type == labelled.property_type
    ).mean() > baseline_accuracy + 0.5


def test_predictions_do_not_depend_on_held_out_targets(
    spark, awkward_data, tmp_path_factory
):
    def assert_no_leakage(query, target_col, alter):
        output_dir = tmp_path_factory.mktemp("later")
        altered_df = query(
            spark, write_with_altered_later_sales(awkward_data, output_dir, 2025, alter)
        )
        assert_same_rows(
            altered_df.drop(target_col), query(spark, awkward_data).drop(target_col)
        )

    assert_no_leakage(
        queries.price_model,
        "price",
        lambda row: {"price": "7"} if row["price"] == "500" else {},
    )
    assert_no_leakage(
        queries.property_type_model, "property_type", lambda row: {"property_type": "O"}
    )


@pytest.mark.parametrize(
    "earlier", [[], [sale("0", date_of_transfer="0001-01-01", price="9" * 38)]]
)
def test_sale_with_null_features_gets_valid_predictions(spark, tmp_path, earlier):
    null_features = dict.fromkeys(
        ["postcode", "paon", "town_city", "district", "property_type", "duration"]
    )
    data = write_tables(tmp_path, price_paid_raw=[sale("1", **null_features), *earlier])
    assert 0 < queries.price_model(spark, data).first().predicted_price < np.inf
    assert (
        queries.property_type_model(spark, data).first().predicted_type
        in PROPERTY_TYPES
    )
    forecasts = [
        row.forecast_sales
        for row in queries.sales_volume_forecast(spark, data).collect()
    ]
    assert len(forecasts) == 12 * len(earlier) and all(
        0 <= value < np.inf for value in forecasts
    )


def test_segments_are_compact_and_non_empty(spark, medium_data):
    towns = queries.market_segments(spark, medium_data).toPandas()
    features = towns[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(towns.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == towns.segment).mean() >= 0.95
    assert (
        distances[towns.index, towns.segment].sum()
        <= 0.5 * (scaled**2).to_numpy().sum()
    )


def test_town_profiles_are_exact_even_with_fewer_towns_than_segments(
    spark, awkward_data
):
    sql = """
        SELECT town_city, count(*), avg(ln(price::DOUBLE)),
            count(*) FILTER (property_type = 'F') / count(*),
            count(*) FILTER (property_type = 'D') / count(*),
            count(*) FILTER (old_new = 'Y') / count(*)
        FROM result WHERE town_city IS NOT NULL GROUP BY town_city HAVING count(*) >= 10
    """
    towns_df = queries.market_segments(spark, awkward_data)
    assert_same_rows(
        towns_df.drop("segment"), expected_rows(awkward_data, "valid_sales", sql)
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_data):
    sales = load_sales(medium_data)
    counts = Counter(zip(sales.county, sales.year, sales.month))
    rows = queries.sales_volume_forecast(spark, medium_data).collect()
    counties = sales[sales.year < 2024].county.dropna().unique()
    actual = [
        (c, date(2024, m, 1), counts[c, 2024, m])
        for c in counties
        for m in range(1, 13)
    ]
    assert_same_rows([row[:3] for row in rows], actual)
    error = sum(abs(row.forecast_sales - row.actual_sales) for row in rows)
    assert error < 0.8 * sum(
        abs(counts[c, 2023, day.month] - count) for c, day, count in actual
    )


def test_forecast_ignores_sales_from_forecast_year_onwards(spark, small_data, tmp_path):
    altered_data = write_with_altered_later_sales(
        small_data, tmp_path, 2024, lambda row: {"price": None}
    )
    forecasts = (
        queries.sales_volume_forecast(spark, data)
        for data in (altered_data, small_data)
    )
    assert_same_rows(*[forecast_df.drop("actual_sales") for forecast_df in forecasts])
