"""Price and property type models based on sales at the same address and in the surrounding area.

Both are fitted using only aggregations, so they train on all sales in a fixed number of passes.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    xxhash64,
)

from deedflow.functions.addresses import identifies_property
from deedflow.operators.shrinkage import HierarchicalMeans
from deedflow.schemas import ADDRESS_COLUMNS, PROPERTY_TYPES
from deedflow.sources.inputs import create_control_table
from deedflow.sources.scratch import store


class PriceModel:
    """Additive log-price model: yearly mean + property category premium + location premium.

    The location premium is estimated hierarchically by district, town, postcode and property. Later
    years are extrapolated from the last training year at the long-run growth rate.
    """

    _KIND = [
        "property_type_description",
        "property_age_category",
        "tenure_description",
        "standard",
    ]
    # Prior weights for the category and location premiums, as pseudo-counts of sales.
    _KIND_WEIGHT = 5.0
    _PLACES = {
        ("district",): 3.0,
        ("town_city",): 10.0,
        ("postcode",): 4.0,
        ("home",): 1.0,
    }
    # Clip residuals so that a price that is off by a digit does not bias nearby estimates.
    _MAX_LOG_PREMIUM = 1.2
    _MAX_YEARS_AHEAD = 5
    _PRICE_WITHOUT_SALES = 250_000

    def __init__(self, sales: DataFrame):
        sales = _with_features(sales).withColumn("log_price", log("price"))
        # The category columns have low cardinality, so there are few groups per year.
        group_totals = store(
            sales.groupBy("transaction_year", *self._KIND).agg(
                count("*").alias("sales"), F.sum("log_price").alias("total")
            )
        )
        self._levels = group_totals.groupBy("transaction_year").agg(
            (F.sum("total") / F.sum("sales")).alias("level"),
            F.sum("sales").alias("year_sales"),
        )
        residual_sum = F.sum(col("total") - col("sales") * col("level"))
        self._kinds = (
            group_totals.join(self._levels, "transaction_year")
            .groupBy(*self._KIND)
            .agg(
                (residual_sum / (F.sum("sales") + self._KIND_WEIGHT)).alias(
                    "kind_premium"
                )
            )
        )
        self._outlook = self._extend(sorted(self._levels.collect()))

        premium = _clip(col("log_price") - col("typical"), self._MAX_LOG_PREMIUM)
        premiums = self._with_typical(sales).withColumn("premium", premium)
        self._places = HierarchicalMeans(premiums, ["premium"], self._PLACES)

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_price` without using the input's `price` column."""
        with_premiums = self._places.refine(
            _with_features(sales).withColumn("premium", lit(0.0))
        )
        prediction = exp(col("typical") + col("premium")).alias("predicted_price")
        return self._with_typical(with_premiums).select(*sales.columns, prediction)

    def _extend(self, yearly_stats: list[Row]) -> Column:
        """Extrapolate the mean log price to unseen years from sorted (year, level, count) rows."""
        if not yearly_stats:
            return lit(math.log(self._PRICE_WITHOUT_SALES))
        years, levels, counts = zip(*yearly_stats)
        growth = (
            float(np.polyfit(years, levels, 1, w=np.sqrt(counts))[0])
            if len(years) > 1
            else 0.0
        )
        years_ahead = _clip(col("transaction_year") - years[-1], self._MAX_YEARS_AHEAD)
        return levels[-1] + growth * years_ahead

    def _with_typical(self, sales: DataFrame) -> DataFrame:
        """Add `typical`, the baseline log price for the year and category, ignoring location."""
        baseline = coalesce("level", self._outlook) + coalesce("kind_premium", lit(0.0))
        return (
            sales.join(broadcast(self._levels), "transaction_year", "left")
            .join(broadcast(self._kinds), self._KIND, "left")
            .withColumn("typical", baseline)
        )


class PropertyTypeModel:
    """Bayes classifier that scores each type as its local prior times the feature likelihood.

    The features are tenure, age category, PPD category and the presence of a flat number (SAON).
    """

    _TRAITS = ["tenure_description", "property_age_category", "standard", "has_saon"]
    _PLACES = {("town_city",): 10.0, ("postcode",): 1.0, ("home",): 0.2}

    def __init__(self, sales: DataFrame):
        """Fit the model. Every row in `sales` must have a valid `property_type`."""
        indicators = {
            f"share_{code}": col("property_type") == code for code in PROPERTY_TYPES
        }
        sales = _with_features(sales)
        self._places = HierarchicalMeans(
            sales.withColumns(
                {name: expr.cast("double") for name, expr in indicators.items()}
            ),
            list(indicators),
            self._PLACES,
        )
        # Safe to collect: there are at most 36 feature combinations.
        counts = array(*map(count_if, indicators.values())).alias("counts")
        feature_counts = sales.groupBy(*self._TRAITS).agg(counts).collect()
        smoothed = (
            np.array([row.counts for row in feature_counts]).reshape(
                -1, len(indicators)
            )
            + 0.5
        )
        class_totals = smoothed.sum(axis=0) + 0.5
        self._shares = dict(
            zip(indicators, (class_totals / class_totals.sum()).tolist())
        )
        likelihoods = (smoothed / class_totals).tolist()
        self._chances = create_control_table(
            sales.sparkSession,
            [
                (*row[:-1], class_likelihoods)
                for row, class_likelihoods in zip(feature_counts, likelihoods)
            ],
            sales.select(*self._TRAITS, array(lit(0.0)).alias("chances")).schema,
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_type` without using the input's `property_type` column."""
        with_priors = _with_features(sales).withColumns(
            {name: lit(prior) for name, prior in self._shares.items()}
        )
        scores = [
            f"(share_{code} * coalesce(chances[{index}], 1) AS score, '{code}' AS code)"
            for index, code in enumerate(PROPERTY_TYPES)
        ]
        return (
            self._places.refine(with_priors)
            .join(self._chances, self._TRAITS, "left")
            .selectExpr(
                *sales.columns, f"greatest({', '.join(scores)}).code AS predicted_type"
            )
        )


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "standard": col("ppd_category_type").eqNullSafe("A"),
            "has_saon": col("saon").isNotNull(),
            "home": when(identifies_property(), xxhash64(*ADDRESS_COLUMNS)),
        }
    )


def _clip(value: Column, limit: float) -> Column:
    return greatest(lit(-limit), least(value, lit(limit)))
