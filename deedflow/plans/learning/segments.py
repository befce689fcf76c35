"""Local housing market segmentation using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, log

from deedflow.session import run_concurrently
from deedflow.sources.scratch import store

FEATURES = ("mean_log_price", "flat_share", "detached_share", "new_share")


def build_town_profiles(sales: DataFrame, min_sales: int = 10) -> DataFrame:
    """Compute the mean log price and housing mix of each town with at least `min_sales` sales."""
    indicators = {
        "flat_share": col("property_type") == "F",
        "detached_share": col("property_type") == "D",
        "new_share": col("old_new") == "Y",
    }
    return (
        sales.filter(col("town_city").isNotNull())
        .groupBy("town_city")
        .agg(
            count("*").alias("sale_count"),
            avg(log("price")).alias("mean_log_price"),
            *[
                (count_if(expr) / count("*")).alias(name)
                for name, expr in indicators.items()
            ],
        )
        .filter(col("sale_count") >= min_sales)
    )


def segment_towns(
    profiles: DataFrame, num_segments: int, num_runs: int = 4
) -> DataFrame:
    """Add `segment` using the lowest-cost of `num_runs` k-means fits on standardised features."""
    towns = store(profiles)
    if towns.isEmpty():
        return towns.withColumn("segment", lit(0))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="profile"
    ).transform(towns)
    scaler = StandardScaler(inputCol="profile", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    # The block solver fails when there are fewer distinct towns than segments.
    k_means = partial(
        KMeans, k=num_segments, maxIter=50, solver="row", predictionCol="segment"
    )
    fit_tasks = [partial(k_means(seed=seed).fit, scaled) for seed in range(num_runs)]
    best_model = min(
        run_concurrently(towns.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(*towns.columns, "segment")
