"""Top-down forecast of monthly sales per county.

County-level counts are noisy, so trend and seasonality are fitted nationally and the forecast is
allocated by each county's recency-weighted share. A trading-day adjustment accounts for completions
clustering on certain weekdays: a month with five Fridays is busier than the same month with four.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, make_date, posexplode, trunc

from deedflow.sources.scratch import store

_HALF_LIFE_YEARS = 4
_IRLS_ITERATIONS = 20


def forecast_year(sales: DataFrame, year: int) -> DataFrame:
    """Return forecast and actual sales per county and month of `year`, fitted on earlier years."""
    daily_counts = store(sales.groupBy("county", "date_of_transfer").count())
    history = daily_counts.where(F.year("date_of_transfer") < year)

    # Safe to collect to the driver: there is at most one row per calendar day.
    national_counts = (
        history.groupBy("date_of_transfer")
        .agg(F.sum("count").alias("sales"))
        .toPandas()
    )
    national_forecast = _forecast_national_sales(national_counts, year)

    years_ago = least(year - F.year("date_of_transfer"), lit(100))
    weighted_sales = F.sum(col("count") * F.pow(0.5, years_ago / _HALF_LIFE_YEARS))
    county_weights = (
        history.dropna(subset=["county"])
        .groupBy("county")
        .agg(weighted_sales.alias("weight"))
    )
    forecast = county_weights.select(
        "county",
        (col("weight") / history.agg(weighted_sales).scalar()).alias("share"),
        posexplode(lit(national_forecast)).alias("month", "total"),
    ).withColumn("month_start", make_date(lit(year), col("month") + 1, lit(1)))

    actual = (
        daily_counts.where(F.year("date_of_transfer") == year)
        .groupBy("county", trunc("date_of_transfer", "month").alias("month_start"))
        .agg(F.sum("count").alias("sales"))
    )
    return forecast.join(actual, ["county", "month_start"], "left").selectExpr(
        "county",
        "month_start",
        "coalesce(sales, 0) AS actual_sales",
        "share * total AS forecast_sales",
    )


def _forecast_national_sales(daily_counts: pd.DataFrame, year: int) -> list[float]:
    """Fit `sales = weekday factor * exp(trend + season)` to months with sales and forecast `year`.

    Iteratively reweighted least squares favours recent, high-volume months and downweights outliers
    such as lockdowns. A small ridge penalty shrinks trend and seasonality when history is short.
    """
    if daily_counts.empty:
        return [0.0] * 12
    days = np.array(daily_counts.date_of_transfer, "datetime64[D]")
    sales = daily_counts.sales.to_numpy()
    weekday_shares = np.bincount(days.astype(int) % 7, sales, minlength=7) / sales.sum()
    months, month_indices = np.unique(days.astype("datetime64[M]"), return_inverse=True)
    monthly_counts = np.bincount(month_indices, sales)
    forecast_months = np.datetime64(f"{year:04d}-01") + np.arange(12)

    def compute_weekday_factor(month: np.datetime64) -> float:
        month_days = np.arange(month, month + 1, dtype="datetime64[D]")
        return weekday_shares[month_days.astype(int) % 7].sum()

    def build_design_matrix(periods: np.ndarray) -> np.ndarray:
        year_offsets = (periods - forecast_months[0]).astype(int) / 12
        return np.column_stack(
            [np.ones(len(periods)), year_offsets, np.eye(12)[periods.astype(int) % 12]]
        )

    x_train = build_design_matrix(months)
    log_rates = np.log(
        monthly_counts / [compute_weekday_factor(month) for month in months]
    )
    base_weights = monthly_counts * 0.5 ** (
        (x_train[-1, 1] - x_train[:, 1]) / _HALF_LIFE_YEARS
    )
    base_weights /= base_weights.max()
    penalty = np.diag([0.0, 0.5, *[0.02] * 12])
    weights = base_weights
    for _ in range(_IRLS_ITERATIONS):
        coefs = np.linalg.solve(
            x_train.T * weights @ x_train + penalty, x_train.T @ (weights * log_rates)
        )
        residuals = log_rates - x_train @ coefs
        weights = base_weights / (
            1 + (residuals / (4 * np.median(np.abs(residuals)) + 1e-9)) ** 2
        )

    # Clip rates to within a factor of e of the observed range to limit long-range extrapolation.
    forecast_log_rates = np.clip(
        build_design_matrix(forecast_months) @ coefs,
        log_rates.min() - 1,
        log_rates.max() + 1,
    )
    return (
        np.exp(forecast_log_rates)
        * [compute_weekday_factor(month) for month in forecast_months]
    ).tolist()
