"""Forecast a year of monthly sales per category as trend * category share * seasonality.

Monthly sales for a single category are noisy, so the model pools data across categories. The trend
is fitted to company-wide annual totals. Each category's seasonality is shrunk towards the overall
seasonality, with less shrinkage for categories that have more order lines.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, expr, lit, when

from tillhouse.functions.money import cents_to_dollars, is_finite, sum_cents
from tillhouse.schema import MONTH_KEY
from tillhouse.sources.inputs import AS_OF, read_clean
from tillhouse.sources.workspace import materialize

TRAINING_YEARS = 4

# Order line count at which category and overall seasonality are weighted equally.
_SEASONALITY_SMOOTHING_LINES = 2500


def forecast_annual_total(annual_totals: np.ndarray) -> float:
    """Extrapolate consecutive annual totals by one year, ignoring years without sales.

    A linear trend is fitted to the square roots, giving growth between linear and exponential.
    """
    (active_years,) = np.nonzero(annual_totals)
    if len(active_years) < 2:
        return float(annual_totals.sum())
    slope, intercept = np.polyfit(active_years, np.sqrt(annual_totals[active_years]), 1)
    return float(max(slope * len(annual_totals) + intercept, 0.0) ** 2)


def forecast_next_year(silver: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Forecast the year before ``as_of`` from earlier years, with actual and prior-year sales."""
    years = range(as_of.year - 1 - TRAINING_YEARS, as_of.year - 1)
    monthly_sales = materialize(
        silver.where(col("year").between(years.start, years.stop))
        .where("product_category IS NOT NULL")
        .withColumn("is_finite", is_finite("sales"))
        .groupBy("product_category", *MONTH_KEY)
        .agg(
            count("*").alias("lines"),
            sum_cents("sales").alias("cents"),
            sum_cents("sales", where="is_finite").alias("finite_cents"),
        )
    )
    is_training = col("year") < years.stop

    overall_sales = np.zeros((len(years), 12))
    for year, month, total in (
        monthly_sales.where(is_training)
        .groupBy(*MONTH_KEY)
        .sum("finite_cents")
        .collect()
    ):
        overall_sales[year - years.start, month - 1] = total
    total_cents = overall_sales.sum() or 1.0
    trend_factor = forecast_annual_total(overall_sales.sum(axis=1)) / total_cents
    seasonality = element_at(
        lit((overall_sales.sum(axis=0) / total_cents).tolist()), col("month")
    )

    def sum_by_month(amount_col: str, year_filter: str):
        monthly_sums = (
            f"sum(if({year_filter} AND month = {m}, {amount_col}, 0))"
            for m in range(1, 13)
        )
        return expr(f"array({', '.join(monthly_sums)})")

    category_sales = monthly_sales.groupBy("product_category").agg(
        F.sum(when(is_training, col("lines"))).alias("lines"),
        F.sum(when(is_training, col("finite_cents"))).alias("history_total"),
        sum_by_month("finite_cents", f"year < {years.stop}").alias("history"),
        sum_by_month("cents", f"year = {years.stop - 1}").alias("last_year"),
        sum_by_month("cents", f"year = {years.stop}").alias("actual"),
    )
    month = col("month")
    weight = col("lines") / (col("lines") + _SEASONALITY_SMOOTHING_LINES)
    unpooled = element_at("history", month)
    pooled = col("history_total") * seasonality
    return (
        category_sales.where("lines IS NOT NULL")
        .withColumn("month", expr("explode(sequence(1, 12))"))
        .withColumn(
            "forecast_cents",
            (weight * unpooled + (1 - weight) * pooled) * float(trend_factor),
        )
        .select(
            "product_category",
            "month",
            cents_to_dollars("element_at(actual, month)").alias("actual_sales"),
            cents_to_dollars("element_at(last_year, month)").alias("last_year_sales"),
            cents_to_dollars("forecast_cents").alias("forecast_sales"),
        )
    )


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2025 sales per category and month from the previous four years, alongside actuals."""
    return forecast_next_year(read_clean(spark, data_dir))
