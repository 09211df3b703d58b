"""Order metrics: order value, outlier-robust average ticket and shipping lead time."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, month, year

from tillhouse.functions.money import cents_to_dollars, sum_cents, round_cents
from tillhouse.operators.clipping import clip_outliers
from tillhouse.operators.ranking import quantile, with_running_totals
from tillhouse.schema import MONTH_KEY
from tillhouse.sources.inputs import read_clean


def order_values_by_month(silver: DataFrame) -> DataFrame:
    """Return the mean, exact median and 90th percentile of order value by month.

    Each order is assigned to the month of its earliest ``order_date``.
    """
    orders = (
        silver.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("began"),
            count("*").alias("lines"),
            sum_cents("sales").alias("cents"),
        )
        .withColumn("cents", round_cents("cents"))
    )
    month_cols = (year("began").alias("year"), month("began").alias("month"))
    histogram = orders.groupBy(*month_cols, "cents").agg(
        count("*").alias("orders"), F.sum("lines").alias("lines")
    )
    return (
        with_running_totals(histogram, MONTH_KEY, ["cents"], ["orders"])
        .groupBy(*MONTH_KEY)
        .agg(
            expr("sum(orders) AS orders"),
            expr("sum(lines) / sum(orders) AS lines_per_order"),
            expr("sum(orders * cents) / 100 / sum(orders) AS mean_ticket"),
            (quantile("cents", "orders", Fraction(1, 2)) / 100).alias("median_ticket"),
            (quantile("cents", "orders", Fraction(9, 10)) / 100).alias("p90_ticket"),
        )
    )


def robust_average_ticket(silver: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return mean line sales per category, before and after iterative sigma clipping."""
    finite_lines = silver.where("sales < double('Infinity')")
    return clip_outliers(finite_lines, "product_category", "sales", sigmas).selectExpr(
        "product_category",
        "count AS lines",
        "kept_count AS kept_lines",
        "steps AS rounds",
        "mean AS average_ticket",
        "kept_mean AS trimmed_ticket",
        "kept_max AS max_kept",
    )


def lead_times(silver: DataFrame) -> DataFrame:
    """Return shipping lead time statistics, in days, per state and year.

    Null and negative lead times are counted separately. Lines are pre-aggregated by lead time, so
    the number of distinct lead times bounds each window partition.
    """
    lead_days = datediff("ship_date", "order_date").alias("days")
    state_year_window = Window.partitionBy("state", "year")
    return (
        silver.groupBy("state", "year", lead_days)
        .agg(count("*").alias("lines"), sum_cents("shipping_cost").alias("cost_cents"))
        .withColumn("lead", expr("if(days >= 0, days, NULL)"))
        .withColumn("timed", expr("if(days >= 0, lines, 0)"))
        .withColumn(
            "running_timed", F.sum("timed").over(state_year_window.orderBy("days"))
        )
        .withColumn("total_timed", F.sum("timed").over(state_year_window))
        .groupBy("state", "year")
        .agg(
            expr("sum(lines) AS lines"),
            cents_to_dollars("sum(cost_cents)").alias("shipping_cost"),
            expr("sum(if(days IS NULL, lines, 0)) AS no_ship_date"),
            expr("sum(if(days < 0, lines, 0)) AS shipped_early"),
            expr("try_divide(sum(lead * lines), sum(timed)) AS mean_days"),
            quantile("lead", "timed", Fraction(1, 2)).alias("median_days"),
            quantile("lead", "timed", Fraction(95, 100)).alias("p95_days"),
        )
    )


def order_ticket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean, median and 90th percentile ticket per order rather than per line."""
    return order_values_by_month(read_clean(spark, data_dir))


def trimmed_avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average ticket per category with outliers removed."""
    return robust_average_ticket(read_clean(spark, data_dir))


def shipping_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days from order to shipment, and shipping cost, by state and year."""
    return lead_times(read_clean(spark, data_dir))
