"""Approximate metrics with documented error bounds, for when exact refreshes are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillhouse.functions.money import sum_dollars
from tillhouse.operators.heavy_hitters import estimate_heavy_hitters
from tillhouse.schema import MONTH_KEY
from tillhouse.sources.inputs import read_clean
from tillhouse.sources.lake import Lake

# A sketch keeps the 2**14 smallest hashes: 128 KiB, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_SKETCH_COLUMNS = {"customers": "customer_name", "orders": "order_id"}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_sketches(silver_df: DataFrame) -> DataFrame:
    """Compute the line count and theta sketches of customers and orders for each month.

    A theta sketch depends only on the distinct values, so duplicates and row order have no effect.
    """

    def build_sketch(column: str):
        # Hash the values first because theta sketches ignore empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return theta_sketch_agg(hashed, SKETCH_BITS)

    sketches = (
        build_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items()
    )
    return silver_df.groupBy(*MONTH_KEY).agg(count("*").alias("lines"), *sketches)


def estimate_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Return line counts and estimated distinct customers and orders by month, year and overall."""
    level = get(lit(["month", "year", "total"]), grouping("year") + grouping("month"))
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in _SKETCH_COLUMNS
    )
    return (
        sketches_df.rollup(*MONTH_KEY)
        .agg(level.alias("level"), F.sum("lines").alias("lines"), *estimates)
        .select("level", *MONTH_KEY, "lines", *_SKETCH_COLUMNS)
    )


def ticket_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of line sales by year and category."""
    estimates = percentile_approx("sales", list(_QUANTILES.values()), QUANTILE_ACCURACY)
    return silver_df.groupBy("year", "product_category").agg(
        count("*").alias("lines"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def heavy_sellers(
    silver_df: DataFrame, min_share: float = 0.005, counters: int = 2000
) -> DataFrame:
    """Return estimated units for every product with at least ``min_share`` of a year's units.

    Estimates undercount by less than ``1 / counters`` of the year's units, so products within
    that margin below the threshold may appear as false positives.
    """
    estimates_df = estimate_heavy_hitters(
        silver_df, "year", "product_name", "order_quantity", counters
    )
    heavy_hitters_df = estimates_df.where(
        col("estimate") >= col("total") * (min_share - 1 / counters)
    )
    return heavy_hitters_df.withColumnsRenamed(
        {"estimate": "estimated_units", "total": "year_units"}
    )


def sample_orders(
    silver_df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all lines for a deterministic sample of orders.

    Selection depends only on a seeded hash of the order ID, so complete orders are sampled
    without a shuffle and remain in the sample as the table grows.
    """
    normalized_hash = xxhash64(lit(seed), "order_id") / 2.0**64 + 0.5
    return silver_df.where(col("order_id").isNotNull() & (normalized_hash < fraction))


def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches and estimate distinct customers and orders by month, year and overall."""
    sketch_table = Lake.create(spark, "approx_distinct_kpis").gold("monthly_sketches")
    sketch_table.overwrite(monthly_sketches(read_clean(spark, data_dir)))
    return estimate_from_sketches(sketch_table.read())


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line sales by year and category."""
    return ticket_quantiles(read_clean(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's best sellers with estimated units, without ranking all products."""
    return heavy_sellers(read_clean(spark, data_dir))


def silver_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines for a deterministic 10% sample of orders and return a summary per order."""
    sample_table = Lake.create(spark, "silver_order_sample").silver("order_sample")
    sample_table.overwrite(sample_orders(read_clean(spark, data_dir)))
    return (
        sample_table.read()
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            count("*").alias("lines"),
            sum_dollars("sales").alias("sales"),
        )
    )
