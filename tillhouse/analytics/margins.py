"""Profit analysis including loss-making lines, which standard cleaning filters out.

These functions expect order lines cleaned with ``KEEP_LOSSES_POLICY``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, try_divide, when

from tillhouse.functions.money import sum_dollars
from tillhouse.operators.cleaning import KEEP_LOSSES_POLICY
from tillhouse.sources.inputs import read_clean

# Inclusive upper bounds of the discount bands, in percent.
DISCOUNT_BANDS = (0, 10, 20, 30, 40, 50)


def overstated_profit(order_lines: DataFrame) -> DataFrame:
    """Return the profit reported in gold, omitted losses and net profit per year and category."""
    is_reported, is_loss = "profit >= 0", "profit < 0"
    return order_lines.groupBy("year", "product_category").agg(
        count_if(expr(is_reported)).alias("kept_lines"),
        sum_dollars("profit", where=is_reported).alias("reported_profit"),
        count_if(expr(is_loss)).alias("loss_lines"),
        sum_dollars("sales", where=is_loss).alias("dropped_sales"),
        sum_dollars("profit", where=is_loss).alias("dropped_profit"),
        sum_dollars("profit").alias("net_profit"),
    )


def margin_by_discount(
    order_lines: DataFrame, bands: Sequence[int] = DISCOUNT_BANDS
) -> DataFrame:
    """Return margin and the share of loss-making lines per sub-category and discount band."""
    band = coalesce(
        *(when(col("discount") <= bound / 100, bound) for bound in sorted(bands))
    )
    sales = sum_dollars("sales")
    profit = sum_dollars("profit")
    return order_lines.groupBy("product_sub_category", band.alias("band")).agg(
        count("*").alias("lines"),
        F.sum("order_quantity").alias("quantity"),
        sales.alias("sales"),
        profit.alias("profit"),
        try_divide(profit, sales).alias("margin"),
        expr("count_if(profit < 0) / count(*) AS loss_share"),
    )


def loss_lines_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much reported profit is overstated by filtering out loss-making lines."""
    return overstated_profit(read_clean(spark, data_dir, KEEP_LOSSES_POLICY))


def discount_band_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin and the share of loss-making lines by sub-category and discount band."""
    return margin_by_discount(read_clean(spark, data_dir, KEEP_LOSSES_POLICY))
