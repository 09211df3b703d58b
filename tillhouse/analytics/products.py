"""Product performance: best sellers by city, best-seller streaks and ABC classification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.money import cents_to_dollars, round_cents
from tillhouse.operators.ranking import top_per_group, with_running_totals
from tillhouse.operators.rollups import aggregate_measures
from tillhouse.plans.gold import MONTHLY_TOP5
from tillhouse.sources.inputs import read_clean

# Limits in percent of total sales. A product gets the first class whose limit exceeds the
# cumulative share of all higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def city_best_sellers(silver: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top products by units sold in each city and year, with their unit share."""
    # A struct join key is null-safe in its fields, and both sides of the join are already
    # partitioned by it.
    market_key = struct("state", "city", "year").alias("market")
    units = (
        silver.groupBy("state", "city", "year", "product_name")
        .agg(F.sum("order_quantity").alias("quantity"))
        .select(market_key, "product_name", "quantity")
    )
    top_products = top_per_group(
        units, ["market"], [desc("quantity"), "product_name"], limit
    )
    market_totals = units.groupBy("market").agg(F.sum("quantity").alias("market_units"))
    return top_products.join(market_totals, "market").selectExpr(
        "market.*",
        "ranking",
        "product_name",
        "quantity",
        "quantity / market_units AS unit_share",
    )


def streaks(monthly_best_sellers: DataFrame) -> DataFrame:
    """Find each product's runs of consecutive months as a best seller (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("product_name").orderBy("year", "month")
    )
    return (
        monthly_best_sellers.withColumn("streak", month_index() - row_number)
        .groupBy("product_name", "streak")
        .agg(
            F.min(month_start()).alias("first_month"),
            F.max(month_start()).alias("last_month"),
            count("*").cast("int").alias("months"),
            F.min("ranking").alias("best_ranking"),
            F.sum("cantidad_vendida").alias("quantity"),
        )
        .drop("streak")
    )


def abc_classes(silver: DataFrame) -> DataFrame:
    """Return all products ranked by sales, with their cumulative share and ABC class."""
    products = aggregate_measures(silver, "product_name").select(
        "product_name",
        round_cents("sales_cents").alias("cents"),
        lit(1).alias("products"),
    )
    sort_order = [desc("cents"), "product_name"]
    class_exprs = (
        when(expr(f"(running_cents - cents) * 100 < total_cents * {percent}"), name)
        for name, percent in ABC_LIMITS.items()
    )
    top_product_class = when(col("running_products") == 1, "A")
    return with_running_totals(products, [], sort_order, ["cents", "products"]).select(
        "product_name",
        cents_to_dollars("cents").alias("sales"),
        col("running_products").alias("position"),
        try_divide("running_cents", "total_cents").alias("cumulative_share"),
        coalesce(top_product_class, *class_exprs, lit("C")).alias("abc_class"),
    )


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five best-selling products per year, with their share of its units."""
    return city_best_sellers(read_clean(spark, data_dir))


def best_seller_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's runs of consecutive months in the monthly top five."""
    return streaks(MONTHLY_TOP5.compute(read_clean(spark, data_dir)))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales and classify them as A, B or C by cumulative share."""
    return abc_classes(read_clean(spark, data_dir))
