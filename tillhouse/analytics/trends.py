"""Sales trends. Lines are pre-aggregated by calendar period to bound window partition sizes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    rint,
    try_divide,
    unix_date,
    when,
)

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import cents_to_dollars, is_finite
from tillhouse.operators.rollups import (
    as_facts,
    compare_with_previous_period,
    aggregate_measures,
)
from tillhouse.schema import MONTH_KEY
from tillhouse.sources.inputs import read_clean


def calendar_coverage(silver: DataFrame) -> DataFrame:
    """Count lines and distinct order dates per month to expose gaps and outlier dates."""
    return silver.groupBy("year", "quarter", "month").agg(
        count("*").alias("lines"), count_distinct("order_date").alias("order_days")
    )


def category_growth(silver: DataFrame) -> DataFrame:
    """Return monthly sales per category with growth rates and quarter- and year-to-date totals.

    Growth is measured against exactly one and twelve calendar months earlier, and is null if the
    category had no sales in that month.
    """
    category_window = Window.partitionBy("product_category").orderBy("month_no")
    ytd_window = Window.partitionBy("product_category", "year").orderBy("month_no")
    qtd_window = Window.partitionBy("product_category", "year", "quarter").orderBy(
        "month_no"
    )
    windows = {
        "month_ago": category_window.rangeBetween(-1, -1),
        "year_ago": category_window.rangeBetween(-12, -12),
        "quarter_so_far": qtd_window,
        "year_so_far": ytd_window,
    }

    def compute_growth(baseline_col: str) -> Column:
        return (
            try_divide(cents_to_dollars("sales_cents"), cents_to_dollars(baseline_col))
            - 1
        )

    return (
        aggregate_measures(silver, "product_category", "quarter", *MONTH_KEY)
        .withColumn("month_no", month_index())
        .withColumns(
            {
                name: F.sum("sales_cents").over(window)
                for name, window in windows.items()
            }
        )
        .select(
            "product_category",
            *MONTH_KEY,
            cents_to_dollars("sales_cents").alias("sales"),
            compute_growth("month_ago").alias("month_growth"),
            compute_growth("year_ago").alias("year_growth"),
            cents_to_dollars("quarter_so_far").alias("quarter_to_date"),
            cents_to_dollars("year_so_far").alias("year_to_date"),
        )
    )


def rolling_product_demand(silver: DataFrame) -> DataFrame:
    """Return daily units per product, with rolling totals over 7 and 28 calendar days."""
    window = Window.partitionBy("product_name").orderBy("day_no")
    window_7d = window.rangeBetween(-6, 0)
    window_28d = window.rangeBetween(-27, 0)
    return (
        aggregate_measures(silver, "product_name", "order_date")
        .withColumn("day_no", unix_date("order_date"))
        .select(
            "product_name",
            "order_date",
            "quantity",
            F.sum("quantity").over(window_7d).alias("quantity_7d"),
            F.sum("quantity").over(window_28d).alias("quantity_28d"),
            F.sum("sales_cents").over(window_28d).alias("sales_28d"),
        )
        .withColumn("sales_28d", cents_to_dollars("sales_28d"))
    )


def yearly_bridge(silver: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year change in finite sales into four additive effects.

    For a product sold in both years, ``volume_effect`` is the change in units at the prior year's
    unit price, and ``price_effect`` is the remainder. Other products count as ``new_products`` or
    ``lost_products``. A category is included if it had sales in either year, so a year's rows sum
    to its total change. A year is excluded if it or the prior year had no sales at all.
    """
    keys = ("product_category", "product_name")
    facts = as_facts(silver.where(is_finite("sales")))
    products = compare_with_previous_period(
        facts.select("year", *keys, "quantity", "sales_cents"), "year", keys
    )
    sales_delta = col("new_sales_cents") - col("old_sales_cents")
    is_new = col("old_quantity") == 0
    is_lost = col("new_quantity") == 0
    quantity_delta = col("new_quantity") - col("old_quantity")
    volume_effect = rint(
        try_divide(quantity_delta * col("old_sales_cents"), "old_quantity")
    )
    measures = {
        "previous_sales": col("old_sales_cents"),
        "volume_effect": when(~is_new & ~is_lost, volume_effect),
        "price_effect": when(~is_new & ~is_lost, sales_delta - volume_effect),
        "new_products": when(is_new, sales_delta),
        "lost_products": when(is_lost, sales_delta),
        "sales": col("new_sales_cents"),
    }
    year_window = Window.partitionBy("year")
    min_total = least(
        *(F.sum(name).over(year_window) for name in ("previous_sales", "sales"))
    )
    return (
        products.withColumns(measures)
        .groupBy("product_category", "year")
        .agg(
            *(
                cents_to_dollars(f"sum(zeroifnull({name}))").alias(name)
                for name in measures
            )
        )
        .withColumn("is_comparable", min_total > 0)
        .where("is_comparable")
        .drop("is_comparable")
    )


def silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and distinct order dates per year, quarter and month."""
    return calendar_coverage(read_clean(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per category with month-over-month and year-over-year growth."""
    return category_growth(read_clean(spark, data_dir))


def product_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units per product with trailing 7-day and 28-day totals."""
    return rolling_product_demand(read_clean(spark, data_dir))


def sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly change in sales into volume, price, new and lost products."""
    return yearly_bridge(read_clean(spark, data_dir))
