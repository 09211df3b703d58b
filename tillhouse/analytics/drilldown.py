"""Rollups and cubes for dashboards that filter and drill down."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from tillhouse.functions.money import cents_to_dollars
from tillhouse.operators.rollups import rollup_with_distinct
from tillhouse.sources.inputs import read_clean
from tillhouse.sources.lake import Lake

CUBE_DIMENSIONS = ("year", "product_category", "region", "customer_segment")

_GEO_LEVELS = {
    "total": (),
    "region": ("region",),
    "state": ("region", "state"),
    "city": ("region", "state", "city"),
}


def place_rollup(silver: DataFrame) -> DataFrame:
    """Roll up sales, profit and distinct orders by city, state, region and grand total.

    ``level`` distinguishes a subtotal from a null in the data. ``parent_share`` is the row's share
    of its parent's sales, which are summed over sibling rows to avoid a join with the parent.
    """
    rollup = rollup_with_distinct(silver, _GEO_LEVELS, counted="order_id")
    parent_window = Window.partitionBy(
        "grain",
        expr("if(grain IN ('state', 'city'), region, NULL)"),
        expr("if(grain = 'city', state, NULL)"),
    )
    share = try_divide(
        cents_to_dollars("sales_cents"), cents_to_dollars("parent_cents")
    )
    return rollup.withColumn(
        "parent_cents", F.sum("sales_cents").over(parent_window)
    ).select(
        col("grain").alias("level"),
        *_GEO_LEVELS["city"],
        cents_to_dollars("sales_cents").alias("sales"),
        cents_to_dollars("profit_cents").alias("profit"),
        col("distinct").alias("orders"),
        when(col("grain") != "total", share).alias("parent_share"),
    )


def cube(silver: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Aggregate the measures and count distinct customers for every subset of the dimensions.

    ``grain`` is a bitmask of the rolled-up dimensions; the first is the most significant bit.
    """
    bits = {name: 1 << position for position, name in enumerate(reversed(dimensions))}
    grouping_sets = {
        grain: [name for name in dimensions if not grain & bits[name]]
        for grain in range(1 << len(dimensions))
    }
    return rollup_with_distinct(silver, grouping_sets, counted="customer_name").select(
        "grain",
        *dimensions,
        "lines",
        "quantity",
        cents_to_dollars("sales_cents").alias("sales"),
        cents_to_dollars("profit_cents").alias("profit"),
        col("distinct").alias("customers"),
    )


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by city, state, region and grand total, with each row's share of its parent."""
    return place_rollup(read_clean(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales cube over year, category, region and segment."""
    table = Lake.create(spark, "sales_cube").gold("sales_cube")
    return table.overwrite(cube(read_clean(spark, data_dir))).read()
