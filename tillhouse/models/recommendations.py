"""Popularity-based product recommendations, weighted by each customer's category affinity.

Products are ranked by buyer count within groups (the ``shelf`` column): one per category and one
for the whole catalogue. A product's score is its share of a group's purchases times the customer's
affinity for that group, maximised over its groups. Scores within a group follow popularity, so a
customer's best unpurchased products are among the group's top ``owned + limit``. Only those
candidates are scored, so cost scales with the purchase history rather than customers x products.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    lower,
    sequence,
    trim,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_per_group, with_running_totals
from tillhouse.sources.inputs import AS_OF, read_clean
from tillhouse.sources.workspace import materialize

_PURCHASE_KEY = ["customer_name", "product_name"]
_CATALOGUE = "catalogue"

# Fixed affinity for the whole catalogue. Category affinity is the number of products bought in it.
_GLOBAL_PRIOR_WEIGHT = 2

# Each customer's candidate ranks are generated in slices of this size to spread them across tasks.
_SLICE_SIZE = 256


def recommend(history: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` unpurchased products per customer, given cleaned order lines."""
    category = concat(lit("category "), lower(trim("product_category")))
    purchases = materialize(
        history.select(*_PURCHASE_KEY, category.alias("category")).distinct()
    )
    groups = array_compact(array(lit(_CATALOGUE), "category"))
    exploded = purchases.withColumn("shelf", explode(groups))

    # Every customer needs the top ranks, making them hot keys; only rare heavy buyers need more.
    ranks = _get_candidate_ranks(exploded, limit)
    products = _rank_products_by_group(exploded)
    is_top = col("place") <= _SLICE_SIZE
    candidates = lookup(
        ranks.where(is_top), products.where(is_top), ["shelf", "place"]
    ).union(
        ranks.where("first_place > 1").join(products.where(~is_top), ["shelf", "place"])
    )

    affinity = when(col("shelf") == _CATALOGUE, _GLOBAL_PRIOR_WEIGHT).otherwise(
        col("owned")
    )
    scored = (
        candidates.groupBy(_PURCHASE_KEY)
        .agg(F.max(col("share") * affinity).alias("score"))
        .join(purchases, _PURCHASE_KEY, "anti")
    )
    top_n = top_per_group(
        scored, ["customer_name"], [desc("score"), "product_name"], limit
    )
    return top_n.select("customer_name", "ranking", "product_name")


def _rank_products_by_group(purchases: DataFrame) -> DataFrame:
    """Return each product's popularity rank (``place``) and purchase ``share`` within its group."""
    popularity = purchases.groupBy("shelf", "product_name").agg(
        count("*").alias("buyers"), lit(1).alias("products")
    )
    sort_order = [desc("buyers"), "product_name"]
    return materialize(
        with_running_totals(
            popularity, ["shelf"], sort_order, ["buyers", "products"]
        ).selectExpr(
            "shelf",
            "running_products AS place",
            "product_name",
            "buyers / total_buyers AS share",
        )
    )


def _get_candidate_ranks(purchases: DataFrame, limit: int) -> DataFrame:
    """Return the ranks to score (``place``) and the ``owned`` count per customer and group."""
    max_rank = col("owned") + limit
    slice_end = least(col("first_place") + _SLICE_SIZE - 1, max_rank)
    return (
        purchases.groupBy("customer_name", "shelf")
        .agg(count("*").alias("owned"))
        .withColumn(
            "first_place", explode(sequence(lit(1), max_rank, lit(_SLICE_SIZE)))
        )
        .repartition("customer_name", "first_place")
        .withColumn("place", explode(sequence("first_place", slice_end)))
    )


def backtest_recommendations(silver: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Recommend as of 1 January of the year before ``as_of``; ``hit`` flags later purchases."""
    is_history = col("order_date") < lit(date(as_of.year - 1, 1, 1))
    holdout_purchases = silver.where(~is_history).select(_PURCHASE_KEY).distinct()
    return (
        recommend(silver.where(is_history))
        .join(holdout_purchases.withColumn("hit", lit(True)), _PURCHASE_KEY, "left")
        .selectExpr(
            "customer_name", "ranking", "product_name", "hit IS NOT NULL AS hit"
        )
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer, backtested on the following year's purchases."""
    return backtest_recommendations(read_clean(spark, data_dir))
