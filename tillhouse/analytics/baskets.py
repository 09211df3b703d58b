"""Market basket analysis. A basket is the set of distinct products in an order's cleaned lines."""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, expr, sort_array

from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import count_cooccurrences
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_unique_id
from tillhouse.sources.inputs import read_clean
from tillhouse.sources.workspace import materialize


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets built from cleaned order lines.

    ``products`` maps each ``product_name`` to a numeric ID, ``item``, and its ``orders`` count.
    Pairs and itemsets are built from the IDs, because names can be hundreds of characters long.
    """

    lines: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, silver: DataFrame) -> "Baskets":
        """Build and materialize the baskets, excluding lines with a null ``order_id``."""
        order_lines = silver.where("order_id IS NOT NULL")
        lines = materialize(
            order_lines.selectExpr("order_id AS basket", "product_name").distinct()
        )
        products = lines.groupBy("product_name").agg(F.count("*").alias("orders"))
        return cls(lines, with_unique_id(products, ["product_name"], "item"))

    def count(self) -> int:
        """Return the number of baskets."""
        return self.lines.select("basket").distinct().count()

    def common(self, min_orders: int) -> DataFrame:
        """Return the ID, name and order count of products in at least ``min_orders`` baskets."""
        frequent_products = self.products.where(col("orders") >= min_orders)
        return frequent_products.select("item", "product_name", "orders")

    def contents(self, min_orders: int) -> DataFrame:
        """Return ``basket`` and ``item`` for products in at least ``min_orders`` baskets."""
        items = lookup(self.lines, self.common(min_orders), ["product_name"])
        return materialize(items.select("basket", "item"))

    def pairs(self, min_shared: int) -> DataFrame:
        """Return item pairs ``a`` and ``b`` that co-occur in at least ``min_shared`` baskets.

        Each side has ``name_`` and ``orders_`` columns; ``shared`` is the co-occurrence count.
        """
        pairs = materialize(count_cooccurrences(self.contents(min_shared), min_shared))
        for side in ("a", "b"):
            products = self.common(min_shared).toDF(
                side, f"name_{side}", f"orders_{side}"
            )
            pairs = lookup(pairs, products, [side])
        return pairs


def product_pairs(silver: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return co-occurring product pairs, each in name order, with confidence and lift."""
    baskets = Baskets.of(silver)
    pair = "struct(name_a AS name, orders_a AS orders), struct(name_b AS name, orders_b AS orders)"
    return (
        baskets.pairs(min_shared)
        .selectExpr(f"least({pair}) AS first", f"greatest({pair}) AS second", "shared")
        .selectExpr(
            "first.name AS product_a",
            "second.name AS product_b",
            "shared AS orders_both",
            "first.orders AS orders_a",
            "second.orders AS orders_b",
            "shared / first.orders AS confidence",
            f"double(shared) * {baskets.count()} / (double(first.orders) * second.orders) AS lift",
        )
    )


def frequent_product_sets(
    silver: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return itemsets of two or more products that meet both ``min_orders`` and ``min_support``."""
    baskets = Baskets.of(silver)
    basket_count = baskets.count()
    threshold = max(min_orders, ceil(basket_count * min_support))
    return (
        frequent_itemsets(baskets.contents(threshold), threshold)
        .withColumn("item", explode("items"))
        .transform(lookup, baskets.common(threshold), ["item"])
        .groupBy("items", "baskets")
        .agg(sort_array(collect_list("product_name")).alias("products"))
        .selectExpr(
            "products",
            "size(products) AS size",
            "baskets AS orders",
            f"try_divide(baskets, {basket_count}) AS support",
        )
    )


def linked_families(
    silver: DataFrame, min_shared: int = 3, min_overlap: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    An edge joins two products if they share at least ``min_shared`` baskets and their Jaccard
    similarity is at least ``min_overlap``. ``family`` is the component's first product name in
    sort order, and ``links`` is the product's degree.
    """
    baskets = Baskets.of(silver)
    union_size = expr("orders_a + orders_b - shared")
    is_edge = (
        col("shared") * min_overlap.denominator >= union_size * min_overlap.numerator
    )
    edges = materialize(baskets.pairs(min_shared).where(is_edge).select("a", "b"))
    endpoints = edges.select(explode(array("a", "b")).alias("item"))
    members = materialize(
        baskets.products.join(
            connected_components(edges).toDF("item", "component"), "item", "left"
        )
        .join(endpoints.groupBy("item").count(), "item", "left")
        .selectExpr(
            "product_name",
            "nvl(component, item) AS component",
            "nvl(count, 0) AS links",
        )
    )
    families = members.groupBy("component").agg(
        F.min("product_name").alias("family"), F.count("*").alias("family_size")
    )
    return lookup(members, materialize(families), ["component"]).select(
        "product_name", "family", "family_size", "links"
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with confidence and lift."""
    return product_pairs(read_clean(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of two or more products that are frequently bought together."""
    return frequent_product_sets(read_clean(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families linked, directly or transitively, by shared orders."""
    return linked_families(read_clean(spark, data_dir))
