"""Level-wise mining of frequent itemsets of any size, starting from the frequent pairs.

An *occurrence* is a frequent itemset within a basket, together with its *tail*: the later items in
that basket that could still extend it. An item stays in a tail only while it extends the itemset's
parent to a frequent itemset, so tails shrink quickly and a basket's subsets are never enumerated.
Identical occurrences are aggregated into one weighted row. Unlike FP-growth, no task has to hold
all the baskets of a popular item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    sort_array,
)

from tillhouse.operators.cooccurrence import MAX_SMALL_BASKET_SIZE, count_cooccurrences
from tillhouse.operators.joins import lookup
from tillhouse.sources.workspace import materialize


def frequent_itemsets(items: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted sets of two or more items that occur in at least ``min_count`` baskets.

    The output columns are ``items`` and ``baskets`` (the support count). The input has one row per
    ``basket`` and ``item``, for frequent items only, which bounds basket size by the row count
    divided by ``min_count``.
    """
    pairs = count_cooccurrences(items, min_count)
    level = materialize(
        pairs.selectExpr("array(a) AS prefix", "b AS item", "shared AS baskets")
    )
    baskets = items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("tail")
    )
    occurrences = _build_singleton_occurrences(baskets)

    itemsets = level
    while not level.isEmpty():
        extensions = level.groupBy("prefix").agg(
            collect_list("item").alias("extensions")
        )
        pruned = (
            occurrences.where("size(tail) > 1")
            .transform(lookup, extensions, ["prefix"])
            .withColumn("tail", array_intersect("tail", "extensions"))
        )
        occurrences = materialize(
            _extend_prefixes(pruned)
            .groupBy("prefix", "tail")
            .agg(F.sum("weight").alias("weight"))
        )
        level = materialize(
            occurrences.select("prefix", "weight", explode("tail").alias("item"))
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("baskets"))
            .where(col("baskets") >= min_count)
        )
        itemsets = itemsets.union(level)
    return itemsets.selectExpr("array_append(prefix, item) AS items", "baskets")


def _build_singleton_occurrences(baskets: DataFrame) -> DataFrame:
    """Build the single-item occurrences, splitting large baskets across tasks."""
    small = baskets.where(f"size(tail) <= {MAX_SMALL_BASKET_SIZE}").selectExpr(
        "*", "0 AS first"
    )
    large_slices = baskets.where(f"size(tail) > {MAX_SMALL_BASKET_SIZE}").selectExpr(
        "*", f"explode(sequence(0, size(tail) - 1, {MAX_SMALL_BASKET_SIZE})) AS first"
    )
    return (
        small.union(large_slices.repartition("basket", "first"))
        .selectExpr(
            "*",
            f"posexplode(slice(tail, first + 1, {MAX_SMALL_BASKET_SIZE})) AS (place, item)",
        )
        .selectExpr(
            "array(item) AS prefix",
            "slice(tail, first + place + 2, size(tail)) tail",
            "1L weight",
        )
    )


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item except the last; later items form the new tail."""
    all_but_last = "slice(tail, 1, greatest(size(tail) - 1, 0))"
    return occurrences.selectExpr(
        "*", f"posexplode({all_but_last}) AS (place, item)"
    ).selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(tail, place + 2, size(tail)) AS tail",
        "weight",
    )
