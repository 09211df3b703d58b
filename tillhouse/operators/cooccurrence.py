"""Exact co-occurrence counts for item pairs, for baskets of any size.

Enumerating a basket's pairs is quadratic, so it is done directly only for baskets of bounded size.
Larger ones go through a prefix filter (Chaudhuri et al., 2006). With a minimum support of ``m``,
each item can defer its ``m - 1`` largest baskets, and every frequent pair still co-occurs in a
basket that neither item deferred. Deferred baskets are only probed for candidates found elsewhere,
so a catch-all order containing the whole catalogue generates no pairs. A candidate is stored for
probing only if its items' large baskets could bring it up to the minimum support.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.sources.workspace import materialize

MAX_SMALL_BASKET_SIZE = 256

_PAIR_EXPRESSIONS = (
    "a.item AS a",
    "b.item AS b",
    "least(a.slack, b.slack) AS slack",
    "1L AS shared",
)


def count_cooccurrences(
    items: DataFrame, min_count: int, size_threshold: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return item pairs ``a < b`` whose ``shared`` basket count is at least ``min_count``.

    ``items`` has one row per ``basket`` and ``item``. It is read several times, so it should be
    materialised. ``size_threshold`` affects only the execution strategy, not the result.
    """
    sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_sizes = materialize(sizes.where(col("size") > size_threshold))
    if large_sizes.isEmpty():
        return _count_pairs(
            _generate_small_basket_pairs(items.withColumn("slack", lit(0))), min_count
        )

    large = materialize(lookup(items, large_sizes, ["basket"]))
    # A pair's count can grow by at most one for each large basket containing both items.
    item_slack = materialize(large.groupBy("item").agg(count("*").alias("slack")))
    small = lookup(
        lookup(items, large_sizes, ["basket"], "anti"), item_slack, ["item"], "left"
    )
    deferred = materialize(
        top_per_group(large, ["item"], [desc("size"), "basket"], min_count - 1)
    )
    retained = materialize(
        lookup(large, item_slack, ["item"]).join(deferred, ["basket", "item"], "anti")
    )
    pairs = _generate_small_basket_pairs(small.fillna({"slack": 0})).union(
        _generate_large_basket_pairs(retained, size_threshold)
    )
    candidates = materialize(_count_pairs(pairs, min_count))
    partial_counts = candidates.union(
        _count_deferred_pairs(candidates, deferred, retained)
    )
    return _count_pairs(partial_counts.withColumn("slack", lit(0)), min_count)


def _count_pairs(pairs: DataFrame, min_count: int) -> DataFrame:
    """Sum ``shared`` per pair and keep the pairs where ``shared + slack >= min_count``."""
    pair_counts = pairs.groupBy("a", "b", "slack").agg(F.sum("shared").alias("shared"))
    return pair_counts.where(f"shared + slack >= {min_count}").drop("slack")


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    return (
        items.groupBy("basket")
        .agg(sort_array(collect_list(struct("item", "slack"))).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, a)")
        .selectExpr("a", "explode(slice(items, place + 2, size(items))) AS b")
        .selectExpr(*_PAIR_EXPRESSIONS)
    )


def _generate_large_basket_pairs(items: DataFrame, slice_size: int) -> DataFrame:
    """Generate pairs with a salted self-join, so that no single task processes a whole basket."""
    num_slices = ceil(col("size") / slice_size)
    entry = struct("item", "slack")
    sliced = items.withColumns({"slices": num_slices, "entry": entry})
    left = sliced.selectExpr(
        "basket", "pmod(xxhash64(item), slices) AS slice", "entry AS a"
    )
    right = sliced.selectExpr(
        "basket", "explode(sequence(0, slices - 1)) AS slice", "entry AS b"
    )
    pairs = left.join(right.hint("merge"), ["basket", "slice"])
    return pairs.where("a.item < b.item").selectExpr(*_PAIR_EXPRESSIONS)


def _count_deferred_pairs(
    candidates: DataFrame, deferred: DataFrame, retained: DataFrame
) -> DataFrame:
    """Count the co-occurrences of candidate pairs in baskets deferred by one or both items."""
    by_item = materialize(
        deferred.groupBy("item").agg(collect_list("basket").alias("baskets"))
    )
    pairs = materialize(
        candidates.select("a", "b")
        .transform(lookup, by_item.toDF("a", "aside_a"), ["a"])
        .transform(lookup, by_item.toDF("b", "aside_b"), ["b"])
    )
    probes = pairs.selectExpr(
        "a", "b", "stack(2, a, aside_b, b, aside_a) AS (item, baskets)"
    )
    probes = probes.select("a", "b", "item", explode("baskets").alias("basket"))
    one_deferred = lookup(probes, retained, ["basket", "item"], "semi").selectExpr(
        "a", "b", "1L AS shared"
    )
    both_deferred = pairs.selectExpr(
        "a", "b", "size(array_intersect(aside_a, aside_b)) AS shared"
    )
    return one_deferred.union(both_deferred)
