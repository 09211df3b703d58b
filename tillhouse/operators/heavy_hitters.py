"""Weighted heavy hitters per group, in one pass and bounded memory, entirely within the JVM.

Spark's frequent items sketch (Anderson et al., 2017) counts rows, not weights. Each bit of the
weight therefore gets its own sketch, and the counts are scaled and summed. The errors scale in the
same proportion, so the single-sketch error bound also holds for the sum. The long tail of items
is never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, floor, spark_partition_id

from tillhouse.sources.workspace import materialize

# With very high probability, a sketch overestimates by at most this factor times its rows per
# slot. It omits items with counts below twice its error.
_ERROR_PER_SLOT = 3.5

# Maximum number of input partitions whose sketches are merged by a single task.
_PARTITIONS_PER_SKETCH = 64


def estimate_heavy_hitters(
    df: DataFrame, group_col: str, item_col: str, weight_col: str, counters: int
) -> DataFrame:
    """Return candidate heavy hitters with their weight ``estimate`` and exact group ``total``.

    Groups and items must be non-null, and weights must be positive integers. Regardless of row
    order, an estimate never exceeds the true weight and undercounts by at most
    ``total / (counters + 1)``. The weight of any omitted item is within the same bound.
    """
    slots = 2 ** int(2 * _ERROR_PER_SLOT * (counters + 1)).bit_length()
    capacity = slots * 3 // 4
    sketches = (
        df.select(group_col, item_col, col(weight_col).cast("bigint"))
        .toDF("group", "item", "weight")
        .withColumn("shard", floor(spark_partition_id() / _PARTITIONS_PER_SKETCH))
        .withColumn("digit", expr("explode(sequence(0, length(bin(weight)) - 1))"))
        .where("bit_get(weight, digit) = 1")
        .groupBy("group", "shard", "digit")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k(item, {capacity}, {capacity}) AS top"),
        )
    )
    error_sql = (
        f"least(bigint({_ERROR_PER_SLOT} * rows / {slots}), array_min(top.count) DIV 2)"
    )
    # A null sentinel item holds the group total.
    counts_sql = """inline(array_append(
        transform(top, found -> struct(found.item AS item, found.count - error AS times)),
        struct(NULL AS item, rows AS times)))"""
    merged = materialize(
        sketches.withColumn("error", expr(error_sql))
        .selectExpr("group", "digit", counts_sql)
        .groupBy("group", "item")
        .agg(expr("sum(shiftleft(times, digit)) AS estimate"))
    )
    totals = merged.where("item IS NULL").select(
        "group", col("estimate").alias("total")
    )
    items = merged.where("item IS NOT NULL").join(totals, "group")
    threshold = col("total") * (1 / (counters + 1) - 2 * _ERROR_PER_SLOT / slots)
    return items.where(col("estimate") > threshold).toDF(
        group_col, item_col, "estimate", "total"
    )
