"""Ranks, running totals and exact quantiles that avoid sorting a whole group in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillhouse.sources.workspace import materialize


def with_unique_id(df: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """Add a unique, non-consecutive ID to each row and materialize to keep the IDs stable."""
    sorted_df = df.sortWithinPartitions(*key)
    return materialize(sorted_df.withColumn(id_col, monotonically_increasing_id()))


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``ranking`` column.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each task
    emits at most ``limit`` rows per group regardless of group size.
    """
    ranking = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("ranking", ranking).where(col("ranking") <= limit)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum ``running_<measure>`` and the group total ``total_<measure>``.

    A plain window would send a whole group, or the whole table if ungrouped, to one task. Instead,
    rows are range-partitioned by the sort order. Each partition computes a local cumulative sum
    and adds the subtotal of the preceding partitions, taken from an offsets table with one row per
    partition and group. ``order_by`` must be unique within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_group": struct(lit(0).alias("_all"), *group_by),
                "_range": spark_partition_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_group",
            "_range",
            *(
                F.sum(name).over(preceding_window).alias(f"_start_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": zeroifnull(f"_start_{name}")
        + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_range"])
        .withColumns(running_totals)
        .select(*df.columns, *running_totals, *(f"total_{name}" for name in measures))
    )


def quantile(value_col: str, count_col: str, fraction: Fraction) -> Column:
    """Return an aggregate that selects the ``ceil(fraction * n)``-th smallest of n values.

    The input must be a histogram: one row per distinct value, with the ``running_`` and ``total_``
    columns for ``count_col``.
    """
    condition = f"running_{count_col} * {fraction.denominator} >= total_{count_col} * {fraction.numerator}"
    return expr(f"min(if({condition}, {value_col}, NULL))")
