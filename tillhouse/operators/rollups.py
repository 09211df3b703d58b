"""Additive sales measures and multi-grain rollups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions.money import cents

# The measures on a fact row. They are additive, so facts can be re-aggregated without loss.
MEASURE_COLUMNS = ("lines", "quantity", "sales_cents", "profit_cents")

# Maps each grain's label to its dimension columns.
Grains = Mapping[int | str, Sequence[str]]


def as_facts(silver: DataFrame) -> DataFrame:
    """Add the additive measure columns to clean order lines."""
    return silver.withColumns(
        {
            "lines": lit(1),
            "quantity": col("order_quantity"),
            "sales_cents": cents("sales"),
            "profit_cents": cents("profit"),
        }
    )


def sums(columns: Sequence[str] = MEASURE_COLUMNS) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def aggregate_measures(silver: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the measures of clean lines by key. Spark prunes any that the caller does not use."""
    return as_facts(silver).groupBy(*keys).agg(*sums())


def compare_with_previous_period(
    metrics_df: DataFrame, period_col: str, key: Sequence[str]
) -> DataFrame:
    """Return each metric's current (``new_``) and previous (``old_``) value per key and period.

    ``period_col`` holds the period number, and every other non-key column is a metric. A key
    present in only one of the two periods gets zeros for the other. Each row is exploded into both
    comparisons it belongs to, so this needs an aggregation rather than a self-join.
    """
    metric_cols = [
        name for name in metrics_df.columns if name not in (period_col, *key)
    ]
    return (
        metrics_df.withColumn("is_new", explode(lit([True, False])))
        .groupBy(expr(f"{period_col} + if(is_new, 0, 1)").alias(period_col), *key)
        .agg(
            *(
                expr(f"sum(if(is_new, 0, {name})) AS old_{name}")
                for name in metric_cols
            ),
            *(
                expr(f"sum(if(is_new, {name}, 0)) AS new_{name}")
                for name in metric_cols
            ),
        )
    )


def rollup_with_distinct(silver: DataFrame, grains: Grains, counted: str) -> DataFrame:
    """Compute the measures and an exact ``distinct`` count of ``counted`` at several grains.

    ``grain`` holds the label of the row's grain; dimensions outside that grain are null.

    A plain cube with a distinct count shuffles every (group, value) pair once per grain. Instead,
    lines are pre-aggregated to the finest grain and partitioned by the counted value. Rows are
    expanded to the other grains one value at a time, with the value's first occurrence in each
    group flagged, and streamed into the group totals, so no task buffers the expanded rows. A hot
    key is reduced to one row per finest-grain group before it is sent to a single task.
    """
    dimensions = list(
        dict.fromkeys(name for grain in grains.values() for name in grain)
    )
    is_hierarchy = all(
        set(grain) == set(dimensions[: len(grain)]) for grain in grains.values()
    )
    expand_grains = (
        _expand_hierarchical_grains if is_hierarchy else _expand_arbitrary_grains
    )
    return (
        expand_grains(silver, grains, dimensions, counted)
        .groupBy("grain", *dimensions)
        .agg(*sums(), count_if(col("is_first") & isnotnull(counted)).alias("distinct"))
    )


def _expand_hierarchical_grains(
    silver: DataFrame, grains: Grains, dimensions: Sequence[str], counted: str
) -> DataFrame:
    """Expand rows to each hierarchy level. One sort makes a value's rows adjacent in every group."""

    def build_grain_struct(label: int | str, grain: Sequence[str]) -> Column:
        group_cols = (
            expr(f"{name if name in grain else 'NULL'} AS {name}")
            for name in dimensions
        )
        is_duplicate = " AND ".join(
            f"_before.{name} <=> {name}" for name in (counted, *grain)
        )
        return struct(
            lit(label).alias("grain"),
            *group_cols,
            expr(f"NOT ({is_duplicate}) AS is_first"),
        )

    finest_df = aggregate_measures(silver, counted, *dimensions).repartition(counted)
    window = Window.partitionBy(counted).orderBy(*dimensions or [counted])
    lagged_df = finest_df.withColumn(
        "_before", lag(struct(counted, *dimensions)).over(window)
    )
    return lagged_df.select(
        counted,
        *MEASURE_COLUMNS,
        inline(array(*map(build_grain_struct, grains, grains.values()))),
    )


def _expand_arbitrary_grains(
    silver: DataFrame, grains: Grains, dimensions: Sequence[str], counted: str
) -> DataFrame:
    """Expand rows to any grains. A value's rows are re-sorted per grain and must fit in memory."""
    grain_masks = (
        struct(
            lit(label).alias("grain"),
            lit([d in grain for d in dimensions]).alias("kept"),
        )
        for label, grain in grains.items()
    )

    def project_to_grain(group: Column) -> Column:
        fields = (
            when(col("kept")[i], group[d]).alias(d) for i, d in enumerate(dimensions)
        )
        return struct(*fields)

    def is_first(group: Column, index: Column) -> Column:
        return ~group.eqNullSafe(get("copies", index - 1))

    # Keep each group's measures in a separate row, so they are not all shuffled to one task.
    finest_group = struct(*dimensions)
    partition_key = (counted, when(isnull(counted), finest_group))
    return (
        _aggregate_finest_grain(silver, dimensions, counted)
        .repartition(*partition_key)
        .groupBy(*partition_key)
        .agg(
            collect_list(finest_group).alias("own"), first("measures").alias("measures")
        )
        .select(counted, "measures", "own", inline(array(*grain_masks)))
        .withColumn("copies", sort_array(transform("own", project_to_grain)))
        .select(counted, "measures", "grain", inline(F.filter("copies", is_first)))
        .select(
            counted, "grain", *dimensions, "measures.*", lit(True).alias("is_first")
        )
    )


def _aggregate_finest_grain(
    silver: DataFrame, dimensions: Sequence[str], counted: str
) -> DataFrame:
    """Aggregate each finest-grain group to one row per counted value plus a null row, in one scan.

    Only the null row has ``measures``, which cover the whole group, so the value rows are shuffled
    without them.
    """
    value_and_null = explode(array_distinct(array(counted, lit(None))))
    finest_df = aggregate_measures(
        silver.withColumn(counted, value_and_null), counted, *dimensions
    )
    measures = when(isnull(counted), struct(*MEASURE_COLUMNS))
    return finest_df.select(counted, *dimensions, measures.alias("measures"))
