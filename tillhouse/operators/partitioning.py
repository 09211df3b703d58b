"""Repartition rows to match a planned output file layout."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, element_at, lit, pmod


def repartition_by_group(
    df: DataFrame, group: Column, partition_counts: Mapping, row_hash: Column
) -> DataFrame:
    """Give each ``group`` value the number of dedicated partitions set in ``partition_counts``.

    Rows within a group are distributed by ``row_hash``. Groups must be low-cardinality, e.g. days.
    """
    if not partition_counts:
        return df
    group_index = array_position(lit(list(partition_counts)), group).cast("int")
    offset = element_at(lit([0, *accumulate(partition_counts.values())]), group_index)
    count = element_at(lit(list(partition_counts.values())), group_index)
    return df.repartitionById(
        sum(partition_counts.values()), (offset + pmod(row_hash, count)).cast("int")
    )
