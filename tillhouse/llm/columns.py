"""Shared column expressions and helpers for running vectorised Arrow UDFs."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    make_valid_utf8,
    transform,
    when,
)

from tillhouse.llm.arrays import lengths_to_offsets

# Block size limits that bound task memory usage. An oversized row gets its own block.
BLOCK_BYTES = 2**19
BLOCK_ROWS = 2**13

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession, batch_bytes: int = 2**22) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Both the JVM and the Python worker hold several copies of each batch outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, batch_bytes)


def split_blocks(values: pa.Array, max_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of up to ``max_size`` string bytes or list elements, never splitting a row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows using ``split_blocks`` on one column, ignoring input batch boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        *full_blocks, last_block = split_blocks(table[column], max_size)
        yield from (
            pa.concat_batches(table[block].to_batches()) for block in full_blocks
        )
        pending = table[last_block].to_batches()
    if pending:
        # Release the source batches before yielding to avoid keeping two copies of a large block.
        pending, table, batch = [pa.concat_batches(pending)], None, None
        yield from pending


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_blocks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    max_size: int = BLOCK_BYTES,
) -> Column:
    """Apply an Arrow array-to-array function to a column, one block at a time."""

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = (pa.record_batch({"value": batch}) for batch in batches)
        for block in iter_row_blocks(record_batches, "value", max_size):
            yield func(block["value"])

    return arrow_udf(apply_to_blocks, return_type)(column)


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct goes through ``explode``, so it is evaluated only once even if downstream filters and
    projections reference its fields repeatedly.
    """
    temp_col = "_record" + "_" * max(map(len, df.columns))
    exploded = df.select("*", explode(array(struct_col)).alias(temp_col))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it inside a loop over an array."""
    return transform(array(value), body)[0]


def range_index(key: Column, bounds: Sequence, key_type: str = "bigint") -> Column:
    """Count the ascending ``bounds`` that are <= ``key`` by binary search. Null keys return 0."""
    lookup = from_json(lit(json.dumps(list(bounds))), f"array<{key_type}>")
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))] or [1]

    def advance(index: Column, step: Column) -> Column:
        return when(get(lookup, index + step - 1) <= key, index + step).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)
