"""Skew-resistant joins between a large DataFrame and a lookup table.

Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from
a shuffle and no downstream operator requires the partitioning. These joins do not rely on that.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType

from tillhouse.sources.workspace import materialize

MAX_BROADCAST_BYTES = 16 * 2**20

# File size statistics are trusted only if they are this factor above or below the broadcast limit.
_MARGIN = 16

# A key with more rows than this is hot, and is salted into slices of about this size.
ROWS_PER_SLICE = 250_000

# Only the largest keys are salted, so the hot key list can always be broadcast. Any other key has
# less than 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000

# Number of 64-bit words in the Bloom filter bitmap. A million keys set 3% of its bits.
BITMAP_WORDS = 2**19


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast.

    Plan statistics decide the clear cases without running a job: the total file size is tiny, or
    the projected columns are far too large. Otherwise the uncompressed row size is measured.
    """
    plan = table._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves()
    if sources.size() == 1 and sources.head().nodeName() == "LogicalRelation":
        if int(sources.head().stats().sizeInBytes()) * _MARGIN <= MAX_BROADCAST_BYTES:
            return True
        if int(plan.stats().sizeInBytes()) > MAX_BROADCAST_BYTES * _MARGIN:
            return False
    (size,) = table.selectExpr("sum(octet_length(to_json(struct(*))))").first()
    return (size or 0) <= MAX_BROADCAST_BYTES


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join against a table with few rows per key.

    Broadcasts the table if it is small enough, and otherwise falls back to ``salted_join``.
    Both sides may be read twice, so they should be materialised or cheap to compute.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)


def hybrid_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    uses: DataFrame,
    weight: str | None = None,
) -> DataFrame:
    """Run an inner ``lookup`` that broadcasts frequent keys and shuffles only the rest.

    The table's most frequent keys are broadcast, up to the size limit. Key frequencies come from
    ``uses``, such as the materialised source of ``rows``, to avoid recomputing upstream joins.
    If ``uses`` is pre-aggregated, ``weight`` names its count column. Frequencies affect only the
    join strategy for each row, never the result.
    """
    on = list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), on)
    freq_col = "_" * max(map(len, table.columns)) + "times"
    counts = uses.groupBy(*on).agg(
        (F.sum(weight) if weight else count("*")).alias(freq_col)
    )
    with_freq = materialize(
        table.join(counts, on, "left").withColumn(freq_col, zeroifnull(freq_col))
    )

    # Safe to collect: n rows have at most about sqrt(2n) distinct key frequencies.
    row_bytes = octet_length(to_json(struct(*table.columns)))
    sizes = sorted(
        with_freq.groupBy(freq_col).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    cumulative = zip(sizes, accumulate(size for _, size in sizes))
    cutoff = next(
        (row[freq_col] for row, total in cumulative if total > MAX_BROADCAST_BYTES), 0
    )
    frequent = with_freq.where(col(freq_col) > cutoff).drop(freq_col)
    infrequent = with_freq.where(col(freq_col) <= cutoff).drop(freq_col)

    remaining = rows.join(broadcast(frequent.select(*on)), on, "anti")
    if cutoff > ROWS_PER_SLICE:
        remaining = lookup(remaining, infrequent, on)
    else:
        # No hot keys remain. A shuffle hash join holds one table partition per task, with no sort.
        remaining = remaining.join(infrequent.hint("shuffle_hash"), on)
    return rows.join(broadcast(frequent), on).unionByName(remaining)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting hot keys so that no single task gets all of a key's rows.

    Supports the same join types as ``lookup``. A hot key's rows are spread across salt values, and
    its table rows are replicated for each value. Other keys are neither split nor replicated.
    """
    # Prefix the temporary columns to avoid name collisions on either side.
    prefix = "_" * max(map(len, rows.columns + table.columns))
    key_col, slices_col, salt_col = (
        prefix + name for name in ("key", "slices", "salt")
    )
    key_hash = _key_hash(rows, on)
    hot_keys = materialize(
        rows.groupBy(key_hash.alias(key_col))
        .agg(ceil(count("*") / ROWS_PER_SLICE).alias(slices_col))
        .where(col(slices_col) > 1)
        .orderBy(desc(slices_col))
        .limit(MAX_HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return rows.join(table, list(on), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_slices = df.withColumn(key_col, key_hash).join(
            broadcast(hot_keys), key_col, "left"
        )
        return with_slices.withColumn(salt_col, salt).drop(key_col, slices_col)

    # The partition ID spreads duplicate rows, and the hash spreads rows within a partition. Unlike
    # a random salt, both are deterministic across task retries.
    atomic_names = (
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    atomic_cols = (col(f"`{name.replace('`', '``')}`") for name in atomic_names)
    num_slices = coalesce(slices_col, lit(1))
    row_hash = F.hash(key_hash, *atomic_cols).cast("long") + spark_partition_id()
    salted_rows = add_salt(rows, pmod(row_hash, num_slices))
    replicated_table = add_salt(table, explode(sequence(lit(0), num_slices - 1)))
    return salted_rows.join(replicated_table, [*on, salt_col], how).drop(salt_col)


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches, without shuffling them.

    Only a bitmap of the table's key hashes is broadcast. Its size is fixed regardless of key count.
    """
    prefix = "_" * max(map(len, rows.columns))
    index_col = f"{prefix}place"
    bits_col = f"{prefix}bits"
    key_hash = _key_hash(rows, on)
    word_index = pmod(shiftright(key_hash, 6), BITMAP_WORDS)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = materialize(
        table.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    )
    probed = rows.join(broadcast(bitmap), word_index == col(index_col), "left")
    absent = zeroifnull(bits_col).bitwiseAND(mask) == 0
    return probed.where(absent).drop(index_col, bits_col), probed.where(~absent).drop(
        index_col, bits_col
    )


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    # Equal values of different types hash differently, so cast both sides to the types in ``rows``.
    key_schema = rows.select(*on).schema
    return xxhash64(*(col(field.name).try_cast(field.dataType) for field in key_schema))
