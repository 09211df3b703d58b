"""Apply Python functions to groups of rows streamed as Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import run_offsets

Batches = Iterable[pa.RecordBatch]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Batches],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each group through ``func``, sorted by ``order``. Keys must be non-null integers.

    Many small groups share one Arrow batch, and a large group is never held fully in memory unless
    ``func`` collects it.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_offsets(*key_columns).tolist()):
                yield [column[start] for column in key_columns], batch[start:end]

    def process_partition(batches: Batches) -> Batches:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(batch for _, batch in group)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_df.mapInArrow(process_partition, schema)
