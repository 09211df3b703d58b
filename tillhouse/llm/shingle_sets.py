"""Build a compressed word shingle set per document, globally ordered by ascending frequency.

Two optimizations shrink the sets without changing any overlap. A shingle unique to one document
only contributes to that document's set size. Shingles that occur in exactly the same documents
always match together, so they are merged into one *token* weighted by the shingle count.

The texts are read once and never shuffled:

1. Each block of texts sends its distinct shingles, eight bytes each, to hash buckets. Each entry
   includes the ID of its posting list (the documents that contain it), which is stored in the block
   metadata. A shingle shared by a third of the corpus is therefore sent only once per block.
2. Each bucket aggregates its postings and returns the tokens of the shared shingles to the blocks.
3. Each block uses its posting lists to assign these tokens to its documents.

In the intermediate schemas, ``roster`` holds the block metadata and ``circles`` the posting list IDs.

Shingles are compared by hash: 64 bits within a block, and the bucket bits plus 42 across blocks.
The bucket count scales with the corpus, so the collision probability per shingle does not grow.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillhouse.llm.arrays import Ragged, lengths_to_offsets, run_offsets, splitmix64
from tillhouse.llm.columns import split_blocks, iter_row_blocks
from tillhouse.llm.groups import Batches, map_groups
from tillhouse.llm.words import Words

# A block has fewer posting lists than half its size in bytes, so their IDs fit in 22 bits.
MAX_BLOCK_BYTES = 2**23
_POSTING_LIST_BITS = np.uint64(22)
_POSTING_LIST_MASK = np.uint64(2**22 - 1)

_MIN_BUCKETS = 256
_TEXT_BYTES_PER_BUCKET = 2**23

_BLOCK_METADATA_TYPE = pa.struct(
    [
        (name, pa.list_(pa.int64()))
        for name in ("ids", "sizes", "members", "circle_offsets")
    ]
)
_BLOCK_METADATA_COLUMN = f"roster struct<{', '.join(f'{field.name}: array<long>' for field in _BLOCK_METADATA_TYPE)}>"
_POSTINGS_SCHEMA = f"bucket long, block long, shingles binary, holders binary, {_BLOCK_METADATA_COLUMN}"
_SHARED_SHINGLES_SCHEMA = (
    f"block long, circles binary, tokens binary, {_BLOCK_METADATA_COLUMN}"
)
_SETS_SCHEMA = """id long, size long, shared long, tokens array<long>, weights array<long>,
    probe_prefix long, index_prefix long"""


def build_ordered_sets(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Build the shingle set for each (``id``, ``text``) row. Both columns must be non-null.

    ``size`` counts the distinct shingles and ``shared`` those that also occur in other rows.
    ``tokens`` is sorted ascending, and is empty if too few shingles are shared to reach the
    threshold. For prefix filtering, the first common token of two similar sets is within the first
    ``probe_prefix`` tokens of the larger set and the first ``index_prefix`` of the smaller one.
    """
    if not 0 < block_bytes <= MAX_BLOCK_BYTES:
        raise ValueError(f"A block holds from 1 to {MAX_BLOCK_BYTES} bytes")
    (total_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    num_buckets = max(_MIN_BUCKETS, (total_bytes or 0) // _TEXT_BYTES_PER_BUCKET)

    def emit_postings(batches: Batches) -> Batches:
        blocks = iter_row_blocks(batches, "text", block_bytes)
        for block_id, rows in enumerate(blocks, TaskContext.get().partitionId() << 32):
            yield _partition_postings(rows, block_id, width, num_buckets)

    def assign_tokens(batches: Batches) -> Batches:
        yield _build_block_sets(pa.Table.from_batches(batches), threshold)

    # Sort so that a retried task builds the same blocks as the original attempt.
    postings = texts.sortWithinPartitions("id", "text").mapInArrow(
        emit_postings, _POSTINGS_SCHEMA
    )
    shared_shingles = map_groups(
        postings, ["bucket"], _find_shared_shingles, _SHARED_SHINGLES_SCHEMA
    )
    return map_groups(shared_shingles, ["block"], assign_tokens, _SETS_SCHEMA)


def _build_postings(texts: pa.Array, width: int) -> tuple[np.ndarray, Ragged]:
    """Return a block's distinct shingle hashes in ascending order and the rows containing each."""
    chunks = [
        Words.of(Ragged.of_bytes(pc.ascii_lower(texts[chunk]))).shingles(width)
        for chunk in split_blocks(texts)
    ]
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    shingles = Ragged(
        np.concatenate([chunk.values for chunk in chunks]), lengths_to_offsets(lengths)
    )
    order = np.argsort(shingles.values, kind="stable")
    hashes = shingles.values[order]
    rows = shingles.owners(np.uint16)[order]
    unique_indices = run_offsets(hashes, rows)[:-1]
    hashes = hashes[unique_indices]
    rows = rows[unique_indices]
    offsets = run_offsets(hashes)
    return hashes[offsets[:-1]], Ragged(rows, offsets)


def _partition_postings(
    rows: pa.RecordBatch, block_id: int, width: int, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition a block's shingles into one row per non-empty bucket, then a metadata row."""
    hashes, postings = _build_postings(rows["text"], width)
    list_ids, unique_list_hashes = pd.factorize(
        postings.holding(splitmix64(postings.values)).sums()
    )
    representatives = np.zeros(len(unique_list_hashes), np.int64)
    representatives[list_ids] = np.arange(len(list_ids))
    unique_lists = postings.take(representatives)
    metadata = {
        "ids": rows["id"].to_numpy(),
        "sizes": np.bincount(postings.values, minlength=len(rows)),
        "members": unique_lists.values.astype(np.int64),
        "circle_offsets": unique_lists.offsets,
    }

    bucket_ids = (hashes >> np.uint64(32)).astype(np.int64) * num_buckets >> 32
    starts = run_offsets(bucket_ids)
    offsets = np.append(starts, len(hashes))
    entries = hashes << _POSTING_LIST_BITS | list_ids.view(np.uint64)
    return pa.record_batch(
        {
            "bucket": np.append(bucket_ids[starts[:-1]], -1 - block_id),
            "block": np.full(len(starts), block_id),
            "shingles": Ragged(entries, offsets).to_binary(),
            "holders": Ragged(postings.lengths.astype(np.uint16), offsets).to_binary(),
            "roster": pa.array(
                [None] * (len(starts) - 1) + [metadata], _BLOCK_METADATA_TYPE
            ),
        }
    )


def _unpack_arrays(column: pa.ChunkedArray, dtype: type) -> Ragged:
    packed = Ragged.of_bytes(column.combine_chunks())
    return Ragged(packed.values.view(dtype), packed.offsets // np.dtype(dtype).itemsize)


def _find_shared_shingles(batches: Batches) -> Batches:
    """Yield the tokens of a bucket's shared shingles per source block. Metadata passes through."""
    postings = pa.Table.from_batches(batches)
    block_ids = postings["block"].to_numpy()
    entries = _unpack_arrays(postings["shingles"], np.uint64)
    list_ids = entries.values & _POSTING_LIST_MASK
    list_hashes = splitmix64(
        np.repeat(splitmix64(block_ids), entries.lengths) + list_ids
    )

    order = np.argsort(entries.values)
    shingles = Ragged(order, run_offsets(entries.values[order] >> _POSTING_LIST_BITS))
    doc_counts = shingles.holding(
        _unpack_arrays(postings["holders"], np.uint16).values[order]
    ).sums()
    # A token packs seven high bits of log document frequency with a hash of the document set.
    log_frequency = np.minimum(3 * np.log2(doc_counts), 127).astype(np.uint64)
    doc_set_hashes = shingles.holding(list_hashes[order]).sums()
    shingle_tokens = (
        log_frequency << np.uint64(56) | doc_set_hashes >> np.uint64(8)
    ) * (doc_counts > 1)

    tokens = np.empty(len(order), np.int64)
    tokens[order] = np.repeat(shingle_tokens, shingles.lengths)
    shared_tokens = entries.holding(tokens).where(tokens != 0)
    result = pa.record_batch(
        {
            "block": block_ids,
            "circles": shared_tokens.holding(
                list_ids[tokens != 0].astype(np.uint32)
            ).to_binary(),
            "tokens": shared_tokens.to_binary(),
            "roster": postings["roster"].combine_chunks(),
        }
    )
    yield result.filter(pc.or_(result["roster"].is_valid(), shared_tokens.lengths > 0))


def _build_block_sets(shared_shingles: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    (metadata,) = shared_shingles["roster"].drop_null()
    ids, sizes, *posting_arrays = (
        metadata[field.name].values.to_numpy() for field in _BLOCK_METADATA_TYPE
    )
    postings = Ragged(*posting_arrays).take(
        _unpack_arrays(shared_shingles["circles"], np.uint32).values
    )
    tokens = np.repeat(
        _unpack_arrays(shared_shingles["tokens"], np.int64).values, postings.lengths
    )
    rows = postings.values

    numerator, denominator = threshold.as_integer_ratio()
    shared_counts = np.bincount(rows, minlength=len(ids))
    candidates = np.flatnonzero(
        (denominator * shared_counts >= numerator * sizes)[rows]
    )
    order = candidates[np.lexsort((tokens[candidates], rows[candidates]))]
    runs = run_offsets(rows[order], tokens[order])
    rows = rows[order[runs[:-1]]]
    tokens = tokens[order[runs[:-1]]]
    sets = Ragged(tokens, np.searchsorted(rows, np.arange(len(ids) + 1)))

    # Upper bound on the overlap with another set if no earlier token matches.
    max_overlap = runs[sets.offsets[rows + 1]] - runs[:-1]
    in_probe_prefix = denominator * max_overlap >= numerator * sizes[rows]
    in_index_prefix = (denominator + numerator) * max_overlap >= 2 * numerator * sizes[
        rows
    ]
    return pa.record_batch(
        {
            "id": ids,
            "size": sizes,
            "shared": shared_counts,
            "tokens": sets.to_lists(),
            "weights": sets.holding(np.diff(runs)).to_lists(),
            "probe_prefix": sets.holding(in_probe_prefix).sums(),
            "index_prefix": sets.holding(in_index_prefix).sums(),
        }
    )
