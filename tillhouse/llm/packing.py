"""Order-preserving packing of documents into training sequences.

Documents are concatenated into one token stream, and dynamic programming selects the sequence
boundaries. The cost of a sequence is its padding plus a truncation penalty: zero at a document
boundary, small at a sentence boundary, and larger mid-sentence.

The stream is split into shards of consecutive documents, and each shard is solved exactly. Shards
are derived only from keys and text sizes, so with unique keys the result is independent of input
partitioning. The text is shuffled once and tokenised once, after the shuffle.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from tillhouse.llm.arrays import Ragged, ranges
from tillhouse.llm.bpe import ENCODING_BLOCK_BYTES, BytePairCodec
from tillhouse.llm.columns import range_index, iter_row_blocks, sanitize_text
from tillhouse.llm.groups import Batches, map_groups
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.workspace import materialize

# Shard start keys are sent to every task, so the shard count is capped. Past this limit, shards
# grow instead, and each is solved in consecutive blocks of the usual size.
MAX_SHARDS = 100_000

# Sort key for the token stream. Null keys sort first.
_SORT_KEY = f"coalesce(id, {-(2**63)}L)"

_PIECES_SCHEMA = """id long, start long, length long, ids binary, doc_tokens long, sequence_id long,
    offset long"""


@dataclass(frozen=True)
class PackingPolicy:
    """Window size, end-of-document token id, and cut penalties measured in padding tokens.

    A sentence may be cut after every ``sentence_stride`` tokens, so any text can be packed.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    sentence_stride: int = 32
    shard_bytes: int = ENCODING_BLOCK_BYTES

    def __post_init__(self):
        if min(self.window, self.sentence_stride, self.shard_bytes) < 1:
            raise ValueError(
                "The window, the sentence stride and the shard size must be positive"
            )


def pack(
    documents: DataFrame,
    codec: BytePairCodec,
    policy: PackingPolicy = PackingPolicy(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences in integer ``key`` order, returning one row per piece.

    A piece contains ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``,
    and is placed at ``offset`` in its sequence. ``ids`` stores them as little-endian unsigned
    32-bit integers. Every token belongs to exactly one piece. ``sequence_id`` increases in stream
    order but has gaps between shards.

    A null or empty text produces only the end-of-document token. Null keys sort first, ties are
    ordered by text, and duplicate rows are all packed. Rows of a key that fills several shards are
    distributed across them and ordered by text within each. Other columns are ignored, and empty
    input produces no pieces.
    """
    texts = documents.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    shard = _assign_shard(_compute_shard_starts(texts, policy.shard_bytes))
    pack_shard = partial(_pack_shard, codec=codec, rules=_CutRules(codec, policy))
    sharded = texts.withColumn("shard", shard)
    pieces = map_groups(
        sharded, ["shard"], pack_shard, _PIECES_SCHEMA, order=["id", "text"]
    )
    return pieces.withColumnRenamed("id", key)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``n_tokens`` and padded ``ids``."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cuts, from the first position to the last, that minimise padding plus penalties.

    Total padding is the number of windows times ``window``, minus the fixed token count. The cost
    of a position is therefore ``window`` plus its penalty plus the minimum cost within the
    preceding window. A monotonic queue tracks this sliding-window minimum in linear time.
    """
    queue = deque([(0, positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - window:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += window + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


class _CutRules:
    """Rules that define the candidate cut positions in a token stream and their penalties."""

    def __init__(self, codec: BytePairCodec, policy: PackingPolicy):
        def match_tokens(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(codec.tokens, pattern).to_numpy(
                zero_copy_only=False
            )

        self.policy = policy
        self._ends_line = match_tokens(r"\n$")
        self._ends_sentence = match_tokens(r"""[.!?]["')\]]*$""")
        self._starts_word = match_tokens("^ ")

    def candidates(self, documents: Ragged) -> tuple[list[int], list[int]]:
        """Return the sorted positions before which the stream may be cut, and their penalties."""
        ids, policy = documents.values, self.policy
        is_boundary = np.zeros(len(ids) + 1, bool)
        is_boundary[1:-1] = self._ends_sentence.take(ids[:-1]) & self._starts_word.take(
            ids[1:]
        )
        is_boundary[1:] |= self._ends_line.take(ids)
        is_boundary[documents.offsets] = True
        ends = np.flatnonzero(is_boundary)

        stride = min(policy.sentence_stride, policy.window)
        n_inner = (np.diff(ends) - 1) // stride
        inner_cuts = np.repeat(ends[:-1], n_inner) + stride * ranges(
            np.ones_like(n_inner), n_inner
        )
        cuts = np.sort(np.concatenate([ends, inner_cuts]))
        penalties = np.where(
            is_boundary[cuts], policy.sentence_penalty, policy.mid_sentence_penalty
        )
        penalties[np.searchsorted(cuts, documents.offsets)] = 0
        return cuts.tolist(), penalties.tolist()


def _compute_shard_starts(texts: DataFrame, shard_bytes: int) -> list[int]:
    """Return the start key of each shard after the first, using a running total of text sizes.

    A key whose rows fill several shards is listed once per shard.
    """
    size = F.sum(octet_length("text") + 1).alias("size")
    n_rows = count("*").alias("rows")
    key_sizes = materialize(
        texts.groupBy(expr(_SORT_KEY).alias("id")).agg(size, n_rows)
    )
    shard_size = f"greatest({shard_bytes}, total_size DIV {MAX_SHARDS} + 1)"
    shards = (
        with_running_totals(key_sizes, [], ["id"], ["size"])
        .groupBy(expr(f"(running_size - size) DIV {shard_size}"))
        .agg(F.min("id"), F.max("id"), expr(f"max(least(rows, size DIV {shard_size}))"))
    )
    start_keys = []
    # Only the last key in a shard can have more data than the shard size.
    for _, min_key, max_key, n_shards in shards.collect():
        start_keys += [min_key, *[max_key] * n_shards] if n_shards > 1 else [min_key]
    return sorted(start_keys)[1:]


def _assign_shard(start_keys: list[int]) -> Column:
    """Assign each row to the last shard that starts at or before its key.

    If several shards start at that key, its rows are salted across them.
    """
    last_shard = range_index(expr(_SORT_KEY), start_keys)
    if len(set(start_keys)) == len(start_keys):
        return last_shard
    n_key_shards = last_shard - range_index(
        expr(f"try_subtract({_SORT_KEY}, 1)"), start_keys
    )
    # The partition id spreads out even duplicate rows, and is stable across task retries.
    salt = F.hash("text", spark_partition_id())
    return last_shard - pmod(salt, greatest(n_key_shards, lit(1)))


def _pack_shard(batches: Batches, codec: BytePairCodec, rules: _CutRules) -> Batches:
    policy, sequence_offset = rules.policy, 0
    # A shard's last document can exceed the size limit; leave headroom to avoid an extra block.
    for block in iter_row_blocks(batches, "text", 2 * policy.shard_bytes):
        encoded = codec.encode(block["text"])
        stream = np.insert(encoded.values, encoded.offsets[1:], policy.end_id).astype(
            "<u4"
        )
        documents = Ragged(stream, encoded.offsets + np.arange(len(encoded) + 1))
        cuts = np.array(find_optimal_cuts(*rules.candidates(documents), policy.window))

        pieces = Ragged(stream, np.union1d(cuts, documents.offsets))
        starts = pieces.offsets[:-1]
        doc_idx = np.searchsorted(documents.offsets, starts, "right") - 1
        sequence_idx = np.searchsorted(cuts, starts, "right") - 1
        yield pa.record_batch(
            {
                "id": block["id"].take(doc_idx),
                "start": starts - documents.offsets[doc_idx],
                "length": pieces.lengths,
                "ids": pieces.to_binary(),
                "doc_tokens": documents.lengths[doc_idx],
                "sequence_id": (block["shard"][0].as_py() << 32)
                + sequence_offset
                + sequence_idx,
                "offset": starts - cuts[sequence_idx],
            }
        )
        sequence_offset += len(cuts) - 1
