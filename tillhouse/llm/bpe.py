"""Byte-level BPE using forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so there is always
a token boundary between them. Combined with the pre-tokenizer's boundaries, this yields short
fragments that can be encoded independently. The fragments in a block are deduplicated and merged
in vectorised passes, and each text's ids are the concatenation of its fragments' ids.

Ids and decoded texts match the ``tokenizers`` library without added special tokens, truncation or
padding. Encoding and decoding are both row-wise and require no shuffle.
"""

import heapq
import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import Ragged, lengths_to_offsets
from tillhouse.llm.columns import map_blocks, sanitize_text
from tillhouse.llm.pretokens import PreTokenizer

# Larger blocks contain more duplicate fragments, which only need to be encoded once.
ENCODING_BLOCK_BYTES = 2**21

# Vectorised merging takes one pass per merge, so longer fragments are merged separately via a heap.
_LONG_FRAGMENT = 64
_NO_MERGE = 2**30
_TOMBSTONE = -1


def encode(df: DataFrame, codec: "BytePairCodec", text_col: str = "text") -> DataFrame:
    """Tokenize each full text into an ``ids`` column, replacing any existing column of that name.

    Null or empty text produces an empty list. Special token strings are encoded as those tokens.
    All rows are preserved, including duplicates, and empty input produces empty output.
    """

    def encode_block(texts: pa.Array) -> pa.Array:
        return codec.encode(texts).to_lists()

    ids = map_blocks(
        encode_block, sanitize_text(text_col), "array<int>", ENCODING_BLOCK_BYTES
    )
    return df.withColumn("ids", ids)


def decode(df: DataFrame, codec: "BytePairCodec", ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a ``decoded`` column, replacing any existing column of that name.

    A null or empty list produces an empty string. Null and unknown ids are skipped, special tokens
    are included as text, and invalid UTF-8 becomes U+FFFD. All rows are preserved.
    """
    return df.withColumn("decoded", map_blocks(codec.decode, col(ids_col), "string"))


class BytePairCodec:
    """A byte-level BPE tokenizer. Its lookup tables (a few megabytes) are sent to every task."""

    def __init__(self, config: dict):
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        by_id = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        self._special = {t["content"].encode(): t["id"] for t in config["added_tokens"]}
        by_id |= {token_id: token for token, token_id in self._special.items()}
        self.tokens = pa.array(
            [by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary()
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._pairs = pd.Index([vocab[a] << 32 | vocab[b] for a, b in merges])
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._byte_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

        tokens = Ragged.of_bytes(self.tokens)
        self._forces_cut = np.ones(2**16, bool)
        self._forces_cut[_byte_pairs(tokens.values)[np.diff(tokens.owners()) == 0]] = (
            False
        )
        self._pre_tokenizer = PreTokenizer()

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a ``tokenizer.json``. Only the submitting machine needs the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode a block of texts as token ids."""
        data = Ragged.of_bytes(texts)
        boundaries = np.flatnonzero(self.cuts(data))
        fragments = Ragged(data.values, boundaries).to_binary().dictionary_encode()
        ids = self._encode_fragments(fragments.dictionary).take(
            fragments.indices.to_numpy()
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode a block of token id lists to strings."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        ids = Ragged(
            pc.list_flatten(lists).fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.tokens)))
        tokens = Ragged.of_bytes(self.tokens.take(ids.values))
        texts = Ragged(tokens.values, tokens.offsets[ids.offsets]).to_binary()
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def cuts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of forced token boundaries at each byte offset, including the end."""
        special_spans = self._special_spans(texts)
        segment_boundaries = np.zeros(len(texts.values) + 1, bool)
        segment_boundaries[texts.offsets] = True
        segment_boundaries[np.array(special_spans, np.int64)] = True
        is_boundary = self._pre_tokenizer.cuts(texts.values, segment_boundaries)
        is_boundary[1:-1] |= self._forces_cut.take(_byte_pairs(texts.values))
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return is_boundary

    def _special_spans(self, texts: Ragged) -> list[tuple[int, int]]:
        data = texts.values.tobytes()
        present = sorted(
            (token for token in self._special if token in data), key=len, reverse=True
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        text_spans = zip(texts.offsets[:-1], texts.offsets[1:])
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]

    def _encode_fragments(self, unique_fragments: pa.Array) -> Ragged:
        """Encode fragments, storing each token's id at its first byte and tombstoning the rest."""
        fragments = Ragged.of_bytes(unique_fragments)
        ids = fragments.holding(self._byte_ids[fragments.values])
        is_special = pc.is_in(
            unique_fragments, pa.array(list(self._special), pa.binary())
        )
        fallback = is_special.to_numpy(zero_copy_only=False) | (
            fragments.lengths > _LONG_FRAGMENT
        )

        ranks = np.full(len(ids.values), _NO_MERGE)
        ranks[:-1] = self._byte_ranks.take(_byte_pairs(fragments.values))
        ranks[fragments.offsets[1:] - 1] = _NO_MERGE
        ranks[np.repeat(fallback, fragments.lengths)] = _NO_MERGE
        self._merge_in_step(ids.values, ranks, fragments.lengths)
        for row in np.flatnonzero(fallback):
            if (token_id := self._special.get(fragments[row].tobytes())) is not None:
                ids[row][0], ids[row][1:] = token_id, _TOMBSTONE
            else:
                ids[row][:] = self._merge_alone(ids[row].tolist())
        return ids.where(ids.values != _TOMBSTONE)

    def _merge_in_step(
        self, ids: np.ndarray, ranks: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, taking each active fragment's leftmost lowest-rank pair on every pass."""
        positions = indices = np.arange(len(ids))
        starts = lengths_to_offsets(lengths)[:-1]
        while len(lengths):
            best = np.minimum.reduceat(ranks << 32 | indices[: len(ranks)], starts)
            is_active = best >> 32 != _NO_MERGE
            left = best[is_active] & 0xFFFFFFFF
            ids[positions[left]], ids[positions[left + 1]] = (
                self._merged[ranks[left]],
                _TOMBSTONE,
            )

            keep = np.repeat(is_active, lengths)
            keep[left + 1] = False
            local_idx = left - starts[is_active]
            positions = positions[keep]
            ranks = ranks[keep]
            lengths = lengths[is_active] - 1
            starts = lengths_to_offsets(lengths)[:-1]
            merged = starts + local_idx
            ranks[merged] = _NO_MERGE
            adjacent = np.concatenate(
                [merged[local_idx > 0] - 1, merged[local_idx < lengths - 1]]
            )
            ranks[adjacent] = self._ranks(
                ids[positions[adjacent]], ids[positions[adjacent + 1]]
            )

    def _merge_alone(self, ids: list[int]) -> list[int]:
        end = len(ids)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))

        def get_rank(left: int) -> int | None:
            if left < 0 or ids[left] == _TOMBSTONE or next_idx[left] == end:
                return None
            return self._rank_of_pair.get(ids[left] << 32 | ids[next_idx[left]])

        heap = sorted(
            r << 32 | left for left in range(end) if (r := get_rank(left)) is not None
        )
        while heap:
            rank, left = divmod(heapq.heappop(heap), 2**32)
            if get_rank(left) != rank:
                continue
            right = next_idx[left]
            ids[left], ids[right] = int(self._merged[rank]), _TOMBSTONE
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for position in (prev_idx[left], left):
                if (rank := get_rank(position)) is not None:
                    heapq.heappush(heap, rank << 32 | position)
        return ids

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs)}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 is unchanged, others start at U+0100."""
    remapped = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE without normalisation is supported")
