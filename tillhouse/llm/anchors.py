"""LSH bands for near-duplicate detection, robust to text length and edit position.

An *anchor* is an n-gram selected by content alone: the one whose hash follows a fixed point on a
hash ring. As in MinHash, two texts select the same anchor with probability equal to the Jaccard
similarity of their n-grams (Broder, 1997), regardless of position. Repeated n-grams are numbered so
that every occurrence counts.

An edit corrupts at most ``n`` n-grams, and ``n`` is chosen so that near-duplicates retain 60% of
theirs. An anchor then matches with probability 3/7, and a band (three anchors and a length class)
with probability about 1/13. For two long texts at the edit threshold, the probability that none of
192 bands match is below one in a million. Short texts have fewer n-grams to sample, so their false
negative rate is somewhat higher.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import Ragged, splitmix64
from tillhouse.llm.columns import split_blocks

_CORRUPTED_SHARE = 0.4
_ANCHORS_PER_BAND = 3

# Length class width, as a multiple of the maximum length difference between near-duplicates.
_CLASS_WIDTH = 8

# Stricter thresholds are clamped to this value, as longer n-grams would be no more selective.
_MIN_EDIT_SHARE = 0.0125


@dataclass(frozen=True)
class AnchorBands:
    """``count`` LSH bands for texts with an edit ratio up to ``max_edit_share`` (at most 0.4)."""

    max_edit_share: float
    count: int
    seed: int = 0

    def buckets(self, texts: pa.Array) -> np.ndarray:
        """Return the bucket id for each text and band. Null texts are treated as empty."""
        buckets = np.empty((len(texts), self.count), np.uint64)
        for block in split_blocks(texts):
            code_points = Ragged.of_code_points(texts[block])
            anchors = np.stack(
                [self._anchors(code_points[row]) for row in range(len(code_points))]
            )
            hashes = (
                splitmix64(self._length_classes(code_points.lengths))
                + self._ring_points[0]
            )
            for anchor_idx in range(_ANCHORS_PER_BAND):
                hashes = splitmix64(hashes + anchors[:, anchor_idx])
            buckets[block] = hashes
        return buckets.view(np.int64)

    def shared(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Count the matching bands for each pair, hashing each distinct text only once."""
        texts = (
            pa.concat_arrays([left_texts, right_texts])
            .fill_null("")
            .dictionary_encode()
        )
        left, right = self.buckets(texts.dictionary)[
            texts.indices.to_numpy().reshape(2, -1)
        ]
        return pa.array((left == right).sum(axis=1), pa.int32())

    def _anchors(self, code_points: np.ndarray) -> np.ndarray:
        """Return the n-gram hash selected by each ring point. The text is padded at both ends."""
        ngram_size = max(1, int(_CORRUPTED_SHARE / self._share))
        padded = np.zeros(len(code_points) + 2 * ngram_size - 1, np.uint64)
        padded[ngram_size : ngram_size + len(code_points)] = code_points + 1
        hashes = np.full(len(code_points) + ngram_size, self._ring_points[0, 0])
        for start in range(ngram_size):
            hashes += padded[start : start + len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes.sort()
        positions = np.arange(len(hashes), dtype=np.uint64)
        run_starts = np.maximum.accumulate(positions[1:] * (hashes[1:] != hashes[:-1]))
        hashes[1:] += positions[1:] - run_starts
        ring = splitmix64(hashes)
        ring.sort()
        return ring.take(ring.searchsorted(self._ring_points), mode="wrap")

    def _length_classes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length class for each text and band.

        Class boundaries are staggered so that they separate near-duplicates in only a few bands.
        """
        scaled = (
            np.log1p(lengths) * max(0, 1 - self._share) / (_CLASS_WIDTH * self._share)
        )
        return (scaled[:, None] + np.arange(self.count) / self.count).astype(np.int64)

    @property
    def _share(self) -> float:
        return max(self.max_edit_share, _MIN_EDIT_SHARE)

    @cached_property
    def _ring_points(self) -> np.ndarray:
        """Hash ring positions for each anchor and band, derived deterministically from the seed."""
        indices = np.arange(_ANCHORS_PER_BAND * self.count, dtype=np.uint64)
        return splitmix64(splitmix64(np.array([~self.seed])) + indices).reshape(
            -1, self.count
        )
