"""Fingerprints that embed edit distance into Hamming distance (the CGK embedding).

A random walk scans a text from left to right and emits the current character at each time step.
A random bit that depends only on the step and the character decides whether the walk advances
(Chakraborty, Goldenberg and Koucký, 2016). After an insertion, the walks over two texts drift
randomly until they reach the same character at the same step, and from then on their outputs
match again.

A fingerprint samples the output of several walks. Each byte selects one step by reservoir sampling
with shared randomness, so it covers a text of any length uniformly, and texts of similar length
almost always select the same step. Reservoir sampling also allows each chunk to be discarded once
processed, so the memory used by the walks does not grow with text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import Ragged, run_offsets, splitmix64

_RANDOM_TABLE_SIZE = 2**20

# Number of texts per vectorized batch, and total characters per chunk across that batch.
_TEXTS_PER_GROUP = 2**8
_STRETCH_CHARACTERS = 2**19

# Once a pair exceeds this many edits, check the n-gram lower bound at these widths before continuing.
_FAST_PATH_MAX_EDITS = 32
_NGRAM_WIDTHS = (2, 4, 8, 16)


@dataclass(frozen=True)
class EditEmbedding:
    """Builds ``walks * samples``-byte fingerprints, comparable only under identical settings."""

    walks: int = 8
    samples: int = 32
    seed: int = 0

    @property
    def size(self) -> int:
        """Fingerprint size in bytes."""
        return self.walks * self.samples

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return the fingerprint of each text. Empty texts get an all-zero fingerprint."""
        lengths = pc.utf8_length(texts).to_numpy()
        fingerprints = np.zeros((len(texts), self.size), np.uint8)
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        for start in range(0, len(longest_first), _TEXTS_PER_GROUP):
            rows = longest_first[start : start + _TEXTS_PER_GROUP]
            fingerprints[rows] = self._embed(Ragged.of_code_points(texts.take(rows)))
        return Ragged(
            fingerprints.ravel(), np.arange(len(texts) + 1) * self.size
        ).to_binary()

    def _embed(self, texts: Ragged) -> np.ndarray:
        """Return one fingerprint per row. Texts must be non-empty and sorted longest first."""
        fingerprints = np.empty((len(texts), self.size), np.uint8)
        for chunk_start, arrival_times in self._stretches(texts):
            ends = np.minimum(
                texts.lengths[: arrival_times.shape[2]] - chunk_start,
                len(arrival_times) - 1,
            )
            rows, sample_keys, positions = self._new_samples(arrival_times, ends)
            sampled_chars = texts.values[texts.offsets[rows] + chunk_start + positions]
            fingerprints[rows, sample_keys >> 32] = splitmix64(
                splitmix64(sample_keys) + sampled_chars
            )
        return fingerprints

    def _stretches(self, texts: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's start offset and arrival times, indexed by position, walk and text.

        All random bits come from one circular table, which each character reads at its own offset.
        A text that ends mid-chunk produces unused values past its end and is dropped from the next.
        """
        char_offsets = (
            self._random(1, int(texts.values.max()) + 1) % _RANDOM_TABLE_SIZE
        ).astype(np.int32)
        get_waits = self._waits.take
        index_mask = np.array(_RANDOM_TABLE_SIZE - 1, np.int32)
        lengths = texts.lengths
        times = self._start_times[:, None]
        chunk_start = 0
        while num_active := np.count_nonzero(lengths > chunk_start):
            positions = np.arange(
                chunk_start,
                min(chunk_start + _STRETCH_CHARACTERS // num_active, lengths[0]),
            )
            characters = texts.values.take(
                positions[:, None] + texts.offsets[:num_active], mode="clip"
            )
            arrival_times = np.empty(
                (len(positions) + 1, self.walks, num_active), np.int32
            )
            arrival_times[0] = times[:, :num_active]
            # Each position holds the preceding character's table offset until its time is computed.
            arrival_times[1:] = char_offsets.take(characters)[:, None]
            for current_times, next_times in pairwise(
                arrival_times.reshape(len(arrival_times), -1)
            ):
                next_times += current_times
                next_times &= index_mask
                next_times[:] = get_waits(next_times)
                next_times += current_times
            yield chunk_start, arrival_times
            times = arrival_times[-1]
            chunk_start = chunk_start + len(positions)

    def _new_samples(
        self, arrival_times: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row, ``slot << 32 | step`` key and position of samples replaced in a chunk."""
        slots = np.arange(self.size)
        all_rows = np.arange(len(ends))
        slot_to_walk = slots // self.samples
        key_offsets = (slots << 32) - self._start_times[slot_to_walk]
        end_keys = (
            arrival_times[ends, :, all_rows].T[slot_to_walk] + key_offsets[:, None]
        )
        sample_keys = self._kept_ticks[np.searchsorted(self._kept_ticks, end_keys) - 1]
        slots, rows = np.nonzero(
            sample_keys >= arrival_times[0, slot_to_walk] + key_offsets[:, None]
        )
        sample_keys = sample_keys[slots, rows]

        # Binary search for the character emitted at each sampled step: the last one reached by then.
        sample_times = sample_keys - key_offsets[slots]
        columns = slot_to_walk[slots] * len(ends) + rows
        positions = np.zeros_like(rows)
        for power in reversed(range(len(arrival_times).bit_length())):
            candidates = np.minimum(positions + 2**power, len(arrival_times) - 1)
            positions += (
                arrival_times.take(candidates * arrival_times[0].size + columns)
                <= sample_times
            ) * 2**power
        return rows, sample_keys, positions

    @cached_property
    def _start_times(self) -> np.ndarray:
        """Each walk's time at the first character."""
        return (self._random(2, self.walks) % _RANDOM_TABLE_SIZE).astype(np.int32)

    @cached_property
    def _waits(self) -> np.ndarray:
        """Number of steps from each random table position up to and including the next advance."""
        set_bits = np.flatnonzero(self._random(0, _RANDOM_TABLE_SIZE) & np.uint64(1))
        positions = np.arange(_RANDOM_TABLE_SIZE)
        next_set_bit = np.append(set_bits, set_bits[0] + _RANDOM_TABLE_SIZE)[
            np.searchsorted(set_bits, positions)
        ]
        return (next_set_bit - positions + 1).astype(np.uint8)

    @cached_property
    def _kept_ticks(self) -> np.ndarray:
        """Sorted ``slot << 32 | step`` keys for every step at which a slot replaces its sample."""
        slots = np.arange(self.size)
        steps = np.zeros(self.size)
        sample_keys = []
        while len(slots):
            sample_keys.append(slots << 32 | steps.astype(np.int64))
            uniform = (
                self._random(2 + len(sample_keys), self.size)[slots] + 1.0
            ) / 2.0**64
            steps = np.floor((steps + 1) / uniform)
            slots = slots[steps < 2**31]
            steps = steps[steps < 2**31]
        return np.sort(np.concatenate(sample_keys))

    def _random(self, stream: int, count: int) -> np.ndarray:
        """Generate seeded SplitMix64 values, keeping fingerprints stable across NumPy versions."""
        state = splitmix64(splitmix64(np.array([self.seed])) + np.uint64(stream))
        return splitmix64(state + np.arange(count, dtype=np.uint64))


def edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> int | None:
    """Return the Levenshtein distance of two code point arrays, or None if it exceeds ``limit``.

    Tracks the furthest row reached on each diagonal as the edit count grows (Ukkonen, 1985), so
    the cost is quadratic in the distance rather than the length. A lower bound rejects most pairs
    that are far over the limit early.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > limit:
        return None
    # The two sentinels match nothing, so match extension always terminates.
    left_padded = np.append(left, -1)
    right_padded = np.append(right, -2)
    unreachable = -(2**40)
    frontier = np.array([0])
    for edits in range(limit + 1):
        diagonals = np.arange(-edits, edits + 1)
        frontier = np.minimum(frontier, np.minimum(len(left), len(right) - diagonals))
        frontier[(frontier < 0) | (frontier + diagonals < 0)] = unreachable
        active, width = np.flatnonzero(frontier >= 0), 2
        while len(active):
            positions = frontier[active, None] + np.arange(width)
            right_chars = right_padded.take(
                positions + diagonals[active, None], mode="clip"
            )
            mismatches = left_padded.take(positions, mode="clip") != right_chars
            has_mismatch = mismatches.any(axis=1)
            frontier[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch]
            width = min(8 * width, 1024)
        if abs(target_diagonal) <= edits and frontier[target_diagonal + edits] == len(
            left
        ):
            return edits
        if (
            edits == _FAST_PATH_MAX_EDITS
            and edit_distance_lower_bound(left, right) > limit
        ):
            return None
        previous = np.pad(frontier, 2, constant_values=unreachable)
        frontier = np.maximum(
            np.maximum(previous[1:-1], previous[2:]) + 1, previous[:-2]
        )
    return None


def edit_distance_lower_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return a lower bound on the Levenshtein distance by counting unmatched n-grams.

    An edit removes at most ``n`` of a text's n-grams and adds at most ``n`` (Ukkonen, 1992).
    N-grams are compared by hash, and a collision can only lower the bound.
    """
    ngrams, lower_bound = (splitmix64(left), splitmix64(right)), 0
    for width in _NGRAM_WIDTHS:
        half = width // 2
        left_ngrams, right_ngrams = ngrams = [
            splitmix64(3 * side[:-half] + side[half:]) for side in ngrams
        ]
        tagged_hashes = np.sort(
            np.concatenate([left_ngrams << 1, right_ngrams << 1 | 1])
        )
        is_right = Ragged(tagged_hashes & 1 == 1, run_offsets(tagged_hashes >> 1))
        unmatched = np.abs(2 * is_right.sums() - is_right.lengths).sum()
        lower_bound = max(lower_bound, int(unmatched) // (2 * width))
    return lower_bound
