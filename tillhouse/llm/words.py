"""Tokenize a block of texts into 64-bit hashes of words and word n-grams.

Words are delimited by ASCII whitespace: space and the control characters tab to carriage return.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import Ragged, lengths_to_offsets, ranges, splitmix64


@dataclass(frozen=True)
class Words:
    """Word ``hashes`` for each text, with each word's byte offset and length in bytes."""

    hashes: Ragged
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        """Tokenize byte-encoded texts."""
        data = texts.values
        in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[texts.offsets] = True
        starts = np.flatnonzero(in_word[1:] & (is_text_boundary | ~in_word[:-1]))
        sizes = (
            np.flatnonzero(in_word[:-1] & (is_text_boundary | ~in_word[1:])) - starts
        )
        hashes = _hash_spans(data, starts, sizes)
        return cls(
            Ragged(hashes, np.searchsorted(starts, texts.offsets)), starts, sizes
        )

    def windows(self, width: int) -> Ragged:
        """Hash the ``width``-word n-gram starting at each word, truncated at the end of its text."""
        word_hashes = self.hashes.values
        remaining = self._words_left()
        padded = np.pad(word_hashes, (0, width))
        hashes = word_hashes
        for offset in range(1, width):
            hashes = splitmix64(hashes) + padded[offset : offset + len(word_hashes)] * (
                remaining > offset
            )
        return self.hashes.holding(hashes)

    def shingles(self, width: int) -> Ragged:
        """Return each text's full-width n-grams. A shorter text with any words yields one shingle."""
        mask = self._words_left() >= width
        mask[self.hashes.offsets[:-1][self.hashes.lengths > 0]] = True
        return self.windows(width).where(mask)

    def _words_left(self) -> np.ndarray:
        ends = np.repeat(self.hashes.offsets[1:], self.hashes.lengths)
        return ends - np.arange(len(ends))


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash spans of any length by reading them eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_counts = (sizes + 7) // 8
    chunk_offsets = 8 * ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining = np.repeat(sizes, chunk_counts) - chunk_offsets
    excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    chunks = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << excess_bits
    return Ragged(
        splitmix64(chunks ^ splitmix64(remaining)), lengths_to_offsets(chunk_counts)
    ).sums()
