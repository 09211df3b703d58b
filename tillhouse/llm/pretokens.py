r"""Vectorised pre-tokenisation for byte-level BPE, applied to a whole block of texts at once.

Split points are the boundaries between matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each split point depends only on a few neighbouring characters, so no sequential scan is needed.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that may follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One example per character class: letter, number, symbol. Whitespace takes the next class index.
_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)


class PreTokenizer:
    """Finds pre-token boundaries, caching the character class of each code point it sees."""

    def __init__(self):
        self._known_classes: dict[int, int] = {}
        self._ascii_classes = bytes(map(self._class_of, range(0x80))).ljust(256, b"\0")

    def cuts(self, data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the split points in UTF-8 ``data``, including ``text_boundaries``."""
        classes = self._classes(data)
        is_whitespace = classes == _WHITESPACE_CLASS
        cuts = text_boundaries.copy()
        cuts[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

        # Split before the last character of a whitespace run, unless the run ends the text.
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~text_boundaries[1:-1]
        )
        while (is_continuation := data[run_ends] >> 6 == 0b10).any():
            run_ends -= is_continuation
        cuts[run_ends] = True

        apostrophes = np.flatnonzero((data == ord("'")) & cuts[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~text_boundaries[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            cuts[matches + 1], cuts[matches + 1 + len(suffix)] = False, True
        return cuts

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._ascii_classes), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = np.frombuffer(str(data[non_ascii], "utf-8").encode("utf-32-le"), "<u4")
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        lookup = np.fromiter(map(self._class_of, unique_codes.tolist()), np.uint8)
        classes[non_ascii] = np.repeat(
            lookup[inverse], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return classes

    def _class_of(self, code_point: int) -> int:
        # Infer the class from how `tokenizers` splits the character, to match its Unicode version.
        if code_point not in self._known_classes:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            in_class = [
                len(split(example + chr(code_point))) == 1
                for example in _CLASS_EXAMPLES
            ]
            self._known_classes[code_point] = [*in_class, True].index(True)
        return self._known_classes[code_point]
