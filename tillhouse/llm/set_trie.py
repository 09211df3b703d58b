"""A trie of sorted, weighted sets for batched set-similarity search.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed once for
all of them. A subtree is pruned for a probe as soon as the remaining weight of the probe, or of the
subtree's longest set, is too small to reach the overlap required by the subtree's smallest set.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import Ragged, lengths_to_offsets


@dataclass(frozen=True)
class WeightedSets:
    """Sets of sorted ``tokens`` with ``weights``. ``sizes`` also count elements unique to a set."""

    tokens: Ragged
    weights: Ragged
    sizes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "WeightedSets":
        """Build sets from a table's ``tokens``, ``weights`` and ``size`` columns."""
        tokens = Ragged.of_lists(table["tokens"])
        weights = Ragged.of_lists(table["weights"])
        return cls(tokens, weights, table["size"].to_numpy())


@dataclass
class _Node:
    """A non-branching run of tokens, the sets that end here, and pruning bounds for the subtree."""

    tokens: np.ndarray
    weights: np.ndarray
    smallest_size: int
    longest_rest: int
    ending: list[int]
    children: list["_Node"] = field(default_factory=list)


class SetTrie:
    """A path-compressed trie of non-empty sets."""

    def __init__(self, sets: WeightedSets):
        self._sizes = sets.sizes
        self._top: list[_Node] = []
        paths = [sets.tokens[row] for row in range(len(sets.tokens))]
        total_weights = sets.weights.sums()
        sorted_rows = sorted(
            range(len(paths)), key=lambda row: paths[row].astype(">u8").tobytes()
        )
        stack = [(self._top, sorted_rows, 0)]
        while stack:
            siblings, rows, depth = stack.pop()
            for _, branch in groupby(rows, lambda row: paths[row][depth]):
                branch = list(branch)
                weights = sets.weights[branch[0]]
                prefix_length = _common_prefix_length(
                    paths[branch[0]], paths[branch[-1]]
                )
                node = _Node(
                    tokens=paths[branch[0]][depth:prefix_length],
                    weights=weights[depth:prefix_length],
                    smallest_size=sets.sizes[branch].min(),
                    longest_rest=total_weights[branch].max()
                    - weights[:prefix_length].sum(),
                    ending=[row for row in branch if len(paths[row]) == prefix_length],
                )
                siblings.append(node)
                stack.append((node.children, branch[len(node.ending) :], prefix_length))

    def search(
        self, sets: WeightedSets, threshold: Fraction, pivots: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed rows, each with the rows of ``sets`` that meet the Jaccard threshold.

        A pair is reported only if its first common token is in the sorted array ``pivots``.
        """
        numerator, denominator = threshold.as_integer_ratio()
        probes = _Probes(sets)

        def meets_threshold(
            overlap: np.ndarray, rows: np.ndarray, set_size: int
        ) -> np.ndarray:
            return (denominator + numerator) * overlap >= numerator * (
                sets.sizes[rows] + set_size
            )

        all_rows = np.arange(len(sets.sizes))
        stack = [(node, all_rows, np.zeros_like(all_rows)) for node in self._top]
        while stack:
            node, rows, overlap = stack.pop()
            membership = probes.hold(rows, node.tokens)
            node_overlap = np.einsum("t,tp->p", node.weights, membership)
            new_hits = np.flatnonzero((overlap == 0) & (node_overlap > 0))
            overlap = overlap + node_overlap
            remaining = np.minimum(
                probes.weight_after(rows, node.tokens[-1]), node.longest_rest
            )
            is_viable = meets_threshold(overlap + remaining, rows, node.smallest_size)
            if len(new_hits):
                first = node.tokens[membership[:, new_hits].argmax(axis=0)]
                is_viable[new_hits] &= (
                    pivots.take(pivots.searchsorted(first), mode="clip") == first
                )
            if not is_viable.any():
                continue
            rows, overlap = rows[is_viable], overlap[is_viable]
            for indexed_row in node.ending:
                yield indexed_row, rows[
                    meets_threshold(overlap, rows, self._sizes[indexed_row])
                ]
            stack += [(child, rows, overlap) for child in node.children]


class _Probes:
    """The probe sets, stored as a token-by-row bit matrix."""

    def __init__(self, sets: WeightedSets):
        unique_tokens, ranks = np.unique(sets.tokens.values, return_inverse=True)
        rows = sets.tokens.owners()
        self._tokens = np.append(unique_tokens, np.iinfo(np.int64).max)
        self._bits = np.zeros((len(self._tokens), (len(sets.sizes) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            self._bits, (ranks, rows >> 3), (0x80 >> (rows & 7)).astype(np.uint8)
        )
        self._entries = rows * len(self._tokens) + ranks
        self._weight_before = lengths_to_offsets(sets.weights.values)
        self._weight_through_row = self._weight_before[sets.weights.offsets[1:]]

    def hold(self, rows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return a token-by-row membership matrix, with 1 where the row contains the token."""
        ranks = np.searchsorted(self._tokens, tokens)
        ranks[self._tokens[ranks] != tokens] = -1
        return np.unpackbits(self._bits[ranks], axis=1).take(rows, axis=1)

    def weight_after(self, rows: np.ndarray, token: int) -> np.ndarray:
        """Return, for each row, the total weight of its tokens greater than ``token``."""
        rank = np.searchsorted(self._tokens, token, "right")
        suffix_starts = np.searchsorted(self._entries, rows * len(self._tokens) + rank)
        return self._weight_through_row[rows] - self._weight_before[suffix_starts]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length
