"""Estimate password strength as the guesses needed by an attacker who knows common patterns.

Following zxcvbn (Wheeler, 2016), a value is segmented into words, dates, repeats, keyboard walks
and brute-force spans. Costs are log10 guess counts, so they are additive, and dynamic programming
finds the minimum-cost segmentation. The number of patterns ending at any character is bounded, so
the running time is linear.
"""

import re
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property
from heapq import merge
from itertools import accumulate, groupby, islice, pairwise
from math import inf, log10
from operator import attrgetter
from typing import NamedTuple

import ahocorasick

# Cost of guessing which of the five segment kinds comes next.
SEGMENT_COST = log10(5)

# The most common passwords, followed by words typical of placeholder values.
COMMON_WORDS = """password admin welcome letmein secret iloveyou monkey dragon master login sunshine
    princess football baseball shadow superman hunter root guest default changeme example test your
    my the here key api token access user name pass insert enter replace change me dummy sample
    placeholder redacted hidden none null undefined true false required todo""".split()

# US keyboard rows as (indent in half keys, unshifted keys, shifted keys).
_KEYBOARD = (
    (0, "`1234567890-=", "~!@#$%^&*()_+"),
    (3, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (4, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (5, "zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: complex(indent + 2 * column, row)
    for row, (indent, *layers) in enumerate(_KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, _, shifted in _KEYBOARD))
_ADJACENT_KEY_OFFSETS = (2, -2, 1 + 1j, 1 - 1j, -1 + 1j, -1 - 1j)

# Maps leetspeak digits and symbols back to letters.
_LEET_SUBSTITUTIONS = str.maketrans("4@310$57!", "aaeiossti")

_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE = re.compile("|".join("[-/._]?".join(order) for order in _DATE_ORDERS))
_FULL_YEAR = re.compile("(?:19|20)[0-9]{2}")
_DATE_LIKE = re.compile("[0-9][-/._0-9]{3,}")

_LONGEST_PERIOD = _LONGEST_WALK = 16


class Segment(NamedTuple):
    """The span ``[start, end)`` of a value, with its pattern kind and guess cost."""

    kind: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Models an attacker who tries ``COMMON_WORDS`` and then the given lowercase words, in order."""

    def __init__(self, words: Iterable[str] = ()):
        self._words = list(dict.fromkeys([*COMMON_WORDS, *words]))

    def cost(self, value: str) -> float:
        """Return log10 of the estimated number of guesses, or 0 for an empty value."""
        last_step = deque(self._prefixes(value), maxlen=1)
        return last_step[0][0] if value else 0.0

    def cheapest_segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of the whole value."""
        last_segments = [segment for _, segment in self._prefixes(value)]
        segments = last_segments[-1:]
        while segments and segments[-1].start:
            segments.append(last_segments[segments[-1].start - 1])
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Return all word, date, repeat and keyboard walk matches, ordered by end position."""
        periods = range(1, min(_LONGEST_PERIOD, len(value) // 2) + 1)
        repeats = (_match_repeats(value, period) for period in periods)
        matchers = (
            self._known_words(value),
            _match_dates(value),
            *repeats,
            _match_keyboard_walks(value),
        )
        return merge(*matchers, key=attrgetter("end"))

    def _prefixes(self, value: str) -> Iterator[tuple[float, Segment]]:
        """Yield the cost and last segment of the optimal segmentation of each prefix."""
        prefix_sums = array("d", accumulate(map(character_cost, value), initial=0))
        min_costs = array("d", [-SEGMENT_COST])
        patterns = self.patterns(value)
        pattern = next(patterns, None)
        span_start, span_offset = 0, inf
        for end in range(1, len(value) + 1):
            # Brute-force cost is a difference of prefix sums, so only the best start so far is needed.
            if min_costs[end - 1] - prefix_sums[end - 1] < span_offset:
                span_start = end - 1
                span_offset = min_costs[end - 1] - prefix_sums[end - 1]
            span_cost = prefix_sums[end] - prefix_sums[span_start]
            candidates = [Segment("brute_force", span_start, end, span_cost)]
            while pattern and pattern.end == end:
                candidates.append(pattern)
                pattern = next(patterns, None)
            best = min(
                candidates, key=lambda segment: min_costs[segment.start] + segment.cost
            )
            min_costs.append(min_costs[best.start] + SEGMENT_COST + best.cost)
            yield min_costs[-1], best

    def _known_words(self, value: str) -> Iterator[Segment]:
        normalized = "".join(character.lower()[0] for character in value).translate(
            _LEET_SUBSTITUTIONS
        )
        for last, (rank, word) in self._dictionary.iter(normalized):
            original = value[last + 1 - len(word) : last + 1]
            variants = (word, word.capitalize(), word.upper())
            changes = min(
                (variant != word) + sum(map(str.__ne__, original, variant))
                for variant in variants
            )
            yield Segment(
                "word", last + 1 - len(word), last + 1, log10(rank * 2**changes)
            )

    @cached_property
    def _dictionary(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rank, word in enumerate(self._words, 1):
            automaton.add_word(word, (rank, word))
        automaton.make_automaton()
        return automaton


def character_cost(character: str) -> float:
    """Return the brute-force cost of a character: log10 of the size of its character class."""
    if not character.isascii():
        return log10(100)
    if character.isalnum():
        return log10(10 if character.isdigit() else 26 if character.islower() else 52)
    return log10(4 if character in "-_. " else 33)


def _match_dates(value: str) -> Iterator[Segment]:
    """Yield matches for years and full dates, which are 4 to 10 characters long."""
    for run in _DATE_LIKE.finditer(value):
        for end in range(run.start() + 4, run.end() + 1):
            for start in range(max(run.start(), end - 10), end - 3):
                if _FULL_YEAR.fullmatch(value, start, end):
                    yield Segment("date", start, end, log10(100))
                elif _DATE.fullmatch(value, start, end):
                    separators = 1 if value[start:end].isdigit() else 4
                    yield Segment("date", start, end, log10(365 * 100 * separators))


def _match_repeats(value: str, period: int) -> Iterator[Segment]:
    """Yield spans that repeat the preceding ``period`` characters at least once in full."""
    start = period
    for is_repeat, run in groupby(map(str.__eq__, islice(value, period, None), value)):
        length = sum(1 for _ in run)
        if is_repeat and length >= max(period, 2):
            yield Segment("repeat", start, start + length, log10(period * length))
        start += length


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys. Direction and Shift changes add to the cost."""
    start = 0
    direction = None
    cumulative_costs = [0.0]
    for end, (prev_key, key) in enumerate(pairwise(value), 2):
        step = _KEY_POSITIONS.get(key, inf) - _KEY_POSITIONS.get(prev_key, -inf)
        if step not in _ADJACENT_KEY_OFFSETS:
            start = end - 1
            direction = None
            cumulative_costs = [0.0]
            continue
        turn_cost = (
            log10(len(_ADJACENT_KEY_OFFSETS)) if direction not in (None, step) else 0
        )
        cumulative_costs.append(
            cumulative_costs[-1]
            + turn_cost
            + log10(2) * ((prev_key in _SHIFTED_KEYS) != (key in _SHIFTED_KEYS))
        )
        direction = step
        for first in range(max(start, end - _LONGEST_WALK), end - 2):
            base_guesses = (
                len(_SHIFTED_KEYS) * len(_ADJACENT_KEY_OFFSETS) * (end - first)
            )
            yield Segment(
                "walk",
                first,
                end,
                log10(base_guesses)
                + cumulative_costs[-1]
                - cumulative_costs[first - start],
            )
