"""Credential detection and redaction.

Matches of the three base patterns are always reported. Any other value in a credential context is
reported only if it is hard to guess, which separates real passwords from placeholders and ordinary
words. A single RE2 prefilter pass rules out most texts, so only a few candidates reach Python's
regex engine. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tillhouse.llm.columns import map_blocks, iter_row_blocks, sanitize_text
from tillhouse.llm.groups import Batches
from tillhouse.llm.guessing import GuessModel

_COUNTING_BLOCK_BYTES = 2**23
_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE

# Maps each kind to a pattern whose last group captures the secret, and the secret's minimum length.
BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            _IGNORE_CASE_FLAGS,
        ),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
KINDS = (*BASE_PATTERNS, "credential")

# Password keywords in English, German, Spanish and French, plus keywords for other secrets.
_PASSWORD = "password|passwd|passphrase|passcode|pwd|passwort|kennwort|contrase[ñÑ]a|mot de passe"
_SECRET = (
    f"{_PASSWORD}|secret|token|credentials?|(?:api|access|private|secret)[_ -]?key"
)

# A quoted value may contain escaped quotes. If that leaves it unclosed, backslashes are literal.
_QUOTED = "|".join(rf"{q}((?:[^{q}\\\n]|\\.)+|[^{q}\n]+){q}" for q in "\"'`")
_VALUE = rf"""(?:{_QUOTED}|([^\s"'`,;<>()\[\]{{}}]+))"""
_CONTEXT_PATTERN = re.compile(
    "|".join(
        (
            rf"""(?:{_SECRET})["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE}""",
            rf"(?:{_PASSWORD}) (?:is|was|ist|es|est):? +{_VALUE}",
            rf"--(?:{_SECRET}) +{_VALUE}",
            rf"authorization: *(?:bearer|basic) +{_VALUE}",
            r"://[^\s/:@]*:([^\s/@]+(?:@[^\s/@?#,;]+)*)@",
        )
    ),
    _IGNORE_CASE_FLAGS,
)
# A reference to a secret stored elsewhere, such as ${NAME}, {{name}} or <your key>.
_PLACEHOLDER_PATTERN = re.compile(r"\$[A-Z_]+|\$?[{(].*[})]|<.*>|%[\w()]+%?")

# Every match of the base and context patterns contains one of these alternatives.
_PREFILTER_PATTERN = rf"(?i:{_SECRET}|authorization:)|AKIA|[0-9a-f]{{32}}|://[^\s/:@]*:"

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, log10_guesses: double, match_start: long>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "log10_guesses": pa.float64(),
        "match_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets. A value matched by context must take at least ``10 ** min_cost`` guesses."""

    model: GuessModel
    min_cost: float = 6.0

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each secret in a text, sorted by start and then kind."""
        return [match[:3] for match in self.matches(text)]

    def matches(self, text: str) -> list[tuple[str, int, int, int]]:
        """Return (kind, start, end, match_start) for each secret, in the same order as ``spans``.

        ``match_start`` is the start of the full match for base patterns, and ``start`` otherwise.
        """
        findings = [
            (kind, *match.span(match.lastindex), match.start())
            for kind, (pattern, min_length) in BASE_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[match.lastindex]) >= min_length
        ]
        base_spans = {(start, end) for _, start, end, _ in findings}
        findings += [
            ("credential", start, end, start)
            for start, end in _find_candidate_spans(text)
            if (start, end) not in base_spans
            and self.model.cost(text[start:end]) >= self.min_cost
        ]
        return sorted(findings, key=lambda span: (span[1], KINDS.index(span[0])))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans in each text, with each span's log10 guess count."""
        findings = [()] * len(texts)
        for row_idx, text in _prefilter_texts(texts):
            findings[row_idx] = [
                (kind, start, end, self.model.cost(text[start:end]), match_start)
                for kind, start, end, match_start in self.matches(text)
            ]
        return pa.array(findings, pa.list_(_SPAN_TYPE))

    def redact(self, texts: pa.Array, mask: str) -> pa.Array:
        """Replace the secrets in each text with ``mask``, merging overlapping or adjacent spans."""
        is_candidate = np.zeros(len(texts), bool)
        redacted = []
        for row_idx, text in _prefilter_texts(texts):
            segments, cursor = [], 0
            for _, start, end in self.spans(text):
                if start > cursor or not segments:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            is_candidate[row_idx] = True
            redacted.append(mask.join([*segments, text[cursor:]]))
        return pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type))


def find_secrets(
    documents: DataFrame, scanner: SecretScanner, text: str = "text"
) -> DataFrame:
    """Scan each text in full and add or overwrite the ``secrets`` column with the spans found.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and
    ``log10_guesses``. ``match_start`` is the keyword position for ``assign`` and equals ``start``
    for other kinds. Spans of different kinds may overlap, and ties follow the order of ``KINDS``.
    A null or empty text has no spans. All rows are preserved, including duplicates.
    """
    return documents.withColumn(
        "secrets", map_blocks(scanner.scan, sanitize_text(text), _SPANS_SCHEMA)
    )


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner,
    text: str = "text",
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace secrets in each text with ``mask``. Nulls stay null, and all rows are preserved."""
    redacted = map_blocks(
        lambda texts: scanner.redact(texts, mask), sanitize_text(text), "string"
    )
    return documents.withColumn(text, when(col(text).isNotNull(), redacted))


def get_frequent_words(
    documents: DataFrame, limit: int = 30_000, text: str = "text"
) -> list[str]:
    """Return the corpus's most frequent words, lower-cased, as a password-guessing dictionary.

    Words consist of 3 to 24 letters after trimming surrounding punctuation, and ties are broken
    lexicographically. Counts are pre-aggregated per block before the shuffle, so very frequent
    words do not become hot keys.
    """

    def count_words(batches: Batches) -> Batches:
        for block in iter_row_blocks(batches, "text", _COUNTING_BLOCK_BYTES):
            raw_counts = pc.value_counts(
                pc.ascii_split_whitespace(block["text"]).flatten()
            )
            words = pc.utf8_lower(
                pc.utf8_trim(raw_counts.field("values"), "\"'.,;:!?()[]")
            )
            counts = pa.record_batch(
                {"word": words, "times": raw_counts.field("counts")}
            )
            lengths = pc.utf8_length(words).to_numpy()
            yield counts.filter(
                pc.and_(pc.utf8_is_alpha(words), (3 <= lengths) & (lengths <= 24))
            )

    texts = documents.select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(count_words, "word string, times long")
    totals = partial_counts.groupBy("word").agg(F.sum("times").alias("times"))
    # Unlike a plain collect, this merges each task's top words on an executor, not the driver.
    top_words = (
        totals.orderBy(desc("times"), "word").limit(limit).repartition(1).collect()
    )
    return [
        word for word, _ in sorted(top_words, key=lambda row: (-row.times, row.word))
    ]


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CONTEXT_PATTERN.finditer(text):
        value = match[match.lastindex]
        start = match.start(match.lastindex)
        if match.end(match.lastindex) == match.end():
            # An unquoted value may end in a full stop, or be code if a bracket follows it.
            value = (
                ""
                if text.startswith(("(", "[", "{"), match.end())
                else value.rstrip(".")
            )
        if value and not _PLACEHOLDER_PATTERN.fullmatch(value):
            yield start, start + len(value)
