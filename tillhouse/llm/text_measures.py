"""Document-level text statistics as built-in expressions that need no Python UDF or shuffle.

Words are delimited by ASCII whitespace: space and the control characters tab to carriage return.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.columns import let, with_fields

_SPACE = r"\x20\x09-\x0D"
_POSITION_BITS = 31


def _words(text: Column) -> Column:
    return array_remove(split(text, f"[{_SPACE}]+"), "")


def _count_duplicate_lines(text: Column, _: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting must make equal keys adjacent."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, pos: Column) -> Column:
            prev_item = get(sorted_items, pos - 1)
            next_item = get(sorted_items, pos + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_sorted)


def _count_repeated_words(_: Column, words: Column, width: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram is packed into one integer (hash in the high bits, position in the low bits), so a
    cheap sort finds the candidates. Only these are then sorted by text, which makes the count exact.
    """

    def count_covered_words(words: Column) -> Column:
        def encode_ngram(word: Column, pos: Column) -> Column:
            next_words = (words[pos + offset] for offset in range(1, width))
            return shiftleft(xxhash64(word, *next_words), _POSITION_BITS) + pos

        def decode_ngram(code: Column) -> Column:
            pos = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
            ngram = concat_ws(" ", *(words[pos + offset] for offset in range(width)))
            return struct(ngram.alias("words"), pos.alias("at"))

        start_words = F.slice(words, 1, greatest(size(words) - width + 1, lit(0)))
        codes = transform(start_words, encode_ngram)
        candidates = _keep_duplicates(
            codes, lambda code: shiftright(code, _POSITION_BITS)
        )
        duplicates = _keep_duplicates(
            transform(candidates, decode_ngram), lambda ngram: ngram["words"]
        )
        covered_positions = transform(
            duplicates["at"], lambda pos: sequence(pos, pos + width - 1)
        )
        return size(array_distinct(flatten(covered_positions)))

    return let(words, count_covered_words)


def _make_match_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, _: regexp_count(text, lit(pattern))


# Each measure is a function of the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: size(words),
    "word_chars": lambda _, words: length(array_join(words, "")),
    "n_symbols": _make_match_counter("[#*$%&|<>]"),
    "n_lines": _make_match_counter(rf"[^{_SPACE}][^\n]*"),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "n_lettered_words": _make_match_counter(rf"\p{{L}}[^{_SPACE}]*"),
    "n_capitals": _make_match_counter(r"\p{Lu}"),
    "n_list_lines": _make_match_counter(r"(?md)^[ \t]*[-*•‣◦] "),
    "n_cut_off_lines": _make_match_counter(r"(?md)(\.\.\.|…)[ \t\r]*$"),
}


def measure(name: str, text: Column | str) -> Column:
    """Compute one of the ``MEASURES`` for a text column. Null or empty text yields 0."""
    text = coalesce(text, lit(""))
    return MEASURES[name](text, _words(text)).cast("long")


def with_measures(
    documents: DataFrame, names: Sequence[str], text: str = "text"
) -> DataFrame:
    """Add or replace a column for each named measure, tokenizing each text only once."""
    text_col = coalesce(text, lit(""))

    def compute_measures(words: Column) -> Column:
        return struct(
            *(
                MEASURES[name](text_col, words).cast("long").alias(name)
                for name in names
            )
        )

    return with_fields(documents, let(_words(text_col), compute_measures))
