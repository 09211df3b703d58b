"""Tests for text measures against a Python reference, cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit, raise_error, when

from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    generate_low_quality_text,
    generate_prose,
)
from tillhouse.llm.quality_rules import (
    REPEATED_PHRASES,
    STANDARD_RULES,
    TOO_SHORT,
    Rule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from tillhouse.llm.text_measures import with_measures

MEASURE_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_measures(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_dup_lines,
        len(covered),
    )


def make_unoptimized_cascade(rules):
    return [CascadeStep(rule, 1.0, 0.0) for rule in rules]


def test_measures_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a",
        "😀",
        "#",
        "|",
        "\n",
        "\r\n",
        " ",
        "\x0b",
        "\xa0",
        "a b\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    texts += [None, "a a a", "a a a a", generate_prose(1, 60_000), "ha " * 60_000]
    df = with_measures(
        add_conflicting_columns(documents(spark, texts), "n_words"), MEASURE_NAMES
    ).select(*MEASURE_NAMES)
    assert list(map(tuple, df.collect())) == [
        reference_measures(text or "") for text in texts
    ]


def test_standard_rules_reject_violations_and_keep_clean_text(spark):
    words = generate_prose(1, 200).split()
    violations = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:40] * 3),
        "symbols": generate_low_quality_text(0, 100),
        "word_length": " ".join(word * 5 for word in words),
        "repeated_lines": "".join(f"{word}\nmenu\nhome\n" for word in words[:40]),
        "few_letters": " ".join(map(str, range(100, 200))),
        "capitals": generate_low_quality_text(1, 100),
        "list_lines": "\n".join(
            f"- {word}{n} x{n} y{n}" for n, word in enumerate(words)
        ),
        "cut_off_lines": "\n".join(f"{word}{n}..." for n, word in enumerate(words)),
    }
    texts = [
        *violations.values(),
        None,
        "",
        " ".join(words[:50]),
        generate_prose(2, 900),
        generate_prose(2, 900),
    ]
    df = add_conflicting_columns(documents(spark, texts), "kept", "rejected_by")
    baseline = apply_cascade(df, make_unoptimized_cascade(STANDARD_RULES)).collect()
    assert [row.rejected_by for row in baseline] == [
        *violations,
        *["too_short"] * 2,
        *[None] * 3,
    ]
    optimized = apply_cascade(df, plan_cascade(df)).collect()
    assert [row.kept for row in optimized] == [row.kept for row in baseline]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, (), lit) for name in ("dear", "twin", "cheap", "other", "idle")]
    rejections = [{0, 1, 2, 3, 4, 5}, {0, 1, 2}, {0, 1, 2}, {7}, set()]
    steps = order_rules(rules, [100, 3, 2, 5, 1], rejections, 10)
    assert [step.rule.name for step in steps] == [
        "cheap",
        "other",
        "dear",
        "idle",
        "twin",
    ]
    assert [step.rejected_share for step in steps] == [3 / 10, 1 / 7, 3 / 6, 0, 0]


def test_plan_cascade_estimates_rule_cost_from_sample(spark):
    texts = [generate_prose(n, 300) + ("#" + " ha" * 3000) * (n % 2) for n in range(80)]
    symbol_rule = Rule("marked", ("n_symbols",), lambda symbols: symbols > 0)
    first, second = plan_cascade(
        documents(spark, texts), [REPEATED_PHRASES, symbol_rule], known=["n_symbols"]
    )
    assert (first.rule, first.rejected_share, second.rejected_share) == (
        symbol_rule,
        0.5,
        0,
    )
    assert first.nanoseconds < second.nanoseconds


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule(
        "trap", ("n_words",), lambda words: when(words < 50, raise_error("reached"))
    )
    result_df = apply_cascade(
        documents(spark, ["short", generate_prose(1, 80)]),
        make_unoptimized_cascade([TOO_SHORT, raising_rule]),
    )
    assert [row.kept for row in result_df.collect()] == [False, True]


def test_empty_tables_and_empty_cascades(spark):
    empty_df = documents(spark, [])
    cascade = plan_cascade(empty_df)
    assert tuple(step.rule for step in cascade) == STANDARD_RULES
    assert apply_cascade(empty_df, cascade).collect() == []
    assert apply_cascade(documents(spark, [None]), []).first().kept
