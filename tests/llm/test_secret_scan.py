"""Tests for password guessing costs and secret detection. All credentials here are fake."""

import random
import re
from functools import cache

import pyarrow as pa
import pytest

from tests.llm.corpus import add_conflicting_columns, documents, generate_prose
from tillhouse.llm import secret_scan
from tillhouse.llm.guessing import SEGMENT_COST, GuessModel, character_cost

MODEL = GuessModel(["horse", "battery", "forgotten"])
SCANNER = secret_scan.SecretScanner(MODEL)
HEX_SECRET = "9f1c04be7a35d2688e0b41fc97a3d5e26b80c1f4"
ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def found(text):
    (spans,) = SCANNER.scan(pa.array([text])).to_pylist()
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


def test_each_kind_of_pattern_is_recognised():
    value = "H0rsesdfghj24.12.1987§§§§§§§§"
    segments = [
        (seg.kind, value[seg.start : seg.end]) for seg in MODEL.cheapest_segments(value)
    ]
    assert segments == [
        ("word", "H0rse"),
        ("walk", "sdfghj"),
        ("date", "24.12.1987"),
        ("brute_force", "§"),
        ("repeat", "§§§§§§§"),
    ]
    assert MODEL.cost("") == MODEL.cost("password") == 0
    assert (
        MODEL.cost("horse")
        < MODEL.cost("Horse")
        < MODEL.cost("hOr5e")
        < MODEL.cost("hzrse")
    )


@pytest.mark.parametrize("seed", range(25))
def test_segmentation_has_minimum_cost(seed):
    rng = random.Random(seed)
    value = "".join(
        rng.choices(["my", "Key", "qwer", "1999", "0", "abab", "X", "!", "é"], k=6)
    )
    patterns = list(MODEL.patterns(value))

    @cache
    def min_cost_from(start):
        if start == len(value):
            return -SEGMENT_COST
        ends = range(start + 1, len(value) + 1)
        candidates = [(end, sum(map(character_cost, value[start:end]))) for end in ends]
        candidates += [(seg.end, seg.cost) for seg in patterns if seg.start == start]
        return min(cost + SEGMENT_COST + min_cost_from(end) for end, cost in candidates)

    assert MODEL.cost(value) == pytest.approx(min_cost_from(0))


def test_fixed_patterns_match_reference_regexes():
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    patterns = (
        ("assign", assign_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    )
    fragments = [
        *"Token to\u212aen api_key secret = : \" ' é 😀 AKIA abc".split(),
        " ",
        "\n",
    ]
    fragments += ["token=", "ABCDEF012345", HEX_SECRET[:16], HEX_SECRET[:31]]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(1500)]
    for text, spans in zip(texts, SCANNER.scan(pa.array(texts)).to_pylist()):
        expected = sorted(
            (match.start(1), order, kind, match.end(1))
            for order, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        actual = [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] != "credential"
        ]
        assert actual == [(kind, start, end) for start, _, kind, end in expected]


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("pwd: x7#Lq9!z", "x7#Lq9!z"),
        ("My password is kV8rtz2p.", "kV8rtz2p"),
        ('passphrase = "blorf quenta zix"', "blorf quenta zix"),
        ("db://app:Zr4%qq81@db.example/main", "Zr4%qq81"),
        ("cache://:Zr4%qq81@cache.example:6379", "Zr4%qq81"),
        ("db://app:Z@r4%qq81@db.example/main", "Z@r4%qq81"),
        ("db://app:Zr4%qq81@db.example?mail=me@a.example", "Zr4%qq81"),
        (r'{"pwd": "x\"7#Lq9!z", "user": "me"}', r"x\"7#Lq9!z"),
        ("pwd = 'x7#Lq9!z\\'", "x7#Lq9!z\\"),
        ("The password is `x7#Lq9!z`.", "x7#Lq9!z"),
        ("CONTRASEÑA: x7#Lq9!z", "x7#Lq9!z"),
        ("run --token Hq72mmXa0 now", "Hq72mmXa0"),
        ("Authorization: Bearer pZ8w.Kk31xQ", "pZ8w.Kk31xQ"),
    ],
)
def test_detects_hard_to_guess_values_in_credential_context(text, value):
    assert found(text) == [("credential", value)]


@pytest.mark.parametrize(
    "text",
    [
        "pwd: changeme",
        "pwd = '************'",
        "passcode=123456",
        "the password was forgotten",
        'pwd = "${DB_PASS}"',
        "pwd = `${DB_PASS}`",
        "cache://:changeme@cache.example",
        "pwd = read_vault_entry(name)",
        "x7#Lq9!z stands in no context",
    ],
)
def test_ignores_guessable_values_and_references(text):
    assert found(text) == []


def test_credential_span_covers_value_extending_past_fixed_pattern():
    assert found("password=Zk38dhq2#w!") == [
        ("assign", "Zk38dhq2"),
        ("credential", "Zk38dhq2#w!"),
    ]


def test_detection_and_redaction_handle_edge_cases(spark):
    long_text = generate_prose(1, 100_000)
    texts = [
        None,
        "",
        f"😀 token={HEX_SECRET};",
        f"😀 token={HEX_SECRET};",
        f"{ACCESS_KEY} {long_text} {ACCESS_KEY}",
    ]
    df = add_conflicting_columns(documents(spark, texts, [None, 1, 2, 2, 3]), "secrets")
    spans = [
        [s[:3] for s in r.secrets]
        for r in secret_scan.find_secrets(df, SCANNER).collect()
    ]
    overlapping_spans = [("assign", 8, 48), ("hex", 8, 48)]
    boundary_spans = [
        ("access", 0, 20),
        ("access", len(long_text) + 22, len(long_text) + 42),
    ]
    assert spans == [[], [], overlapping_spans, overlapping_spans, boundary_spans]
    masked = [
        row.text for row in secret_scan.redact_secrets(df, SCANNER, mask="*").collect()
    ]
    assert masked == [None, "", "😀 token=*;", "😀 token=*;", f"* {long_text} *"]


def test_get_frequent_words_returns_top_words_by_count(spark):
    df = documents(
        spark, ["Gamma beta, an x1y.", "gamma! (Alpha) zeta", None, "beta GAMMA an"]
    )
    assert secret_scan.get_frequent_words(df, limit=3) == ["gamma", "beta", "alpha"]


def test_empty_input_returns_no_words_or_rows(spark):
    empty_df = documents(spark, [])
    assert secret_scan.get_frequent_words(empty_df) == []
    assert secret_scan.find_secrets(empty_df, SCANNER).collect() == []
