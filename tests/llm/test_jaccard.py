"""Test that the trie-based Jaccard join exactly matches a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    generate_prose,
    apply_word_edits,
    reference_components,
)
from tests.test_cluster import fail_first_attempt
from tillhouse.llm.jaccard import drop_near_duplicates, jaccard_join
from tillhouse.llm.set_trie import SetTrie, WeightedSets


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    components = reference_components(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [(n, len(sets[n]), components[n], degrees[n]) for n in range(len(texts))]


def make_near_duplicate_corpus():
    """Build a corpus of exact duplicates and near duplicates on both sides of the threshold.

    It also includes a chain of overlapping texts, shared boilerplate and edge cases.
    """
    base = generate_prose(0, 120)
    boilerplate = generate_prose(1, 60)
    long_text = generate_prose(2, 30_000)
    texts = [base] * 40 + [apply_word_edits(base, n, n % 5) for n in range(90)]
    texts += [f"{boilerplate} {generate_prose(100 + n, n % 9)}" for n in range(40)]
    chain_words = generate_prose(3, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [generate_prose(200 + n // 2, 40) + " more" * (n % 2) for n in range(30)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["ha " * 9, "ha " * 30, long_text, apply_word_edits(long_text, 1, 50)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "tuning"),
    [
        (4, "0.85", {}),
        (5, "0.8", {"sets_per_slice": 16, "block_bytes": 9_000}),
        (1, "1", {}),
    ],
)
def test_components_and_degrees_match_brute_force(spark, width, threshold, tuning):
    texts = make_near_duplicate_corpus()
    joined_df = jaccard_join(documents(spark, texts), width, float(threshold), **tuning)
    assert sorted(map(tuple, joined_df.collect())) == brute_force_jaccard(
        texts, width, Fraction(threshold)
    )


@pytest.mark.parametrize("sets_per_slice", [2, 16])
def test_skipping_connected_tiles_preserves_components(spark, sets_per_slice):
    texts = make_near_duplicate_corpus()
    joined_df = jaccard_join(
        documents(spark, texts), count_links=False, sets_per_slice=sets_per_slice
    )
    expected = [row[:3] for row in brute_force_jaccard(texts, 5, Fraction(4, 5))]
    assert sorted(map(tuple, joined_df.collect())) == expected


@pytest.mark.parametrize("seed", range(10))
def test_trie_search_matches_brute_force(seed):
    rng = random.Random(seed)
    threshold = Fraction(2, 3)
    weight_by_token = {token: rng.randint(1, 4) for token in range(1, 9)}
    sets = [
        sorted(rng.sample(list(weight_by_token), rng.randint(1, 8))) for _ in range(40)
    ]
    sizes = [
        sum(map(weight_by_token.get, tokens)) + rng.randint(0, 2) for tokens in sets
    ]
    weights = [[weight_by_token[token] for token in tokens] for tokens in sets]
    weighted_sets = WeightedSets.of(
        pa.table({"tokens": sets, "weights": weights, "size": sizes})
    )

    def is_similar(a, b):
        overlap = sum(map(weight_by_token.get, set(sets[a]) & set(sets[b])))
        return overlap >= threshold * (sizes[a] + sizes[b] - overlap)

    results = SetTrie(weighted_sets).search(
        weighted_sets, threshold, np.array(list(weight_by_token))
    )
    actual = {(a, b) for a, matches in results for b in matches}
    assert actual == {(a, b) for a in range(40) for b in range(40) if is_similar(a, b)}


def test_threshold_is_inclusive_and_join_survives_task_retries(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    joined_df = jaccard_join(
        fail_first_attempt(documents(spark, texts)), width=1, threshold=0.85
    )
    assert sorted(map(tuple, joined_df.collect())) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 16, 2, 0),
    ]


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_prose(5, 200)
    other = generate_prose(6, 50)
    texts = [text, apply_word_edits(text, 1, 1), text, other, other, None, None, text]
    df = documents(spark, texts, [4, -9, 6, 7, 7, 8, 9, None])
    df = add_conflicting_columns(
        df, "id", "component_id", "content", "size", "rows", "goes", "row"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-9, 7, 8, 9, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
