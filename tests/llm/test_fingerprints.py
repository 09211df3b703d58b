"""Test edit-distance fingerprints against naive random-walk and Levenshtein implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct

from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    generate_prose,
    reference_components,
)
from tillhouse.llm import edit_embedding
from tillhouse.llm.arrays import splitmix64
from tillhouse.llm.edit_embedding import (
    EditEmbedding,
    edit_distance,
    edit_distance_lower_bound,
)
from tillhouse.llm.fingerprints import (
    Fingerprinter,
    compare_versions,
    cluster_near_duplicates,
)
from tillhouse.sources.workspace import materialize


def points(text):
    return np.array([ord(character) for character in text], np.uint32)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left):
        prev_row, row = row, [i + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(text, seed, num_typos):
    rng, chars = random.Random(seed), list(text)
    for _ in range(num_typos):
        index = rng.randrange(len(chars))
        chars[index : index + rng.randint(0, 1)] = "q" * rng.randint(0, 1)
    return "".join(chars)


def make_pairs_near_threshold():
    """Yield synthetic (original, edited) text pairs with an edit rate of up to 5%."""
    edit_fns = [
        lambda text: generate_prose(99, 2000)[: len(text) // 20] + text,
        lambda text: text[len(text) // 20 :],
        lambda text: add_typos(text, 0, len(text) // 20),
        lambda text: "".join("#" if n % 20 == 19 else c for n, c in enumerate(text)),
        lambda text: "".join(c + "😀" * (n % 20 == 19) for n, c in enumerate(text)),
    ]
    for seed, edit_fn in enumerate(edit_fns):
        for text in (
            generate_prose(seed, 8),
            generate_prose(seed, 300),
            generate_prose(seed, 3000),
            generate_prose(seed, 3) * 200,
        ):
            yield text, edit_fn(text)


@pytest.mark.parametrize("stretch", [4, 50, 2**19])
def test_fingerprints_match_reference_random_walk(monkeypatch, stretch):
    monkeypatch.setattr(edit_embedding, "_STRETCH_CHARACTERS", stretch)
    embedding = EditEmbedding(walks=2, samples=8, seed=3)
    num_bits = 2**20
    random_bits = embedding._random(0, num_bits) % 2
    char_offsets = embedding._random(1, 2**17) % num_bits
    walk_offsets = embedding._random(2, 2) % num_bits

    def compute_reference(text):
        for slot in range(embedding.size):
            emitted, index = [], 0
            while index < len(text):
                emitted.append(ord(text[index]))
                step = int(walk_offsets[slot // embedding.samples]) + len(emitted) - 1
                index += int(
                    random_bits[(step + int(char_offsets[emitted[-1]])) % num_bits]
                )
            sample_key = max(
                t for t in embedding._kept_ticks if 0 <= t - (slot << 32) < len(emitted)
            )
            yield (
                splitmix64(
                    splitmix64(np.array([sample_key])) + emitted[sample_key % 2**32]
                )
                % 256
            ).item()

    texts = ["x", "é😀", generate_prose(1, 5), generate_prose(2, 80)]
    assert embedding.fingerprints(pa.array(texts)).to_pylist() == [
        bytes(compute_reference(t)) for t in texts
    ]


def test_edit_distance_matches_reference_levenshtein():
    rng = random.Random(0)
    for _ in range(600):
        left, right = (
            "".join(rng.choices("abé", k=rng.randrange(12))) for _ in range(2)
        )
        limit = rng.randrange(12)
        distance = levenshtein(left, right)
        expected = distance if distance <= limit else None
        assert edit_distance(points(left), points(right), limit) == expected
        assert edit_distance_lower_bound(points(left), points(right)) <= distance


def test_lower_bound_does_not_prune_pair_exactly_at_limit():
    original = points(generate_prose(1, 600))
    edited = original.copy()
    edited[20:3220:40] = ord("#")
    assert (
        edit_distance_lower_bound(original, edited)
        == edit_distance(original, edited, 80)
        == 80
    )
    assert edit_distance(original, edited, 79) is None


def test_lower_bound_prunes_long_dissimilar_texts():
    unrelated = (
        generate_prose(1, 60_000)[:300_000],
        generate_prose(2, 60_000)[:300_000],
    )
    for pair in (unrelated, ("a" * 300_000, "ab" * 150_000)):
        left, right = map(points, pair)
        assert edit_distance_lower_bound(left, right) > 15_000
        assert edit_distance(left, right, 15_000) is None


def test_similarity_decreases_as_texts_diverge(spark):
    fingerprinter = Fingerprinter()
    text = generate_prose(1, 600)
    other = generate_prose(2, 600)
    variants = [text, add_typos(text, 1, 3), text[:1800] + other[1800:], other, None]
    variant_fp = fingerprinter.fingerprint("text")
    base_fp = fingerprinter.fingerprint(lit(text))
    df = documents(spark, variants).select(
        variant_fp.alias("own"), base_fp.alias("base"), "text"
    )
    compared_df = df.select(
        fingerprinter.likeness("own", "base"),
        fingerprinter.shared_bands("own", "base"),
        fingerprinter.verified_distance(col("text"), lit(text)),
    )
    (identical, near, half, unrelated, null), bands, distances = zip(
        *compared_df.collect()
    )
    assert (
        identical == 1
        and near > 0.8
        and 0.35 < half < 0.7
        and unrelated < 0.2
        and null < 0.05
    )
    assert bands[0] == 32 and bands[1] > 0 and bands[3] == 0
    assert (
        distances[0] == 0 and distances[1] <= 3 and distances[2:] == (None, None, None)
    )


def test_compare_versions_uses_single_python_eval_node(spark):
    fingerprinter = Fingerprinter()
    text = generate_prose(1, 300)
    (fingerprint,) = fingerprinter.embedding.fingerprints(pa.array([text])).to_pylist()
    next_doc = struct(lit(text).alias("text"), lit(fingerprint).alias("fingerprint"))
    df = documents(spark, [text, text + "!", generate_prose(2, 300), ""])
    df = materialize(df.withColumn("fingerprint", fingerprinter.fingerprint("text")))
    versions_df = df.withColumns({"edited": col("text"), "next": next_doc})
    compared_df = compare_versions(versions_df, fingerprinter)
    assert (
        compared_df._jdf.queryExecution().executedPlan().toString().count("EvalPython")
        == 1
    )
    actual = sorted(compared_df.collect())
    assert [row.edits_to_next for row in actual] == [0, 1, None, None]
    assert all(row.edited_fingerprint == row.fingerprint for row in actual)


def test_fingerprint_depends_on_suffix_of_long_text():
    text = generate_prose(3, 30_000)
    texts = [text, "short", text[:-20_000] + "z" * 20_000, text, ""]
    original, _, edited, duplicate, empty = (
        EditEmbedding().fingerprints(pa.array(texts)).to_pylist()
    )
    assert original == duplicate != edited and empty == bytes(256)


@pytest.mark.parametrize("texts_per_slice", [128, 6])
def test_clusters_match_brute_force(spark, texts_per_slice):
    base_texts = [generate_prose(n, 100) for n in range(6)]
    texts = [add_typos(base_texts[min(n % 12, 5)], n, n % 4) for n in range(36)]
    texts += [base_texts[0][:400] + base_texts[1][400:], None, "", "a"]
    encoded = [points(text or "") for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if edit_distance(
            encoded[a], encoded[b], max(len(encoded[a]), len(encoded[b])) // 20
        )
        is not None
    ]
    df = documents(spark, [*texts, texts[3], "no key"], [*range(len(texts)), 3, None])
    df = add_conflicting_columns(df, "id", "content", "bands", "class_id")
    actual = cluster_near_duplicates(df, texts_per_slice=texts_per_slice).collect()
    assert dict(actual) == reference_components(range(len(texts)), edges)
    assert len(actual) == len(texts) + 1


def test_shifted_and_heavily_edited_copies_cluster_with_originals(spark):
    texts = [text for pair in make_pairs_near_threshold() for text in pair]
    actual = cluster_near_duplicates(documents(spark, texts)).collect()
    assert dict(actual) == {doc_id: doc_id - doc_id % 2 for doc_id in range(len(texts))}


def test_shifted_and_heavily_edited_pairs_share_band_and_report_edit_distance(spark):
    fingerprinter = Fingerprinter()
    pairs = list(make_pairs_near_threshold())
    texts, edited_texts = zip(*pairs, (generate_prose(1, 300), generate_prose(2, 300)))
    next_doc = struct(
        col("edited").alias("text"),
        fingerprinter.fingerprint("edited").alias("fingerprint"),
    )
    df = documents(spark, texts, edited=edited_texts)
    df = df.withColumns(
        {"fingerprint": fingerprinter.fingerprint("text"), "next": next_doc}
    )
    *near_duplicates, unrelated = sorted(
        compare_versions(materialize(df), fingerprinter).collect()
    )
    distances = [
        edit_distance(points(left), points(right), len(left)) for left, right in pairs
    ]
    assert [row.edits_to_next for row in near_duplicates] == distances
    assert all(row.bands_next > 0 for row in near_duplicates)
    assert (unrelated.bands_next, unrelated.edits_to_next) == (0, None)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
