"""Tests that packing emits every token once, in order, and chooses minimum-cost cuts."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from tests.llm.corpus import add_conflicting_columns, documents, generate_prose
from tillhouse.llm.packing import (
    PackingPolicy,
    find_optimal_cuts,
    pack,
    assemble_sequences,
)

SMALL_POLICY = PackingPolicy(window=128, sentence_stride=16, shard_bytes=20_000)


def in_order(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("seed", range(30))
def test_cut_cost_matches_brute_force_minimum(seed):
    rng, window = random.Random(seed), 10
    positions = np.cumsum([0, *rng.choices(range(1, 7), k=10)]).tolist()
    penalties = dict(zip(positions, rng.choices([0, 3, 14], k=len(positions))))

    def cost(cuts):
        windows = list(pairwise(cuts))
        if any(end - start > window for start, end in windows):
            return float("inf")
        return sum(window - (end - start) + penalties[end] for start, end in windows)

    candidates = (
        subset for size in range(10) for subset in combinations(positions[1:-1], size)
    )
    min_cost = min(cost([0, *subset, positions[-1]]) for subset in candidates)
    cuts = find_optimal_cuts(positions, list(penalties.values()), window)
    assert (cuts[0], cuts[-1], cost(cuts)) == (0, positions[-1], min_cost)


def test_sequences_preserve_all_tokens_in_order(spark, codec, tokenizer):
    texts = [generate_prose(n, 5 + 37 * n % 300) for n in range(60)]
    texts += [None, "", "no end " * 900, generate_prose(99, 12_000)]
    ids = [n * n * 10**9 - 5 for n in range(len(texts))]
    df = documents(spark, texts, ids)
    pieces = in_order(pack(df, codec, SMALL_POLICY))

    expected = {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in zip(ids, texts)
    }
    assert [n for piece in pieces for n in unpack_token_ids(piece)] == sum(
        expected.values(), []
    )
    for piece in pieces:
        assert (
            unpack_token_ids(piece)
            == expected[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
    seq_lengths = []
    for _, group in groupby(pieces, lambda piece: piece.sequence_id):
        group = list(group)
        assert [p.offset for p in group] == np.cumsum(
            [0, *(p.length for p in group[:-1])]
        ).tolist()
        seq_lengths.append(sum(piece.length for piece in group))
    assert (
        max(seq_lengths) <= SMALL_POLICY.window
        and np.mean(seq_lengths) > 0.8 * SMALL_POLICY.window
    )
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 2
    assert in_order(pack(df.repartition(5), codec, SMALL_POLICY)) == pieces


def test_prefers_sentence_boundary_over_fuller_window(spark, codec, tokenizer):
    text = "One two three four five. Six seven eight nine ten"
    policy = PackingPolicy(window=8, sentence_stride=1)
    first, _ = in_order(pack(documents(spark, [text]), codec, policy))
    assert tokenizer.decode(unpack_token_ids(first)) == "One two three four five."


def test_packs_null_keys_duplicate_keys_and_duplicate_rows(spark, codec):
    df = documents(spark, ["b", "a", "b", "c"], [7, 7, 7, None])
    pieces_df = pack(
        add_conflicting_columns(df, "shard", "id", "ids", "offset", "size"),
        codec,
        SMALL_POLICY,
    )
    assert [piece.doc_id for piece in in_order(pieces_df)] == [None, 7, 7, 7]
    (sequence,) = assemble_sequences(pieces_df, window=10, pad_id=9).collect()
    assert (sequence.n_tokens, unpack_token_ids(sequence)) == (
        8,
        [66, 1, 64, 1, 65, 1, 65, 1, 9, 9],
    )


@pytest.mark.parametrize("hot_key", [None, 50])
def test_hot_key_is_spread_across_shards_in_sort_order(
    spark, codec, tokenizer, hot_key
):
    ids = [n if n % 3 == 0 else hot_key for n in range(240)]
    texts = [generate_prose(n, 150) for n in range(240)]
    pieces = in_order(pack(documents(spark, texts, ids), codec, SMALL_POLICY))

    keys = [-1 if piece.doc_id is None else piece.doc_id for piece in pieces]
    assert keys == sorted(keys)
    reconstructed = []
    for piece in pieces:
        reconstructed += [[piece.doc_id]] if piece.start == 0 else []
        reconstructed[-1] += unpack_token_ids(piece)
    expected = (
        (doc_id, *tokenizer.encode(text).ids, 1) for doc_id, text in zip(ids, texts)
    )
    assert Counter(map(tuple, reconstructed)) == Counter(expected)
    shard_counts = Counter(
        p.sequence_id >> 32 for p in pieces if p.doc_id == hot_key and p.start == 0
    )
    assert max(shard_counts.values()) < shard_counts.total() / 3


def test_empty_input_returns_no_pieces(spark, codec):
    assert pack(documents(spark, []), codec).collect() == []
