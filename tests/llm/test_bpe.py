"""Test BPE encoding and decoding against the tokenizers library as the reference."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import add_conflicting_columns, documents, generate_prose
from tillhouse.llm import bpe
from tillhouse.llm.arrays import Ragged

EDGE_CASE_FRAGMENTS = [
    *"'s 't 're 'll 've ' 'S r v e l a the é 日本 1 23 ² ! ... <|endoftext|> <| 😀".split(),
    *(" ", "  ", "\n", "\t", "\xa0", "\u3000", "\x1c", "\x85", "\u0301", "\0"),
    *("e" * 70, "ab" * 50, "-" * 90),
]


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encode_matches_reference_on_token_boundary_edge_cases(codec, tokenizer):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(10)))
        for _ in range(4000)
    ]
    assert codec.encode(pa.array(texts)).to_lists().to_pylist() == expected_ids(
        tokenizer, texts
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(), min_size=1, max_size=8))
def test_encode_matches_reference_and_round_trips_arbitrary_text(
    codec, tokenizer, texts
):
    ids = codec.encode(pa.array(texts)).to_lists()
    assert ids.to_pylist() == expected_ids(tokenizer, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_decode_matches_reference_on_random_ids(codec, tokenizer):
    rng = random.Random(1)
    id_pool = [*range(256), *range(0, 50_257, 97), 50_256, 60_000]
    sequences = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(2000)]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert codec.decode(pa.array(sequences)).to_pylist() == expected


def test_splits_word_at_byte_pair_absent_from_vocabulary(codec):
    assert not any(b"qj" in token for token in codec.tokens.to_pylist())
    boundaries = codec.cuts(Ragged.of_bytes(pa.array(["iraqjet"])))
    assert np.flatnonzero(boundaries).tolist() == [0, 4, 7]


def test_edge_case_rows_round_trip(spark, codec, tokenizer):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a<|endoftext|>b",
        "a" * 50_000,
        generate_prose(1, 400_000),
    ]
    df = add_conflicting_columns(
        documents(spark, texts, [None, 1, 2, 3, 3, 4, 5, 6]), "ids", "decoded"
    )
    result = bpe.decode(bpe.encode(df, codec), codec).toArrow()
    assert result["ids"].to_pylist() == expected_ids(tokenizer, texts)
    assert result["decoded"].to_pylist() == [text or "" for text in texts]
    assert result.column_names == df.columns


def test_handles_invalid_utf8_null_ids_and_empty_input(spark, codec):
    invalid_utf8_df = spark.sql("SELECT string(x'61FF') AS text")
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, codec), codec).first().decoded
        == "a\ufffd"
    )
    invalid_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(64, NULL, -5, 65))) AS ids"
    )
    assert [row.decoded for row in bpe.decode(invalid_ids_df, codec).collect()] == [
        "",
        "ab",
    ]
    assert bpe.decode(bpe.encode(documents(spark, []), codec), codec).collect() == []


def test_rejects_unsupported_tokenizer_config(tokenizer):
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.BytePairCodec(
            json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
        )
