"""Tests for attention network gradients and the quality classifier trained on document labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    generate_low_quality_text,
    generate_prose,
    table,
)
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.attention import GatedAttention, TrainingSettings
from tillhouse.llm.quality_model import (
    PASSAGE_WORDS,
    score_quality,
    train_quality_model,
)


def labels(spark, rows):
    return table(spark, {"doc_id": pa.int64(), "quality": pa.int32()}, rows)


def make_text_with_bad_passage(seed, bad_index, num_passages=6):
    passages = [
        generate_prose(100 * seed + n, PASSAGE_WORDS) for n in range(num_passages)
    ]
    passages[bad_index] = generate_low_quality_text(seed, PASSAGE_WORDS)
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_text_with_bad_passage(n, n % 5) if n % 4 == 0 else generate_prose(n, 384)
        for n in range(240)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(240)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    train_df = add_conflicting_columns(
        documents(spark, [*texts, None, ""]), "label", "key", "quality", "digest"
    )
    return train_quality_model(
        train_df, labels(spark, [*label_rows, (240, 1), (241, 0), (3, 7)])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Ragged(rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]))
    targets = np.array([1, 0, 1])
    network = GatedAttention.initial(
        5, TrainingSettings(encoding_size=4, attention_size=3)
    )

    def loss():
        logits = network.forward(bags).logits
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for weights, gradient in zip(network, network.gradients(bags, targets)):
        for index in np.ndindex(weights.shape):
            base_loss = loss()
            weights[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_attention_locates_bad_passage_in_unseen_documents(spark, model):
    bad_texts = [make_text_with_bad_passage(1000 + n, n % 6) for n in range(60)]
    good_texts = [generate_prose(5000 + n, 100 + 9 * n) for n in range(60)]
    scored = score_quality(documents(spark, bad_texts + good_texts), model).collect()
    assert np.mean([(row.score >= 0.3) == (row.doc_id >= 60) for row in scored]) >= 0.97
    assert (
        np.mean([np.argmax(row.attention) == row.doc_id % 6 for row in scored[:60]])
        >= 0.9
    )


def test_score_quality_handles_edge_cases(spark, model):
    long_text = generate_prose(1, 2_000) + " " + generate_low_quality_text(3, 126_000)
    texts = [None, "", " \n", generate_prose(7, 200), generate_prose(7, 200), long_text]
    df = add_conflicting_columns(
        documents(spark, texts, [None, 1, 2, 3, 3, 4]), "score", "attention"
    )
    scored = score_quality(df, model).collect()
    assert [(row.score, row.attention) for row in scored[:3]] == [(0, [])] * 3
    assert scored[3].score == scored[4].score > 0.5 > scored[5].score
    assert len(scored[5].attention) == 2000 and sum(
        scored[5].attention
    ) == pytest.approx(1)
    assert score_quality(documents(spark, [None]), model).first().score == 0
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, score):
    df = documents(spark, [generate_prose(1, 80), generate_low_quality_text(3, 80)])
    scored_df = score_quality(df, train_quality_model(df, labels(spark, marks)))
    assert [row.score for row in scored_df.collect()] == [score, score]


def test_fractional_labels_are_ignored_rather_than_rounded(spark):
    df = documents(
        spark,
        [
            generate_prose(1, 80),
            generate_prose(2, 80),
            generate_low_quality_text(3, 80),
        ],
    )
    schema = {"doc_id": pa.int64(), "quality": pa.float64()}
    labels_df = table(spark, schema, [(0, 1.0), (1, 0.9), (2, float("nan"))])
    scored_df = score_quality(df, train_quality_model(df, labels_df))
    assert [row.score for row in scored_df.collect()] == pytest.approx([2 / 3] * 3)
