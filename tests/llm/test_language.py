"""Tests for language identification on held-out texts, model training and sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.llm.corpus import (
    SYLLABLES,
    add_conflicting_columns,
    documents,
    generate_prose,
)
from tillhouse.llm import language
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.sampling import SampleLimits, sampling_columns, draw_sample


def corpus(spark, seeds, num_words):
    langs = [list(SYLLABLES)[seed % 3] for seed in seeds]
    return documents(
        spark,
        [generate_prose(s, num_words, lang) for s, lang in zip(seeds, langs)],
        lang=langs,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = documents(
        spark, [None, "123", generate_prose(0, 50)], lang=["dd", "ee", None]
    )
    train_df = add_conflicting_columns(
        corpus(spark, range(150), 80).union(edge_cases_df), "label", "digest", "size"
    )
    return language.train_language_model(train_df)


def test_sparse_model_identifies_unseen_short_texts(spark, model):
    rows = language.identify_languages(
        corpus(spark, range(1000, 1300), 6), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    assert all(1 / 3 <= row.score <= 1 for row in rows)
    assert model.languages == tuple(SYLLABLES) and model.temperature != 1
    assert 0 < len(model.features) < np.count_nonzero(model.idf < model.idf.max())


def test_identify_languages_handles_edge_cases(spark, model):
    long_text = generate_prose(1, 3_000, "aa") + " " + generate_prose(2, 150_000, "cc")
    texts = [None, "", "12 ?! 😀", "SCHÜTZ", "SCHÜTZ", long_text]
    df = add_conflicting_columns(
        documents(spark, texts, [None, 1, 2, 3, 3, 4]), "score", "lang_pred"
    )
    rows = language.identify_languages(df, model).collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "bb", "bb", "cc"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[3] == rows[4]


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = corpus(spark, [], 1)
    empty_model = language.train_language_model(empty_df)
    assert language.identify_languages(empty_df, empty_model).collect() == []
    assert (
        language.identify_languages(documents(spark, ["word"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_l1_penalty_selects_only_informative_features():
    rng = np.random.default_rng(0)
    targets = rng.integers(2, size=400)
    features = np.stack([targets, rng.integers(2, 60, size=400)], axis=1)
    examples = Ragged(features.ravel(), np.arange(0, 801, 2))
    settings = language.FtrlSettings(l1=2.0)
    selected_features, weights = language.fit_ftrl(
        examples, np.ones(800), targets, 2, settings
    )
    assert selected_features.tolist() == [0, 1] and weights.argmax(axis=0).tolist() == [
        0,
        1,
    ]


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    targets = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(4 * logits, targets) == pytest.approx(4, rel=0.05)


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    texts = (
        [f"text {n:04}" for n in range(1000)]
        + ["a copy"] * 900
        + ["r1", "r2", "x" * 999]
    )
    df = documents(spark, texts, label=["common"] * 1900 + ["rare"] * 3)
    population_df = df.select(*sampling_columns("text"), "label")
    sample = draw_sample(population_df, SampleLimits(texts=40, bytes=1000))
    assert Counter(label for _, label in sample.examples) == {"common": 20, "rare": 2}
    assert sample.population == {"common": 1900, "rare": 3}
    assert sample == draw_sample(
        population_df.orderBy(desc("digest")), SampleLimits(40, 1000)
    )
    assert sample.texts(df, "text").count() == 22
