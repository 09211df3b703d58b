"""A multiple-instance quality classifier that learns passage weights from document labels.

Each text is split into equal-length passages, with features for characters, word shapes, words and
repetition. A gated attention network scores the document as a bag of passages. The network is
trained on a bounded sample; scoring reads every passage of every text and requires no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm import attention
from tillhouse.llm.arrays import Ragged, lengths_to_offsets, ranges, splitmix64
from tillhouse.llm.columns import map_blocks, sanitize_text, with_fields
from tillhouse.llm.sampling import SampleLimits, sampling_columns, draw_sample
from tillhouse.llm.words import Words
from tillhouse.operators.joins import lookup
from tillhouse.sources.workspace import materialize

PASSAGE_WORDS = 64

# Byte categories for the character histogram. All other bytes, including non-ASCII, map to 0.
_BYTE_KINDS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n")
_KIND_OF_BYTE = np.zeros(256, np.int32)
for _kind, _characters in enumerate((*_BYTE_KINDS, *string.punctuation), 1):
    _KIND_OF_BYTE[list(_characters.encode())] = _kind

_KINDS = int(_KIND_OF_BYTE.max()) + 1
_WORD_SIZES = 16
_WORD_BINS = 64
_REPEAT_KINDS = 8
_FEATURES = _KINDS + _WORD_SIZES + _WORD_BINS + _REPEAT_KINDS + 1


@dataclass(frozen=True)
class QualityModel:
    """An attention network, the feature mean used to centre its input, and a log-odds shift.

    The shift corrects for training on a roughly class-balanced sample.
    """

    network: attention.GatedAttention
    centre: np.ndarray
    shift: float

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's probability of label 1 and its per-passage attention weights."""
        passages = extract_passage_features(texts)
        bags = Ragged(passages.values - self.centre, np.unique(passages.offsets))
        result = self.network.forward(bags)
        scores = np.zeros(len(texts))
        scores[passages.lengths > 0] = attention.sigmoid(result.logits + self.shift)
        weights = passages.holding(result.attention.astype(np.float32)).to_lists()
        return pa.StructArray.from_arrays(
            [scores.round(9), weights], ["score", "attention"]
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    limits: SampleLimits = SampleLimits(),
    settings: attention.TrainingSettings = attention.TrainingSettings(),
) -> QualityModel:
    """Train on a sample, bounded by ``limits``, of the non-blank documents labelled 0 or 1.

    Other labels, nulls and unmatched keys are ignored. Texts are deduplicated within each label.
    If either class is missing, the model scores every non-blank text with the smoothed proportion
    of label 1, which is 0.5 when there are no labels.
    """
    targets = labels.select(
        col(key).alias("key"), col(label).try_cast("double").alias("mark")
    )
    valid_targets = targets.where("mark IN (0, 1)").selectExpr(
        "key", "int(mark) AS label"
    )
    targets = materialize(valid_targets.distinct())
    non_blank = documents.where(col(text).rlike(r"\S"))
    candidates = lookup(
        non_blank.select(col(key).alias("key"), *sampling_columns(text)),
        targets,
        ["key"],
    )
    sample = draw_sample(candidates, limits)
    y_true = np.array([target for _, target in sample.examples])
    prior = np.log(
        (sample.population.get(1, 0) + 1) / (sample.population.get(0, 0) + 1)
    )
    if len(set(y_true)) < 2:
        untrained = attention.GatedAttention.initial(_FEATURES, settings)
        constant_network = untrained._replace(scorer=np.zeros_like(untrained.scorer))
        return QualityModel(constant_network, np.zeros(_FEATURES), prior)

    serialized = map_blocks(_serialize_passage_features, col("text"), "binary").alias(
        "passages"
    )
    table = (
        sample.texts(documents, text)
        .select("digest", serialized)
        .toArrow()
        .sort_by("digest")
    )
    feature_bytes = Ragged.of_bytes(table["passages"].combine_chunks())
    passages = feature_bytes.values.view(np.float32).reshape(-1, _FEATURES)
    centre = passages.mean(axis=0)
    bags = Ragged(passages - centre, feature_bytes.offsets // passages.strides[0]).take(
        np.searchsorted(
            table["digest"].to_numpy(), [digest for digest, _ in sample.examples]
        )
    )
    sample_log_odds = np.log(y_true.mean() / (1 - y_true.mean()))
    return QualityModel(
        attention.train(bags, y_true, settings), centre, prior - sample_log_odds
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``attention`` (per-passage weights).

    Existing columns with these names are overwritten. A null or blank text has no passages and
    scores 0. Identical texts get the same score, and all rows are preserved.
    """
    scores = map_blocks(
        model.score, sanitize_text(text), "score double, attention array<float>"
    )
    return with_fields(documents, scores)


def extract_passage_features(texts: pa.Array) -> Ragged:
    """Return, for each text, one feature vector per passage of at most ``PASSAGE_WORDS`` words."""
    data = Ragged.of_bytes(texts)
    words = Words.of(data)
    hashes = words.hashes.values
    text_idx = words.hashes.owners()
    lengths = words.hashes.lengths
    passage_counts = -(-lengths // PASSAGE_WORDS)
    offsets = lengths_to_offsets(passage_counts)
    scaled_positions = (
        ranges(np.zeros_like(lengths), lengths) * passage_counts[text_idx]
    )
    passage_idx = offsets[text_idx] + scaled_positions // lengths[text_idx]

    def sqrt_histogram(
        passages: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(passages * n_bins + bins, minlength=offsets[-1] * n_bins)
        counts = counts.reshape(-1, n_bins)
        return np.sqrt(counts / counts.sum(axis=1, keepdims=True))

    # A passage's byte range spans its first word through its last.
    word_offsets = np.searchsorted(passage_idx, np.arange(offsets[-1] + 1))
    starts = words.starts[word_offsets[:-1]]
    sizes = (words.starts + words.sizes)[word_offsets[1:] - 1] - starts
    kinds = Ragged(
        _KIND_OF_BYTE.take(data.values[ranges(starts, sizes)]),
        lengths_to_offsets(sizes),
    )

    word_keys = hashes + splitmix64(passage_idx)
    adjacent_dups = np.diff(word_keys, prepend=np.uint64(0)) == 0
    word_dups = pd.Index(word_keys).duplicated()
    trigram_keys = words.windows(3).values + splitmix64(text_idx)
    trigram_dups = pd.Index(trigram_keys).duplicated(keep=False)
    features = [
        sqrt_histogram(kinds.owners(), kinds.values, _KINDS),
        sqrt_histogram(
            passage_idx, np.minimum(words.sizes, _WORD_SIZES) - 1, _WORD_SIZES
        ),
        sqrt_histogram(passage_idx, (hashes % _WORD_BINS).astype(np.int64), _WORD_BINS),
        sqrt_histogram(
            passage_idx, adjacent_dups + 2 * word_dups + 4 * trigram_dups, _REPEAT_KINDS
        ),
        np.sqrt(np.diff(word_offsets) / PASSAGE_WORDS)[:, None],
    ]
    return Ragged(np.hstack(features, dtype=np.float32), offsets)


def _serialize_passage_features(texts: pa.Array) -> pa.Array:
    passages = extract_passage_features(texts)
    return Ragged(passages.values.ravel(), passages.offsets * _FEATURES).to_binary()
