"""Language identification by sparse multinomial logistic regression.

Each text is represented as a TF-IDF vector of hashed character n-grams, with document frequencies
from all labelled documents. Weights are trained on a bounded sample by FTRL-Proximal (McMahan et
al., 2013) with L1 and L2 regularization. Probabilities are calibrated by temperature scaling on a
held-out part of that sample (Guo et al., 2017). Prediction uses the full text and needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    least,
    length,
    lit,
    pmod,
    posexplode,
    substring,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, run_offsets
from tillhouse.llm.columns import (
    map_blocks,
    iter_row_blocks,
    sanitize_text,
    with_fields,
)
from tillhouse.llm.groups import Batches
from tillhouse.llm.sampling import SampleLimits, sampling_columns, draw_sample

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
# The row index within a block and the feature index are packed together into 32 bits.
_FEATURE_BITS = 18
_FEATURES = 2**_FEATURE_BITS

# Every nth sampled text is held out from training for calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier over ``languages`` that stores only ``features`` with nonzero weights."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: Ragged, values: np.ndarray) -> np.ndarray:
        """Return the uncalibrated per-language scores for each TF-IDF vector."""
        feature_to_column = np.full(_FEATURES, -1, np.int32)
        feature_to_column[self.features] = np.arange(len(self.features))
        columns = feature_to_column[features.values]
        active, values = (
            features.holding(columns).where(columns >= 0),
            values[columns >= 0],
        )
        return np.stack(
            [
                active.holding(row[active.values] * values).sums()
                for row in self.weights
            ],
            1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each text in a block."""
        labels = np.array([*self.languages, UNDETERMINED])
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            vectors = _tf_idf(texts.filter(has_letters), self.idf)
            probs = _softmax(self.logits(*vectors) / self.temperature)
            predictions[has_letters], scores[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [labels[predictions], scores], ["lang_pred", "score"]
        )


def train_language_model(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    limits: SampleLimits = SampleLimits(texts=2_000),
    settings: FtrlSettings = FtrlSettings(),
) -> LanguageModel:
    """Train on rows with a label and at least one letter; ``limits`` caps the training sample.

    Each sampled text is used both in full and as a short excerpt, since calibrating confidence
    requires short texts. Duplicate texts count as one example. If there are no usable rows, the
    returned model has no languages.
    """
    labelled_df = documents.select(
        sanitize_text(text).alias("text"), col(label).cast("string").alias("label")
    ).where(r"label IS NOT NULL AND text RLIKE r'\p{L}'")
    sample = draw_sample(labelled_df.select(*sampling_columns("text"), "label"), limits)
    idf = _compute_idf(labelled_df, sum(sample.population.values()))
    languages = tuple(sorted({language for _, language in sample.examples}))
    if not languages:
        return LanguageModel((), idf, np.zeros(0, np.int64), np.zeros((0, 0)))

    key_to_row, features, values = _vectorize_sample(
        sample.texts(labelled_df, "text"), idf
    )
    rows = np.array(
        [[key_to_row[digest, form] for form in (0, 1)] for digest, _ in sample.examples]
    )
    targets = np.array([languages.index(language) for _, language in sample.examples])
    is_calibration = np.zeros(len(targets), bool)
    for target in range(len(languages)):
        class_examples = np.flatnonzero(targets == target)
        is_calibration[
            class_examples[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
        ] = True

    def select_split(mask: np.ndarray) -> tuple[Ragged, np.ndarray, np.ndarray]:
        split_rows = rows[mask].ravel()
        return (
            features.take(split_rows),
            values.take(split_rows).values,
            targets[mask].repeat(2),
        )

    params = fit_ftrl(*select_split(~is_calibration), len(languages), settings)
    *vectors, y_true = select_split(is_calibration)
    temperature = fit_temperature(
        LanguageModel(languages, idf, *params).logits(*vectors), y_true
    )
    return LanguageModel(languages, idf, *params, temperature)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, replacing any columns with those names.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by language name, ascending. All rows are kept.
    """
    prediction = map_blocks(
        model.predict, sanitize_text(text), "lang_pred string, score double"
    )
    return with_fields(documents, prediction)


def fit_ftrl(
    features: Ragged,
    values: np.ndarray,
    targets: np.ndarray,
    num_classes: int,
    settings: FtrlSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Run online FTRL-Proximal. Return the nonzero-weight features and their per-class weights."""
    feature_ids = np.flatnonzero(np.bincount(features.values))
    example_indices = features.holding(np.searchsorted(feature_ids, features.values))
    example_values = features.holding(values)
    z, n = np.zeros(
        (2, len(feature_ids), num_classes)
    )  # Accumulators, named as in McMahan et al.

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(example_indices)):
            indices = example_indices[row]
            x = example_values[row]
            active_z = z.take(indices, axis=0)
            active_n = n.take(indices, axis=0)
            sqrt_n = np.sqrt(active_n)
            weights = compute_weights(active_z, sqrt_n)
            error = _softmax(x @ weights)
            error[targets[row]] -= 1
            gradient = np.outer(x, error)
            n[indices] = active_n = active_n + gradient**2
            sigma = (np.sqrt(active_n) - sqrt_n) / settings.alpha
            z[indices] = active_z + gradient - sigma * weights
    weights = compute_weights(z, np.sqrt(n))
    is_nonzero = weights.any(axis=1)
    return feature_ids[is_nonzero], np.ascontiguousarray(weights[is_nonzero].T)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    Applies label smoothing as if one extra example were misclassified, so that a perfectly
    classified sample does not drive the temperature to zero.
    """
    if not len(targets):
        return 1.0
    smoothing = 1 / (len(targets) + 1)
    num_classes = logits.shape[1]
    soft_targets = (1 - smoothing) * np.eye(num_classes)[
        targets
    ] + smoothing / num_classes
    low, high = 0.01, 100.0
    while high / low > 1.0001:
        middle = (low * high) ** 0.5
        overconfident = ((_softmax(logits / middle) - soft_targets) * logits).sum() > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return high


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _ngram_counts(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the distinct hashed n-grams of each lowercased text and their counts.

    One n-gram of each length ends at every character, left-padded with spaces at the start of a text.
    """
    code_points = Ragged.of_code_points(pc.utf8_lower(texts))
    row_bits = code_points.owners(np.uint32) << _FEATURE_BITS
    text_starts = code_points.offsets[:-1][code_points.lengths > 0]
    keys = np.empty((_MAX_NGRAM_LENGTH, len(row_bits)), np.uint32)
    shifted_chars = code_points.values
    hashes = np.zeros_like(row_bits)
    for ngram_keys in keys:
        hashes = ((hashes ^ hashes >> 15) + shifted_chars) * np.uint32(0x9E3779B1)
        ngram_keys[:] = row_bits | hashes >> (32 - _FEATURE_BITS)
        shifted_chars = np.roll(shifted_chars, 1)
        shifted_chars[text_starts] = ord(" ")
    keys = np.sort(keys, axis=None)
    runs = run_offsets(keys)
    distinct_keys = keys[runs[:-1]]
    offsets = np.searchsorted(
        distinct_keys, np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    return Ragged((distinct_keys & _FEATURES - 1).view(np.int32), offsets), np.diff(
        runs
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return L2-normalized sparse TF-IDF vectors with log-scaled term frequencies."""
    features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features.values]
    norms = np.sqrt(features.holding(np.square(values, dtype=np.float64)).sums())
    return features, values / np.repeat(norms.astype(np.float32), features.lengths)


def _compute_idf(labelled_df: DataFrame, num_documents: int) -> np.ndarray:
    """Compute smoothed IDF. Each task pre-aggregates, so it emits at most one row per feature."""

    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(_FEATURES, np.int64)
        for block in iter_row_blocks(batches, "text"):
            features, _ = _ngram_counts(block["text"])
            doc_freqs += np.bincount(features.values, minlength=_FEATURES)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + num_documents) / (1 + doc_freqs))).astype(np.float32)


def _vectorize_sample(texts: DataFrame, idf: np.ndarray) -> tuple[dict, Ragged, Ragged]:
    """Vectorize sampled texts (form 0) and excerpts (form 1), with a ``(digest, form)`` row index."""
    size = least(16 + pmod("digest", lit(112)), length("text"))
    start = 1 + pmod(xxhash64("digest"), length("text") - size + 1)
    forms = posexplode(array("text", substring("text", start, size))).alias(
        "form", "text"
    )
    return_type = "features array<int>, values array<float>"
    vector = map_blocks(partial(_vector_column, idf=idf), col("text"), return_type)
    table = with_fields(texts.select("digest", forms), vector).drop("text").toArrow()
    keys = zip(table["digest"].to_pylist(), table["form"].to_pylist())
    key_to_row = {key: row for row, key in enumerate(keys)}
    return (
        key_to_row,
        Ragged.of_lists(table["features"]),
        Ragged.of_lists(table["values"]),
    )


def _vector_column(texts: pa.Array, idf: np.ndarray) -> pa.StructArray:
    features, values = _tf_idf(texts, idf)
    columns = [features.to_lists(), features.holding(values).to_lists()]
    return pa.StructArray.from_arrays(columns, ["features", "values"])
