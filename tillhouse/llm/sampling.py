"""Bounded, deterministic stratified sampling of labelled texts for training small models."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    map_from_arrays,
    octet_length,
    xxhash64,
)

from tillhouse.llm.columns import sanitize_text
from tillhouse.sources.workspace import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum distinct texts and total bytes in a sample, both split equally across labels."""

    texts: int = 4_000
    bytes: int = 32 * 2**20


@dataclass(frozen=True)
class Sample:
    """Sampled ``examples`` as sorted (digest, label) pairs, and corpus row counts per label."""

    examples: list[tuple[int, object]]
    population: dict[object, int]

    def texts(self, documents: DataFrame, text: str) -> DataFrame:
        """Return the ``digest`` and full ``text`` of each sampled text, deduplicated by digest."""
        digests_sql = ", ".join(f"{digest}L" for digest, _ in self.examples) or "NULL"
        hashed = documents.select(
            sampling_columns(text)[0], sanitize_text(text).alias("text")
        )
        return hashed.where(f"digest IN ({digests_sql})").dropDuplicates(["digest"])


def sampling_columns(text: str) -> list[Column]:
    """Return the columns needed for sampling: the text's ``digest`` and its ``size`` in bytes."""
    sanitized = sanitize_text(text)
    return [xxhash64(sanitized).alias("digest"), octet_length(sanitized).alias("size")]


def draw_sample(candidates: DataFrame, limits: SampleLimits) -> Sample:
    """For each non-null ``label``, select the texts with the lowest digests that fit its quota.

    The sample depends only on the texts and labels, not on keys, row order or partitioning.
    """
    candidates = materialize(
        candidates.where("label IS NOT NULL").select("digest", "size", "label")
    )
    label_counts = candidates.groupBy("label").agg(
        count("*"), approx_count_distinct("digest")
    )
    label_stats = label_counts.limit(limits.texts + 1).collect()
    if len(label_stats) > limits.texts:
        raise ValueError(f"A sample of {limits.texts} texts cannot cover all labels")
    if not label_stats:
        return Sample([], {})

    text_quota = limits.texts // len(label_stats)
    byte_quota = limits.bytes // len(label_stats)
    rates = map_from_arrays(
        lit([label for label, _, _ in label_stats]),
        lit([(2 * text_quota + 20) / n_distinct for _, _, n_distinct in label_stats]),
    )
    filtered = candidates.where(
        col("digest") / 2.0**64 + 0.5 <= rates[col("label")]
    ).distinct()
    sampled_counts = Counter()
    sampled_bytes = Counter()
    examples = []
    for digest, size, label in sorted(filtered.collect()):
        if (
            sampled_counts[label] < text_quota
            and sampled_bytes[label] + size <= byte_quota
        ):
            sampled_counts[label] += 1
            sampled_bytes[label] += size
            examples.append((digest, label))
    return Sample(examples, {label: n_rows for label, n_rows, _ in label_stats})
