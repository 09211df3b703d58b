"""Builders for small test corpora. All words, languages and texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa

SYLLABLES = {
    "aa": "ka lo mi tu ran se ni ko ha wa".split(),
    "bb": "sch ung ver ei ch ber tz ü ge st".split(),
    "cc": "eau é que oi ment ç ier ou le tion".split(),
}


def generate_prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts, starts_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).strip()


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text degraded by symbol noise, all caps or repeated words."""
    words = generate_prose(seed, num_words).split()
    if seed % 3 == 0:
        return " ".join(f"{word}###" for word in words)
    if seed % 3 == 1:
        return " ".join(f"{word.upper()}!!" for word in words)
    return " ".join(words[i // 20] for i in range(num_words))


def apply_word_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{seed}"] * rng.randint(0, 1)
    return " ".join(words)


def table(
    spark, types: dict[str, pa.DataType], rows: Iterable[tuple], partitions: int = 3
):
    """Build a possibly empty DataFrame with at most the given number of partitions."""
    records = [dict(zip(types, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, pa.schema(types))
    return spark.createDataFrame(arrow_table).coalesce(partitions)


def documents(spark, texts: list, ids: Iterable | None = None, **columns: list):
    """Build a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    types = {"doc_id": pa.int64(), "text": pa.string()} | dict.fromkeys(
        columns, pa.string()
    )
    doc_ids = range(len(texts)) if ids is None else ids
    return table(spark, types, zip(doc_ids, texts, *columns.values()))


def add_conflicting_columns(rows, *names: str):
    """Add columns whose names collide with those an operator uses internally."""
    return rows.selectExpr(
        "*", "1 AS `odd.name`", *(f"'clutter' AS `{name}`" for name in names)
    )


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using naive relabelling."""
    labels = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
