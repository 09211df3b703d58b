"""Near-duplicate detection using edit distance fingerprints.

Fingerprints (``edit_embedding``) are split into LSH bands of sampled bytes. Texts that match on a
whole band become candidate pairs, which are verified by exact edit distance (Zhang and Zhang,
2017), so there are no false positives.

Random walks rarely realign after a shift or many edits, so fingerprint bands find only the closest
duplicates. Texts that match on an ``anchors`` band are therefore candidates too. Anchor bands cover
distances up to the limit at any text length; see that module for the small false negative rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    first,
    greatest,
    length,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillhouse.llm.anchors import AnchorBands
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.columns import map_blocks, iter_row_blocks, sanitize_text
from tillhouse.llm.edit_embedding import EditEmbedding, edit_distance
from tillhouse.llm.groups import Batches
from tillhouse.llm.tiles import (
    UnionFind,
    enough_links,
    resolve_component_roots,
    assign_groups,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.workspace import materialize

# Blocks must hold many texts to amortize the overhead of each NumPy call.
_EMBEDDING_BLOCK_BYTES = 2**23

# Approximate limits on texts and bytes for one side of a tile; whichever is reached first applies.
TEXTS_PER_SLICE = 128
_BYTES_PER_SLICE = 2**22


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints texts and verifies near-duplicate pairs.

    Near-duplicates differ in at most ``max_edit_share`` of the longer text's code points.
    """

    embedding: EditEmbedding = EditEmbedding()
    band_bytes: int = 8
    max_edit_share: float = 0.05
    anchor_band_count: int = 192

    @property
    def anchors(self) -> AnchorBands:
        """Bands computed directly from the text, supplementing the fingerprint bands."""
        return AnchorBands(
            self.max_edit_share, self.anchor_band_count, self.embedding.seed
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a deterministic binary fingerprint of the full text, treating null as empty."""
        compute = self.embedding.fingerprints
        return map_blocks(
            compute, sanitize_text(text), "binary", _EMBEDDING_BLOCK_BYTES
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching fingerprint bytes: 1 for equal texts, 0.1 by chance."""
        return self._agreeing(left, right, 1) / self.embedding.size

    def shared_bands(self, left: Column | str, right: Column | str) -> Column:
        """Count the matching bands of two fingerprints. Any match makes them a candidate pair."""
        return self._agreeing(left, right, self.band_bytes)

    def bands(self, fingerprint: Column | str) -> Column:
        """Hash each band of a fingerprint to a bucket ID."""
        return transform(
            self._starts(self.band_bytes),
            lambda start: xxhash64(
                start, substring(fingerprint, start, self.band_bytes)
            ),
        )

    def anchor_bands(self, text: Column | str) -> Column:
        """Return a bucket ID for each anchor band of a text, treating null as empty."""

        def compute_buckets(texts: pa.Array) -> pa.Array:
            offsets = np.arange(len(texts) + 1) * self.anchor_band_count
            return Ragged(self.anchors.buckets(texts).ravel(), offsets).to_lists()

        return map_blocks(compute_buckets, sanitize_text(text), "array<long>")

    def verified_distance(self, left: Column, right: Column) -> Column:
        """Return the edit distance for near-duplicates, or null for other pairs and null inputs."""

        def verify(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return self._distances(left_texts, right_texts)

        return arrow_udf(verify, "long")(make_valid_utf8(left), make_valid_utf8(right))

    def fingerprint_and_distance(
        self, text: Column | str, left: Column, right: Column
    ) -> Column:
        """Return a text's ``fingerprint`` and a pair's verified ``distance`` and shared ``anchor_bands``.

        These are returned as one struct because separate UDFs would each hold a Python worker per task.
        """

        def fingerprint_and_compare(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = map(pa.RecordBatch.from_struct_array, structs)
            for block in iter_row_blocks(batches, "text", _EMBEDDING_BLOCK_BYTES):
                fingerprints = self.embedding.fingerprints(block["text"])
                distances = self._distances(block["first"], block["second"])
                shared_counts = self.anchors.shared(block["first"], block["second"])
                yield pa.StructArray.from_arrays(
                    [fingerprints, distances, shared_counts],
                    ["fingerprint", "distance", "anchor_bands"],
                )

        texts = struct(
            sanitize_text(text).alias("text"),
            make_valid_utf8(left).alias("first"),
            make_valid_utf8(right).alias("second"),
        )
        return arrow_udf(
            fingerprint_and_compare,
            "fingerprint binary, distance long, anchor_bands int",
        )(texts)

    def link_tile(self, indexed: pa.Table, probes: pa.Table) -> Batches:
        """Verify a tile's candidate pairs and yield links, skipping pairs already connected."""
        indexed_ids = indexed["id"].to_numpy()
        probe_ids = probes["id"].to_numpy()
        indexed_texts, probe_texts = (
            Ragged.of_code_points(t["text"].chunk(0)) for t in (indexed, probes)
        )
        indexed_bands, probe_bands = (
            Ragged.of_lists(t["bands"]).values.reshape(len(t), -1)
            for t in (indexed, probes)
        )
        is_owned_band = np.isin(probe_bands, Ragged.of_lists(indexed["buckets"]).values)
        union_find = UnionFind(indexed_ids, probe_ids)
        for row, probe_id in enumerate(probe_ids):
            # A pair is verified only by the group that owns its first matching band.
            band_matches = indexed_bands == probe_bands[row]
            is_candidate = (
                band_matches.any(axis=1)
                & is_owned_band[row, band_matches.argmax(axis=1)]
            )
            pending = np.flatnonzero(
                is_candidate
                & ((indexed_ids < probe_id) | (probe_id not in indexed_ids))
            )
            while len(
                pending := pending[
                    union_find.root(indexed_ids[pending]) != union_find.root(probe_id)
                ]
            ):
                if (
                    self._distance(indexed_texts[pending[0]], probe_texts[row])
                    is not None
                ):
                    union_find.unite(np.array([probe_id, indexed_ids[pending[0]]]))
                pending = pending[1:]
        links = pa.record_batch({"id": union_find.ids, "root": union_find.roots})
        yield links.filter(union_find.ids != union_find.roots)

    def _distances(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        distances = [None] * len(left_texts)
        both_valid = pc.and_(left_texts.is_valid(), right_texts.is_valid())
        for row in pc.indices_nonzero(both_valid).to_pylist():
            pair = (
                Ragged.of_code_points(side[row : row + 1])[0]
                for side in (left_texts, right_texts)
            )
            distances[row] = self._distance(*pair)
        return pa.array(distances, pa.int64())

    def _distance(self, left: np.ndarray, right: np.ndarray) -> int | None:
        return edit_distance(
            left, right, int(self.max_edit_share * max(len(left), len(right)))
        )

    def _starts(self, width: int) -> Column:
        return sequence(lit(1), lit(self.embedding.size - width + 1), lit(width))

    def _agreeing(self, left: Column | str, right: Column | str, width: int) -> Column:
        def matches_at(start: Column) -> Column:
            return substring(left, start, width) == substring(right, start, width)

        return size(F.filter(self._starts(width), matches_at))


def compare_versions(df: DataFrame, fingerprinter: Fingerprinter) -> DataFrame:
    """Compare each document with its ``edited`` version and with the ``next`` document.

    Expects ``doc_id``, a non-null ``text`` and its ``fingerprint``; ``next`` is a struct of ``text``
    and ``fingerprint``. ``bands_next`` counts the fingerprint and anchor bands shared with that
    document. Every pair is verified even if it shares no band, so ``edits_to_next`` holds the edit
    distance if and only if the two are near-duplicates.
    """
    band_count = fingerprinter.shared_bands("fingerprint", "next.fingerprint") + col(
        "found.anchor_bands"
    )
    comparison = fingerprinter.fingerprint_and_distance(
        "edited", col("text"), col("next.text")
    )
    compared_df = df.withColumn("found", comparison).withColumn(
        "bands_next", band_count
    )
    report_df = compared_df.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        F.hex("found.fingerprint").alias("edited_fingerprint"),
        fingerprinter.likeness("fingerprint", "found.fingerprint").alias("near_edited"),
        fingerprinter.likeness("fingerprint", "next.fingerprint").alias("near_next"),
        "bands_next",
        col("found.distance").alias("edits_to_next"),
    )
    return report_df.withColumn("fingerprint", F.hex("fingerprint"))


def cluster_near_duplicates(
    documents: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    key: str = "doc_id",
    text: str = "text",
    texts_per_slice: int = TEXTS_PER_SLICE,
) -> DataFrame:
    """Return each row's integer ``key`` and ``class_id``, the smallest key in its cluster.

    Clusters are the connected components of verified near-duplicate pairs. Identical texts are
    deduplicated first. Hot buckets are split into tiles, most of which can be skipped once their
    texts are connected.

    Null and empty texts are duplicates of each other. Rows with a null key are dropped, and rows
    with the same key share a cluster. Other columns are ignored. Empty input gives an empty result.
    """
    texts_df = (
        documents.select(
            col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
        )
        .where("id IS NOT NULL")
        .withColumn("content", md5("text"))
    )
    bands = concat(
        fingerprinter.bands("fingerprint"), fingerprinter.anchor_bands("text")
    )
    distinct_df = materialize(
        texts_df.groupBy("content")
        .agg(F.min("id").alias("id"), first("text").alias("text"))
        .withColumn("fingerprint", fingerprinter.fingerprint("text"))
        .select("content", "id", "text", bands.alias("bands"))
    )
    load = greatest(lit(1 / texts_per_slice), octet_length("text") / _BYTES_PER_SLICE)
    assignments_df = assign_groups(distinct_df, col("bands"), size("bands"), load)
    links_df = enough_links(
        distinct_df, assignments_df, fingerprinter.link_tile, "id long, root long"
    )
    roots_df = distinct_df.selectExpr("content", "id AS root")
    members_df = materialize(
        lookup(texts_df.select("id", "content"), roots_df, ["content"]).drop("content")
    )
    components_df = materialize(resolve_component_roots(links_df.union(members_df)))
    return lookup(members_df, components_df, ["id"], "left").select(
        col("id").alias(key), coalesce("component_id", "id").alias("class_id")
    )
