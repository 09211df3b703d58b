"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Identical sets are deduplicated first, so exact duplicates need no comparisons. Prefix filtering
pairs each remaining set with those that share one of its rarest tokens, as any similar set must
(see ``tiles``). Each tile indexes its sets in a trie and queries it with all its probes. A pair is
counted only in the tile that owns its first common token. Tasks return link counts and a spanning
forest, never the pairs themselves.

No links are dropped for speed. Counting links among ``n`` distinct texts that are nearly all similar
takes ``O(n^2)`` work, spread over many tiles. Finding only their components takes ``O(n)``.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    md5,
    min_by,
    size,
    struct,
    to_json,
    zeroifnull,
)

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.groups import Batches
from tillhouse.llm.set_trie import SetTrie, WeightedSets
from tillhouse.llm.shingle_sets import MAX_BLOCK_BYTES, build_ordered_sets
from tillhouse.llm.tiles import (
    UnionFind,
    all_links,
    enough_links,
    resolve_component_roots,
    assign_groups,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.workspace import materialize

# Approximate limits on sets and tokens for one side of a tile; whichever is reached first applies.
SETS_PER_SLICE = 512
TOKENS_PER_SLICE = 500_000


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
    sets_per_slice: int = SETS_PER_SLICE,
    block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are its distinct ``width``-word n-grams with A-Z lowercased; a shorter
    document is a single shingle. Two documents are linked if their Jaccard similarity is greater
    than or equal to ``threshold``. ``component_id`` is the smallest key in the connected component.
    With ``count_links=False`` the components are unchanged and ``n_links`` is omitted.

    Null or blank texts have no shingles and no links. Rows with a null key are dropped. Rows with
    the same key count as separate documents but form one graph node, so they share a component.
    Other columns are ignored. Empty input gives an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts_df = documents.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    sets_df = materialize(
        build_ordered_sets(
            texts_df.where("id IS NOT NULL"), width, ratio, block_bytes
        ).withColumn(
            # A set with shingles unique to it cannot equal another set, even if their tokens match.
            "content",
            expr("""CASE WHEN size(tokens) = 0 THEN NULL
                        WHEN shared = size THEN md5(cast(tokens AS string))
                        ELSE concat_ws(' ', id, size, xxhash64(tokens)) END"""),
        )
    )
    candidates_df = sets_df.where("content IS NOT NULL")
    set_columns = (
        "size",
        "shared",
        "tokens",
        "weights",
        "probe_prefix",
        "index_prefix",
    )
    distinct_df = materialize(
        candidates_df.groupBy("content").agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in set_columns),
        )
    )
    matches_df = _find_similar_sets(distinct_df, ratio, count_links, sets_per_slice)

    # Rows with the same content value are similar, unless they are different texts sharing a key.
    numerator, denominator = ratio.as_integer_ratio()
    duplicate_links = expr(
        f"if({denominator + numerator} * shared >= {2 * numerator} * size, copies - 1, 0) links"
    )
    link_counts_df = materialize(
        distinct_df.select("content", "id", duplicate_links)
        .unionByName(matches_df.drop("root"))
        .groupBy("content")
        .agg(F.min("id").alias("root"), F.sum("links").alias("n_links"))
    )
    members_df = materialize(
        lookup(
            candidates_df.select("id", "size", "content"), link_counts_df, ["content"]
        )
        .drop("content")
        .unionByName(
            sets_df.where("content IS NULL").select("id", "size"),
            allowMissingColumns=True,
        )
    )
    links_df = matches_df.select("id", "root").union(members_df.select("id", "root"))
    result_df = lookup(
        members_df, materialize(resolve_component_roots(links_df)), ["id"], "left"
    ).select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        coalesce("component_id", "id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return result_df if count_links else result_df.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each connected component, with all its columns.

    Documents with no words or a null key have no links and are kept. Rows with the same key are
    deduplicated to one, chosen by content hash. ``documents`` is scanned several times.
    """
    duplicates_df = materialize(
        jaccard_join(documents, width, threshold, key, text, count_links=False)
        .groupBy(key)
        .agg(
            F.max(col(key) != col("component_id")).alias("goes"),
            count("*").alias("rows"),
        )
        .where("goes OR rows > 1")
    )
    unique_df = lookup(documents, duplicates_df.select(key), [key], "anti").to(
        documents.schema
    )
    repeated_keys_df = duplicates_df.where("NOT goes").select(key)
    if repeated_keys_df.isEmpty():
        return unique_df
    row = struct("*")
    deduplicated_df = (
        lookup(documents, repeated_keys_df, [key], "semi")
        .groupBy(key)
        .agg(min_by(row, md5(to_json(row))).alias("row"))
    )
    return unique_df.unionByName(deduplicated_df.select("row.*"))


def _find_similar_sets(
    sets_df: DataFrame, threshold: Fraction, count_links: bool, sets_per_slice: int
) -> DataFrame:
    load = greatest(lit(1 / sets_per_slice), size("tokens") / TOKENS_PER_SLICE)
    prefix = expr("slice(tokens, 1, probe_prefix)")
    assignments_df = assign_groups(sets_df, prefix, col("index_prefix"), load)
    items_df = sets_df.select("content", "id", "copies", "size", "tokens", "weights")
    find_links = all_links if count_links else enough_links
    search = partial(_search_tile, threshold=threshold)
    return find_links(
        items_df,
        assignments_df,
        search,
        "content string, id long, root long, links long",
    )


def _search_tile(indexed: pa.Table, probes: pa.Table, threshold: Fraction) -> Batches:
    """Yield the component root and linked document count for each linked set in a tile."""
    indexed_sets = WeightedSets.of(indexed)
    probe_sets = WeightedSets.of(probes)
    tile = pa.concat_tables([indexed, probes])
    ids = tile["id"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    # Rank by size, then content. A pair is counted only when the higher-ranked set is the probe.
    _, content_ranks = np.unique(tile["content"].to_numpy(), return_inverse=True)
    ranks = tile["size"].to_numpy() * len(tile) + content_ranks

    union_find = UnionFind(ids)
    link_counts = np.zeros(len(tile), np.int64)
    owned_tokens = np.unique(Ragged.of_lists(indexed["buckets"]).values)
    for row, matches in SetTrie(indexed_sets).search(
        probe_sets, threshold, owned_tokens
    ):
        matches = matches + len(indexed)
        union_find.unite(ids[np.append(matches, row)])
        higher_ranked = matches[ranks[matches] > ranks[row]]
        link_counts[higher_ranked] += doc_counts[row]
        link_counts[row] += doc_counts[higher_ranked].sum()
    content = tile["content"].combine_chunks()
    roots = union_find.root(ids)
    if (is_linked := (link_counts > 0) | (roots != ids)).any():
        columns = {"content": content, "id": ids, "root": roots, "links": link_counts}
        yield pa.record_batch(columns).filter(is_linked)
