"""Compare items that share a bucket without enumerating pairs or loading a hot bucket in one task.

*Items* have a unique ``content``, an integer ``id`` and any columns the comparison needs.
Near-duplicates share most of their buckets, so buckets with the same smallest indexed ID are merged
into one *group*, and an item is shuffled per group rather than per bucket. The index and probe
sides of a group are split into slices of bounded load, and each pair of slices forms one *tile*.

The ``seats`` parameters take the item-to-group assignments returned by ``assign_groups``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, expr, lit, posexplode

from tillhouse.llm.groups import Batches, map_groups
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.workspace import materialize

# Receives a tile's index and probe sides. Each item's ``buckets`` is limited to the tile's group.
Comparison = Callable[[pa.Table, pa.Table], Batches]

_TILE_ASSIGNMENTS_SQL = """inline(concat(
    if(probing, transform(sequence(0, index_slices - 1), other -> struct(
        other AS index_slice, pmod(xxhash64(id), probe_slices) AS probe_slice, true AS probes)
    ), array()),
    if(indexed, transform(sequence(0, probe_slices - 1), other -> struct(
        pmod(xxhash64(id), index_slices) AS index_slice, other AS probe_slice, false AS probes)
    ), array())))"""


def assign_groups(
    items: DataFrame, buckets: Column, num_indexed: Column, load: Column
) -> DataFrame:
    """Materialize one row per item and group, using only narrow columns.

    An item probes all its ``buckets`` and is indexed in the first ``num_indexed``. Its ``load`` is
    the fraction of a slice it occupies. Buckets with one member or no indexed member are skipped.
    """
    entries = items.select(
        "content",
        "id",
        num_indexed.alias("indexed"),
        load.alias("load"),
        posexplode(buckets),
    ).selectExpr("content", "id", "load", "col AS bucket", "pos < indexed AS indexed")
    bucket_groups = materialize(
        entries.groupBy("bucket")
        .agg(
            count("*").alias("members"), expr("min(id) FILTER (WHERE indexed) AS group")
        )
        .where("members > 1 AND group IS NOT NULL")
        .drop("members")
    )
    return materialize(
        lookup(entries, bucket_groups, ["bucket"])
        .groupBy("content", "id", "load", "group")
        .agg(F.max("indexed").alias("indexed"), collect_list("bucket").alias("buckets"))
        .withColumn("probing", lit(True))
    )


def all_links(
    items: DataFrame, seats: DataFrame, compare: Comparison, schema: str
) -> DataFrame:
    """Run ``compare`` on every tile and materialize the result. Cost is quadratic in group size."""
    return _compare_tiles(
        items, _assign_tiles(seats, _count_slices(seats)), compare, schema
    )


def enough_links(
    items: DataFrame, seats: DataFrame, compare: Comparison, schema: str
) -> DataFrame:
    """Return links (``id``, ``root``) with the same connected components as ``all_links``.

    The first pass compares each item only with its group's first index slice. In a hot group of
    near-duplicates this connects almost all items, and only the rest need a full comparison, so
    the cost of such a group is linear in its size.
    """
    slice_counts = _count_slices(seats)
    initial_links = _compare_tiles(
        items,
        _assign_tiles(seats, slice_counts).where("index_slice = 0"),
        compare,
        schema,
    )
    hot_groups = slice_counts.where("index_slices > 1").select("group")
    if hot_groups.isEmpty():
        return initial_links

    hot_assignments = materialize(
        lookup(seats, hot_groups, ["group"], "semi")
        .transform(
            lookup, materialize(resolve_component_roots(initial_links)), ["id"], "left"
        )
        .withColumn("component_id", coalesce("component_id", "id"))
    )
    component_sizes = hot_assignments.groupBy("group", "component_id").count()
    largest = component_sizes.groupBy("group").agg(
        expr("max(struct(count, component_id)) AS largest")
    )
    # Split each group in two: items outside the largest component are probed by all items, and
    # items inside it are probed only by those outside.
    subgroups_sql = """stack(2, xxhash64(group, 0), indexed AND outside, true,
        xxhash64(group, 1), indexed AND NOT outside, outside) AS (group, indexed, probing)"""
    remaining_assignments = materialize(
        lookup(hot_assignments, materialize(largest), ["group"])
        .withColumn("outside", expr("component_id != largest.component_id"))
        .selectExpr("content", "id", "load", "buckets", subgroups_sql)
    )
    return initial_links.union(all_links(items, remaining_assignments, compare, schema))


def resolve_component_roots(links: DataFrame) -> DataFrame:
    """Map each ID connected by materialized (``id``, ``root``) links to its component's minimum ID."""
    edges = links.where("id != root").selectExpr("id AS a", "root AS b")
    nodes = materialize(connected_components(edges))
    roots = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return lookup(nodes, roots, ["component"]).selectExpr("node AS id", "component_id")


class UnionFind:
    """Disjoint sets that track the connected components among the IDs of one tile."""

    def __init__(self, *ids: np.ndarray):
        self.ids = np.unique(np.concatenate(ids))
        self.roots = self.ids.copy()

    def root(self, ids: np.ndarray) -> np.ndarray:
        """Return the root of each ID, which is the smallest ID in its set."""
        return self.roots[np.searchsorted(self.ids, ids)]

    def unite(self, ids: np.ndarray) -> None:
        """Merge the sets that contain these IDs."""
        roots = self.root(ids)
        if roots.min() != roots.max():
            self.roots[np.isin(self.roots, roots)] = roots.min()


def _count_slices(seats: DataFrame) -> DataFrame:
    counts = seats.groupBy("group").agg(
        expr("ceil(sum(load) FILTER (WHERE indexed)) AS index_slices"),
        expr("ceil(sum(load) FILTER (WHERE probing)) AS probe_slices"),
    )
    return materialize(counts.dropna())


def _assign_tiles(seats: DataFrame, slice_counts: DataFrame) -> DataFrame:
    """Return one row per item, tile and side (index or probe)."""
    return lookup(seats, slice_counts, ["group"]).selectExpr(
        "content", "group", "buckets", _TILE_ASSIGNMENTS_SQL
    )


def _compare_tiles(
    items: DataFrame, tile_assignments: DataFrame, compare: Comparison, schema: str
) -> DataFrame:
    def compare_sides(batches: Batches) -> Batches:
        tile = pa.Table.from_batches(batches).combine_chunks()
        num_indexed = tile["probes"].chunk(0).false_count
        if 0 < num_indexed < len(tile):
            yield from compare(tile[:num_indexed], tile[num_indexed:])

    tile_items = items.join(tile_assignments.hint("merge"), "content")
    keys = ["group", "index_slice", "probe_slice"]
    return materialize(
        map_groups(tile_items, keys, compare_sides, schema, order=["probes", "id"])
    )
