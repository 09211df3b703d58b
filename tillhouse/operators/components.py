"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every task computes the components of its local edges, and every node merges into
the lowest-hash node that any task connected it to. This is at least as effective as merging with a
direct neighbour, which already shrinks the graph by a constant factor on average. Even a long chain
therefore converges in a logarithmic number of iterations, and a high-degree node's edges are never
collected into a single task.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by

from tillhouse.operators.joins import lookup
from tillhouse.sources.workspace import materialize

# Tasks process at most this many edges at a time to bound memory use.
MAX_EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, batch_size: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` is an undirected edge list with bigint columns ``a`` and ``b``.
    """
    mappings = []
    for iteration in count():
        hashed = edges.selectExpr(
            "a", "b", f"xxhash64({iteration}, a)", f"xxhash64({iteration}, b)"
        )
        local_roots = materialize(
            hashed.mapInArrow(
                _make_local_components_task(batch_size),
                "node long, root long, priority long",
            )
        )
        mapping = local_roots.groupBy("node").agg(
            min_by("root", "priority").alias("component"),
            expr("min(root) != max(root) AS is_shared"),
        )
        if mapping.where("is_shared").isEmpty():
            break
        mapping = materialize(mapping.drop("is_shared"))
        mappings.append(mapping)
        edges = (
            local_roots.join(mapping.toDF("node", "a"), "node")
            .transform(lookup, mapping.toDF("root", "b"), ["root"])
            .where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    labels = mapping.drop("is_shared")
    for previous_mapping in reversed(mappings):
        final_labels = materialize(labels.toDF("component", "final"))
        resolved = lookup(previous_mapping, final_labels, ["component"], "left")
        labels = resolved.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _make_local_components_task(batch_size: int):
    """Build the Arrow UDF that maps each node to the root of its local component.

    As a closure, it is serialised by value, so executors do not need this package installed.
    """

    def find_roots(table):
        a, b, hash_a, hash_b = (column.to_numpy() for column in table.columns)
        hashes = np.concatenate([hash_a, hash_b])
        # The hash is a bijection on bigints, so this indexes the nodes in priority order.
        priority, first_idx, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_idx]
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        # Union-find: attach each edge's higher root to its lower root, then compress paths.
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            [nodes, nodes[root], priority[root]], ["node", "root", "priority"]
        )

    def process_partition(batches):
        buffer = None
        for batch in batches:
            buffer = (
                pa.table(batch)
                if buffer is None
                else pa.concat_tables([buffer, pa.table(batch)])
            )
            while buffer.num_rows > batch_size:
                yield find_roots(buffer[:batch_size])
                buffer = buffer[batch_size:]
        if buffer is not None:
            yield find_roots(buffer)

    return process_partition
