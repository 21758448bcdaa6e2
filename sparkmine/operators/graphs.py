"""Connected components and minimum spanning forests of graphs given as edge tables ``(a, b)``."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from sparkmine.functions.arrays import to_numpy
from sparkmine.operators.joins import lookup_join, union_all
from sparkmine.runtime import materialize

EDGES_PER_TASK = 500_000


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node in ``0..num_nodes-1`` with the smallest node in its connected component."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_cross_edge = root[a] != root[b]
        a = root[a[is_cross_edge]]
        b = root[b[is_cross_edge]]
    return root


def _index_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, indices = np.unique(
        np.concatenate([to_numpy(edges["a"]), to_numpy(edges["b"])]),
        return_inverse=True,
    )
    return nodes, indices[: edges.num_rows], indices[edges.num_rows :]


def _label_local_components(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Label connected components independently within each chunk of just over ``limit`` edges."""

    def label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, a, b = _index_endpoints(pa.Table.from_batches(chunk))
        return pa.record_batch(
            {"node": nodes, "component": nodes[label_components(len(nodes), a, b)]}
        )

    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges > limit:
            yield label_chunk(chunk)
            chunk, num_edges = [], 0
    if num_edges:
        yield label_chunk(chunk)


def _relabel(labels: DataFrame, parent_labels: DataFrame) -> DataFrame:
    """Remap each node's component through ``parent_labels``, leaving unmatched components unchanged."""
    joined_df = lookup_join(
        labels, parent_labels.toDF("component", "_coarser"), "component"
    )
    return joined_df.select(
        "node", coalesce("_coarser", "component").alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their component labels, smaller first, and drop self-loops."""
    labeled_edges = lookup_join(
        lookup_join(edges, labels.toDF("a", "_a"), "a"), labels.toDF("b", "_b"), "b"
    ).filter("_a != _b")
    return labeled_edges.withColumns(
        {"a": least("_a", "_b"), "b": greatest("_a", "_b")}
    ).select(*edges.columns)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge; a component's ID is one of its nodes.

    Each task first labels its own edges, so partition them by locality where possible. The graph of
    these local components is then contracted by a constant factor per iteration, merging each node
    into its neighbor with the lowest hash (Lacki, Mirrokni and Wlodarczyk, 2018), until it fits in
    one task. Convergence does not depend on the graph's diameter.
    """

    def label_partitions(graph: DataFrame) -> DataFrame:
        return graph.mapInArrow(
            partial(_label_local_components, limit=edges_per_task),
            "node bigint, component bigint",
        )

    local_labels = materialize(
        label_partitions(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    )
    levels = [local_labels.groupBy("node").agg(F.min("component").alias("component"))]
    cross_edges = lookup_join(
        local_labels.toDF("node", "b"), levels[0].toDF("node", "a"), "node"
    )
    cross_edges = materialize(cross_edges.filter("a != b").select("a", "b").distinct())
    while (num_remaining := cross_edges.count()) > edges_per_task:
        neighbors = cross_edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        representative = min_by("near", xxhash64("near", lit(len(levels)))).alias(
            "component"
        )
        levels.append(materialize(neighbors.groupBy("node").agg(representative)))
        cross_edges = materialize(_contract_edges(cross_edges, levels[-1]).distinct())
    if num_remaining:
        levels.append(label_partitions(cross_edges.coalesce(1)))
    labels = levels.pop()
    while levels:
        labels = _relabel(levels.pop(), labels)
    return labels


def spanning_forest_mask(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Mark the minimum spanning forest edges over nodes ``0..num_nodes-1``, using edge order as weight (Boruvka)."""
    rank = np.arange(len(a))
    in_forest = np.zeros(len(a), bool)
    while len(rank):
        min_rank = np.full(num_nodes, len(in_forest))
        np.minimum.at(min_rank, np.concatenate([a, b]), np.tile(rank, 2))
        is_min_edge = (min_rank[a] == rank) | (min_rank[b] == rank)
        in_forest[rank[is_min_edge]] = True
        root = label_components(num_nodes, a[is_min_edge], b[is_min_edge])
        is_cross_edge = root[a] != root[b]
        a = root[a[is_cross_edge]]
        b = root[b[is_cross_edge]]
        rank = rank[is_cross_edge]
    return in_forest


def _local_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the minimum spanning forest of a graph that fits in one task."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    sort_keys = pa.Table.from_struct_array(edges["order"])
    edges = edges.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
    nodes, a, b = _index_endpoints(edges)
    yield from edges.filter(spanning_forest_mask(len(nodes), a, b)).to_batches()


def minimum_spanning_forest(
    edges: DataFrame, weight_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the edges of the minimum spanning forest by ``weight_col``, breaking ties by ``a``, then ``b``.

    Each iteration selects every node's minimum-weight edge and contracts the graph along those edges
    (Boruvka). This at least halves the node count, and repeats until the remaining edges fit in one task.
    """
    sort_key = struct(*dict.fromkeys([weight_col, "a", "b", *edges.columns])).alias(
        "order"
    )
    graph = materialize(edges.filter("a != b").select("a", "b", sort_key))
    forest = []
    while graph.count() > edges_per_task:
        incident_edges = graph.select(
            explode(array("a", "b")).alias("node"),
            struct("order", "a", "b").alias("edge"),
        )
        forest.append(
            materialize(
                incident_edges.groupBy("node")
                .agg(F.min("edge").alias("edge"))
                .select("edge.*")
                .distinct()
            )
        )
        components = materialize(connected_components(forest[-1], edges_per_task))
        graph = materialize(
            _contract_edges(graph, components)
            .groupBy("a", "b")
            .agg(F.min("order").alias("order"))
        )
    forest.append(graph.coalesce(1).mapInArrow(_local_spanning_forest, graph.schema))
    return union_all(forest).select("order.*").select(*edges.columns)
