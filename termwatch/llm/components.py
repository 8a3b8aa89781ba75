"""Connected components that keep the graph distributed regardless of component size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termwatch.functions import named
from termwatch.llm.arrays import Batches
from termwatch.operators.joins import join_lookup_table
from termwatch.sources.scratch import ChainMaterializer

EDGE_SCHEMA = "node long, parent long"

_MAX_BUFFERED_EDGES = 1_000_000


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's root (the smallest node) as ``parent``.

    Each iteration contracts the edges within each partition into stars and then applies pointer
    jumping, so the iteration count is logarithmic in the longest path. A task emits each node as
    a child only once, which avoids skew in the shuffle by child; the join on parent is salted.
    """
    forest_materializer = ChainMaterializer()
    inner_materializer = ChainMaterializer()
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        forest_df = forest_materializer.store(
            partitioned_df.mapInArrow(_contract_partition, EDGE_SCHEMA), "forest"
        )
        inner_nodes_df = inner_materializer.store(
            _find_inner_nodes(forest_df), "inner-nodes"
        )
        if inner_nodes_df.isEmpty():
            return forest_df
        edges_df = join_lookup_table(
            forest_df, inner_nodes_df, ["parent"], "left"
        ).selectExpr("node", "coalesce(grandparent, parent) AS parent")


def contract_to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _contract_partition(batches: Batches) -> Batches:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return contract_to_star_edges(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_EDGES:
            yield contract_buffer(buffer)
            buffer = []
    if buffer:
        yield contract_buffer(buffer)


def _find_inner_nodes(forest_df: DataFrame) -> DataFrame:
    """Return nodes that have a parent plus a child or second parent, with their smallest parent."""
    return (
        forest_df.selectExpr("stack(2, node, parent, parent, NULL) AS (parent, above)")
        .groupBy("parent")
        .agg(*named(grandparent="min(above)", links="count(*)"))
        .filter("grandparent IS NOT NULL AND links > 1")
        .drop("links")
    )
