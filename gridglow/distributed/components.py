"""Connected components of a graph given as a DataFrame of edges.

The algorithm alternates two steps (Kiveris et al., "Connected components in MapReduce and beyond",
2014). First, each task contracts its partition, pointing every node at the smallest node in its
local component. Then pointer jumping redirects each pointer to its target's smallest parent. Paths
converge in a logarithmic number of iterations, and no step needs all of a node's edges in one task.
Iteration stops when all partitions agree on every node's label, so no edge spans two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from gridglow.distributed.lookups import join_summary
from gridglow.distributed.tasks import register_pickle_by_value
from gridglow.distributed.workspace import materialize

EDGE_SCHEMA = "node BIGINT, other BIGINT"
MAX_EDGES_IN_MEMORY = 1_000_000

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node id that it is connected to.

    ``edges`` is an undirected edge list with the columns ``node`` and ``other``. Add a self-loop to
    include an isolated node in the result.
    """
    pointers = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    while True:
        forest = materialize(
            pointers.hint("rebalance", "node").mapInArrow(
                _contract_partition_edges, EDGE_SCHEMA
            )
        )
        labels = materialize(_aggregate_labels(forest))
        if not labels.where(col("component") != col("rival")).count():
            return labels.select("node", "component")
        labeled_edges = join_summary(
            forest, labels.withColumnRenamed("node", "other"), ["other"], "edges"
        )
        pointers = labeled_edges.select("node", col("component").alias("other"))


def _aggregate_labels(forest: DataFrame) -> DataFrame:
    """Return each node's min parent (``component``), max parent (``rival``) and edge count."""
    edges_by_node = forest.union(forest.select("other", lit(None))).groupBy("node")
    return edges_by_node.agg(F.min("other"), F.max("other"), count("*")).toDF(
        "node", "component", "rival", "edges"
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition to one edge per node, pointing at its local component's smallest id."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        # Compact the buffer so that memory scales with the number of nodes rather than edges.
        if buffered_rows >= max(MAX_EDGES_IN_MEMORY, buffer[0].num_rows):
            buffer = [_find_local_components(pa.Table.from_batches(buffer))]
            buffered_rows = 0
    if buffer:
        yield _find_local_components(pa.Table.from_batches(buffer))


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return pa.record_batch([nodes, nodes[parent]], schema=edges.schema)
