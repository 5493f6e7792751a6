"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from clickwise.execution import checkpoint_frame
from clickwise.llm.groups import with_group_totals

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 100_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` is a materialized edge list with two long columns. Nodes that are their own root are omitted.
    The number of iterations is logarithmic in the component size.
    """
    n_tasks = input_edges.count() // EDGES_PER_TASK + 1
    edges = _contract_edges(input_edges, n_tasks)
    steps = cycle([_large_star, _small_star])
    while not _has_converged(edges):
        edges = _contract_edges(next(steps)(edges), n_tasks)
    return edges


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``connected_components`` in memory, returning a minimal edge list with the same components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_edges(edges: DataFrame, n_tasks: int) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(
                    local_connected_components(batch[0].to_numpy(), batch[1].to_numpy())
                ),
                ["node", "root"],
            )

    return checkpoint_frame(
        edges.distinct().coalesce(n_tasks).mapInArrow(contract_batches, EDGE_SCHEMA)
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], [F.min("root").alias("lowest")], ["root"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(edges.union(edges.select("root", "node")))
    return neighbours.filter("root > node").select("root", least("node", "lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _with_min_neighbour(edges).selectExpr(
        "IF(root = lowest, node, root)", "lowest"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    roles = edges.selectExpr("node", "1 AS roots", "0 AS is_root").union(
        edges.selectExpr("root", "0", "1")
    )
    return (
        roles.groupBy("node")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
