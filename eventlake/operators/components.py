"""Connected components by iterative graph contraction.

Each iteration shuffles the edges by node, and every task merges its locally connected nodes into
the one with the lowest random priority. The merged nodes form a smaller graph for the next iteration.
Even if tasks saw only single neighbourhoods, the graph would shrink by a constant factor each time
(Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018),
so a path graph takes O(log n) iterations, and no component has to fit in one task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from eventlake.operators.lookup import lookup
from eventlake.storage.scratch import checkpoint, checkpoint_and_measure
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Limits task memory: larger partitions are merged in chunks.
EDGES_PER_MERGE = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each ``node`` of the undirected bigint edges ``(a, b)`` with the minimum id in its ``component``."""
    edges = checkpoint(edges.select("a", "b"))
    leader_mappings = []
    while True:
        merged_df, metrics = checkpoint_and_measure(
            _merge_nodes(edges, len(leader_mappings), edges_per_merge),
            split=count_if("split"),
        )
        leader_mappings.append(merged_df.drop("split"))
        if not metrics["split"]:
            break
        edges = checkpoint(_contract_edges(edges, leader_mappings[-1]))

    leaders = leader_mappings.pop()
    if not leader_mappings:
        return leaders.withColumnRenamed("leader", "component")
    for previous_leaders in reversed(leader_mappings):
        leaders = lookup(
            previous_leaders, leaders.toDF("leader", "final"), ["leader"]
        ).select("node", coalesce("final", "leader").alias("leader"))
    leaders = checkpoint(leaders)
    component_ids = leaders.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup(leaders, component_ids, ["leader"]).select("node", "component")


def compose_components(
    previous_components: DataFrame, new_components: DataFrame
) -> DataFrame:
    """Compose two component mappings, where ``new_components`` comes from edges between the previous components."""
    joined_df = lookup(
        previous_components, new_components.toDF("component", "joined"), ["component"]
    )
    relabelled_df = joined_df.select(
        "node", coalesce("joined", "component").alias("component")
    )
    return relabelled_df.union(new_components).distinct()


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, computed in memory. Nodes are numbered from 0."""
    # Vectorized union-find: attach each root to its smallest neighbour, then apply path compression.
    parent = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def _merge_nodes(edges: DataFrame, iteration: int, edges_per_merge: int) -> DataFrame:
    """Map each node to the ``leader`` it merges into, setting ``split`` if tasks chose different leaders.

    When no node is split, both endpoints of every edge share a leader and the algorithm has converged.
    The first iteration uses node ids as priorities, so its leaders are already the minimum ids.
    """
    bidirectional_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    priorities = [
        xxhash64(endpoint, lit(iteration)) if iteration else col(endpoint)
        for endpoint in "ab"
    ]
    return (
        bidirectional_edges.hint("rebalance", "a")
        # Sorting makes chunks deterministic across task retries and keeps each node's edges together.
        .sortWithinPartitions("a", "b")
        .select(
            "a",
            "b",
            priorities[0].alias("priority_a"),
            priorities[1].alias("priority_b"),
        )
        .mapInArrow(
            partial(_merge_partition, edges_per_merge),
            "node bigint, leader bigint, priority bigint",
        )
        .groupBy("node")
        .agg(
            min_by("leader", "priority").alias("leader"),
            (F.min("leader") != F.max("leader")).alias("split"),
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup(edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint])
    leader_columns = ("leader_a", "leader_b")
    contracted_edges = edges.select(
        least(*leader_columns).alias("a"), greatest(*leader_columns).alias("b")
    )
    return contracted_edges.filter(col("a") != col("b")).distinct()


def _merge_partition(
    edges_per_merge: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, edges_per_merge):
            buffer.append(batch.slice(offset, edges_per_merge))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= edges_per_merge:
                yield _merge_edge_batch(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield _merge_edge_batch(pa.Table.from_batches(buffer))


def _merge_edge_batch(edges: pa.Table) -> pa.RecordBatch:
    a, b, priority_a, priority_b = (column.to_numpy() for column in edges.columns)
    nodes, first_indices, endpoint_indices = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    priorities = np.concatenate([priority_a, priority_b])[first_indices]
    priority_order = np.argsort(priorities)
    left, right = np.split(np.argsort(priority_order)[endpoint_indices], 2)
    leader_indices = priority_order[find_local_components(len(nodes), left, right)]
    return pa.record_batch(
        {
            "node": nodes[priority_order],
            "leader": nodes[leader_indices],
            "priority": priorities[leader_indices],
        }
    )
