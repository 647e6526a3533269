"""Connected components by iterative graph contraction.

Each pass partitions the edges by node, and every task computes the local components of its own edges. A node
seen by several tasks then connects their local components, which gives a much smaller graph for the next pass.
This repeats until no edges remain. Local components are labelled by their lowest-hash node, so chains shrink by a
constant factor per pass regardless of shape (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peneira.operators.skew import lookup
from peneira.workspace import materialize

# A task merges this many Arrow batches at a time, which bounds its memory use regardless of partition size.
BATCHES_PER_BLOCK = 200

_Batches = Iterator[pa.RecordBatch]


def _make_block_merger(batches_per_block: int) -> Callable[[_Batches], _Batches]:
    """Build a function mapping edges to (node, root) rows. It is a closure, so executors do not need this package."""

    def find_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
        root = np.arange(n_nodes)
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root[root], root):
                root = root[root]
            left, right = root[left], root[right]
            left, right = left[left != right], right[left != right]
        return root

    def merge_blocks(batches: _Batches) -> _Batches:
        while block := list(itertools.islice(batches, batches_per_block)):
            endpoints, hashes = (
                pa.concat_arrays([batch[name] for name in names for batch in block])
                for names in (("node", "other"), ("node_hash", "other_hash"))
            )
            hash_order = np.argsort(hashes.to_numpy())
            encoded = endpoints.take(hash_order).dictionary_encode()
            node_indices = np.empty_like(hash_order)
            node_indices[hash_order] = encoded.indices.to_numpy()
            nodes = encoded.dictionary
            roots = find_roots(*np.split(node_indices, 2), len(nodes))
            yield pa.record_batch([nodes, nodes.take(roots)], names=["node", "root"])

    return merge_blocks


def _contract(edges: DataFrame, seed: int, batches_per_block: int) -> DataFrame:
    """Run one contraction pass, returning each node with its local ``roots``, one per block it appears in."""
    node_type = edges.schema["node"].dataType.simpleString()
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    symmetric_edges = edges.select(
        F.inline(F.array(F.struct("node", "other"), reversed_edge))
    )
    # Rebalancing co-locates a node's edges but splits a high-degree node that would skew its partition. Sorting
    # makes the blocks deterministic, so a retried task's output is consistent with what was already fetched.
    partitioned = symmetric_edges.hint("rebalance", "node").sortWithinPartitions(
        "node", "other"
    )
    hashed = partitioned.withColumns(
        {f"{name}_hash": F.xxhash64(name, F.lit(seed)) for name in ("node", "other")}
    )
    merged = hashed.mapInArrow(
        _make_block_merger(batches_per_block), f"node {node_type}, root {node_type}"
    )
    return merged.groupBy("node").agg(F.collect_set("root").alias("roots"))


def connected_components(
    edges: DataFrame, batches_per_block: int = BATCHES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, labelled by one of its members.

    Self-loops and edges with a null endpoint are ignored, so isolated nodes are omitted from the result.
    """
    edges = edges.toDF("node", "other").where("node <> other")
    parent_mappings = []
    for seed in itertools.count():
        contracted = materialize(_contract(edges, seed, batches_per_block))
        parent_mappings.append(
            contracted.select("node", F.array_min("roots").alias("component"))
        )
        root_edges = contracted.select(
            F.array_min("roots").alias("node"), F.explode("roots").alias("other")
        )
        edges = root_edges.where("node <> other")
        if edges.isEmpty():
            break
        edges = edges.distinct()

    components = parent_mappings.pop()
    for fine_mapping in reversed(parent_mappings):
        coarse_mapping = components.toDF("component", "merged_into")
        resolved = lookup(
            fine_mapping, coarse_mapping, ["component"], spread_by=["node"]
        )
        components = materialize(
            resolved.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return components
