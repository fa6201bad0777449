"""Connected components by local contraction: each task labels its own partition, and later passes merge the labels."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from fleetroll.llm.arrays import mix_hash64
from fleetroll.llm.rows import checkpoint_to_storage
from fleetroll.operators.joins import join_on, left_join

EDGES_PER_TASK = 1_000_000


def find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the connected component of each node from 0 to ``size`` - 1."""
    roots = np.arange(size)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for each node connected to another by ``edges`` (node, other).

    Each component is labelled with the id of one of its nodes. In each pass, tasks label the local components of their
    edge partitions. A node in several local components links their labels, and those links form the contracted graph
    for the next pass.
    """
    pass_labels, edges = [], _deduplicate_edges(edges)
    while num_edges := edges.count():
        partitioned_edges = edges.coalesce(math.ceil(num_edges / edges_per_task))
        local_labels = checkpoint_to_storage(
            partitioned_edges.mapInArrow(
                _make_partition_labeller(edges_per_task, len(pass_labels)),
                "node long, piece long, lot long",
            )
        )
        pass_labels.append(
            local_labels.groupBy("node").agg(min_by("piece", "lot").alias("component"))
        )
        edges = _deduplicate_edges(
            join_on(local_labels, pass_labels[-1], ["node"]).selectExpr(
                "piece AS node", "component AS other"
            )
        )

    labels = pass_labels.pop() if pass_labels else edges.toDF("node", "component")
    for previous_labels in reversed(pass_labels):
        merged = left_join(
            previous_labels, labels.toDF("component", "merged"), ["component"]
        )
        labels = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return checkpoint_to_storage(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return checkpoint_to_storage(
        edges.where(col("node") != col("other")).select(*endpoints).distinct()
    )


def _make_partition_labeller(max_edges: int, seed: int):
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = np.zeros((2, 0), np.int64)
        for batch in batches:
            endpoints = np.hstack(
                [endpoints, [column.to_numpy() for column in batch.columns]]
            )
            while endpoints.shape[1] > max_edges:
                yield _label_local_components(endpoints[:, :max_edges], seed)
                endpoints = endpoints[:, max_edges:]
        yield _label_local_components(endpoints, seed)

    return label_partition


def _label_local_components(endpoints: np.ndarray, seed: int) -> pa.RecordBatch:
    """Label each local component with its minimum-hash node. Reseeding each pass contracts long chains evenly."""
    nodes = endpoints.ravel()
    node_hashes = mix_hash64(mix_hash64(nodes.view(np.uint64)) + np.uint64(seed)).view(
        np.int64
    )
    unique_hashes, first_indices, local_ids = np.unique(
        node_hashes, return_index=True, return_inverse=True
    )
    roots = find_component_roots(len(unique_hashes), *local_ids.reshape(2, -1))
    return pa.record_batch(
        {
            "node": nodes[first_indices],
            "piece": nodes[first_indices[roots]],
            "lot": unique_hashes[roots],
        }
    )
