"""Connected components of a graph with bigint nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.operators.keys import join_lookup
from seismark.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with the smallest node id in its ``component``.

    Each task contracts its own edges in chunks of bounded size. When chunks assign different labels
    to the same node, those labels become edges in the much smaller graph of the next pass.
    Edges are range-partitioned, so graphs whose node ids are ordered by time or space, and whose
    edges are therefore local, converge in two or three passes regardless of path length.
    """
    labels_by_pass = []
    while True:
        partitioned_edges = edges.selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        ).repartitionByRange("a", "b")
        labels = materialize(
            partitioned_edges.mapInArrow(
                lambda batches: _contract_edges(batches, edges_per_chunk),
                "node long, label long",
            )
            .groupBy("node")
            .agg(
                F.min("label").alias("component"),
                F.collect_set("label").alias("labels"),
            )
        )
        labels_by_pass.append(labels.select("node", "component"))
        label_conflicts = labels.filter("size(labels) > 1")
        if label_conflicts.isEmpty():
            break
        edges = (
            label_conflicts.selectExpr("explode(labels) AS a", "component AS b")
            .filter("a != b")
            .distinct()
        )

    components = labels_by_pass.pop()
    for pass_labels in reversed(labels_by_pass):
        merged_labels = components.selectExpr(
            "node AS component", "component AS merged"
        )
        components = join_lookup(
            pass_labels, merged_labels, ["component"], "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return components


def _contract_edges(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= edges_per_chunk:
            yield _label_components(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _label_components(pa.Table.from_batches(chunk))


def _label_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return pa.record_batch(
        {
            "node": nodes,
            "label": nodes[compute_component_labels(len(nodes), *np.split(indices, 2))],
        }
    )


def compute_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node connected to it by the edges ``(src, dst)``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        labels_differ = labels[src] != labels[dst]
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
    return labels
