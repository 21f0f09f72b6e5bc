"""Connected components of a document graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from musterbook.operators.graph import connected_components

# Approximate number of edges a task buffers in memory at a time.
_MAX_EDGES_PER_BATCH = 2**19


def label_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component``, the smallest ``id`` reachable from each node over the materialized edges (``low``, ``high``).

    Each bounded batch of edges is first contracted locally into star graphs with the same connectivity. This removes
    redundant edges and short chains, so the distributed contraction needs fewer iterations.
    """
    coalesced_df = edges_df.select("low", "high").coalesce(
        edges_df.count() // _MAX_EDGES_PER_BATCH + 1
    )
    return connected_components(
        nodes_df,
        "id",
        coalesced_df.mapInArrow(_contract_edge_batches, "node long, neighbour long"),
        "component",
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(np.stack([batch["low"], batch["high"]], axis=1))
        if sum(map(len, edge_buffer)) >= _MAX_EDGES_PER_BATCH:
            yield _contract_to_stars(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _contract_to_stars(np.concatenate(edge_buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(node_ids))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return pa.record_batch([node_ids, node_ids[parents]], names=["node", "neighbour"])
