"""Connected components of a document graph, contracted within each partition before the global merge."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.operators.components import connected_components
from starload.sources.folders import materialize


def find_components(
    edges_df: DataFrame, edges_per_partition: int = 2_000_000
) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the smallest id in that component.

    Each task contracts a bounded partition of edges into star graphs, which are then merged across partitions.
    """
    materialized_df = materialize(edges_df)
    num_partitions = materialized_df.count() // edges_per_partition + 1
    stars_df = materialize(
        materialized_df.repartition(num_partitions).mapInArrow(
            _contract_to_stars, "node bigint, component bigint"
        )
    )
    return (
        stars_df
        if num_partitions == 1
        else materialize(connected_components(stars_df).drop("size"))
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack(batch.columns) for batch in batches]
    nodes, edges = np.unique(
        np.concatenate([np.empty((0, 2), np.int64), *edges]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
