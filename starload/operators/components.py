"""Connected components by randomized contraction.

Each iteration merges every node into a nearby node of low pseudo-random priority, which shrinks any
component by a constant factor in expectation. A chain of n nodes therefore takes O(log n) iterations
over progressively smaller tables, whereas label propagation would take n. Based on Bögeholz, Brand
and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its component's minimum node id (`component`) and `size`.

    `edges` has two columns of node ids. A node's adjacency list is never collected into a single task.
    """
    merges = []
    remaining = _deduplicate_edges(edges.toDF("one", "another"))
    while not merges or not remaining.isEmpty():
        merges.append(_choose_merges(remaining, seed=len(merges)))
        remaining = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(remaining, "one", merges[-1]), "another", merges[-1]
            )
        )

    labels = merges.pop()
    for earlier_labels in reversed(merges):
        labels = _relabel_nodes(earlier_labels, "label", labels)
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labels, components, "label").drop("label")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("one", "another").alias("one"),
        F.greatest("one", "another").alias("another"),
    ]
    return materialize(
        edges.filter(F.col("one") != F.col("another")).select(*endpoints).distinct()
    )


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its merge target, found by following two hops towards lower priority."""
    min_endpoint = F.least(
        *[
            F.struct(
                F.xxhash64(F.lit(seed), col).alias("priority"), F.col(col).alias("id")
            )
            for col in edges.columns
        ]
    )
    endpoints = edges.select(
        F.explode(F.array(*edges.columns)).alias("node"), min_endpoint.alias("lower")
    )
    parents = endpoints.groupBy("node").agg(F.min("lower")["id"].alias("label"))
    return materialize(_relabel_nodes(parents, "label", parents))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their labels, leaving unlabelled ids unchanged."""
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    relabelled = lookup(df, mapping, column, "left").withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.select(*df.columns)
