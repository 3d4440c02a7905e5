"""Weighted PageRank on the item co-occurrence graph, where an edge connects items that share a basket.

The iteration state is each item's contribution per unit of edge weight (`sent`). Edges within large
baskets are never generated. Instead, each large basket acts as a hub that sums its items'
contributions, and each item receives that sum minus its own contribution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import bit_mask
from starload.operators.joins import broadcast_if_small, lookup
from starload.operators.keys import generate_surrogate_key
from starload.operators.pairs import find_large_groups, tiled_pairs
from starload.session import run_in_parallel, get_shuffle_partitions
from starload.sources.folders import materialize, materialize_sorted


def basket_pagerank(
    basket_items: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the PageRank `score` and `neighbour_count` of every `item` that shares a basket with another.

    Expects distinct, materialized rows with integer `basket` and `item` columns. An edge's weight is
    the number of shared baskets.
    """
    large_baskets = find_large_groups(basket_items, ["basket"])
    edges, hub_edges = run_in_parallel(
        basket_items.sparkSession,
        [
            lambda: _materialize_edges(
                lookup(basket_items, large_baskets, "basket", "left_anti"),
                large_baskets,
            ),
            lambda: materialize(lookup(basket_items, large_baskets, "basket")),
        ],
    )
    nodes = materialize(_compute_node_stats(edges, hub_edges))
    node_count = nodes.count()
    hub_count = large_baskets.count()

    state = initial = nodes.select(
        "item", (1 / (node_count * F.col("strength").cast("double"))).alias("sent")
    )
    # A negative-weight self-loop cancels the contribution an item gets back from its own hubs.
    self_loops = nodes.select("item", "item", -F.col("hubs"))
    for _ in range(iterations):
        contribs = broadcast_if_small(state, node_count)
        edge_contribs = lookup(
            edges.union(self_loops),
            contribs.withColumnRenamed("item", "neighbour"),
            "neighbour",
        )
        hub_totals = (
            lookup(hub_edges, contribs, "item")
            .groupBy("basket")
            .agg(F.sum("sent").alias("sent"))
        )
        hub_contribs = lookup(
            hub_edges, broadcast_if_small(hub_totals, hub_count), "basket"
        ).select(initial.columns)
        incoming = hub_contribs.union(
            edge_contribs.select("item", F.col("weight") * F.col("sent"))
        )
        score = (1 - damping) / max(1, node_count) + damping * F.sum("sent")
        by_item = incoming.unionByName(
            nodes.select("item", "strength"), allowMissingColumns=True
        ).groupBy("item")
        state = materialize(by_item.agg((score / F.max("strength")).alias("sent")))
    score = (F.col("sent") * F.col("strength")).alias("score")
    return nodes.join(state, "item").select("item", "neighbour_count", score)


def _materialize_edges(
    small_basket_items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Materialize edges in both directions, clustered by item so each iteration aggregates before the shuffle."""
    pairs = (
        tiled_pairs(small_basket_items, ["basket"], "item", large_baskets.limit(0))
        .groupBy("first", "second")
        .count()
    )
    forward = materialize(pairs).toDF("item", "neighbour", "weight")
    return materialize_sorted(
        forward.union(forward.select("neighbour", "item", "weight")),
        "item",
        "neighbour",
    )


def _compute_node_stats(edges: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Compute each connected item's hub count (`hubs`), total edge weight (`strength`) and neighbour count."""
    members = _assign_bit_positions(hub_edges)
    bitmaps = _build_neighbour_bitmaps(hub_edges, members)
    neighbour_counts = bitmaps.groupBy("kind").agg(
        (F.sum(F.bit_count("bits")) - 1).alias("others")
    )
    hub_stats = lookup(members, neighbour_counts, "kind").select(
        "item", "hubs", "strength", "others"
    )

    # A direct edge adds a new neighbour only if no large basket contains both items.
    pairs = lookup(edges, members.select("item", "kind"), "item", "left")
    pairs = lookup(
        pairs,
        members.select(F.col("item").alias("neighbour"), "word", "bit"),
        "neighbour",
        "left",
    )
    is_new_neighbour = F.zeroifnull(F.col("bits").bitwiseAND(F.col("bit"))) == 0
    in_hubs = F.isnotnull("kind") & F.isnotnull("word")
    with_bits = lookup(
        pairs.filter(in_hubs), bitmaps, ["kind", "word"], "left"
    ).unionByName(pairs.filter(~in_hubs), True)
    edge_stats = with_bits.select(
        "item", F.lit(0), "weight", is_new_neighbour.cast("bigint")
    )

    stat_cols = ["hubs", "strength", "neighbour_count"]
    partial_stats = hub_stats.union(edge_stats).toDF("item", *stat_cols)
    return partial_stats.groupBy("item").agg(
        *[F.sum(name).alias(name) for name in stat_cols]
    )


def _assign_bit_positions(hub_edges: DataFrame) -> DataFrame:
    """Assign each large-basket item a bitmap `word` and `bit`. Items with the same large baskets share a `kind`."""

    def hash_basket_set(seed: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), "basket"))

    members = hub_edges.groupBy("item").agg(
        F.min("basket").alias("first_basket"),
        F.array(hash_basket_set(0), hash_basket_set(1)).alias("kind"),
        F.count("*").alias("hubs"),
        F.sum(F.col("size") - 1).alias("strength"),
    )
    sort_cols = ["first_basket", "kind", "item"]
    sorted_members = members.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    numbered = materialize(sorted_members.withColumn("slot", generate_surrogate_key(0)))
    return numbered.withColumns(
        {"word": F.shiftright("slot", 6), "bit": bit_mask(F.col("slot") % 64)}
    )


def _build_neighbour_bitmaps(hub_edges: DataFrame, members: DataFrame) -> DataFrame:
    """Build one bitmap per `kind`, shared by all its items: the union of its baskets, at 64 neighbours per word."""
    with_positions = lookup(hub_edges, members, "item")
    bitmaps = materialize(
        with_positions.groupBy("basket", "word").agg(F.bit_or("bit").alias("bits"))
    )
    kinds = (
        with_positions.select("kind", "basket")
        .distinct()
        .repartition(get_shuffle_partitions(hub_edges.sparkSession), "kind")
    )
    joined = lookup(kinds, broadcast_if_small(bitmaps, bitmaps.count()), "basket")
    return joined.groupBy("kind", "word").agg(F.bit_or("bits").alias("bits"))
