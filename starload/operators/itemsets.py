"""Exact frequent itemset mining up to a maximum size, extending itemset occurrences level by level.

MLlib's FP-growth has no size limit and holds each basket and each item's conditional tree in one
task, so a few huge baskets can make it fail. Here no more than two tiles are held together at a time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import bit_mask
from starload.operators.joins import lookup
from starload.operators.pairs import find_largest_groups, find_large_groups, tiled_pairs
from starload.session import create_literal_df
from starload.sources.folders import materialize


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> list[DataFrame]:
    """Return the itemsets found in at least `min_baskets` baskets, as one DataFrame per size from 1 to `max_size`.

    Expects distinct, materialized rows with integer `basket` and `item` columns. Each output row has
    the itemset's `items` in ascending order and its exact support (`basket_count`).
    """
    if min_baskets < 1:
        raise ValueError("a frequent set must be in at least one basket")
    large_groups = find_large_groups(basket_items, ["basket"])
    ranks = [
        {"basket": basket, "rank": rank}
        for rank, basket in enumerate(find_largest_groups(large_groups, "basket"))
    ]
    oversized_baskets = F.broadcast(
        create_literal_df(basket_items.sparkSession, ranks, "basket bigint, rank int")
    )
    oversized_items = basket_items.join(oversized_baskets, "basket")
    items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    items = materialize(
        items.join(
            _build_basket_masks(oversized_items, len(ranks)), "item", "left"
        ).fillna({"giants": 0})
    )
    itemsets = [
        items.select(
            F.array("item").alias("items"), F.col("baskets").alias("basket_count")
        )
    ]

    # Oversized baskets (`giants`) are counted via bitmasks, so they only need to generate candidates found
    # in no ordinary basket. Such a candidate comes from the smallest oversized basket containing it, where
    # each of its items is also in `min_baskets - 1` larger ones. All other items are pruned from the
    # oversized baskets, which leaves the largest ones empty.
    row_number = F.row_number().over(Window.partitionBy("item").orderBy("rank"))
    pruned = oversized_items.withColumn("place", row_number).filter(
        F.col("place") >= min_baskets
    )
    ordinary = basket_items.join(oversized_baskets, "basket", "left_anti").select(
        "basket", "item", F.lit(True).alias("ordinary")
    )
    candidate_items = lookup(
        ordinary.union(pruned.select("basket", "item", F.lit(False))), items, "item"
    )

    # An occurrence records that a basket contains a frequent itemset, stored as a prefix plus one member.
    # Members sort by ascending support, so common items come last instead of prefixing many candidates.
    member = F.struct("baskets", "item", "giants", "ordinary").alias("member")
    occurrences = materialize(candidate_items.select("basket", member))
    for size in range(2, max_size + 1):
        prefix = [f"item_{position}" for position in range(1, size)]
        candidates = _extend_itemsets(occurrences, prefix, large_groups)
        frequent = materialize(
            _filter_by_support(candidates, [*prefix, "item"], items, min_baskets)
        )
        itemsets.append(
            frequent.select(
                F.sort_array(F.array(*prefix, "item")).alias("items"), "basket_count"
            )
        )
        if size < max_size:
            # Recompute the candidates so that only occurrences of frequent itemsets are materialized.
            occurrences = materialize(
                lookup(candidates, frequent, [*prefix, "item"], "left_semi").drop(
                    "item"
                )
            )
            large_groups = find_large_groups(occurrences, ["basket", *prefix])
    return itemsets


def _build_basket_masks(oversized_items: DataFrame, num_baskets: int) -> DataFrame:
    """Return each item's oversized basket count (`giants`) and `mask`, with one bit per such basket in 64-bit words."""
    rank = F.col("rank")
    by_word = oversized_items.groupBy("item", F.shiftright(rank, 6).alias("word"))
    words = by_word.agg(F.bit_or(bit_mask(rank % 64)).alias("bits"))
    sparse = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("mask")
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(num_baskets // 64)),
        lambda word: F.zeroifnull(F.col("mask")[word]),
    )
    return (
        words.groupBy("item")
        .agg(F.sum(F.bit_count("bits")).alias("giants"), sparse)
        .withColumn("mask", dense)
    )


def _filter_by_support(
    candidates: DataFrame, columns: list[str], items: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the candidate itemsets that meet the minimum support.

    Ordinary baskets are counted first. For itemsets that could still reach `min_baskets`, the oversized
    baskets are then counted by intersecting the items' bitmasks.
    """
    counts = candidates.groupBy(*columns, "member.giants").agg(
        F.count_if("member.ordinary").alias("ordinary")
    )
    viable = counts.filter(F.col("ordinary") + F.col("giants") >= min_baskets)
    for column in columns:
        masks = (
            items.filter("giants > 0")
            .select("item", "mask")
            .toDF(column, f"{column}_mask")
        )
        viable = lookup(viable, masks, column, "left")
    shared_mask = reduce(
        _intersect_masks, [F.col(f"{column}_mask") for column in columns]
    )
    oversized_support = F.zeroifnull(
        F.aggregate(shared_mask, F.lit(0), lambda acc, bits: acc + F.bit_count(bits))
    )
    totals = viable.select(
        *columns, (F.col("ordinary") + oversized_support).alias("basket_count")
    )
    return totals.filter(F.col("basket_count") >= min_baskets)


def _intersect_masks(one: Column, other: Column) -> Column:
    return F.zip_with(one, other, lambda left, right: left.bitwiseAND(right))


def _extend_itemsets(
    occurrences: DataFrame, prefix: list[str], large_groups: DataFrame
) -> DataFrame:
    """Generate candidates by pairing a basket's frequent itemsets that differ only in their last member.

    The less frequent of the two members is appended to the prefix.
    """
    *shared_cols, new_col = prefix
    return tiled_pairs(
        occurrences, ["basket", *shared_cols], "member", large_groups
    ).select(
        "basket",
        *shared_cols,
        F.col("first.item").alias(new_col),
        F.col("second.item").alias("item"),
        F.col("second")
        .withField("giants", F.least("first.giants", "second.giants"))
        .alias("member"),
    )
