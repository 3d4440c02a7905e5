"""Market basket analysis of co-purchases by invoice and by customer."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.money import safe_divide
from starload.operators.centrality import basket_pagerank
from starload.operators.groups import once_each
from starload.operators.itemsets import frequent_itemsets
from starload.operators.joins import lookup
from starload.operators.similarity import find_similar_sets
from starload.plans.sales import get_invoice_artist_pairs
from starload.sources.extracts import Extracts, sized_by_lines
from starload.sources.folders import materialize, materialize_sorted


@sized_by_lines
def artist_pair_lift(
    spark: SparkSession, source_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Compute confidence and lift for artist pairs that co-occur on at least `min_baskets` invoices."""
    basket_items = materialize(
        get_invoice_artist_pairs(Extracts(spark, source_dir)).toDF("basket", "item")
    )
    total_baskets = basket_items.select("basket").distinct().count()
    frequent_items, pairs = frequent_itemsets(basket_items, min_baskets, max_size=2)

    artist_counts = frequent_items.select(F.col("items")[0], "basket_count")
    pairs = pairs.selectExpr(
        "items[0] AS artist_a", "items[1] AS artist_b", "basket_count AS baskets_both"
    )
    pairs = lookup(pairs, artist_counts.toDF("artist_a", "baskets_a"), "artist_a")
    confidence = safe_divide("baskets_both", "baskets_a")
    return lookup(
        pairs, artist_counts.toDF("artist_b", "baskets_b"), "artist_b"
    ).select(
        "artist_a",
        "artist_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        safe_divide(confidence * total_baskets, "baskets_b").alias("lift"),
    )


@sized_by_lines
def artist_influence_rank(
    spark: SparkSession, source_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank artists by weighted PageRank on the co-purchase graph. Scores sum to 1."""
    basket_items = materialize(
        get_invoice_artist_pairs(Extracts(spark, source_dir)).toDF("basket", "item")
    )
    return basket_pagerank(basket_items, iterations, damping).withColumnRenamed(
        "item", "artist_id"
    )


@sized_by_lines
def frequent_track_sets(
    spark: SparkSession, source_dir: str, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Find bundle candidates: itemsets of two or more tracks that appear on at least `min_baskets` invoices."""
    if max_size < 2:
        raise ValueError("a bundle has at least two tracks")
    invoice_lines = (
        Extracts(spark, source_dir)
        .read("invoice_lines")
        .select("invoice_id", "track_id")
    )
    basket_items = materialize(
        once_each(invoice_lines.dropna().toDF("basket", "item"), "basket", "item")
    )
    _, *itemsets = frequent_itemsets(basket_items, min_baskets, max_size)
    return reduce(DataFrame.union, itemsets).select(
        F.array_join("items", ",").alias("track_ids"),
        F.size("items").alias("set_size"),
        "basket_count",
    )


@sized_by_lines
def approx_similar_artists(
    spark: SparkSession, source_dir: str, min_buyers: int = 10, min_jaccard: float = 0.3
) -> DataFrame:
    """Find artist pairs by Jaccard similarity of their buyers. Metrics are exact; a pair may occasionally be missed."""
    source = Extracts(spark, source_dir)
    buyers = get_invoice_artist_pairs(
        source, source.invoices("customer_id").dropna()
    ).select("artist_id", "customer_id")
    memberships = materialize_sorted(
        buyers.distinct().toDF("owner", "element"), "owner", "element"
    )
    return find_similar_sets(memberships, min_buyers, min_jaccard).toDF(
        "artist_a", "artist_b", "shared_buyers", "jaccard"
    )
