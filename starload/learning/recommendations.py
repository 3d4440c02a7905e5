"""Recommend artists using association rules mined from artists that appear on the same invoice.

A candidate's score is the total confidence of its rules whose antecedent the customer has purchased.
Remaining candidates are ranked by popularity. Because the rules drive candidate generation, scoring
avoids the customer-artist cross join that a matrix factorization model would need.
"""

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_ntz_literal
from starload.operators.groups import hot_keys
from starload.operators.itemsets import frequent_itemsets
from starload.operators.joins import BROADCAST_ROWS, broadcast_if_small, lookup
from starload.operators.keys import with_gapless_keys
from starload.plans.sales import get_invoice_artist_pairs
from starload.session import (
    run_in_parallel,
    get_shuffle_partitions,
    estimate_task_count,
)
from starload.sources.extracts import Extracts, sized_by_lines
from starload.sources.folders import (
    materialize,
    materialize_sorted,
    resolve_output_folder,
)
from starload.sources.stored import publish

# Minimum support for an artist pair to form a rule. Confidence is smoothed by adding PRIOR_BASKETS
# to the antecedent's basket count, which down-weights rules from rarely purchased artists.
MIN_RULE_BASKETS = 3
PRIOR_BASKETS = 10

# Scores are summed as fixed-point integers, so recommendations are deterministic regardless of summation order.
_SCORE_SCALE = 10**9
_OWNED_PENALTY = -(2**62)

_RANKS_PER_ARRAY = 4096

# Evidence rows (score contributions) don't expand into pairs, so several count as one invoice line when sizing tasks.
_EVIDENCE_PER_ROW = 4
_EVIDENCE_PER_SHARE = 100_000


class ArtistModel(NamedTuple):
    """Model tables: `rules` (bought, artist_id, confidence) and `popularity` (artist_id, buyers, popularity_rank)."""

    rules: DataFrame
    popularity: DataFrame


def mine_association_rules(baskets: DataFrame, min_confidence: float) -> DataFrame:
    """Mine pairwise association rules in both directions from distinct (`invoice_id`, `artist_id`) rows."""
    basket_items = baskets.select("invoice_id", "artist_id").toDF("basket", "item")
    singletons, pairs = frequent_itemsets(basket_items, MIN_RULE_BASKETS, max_size=2)
    directed = pairs.select(
        F.explode(F.array("items", F.reverse("items"))).alias("rule"), "basket_count"
    )
    rules = directed.select(
        F.col("rule")[0].alias("bought"),
        F.col("rule")[1].alias("artist_id"),
        "basket_count",
    )
    antecedents = singletons.select(
        F.col("items")[0].alias("bought"), F.col("basket_count").alias("bought_count")
    )
    confidence = F.col("basket_count") / (F.col("bought_count") + PRIOR_BASKETS)
    scored_rules = lookup(rules, antecedents, "bought").select(
        "bought", "artist_id", confidence.alias("confidence")
    )
    return scored_rules.filter(F.col("confidence") >= min_confidence)


def rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank artists by distinct buyer count, breaking ties by the lowest id."""
    buyer_counts = purchases.groupBy("artist_id").agg(F.count("*").alias("buyers"))
    return with_gapless_keys(
        buyer_counts, "popularity_rank", [F.desc("buyers"), "artist_id"]
    )


def recommend(
    model: ArtistModel, purchases: DataFrame, list_size: int, min_confidence: float
) -> DataFrame:
    """Return each customer's top artists not yet purchased, given distinct (customer_id, artist_id) rows."""
    rules = model.rules.select(
        "bought", "artist_id", _to_fixed_point(F.col("confidence"))
    )
    antecedents = purchases.withColumnRenamed("artist_id", "bought")
    fan_out = _estimate_fan_out(model)
    num_tasks = estimate_task_count(
        purchases.sparkSession,
        _estimate_evidence_rows(fan_out, purchases, list_size) // _EVIDENCE_PER_ROW,
    )
    if num_tasks:
        rule_evidence = _salted_join_rules(antecedents, rules, fan_out, num_tasks)
    else:
        rule_evidence = lookup(
            antecedents, broadcast_if_small(rules, rules.count()), "bought"
        )
    evidence_dfs = [
        rule_evidence,
        _popularity_candidates(model, purchases, list_size).select(
            "*", _to_fixed_point(min_confidence / (1 + F.col("popularity_rank")))
        ),
        purchases.withColumn("points", F.lit(_OWNED_PENALTY)),
    ]
    evidence = reduce(
        DataFrame.union,
        [df.select("customer_id", "artist_id", "points") for df in evidence_dfs],
    )
    if num_tasks:
        # Partition evidence by customer, salting hot customers by artist to avoid skew.
        is_hot = F.col("customer_id").isin(hot_keys(purchases, "customer_id"))
        salted = evidence.withColumn(
            "lane",
            F.when(is_hot, F.pmod(F.hash("artist_id"), F.lit(num_tasks))).otherwise(0),
        )
        keys = ["customer_id", "lane"]
        candidates = _select_top_k(
            _score_candidates(salted.repartition(num_tasks, *keys), *keys),
            list_size,
            *keys,
        )
    else:
        candidates = _score_candidates(evidence, "customer_id")
    return _select_top_k(candidates, list_size, "customer_id").select(
        "customer_id", "list_position", "artist_id", "score"
    )


def _estimate_fan_out(model: ArtistModel) -> DataFrame:
    """Compute the join fan-out (`rows`) of each `bought` artist as its rule count times its `buyers`."""
    buyer_counts = model.popularity.select(F.col("artist_id").alias("bought"), "buyers")
    artist_counts = lookup(
        model.rules.groupBy("bought").count(), buyer_counts, "bought"
    )
    return materialize(
        artist_counts.select(
            "bought", "buyers", (F.col("count") * F.col("buyers")).alias("rows")
        )
    )


def _estimate_evidence_rows(
    fan_out: DataFrame, purchases: DataFrame, list_size: int
) -> int:
    """Estimate the total number of evidence rows from rules, popularity and already-purchased penalties."""
    non_rule_count = purchases.agg(
        2 * F.count("*") + list_size * F.approx_count_distinct("customer_id")
    )
    return sum(
        row_count or 0
        for (row_count,) in fan_out.agg(F.sum("rows")).union(non_rule_count).collect()
    )


def _salted_join_rules(
    purchases: DataFrame, rules: DataFrame, fan_out: DataFrame, num_tasks: int
) -> DataFrame:
    """Join purchases to rules, salting hot artists by customer to balance output rows across tasks."""
    num_salts = F.least("buyers", F.ceil(F.col("rows") / _EVIDENCE_PER_SHARE)).cast(
        "int"
    )
    hot_artists = fan_out.select("bought", num_salts.alias("shares")).filter(
        "shares > 1"
    )
    hot_artists = broadcast_if_small(hot_artists, hot_artists.count())
    num_salts = F.coalesce("shares", F.lit(1))
    join_keys = ["bought", "share"]
    salted = lookup(purchases, hot_artists, "bought", "left").withColumn(
        "share", F.pmod(F.hash("customer_id"), num_salts)
    )
    replicated = lookup(rules, hot_artists, "bought", "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.repartition(num_tasks, *join_keys).join(
        replicated.repartition(num_tasks, *join_keys).hint("merge"), join_keys
    )


def _score_candidates(evidence: DataFrame, *group_keys: str) -> DataFrame:
    score = (F.sum("points") / _SCORE_SCALE).alias("score")
    return (
        evidence.groupBy(*group_keys, "artist_id").agg(score).filter(F.col("score") > 0)
    )


def _select_top_k(candidates: DataFrame, list_size: int, *group_keys: str) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("score"), "artist_id")
    )
    return candidates.withColumn("list_position", position).filter(
        F.col("list_position") <= list_size
    )


def _to_fixed_point(score: Column) -> Column:
    return F.ceil(score * _SCORE_SCALE).alias("points")


def _popularity_candidates(
    model: ArtistModel, purchases: DataFrame, list_size: int
) -> DataFrame:
    """Return the n + `list_size` most popular artists for a customer who bought n. Others only qualify via a rule."""
    rank_limits = purchases.groupBy("customer_id").agg(
        (F.count("*") + list_size).alias("depth")
    )
    rank_chunks = rank_limits.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ARRAY)))
    )
    if num_tasks := estimate_task_count(purchases.sparkSession, purchases.count()):
        rank_chunks = rank_chunks.repartition(num_tasks, "customer_id", "start")
    rank = F.explode(
        F.sequence("start", F.least("depth", F.col("start") + (_RANKS_PER_ARRAY - 1)))
    )
    ranks = rank_chunks.select("customer_id", rank.alias("popularity_rank"))
    # Broadcast the top ranks because every customer joins to them. Few customers need the long tail.
    popularity = model.popularity.drop("buyers")
    is_top_rank = F.col("popularity_rank") <= BROADCAST_ROWS
    top_candidates = ranks.join(
        F.broadcast(popularity.filter(is_top_rank)), "popularity_rank"
    )
    return top_candidates.union(
        lookup(
            ranks.filter(~is_top_rank),
            popularity.filter(~is_top_rank),
            "popularity_rank",
        )
    )


@sized_by_lines
def artist_recommendations(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = date(2024, 7, 1),
    list_size: int = 10,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Train on invoices dated before `as_of`, then publish the model and recommendations for every buyer.

    The default `min_confidence` was tuned by training on sales before 2024 and evaluating on the first half of 2024.
    """
    source = Extracts(spark, source_dir)
    output_dir = resolve_output_folder(spark, target_dir)
    training_filter = (
        F.col("invoice_date") < timestamp_ntz_literal(as_of)
    ) & F.isnotnull("customer_id")
    baskets = materialize(
        get_invoice_artist_pairs(
            source, source.invoices("customer_id", where=training_filter)
        )
    )
    # Co-locate each customer's artists so that, on small datasets, evidence is aggregated map-side before the shuffle.
    keys = ["customer_id", "artist_id"]
    purchases = materialize_sorted(
        baskets.select(*keys).distinct(), *keys, parts=get_shuffle_partitions(spark)
    )
    training_steps = [
        lambda: publish(
            mine_association_rules(baskets, min_confidence), output_dir, "artist_rules"
        ),
        lambda: publish(rank_by_popularity(purchases), output_dir, "artist_popularity"),
    ]
    model = ArtistModel(*run_in_parallel(spark, training_steps))
    return publish(
        recommend(model, purchases, list_size, min_confidence),
        output_dir,
        "artist_recommendations",
    )
