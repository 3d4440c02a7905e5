"""Set similarity search: generate candidates with MinHash LSH, then compute their exact Jaccard similarity."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.money import safe_divide
from starload.operators.joins import lookup
from starload.operators.pairs import find_largest_groups, find_large_groups, tiled_pairs
from starload.sources.folders import materialize

# The band count is chosen so that a pair at the threshold matches in _EXPECTED_BAND_MATCHES bands on average.
# Pairs with at least _MIN_BAND_MATCHES are verified, which misses about 1 in 5,000 pairs at the threshold.
_EXPECTED_BAND_MATCHES = 11
_MIN_BAND_MATCHES = 2

_BANDS_PER_ROW = 16
_PINNED_ELEMENTS = 3


def find_similar_sets(
    memberships: DataFrame, min_size: int, min_jaccard: float
) -> DataFrame:
    """Return pairs of similar sets, `owner_a` < `owner_b`, with their exact `shared` element count and `jaccard`.

    Expects distinct, materialized rows with integer `owner` and `element` columns, ideally sorted by owner.
    Sets smaller than `min_size` are excluded. Every returned pair meets `min_jaccard`, but rare false
    negatives are possible near the threshold.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("the Jaccard threshold must be above 0 and at most 1")
    top_elements = find_largest_groups(
        find_large_groups(memberships, ["element"]), "element", _PINNED_ELEMENTS
    )
    num_bands = ceil(_EXPECTED_BAND_MATCHES / min_jaccard**2)
    buckets = materialize(
        _assign_lsh_buckets(memberships, num_bands, top_elements, min_size)
    )

    band_matches = tiled_pairs(
        buckets, ["bucket"], "member", find_large_groups(buckets, ["bucket"])
    )
    size_filtered = band_matches.filter(
        safe_divide("first.size", "second.size") >= min_jaccard
    )
    candidates = materialize(
        size_filtered.groupBy(
            F.col("first.owner").alias("smaller"),
            F.col("second.owner").alias("larger"),
            (F.col("first.size") + F.col("second.size")).alias("sizes"),
        )
        .count()
        .filter(F.col("count") >= _MIN_BAND_MATCHES)
    )

    probes = lookup(
        memberships.withColumnRenamed("owner", "smaller"), candidates, "smaller"
    )
    intersection = lookup(
        probes,
        memberships.withColumnRenamed("owner", "larger"),
        ["larger", "element"],
        "left_semi",
    )
    shared_count = F.count("*")
    scored_pairs = intersection.groupBy("smaller", "larger", "sizes").agg(
        shared_count.alias("shared"),
        safe_divide(shared_count, F.col("sizes") - shared_count).alias("jaccard"),
    )
    return scored_pairs.filter(F.col("jaccard") >= min_jaccard).select(
        F.least("smaller", "larger").alias("owner_a"),
        F.greatest("smaller", "larger").alias("owner_b"),
        "shared",
        "jaccard",
    )


def _assign_lsh_buckets(
    memberships: DataFrame, num_bands: int, top_elements: Sequence[int], min_size: int
) -> DataFrame:
    """Assign each set one `bucket` per band. Two sets collide with a probability of about Jaccard squared.

    Each band splits the elements by the sign of their hash and uses the set's minimum and maximum hash,
    so a bucket always represents two distinct elements. The most frequent elements are forced to the
    same sign, so they cannot fill a bucket with unrelated sets even if they appear in every set.
    """
    replicated = memberships.withColumns(
        {
            "sign": F.when(
                F.col("element").isin(list(top_elements)), -(2**63)
            ).otherwise(0),
            "row": F.explode(F.lit(list(range(ceil(num_bands / _BANDS_PER_ROW))))),
        }
    )
    bucket_keys = []
    for band in range(_BANDS_PER_ROW):
        element_hash = F.xxhash64(
            F.col("row") * _BANDS_PER_ROW + band, "element"
        ).bitwiseOR(F.col("sign"))
        bucket_keys.append(F.xxhash64(F.min(element_hash), F.max(element_hash)))
    signatures = replicated.groupBy("owner", "row").agg(
        F.count("*").alias("size"), F.array(*bucket_keys).alias("keys")
    )
    return signatures.filter(F.col("size") >= min_size).select(
        F.explode("keys").alias("bucket"), F.struct("size", "owner").alias("member")
    )
