"""Fuzzy matching of records within edit distance 1, without comparing all pairs of texts in a block."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.session import get_shuffle_partitions
from starload.sources.folders import materialize

_TILE_SIZE = 256


def find_near_duplicates(
    records: DataFrame, key: str, text_col: str, block: Sequence[str]
) -> DataFrame:
    """Return all key pairs (`first` < `second`) in the same block whose texts have an edit `distance` of 0 or 1.

    An edit inserts, deletes or replaces one code point. Keys must be unique and values must be non-null.
    Identical texts are deduplicated into one `spelling` for matching, and expanded back to records only for output.
    """
    records = materialize(
        records.select(
            key, F.struct(*block).alias("block"), F.col(text_col).alias("text")
        )
    )
    distinct_texts = materialize(
        records.groupBy("block", "text").agg(
            F.min(key).alias("spelling"),
            F.count("*").alias("bearers"),
            F.ceil(F.count("*") / _TILE_SIZE).alias("tiles"),
        )
    )
    text_ref = F.struct("spelling", "tiles")
    exact_matches = distinct_texts.filter(F.col("bearers") > 1).select(
        text_ref, text_ref, F.lit(0)
    )
    matches = _find_single_edit_pairs(distinct_texts).union(exact_matches)

    tiled = lookup(records, distinct_texts, ["block", "text"]).withColumn(
        "tile", F.pmod(F.xxhash64(key), "tiles")
    )
    tiles = tiled.groupBy("spelling", "tile").agg(F.collect_list(key).alias("keys"))
    # A common text expands a small input into many pairs, so repartition its tiles across all tasks.
    balanced = _with_tiles(matches, "a").repartition(
        get_shuffle_partitions(records.sparkSession), "spelling", "tile"
    )
    with_first = lookup(balanced, tiles, ["spelling", "tile"]).select(
        "b", "distance", F.col("keys").alias("keys_a")
    )
    with_both = lookup(_with_tiles(with_first, "b"), tiles, ["spelling", "tile"])
    return (
        with_both.withColumn("one", F.explode("keys_a"))
        .withColumn("another", F.explode("keys"))
        .filter((F.col("distance") == 1) | (F.col("one") < F.col("another")))
        .select(
            F.least("one", "another").alias("first"),
            F.greatest("one", "another").alias("second"),
            "distance",
        )
    )


def _with_tiles(matches: DataFrame, side: str) -> DataFrame:
    """Explode each match into one row per tile of the given side's `spelling`."""
    tile = F.explode(F.sequence(F.lit(0), F.col(f"{side}.tiles") - 1))
    return matches.withColumns({"spelling": F.col(f"{side}.spelling"), "tile": tile})


def _find_single_edit_pairs(distinct_texts: DataFrame) -> DataFrame:
    """Self-join texts on their wildcard patterns: one per code point and one per insertion position.

    Two different texts share a pattern if and only if they are one edit apart, so the join yields
    only matches. Patterns are shuffled as hashes, and the final filter removes the rare collisions.
    """
    prefix_len = F.shiftright("step", 1)
    skip_len = F.col("step").bitwiseAND(1)
    pattern = F.xxhash64(
        "block",
        F.left("text", prefix_len),
        prefix_len,
        F.substr("text", prefix_len + skip_len + 1),
    )
    exploded = distinct_texts.withColumn(
        "step", F.explode(F.sequence(F.lit(0), 2 * F.length("text")))
    )
    patterns = exploded.select(pattern.alias("pattern"), "spelling")
    # The planner underestimates the size of exploded rows, so hint a sort-merge join to prevent a broadcast.
    joined = patterns.toDF("pattern", "one").join(
        patterns.toDF("pattern", "another").hint("merge"), "pattern"
    )
    candidates = (
        joined.filter(F.col("one") < F.col("another"))
        .select("one", "another")
        .distinct()
    )

    text_details = distinct_texts.select(
        "spelling", F.struct("spelling", "tiles"), "block", "text"
    )
    candidates = lookup(
        candidates, text_details.toDF("one", "a", "block_a", "text_a"), "one"
    )
    candidates = lookup(
        candidates, text_details.toDF("another", "b", "block_b", "text_b"), "another"
    )
    is_match = (F.col("block_a") == F.col("block_b")) & (
        F.levenshtein("text_a", "text_b", 1) == 1
    )
    return candidates.filter(is_match).select("a", "b", F.lit(1).alias("distance"))
