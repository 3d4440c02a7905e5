"""Exact deduplication with separate handling of heavy hitters, using only DataFrame operations.

A Misra-Gries summary finds candidate frequent digests, and an exact count verifies them. Their
canonical ids are broadcast, so the largest duplicate groups are resolved without shuffling their rows.
The remaining digests have too few rows to cause skew and use a regular shuffle. Texts are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.selection import filter_and_deduplicate
from starload.session import get_shuffle_partitions
from starload.sources.folders import materialize

# Matches any run of whitespace except a single space, which needs no replacement.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_MERGE_FAN_IN = 16


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of a text with ASCII whitespace runs collapsed to one space. Null is treated as empty."""
    return F.sha2(
        F.regexp_replace(
            F.coalesce(text.cast("string"), F.lit("")), _WHITESPACE_PATTERN, " "
        ),
        256,
    )


def find_exact_duplicates(
    docs: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the smallest id with equal text), `group_size`, `kept` and `text_sha256` per row.

    Texts are compared by `text_digest`, regardless of length; null and empty texts form one group.
    Identical rows are each counted and get the same result. Any non-null id takes precedence over a null id.
    Other columns are ignored, and empty input returns no rows. At most `num_counters` heavy hitters are
    broadcast; by default, these include every group larger than a quarter of an average shuffle partition.
    """
    return _mark_duplicates(docs, num_counters).drop("text_hash")


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return the rows `find_exact_duplicates` marks as kept, with all columns unchanged. Identical rows appear once."""
    keep_flags = _mark_duplicates(docs, num_counters).select(
        F.struct("doc_id", "text_hash"), "kept"
    )
    return filter_and_deduplicate(
        docs, F.struct("doc_id", F.xxhash64("text").alias("text_hash")), keep_flags
    )


def misra_gries(items: DataFrame, num_counters: int) -> DataFrame:
    """Return at most `num_counters` heavy-hitter candidates from a single-column DataFrame.

    The result includes every value that occurs in more than 1 / (num_counters + 1) of the rows. Items are
    counted per partition, and the count ranked `num_counters + 1` is subtracted, which applies all of the
    algorithm's decrements at once. Summaries are tree-merged with the same step, following Agarwal et al.,
    "Mergeable summaries" (2012). The output columns are `item` and `weight`, a lower bound on its count.
    """
    num_partitions = get_shuffle_partitions(items.sparkSession)
    # Route a task's rows for each item to the same partition so they are pre-aggregated before the shuffle.
    partition_key = F.hash(F.spark_partition_id(), "item").alias("share")
    summaries = items.toDF("item").select(
        "item", F.lit(1).alias("weight"), partition_key
    )
    weight_window = Window.partitionBy("share").orderBy(F.desc("weight"))
    unbounded_window = weight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    while True:
        partition_id = F.pmod("share", num_partitions).alias("share")
        merged = summaries.groupBy(partition_id, "item").agg(
            F.sum("weight").alias("weight")
        )
        merged = merged.repartitionById(num_partitions, "share")
        decrement = F.zeroifnull(
            F.nth_value("weight", num_counters + 1).over(unbounded_window)
        )
        summaries = merged.withColumn("weight", F.col("weight") - decrement).filter(
            "weight > 0"
        )
        if num_partitions == 1:
            return summaries.drop("share")
        num_partitions = -(-num_partitions // _MERGE_FAN_IN)


def _mark_duplicates(docs: DataFrame, num_counters: int | None) -> DataFrame:
    num_counters = num_counters or 4 * get_shuffle_partitions(docs.sparkSession)
    digest = F.unhex(text_digest(F.col("text")))
    digests = materialize(
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), digest.alias("digest")
        )
    )
    aggregations = {"keep_id": F.min("doc_id"), "group_size": F.count("*")}

    candidates = misra_gries(digests.select("digest"), num_counters).select(
        F.col("item").alias("digest")
    )
    candidate_groups = digests.join(
        F.broadcast(candidates), "digest", "left_semi"
    ).groupBy("digest")
    group_stats = candidate_groups.agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    # Materialize so that both joins see the same hot keys even if tasks are retried.
    hot_keys = F.broadcast(
        materialize(
            group_stats.filter(
                F.col("group_size") * (num_counters + 1) > digests.count()
            )
        )
    )

    skewed_rows = digests.join(hot_keys, "digest")
    remaining_rows = digests.join(hot_keys, "digest", "left_anti").withColumns(
        {
            name: expr.over(Window.partitionBy("digest"))
            for name, expr in aggregations.items()
        }
    )
    return skewed_rows.unionByName(remaining_rows).select(
        "doc_id",
        *aggregations,
        F.equal_null("doc_id", "keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )
