"""Select documents by id. Texts are shuffled only if the id list is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import broadcast_if_small, lookup
from starload.sources.folders import materialize


def with_membership_flag(df: DataFrame, ids_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row's `doc_id` is in `ids_df`. Null ids never match."""
    distinct_ids_df = materialize(ids_df.select("doc_id").dropna().distinct())
    flags_df = broadcast_if_small(
        distinct_ids_df.withColumn(flag_col, F.lit(True)), distinct_ids_df.count()
    )
    return lookup(df.drop(flag_col), flags_df, "doc_id", "left").fillna(
        {flag_col: False}
    )


def filter_and_deduplicate(
    docs_df: DataFrame, join_key: Column, keep_flags_df: DataFrame
) -> DataFrame:
    """Return the documents flagged to keep, with all columns, deduplicated by id and text.

    `keep_flags_df` has one row per document and two columns: its `join_key` value and a boolean keep flag.
    """
    aggregates = [F.bool_or("kept").alias("kept"), F.count("*").alias("rows")]
    key_stats_df = keep_flags_df.toDF("key", "kept").groupBy("key").agg(*aggregates)
    dropped_or_duplicate_df = materialize(
        key_stats_df.filter("NOT kept OR rows > 1").drop("rows")
    )
    key_count, has_duplicates = dropped_or_duplicate_df.agg(
        F.count("*"), F.bool_or("kept")
    ).first()
    keyed_df = docs_df.select(F.struct("*").alias("row"), join_key.alias("key"))

    def join_on_key(keys_df: DataFrame, how: str) -> DataFrame:
        return keyed_df.join(
            broadcast_if_small(keys_df, key_count),
            keyed_df.key.eqNullSafe(keys_df.key),
            how,
        ).select("row.*")

    unique_df = join_on_key(dropped_or_duplicate_df, "left_anti")
    if not has_duplicates:
        return unique_df
    return unique_df.union(
        join_on_key(dropped_or_duplicate_df.filter("kept"), "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
