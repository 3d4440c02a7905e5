"""Surrogate key generation, using counters that continue above the highest existing key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, bit_mask
from starload.session import create_literal_df, estimate_task_count
from starload.sources.folders import repartition_by_range, materialize
from starload.sources.stored import StoredTable


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key in use, or 0 if there is none."""
    return df.agg(F.max(key)).first()[0] or 0


class KeyHighWaterMark:
    """Tracks the highest key that a table has ever contained.

    Each write records the previous high-water mark in its metadata, so only the latest write needs to be scanned.
    """

    def __init__(self, table: StoredTable, key: str):
        self._table, self._key = table, key
        self._known = (0, 0)

    def last(self) -> int:
        writes = self._table.writes()
        if self._known[0] != len(writes):
            previous_max = writes[-1].notes.get(self._key)
            recent_df = (
                self._table.read()
                if previous_max is None
                else self._table.partition(*writes[-1].partitions)
            )
            self._known = len(writes), max(
                int(previous_max or 0), get_max_key(recent_df, self._key)
            )
        return self._known[1]

    def note(self) -> dict[str, str]:
        """Return the high-water mark metadata to record with the table's next write."""
        return {self._key: str(self.last())}


def generate_surrogate_key(after: int) -> Column:
    """Generate unique keys above `after`, with gaps, without a shuffle or an extra pass.

    Each task uses its own id range, so a retried task cannot collide with another.
    Key assignment is non-deterministic: use this only on rows that are about to be
    written, and read the keys back from the stored table afterwards.
    """
    return F.monotonically_increasing_id() + (after + 1)


def with_gapless_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    after: int = 0,
    at_most: int | None = None,
) -> DataFrame:
    """Number the distinct rows `after + 1`, `after + 2`, ... in the given order, which must have no ties.

    The keys do not depend on the input partitioning. They require one distributed sort, in which each
    task numbers its own rows; a per-partition offset then closes the gaps between partitions.
    The task count is based on the row count, which is computed unless `at_most` gives an upper bound.
    """
    task_count = estimate_task_count(
        df.sparkSession, df.count() if at_most is None else at_most
    )
    sorted_df = (
        repartition_by_range(df, *order_by, parts=task_count)
        .distinct()
        .sortWithinPartitions(*order_by)
    )
    return _number_across_partitions(sorted_df, key, after)


def number_rows(
    df: DataFrame, key: str, order_by: Sequence[str], after: int, at_most: int
) -> DataFrame:
    """Number rows like `with_gapless_keys`, but keep duplicates and break ties arbitrarily.

    `at_most` only determines the number of sort tasks.
    """
    partitioned = repartition_by_range(
        df, *order_by, parts=estimate_task_count(df.sparkSession, at_most)
    )
    return _number_across_partitions(
        partitioned.sortWithinPartitions(*order_by), key, after
    )


def _number_across_partitions(df: DataFrame, key: str, after: int) -> DataFrame:
    numbered = materialize(
        df.withColumns(
            {"_task": F.spark_partition_id(), key: F.monotonically_increasing_id()}
        )
    )
    offsets, next_key = [], after + 1
    for partition_id, min_id, row_count in sorted(
        numbered.groupBy("_task").agg(F.min(key), F.count("*")).collect()
    ):
        offsets.append({"_task": partition_id, "_offset": next_key - min_id})
        next_key += row_count
    offsets_df = F.broadcast(
        create_literal_df(df.sparkSession, offsets, "_task int, _offset bigint")
    )
    return numbered.join(offsets_df, "_task").select(
        *df.columns, (F.col(key) + F.col("_offset")).alias(key)
    )


def close_key_gaps(
    df: DataFrame, key: str, order_by: Sequence[str], after: int
) -> DataFrame:
    """Renumber the keys that `generate_surrogate_key` assigned above `after` consecutively, in the given order."""
    materialized = materialize(df)
    is_new = F.zeroifnull(key) > after
    new_rows = materialized.filter(is_new).withColumnRenamed(key, "_with_gaps")
    renumbered = number_rows(
        new_rows, key, [*order_by, "_with_gaps"], after, materialized.count()
    ).drop("_with_gaps")
    return materialized.filter(~is_new).unionByName(renumbered)


def find_key_violations(
    primary_keys: DataFrame, foreign_keys: DataFrame, at_most: int
) -> list[Row]:
    """Return up to `at_most` (table, key, rows) examples of keys that are null or not stored exactly once.

    Both inputs have a table name and a key column. Surrogate keys are mostly consecutive, so the check shuffles
    one 64-bit word per 64 adjacent keys and inspects individual keys for only a few invalid words.
    """
    keys = primary_keys.withColumn("stored", F.lit(True)).union(
        foreign_keys.withColumn("stored", F.lit(False))
    )
    keys = keys.toDF("table", "key", "stored")
    word = F.shiftright("key", 6)
    bit = bit_mask(F.col("key").bitwiseAND(63))
    bitmaps = keys.groupBy("table", word.alias("word")).agg(
        F.count_if("stored").alias("rows"),
        F.bit_or(F.when(F.col("stored"), bit).otherwise(0)).alias("present"),
        F.bit_or(bit).alias("named"),
    )
    is_invalid = (
        F.isnull("word")
        | (F.bit_count("present") != F.col("rows"))
        | (F.col("present") != F.col("named"))
    )
    invalid_words = [
        row.word
        for row in bitmaps.filter(is_invalid).orderBy("table", "word").take(at_most)
    ]
    if not invalid_words:
        return []
    candidates = keys.filter(F.isnull("key") | word.isin(invalid_words))
    key_counts = candidates.groupBy("table", "key").agg(
        F.count_if("stored").alias("rows")
    )
    return key_counts.filter(F.isnull("key") | (F.col("rows") != 1)).take(at_most)
