"""Joins for large inputs with potentially skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.sources.folders import materialize

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Maximum number of narrow rows (a few numeric columns) to broadcast, which is under 200 MB in memory.
BROADCAST_ROWS = 2_000_000


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, in a way that lets Spark split hot keys.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits a
    skewed key across tasks, but only if the join has its own shuffle on both sides and no downstream
    step relies on its partitioning. A `groupBy(key)` that produces the table or follows the join
    would silently send all of a key's rows to one task; this join prevents both cases.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _forget_partitioning(
        rows.join(_forget_partitioning(table, join_keys), join_keys, how), join_keys
    )


def _forget_partitioning(rows: DataFrame, keys: list[str]) -> DataFrame:
    # greatest(k, k) equals k, but hides the existing partitioning by k from the planner.
    return rows.withColumns({key: F.greatest(key, key) for key in keys})


def fits_broadcast(row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast limit."""
    return row_count <= BROADCAST_ROWS


def has_small_files(rows: DataFrame) -> bool:
    """Return whether the total source size is within the session's broadcast threshold. Does not trigger a job."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    return (
        total_bytes
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def may_broadcast(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame with no more rows than its source files can be broadcast.

    The rows are counted only if the source size exceeds the broadcast threshold.
    """
    return has_small_files(rows) or fits_broadcast(rows.count())


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count` is within the limit; otherwise return it unchanged."""
    return F.broadcast(rows) if fits_broadcast(row_count) else rows


def filter_by_batch_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large stored table whose key occurs in a batch.

    The batch's key range is pushed down to the scan to skip files of older ids. A small batch is
    broadcast to avoid shuffling the history.
    """
    min_key, max_key, key_count = batch.agg(
        F.min(key), F.max(key), F.count(key)
    ).first()
    in_range = history.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    batch_keys = batch.select(key).dropna()
    if fits_broadcast(key_count):
        return in_range.join(F.broadcast(batch_keys), key, "left_semi")
    return lookup(in_range, batch_keys.distinct(), key, "left_semi")


def earlier_partners(
    rows: DataFrame, new_partners: DataFrame, history: DataFrame, key: str
) -> DataFrame:
    """Return the `history` records for the keys in `rows` that have no match in `new_partners`.

    Most rows arrive in the same batch as their match, so few keys need a lookup in the large history table.
    """
    all_keys = rows.select(key, F.lit(False).alias("found")).union(
        new_partners.select(key, F.lit(True))
    )
    unmatched_keys = (
        all_keys.groupBy(key).agg(F.bool_or("found").alias("found")).filter("NOT found")
    )
    return filter_by_batch_keys(history, materialize(unmatched_keys.select(key)), key)
