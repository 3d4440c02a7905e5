"""Skew-aware deduplication, joins and running totals within groups.

For ordinary-sized groups, all three operations share one shuffle and one sort by key. Hot keys are
detected up front and handled separately, so that each hot group is distributed across all tasks.
The choice of hot keys affects only load balancing; every row is processed either way.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, is_distinct_from
from starload.operators.joins import JoinType, has_small_files, lookup
from starload.operators.ordered import Measures, with_running
from starload.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

# Groups with at most this many rows are never worth splitting across tasks.
SMALL_GROUP_ROWS = 1_000

_SAMPLE_FRACTION = 0.01


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys, including null, estimated by sampling to exceed a quarter of the average rows per task."""
    max_keys = 4 * get_shuffle_partitions(rows.sparkSession)
    sizes = (
        rows.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("size"), F.grouping(key))
    )
    largest = (
        sizes.filter(F.col("size") > SMALL_GROUP_ROWS * _SAMPLE_FRACTION)
        .orderBy(F.desc("size"))
        .take(max_keys + 1)
    )
    # The rollup's grand total sorts first.
    hot_values = [
        value
        for value, size, is_total in largest
        if not is_total and size * max_keys > largest[0].size
    ]
    if hot_values:
        logger.info(
            "spreading the rows of %d hot values of %s over all tasks",
            len(hot_values),
            key,
        )
    return hot_values


def hot_keys_for_join(table: DataFrame, rows: DataFrame, key: str) -> list:
    """Return the `hot_keys` of `rows` for a join with a stored table, or an empty list if Spark will broadcast it."""
    return [] if has_small_files(table) else hot_keys(rows, key)


@dataclass(frozen=True)
class Groups(ABC):
    """A size-specific execution strategy for the groups of `key` that match the `chosen` predicate."""

    key: str
    chosen: Column

    @abstractmethod
    def thinned(self, rows: DataFrame, id_col: str) -> DataFrame:
        """Return these groups' rows, deduplicated enough that no `id_col` value can skew a shuffle by another key."""

    @abstractmethod
    def once_each(self, rows: DataFrame, *order_by: str) -> DataFrame:
        """Return these groups' rows, deduplicated. `order_by` must end in a non-null id that only duplicates share."""

    @abstractmethod
    def join(
        self, rows: DataFrame, table: DataFrame, how: JoinType = "inner"
    ) -> DataFrame:
        """Join rows of these groups to a table that has at most one row per key."""

    @abstractmethod
    def with_running(
        self, rows: DataFrame, measures: Measures, order_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Add a running aggregate for each measure to rows of these groups. `order_by` must have no ties."""


class OrdinaryGroups(Groups):
    """Strategy for groups that easily fit in one task. All steps share one partitioning by key."""

    def thinned(self, rows: DataFrame, id_col: str) -> DataFrame:
        return rows.filter(self.chosen)

    def once_each(self, rows: DataFrame, *order_by: str) -> DataFrame:
        previous_id = F.lag(order_by[-1]).over(
            Window.partitionBy(self.key).orderBy(*order_by)
        )
        flagged = rows.filter(self.chosen).withColumn(
            "_is_first", is_distinct_from(previous_id, order_by[-1])
        )
        return flagged.filter("_is_first").drop("_is_first")

    def join(
        self, rows: DataFrame, table: DataFrame, how: JoinType = "inner"
    ) -> DataFrame:
        return rows.join(table.hint("merge"), self.key, how)

    def with_running(
        self, rows: DataFrame, measures: Measures, order_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy(*order_by)
        return rows.withColumns(
            {
                name: agg.merge(F.lit(None), agg.over(window))
                for name, agg in measures.items()
            }
        )


class HotGroups(Groups):
    """Strategy for the few groups that would overload a task. No step partitions them by the key alone."""

    def thinned(self, rows: DataFrame, id_col: str) -> DataFrame:
        return self.once_each(rows, id_col)

    def once_each(self, rows: DataFrame, *order_by: str) -> DataFrame:
        return rows.filter(self.chosen).dropDuplicates([self.key, order_by[-1]])

    def join(
        self, rows: DataFrame, table: DataFrame, how: JoinType = "inner"
    ) -> DataFrame:
        one_row_per_hot_key = table.filter(self.chosen & F.isnotnull(self.key))
        return rows.join(F.broadcast(one_row_per_hot_key), self.key, how)

    def with_running(
        self, rows: DataFrame, measures: Measures, order_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        return with_running(rows, measures, order_by, [self.key])


def apply_by_group_size(
    key: str, hot_values: Sequence, transform: Callable[[Groups], DataFrame]
) -> DataFrame:
    """Apply a transformation to the ordinary and hot groups separately, and union the results."""
    if not hot_values:
        return transform(OrdinaryGroups(key, F.lit(True)))
    is_hot = F.col(key).isin([value for value in hot_values if value is not None])
    is_hot = (
        (F.isnull(key) | is_hot) if None in hot_values else (F.isnotnull(key) & is_hot)
    )
    return transform(OrdinaryGroups(key, ~is_hot)).unionByName(
        transform(HotGroups(key, is_hot))
    )


def skew_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_values: Sequence,
    how: JoinType = "inner",
) -> DataFrame:
    """Join to a table with one row per key. Hot keys use a broadcast join, regardless of session configuration."""
    if not hot_values:
        return lookup(rows, table, key, how)
    return apply_by_group_size(
        key,
        hot_values,
        lambda groups: groups.join(rows.filter(groups.chosen), table, how),
    )


def once_each(rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """Deduplicate on `key` and `id_col`, with a shuffle that a later window, join or aggregation by key can reuse.

    Hot key detection reads the input a second time, so it should come directly from a scan.
    """
    return apply_by_group_size(
        key, hot_keys(rows, key), lambda groups: groups.once_each(rows, id_col)
    )
