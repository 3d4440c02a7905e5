"""Running totals and ranks over groups of any size, up to a whole table.

A plain window sorts each group in a single task. `with_running` instead range-partitions the rows
by (group, order), applies the window within each partition, and merges in the aggregates from the
group's other partitions. When most groups are small, `groups.apply_by_group_size` limits this
overhead to the few large ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, as_column
from starload.session import get_shuffle_partitions
from starload.sources.folders import materialize


@dataclass(frozen=True)
class Measure:
    """A window aggregate that can be computed per partition and then merged."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, window: WindowSpec, value: ColumnOrName | None = None) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding,
            Window.unboundedFollowing if self.whole_group else -1,
        )
        return self.aggregate(self.value if value is None else value).over(frame)


Measures = Mapping[str, Measure]


def sum_before(value: ColumnOrName) -> Measure:
    """Sum `value` over the preceding rows in the group; 0 for the first row."""
    return Measure(
        as_column(value),
        F.sum,
        lambda offset, local: F.zeroifnull(offset) + F.zeroifnull(local),
    )


def rows_before() -> Measure:
    """Count the preceding rows in the group."""
    return sum_before(F.lit(1))


def max_before(value: ColumnOrName) -> Measure:
    """Take the maximum of `value` over the preceding rows in the group; null for the first row."""
    return Measure(as_column(value), F.max, F.greatest)


def group_sum(value: ColumnOrName) -> Measure:
    """Sum `value` over all rows in the group."""
    return Measure(as_column(value), F.sum, F.coalesce, whole_group=True)


def with_running(
    df: DataFrame,
    measures: Measures,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each measure, distributing large groups across multiple tasks.

    Rows are sorted ascending with nulls first, and `order_by` must be unique within each group.
    Without `group_by`, the whole table is treated as one group.
    """
    # Spark resamples range boundaries on every evaluation, so materialize to keep partition ids stable.
    partition_keys = {
        "_group": F.struct(*group_by) if group_by else F.lit(0),
        "_slice": F.spark_partition_id(),
    }
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(partition_keys)
    )

    agg_exprs = [m.aggregate(m.value).alias(name) for name, m in measures.items()]
    partition_totals = partitioned.groupBy(*partition_keys).agg(*agg_exprs)
    group_window = Window.partitionBy("_group").orderBy("_slice")
    offsets = [
        m.over(group_window, name).alias(f"_carried_{name}")
        for name, m in measures.items()
    ]

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    results = [
        m.merge(F.col(f"_carried_{name}"), m.over(local_window)).alias(name)
        for name, m in measures.items()
    ]
    return (
        partitioned.join(
            materialize(partition_totals.select(*partition_keys, *offsets)),
            list(partition_keys),
        )
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
        .select(*df.columns, *results)
    )
