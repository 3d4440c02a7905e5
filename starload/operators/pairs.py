"""Pair generation within groups whose sizes are heavily skewed.

Two exact techniques limit the cost. The largest groups can be excluded and counted separately.
Other large groups are split into tiles, so that each join key covers at most two tiles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.sources.folders import materialize

TILE_SIZE = 64


def find_large_groups(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the groups with more than `TILE_SIZE` members, along with their `size`."""
    sizes = members.groupBy(*group_cols).agg(F.count("*").alias("size"))
    return materialize(sizes.filter(F.col("size") > TILE_SIZE))


def find_largest_groups(
    large_groups: DataFrame, group_col: str, limit: int | None = None
) -> list[int]:
    """Return the ids of up to `limit` large groups, in descending order of size.

    `limit` defaults to the largest g such that g groups have at least g members each (the h-index). So g is
    at most the square root of the total membership count, and no other large group has more than g members.
    """
    if limit is None:
        limit = cumulative_count = 0
        for size, count in sorted(
            large_groups.groupBy("size").count().collect(), reverse=True
        ):
            cumulative_count += count
            limit = max(limit, min(size, cumulative_count))
    return [
        row[group_col]
        for row in large_groups.orderBy(F.desc("size"), group_col).take(limit)
    ]


def tiled_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    large_groups: DataFrame,
) -> DataFrame:
    """Return each pair of distinct members in a group once, as `first` < `second`, with the group columns.

    `large_groups` gives an upper bound on the size of every group larger than one tile. Each member is
    replicated to one cell (a pair of tiles) per tile in its group, and the self-join runs within each cell.
    """
    num_tiles = F.coalesce(F.ceil(F.col("size") / TILE_SIZE), F.lit(1)).cast("int")
    replicated = lookup(members, large_groups, group_cols, "left").withColumns(
        {
            "own": F.pmod(F.hash(member_col), num_tiles),
            "other": F.explode(F.sequence(F.lit(0), num_tiles - 1)),
        }
    )
    join_keys = [*group_cols, "low", "high"]
    cell_rows = replicated.select(
        *group_cols,
        F.least("own", "other"),
        F.greatest("own", "other"),
        "own",
        member_col
    )
    # A sort-merge join reuses one shuffle for both sides and distributes a large group's cells across all tasks.
    right = cell_rows.toDF(*join_keys, "second_tile", "second").hint("merge")
    joined = cell_rows.toDF(*join_keys, "first_tile", "first").join(right, join_keys)
    belongs_to_cell = (F.col("low") == F.col("high")) | (
        F.col("first_tile") != F.col("second_tile")
    )
    return joined.filter(belongs_to_cell & (F.col("first") < F.col("second"))).select(
        *group_cols, "first", "second"
    )
