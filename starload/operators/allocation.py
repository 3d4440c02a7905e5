"""Proportional allocation of integer units across a group's rows, using the largest remainder method."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.money import integer_divide
from starload.operators.groups import Groups, apply_by_group_size
from starload.operators.ordered import group_sum, rows_before

# Below this group weight, every product fits in 64 bits. Otherwise, units are split into high and low
# parts at `_SPLIT_BASE` before multiplying, to stay within the 38-digit decimal precision limit.
_NARROW_OPERAND_LIMIT = 900_000_000
_SPLIT_BASE = 100_000


def allocate_units(
    members: DataFrame,
    totals: DataFrame,
    group_col: str,
    member_col: str,
    hot_groups: Sequence,
) -> DataFrame:
    """Allocate each member a `share` of its group's `units`, in proportion to its `weight`.

    `members` has non-negative integer weights of up to 29 digits and is deduplicated first. `totals`
    has one row per group, with units of up to ten digits that may be negative or null. If all of a
    group's weights are 0, they are treated as equal. Shares are truncated toward zero, and leftover
    units go to the members with the largest remainders (lowest id breaks ties), so a group's shares
    sum exactly to its units. `hot_groups` are distributed across multiple tasks to handle skew.
    """

    def allocate(groups: Groups) -> DataFrame:
        group_sums = {
            "group_weight": group_sum("weight"),
            "members": group_sum(F.lit(1)),
        }
        joined = groups.join(
            groups.with_running(
                groups.once_each(members, member_col), group_sums, [member_col]
            ),
            totals,
        )
        all_weights_zero = F.col("group_weight") == 0
        weight = F.when(all_weights_zero, 1).otherwise(F.col("weight"))
        divisor = F.when(all_weights_zero, F.col("members")).otherwise(
            F.col("group_weight")
        )
        divmod_cols = _multiply_and_divide(
            F.abs("units"), F.col("weight"), F.col("divisor")
        )
        floored = joined.withColumns(
            {"weight": weight, "divisor": divisor}
        ).withColumns(divmod_cols)

        measures = {"ahead": rows_before(), "all_whole": group_sum("whole")}
        remainder_order = [-F.col("lost"), member_col]
        ranked = groups.with_running(
            floored.select(group_col, member_col, "units", *divmod_cols),
            measures,
            remainder_order,
        )
        gets_extra_unit = F.col("ahead") < F.abs("units") - F.col("all_whole")
        share = (F.col("whole") + gets_extra_unit.cast("bigint")) * F.signum(
            "units"
        ).cast("bigint")
        return ranked.select(member_col, group_col, share.alias("share"))

    return apply_by_group_size(group_col, hot_groups, allocate)


def _multiply_and_divide(
    units: Column, weight: Column, divisor: Column
) -> dict[str, Column]:
    """Return the exact quotient (`whole`) and remainder (`lost`) of units * weight / divisor."""
    product = units * weight.cast("bigint")
    bigint_divisor = divisor.cast("bigint")
    high_part = weight * integer_divide(units, F.lit(_SPLIT_BASE))
    low_part = high_part % divisor * _SPLIT_BASE + weight * (units % _SPLIT_BASE)
    split_quotient = integer_divide(high_part, divisor) * _SPLIT_BASE + integer_divide(
        low_part, divisor
    )
    fits_bigint = divisor < _NARROW_OPERAND_LIMIT
    return {
        "whole": F.when(fits_bigint, integer_divide(product, bigint_divisor)).otherwise(
            split_quotient
        ),
        "lost": F.when(fits_bigint, product % bigint_divisor).otherwise(
            low_part % divisor
        ),
    }
