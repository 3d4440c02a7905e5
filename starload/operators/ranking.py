"""Exact ranks and quantile scores with ties, over tables of any size.

Both pre-aggregate to a count per distinct value, so a heavily skewed value costs no more
than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.money import integer_divide
from starload.operators.joins import lookup
from starload.operators.ordered import group_sum, sum_before, with_running
from starload.sources.folders import materialize


def with_rank(
    df: DataFrame, name: str, highest_first: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank within its group, by `highest_first` descending. Sort and group columns must be non-null."""
    base = materialize(df)
    keys = [*group_by, highest_first]
    counts = with_running(
        base.groupBy(*keys).count(),
        {name: sum_before("count")},
        [-F.col(highest_first)],
        group_by,
    )
    return lookup(base, counts.select(*keys, (F.col(name) + 1).alias(name)), keys)


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """For each metric, add the score 1 + floor(levels * W / N), where W of the N rows have a lower value.

    Metrics must be non-null and share one data type. Only the minimum value for each score is
    collected to the driver, so the scores are added without a join.
    """
    base = materialize(df)
    metric_values = base.select(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    counts = (
        metric_values.unpivot([], None, "scored", "merit")
        .groupBy("scored", "merit")
        .count()
    )
    measures = {"lower": sum_before("count"), "everyone": group_sum("count")}
    score = 1 + integer_divide(levels * F.col("lower"), "everyone")
    thresholds = (
        with_running(counts, measures, ["merit"], ["scored"])
        .groupBy("scored", score)
        .agg(F.min("merit"))
    )

    scores = {name: F.lit(1) for name in metrics}
    for name, level, threshold in thresholds.collect():
        scores[name] = F.greatest(
            scores[name], F.when(metrics[name] >= F.lit(threshold), level)
        )
    return base.withColumns(scores)
