"""Skew handling must preserve results and spread hot keys across partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators import joins
from starload.operators.groups import apply_by_group_size, hot_keys
from starload.operators.joins import earlier_partners, lookup, filter_by_batch_keys
from starload.plans.sales import join_lines
from tests.support import collect_sorted_rows


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_keys_detects_large_groups_including_null(spark):
    df = spark.range(9_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert set(hot_keys(df, "key")) == {-1, None}
    assert hot_keys(df.filter("key = -1"), "key") == [-1]


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert hot_keys(spark.range(1_000_000).selectExpr("id % 200 AS key"), "key") == []


@pytest.mark.parametrize("hot", [[], [1], [None], [None, 1, 3, 99]])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_selection_does_not_affect_results(spark, hot, how):
    members = [(1, 10), (1, 11), (2, 10), (3, 12), (None, 13), (None, 14)]
    df = spark.createDataFrame(members * 3, "key long, member long")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (4, "c"), (None, "d")], "key long, name string"
    )
    names = {1: "a", 2: "b"}

    assert (
        collect_sorted_rows(
            apply_by_group_size(
                "key", hot, lambda groups: groups.once_each(df, "member")
            )
        )
        == members
    )
    joined_df = apply_by_group_size(
        "key",
        hot,
        lambda groups: groups.join(groups.once_each(df, "member"), lookup_df, how),
    )
    expected = [
        (key, member, names.get(key))
        for key, member in members
        if how == "left" or key in names
    ]
    assert collect_sorted_rows(joined_df) == expected


@pytest.mark.parametrize("hot_invoice", ["7", "NULL"])
def test_join_lines_spreads_skewed_invoice_across_partitions(
    spark, configure, hot_invoice
):
    configure({"spark.sql.adaptive.enabled": "false"})
    invoice_id_expr = f"IF(id % 3 = 0, {hot_invoice}, id DIV 5) AS invoice_id"
    lines_df = spark.range(60_000).selectExpr(
        "id AS invoice_line_id", invoice_id_expr, "id % 50 AS track_id"
    )
    tracks_df = spark.range(50).toDF("track_id")
    invoices_df = spark.range(12_000).toDF("invoice_id")
    joined_df = join_lines(lines_df.union(lines_df), tracks_df, invoices_df, "left")
    assert collect_sorted_rows(joined_df, *lines_df.columns) == collect_sorted_rows(
        lines_df
    )
    assert max_partition_fraction(joined_df) < 0.15


def test_lookup_allows_aqe_to_split_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key", "md5(string(id)) AS text"
    )
    aggregated_df = (
        spark.range(60_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max(F.lit("z")).alias("bound"))
    )
    assert (
        max_partition_fraction(lookup(df, aggregated_df, "key").filter("text < bound"))
        < 0.2
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_history_is_filtered_by_batch_keys_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    def create_keys_df(*values: int | None) -> DataFrame:
        return spark.createDataFrame([(value,) for value in values], "key long")

    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    history_df = create_keys_df(1, 2, 2, 3, 4, 9, None)
    batch_df = create_keys_df(2, 4, 4, 6, None)
    assert collect_sorted_rows(filter_by_batch_keys(history_df, batch_df, "key")) == [
        (2,),
        (2,),
        (4,),
    ]
    assert (
        collect_sorted_rows(
            filter_by_batch_keys(history_df, create_keys_df(None), "key")
        )
        == []
    )
    assert collect_sorted_rows(
        earlier_partners(batch_df, create_keys_df(4, 6), history_df, "key")
    ) == [(2,), (2,)]
    assert (
        {(2,), (4,)}
        <= set(
            collect_sorted_rows(
                earlier_partners(batch_df, create_keys_df(6), history_df, "key")
            )
        )
        <= {(2,), (3,), (4,)}
    )
