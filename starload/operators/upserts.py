"""Upserts into stored tables that keep no history: latest rows, additive summaries and derived rows."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import is_distinct_from
from starload.sources.stored import StoredTable


def upsert_latest(
    target: DataFrame, snapshot: DataFrame, key: str, load_date: date
) -> DataFrame:
    """Insert new keys and fully overwrite changed rows, maintaining `inserted_on` and `updated_on`.

    Both inputs must have one row per key. Rows missing from the snapshot are left unchanged.
    """
    values = F.struct(*[name for name in snapshot.columns if name != key])
    existing = target.select(key, values.alias("old"), "inserted_on", "updated_on")
    joined = existing.join(snapshot.select(key, values.alias("new")), key, "full")
    is_updated = (
        F.isnotnull("old") & F.isnotnull("new") & is_distinct_from("old", "new")
    )
    return joined.select(
        key,
        F.coalesce("new", "old").alias("latest"),
        F.coalesce("inserted_on", F.lit(load_date)).alias("inserted_on"),
        F.when(is_updated, load_date)
        .otherwise(F.col("updated_on"))
        .alias("updated_on"),
    ).select(key, "latest.*", "inserted_on", "updated_on")


def add_to_summary(
    table: StoredTable,
    changes: DataFrame,
    label: str,
    measures: Mapping[str, Callable[[str], Column]],
    partition: Column,
) -> None:
    """Merge a batch's aggregates into the summary table exactly once, rewriting only the affected partitions.

    Non-measure columns form the grouping key. `partition` must have low cardinality, such as the year.
    """
    if table.holds(label):
        return
    changed_partitions = _affected_partitions(table, changes, partition)
    keys = [name for name in table.layout.columns if name not in measures]
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    merged = (
        table.partition(*changed_partitions)
        .unionByName(changes)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    table.replace_partitions(merged, label, partition.cast("string"))


def update_rows(
    table: StoredTable,
    select_affected: Callable[[DataFrame], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    label: str,
    partition: Column,
) -> None:
    """Replace the rows returned by `select_affected` with the output of `transform`, exactly once per `label`.

    Only partitions with changed rows are rewritten. The table must not contain duplicate rows, and
    `partition` must have bounded cardinality, such as the month.
    """
    if table.holds(label):
        return
    part_key = partition.cast("string")
    if not table.writes():
        table.replace_partitions(
            rebalance_for_write(transform(table.read()), part_key), label, part_key
        )
        return
    columns = list(table.layout.columns)
    existing = select_affected(table.read()).select(*columns)
    deltas = (
        transform(existing)
        .select(*columns, F.lit(1).alias("sign"))
        .union(existing.withColumn("sign", F.lit(-1)))
    )
    with cached(
        deltas.groupBy(*columns).agg(F.sum("sign").alias("sign")).filter("sign != 0")
    ) as changes:
        partitions = _affected_partitions(table, changes, partition)
        removed = changes.filter("sign < 0").select(F.struct(*columns).alias("removed"))
        unchanged = table.partition(*partitions).join(
            removed, F.struct(*columns) == F.col("removed"), "left_anti"
        )
        updated = unchanged.union(changes.filter("sign > 0").drop("sign"))
        table.replace_partitions(
            rebalance_for_write(updated, part_key), label, part_key, emptied=partitions
        )


def _affected_partitions(
    table: StoredTable, changes: DataFrame, partition: Column
) -> set[str]:
    """Return the names of the existing partitions affected by `changes`."""
    existing = set(table.partitions())
    if not existing:
        return existing
    return existing & {
        name
        for (name,) in changes.select(partition.cast("string")).distinct().collect()
    }


def rebalance_for_write(rows: DataFrame, partition: Column) -> DataFrame:
    """Rebalance rows by partition before a write; Spark still splits large partitions across tasks."""
    return (
        rows.withColumn("_partition", partition)
        .hint("rebalance", "_partition")
        .drop("_partition")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
