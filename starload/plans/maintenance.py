"""Warehouse repair and load rollback, using only the warehouse's own tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.keys import find_key_violations
from starload.operators.scd2 import LoadRun
from starload.plans.stored_sales import SalesFact
from starload.plans.warehouse import Warehouse
from starload.session import get_sized_session, estimate_task_count
from starload.sources.folders import repartition_by_range, materialize_for_session


def find_duplicate_lines(warehouse: Warehouse, at_most: int = 5) -> dict[int, int]:
    """Return a sample of duplicated invoice line ids mapped to their fact counts, empty if there are none."""
    line_ids = warehouse.sales.read().select(F.lit("line"), "invoice_line_id")
    return {
        line_id: count
        for _, line_id, count in find_key_violations(
            line_ids, line_ids.limit(0), at_most
        )
    }


def drop_duplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Remove duplicates left by append-only loads, keeping the first fact for each invoice line unchanged.

    Returns the deduplicated table with `copies_removed` per line. A table without duplicates is not rewritten.
    """
    facts = warehouse.sales.read()
    columns = [
        "invoice_line_id",
        *facts.drop("invoice_line_id").columns,
        "copies_removed",
    ]
    if not find_duplicate_lines(warehouse, at_most=1):
        return facts.withColumn("copies_removed", F.lit(0).cast("bigint")).select(
            columns
        )
    spark, row_count = warehouse.spark, facts.count()
    stored_facts = SalesFact(
        get_sized_session(spark, row_count), warehouse.folder, warehouse.sales.layout
    ).read()
    # One sort serves both window functions. Range partitioning keeps adjacent ids together for better compression.
    partitioned = repartition_by_range(
        stored_facts, "invoice_line_id", parts=estimate_task_count(spark, row_count)
    )
    window = Window.partitionBy("invoice_line_id").orderBy(
        F.asc_nulls_last("sales_key")
    )
    duplicate_count = (
        F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        - 1
    )
    ranked = partitioned.withColumns(
        {"place": F.row_number().over(window), "copies_removed": duplicate_count}
    )
    deduped = materialize_for_session(spark, ranked.filter("place = 1").select(columns))
    warehouse.sales.restate(deduped)
    return deduped


def rollback_load(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Roll back the latest load so its date can be reloaded, and return the removed or reopened rows.

    Facts are removed first, so an interruption never orphans them, and a retry completes the rollback.
    A date with no stored load is a no-op, and a load that a later one depends on is rejected.
    """
    warehouse.refuse_stale_load(LoadRun(load_date))
    removed_facts = warehouse.sales.undo(load_date)
    changes = [
        removed_facts.select(
            F.lit("SALES_FACT"), "invoice_line_id", F.lit(load_date), F.lit("removed")
        )
    ]
    for stored_dim in (warehouse.customers, warehouse.artists):
        name = stored_dim.dimension.name.upper()
        key = stored_dim.dimension.business_key
        changes.append(
            stored_dim.undo(load_date).select(
                F.lit(name), key, "eff_start_date", "action"
            )
        )
    return reduce(DataFrame.union, changes).toDF(
        "table_name", "business_id", "load_date", "action"
    )
