"""Routine warehouse operations: scheduled loads, integrity checks, ad hoc SQL and maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starload.operators.calendar import Calendar
from starload.operators.scd2 import DEFAULT_SOURCE_ID, LoadRun
from starload.plans.increments import load_history, load_increment
from starload.plans.maintenance import (
    drop_duplicate_facts,
    find_duplicate_lines,
    rollback_load,
)
from starload.plans.warehouse import (
    MANIFEST_NAME,
    IntegrityError,
    Warehouse,
    count_rows_per_table,
)
from starload.quality.drift import find_scd2_violations
from starload.reports.sales import aggregate_sales_by
from starload.session import create_literal_df
from starload.sources.extracts import Extracts
from starload.sources.landing import deliveries
from starload.sources.manifests import read_published_tables, register_views
from starload.sources.stored import find_unused_folders


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Open an existing warehouse. Raise if there is none, so a mistyped path isn't treated as an empty warehouse."""
    warehouse = Warehouse(spark, warehouse_dir.rstrip("/"))
    if not warehouse.dates.writes():
        raise FileNotFoundError(f"there is no warehouse at {warehouse_dir}")
    return warehouse


def warehouse_increment(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    load_date: date | None = None,
    source_id: str = DEFAULT_SOURCE_ID,
    gapless_keys: bool = False,
) -> DataFrame:
    """Run, resume or rerun the load for one date (today by default), publish it, and return row counts per table."""
    warehouse = Warehouse(spark, target_dir.rstrip("/"))
    load_increment(
        Extracts(spark, source_dir),
        warehouse,
        LoadRun.on(load_date, source_id, gapless_keys),
    )
    warehouse.publish()
    return count_rows_per_table(warehouse.tables())


def warehouse_check(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Raise on duplicate or orphaned keys, duplicate lines or SCD2 violations; else return row counts per table."""
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.verify()
    if duplicates := find_duplicate_lines(warehouse):
        examples = ", ".join(
            f"line {line_id} has {count} facts" for line_id, count in duplicates.items()
        )
        raise IntegrityError(
            f"the warehouse at {warehouse.folder} repeats invoice lines: {examples}"
        )
    for stored_dim in (warehouse.customers, warehouse.artists):
        if violation := find_scd2_violations(
            stored_dim.read(), stored_dim.dimension.business_key
        ).first():
            raise IntegrityError(
                f"{stored_dim.dimension.name} at {warehouse.folder} is damaged: {violation.asDict()}"
            )
    return count_rows_per_table(warehouse.tables())


def warehouse_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report how many dimension versions and facts each load added, and how many are still current."""
    return load_history(open_warehouse(spark, warehouse_dir)).orderBy(
        "load_date", "table_name"
    )


def warehouse_sql(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    """Run Spark SQL over date_dim, time_dim, customer_dim, artist_dim and sales_fact."""
    open_warehouse(spark, warehouse_dir).create_views()
    return spark.sql(query)


def warehouse_drop_repeated_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Deduplicate facts after append-only loads, keeping the first per line, and return row counts per table."""
    warehouse = open_warehouse(spark, warehouse_dir)
    drop_duplicate_facts(warehouse)
    warehouse.publish()
    return count_rows_per_table(warehouse.tables())


def warehouse_compact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact the fact table into one partition per sale month and return row counts per table."""
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.sales.compact()
    warehouse.publish()
    return count_rows_per_table(warehouse.tables())


def warehouse_undo(
    spark: SparkSession, warehouse_dir: str, load_date: date
) -> DataFrame:
    """Roll back the latest load, identified by its date, and return the removed or reopened facts and versions."""
    warehouse = open_warehouse(spark, warehouse_dir)
    changes = rollback_load(warehouse, load_date)
    warehouse.publish()
    return changes


def warehouse_publish(
    spark: SparkSession, warehouse_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the five tables in a manifest, register views in `database` if given, and return row counts per table."""
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse.publish():
        raise IntegrityError(
            f"the warehouse at {warehouse.folder} has an unfinished load; resume or undo it first"
        )
    if database:
        register_views(spark, warehouse.folder, MANIFEST_NAME, database)
    return count_rows_per_table(
        read_published_tables(spark, warehouse.folder, MANIFEST_NAME)
    )


def warehouse_sales_by(
    spark: SparkSession,
    warehouse_dir: str,
    attributes: tuple[str, ...] = ("year_num", "month_num"),
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate stored sales by the given date dimension attributes, optionally within a date range."""
    warehouse = open_warehouse(spark, warehouse_dir)
    date_range = Calendar.spanning(
        first_day or warehouse.calendar.first_day,
        last_day or warehouse.calendar.last_day,
    )
    return aggregate_sales_by(warehouse, attributes, date_range).orderBy(*attributes)


def warehouse_unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List landing files and superseded or abandoned writes that a retention job may delete between loads."""
    folder = open_warehouse(spark, warehouse_dir).folder
    unused_paths = [
        *deliveries(spark, f"{folder}/landing/*"),
        *find_unused_folders(spark, folder),
    ]
    return create_literal_df(
        spark, [{"folder": path} for path in unused_paths], "folder string"
    )
