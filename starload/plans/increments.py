"""Incremental warehouse loads, each processing only the data extracted since the previous run."""

import logging
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_to_date
from starload.operators.dimensions import StoredDimension
from starload.operators.joins import earlier_partners, lookup
from starload.operators.scd2 import LoadRun
from starload.plans.model import ARTIST_DIM, CUSTOMER_DIM
from starload.plans.sales import direct_track_artists, join_lines
from starload.plans.stored_sales import INVOICE_COLUMNS, LINE_IDS, ReleasedLines
from starload.plans.warehouse import MANIFEST_NAME, Warehouse
from starload.session import run_in_parallel, create_literal_df
from starload.sources.extracts import (
    Extracts,
    filter_by_extract_date_range,
    get_latest_records,
)
from starload.sources.folders import materialize, resolve_output_folder, scratch_space
from starload.sources.manifests import read_published_tables

logger = logging.getLogger(__name__)

EXTRACTED_TABLES = ("customer_extracts", "artist_extracts", "invoices", "invoice_lines")


class PendingSales(NamedTuple):
    """A run's new and released lines and their candidate invoices. Both may contain duplicates."""

    lines: DataFrame
    invoices: DataFrame
    released: ReleasedLines | None = None


def load_increment(source: Extracts, warehouse: Warehouse, run: LoadRun) -> None:
    """Load the data extracted since the warehouse's last load, up to the run's load date.

    Each table tracks its own last load, so an interrupted run resumes where it stopped and rerunning
    a completed one is a no-op. A date before the latest stored load is rejected.

    Any other kind of load, or a rollback, invalidates the extract watermark. The next run then scans
    all extracts once and backfills the missing rows, so no line is lost or duplicated.
    """
    if not _is_due(warehouse, run):
        return
    with scratch_space(source.spark):
        steps = [
            partial(step, source, warehouse, run)
            for step in (load_new_members, find_open_sales)
        ]
        _, pending_sales, _ = run_in_parallel(
            source.spark, [*steps, warehouse.sales.keys.last]
        )
        load_new_sales(source, warehouse, run, pending_sales)


def load_new_members(
    source: Extracts,
    warehouse: Warehouse,
    run: LoadRun,
    needed: DataFrame | None = None,
) -> None:
    """Load all four dimensions as the first phase of a run. Unknown keys in `needed` get inferred members."""

    def merge_dimension(stored_dim: StoredDimension, table: str) -> None:
        if stored_dim.last_load != run.load_date:
            dimension = stored_dim.dimension
            watermark = (
                stored_dim.last_load
                if warehouse.sales.complete_through(warehouse.calendar)
                else None
            )
            new_records = filter_by_extract_date_range(
                source.read(table), watermark, run.load_date
            )
            snapshot = get_latest_records(
                new_records, dimension.business_key, *dimension.attributes.values()
            )
            stored_dim.merge(snapshot, run, needed_keys=needed, one_per_key=True)

    warehouse.refuse_stale_load(run)
    warehouse.run_dimension_steps(
        partial(merge_dimension, warehouse.customers, "customer_extracts"),
        partial(merge_dimension, warehouse.artists, "artist_extracts"),
    )


def load_new_sales(
    source: Extracts,
    warehouse: Warehouse,
    run: LoadRun,
    pending_sales: PendingSales | None = None,
) -> None:
    """Resolve and load new and held lines as the second phase of a run. Existing facts are never updated."""
    if (
        not warehouse.customers.last_load
        == warehouse.artists.last_load
        == run.load_date
    ):
        raise ValueError(
            f"the dimensions must hold the load of {run.load_date} before its facts are loaded"
        )
    if warehouse.sales.last_load != run.load_date:
        lines, invoices, released = pending_sales or find_open_sales(
            source, warehouse, run
        )
        keyed_lines = warehouse.resolve(
            lines, invoices, direct_track_artists(source.read("albums")), "left"
        )
        warehouse.sales.append_or_hold(
            keyed_lines, run, released, run.label, complete=warehouse.calendar
        )


def load_increment_with_placeholders(
    source: Extracts, warehouse: Warehouse, run: LoadRun
) -> None:
    """Run an incremental load that infers late-arriving customers and artists instead of holding their sales."""
    if not _is_due(warehouse, run):
        return
    warehouse.run_dimension_steps()
    with scratch_space(source.spark):
        pending_lines, invoices, released = find_open_sales(source, warehouse, run)
        headers = warehouse.invoice_headers(invoices)
        lines = materialize(
            join_lines(
                pending_lines,
                direct_track_artists(source.read("albums")),
                headers,
                "left",
            )
        )
        load_new_members(
            source,
            warehouse,
            run,
            needed=lines.dropna(subset=["customer_id", "artist_id"]),
        )
        keyed_lines = warehouse.customers.with_current_key(
            warehouse.artists.with_current_key(lines, "left"), "left"
        )
        warehouse.sales.append_or_hold(
            keyed_lines, run, released, run.label, complete=warehouse.calendar
        )


def find_open_sales(
    source: Extracts, warehouse: Warehouse, run: LoadRun
) -> PendingSales:
    """Return a run's pending sales: new lines, plus held lines whose invoice, track or customer has arrived.

    Invoices from earlier loads are included only if a late-arriving line references them. History is
    scanned for these few keys, but shuffle and write volumes scale with the run's new rows.
    """
    sales = warehouse.sales
    all_invoices = source.read("invoices")
    watermark = sales.complete_through(warehouse.calendar)
    lines = filter_by_extract_date_range(
        source.read("invoice_lines"), watermark, run.load_date
    ).select(*LINE_IDS)
    invoices = filter_by_extract_date_range(
        all_invoices, watermark, run.load_date
    ).select(*INVOICE_COLUMNS)
    if watermark is None or not sales.has_only_increments():
        lines = sales.not_yet_stored(lines)
    if watermark is None:
        return PendingSales(lines, invoices)

    def get_known_keys(stored_dim: StoredDimension, table: str) -> DataFrame:
        key = stored_dim.dimension.business_key
        new_records = filter_by_extract_date_range(
            source.read(table), watermark, run.load_date
        )
        return stored_dim.current().select(key).union(new_records.select(key))

    tracks = direct_track_artists(source.read("albums"))
    if not warehouse.artists.dimension.infers_members:
        tracks = lookup(
            tracks,
            get_known_keys(warehouse.artists, "artist_extracts"),
            "artist_id",
            "left_semi",
        )
    history = filter_by_extract_date_range(all_invoices, None, watermark).select(
        *INVOICE_COLUMNS
    )
    lookups = [
        partial(earlier_partners, lines, invoices, history, "invoice_id"),
        partial(
            sales.release,
            invoices,
            tracks,
            get_known_keys(warehouse.customers, "customer_extracts"),
        ),
    ]
    prior_invoices, released = run_in_parallel(source.spark, lookups)
    return PendingSales(
        lines.unionByName(released.lines),
        invoices.union(prior_invoices).union(released.invoices),
        released,
    )


def _is_due(warehouse: Warehouse, run: LoadRun) -> bool:
    warehouse.refuse_stale_load(run)
    due = warehouse.sales.last_load != run.load_date
    logger.info(
        "the load of %s into %s is %s",
        run.load_date,
        warehouse.folder,
        "due" if due else "already finished",
    )
    return due


def get_pending_runs(source: Extracts, warehouse: Warehouse) -> list[LoadRun]:
    """Return a run for each extract date that is not fully loaded, oldest first."""
    return [
        LoadRun(load_date)
        for load_date in source.load_dates(
            *EXTRACTED_TABLES, after=warehouse.sales.last_load
        )
    ]


def warehouse_repeated_loads(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run one load per extract date and return each fact with its load date and dimension versions.

    A line is loaded by the first run in which the line, its invoice, customer, album and artist are all
    available. It permanently references the dimension versions that were current in that run.
    """
    source = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, target_dir))
    for run in get_pending_runs(source, warehouse):
        load_increment(source, warehouse, run)
    return warehouse.describe(warehouse.sales.read()).select(
        "invoice_line_id",
        "invoice_id",
        timestamp_to_date("date_to_warehouse").alias("load_date"),
        "customer_id",
        "customer_start",
        "artist_id",
        "artist_start",
        "date_dim_key",
        "total_sale_amt",
        "sales_key",
    )


def warehouse_publish_tables(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load and publish the warehouse for each extract date, and return the row counts visible to external readers."""
    source, counts = Extracts(spark, source_dir), []
    warehouse = Warehouse(spark, resolve_output_folder(spark, target_dir))
    if warehouse.sales.last_load:
        warehouse.publish()
    for run in get_pending_runs(source, warehouse):
        load_increment(source, warehouse, run)
        warehouse.publish()
        counts += [
            {"load_date": run.label, **row}
            for row in _published_counts(spark, warehouse.folder)
        ]
    return create_literal_df(
        spark,
        counts,
        "load_date date, table_name string, row_count bigint, current_rows bigint",
    )


def _published_counts(spark: SparkSession, folder: str) -> list[dict]:
    tables = {
        name.upper(): df
        for name, df in read_published_tables(spark, folder, MANIFEST_NAME).items()
    }
    end_dates = [
        df.select(
            F.lit(name), "eff_end_date" if "eff_end_date" in df.columns else F.lit(None)
        )
        for name, df in tables.items()
    ]
    counts_df = (
        reduce(DataFrame.union, end_dates)
        .toDF("table", "ended")
        .groupBy("table")
        .agg(F.count("*"), F.count("ended"))
    )
    counts = dict.fromkeys(tables, (0, 0)) | {
        name: (total, expired) for name, total, expired in counts_df.collect()
    }
    return [
        {"table_name": name, "row_count": total, "current_rows": total - expired}
        for name, (total, expired) in counts.items()
    ]


def load_history(warehouse: Warehouse) -> DataFrame:
    """Count the rows each load added to the SCD2 dimensions and the fact table, and how many are still current."""

    def select_load_metadata(name: str, df: DataFrame, is_current: Column) -> DataFrame:
        load_date = timestamp_to_date("date_to_warehouse").alias("load_date")
        return df.select(
            F.lit(name).alias("table_name"), load_date, is_current.alias("is_current")
        )

    load_metadata = (
        select_load_metadata(
            "CUSTOMER_DIM", warehouse.customers.read(), F.isnull("eff_end_date")
        )
        .union(
            select_load_metadata(
                "ARTIST_DIM", warehouse.artists.read(), F.isnull("eff_end_date")
            )
        )
        .union(select_load_metadata("SALES_FACT", warehouse.sales.read(), F.lit(True)))
    )
    return load_metadata.groupBy("table_name", "load_date").agg(
        F.count("*").alias("rows_added"), F.count_if("is_current").alias("rows_current")
    )


def inferred_dimension_members(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load sales with late-arriving customers and artists, and return the inferred members created for them.

    An inferred member is updated in place when its source record arrives, keeping its surrogate key. Each row
    has the dates it was inferred and resolved, and the number of lines loaded before it was resolved.
    """
    source = Extracts(spark, source_dir)
    warehouse = Warehouse(
        spark,
        resolve_output_folder(spark, target_dir),
        customer_dim=replace(CUSTOMER_DIM, infers_members=True),
        artist_dim=replace(ARTIST_DIM, infers_members=True),
    )
    for run in get_pending_runs(source, warehouse):
        load_increment_with_placeholders(source, warehouse, run)
    facts = warehouse.sales.read()
    return _summarize_placeholders(warehouse.customers, facts).union(
        _summarize_placeholders(warehouse.artists, facts)
    )


def _summarize_placeholders(stored_dim: StoredDimension, facts: DataFrame) -> DataFrame:
    dimension = stored_dim.dimension
    key = stored_dim.dimension.surrogate_key
    counts_per_load = facts.groupBy(
        key, timestamp_to_date("date_to_warehouse").alias("load_date")
    ).count()
    is_early_arriving = F.isnull("resolved_on") | (
        F.col("load_date") < F.col("resolved_on")
    )
    return (
        counts_per_load.join(stored_dim.read().filter(F.isnotnull("inferred_on")), key)
        .filter(is_early_arriving)
        .groupBy(
            F.lit(dimension.source.name).alias("dimension"),
            F.col(dimension.business_key).alias("business_id"),
            "inferred_on",
            "resolved_on",
        )
        .agg(F.sum("count").alias("early_lines"))
    )
