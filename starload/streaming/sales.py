"""Streaming loads of the sales fact, daily revenue and purchase sessions from invoices and invoice lines."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import (
    timestamp_to_date,
    timestamp_ntz_literal,
    month_start,
)
from starload.functions.money import AMOUNT, amount_or_zero, sum_amounts
from starload.operators.joins import filter_by_batch_keys
from starload.operators.periods import merge_sessions
from starload.operators.scd2 import LoadRun
from starload.operators.upserts import add_to_summary, update_rows
from starload.plans.loads import SNAPSHOT_TABLES, load_latest_members
from starload.plans.model import CALENDAR
from starload.plans.sales import direct_track_artists
from starload.plans.stored_sales import INVOICE_COLUMNS, LINE_IDS, ReleasedLines
from starload.plans.warehouse import Warehouse
from starload.sources.extracts import Extracts
from starload.sources.folders import resolve_output_folder, scratch_space
from starload.sources.layouts import BIGINT, DATE, INVOICE, TEXT, TIMESTAMP, Layout
from starload.sources.stored import StoredTable
from starload.streaming.feeds import IngestionLog, run_stream

DAILY_SALES = Layout(
    "daily_sales",
    {
        "full_date": DATE,
        "billing_country": TEXT,
        "invoice_count": BIGINT,
        "revenue": AMOUNT,
        "refund_count": BIGINT,
    },
)

SESSIONS = Layout(
    "purchase_sessions",
    {
        "customer_id": BIGINT,
        "session_start": TIMESTAMP,
        "session_end": TIMESTAMP,
        "invoice_count": BIGINT,
        "revenue": AMOUNT,
    },
)

_PURCHASE_LAYOUT = INVOICE.narrowed(*INVOICE_COLUMNS)
_BILLING_LAYOUT = INVOICE.narrowed(
    "invoice_id", "billing_country", "invoice_date", "total"
)


class SalesStreamLoader:
    """Joins invoices to their lines, regardless of arrival order, and appends the facts to a warehouse.

    A line with a missing invoice, album, artist or customer stays pending until that record arrives.
    """

    def __init__(
        self, source: Extracts, warehouse: Warehouse, load_date: date | None = None
    ):
        self.source = source
        self.warehouse = warehouse
        self.load_date = load_date
        self.invoices = IngestionLog(
            warehouse.spark,
            f"{warehouse.folder}/arrivals/sales_invoices",
            _PURCHASE_LAYOUT,
        )
        self._merged_files: set[str] | None = None

    def resume(self) -> None:
        """Refresh the dimensions and load any pending lines that can now be resolved."""
        self._refresh_members()
        with scratch_space(self.source.spark):
            released = self._release(self.invoices.table.partition())
            if released and not released.lines.isEmpty():
                lines_df = self.warehouse.sales.not_yet_stored(released.lines)
                self._store(lines_df, released.invoices, released, "resumed")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process a batch of invoices and lines. Lines need no ingestion log: a duplicate is already loaded or pending."""
        sales = self.warehouse.sales
        is_line = F.isnotnull("invoice_line_id")
        if sales.table.holds(label):
            return
        self._refresh_members()
        released = self._release(self.invoices.admit(batch_df.filter(~is_line), label))
        lines_df = batch_df.filter(is_line).select(*LINE_IDS)
        invoices_df = self.invoices.partners(lines_df, label)
        if released:
            lines_df = lines_df.union(released.lines)
            invoices_df = invoices_df.unionByName(released.invoices)
        self._store(sales.not_yet_stored(lines_df), invoices_df, released, label)

    def _refresh_members(self) -> None:
        input_files = {
            file
            for table in SNAPSHOT_TABLES
            for file in self.source.read(table).inputFiles()
        }
        if input_files != self._merged_files:
            load_latest_members(self.source, self.warehouse, LoadRun.on(self.load_date))
            self._merged_files = input_files

    def _release(self, new_invoices_df: DataFrame) -> ReleasedLines | None:
        tracks_df = self.warehouse.artists.with_current_key(
            direct_track_artists(self.source.read("albums"))
        )
        return self.warehouse.sales.release(
            new_invoices_df, tracks_df, self.warehouse.customers.current()
        )

    def _store(
        self,
        lines_df: DataFrame,
        invoices: DataFrame,
        released: ReleasedLines | None,
        label: str,
    ) -> None:
        run = (
            LoadRun(self.load_date)
            if self.load_date
            else LoadRun(date.today(), load_time=datetime.now())
        )
        keyed_lines_df = self.warehouse.resolve(
            lines_df, invoices, direct_track_artists(self.source.read("albums")), "left"
        )
        self.warehouse.sales.append_or_hold(keyed_lines_df, run, released, label)


def stream_sales_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    every: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load the sales fact from streams of invoices and lines, merging new dimension members as they arrive."""
    source = Extracts(spark, source_dir)
    folder = resolve_output_folder(spark, target_dir)
    warehouse = Warehouse(spark, folder)
    loader = SalesStreamLoader(source, warehouse, load_date)
    loader.resume()

    invoices_df = source.stream("invoices").select(*INVOICE_COLUMNS)
    combined_df = invoices_df.unionByName(
        source.stream("invoice_lines").select(*LINE_IDS), allowMissingColumns=True
    )
    run_stream(combined_df, loader.apply, folder, "sales_fact", every)
    return warehouse.sales.read().select(
        "invoice_line_id",
        "invoice_id",
        "customer_id",
        "artist_id",
        "date_dim_key",
        "total_sale_amt",
    )


def stream_daily_sales(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate daily revenue per billing country, updating past days for late-arriving invoices."""
    folder = resolve_output_folder(spark, target_dir)
    ingestion_log = IngestionLog(
        spark, f"{folder}/arrivals/{DAILY_SALES.name}", _BILLING_LAYOUT
    )
    summary_table = StoredTable(spark, f"{folder}/{DAILY_SALES.name}", DAILY_SALES)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        daily_groups = ingestion_log.admit(batch_df, label).groupBy(
            timestamp_to_date("invoice_date").alias("full_date"), "billing_country"
        )
        increments_df = daily_groups.agg(
            F.count("*").alias("invoice_count"),
            sum_amounts("total").alias("revenue"),
            F.count_if(F.col("total") < 0).alias("refund_count"),
        )
        measures = dict.fromkeys(["invoice_count", "revenue", "refund_count"], F.sum)
        add_to_summary(
            summary_table, increments_df, label, measures, partition=F.year("full_date")
        )

    invoices_df = _read_dated_invoice_stream(spark, source_dir, _BILLING_LAYOUT)
    run_stream(invoices_df, process_batch, folder, DAILY_SALES.name, every)
    return summary_table.read()


def stream_purchase_sessions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    every: str | None = None,
    max_gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each customer's streamed invoices, merging sessions when a late invoice closes the gap between them."""
    folder = resolve_output_folder(spark, target_dir)
    ingestion_log = IngestionLog(
        spark, f"{folder}/arrivals/{SESSIONS.name}", _PURCHASE_LAYOUT
    )
    sessions_table = StoredTable(spark, f"{folder}/{SESSIONS.name}", SESSIONS)
    max_gap = timedelta(minutes=max_gap_minutes)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_invoices_df = ingestion_log.admit(batch_df, label)
        new_sessions_df = new_invoices_df.select(
            "customer_id",
            "invoice_date",
            "invoice_date",
            F.lit(1),
            amount_or_zero("total"),
        )

        def merge_new_sessions(existing_df: DataFrame) -> DataFrame:
            return merge_sessions(
                existing_df.union(new_sessions_df),
                "customer_id",
                max_gap,
                sums=["invoice_count", "revenue"],
            )

        select_affected_sessions = partial(
            _find_mergeable_sessions, invoices=new_invoices_df, max_gap=max_gap
        )
        update_rows(
            sessions_table,
            select_affected_sessions,
            merge_new_sessions,
            label,
            partition=month_start("session_start"),
        )

    invoices_df = _read_dated_invoice_stream(
        spark, source_dir, _PURCHASE_LAYOUT
    ).filter(F.isnotnull("customer_id"))
    run_stream(invoices_df, process_batch, folder, SESSIONS.name, every)
    return sessions_table.read()


def _find_mergeable_sessions(
    sessions: DataFrame, invoices: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the sessions that the invoices could extend or merge. The scan skips files outside the time range."""
    earliest, latest = invoices.agg(
        F.min("invoice_date"), F.max("invoice_date")
    ).first()
    if earliest is None:
        return sessions.limit(0)
    lower_bound = timestamp_ntz_literal(earliest - max_gap)
    upper_bound = timestamp_ntz_literal(latest + max_gap)
    overlaps_range = (F.col("session_end") >= lower_bound) & (
        F.col("session_start") <= upper_bound
    )
    return filter_by_batch_keys(
        sessions.filter(overlaps_range), invoices, "customer_id"
    )


def _read_dated_invoice_stream(
    spark: SparkSession, source_dir: str, layout: Layout
) -> DataFrame:
    invoices_df = Extracts(spark, source_dir).stream("invoices")
    return invoices_df.filter(CALENDAR.covers("invoice_date")).select(*layout.columns)
