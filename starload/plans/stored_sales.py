"""Storage for the sales fact table and its pending invoice lines.

An unresolved line is stored once, with its missing id and the few invoice columns it needs.
Later runs never rewrite it. They check which ids have arrived and reprocess only the lines that reference them.

    sales-<write>            the facts appended by one load
    month-<YYYYMM>           the compacted facts for one sale month
    held-<column>-<write>    the lines that one load left pending because the id in that column was unresolved
    missing                  the track and customer ids still unresolved from earlier loads

A load commits all of these in one write, so an interruption cannot lose or duplicate a line.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import first_matching_label
from starload.functions.dates import date_key, date_from_key, timestamp_to_date
from starload.operators.calendar import Calendar
from starload.operators.dimensions import last_load, plan_load_rollback
from starload.operators.joins import lookup, may_broadcast, filter_by_batch_keys
from starload.operators.keys import (
    KeyHighWaterMark,
    close_key_gaps,
    generate_surrogate_key,
    number_rows,
)
from starload.operators.scd2 import LoadRun
from starload.session import run_in_parallel
from starload.sources.folders import materialize
from starload.sources.layouts import BIGINT, TEXT, TIMESTAMP, Layout
from starload.sources.stored import StoredTable

LINE_IDS = ("invoice_line_id", "invoice_id", "track_id")
INVOICE_COLUMNS = ("invoice_id", "customer_id", "invoice_date", "total")

_LOOSE = "sales-"
_MONTH = "month-"
_HELD = "held-"
_MISSING = "missing"
_PENDING_INVOICE_PARTITION = f"{_HELD}invoice_id"
_PENDING_DIMENSION_PARTITIONS = (f"{_HELD}track_id", f"{_HELD}customer_id")
_MISSING_REFERENCE_COLUMNS = ["waits_for", "missing_id"]

# Note key marking a write after which every extracted line is loaded or pending. Its value is the calendar label.
_COMPLETE = "complete"


class ReleasedLines(NamedTuple):
    """Pending lines whose missing id has arrived, any invoice data stored with them, and the ids still `missing`."""

    lines: DataFrame
    invoices: DataFrame
    missing: DataFrame


class SalesFact:
    """The warehouse's sales fact table."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self.layout = layout
        storage_layout = layout.extended(
            track_id=BIGINT, waits_for=TEXT, missing_id=BIGINT, held_in=BIGINT
        )
        self.table = StoredTable(spark, f"{folder}/{layout.name}", storage_layout)
        self.keys = KeyHighWaterMark(self.table, "sales_key")

    @property
    def last_load(self) -> date | None:
        return last_load(self.table)

    def complete_through(self, calendar: Calendar) -> date | None:
        """Return the extract date up to which every line is loaded or pending.

        Return None unless the most recent load was incremental and used this calendar.
        """
        return (
            self.last_load
            if self.table.last_note(_COMPLETE) == calendar.label
            else None
        )

    def has_only_increments(self) -> bool:
        """Return whether all loads were incremental. Other load types may load lines before their extract date."""
        return all(_COMPLETE in write.notes for write in self.table.writes())

    def folders(self) -> list[str]:
        """Return the folders of the fact partitions."""
        return [
            folder
            for name, folder in self.table.partitions().items()
            if _is_fact_partition(name)
        ]

    def read(self) -> DataFrame:
        return self.table.read(_is_fact_partition).select(*self.layout.columns)

    def sold_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the facts in an inclusive sale date range, pruning monthly partitions before listing files."""
        start_partition, end_partition = (
            f"{_MONTH}{day.year:04d}{day.month:02d}" for day in (start_date, end_date)
        )
        facts = self.table.read(
            lambda name: name.startswith(_LOOSE)
            or start_partition <= name <= end_partition
        )
        in_range = F.col("date_dim_key").between(
            date_key(F.lit(start_date)), date_key(F.lit(end_date))
        )
        return facts.filter(in_range).select(*self.layout.columns)

    def waiting(self) -> DataFrame:
        """Return the ids of the lines that are still pending. This scans the entire fact table."""
        pending_lines = self.table.read(lambda name: name.startswith(_HELD)).select(
            *LINE_IDS
        )
        return pending_lines.dropDuplicates(["invoice_line_id"]).join(
            self.read(), "invoice_line_id", "left_anti"
        )

    def not_yet_stored(self, lines: DataFrame) -> DataFrame:
        """Filter out lines that are already in the fact table."""
        if not self.table.writes():
            return lines
        existing = filter_by_batch_keys(self.read(), lines, "invoice_line_id")
        return materialize(
            lines.dropDuplicates(["invoice_line_id"]).join(
                existing, "invoice_line_id", "left_anti"
            )
        )

    def release(
        self, new_invoices: DataFrame, tracks: DataFrame, customers: DataFrame
    ) -> ReleasedLines | None:
        """Return pending lines whose invoice, track or customer has arrived, or None if no pending state exists yet.

        An invoice arrives only once, so its lines are released only once. Tracks and customers persist across
        loads, so each missing id is tracked until it is found, along with the earliest write that has lines
        pending on it.
        """
        tracking_writes = [
            write for write in self.table.writes() if _MISSING in write.partitions
        ]
        if not tracking_writes:
            return None

        def release_by_dimension() -> tuple[DataFrame, DataFrame]:
            ids = self._awaited_ids(tracking_writes[-1].partitions, tracks, customers)
            found = ids.filter("found")
            pending = self.table.read(
                lambda name: name.startswith(_PENDING_DIMENSION_PARTITIONS)
            )
            matched = lookup(
                pending,
                F.broadcast(found) if may_broadcast(found) else found,
                _MISSING_REFERENCE_COLUMNS,
            )
            released = matched.filter("held_in >= since")
            return released, ids.filter("NOT found").select(
                *_MISSING_REFERENCE_COLUMNS, F.col("since").alias("held_in")
            )

        def release_by_invoice() -> DataFrame:
            pending = self.table.read(
                lambda name: name.startswith(_PENDING_INVOICE_PARTITION)
            )
            return filter_by_batch_keys(pending, new_invoices, "invoice_id")

        (dimension_matches, missing_ids), invoice_matches = run_in_parallel(
            self.table.spark, [release_by_dimension, release_by_invoice]
        )
        columns = [*LINE_IDS, "customer_id", "date_dim_key", "total_sale_amt"]
        lines = materialize(
            dimension_matches.select(columns).union(invoice_matches.select(columns))
        )
        invoice_date = date_from_key("date_dim_key").cast(TIMESTAMP)
        invoices = lines.select(
            "invoice_id", "customer_id", invoice_date, "total_sale_amt"
        ).toDF(*INVOICE_COLUMNS)
        return ReleasedLines(
            lines.select(*LINE_IDS), invoices.dropna(subset="customer_id"), missing_ids
        )

    def append(
        self, sales: DataFrame, run: LoadRun, at_most: int | None = None
    ) -> None:
        """Append resolved lines by column name, with defaults for the surrogate key, source id and load timestamp.

        `at_most` is an upper bound on the row count. It lets a run assign gapless keys without first
        materializing the lines to count them.
        """
        if (
            run.gapless_keys
            and at_most is not None
            and "sales_key" not in sales.columns
        ):
            projected = sales.select(
                *[
                    name
                    for name in sales.columns
                    if name.lower() in self.table.layout.columns
                ]
            )
            sales = number_rows(
                projected, "sales_key", ["invoice_line_id"], self.keys.last(), at_most
            )
            run = replace(run, gapless_keys=False)
        self._write(
            self._stamped(sales, run, F.lit(True)), run.label, self._next_partition()
        )

    def append_or_hold(
        self,
        lines: DataFrame,
        run: LoadRun,
        released: ReleasedLines | None,
        label: str,
        complete: Calendar | None = None,
    ) -> None:
        """Append the lines whose keys are all resolved and store the rest as pending.

        `released` is the `release` result included in `lines`. If it is None, all previously pending lines
        are discarded. An incremental load passes its calendar as `complete`.
        """
        write_number = self.table.next_number()
        id_to_key = {
            "invoice_id": "date_dim_key",
            "track_id": "artist_key",
            "customer_id": "customer_key",
        }
        missing_column = first_matching_label(
            {column: F.isnull(key) for column, key in id_to_key.items()}
        )
        missing_id = F.coalesce(
            *[F.when(F.isnull(key), F.col(column)) for column, key in id_to_key.items()]
        )
        tagged_lines = lines.withColumns(
            {
                "waits_for": missing_column,
                "missing_id": missing_id,
                "held_in": F.lit(int(write_number)),
            }
        )
        df = self._stamped(tagged_lines, run, F.isnull("waits_for"))
        partition = F.coalesce(
            F.concat(F.lit(_HELD), "waits_for", F.lit(f"-{write_number}")),
            F.lit(self._next_partition()),
        )
        if released:
            df = df.unionByName(released.missing, allowMissingColumns=True)
            stale_partitions = []
        else:
            stale_partitions = [
                name for name in self.table.partitions() if name.startswith(_HELD)
            ]
        self._write(
            df,
            label,
            partition,
            [_MISSING, *stale_partitions],
            complete and complete.label,
        )

    def restate(self, facts: DataFrame) -> None:
        """Atomically replace all stored facts with revised facts, which must already have their keys."""
        if fact_partitions := list(filter(_is_fact_partition, self.table.partitions())):
            self._write(
                facts,
                self.table.last_label(),
                self._next_partition(),
                fact_partitions,
                self.table.last_note(_COMPLETE),
            )

    def compact(self) -> None:
        """Compact the per-load partitions into one partition per sale month, sorted by date.

        Months with no new facts since their last compaction are not rewritten.
        """
        uncompacted = [
            name for name in self.table.partitions() if name.startswith(_LOOSE)
        ]
        month = F.format_string(f"{_MONTH}%06d", F.floor(F.col("date_dim_key") / 100))
        date_keys = self.table.partition(*uncompacted).select("date_dim_key").distinct()
        if affected_months := {name for (name,) in date_keys.select(month).collect()}:
            facts = self.table.partition(
                *uncompacted, *affected_months
            ).repartitionByRange("date_dim_key", "sales_key")
            sorted_facts = facts.sortWithinPartitions(
                month, "date_dim_key", "sales_key"
            )
            self._write(
                sorted_facts,
                self.table.last_label(),
                month,
                uncompacted,
                self.table.last_note(_COMPLETE),
            )

    def undo(self, load_date: date) -> DataFrame:
        """Roll back the latest load if it matches `load_date`, and return the removed facts."""
        partitions, label = plan_load_rollback(self.table, load_date)
        fact_partitions = list(filter(_is_fact_partition, partitions))
        facts = self.table.partition(*fact_partitions)
        is_rolled_back = timestamp_to_date("date_to_warehouse") == load_date
        if label:
            self._write(
                facts.filter(~is_rolled_back),
                label,
                self._next_partition(),
                fact_partitions,
            )
        return facts.filter(is_rolled_back).select(*self.layout.columns)

    def _awaited_ids(
        self, latest_partitions: list[str], tracks: DataFrame, customers: DataFrame
    ) -> DataFrame:
        """Return each pending track and customer id, its earliest write (`since`), and whether it is now `found`."""
        new_pending_partitions = [
            name
            for name in latest_partitions
            if name.startswith(_PENDING_DIMENSION_PARTITIONS)
        ]
        ids = self.table.partition(_MISSING, *new_pending_partitions).select(
            *_MISSING_REFERENCE_COLUMNS, "held_in"
        )
        for column, reference_df in (("track_id", tracks), ("customer_id", customers)):
            ids = ids.union(reference_df.select(F.lit(column), column, F.lit(None)))
        aggregates = [
            F.min("held_in").alias("since"),
            F.bool_or(F.isnull("held_in")).alias("found"),
        ]
        return materialize(
            ids.groupBy(*_MISSING_REFERENCE_COLUMNS)
            .agg(*aggregates)
            .filter("since IS NOT NULL")
        )

    def _next_partition(self) -> str:
        return f"{_LOOSE}{self.table.next_number()}"

    def _stamped(self, lines: DataFrame, run: LoadRun, is_fact: Column) -> DataFrame:
        defaults = {
            "sales_key": F.when(is_fact, generate_surrogate_key(self.keys.last())),
            "source_id": F.col("invoice_id"),
            "date_to_warehouse": run.timestamp,
        }
        df = lines.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in lines.columns
            }
        )
        return (
            close_key_gaps(df, "sales_key", ["invoice_line_id"], self.keys.last())
            if run.gapless_keys
            else df
        )

    def _write(
        self,
        df: DataFrame,
        label: str,
        partition: Column | str,
        partitions_to_clear: Iterable[str] = (),
        complete: str | None = None,
    ) -> None:
        null_defaults = dict.fromkeys(
            self.table.layout.columns.keys() - self.layout.columns.keys(), F.lit(None)
        )
        notes = self.keys.note() | ({_COMPLETE: complete} if complete else {})
        self.table.replace_partitions(
            self.table.layout.conform(df, null_defaults),
            label,
            partition,
            partitions_to_clear,
            notes,
        )


def _is_fact_partition(partition: str) -> bool:
    return partition.startswith((_LOOSE, _MONTH))
