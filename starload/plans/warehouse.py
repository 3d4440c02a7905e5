"""The stored star schema: four dimensions and the sales fact table."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import date_key
from starload.functions.text import full_name
from starload.operators.calendar import (
    Calendar,
    TimeGrain,
    build_date_dimension,
    build_time_dimension,
)
from starload.operators.dimensions import StoredDimension, refuse_stale_load
from starload.operators.groups import hot_keys_for_join, skew_aware_lookup
from starload.operators.joins import JoinType, broadcast_if_small, lookup
from starload.operators.keys import find_key_violations
from starload.operators.scd2 import Dimension, LoadRun
from starload.plans.model import (
    ARTIST_DIM,
    CALENDAR,
    CUSTOMER_DIM,
    DATE_DIM,
    SALES_FACT,
    TIME_DIM,
    TIME_DIMS,
)
from starload.plans.sales import join_lines
from starload.plans.stored_sales import SalesFact
from starload.session import run_in_parallel
from starload.sources.layouts import Layout
from starload.sources.manifests import write_manifest
from starload.sources.stored import StoredTable

# Name of the manifest that publishes all five tables together.
MANIFEST_NAME = "warehouse"


class IntegrityError(RuntimeError):
    """Raised when the warehouse has a duplicate surrogate key or an orphaned foreign key."""


class Warehouse:
    """The five star schema tables under one folder. All state is stored in the tables, not in this object.

    The calendar and time grain default to those already stored in the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar: Calendar | None = None,
        time_grain: TimeGrain | None = None,
        customer_dim: Dimension = CUSTOMER_DIM,
        artist_dim: Dimension = ARTIST_DIM,
        fact: Layout = SALES_FACT,
    ):
        self.spark = spark
        self.folder = folder
        self.dates = StoredTable(spark, f"{folder}/{DATE_DIM.name}", DATE_DIM)
        self.times = StoredTable(spark, f"{folder}/{TIME_DIM.name}", TIME_DIM)
        self.customers = StoredDimension(spark, folder, customer_dim)
        self.artists = StoredDimension(spark, folder, artist_dim)
        self.sales = SalesFact(spark, folder, fact)
        self.calendar = calendar or Calendar.from_label(
            self.dates.last_label() or CALENDAR.label
        )
        self.time_grain = time_grain or self.times.last_label() or "minute"
        self.times.layout = TIME_DIMS[self.time_grain]

    def refuse_stale_load(self, run: LoadRun) -> None:
        """Raise `StaleLoadError` before any write if a dimension already contains a later load."""
        for dimension in (self.customers, self.artists):
            refuse_stale_load(dimension.table, run)

    def load_dimensions(
        self, customers: DataFrame, artists: DataFrame, run: LoadRun
    ) -> None:
        """Merge a snapshot into each SCD2 dimension and ensure the date and time dimensions exist."""
        self.refuse_stale_load(run)
        self.run_dimension_steps(
            partial(self.customers.merge, customers, run),
            partial(self.artists.merge, artists, run),
        )

    def run_dimension_steps(self, *steps) -> None:
        """Run the given steps in parallel with the date and time loads, raising if any fails."""
        run_in_parallel(self.spark, [*steps, self._load_dates, self._load_times])

    def invoice_headers(self, invoices: DataFrame) -> DataFrame:
        """Return deduplicated headers for invoices that have a customer id and a date in the date dimension."""
        headers = invoices.filter(F.isnotnull("customer_id")).select(
            "invoice_id",
            "customer_id",
            date_key("invoice_date").alias("date_dim_key"),
            F.col("total").alias("total_sale_amt"),
        )
        return lookup(
            headers, self.days("date_dim_key"), "date_dim_key", "left_semi"
        ).dropDuplicates(["invoice_id"])

    def keyed_headers(self, invoices: DataFrame, how: JoinType = "inner") -> DataFrame:
        """Return invoice headers with the customer's current surrogate key."""
        return self.customers.with_current_key(
            self.invoice_headers(invoices), how, sampled=invoices
        )

    def resolve(
        self,
        lines: DataFrame,
        invoices: DataFrame,
        track_artists: DataFrame,
        how: JoinType = "inner",
    ) -> DataFrame:
        """Return deduplicated lines with their current customer, current artist and date keys.

        Keys are looked up per invoice and per track, so the lines pass through only two joins.
        With `how="left"`, unresolved lines are kept with null keys.
        """
        return join_lines(
            lines,
            self.artists.with_current_key(track_artists),
            self.keyed_headers(invoices, how),
            how,
        )

    def days(self, *columns: str) -> DataFrame:
        """Select columns from the date dimension, with its key renamed to match the fact table."""
        dates = (
            self.dates.read()
            .withColumnRenamed("date_key", "date_dim_key")
            .select(*columns)
        )
        return broadcast_if_small(dates, self.calendar.days)

    def describe(self, facts: DataFrame, few: bool = False) -> DataFrame:
        """Enrich facts with date, artist and customer attributes from the dimension versions they reference.

        Facts are sampled for hot keys before joining a large dimension. Set `few` to skip this for small inputs.
        """
        artists = self.artists.read().select(
            "artist_key", "artist_id", "artist_name", _eff_start_date_as("artist_start")
        )
        customers = self.customers.read().select(
            "customer_key",
            "customer_id",
            full_name().alias("customer_name"),
            "city",
            "country",
            _eff_start_date_as("customer_start"),
        )
        enriched = lookup(
            facts.drop("customer_id", "artist_id"), self.days("*"), "date_dim_key"
        )
        for dim_df, key in ((artists, "artist_key"), (customers, "customer_key")):
            enriched = skew_aware_lookup(
                enriched,
                dim_df,
                key,
                [] if few else hot_keys_for_join(dim_df, facts, key),
            )
        return enriched

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables, keyed by uppercase name. The first column of each is its surrogate key."""
        return {
            "DATE_DIM": self.dates.read(),
            "TIME_DIM": self.times.read(),
            "CUSTOMER_DIM": self.customers.read(),
            "ARTIST_DIM": self.artists.read(),
            "SALES_FACT": self.sales.read(),
        }

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view for `spark.sql`."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def publish(self) -> bool:
        """Write one manifest of all five tables' files for external tools, or return False if a load is incomplete."""
        dim_load_date = self.customers.last_load
        fact_load_date = self.sales.last_load
        is_streamed = self.sales.table.last_label() not in (None, str(fact_load_date))
        if dim_load_date != self.artists.last_load or (
            dim_load_date != fact_load_date and not is_streamed
        ):
            return False
        generated_dims = (self.dates, self.times)
        tables = {
            table.layout.name: (table.layout.schema, table.partitions().values())
            for table in generated_dims
        }
        for scd2_dim in (self.customers, self.artists):
            tables[scd2_dim.dimension.name] = (
                scd2_dim.dimension.layout.schema,
                scd2_dim.table.partitions().values(),
            )
        tables[self.sales.layout.name] = self.sales.layout.schema, self.sales.folders()
        write_manifest(self.spark, self.folder, MANIFEST_NAME, tables)
        return True

    def verify(self) -> None:
        """Check surrogate key uniqueness and referential integrity, raising `IntegrityError` on a violation."""
        tables = self.tables()
        primary_keys = [
            df.select(F.lit(name), df.columns[0]) for name, df in tables.items()
        ]
        fk_to_table = {
            "date_dim_key": "DATE_DIM",
            "customer_key": "CUSTOMER_DIM",
            "artist_key": "ARTIST_DIM",
        }
        foreign_keys = (
            tables["SALES_FACT"]
            .select(*fk_to_table)
            .withColumnsRenamed(fk_to_table)
            .unpivot([], None, "table", "key")
        )
        violations = find_key_violations(
            reduce(DataFrame.union, primary_keys), foreign_keys, at_most=5
        )
        if violations:
            examples = ", ".join(
                f"{table} key {key} has {row_count} rows"
                for table, key, row_count in violations
            )
            raise IntegrityError(
                f"the warehouse at {self.folder} is damaged: {examples}"
            )

    def _load_dates(self) -> None:
        if self.dates.last_label() != self.calendar.label:
            self.dates.replace(
                build_date_dimension(self.spark, self.calendar), self.calendar.label
            )

    def _load_times(self) -> None:
        if self.times.last_label() != self.time_grain:
            self.times.replace(
                build_time_dimension(self.spark, self.time_grain), self.time_grain
            )


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `row_count` (0 if empty), sorted by `table_name`."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts).orderBy("table_name")


def _eff_start_date_as(name: str) -> Column:
    return F.col("eff_start_date").alias(name)
