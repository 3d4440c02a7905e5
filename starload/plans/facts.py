"""Jobs that load, append to, restate and aggregate the sales fact table."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import (
    date_key,
    timestamp_to_date,
    minute_of_day,
    month_start,
    second_of_day,
)
from starload.functions.money import (
    AMOUNT,
    amount_or_zero,
    to_cents,
    from_cents,
    line_amount,
    sum_amounts,
)
from starload.operators.allocation import allocate_units
from starload.operators.dimensions import StoredDimension, last_load
from starload.operators.groups import hot_keys
from starload.operators.joins import (
    JoinType,
    earlier_partners,
    lookup,
    filter_by_batch_keys,
)
from starload.operators.keys import with_gapless_keys
from starload.operators.scd2 import LoadRun
from starload.operators.upserts import add_to_summary
from starload.plans.dimensions import catch_up
from starload.plans.increments import load_new_members
from starload.plans.loads import load_extracted_sales, load_latest_members, load_once
from starload.plans.model import CALENDAR, INVOICE_FACT, LINE_FACT, UNKNOWN_MEMBER
from starload.plans.sales import (
    bridged_track_artists,
    direct_track_artists,
    invoiced_lines,
    join_lines,
    lines_by_invoice,
    purchases,
)
from starload.plans.warehouse import Warehouse
from starload.sources.extracts import Extracts, filter_by_extract_date_range
from starload.sources.folders import materialize, resolve_output_folder, scratch_space
from starload.sources.layouts import BIGINT, DATE, Layout
from starload.sources.stored import StoredTable

ARTIST_MONTH_SUMMARY = Layout(
    "artist_month_summary",
    {
        "artist_id": BIGINT,
        "month_start": DATE,
        "line_count": BIGINT,
        "revenue": AMOUNT,
        "first_load": DATE,
        "last_load": DATE,
    },
)


def sales_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    load_time: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Load the sales fact table with one row per invoice line whose customer, artist and date keys all resolve."""
    run = LoadRun(load_time.date(), load_time=load_time)
    return load_once(Extracts(spark, source_dir), target_dir, run).sales.read()


def sales_fact_append(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    load_dates: tuple[date, ...] = (date(2024, 1, 1), date(2025, 1, 1)),
    gapless_keys: bool = False,
) -> DataFrame:
    """For each load date, append all sales extracted so far to the fact table, continuing its key sequence.

    This append-only load does not deduplicate against stored facts, so every run inserts earlier lines again.
    """
    source = Extracts(spark, source_dir).sized_by("invoice_lines")
    warehouse = Warehouse(source.spark, resolve_output_folder(spark, target_dir))
    for run in [
        LoadRun(load_date, gapless_keys=gapless_keys) for load_date in load_dates
    ]:
        load_new_members(source, warehouse, run)
        lines = filter_by_extract_date_range(
            source.read("invoice_lines"), None, run.load_date
        )
        invoices = filter_by_extract_date_range(
            source.read("invoices"), None, run.load_date
        )
        sales = warehouse.resolve(
            lines, invoices, direct_track_artists(source.read("albums"))
        ).drop("track_id")
        with scratch_space(spark):
            warehouse.sales.append(
                sales, run, at_most=lines.count() if gapless_keys else None
            )
    facts = Warehouse(spark, warehouse.folder).sales.read()
    return facts.select(
        timestamp_to_date("date_to_warehouse").alias("load_date"),
        "invoice_line_id",
        "invoice_id",
        "date_dim_key",
        "total_sale_amt",
        "sales_key",
    )


def sales_fact_track_bridge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load a fact table with line-level amounts, resolving each line's actual artist through the track table."""
    source = Extracts(spark, source_dir)
    run = LoadRun.on(load_date)
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, target_dir), fact=LINE_FACT
    )
    load_latest_members(source, warehouse, run)

    lines = warehouse.sales.not_yet_stored(source.read("invoice_lines"))
    track_artists = bridged_track_artists(source.read("tracks"), source.read("albums"))
    sales = warehouse.resolve(lines, source.read("invoices"), track_artists)
    warehouse.sales.append(sales.withColumn("line_amt", line_amount()), run)
    return warehouse.sales.read().select(
        "sales_key",
        "invoice_line_id",
        "invoice_id",
        "customer_id",
        "track_id",
        "album_id",
        "artist_id",
        "genre_id",
        "date_dim_key",
        "line_amt",
    )


def rekey_as_of_sale(warehouse: Warehouse) -> None:
    """Rekey every stored fact to the customer and artist versions effective on its sale date.

    Sales keys and amounts are preserved, and the old table stays readable until the rewrite completes.
    """
    facts = lookup(
        warehouse.sales.read(),
        warehouse.days("date_dim_key", "full_date"),
        "date_dim_key",
    )
    for stored_dim in (warehouse.artists, warehouse.customers):
        facts = stored_dim.with_key_as_of(
            facts.drop(stored_dim.dimension.surrogate_key), "full_date"
        )
    warehouse.sales.restate(facts)


def sales_fact_rekey_as_of(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load facts against current dimension versions, rekey them as of the sale date, and flag `rekeyed` rows."""
    source = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, target_dir))
    warehouse.run_dimension_steps(
        partial(catch_up, warehouse.customers, source, "customer_extracts"),
        partial(catch_up, warehouse.artists, source, "artist_extracts"),
    )
    load_extracted_sales(source, warehouse, LoadRun.on(load_date))
    rekey_as_of_sale(warehouse)

    facts = _with_validity_period(
        _with_validity_period(warehouse.sales.read(), warehouse.artists),
        warehouse.customers,
    )
    is_rekeyed = F.isnotnull("customer_end") | F.isnotnull("artist_end")
    return facts.select(
        "invoice_line_id",
        "customer_id",
        "customer_start",
        "artist_id",
        "artist_start",
        is_rekeyed.alias("rekeyed"),
    )


def _with_validity_period(
    facts: DataFrame, stored_dim: StoredDimension, how: JoinType = "inner"
) -> DataFrame:
    """Join facts to a dimension on its surrogate key to add the version's effective start and end dates."""
    key = stored_dim.dimension.surrogate_key
    prefix = stored_dim.dimension.source.name
    periods = stored_dim.read().select(key, "eff_start_date", "eff_end_date")
    return lookup(
        facts, periods.toDF(key, f"{prefix}_start", f"{prefix}_end"), key, how
    )


def invoice_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Rebuild the invoice-grain fact table, whose totals are additive, and return it joined to its dimensions.

    Unlike the sales fact, it needs no album, has a time key, and references the customer version as of the sale date.
    Customers missing from all extracts map to the unknown member key, so totals are complete.
    """
    source = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, target_dir))
    warehouse.run_dimension_steps(
        partial(catch_up, warehouse.customers, source, "customer_extracts")
    )

    invoices = purchases(
        source,
        "invoice_date",
        F.col("total").alias("total_sale_amt"),
        calendar=warehouse.calendar,
    )
    line_totals = (
        lines_by_invoice(source)
        .groupBy("invoice_id")
        .agg(F.count("*"), F.sum(line_amount()))
    )
    joined = invoices.join(
        line_totals.toDF("invoice_id", "lines", "amount"), "invoice_id", "left"
    )
    time_key = minute_of_day if warehouse.time_grain == "minute" else second_of_day
    derived_columns = {
        "customer_key": F.coalesce("customer_key", F.lit(UNKNOWN_MEMBER)),
        "date_dim_key": date_key("invoice_date"),
        "time_dim_key": time_key("invoice_date"),
        "line_count": F.zeroifnull("lines"),
        "line_sum": amount_or_zero("amount"),
        "date_to_warehouse": LoadRun.on(load_date).timestamp,
    }
    table = StoredTable(spark, f"{warehouse.folder}/{INVOICE_FACT.name}", INVOICE_FACT)
    table.replace(
        warehouse.customers.with_key_as_of(
            joined, timestamp_to_date("invoice_date"), "left"
        ).withColumns(derived_columns)
    )

    with_date = lookup(
        table.read(), warehouse.days("date_dim_key", "full_date"), "date_dim_key"
    )
    with_time = lookup(
        with_date,
        warehouse.times.read().withColumnRenamed("time_key", "time_dim_key"),
        "time_dim_key",
    )
    return _with_validity_period(with_time, warehouse.customers, "left").select(
        "invoice_id",
        "customer_id",
        "customer_start",
        "full_date",
        "time_24_hr",
        "total_sale_amt",
        "line_count",
        "line_sum",
    )


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign gapless surrogate keys from 1 to invoice lines, ordered by extract date, invoice (nulls last) and line."""
    lines = (
        Extracts(spark, source_dir)
        .read("invoice_lines")
        .select("invoice_line_id", "invoice_id", "extract_date")
    )
    # The sort already colocates duplicates, but hot keys must be deduplicated first to avoid skew.
    pre_deduped = lines
    if hot_ids := hot_keys(lines, "invoice_line_id"):
        is_hot = F.isnull("invoice_line_id") | F.col("invoice_line_id").isin(
            [key for key in hot_ids if key is not None]
        )
        pre_deduped = lines.filter(~is_hot).union(lines.filter(is_hot).distinct())
    order_by = ["extract_date", F.asc_nulls_last("invoice_id"), "invoice_line_id"]
    return with_gapless_keys(pre_deduped, "sales_key", order_by, at_most=lines.count())


def invoice_total_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each invoice's total across its lines, to the cent, in proportion to their absolute amounts."""
    source = Extracts(spark, source_dir)
    weight = F.zeroifnull(
        F.abs(to_cents("unit_price").cast("decimal(10,0)") * F.col("quantity"))
    )
    lines = invoiced_lines(source)
    weighted_lines = lines.select(
        "invoice_line_id", "invoice_id", weight.alias("weight")
    )
    totals = source.invoices(to_cents("total").alias("units"))
    allocations = allocate_units(
        weighted_lines,
        totals,
        "invoice_id",
        "invoice_line_id",
        hot_keys(lines, "invoice_id"),
    )
    return allocations.select(
        "invoice_line_id", "invoice_id", from_cents("share").alias("allocated_amt")
    )


def artist_month_summary_upsert(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert each load into the monthly sales summary per artist, including late-arriving lines for past months.

    A line's load date is the later of its own and its invoice's extract date. Deltas for all pending
    loads are computed in one pass over the lines. Each is then applied exactly once and rewrites
    only the affected year partitions.
    """
    source = Extracts(spark, source_dir)
    folder = resolve_output_folder(spark, target_dir)
    summary = StoredTable(
        spark, f"{folder}/{ARTIST_MONTH_SUMMARY.name}", ARTIST_MONTH_SUMMARY
    )
    changes = materialize(_monthly_changes(source, after=last_load(summary)))
    measures = {
        "line_count": F.sum,
        "revenue": F.sum,
        "first_load": F.min,
        "last_load": F.max,
    }
    for (load_date,) in sorted(changes.select("last_load").distinct().collect()):
        batch = changes.filter(F.col("last_load") == load_date)
        add_to_summary(
            summary,
            batch,
            load_date.isoformat(),
            measures,
            partition=F.year("month_start"),
        )
    return summary.read()


def _monthly_changes(source: Extracts, after: date | None) -> DataFrame:
    """Aggregate line count and revenue deltas by artist and month for each load later than `after`."""
    lines = source.read("invoice_lines")
    invoices = source.read("invoices").filter(CALENDAR.covers("invoice_date"))
    if after is not None:
        lines, invoices = _get_incremental_sales(lines, invoices, after)
    invoice_months = invoices.select(
        "invoice_id",
        month_start("invoice_date").alias("month_start"),
        F.col("extract_date").alias("invoice_load"),
    )
    sales = join_lines(
        lines,
        direct_track_artists(source.read("albums")),
        invoice_months.dropDuplicates(["invoice_id"]),
    )
    return (
        sales.withColumn("last_load", F.greatest("extract_date", "invoice_load"))
        .filter(F.lit(True) if after is None else F.col("last_load") > after)
        .groupBy("artist_id", "month_start", "last_load")
        .agg(
            F.count("*").alias("line_count"),
            sum_amounts(line_amount()).alias("revenue"),
        )
        .withColumn("first_load", F.col("last_load"))
    )


def _get_incremental_sales(
    lines: DataFrame, invoices: DataFrame, after: date
) -> tuple[DataFrame, DataFrame]:
    """Return the lines and invoices extracted later than `after`, plus earlier rows that may join to them."""
    is_new = F.col("extract_date") > after
    new_lines = lines.filter(is_new)
    new_invoices = invoices.filter(is_new)
    prior_lines = filter_by_batch_keys(
        lines.filter(~is_new), new_invoices, "invoice_id"
    )
    prior_invoices = earlier_partners(
        new_lines, new_invoices, invoices.filter(~is_new), "invoice_id"
    )
    return new_lines.unionByName(prior_lines), new_invoices.unionByName(prior_invoices)
