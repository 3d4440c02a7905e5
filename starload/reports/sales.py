"""Sales reports: star schema queries and aggregates by date, time of day and geography."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import yes_no_flag
from starload.functions.dates import (
    date_key,
    timestamp_to_date,
    minute_of_day,
    is_weekend,
    second_of_day,
)
from starload.functions.money import amount_or_zero, sum_amounts
from starload.operators.calendar import (
    Calendar,
    build_date_dimension,
    build_time_dimension,
)
from starload.operators.joins import lookup
from starload.operators.scd2 import LoadRun
from starload.plans.loads import load_once
from starload.plans.model import CALENDAR, DATE_DIM
from starload.plans.sales import (
    invoices_in_calendar,
    purchases,
    count_lines_per_invoice,
)
from starload.plans.warehouse import Warehouse
from starload.sources.extracts import Extracts
from starload.sources.folders import materialize
from starload.sources.stored import publish


def get_most_recent_sales(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the latest `count` sales with their dimension attributes, breaking ties by lowest invoice and line id.

    Date keys sort chronologically, so the limit is applied to the fact table before joining the dimensions.
    """
    newest_first = [F.desc("date_dim_key"), "invoice_id", "invoice_line_id"]
    recent_sales = warehouse.sales.read().orderBy(*newest_first).limit(count)
    return (
        warehouse.describe(recent_sales, few=True)
        .orderBy(*newest_first)
        .select(
            "invoice_line_id",
            "full_date",
            "year_num",
            "quarter_name",
            "artist_name",
            "customer_name",
            "country",
            "total_sale_amt",
        )
    )


def latest_sales(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    count: int = 10,
    load_date: date | None = None,
) -> DataFrame:
    """Load the star schema and return the latest sales with their date, artist and customer as an end-to-end check."""
    return get_most_recent_sales(
        load_once(Extracts(spark, source_dir), target_dir, LoadRun.on(load_date)), count
    )


def sales_star(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load the star schema, join all facts to their dimensions, and publish a denormalized table for reporting tools."""
    warehouse = load_once(
        Extracts(spark, source_dir), target_dir, LoadRun.on(load_date)
    )
    denormalized = warehouse.describe(warehouse.sales.read()).select(
        "invoice_line_id",
        "invoice_id",
        "full_date",
        "year_num",
        "quarter_name",
        "weekday_abbr",
        "is_weekend",
        "artist_id",
        "artist_name",
        "customer_id",
        "customer_name",
        "city",
        "country",
        "total_sale_amt",
    )
    return publish(denormalized, warehouse.folder, "sales_star")


def aggregate_sales_by(
    source: Warehouse | Extracts,
    attributes: Sequence[str],
    period: Calendar | None = None,
) -> DataFrame:
    """Aggregate invoice count, line count and revenue by date dimension columns, counting each invoice total once.

    A `Warehouse` is queried without the extracts, and also reports the `first_load` and `last_load` that contributed
    to each row. `Extracts` are resolved with the same rules as a load. `period` restricts the range of sale dates.
    """
    measures = [F.sum(name).alias(name) for name in ("invoice_count", "line_count")]
    measures += [sum_amounts("total").alias("revenue")]
    if isinstance(source, Warehouse):
        daily = lookup(
            _aggregate_warehouse_daily_sales(source, period or source.calendar),
            source.days("*"),
            "date_dim_key",
        )
        daily = daily.withColumnRenamed("date_dim_key", "date_key")
        measures += [
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        ]
    else:
        calendar = period or CALENDAR
        daily = _aggregate_source_daily_sales(source, calendar).join(
            build_date_dimension(source.spark, calendar), "date_key"
        )
    return daily.groupBy(*attributes).agg(*measures)


def _aggregate_warehouse_daily_sales(
    warehouse: Warehouse, period: Calendar
) -> DataFrame:
    load_date = timestamp_to_date("date_to_warehouse")
    invoices = (
        warehouse.sales.sold_between(period.first_day, period.last_day)
        .groupBy("date_dim_key", "invoice_id", F.col("total_sale_amt").alias("total"))
        .agg(
            F.count("*").alias("line_count"),
            F.min(load_date).alias("first_load"),
            F.max(load_date).alias("last_load"),
        )
    )
    load_date_aggs = [
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    ]
    return _aggregate_by_day(invoices, "date_dim_key", *load_date_aggs)


def _aggregate_source_daily_sales(source: Extracts, period: Calendar) -> DataFrame:
    invoices = purchases(
        source, date_key("invoice_date").alias("date_key"), "total", calendar=period
    )
    matched_invoices = lookup(invoices, source.customers(), "customer_id", "left_semi")
    return _aggregate_by_day(
        matched_invoices.join(count_lines_per_invoice(source), "invoice_id"), "date_key"
    )


def _aggregate_by_day(invoices: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("line_count", "total")]
    return invoices.groupBy(key).agg(
        F.count("*").alias("invoice_count"), *sums, *extra_aggs
    )


def sales_by_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report warehouse sales by year, quarter, weekday and weekend flag."""
    attributes = [
        "year_num",
        "quarter_name",
        "weekday_num",
        "weekday_abbr",
        "is_weekend",
    ]
    return aggregate_sales_by(Extracts(spark, source_dir), attributes)


def sales_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily warehouse sales with every date dimension column available for pivoting."""
    return aggregate_sales_by(Extracts(spark, source_dir), list(DATE_DIM.columns))


def sales_by_time_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report invoice count and revenue for every minute of the day, split by weekend flag."""
    minutes = build_time_dimension(spark).select(
        "time_key", F.explode(F.lit(["Y", "N"])).alias("is_weekend"), "time_24_hr"
    )
    join_keys = {
        "time_key": minute_of_day("invoice_date"),
        "is_weekend": yes_no_flag(is_weekend("invoice_date")),
    }
    return _aggregate_by_time_slot(minutes, Extracts(spark, source_dir), join_keys)


def sales_by_second_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report invoice count and revenue for every second of the day, to expose scripted or default timestamps."""
    seconds = build_time_dimension(spark, grain="second")
    return _aggregate_by_time_slot(
        seconds,
        Extracts(spark, source_dir),
        {"time_key": second_of_day("invoice_date")},
    )


def _aggregate_by_time_slot(
    slots: DataFrame, source: Extracts, join_keys: dict[str, Column]
) -> DataFrame:
    invoices = invoices_in_calendar(
        source, "total", *[expr.alias(name) for name, expr in join_keys.items()]
    )
    totals = invoices.groupBy(*join_keys).agg(
        F.count("*").alias("invoices"), F.sum("total").alias("total")
    )
    return slots.join(totals, list(join_keys), "left").select(
        *slots.columns,
        F.zeroifnull("invoices").alias("invoice_count"),
        amount_or_zero("total").alias("revenue")
    )


def daily_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series per billing country, with rolling 7-day and year-to-date sums."""
    day = F.unix_date(timestamp_to_date("invoice_date")).alias("day")
    daily = materialize(
        invoices_in_calendar(
            Extracts(spark, source_dir), "billing_country", day, "total"
        )
        .groupBy("billing_country", "day")
        .agg(F.count("*").alias("invoices"), F.sum("total").alias("total"))
    )
    first_day, last_day = (
        F.lit(bound).cast("int")
        for bound in daily.agg(F.min("day"), F.max("day")).first()
    )
    countries = daily.select("billing_country").distinct()
    date_spine = countries.withColumn("day", F.explode(F.sequence(first_day, last_day)))
    series = (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("billing_country", "day")
        .agg(
            F.zeroifnull(F.sum("invoices")).alias("invoice_count"),
            sum_amounts("total").alias("revenue"),
        )
    )
    # Each window partition has one row per calendar day, regardless of the country's invoice volume.
    full_date = F.date_from_unix_date("day")
    rolling_7d_window = (
        Window.partitionBy("billing_country").orderBy("day").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("billing_country", F.year(full_date)).orderBy("day")
    return series.select(
        "billing_country",
        full_date.alias("full_date"),
        "invoice_count",
        "revenue",
        F.sum("revenue").over(rolling_7d_window).alias("revenue_7d"),
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
    )


def sales_geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up invoices, distinct buyers and revenue by billing city (depth 3), state, country and overall (depth 0)."""
    geo_cols = ["billing_country", "billing_state", "billing_city"]
    # Pre-aggregate to one row per buyer and city so the rollup does not expand every invoice into four rows.
    buyers = (
        Extracts(spark, source_dir)
        .invoices(*geo_cols, "customer_id", "total")
        .groupBy(*geo_cols, "customer_id")
        .agg(F.count("*").alias("invoices"), F.sum("total").alias("total"))
    )
    totals = buyers.rollup(*geo_cols).agg(
        (len(geo_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("invoices").alias("invoice_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        sum_amounts("total").alias("revenue"),
    )
    return totals.select(
        "depth", *geo_cols, "invoice_count", "customer_count", "revenue"
    )
