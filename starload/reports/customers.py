"""Customer reports: point-in-time attributes, purchase behavior, RFM scores and cohort retention."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import (
    timestamp_to_date,
    month_start,
    calendar_months_between,
)
from starload.functions.money import AMOUNT, amount_or_zero, safe_divide, sum_amounts
from starload.operators.calendar import Calendar
from starload.operators.groups import Groups, apply_by_group_size, hot_keys
from starload.operators.history import column_history, dimension_history, lookup_as_of
from starload.operators.ordered import max_before, rows_before, sum_before
from starload.operators.ranking import with_quantile_scores, with_rank
from starload.plans.model import CALENDAR, CUSTOMER_DIM
from starload.plans.sales import is_purchase, purchases
from starload.sources.extracts import Extracts, get_latest_extract_date


def customer_as_of_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each invoice to the customer version in effect on the sale date.

    A sale on the day of a change matches the new version. A sale before the first version matches the first version.
    """
    source = Extracts(spark, source_dir)
    invoices = source.invoices(
        "customer_id", timestamp_to_date("invoice_date").alias("sale_date")
    )
    versions = dimension_history(source.read("customer_extracts"), CUSTOMER_DIM)
    customer_cols = [
        "eff_start_date",
        "first_name",
        "last_name",
        "city",
        "country",
        "zip_code",
    ]
    return lookup_as_of(invoices, versions, "customer_id", "sale_date").select(
        *invoices.columns, *customer_cols
    )


def _join_invoices_to_customer_history(
    source: Extracts, history: DataFrame
) -> DataFrame:
    invoices = purchases(
        source, timestamp_to_date("invoice_date").alias("sale_date"), "total"
    )
    return lookup_as_of(invoices, history, "customer_id", "sale_date")


def _purchase_aggregates() -> list[Column]:
    return [
        F.count("*").alias("invoice_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        sum_amounts("total").alias("revenue"),
    ]


def country_revenue_then_and_now(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's country at the time of sale and their current country."""
    source = Extracts(spark, source_dir)
    country_history = column_history(
        source.read("customer_extracts"), "customer_id", "country"
    )
    current_country = F.max_by("country", "version_no").over(
        Window.partitionBy("customer_id")
    )
    sales = _join_invoices_to_customer_history(
        source, country_history.withColumn("country_now", current_country)
    )
    return sales.groupBy(F.col("country").alias("country_then"), "country_now").agg(
        *_purchase_aggregates()
    )


def support_rep_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute sales to the support rep assigned at the time of sale, and rank reps by revenue per year."""
    source = Extracts(spark, source_dir)
    assignments = column_history(
        source.read("customer_extracts"), "customer_id", "support_rep_id"
    )
    totals = (
        _join_invoices_to_customer_history(source, assignments)
        .groupBy(
            F.year("sale_date").alias("year_num"),
            F.col("support_rep_id").alias("employee_id"),
        )
        .agg(*_purchase_aggregates())
    )
    flagged_totals = totals.withColumn("assigned", F.isnotnull("employee_id"))
    ranked = with_rank(
        flagged_totals,
        "rank",
        highest_first="revenue",
        group_by=["year_num", "assigned"],
    )
    return ranked.select(
        *totals.columns,
        F.when(F.col("assigned"), F.col("rank").cast("int")).alias("revenue_rank")
    )


def customer_headcount_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total and new customers per country at each month end."""
    extracts = Extracts(spark, source_dir).read("customer_extracts")
    last_load = F.lit(get_latest_extract_date(extracts)).cast("date")
    start = F.col("eff_start_date")
    first_seen = F.min(start).over(Window.partitionBy("customer_id"))
    intervals = column_history(extracts, "customer_id", "country").select(
        "country",
        month_start(start).alias("first_month"),
        F.coalesce(
            calendar_months_between(start, "eff_end_date"),
            calendar_months_between(start, last_load) + 1,
        ).alias("month_ends"),
        (calendar_months_between(first_seen, start) == 0).alias("newcomer"),
    )
    # Pre-aggregate identical intervals before exploding them into months.
    months = (
        intervals.filter(F.col("month_ends") > 0).groupBy(*intervals.columns).count()
    )
    months = months.withColumn(
        "month_no", F.explode(F.sequence(F.lit(0), F.col("month_ends") - 1))
    )
    new_customer_count = F.when(
        F.col("newcomer") & (F.col("month_no") == 0), F.col("count")
    ).otherwise(0)
    month_end = F.last_day(F.add_months("first_month", "month_no")).alias("month_end")
    return months.groupBy(month_end, "country").agg(
        F.sum("count").alias("customer_count"),
        F.sum(new_customer_count).alias("new_customers"),
    )


def compute_rfm_metrics(source: Extracts, as_of: date) -> DataFrame:
    """Compute each buyer's `recency_days`, `invoice_count` and `spend` from invoices dated before `as_of`."""
    lookback_period = Calendar.spanning(CALENDAR.first_day, as_of - timedelta(days=1))
    invoices = purchases(
        source,
        timestamp_to_date("invoice_date").alias("day"),
        "total",
        calendar=lookback_period,
    )
    return invoices.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("day")).alias("recency_days"),
        F.count("*").alias("invoice_count"),
        sum_amounts("total").alias("spend"),
    )


def customer_rfm_scores(
    spark: SparkSession, source_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, by the exact fraction of buyers ranked lower."""
    metrics = {
        "recency_score": -F.col("recency_days").cast(AMOUNT),
        "frequency_score": F.col("invoice_count").cast(AMOUNT),
        "spend_score": F.col("spend"),
    }
    return with_quantile_scores(
        compute_rfm_metrics(Extracts(spark, source_dir), as_of), metrics, levels=5
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    invoices = purchases(
        Extracts(spark, source_dir), month_start("invoice_date").alias("month"), "total"
    )
    # In both windows, a partition has at most one row per calendar month.
    monthly_spend = invoices.groupBy("customer_id", "month").agg(
        F.sum("total").alias("total")
    )
    cohorts = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            sum_amounts("total").alias("revenue"),
        )
    )
    cohort_size = F.min_by("active_customers", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    return cohorts.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "revenue",
    )


def customer_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each invoice, compute the customer's purchase number, days since the previous purchase and running spend."""
    order_by = ["invoice_date", "invoice_id"]
    sale_date = timestamp_to_date("invoice_date")
    invoices = (
        Extracts(spark, source_dir)
        .read("invoices")
        .filter(is_purchase())
        .select("customer_id", *order_by, "total")
    )
    measures = {
        "earlier": rows_before(),
        "previous_day": max_before(sale_date),
        "spent": sum_before("total"),
    }

    def add_running_measures(groups: Groups) -> DataFrame:
        return groups.with_running(
            groups.once_each(invoices, *order_by), measures, order_by
        )

    return apply_by_group_size(
        "customer_id", hot_keys(invoices, "customer_id"), add_running_measures
    ).select(
        "invoice_id",
        "customer_id",
        (F.col("earlier") + 1).alias("purchase_no"),
        F.datediff(sale_date, "previous_day").alias("days_since_previous"),
        (amount_or_zero("spent") + amount_or_zero("total")).alias("spend_to_date"),
    )
