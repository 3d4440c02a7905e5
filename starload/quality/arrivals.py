"""Per-load metrics on duplicate, late-arriving and out-of-order invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_to_date, offset_day_in_list
from starload.operators.joins import lookup
from starload.plans.sales import lines_by_invoice
from starload.sources.extracts import Extracts


def extract_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per load, invoices that arrived duplicated, late, before their customer, or separately from their lines.

    An invoice is late if it is dated before the previous load, which should have included it.
    """
    source = Extracts(spark, source_dir)
    load_date = F.col("extract_date")
    previous_load_date = offset_day_in_list(
        load_date, source.load_dates("invoices"), -1
    )

    invoices = (
        source.read("invoices")
        .groupBy(
            "invoice_id",
            "customer_id",
            load_date,
            timestamp_to_date("invoice_date").alias("day"),
        )
        .agg(F.count("*").alias("copies"))
    )
    customers = (
        source.read("customer_extracts")
        .groupBy("customer_id")
        .agg(F.min(load_date).alias("known_since"))
    )
    lines = (
        lines_by_invoice(source)
        .groupBy("invoice_id", load_date.alias("line_load"))
        .count()
    )

    is_pending = F.isnotnull("customer_id") & (
        F.isnull("known_since") | (F.col("known_since") > load_date)
    )
    invoice_counts = (
        lookup(invoices, customers, "customer_id", "left")
        .groupBy(load_date)
        .agg(
            F.count("*").alias("invoice_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.count_if(F.col("day") < previous_load_date).alias("late_invoices"),
            F.count_if(is_pending).alias("pending_invoices"),
        )
    )
    line_counts = (
        lines.join(source.invoices(load_date), "invoice_id")
        .groupBy(load_date)
        .agg(
            F.sum(F.when(F.col("line_load") < load_date, F.col("count"))).alias(
                "early_lines"
            ),
            F.sum(F.when(F.col("line_load") > load_date, F.col("count"))).alias(
                "late_lines"
            ),
        )
    )
    return invoice_counts.join(line_counts, "extract_date", "left").fillna(
        0, ["early_lines", "late_lines"]
    )
