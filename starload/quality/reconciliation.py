"""Reconciliation checks across invoices, invoice lines and facts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import first_matching_label
from starload.functions.dates import month_start
from starload.functions.money import AMOUNT, amount_or_zero, line_amount, sum_amounts
from starload.operators.joins import lookup
from starload.plans.model import CALENDAR
from starload.plans.sales import (
    bridged_track_artists,
    direct_track_artists,
    join_lines,
    lines_by_invoice,
    count_lines_per_invoice,
)
from starload.sources.extracts import Extracts
from starload.sources.folders import resolve_output_folder
from starload.sources.stored import publish


def _flag_matched_keys(
    df: DataFrame, lookup_df: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add a flag column that is true where the join key exists in `lookup_df`, and null otherwise."""
    return lookup(df, lookup_df.withColumn(flag_col, F.lit(True)), join_key, "left")


def fact_rejects(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the invoice lines that the fact load would drop, each with the first applicable reject reason."""
    source = Extracts(spark, source_dir)
    in_calendar = F.coalesce(CALENDAR.covers("invoice_date"), F.lit(False)).alias(
        "dated"
    )
    invoices = _flag_matched_keys(
        source.invoices("customer_id", in_calendar),
        source.customers(),
        "customer_id",
        "has_customer",
    )
    albums = _flag_matched_keys(
        source.read("albums"), source.artists(), "artist_id", "has_artist"
    )
    tracks = albums.select(
        F.col("album_id").alias("track_id"), "album_id", "has_artist"
    )
    reason = first_matching_label(
        {
            "no_invoice": F.isnull("dated"),
            "no_album": F.isnull("album_id"),
            "no_customer": F.isnull("has_customer"),
            "no_artist": F.isnull("has_artist"),
            "no_date": ~F.col("dated"),
        }
    )
    classified_lines = join_lines(
        source.read("invoice_lines"), tracks, invoices, "left"
    ).select(
        "invoice_line_id",
        "invoice_id",
        "track_id",
        reason.alias("reason"),
        line_amount().alias("line_amt"),
    )
    return publish(
        classified_lines.filter(F.isnotnull("reason")),
        resolve_output_folder(spark, target_dir),
        "fact_rejects",
    )


def invoice_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find invoice totals that differ from their line sums, invoices without lines, and lines without invoices."""
    source = Extracts(spark, source_dir)
    line_sums = (
        lines_by_invoice(source)
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.isnull("unit_price") | F.isnull("quantity")).alias(
                "unpriced_lines"
            ),
            F.sum(line_amount()).alias("amount"),
        )
    )
    difference = (F.col("total") - amount_or_zero("amount")).cast(AMOUNT)
    status = first_matching_label(
        {
            "no_invoice": F.isnull("invoiced"),
            "no_lines": F.isnull("lines"),
            "null_total": F.isnull("total"),
            "null_line": F.col("unpriced_lines") > 0,
            "mismatch": difference != 0,
        }
    )
    invoices = source.invoices("total").withColumn("invoiced", F.lit(True))
    reconciliation = invoices.join(line_sums, "invoice_id", "full").select(
        "invoice_id",
        status.alias("status"),
        "total",
        F.zeroifnull("lines").alias("line_count"),
        amount_or_zero("amount").alias("line_sum"),
        difference.alias("difference"),
    )
    return reconciliation.filter(F.isnotnull("status"))


def revenue_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source and warehouse by month: loaded revenue, dropped revenue, and fact table overcounting.

    `fact_total` is the result of summing the invoice total repeated on each fact row.
    """
    source = Extracts(spark, source_dir)
    invoices = source.invoices(
        "customer_id",
        "total",
        month_start("invoice_date").alias("month_start"),
        CALENDAR.covers("invoice_date").alias("dated"),
    )
    invoices = _flag_matched_keys(
        invoices, source.customers(), "customer_id", "has_customer"
    )
    fact_row_count = F.when(F.col("dated") & F.col("has_customer"), F.col("line_count"))
    total = F.col("total")
    return (
        invoices.join(count_lines_per_invoice(source), "invoice_id", "left")
        .groupBy("month_start")
        .agg(
            F.count("*").alias("source_invoices"),
            sum_amounts(total).alias("source_total"),
            F.count(fact_row_count).alias("loaded_invoices"),
            sum_amounts(F.when(fact_row_count.isNotNull(), total)).alias(
                "loaded_total"
            ),
            sum_amounts(F.when(fact_row_count.isNull(), total)).alias("dropped_total"),
            F.zeroifnull(F.sum(fact_row_count)).alias("fact_rows"),
            sum_amounts(total * fact_row_count).alias("fact_total"),
        )
    )


def find_orphans(
    child_df: DataFrame, row_id_col: str, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Return the foreign key values, including null, missing from the single-column `parent_keys`.

    The deduplicated input is aggregated to one row per value before the join, which eliminates skew.
    """
    referenced_keys = child_df.groupBy(F.col(foreign_key).alias("missing_id")).agg(
        F.count("*").alias("row_count"), F.min(row_id_col).alias("first_row_id")
    )
    return referenced_keys.join(
        parent_keys.toDF("missing_id").distinct(), "missing_id", "left_anti"
    )


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every customer, invoice, album and artist id that is referenced but missing, by `relation`."""
    source = Extracts(spark, source_dir)
    albums = source.read("albums")
    lines = source.lines("invoice_id", "track_id")
    orphans = {
        "invoice_customer": find_orphans(
            source.invoices("customer_id"),
            "invoice_id",
            "customer_id",
            source.customers(),
        ),
        "line_invoice": find_orphans(
            lines, "invoice_line_id", "invoice_id", source.invoices()
        ),
        "line_album": find_orphans(
            lines, "invoice_line_id", "track_id", albums.select("album_id")
        ),
        "album_artist": find_orphans(albums, "album_id", "artist_id", source.artists()),
    }
    labeled_orphans = [
        df.select(F.lit(relation).alias("relation"), "*")
        for relation, df in orphans.items()
    ]
    return reduce(DataFrame.union, labeled_orphans)


def artist_attribution_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each artist's directly attributed sales with those attributed through the track table."""
    source = Extracts(spark, source_dir)
    albums = source.read("albums")
    direct = direct_track_artists(albums).withColumnRenamed("artist_id", "direct")
    bridged = bridged_track_artists(source.read("tracks"), albums).select(
        "track_id", F.col("artist_id").alias("bridged")
    )
    track_totals = (
        source.lines("track_id", "unit_price", "quantity")
        .groupBy("track_id")
        .agg(F.count("*").alias("lines"), F.sum(line_amount()).alias("amount"))
    )
    artist_id = F.explode(
        F.array_distinct(F.array_compact(F.array("direct", "bridged")))
    )
    attributed_sales = track_totals.join(direct, "track_id", "left").join(
        bridged, "track_id", "left"
    )
    is_direct = F.col("direct") == F.col("artist_id")
    is_bridged = F.col("bridged") == F.col("artist_id")
    line_count = F.col("lines")
    amount = F.col("amount")
    return (
        attributed_sales.withColumn("artist_id", artist_id)
        .groupBy("artist_id")
        .agg(
            F.sum(F.when(is_direct, line_count).otherwise(0)).alias("direct_lines"),
            sum_amounts(F.when(is_direct, amount)).alias("direct_amount"),
            F.sum(F.when(is_bridged, line_count).otherwise(0)).alias("bridged_lines"),
            sum_amounts(F.when(is_bridged, amount)).alias("bridged_amount"),
            F.sum(F.when(is_direct & is_bridged, line_count).otherwise(0)).alias(
                "agreed_lines"
            ),
        )
    )
