"""Approximate reports built on small, mergeable sketches with bounded error."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.money import to_cents, from_cents
from starload.plans.sales import (
    get_invoice_artist_pairs,
    invoices_in_calendar,
    purchases,
)
from starload.sources.extracts import Extracts
from starload.sources.folders import resolve_output_folder
from starload.sources.stored import publish

# 2**13 HyperLogLog registers take at most 8 KB and have a standard error of about 1.1%.
SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# A frequent-items sketch with m counters over n rows has a count error below this factor times n / m.
_SKETCH_ERROR_FACTOR = 3.5


def approx_buyers_rollup(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate each artist's distinct buyers per year, and over all years (a null `year_num`).

    One HLL sketch is stored per artist and year. The overall estimates come solely from merging those sketches.
    """
    source = Extracts(spark, source_dir)
    sales = get_invoice_artist_pairs(
        source, purchases(source, F.year("invoice_date").alias("year_num"))
    )
    sketches = sales.groupBy("artist_id", "year_num").agg(
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")
    )
    yearly = publish(
        sketches, resolve_output_folder(spark, target_dir), "artist_buyer_sketches"
    )
    overall = yearly.groupBy("artist_id").agg(F.hll_union_agg("buyers").alias("buyers"))
    return yearly.unionByName(overall, allowMissingColumns=True).select(
        "artist_id", "year_num", F.hll_sketch_estimate("buyers").alias("buyer_estimate")
    )


def approx_invoice_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of invoice totals per billing country and year."""
    year = F.year("invoice_date").alias("year_num")
    invoices = invoices_in_calendar(
        Extracts(spark, source_dir), "billing_country", year, "total"
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        to_cents("total"), list(percentiles.values()), QUANTILE_ACCURACY
    )
    estimates = [
        from_cents(quantiles[index]).alias(name)
        for index, name in enumerate(percentiles)
    ]
    non_null_totals = invoices.filter(F.isnotnull("total"))
    return non_null_totals.groupBy("billing_country", "year_num").agg(
        F.count("*").alias("invoice_count"), *estimates
    )


def approx_heavy_tracks(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters (best sellers and hot keys): tracks with at least `min_share` of a load's invoice lines.

    Uses one frequent-items sketch per load instead of an exact count per track. The error is below
    `min_share / 4` of the load's lines, so no qualifying track is missed and no track below
    `min_share / 2` is returned.
    """
    k = ceil(2 / min_share)
    num_counters = ceil(_SKETCH_ERROR_FACTOR * 4 / min_share)
    top_tracks = F.call_function(
        "approx_top_k", "track_id", F.lit(k), F.lit(num_counters)
    )
    lines = (
        Extracts(spark, source_dir)
        .lines("extract_date", "track_id")
        .filter(F.isnotnull("track_id"))
    )
    loads = lines.groupBy("extract_date").agg(
        top_tracks.alias("leaders"), F.count("*").alias("batch_lines")
    )
    candidates = loads.select(
        "extract_date",
        F.inline("leaders").alias("track_id", "line_estimate"),
        "batch_lines",
    )
    return candidates.filter(
        F.col("line_estimate") >= 0.75 * min_share * F.col("batch_lines")
    )
