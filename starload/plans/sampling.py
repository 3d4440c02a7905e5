"""Referentially consistent sampling of the source data for a development warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.sources.extracts import TABLES, Extracts
from starload.sources.folders import (
    has_glob_match,
    ensure_folder,
    resolve_output_folder,
)


def is_sampled(key: str, share: float, seed: int) -> Column:
    """Return a deterministic predicate that samples each key with probability `share` by hashing the key and seed."""
    if not 0 <= share <= 1:
        raise ValueError("the share must lie between 0 and 1")
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), key), 2)
    return key_hash < int(share * 2**62)


def customer_sample_extract(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of customers with all their extracts, invoices and lines; return counts for each.

    The three tables use the source's folder layout, so other jobs can use the sample as a source. A rerun appends
    only missing rows. A target folder containing anything other than this same sample is rejected.
    """
    source = Extracts(spark, source_dir)
    sample = Extracts(spark, resolve_output_folder(spark, target_dir))
    marker_path = f"{sample.folder}/_sample-{share}-{seed}"
    if has_glob_match(spark, f"{sample.folder}/*") and not has_glob_match(
        spark, marker_path
    ):
        raise FileExistsError(
            f"{sample.folder} holds something other than the sample of share {share} and seed {seed}"
        )
    ensure_folder(spark, marker_path)

    def append_missing(table: str, df: DataFrame) -> DataFrame:
        layout = TABLES[table]
        if has_glob_match(spark, sample.path(table)):
            df = df.join(sample.read(table), [layout.key, "extract_date"], "left_anti")
        df.select(*layout.columns).write.mode("append").parquet(sample.path(table))
        return sample.read(table)

    in_sample = is_sampled("customer_id", share, seed)
    extracts = append_missing(
        "customer_extracts",
        source.read("customer_extracts").filter(in_sample).distinct(),
    )
    sampled_invoices = source.read("invoices").filter(in_sample).distinct()
    matched_invoices = lookup(
        sampled_invoices, sample.customers(), "customer_id", "left_semi"
    )
    invoices = append_missing("invoices", matched_invoices).select(
        "invoice_id", "customer_id"
    )
    lines = append_missing(
        "invoice_lines",
        lookup(
            source.read("invoice_lines").distinct(), invoices, "invoice_id", "left_semi"
        ),
    )

    dfs_by_metric = {
        "extract_count": extracts,
        "invoice_count": invoices,
        "line_count": lookup(lines, invoices, "invoice_id"),
    }
    tagged_dfs = [
        df.select("customer_id", F.lit(name).alias("counted"))
        for name, df in dfs_by_metric.items()
    ]
    counts = [
        F.count_if(F.col("counted") == name).alias(name) for name in dfs_by_metric
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy("customer_id").agg(*counts)
