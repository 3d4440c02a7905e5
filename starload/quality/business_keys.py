"""Detect null, duplicate and conflicting keys in landed records, which would corrupt a merge or fan out facts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import first_matching_label
from starload.operators.joins import lookup
from starload.sources.extracts import Extracts
from starload.sources.layouts import STAGED_LAYOUTS
from starload.sources.records import (
    VALID,
    judge_records,
    normalized_fields,
    with_fields,
)
from starload.sources.staging import RECORD_ORIGIN, RecordStage
from starload.sources.stored import publish

_KEY_COLUMNS = ["source_table", "business_id"]


def find_key_violations(records: DataFrame) -> DataFrame:
    """Return one row per table and `business_id` that is null or duplicated.

    Records with equal `record_values` count as one variant. The `problem` is the first that applies:
    'null_key', 'conflict' (multiple variants) or 'repeat' (exact duplicates).
    """
    variants = records.groupBy(*_KEY_COLUMNS, "record_values").agg(
        F.count("*").alias("records"), F.min("record_id").alias("record_id")
    )
    key_stats = variants.groupBy(*_KEY_COLUMNS).agg(
        F.sum("records").alias("record_count"),
        F.count("*").alias("variant_count"),
        F.min("record_id").alias("first_record_id"),
    )
    violation_type = first_matching_label(
        {
            "null_key": F.isnull("business_id"),
            "conflict": F.col("variant_count") > 1,
            "repeat": F.col("record_count") > 1,
        }
    )
    classified_keys = key_stats.select(
        *_KEY_COLUMNS,
        violation_type.alias("problem"),
        "record_count",
        "variant_count",
        "first_record_id",
    )
    return classified_keys.filter(F.isnotnull("problem"))


def landed_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find null, duplicate and conflicting business keys in valid landed records, comparing typed values."""
    valid_records = judge_records(
        Extracts(spark, source_dir).read("landed_records")
    ).filter(F.col("verdict") == VALID)
    comparison_columns = {
        "business_id": F.get("fields", 0).try_cast("bigint"),
        "record_values": normalized_fields(),
    }
    return find_key_violations(
        with_fields(valid_records).withColumns(comparison_columns)
    )


def quarantine_bad_keys(stage: RecordStage, folder: str) -> dict[str, DataFrame]:
    """Quarantine staged records with a null or conflicting business key and return each table's remaining rows."""
    records = reduce(
        DataFrame.union,
        [
            stage.staged(layout).select(
                *RECORD_ORIGIN,
                F.col(layout.key).alias("business_id"),
                F.array(*[F.col(name).cast("string") for name in layout.columns]).alias(
                    "record_values"
                ),
            )
            for layout in STAGED_LAYOUTS
        ],
    )
    conflicting_keys = find_key_violations(records).filter(
        F.col("problem") == "conflict"
    )
    conflicting_records = lookup(
        records, conflicting_keys, _KEY_COLUMNS, "left_semi"
    ).withColumn("reason", F.lit("conflict"))
    null_key_records = records.filter(F.isnull("business_id")).withColumn(
        "reason", F.lit("null_key")
    )
    quarantined = publish(
        null_key_records.unionByName(conflicting_records), folder, "key_quarantine"
    )
    return {
        layout.name: stage.staged(layout).join(quarantined, "record_id", "left_anti")
        for layout in STAGED_LAYOUTS
    }
