"""Detect data drift between source extracts, and dimensions that are out of sync with the source."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import is_distinct_from
from starload.operators.groups import once_each
from starload.operators.history import mark_version_starts
from starload.operators.periods import audit_versions
from starload.operators.scd2 import Dimension
from starload.plans.model import ARTIST_DIM, CUSTOMER_DIM
from starload.sources.extracts import Extracts
from starload.sources.layouts import CUSTOMER, Layout


def find_scd2_violations(
    versions: DataFrame,
    key: str,
    start_col: str = "eff_start_date",
    end_col: str = "eff_end_date",
) -> DataFrame:
    """Return SCD2 dimension members with zero or multiple current versions, overlapping versions, or gaps."""
    is_invalid = (
        (F.col("current_count") != 1)
        | (F.col("overlap_pairs") > 0)
        | (F.col("gap_days") > 0)
    )
    return audit_versions(versions, key, start_col, end_col).filter(is_invalid)


def _explode_field_diffs(
    left: str, right: str, field_labels: Mapping[str, str]
) -> Column:
    """Generate a (name, left value, right value) row of strings for each field that differs between two structs."""
    entries = [
        F.struct(
            F.lit(name).alias("name"),
            F.col(left)[field].cast("string").alias("left"),
            F.col(right)[field].cast("string").alias("right"),
        )
        for field, name in field_labels.items()
    ]
    return F.inline(
        F.filter(
            F.array(*entries),
            lambda entry: is_distinct_from(entry["left"], entry["right"]),
        )
    )


def find_missed_changes(extracts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per column that differs between a member's latest version and its latest extract."""
    key = dimension.business_key
    attributes = F.struct(*dimension.attributes)
    snapshots = once_each(
        dimension.members(extracts, "extract_date"), key, "extract_date"
    )
    latest_values = (
        mark_version_starts(snapshots, key, dimension.tracked, dimension.detection)
        .groupBy(key)
        .agg(
            F.max_by(attributes, F.when(F.col("opens"), F.col("extract_date"))).alias(
                "stored"
            ),
            F.max_by(attributes, "extract_date").alias("source"),
        )
    )
    return latest_values.filter(is_distinct_from("stored", "source")).select(
        F.lit(dimension.source.name).alias("dimension"),
        F.col(key).alias("business_id"),
        _explode_field_diffs("stored", "source", dimension.attributes).alias(
            "column_name", "stored_value", "source_value"
        ),
    )


def scd2_missed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find updates that change detection missed, leaving current customer and artist versions stale."""
    source = Extracts(spark, source_dir)
    customer_changes = find_missed_changes(
        source.read("customer_extracts"), CUSTOMER_DIM
    )
    return customer_changes.union(
        find_missed_changes(source.read("artist_extracts"), ARTIST_DIM)
    )


def find_column_changes(extracts: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per key, extract and column whose value changed since that key's previous extract."""
    field_labels = {name: name for name in layout.columns if name != layout.key}
    key_window = Window.partitionBy(layout.key).orderBy("extract_date")
    snapshot_pairs = once_each(extracts, layout.key, "extract_date").select(
        layout.key,
        "extract_date",
        F.lag("extract_date").over(key_window).alias("previous_date"),
        F.lag(F.struct(*field_labels)).over(key_window).alias("old"),
        F.struct(*field_labels).alias("new"),
    )
    changes = snapshot_pairs.filter(
        F.isnotnull("old") & is_distinct_from("old", "new")
    ).select(
        "*",
        _explode_field_diffs("old", "new", field_labels).alias(
            "column_name", "old_value", "new_value"
        ),
    )
    return changes.select(
        layout.key,
        "extract_date",
        "column_name",
        "previous_date",
        "old_value",
        "new_value",
    )


def customer_column_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a change log with one row per changed column from successive full customer extracts."""
    return find_column_changes(
        Extracts(spark, source_dir).read("customer_extracts"), CUSTOMER
    )


def profile_text_columns(extracts: DataFrame, layout: Layout) -> DataFrame:
    """Profile each declared text column per extract, sharing one shuffle of values across all columns."""
    max_lengths = layout.text_lengths
    unpivoted = extracts.distinct().unpivot(
        "extract_date", list(max_lengths), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("extract_date", "column_name", "value").agg(
        F.count("*").alias("rows")
    )
    length = F.length("value")
    declared_length = F.map_from_arrays(
        F.lit(list(max_lengths)), F.lit(list(max_lengths.values()))
    )[F.col("column_name")]

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return value_counts.groupBy("extract_date", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(F.isnull("value")).alias("null_count"),
        count_rows_where(length == 0).alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.max(length).alias("max_length"),
        count_rows_where(length > declared_length).alias("too_long_count"),
    )


def customer_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each customer extract's text columns against their declared lengths, to catch drift early."""
    return profile_text_columns(
        Extracts(spark, source_dir).read("customer_extracts"), CUSTOMER
    )
