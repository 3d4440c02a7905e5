"""Jobs that maintain the customer and artist dimensions."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import row_hash
from starload.operators.dimensions import StoredDimension, last_load
from starload.operators.history import dimension_history, number_versions
from starload.operators.scd2 import ChangeDetection, Dimension, LoadRun
from starload.operators.upserts import upsert_latest
from starload.plans.model import ARTIST_DIM, CUSTOMER_DIM
from starload.sources.extracts import Extracts, filter_by_extract_date
from starload.sources.folders import resolve_output_folder
from starload.sources.layouts import CUSTOMER, DATE
from starload.sources.stored import StoredTable


def merge_all_extracts(
    source: Extracts, table: str, dimension: Dimension, target_dir: str | None
) -> DataFrame:
    """Merge pending extracts into a stored dimension one at a time, and return all its versions."""
    stored = StoredDimension(
        source.spark, resolve_output_folder(source.spark, target_dir), dimension
    )
    stored.merge_extracts(source.read(table), source.load_dates(table))
    return stored.read()


def catch_up(stored: StoredDimension, source: Extracts, table: str) -> None:
    """Merge pending extracts into a stored dimension, or backfill it in a single pass if it is empty."""
    if stored.last_load is None:
        stored.backfill(source.read(table))
    else:
        stored.merge_extracts(source.read(table), source.load_dates(table))


def customer_dim_scd2(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 customer dimension, detecting changes with a hash of the tracked columns."""
    return merge_all_extracts(
        Extracts(spark, source_dir), "customer_extracts", CUSTOMER_DIM, target_dir
    )


def artist_dim_scd2(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 artist dimension, detecting changes by comparing names; changes to or from null are ignored."""
    return merge_all_extracts(
        Extracts(spark, source_dir), "artist_extracts", ARTIST_DIM, target_dir
    )


def artist_dim_null_safe(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild artist history with null-safe comparison, so a name changing to or from null creates a version."""
    dimension = replace(
        ARTIST_DIM, name="artist_dim_null_safe", detection=ChangeDetection.NULL_SAFE
    )
    stored = StoredDimension(spark, resolve_output_folder(spark, target_dir), dimension)
    catch_up(stored, Extracts(spark, source_dir), "artist_extracts")
    return number_versions(stored.read(), dimension).select(
        "artist_id",
        "version_no",
        "artist_name",
        "eff_start_date",
        "eff_end_date",
        "is_current",
    )


def customer_dim_with_deletes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load customer history, soft-deleting customers missing from an extract and adding a version if they reappear."""
    dimension = replace(
        CUSTOMER_DIM, name="customer_dim_with_deletes", closes_absent=True
    )
    stored = StoredDimension(spark, resolve_output_folder(spark, target_dir), dimension)
    catch_up(stored, Extracts(spark, source_dir), "customer_extracts")
    return stored.read().select(
        "customer_id",
        "eff_start_date",
        "eff_end_date",
        "end_reason",
        "is_active",
        "city",
        "country",
    )


def customer_dim_rep_overwrite(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load customer history, updating the current version's support representative in place (type 1)."""
    dimension = replace(
        CUSTOMER_DIM, name="customer_dim_rep_overwrite", overwritten=("employee_id",)
    )
    versions = merge_all_extracts(
        Extracts(spark, source_dir), "customer_extracts", dimension, target_dir
    )
    return versions.select(
        "customer_id",
        "eff_start_date",
        "eff_end_date",
        "first_employee_id",
        "employee_id",
        "overwrite_count",
    )


def customer_dim_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's current version, with attributes as of its start date, and their version count."""
    versions = dimension_history(
        Extracts(spark, source_dir).read("customer_extracts"), CUSTOMER_DIM
    )
    version_count = F.col("version_no").cast("bigint").alias("version_count")
    return versions.filter(F.isnull("eff_end_date")).select(
        "customer_id", *CUSTOMER_DIM.attributes, "eff_start_date", version_count
    )


def customer_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute SHA-256 and SHA-512 hashes of the tracked columns for each distinct customer extract row."""
    members = CUSTOMER_DIM.members(
        Extracts(spark, source_dir).read("customer_extracts"), "extract_date"
    )
    tracked_cols = CUSTOMER_DIM.tracked
    deduplicated = members.select(
        "customer_id", "extract_date", *tracked_cols
    ).distinct()
    return deduplicated.select(
        "customer_id",
        "extract_date",
        row_hash(tracked_cols).alias("row_hash"),
        row_hash(tracked_cols, bits=512).alias("row_hash_512"),
    )


def scd2_merge_step(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the last customer extract into a dimension built from the first, and return each customer's `action`.

    Only the conditional merge runs: new customers are inserted and changed ones are expired, but
    no replacement versions are created. Run `reopen_expired_customers` next to insert them.
    """
    source = Extracts(spark, source_dir)
    stored = StoredDimension(
        spark, resolve_output_folder(spark, target_dir), CUSTOMER_DIM
    )
    extracts = source.read("customer_extracts")
    load_dates = source.load_dates("customer_extracts")
    if load_dates and stored.last_load != load_dates[-1]:
        stored.merge_extracts(extracts, load_dates[:1])
        stored.merge(
            filter_by_extract_date(extracts, load_dates[-1]),
            LoadRun(load_dates[-1]),
            reopen=False,
        )
    return stored.last_merge().select(
        "customer_id",
        "action",
        "row_hash",
        "is_active",
        "eff_start_date",
        "eff_end_date",
    )


def reopen_expired_customers(
    stored: StoredDimension, snapshot: DataFrame, load_date: date
) -> DataFrame:
    """Complete a customer load that stopped after the merge step by inserting and returning replacement versions.

    Each row includes `previous_start_date`, the start date of the version it replaces.
    """
    stored.reopen(snapshot, LoadRun(load_date))
    reopened = stored.last_merge().filter(F.col("action") == "reopened")
    expired = stored.read().filter(F.col("eff_end_date") == load_date)
    previous = expired.groupBy("customer_id").agg(
        F.max("eff_start_date").alias("previous_start_date")
    )
    return reopened.select(
        "customer_id", *CUSTOMER_DIM.attributes, "eff_start_date"
    ).join(previous, "customer_id")


def customer_latest_upsert(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert each extract into a table with one row per customer, all source columns and no history."""
    source = Extracts(spark, source_dir)
    layout = CUSTOMER.extended(inserted_on=DATE, updated_on=DATE)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, target_dir)}/customer_latest", layout
    )
    extracts = source.read("customer_extracts")
    for load_date in source.load_dates("customer_extracts", after=last_load(table)):
        snapshot = (
            filter_by_extract_date(extracts, load_date)
            .select(*CUSTOMER.columns)
            .dropDuplicates(["customer_id"])
        )
        table.replace(
            upsert_latest(table.read(), snapshot, "customer_id", load_date),
            load_date.isoformat(),
        )
    return table.read()
