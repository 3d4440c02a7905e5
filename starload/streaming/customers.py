"""Streaming load of the customer dimension from extract rows that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import yes_no_flag
from starload.operators.history import close_versions, mark_version_starts
from starload.operators.joins import broadcast_if_small, lookup, filter_by_batch_keys
from starload.operators.scd2 import DEFAULT_SOURCE_ID
from starload.operators.upserts import update_rows
from starload.plans.model import CUSTOMER_DIM
from starload.sources.extracts import TABLES, Extracts
from starload.sources.folders import materialize, resolve_output_folder
from starload.sources.stored import StoredTable
from starload.streaming.feeds import IngestionLog, run_stream

_CURRENT = "current"
_CUSTOMER_EXTRACT_LAYOUT = TABLES["customer_extracts"].narrowed(
    "customer_id", *CUSTOMER_DIM.attributes.values(), "extract_date"
)


def stream_customer_scd2(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 customer dimension from streamed extract rows, including late-arriving ones.

    In-order rows are merged with the current versions only. A late extract can split a version or change its
    start date, so all extracts are logged, and history is replayed only for customers with a late-arriving row.
    """
    folder = resolve_output_folder(spark, target_dir)
    ingestion_log = IngestionLog(
        spark,
        f"{folder}/arrivals/customers",
        _CUSTOMER_EXTRACT_LAYOUT,
        ("extract_date",),
        numbered="customer_key",
    )
    dim_table = StoredTable(
        spark, f"{folder}/streamed_customer_dim", CUSTOMER_DIM.layout
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_df = ingestion_log.admit(batch_df, label)
        history_df = ingestion_log.earlier(label)
        snapshots_df = _to_dimension_members(new_df)
        late_customers_df = new_df.limit(0)
        if dim_table.writes():
            late_customers_df = _find_late_arriving_customers(new_df, history_df)
            current_df = dim_table.partition(_CURRENT).withColumnRenamed(
                "eff_start_date", "extract_date"
            )
            in_order_df = lookup(
                current_df,
                broadcast_if_small(late_customers_df, late_customers_df.count()),
                "customer_id",
                "left_anti",
            )
            replayed_df = _to_dimension_members(
                filter_by_batch_keys(history_df, late_customers_df, "customer_id")
            )
            snapshots_df = snapshots_df.union(
                in_order_df.select(snapshots_df.columns)
            ).union(replayed_df)

        def select_affected_versions(versions_df: DataFrame) -> DataFrame:
            closed_df = filter_by_batch_keys(
                versions_df.filter("is_active = 'N'"), late_customers_df, "customer_id"
            )
            return dim_table.partition(_CURRENT).unionByName(closed_df)

        partition = F.coalesce(F.col("eff_end_date").cast("string"), F.lit(_CURRENT))
        update_rows(
            dim_table,
            select_affected_versions,
            lambda _: _keyed_versions(snapshots_df),
            label,
            partition,
        )

    run_stream(
        Extracts(spark, source_dir).stream("customer_extracts"),
        process_batch,
        folder,
        "customers",
        every,
    )
    return dim_table.read().select(
        "customer_id",
        "eff_start_date",
        "eff_end_date",
        "is_active",
        "city",
        "country",
        "row_hash",
    )


def _to_dimension_members(extracts_df: DataFrame) -> DataFrame:
    return CUSTOMER_DIM.members(extracts_df, "extract_date", "customer_key")


def _find_late_arriving_customers(new_df: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return customers with a new row older than a logged one. Extracts older than the whole batch are pruned."""
    min_extract_date = new_df.agg(F.min("extract_date")).first()[0]
    recent_df = earlier.filter(F.col("extract_date") > F.lit(min_extract_date))
    latest_dates_df = recent_df.groupBy("customer_id").agg(
        F.max("extract_date").alias("seen")
    )
    return materialize(
        new_df.join(latest_dates_df, "customer_id")
        .filter("extract_date < seen")
        .select("customer_id")
        .distinct()
    )


def _keyed_versions(members: DataFrame) -> DataFrame:
    """Build SCD2 versions, using the sequence number of each one's first-ingested extract as its surrogate key.

    Additional extracts can split a version but never merge two, so an existing key is never lost.
    """
    flagged_df = mark_version_starts(
        members, "customer_id", CUSTOMER_DIM.tracked, CUSTOMER_DIM.detection
    )
    version_number = F.count_if("opens").over(
        Window.partitionBy("customer_id").orderBy("extract_date")
    )
    surrogate_key = F.min("customer_key").over(
        Window.partitionBy("customer_id", "version")
    )
    version_starts_df = (
        flagged_df.withColumn("version", version_number)
        .withColumn("customer_key", surrogate_key)
        .filter("opens")
    )
    return CUSTOMER_DIM.with_hash(
        close_versions(version_starts_df, "customer_id")
    ).withColumns(
        {
            "is_active": yes_no_flag(F.isnull("eff_end_date")),
            "source_id": F.lit(DEFAULT_SOURCE_ID),
            "date_to_warehouse": F.col("eff_start_date").cast("timestamp_ntz"),
        }
    )
