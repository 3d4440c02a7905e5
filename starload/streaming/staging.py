"""Streaming ingestion of raw CSV records from the landing zone into staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.upserts import cached
from starload.sources.extracts import Extracts
from starload.sources.folders import resolve_output_folder
from starload.sources.layouts import BIGINT, TEXT, Layout
from starload.sources.records import VALID
from starload.sources.staging import RecordStage
from starload.sources.stored import StoredTable
from starload.streaming.feeds import run_stream

_FILE_KEY_COLUMNS = ("file_name", "source_table")
_COUNT_COLUMNS = ("records_read", "records_staged", "records_quarantined")

LOAD_REPORT = Layout(
    "load_report",
    {
        **dict.fromkeys(_FILE_KEY_COLUMNS, TEXT),
        **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
        "first_bad_record_id": BIGINT,
    },
)


def stream_landed_to_stage(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming records to the six staging tables or quarantine them, and return a per-file load report."""
    folder = resolve_output_folder(spark, target_dir)
    stage = RecordStage(spark, f"{folder}/staging")
    report_table = StoredTable(spark, f"{folder}/{LOAD_REPORT.name}", LOAD_REPORT)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            stage.load(batch_df, label)
        report_table.append(_count_staging_outcomes(stage.verdicts(label)), label)

    run_stream(
        Extracts(spark, source_dir).stream("landed_records"),
        process_batch,
        folder,
        "staging",
        every,
    )
    totals = [F.sum(column).alias(column) for column in _COUNT_COLUMNS]
    return (
        report_table.read()
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(*totals, F.min("first_bad_record_id").alias("first_bad_record_id"))
    )


def _count_staging_outcomes(records_df: DataFrame) -> DataFrame:
    is_valid = F.col("verdict") == VALID
    return records_df.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.count("*").alias("records_read"),
        F.count_if(is_valid).alias("records_staged"),
        F.count_if(~is_valid).alias("records_quarantined"),
        F.min(F.when(~is_valid, F.col("record_id"))).alias("first_bad_record_id"),
    )
