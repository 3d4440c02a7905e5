"""Helpers for running streaming queries that write to stored tables."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.operators.joins import earlier_partners, filter_by_batch_keys
from starload.operators.keys import KeyHighWaterMark, generate_surrogate_key
from starload.sources.folders import (
    has_glob_match,
    make_marker,
    read_text,
    scratch_space,
)
from starload.sources.layouts import BIGINT, Layout
from starload.sources.stored import StoredTable

ApplyBatch = Callable[[DataFrame, str], None]


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match the one used to write its target tables."""


def start_stream(
    stream_df: DataFrame,
    process_batch: ApplyBatch,
    folder: str,
    name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and a label that is stable across retries.

    With a trigger interval such as "1 minute" the query keeps running; otherwise it processes available data and stops.
    Labels are scoped to one checkpoint, so a query whose checkpoint was lost, replaced or rolled
    back fails with `CheckpointMismatchError` before modifying any table.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{folder}/progress/{name}"

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(read_text(spark, f"{checkpoint_dir}/metadata"))["id"]
        _register_batch(spark, f"{folder}/feeds/{name}", query_id, batch_id)
        with scratch_space(spark):
            process_batch(batch_df, f"batch-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def run_stream(
    stream_df: DataFrame,
    process_batch: ApplyBatch,
    folder: str,
    name: str,
    trigger_interval: str | None = None,
) -> None:
    """Start a streaming query and block until it terminates."""
    start_stream(
        stream_df, process_batch, folder, name, trigger_interval
    ).awaitTermination()


def _register_batch(
    spark: SparkSession, registry_dir: str, query_id: str, batch_id: int
) -> None:
    """Write a batch start marker alongside the tables. The batch must be a retry of the latest or next in sequence."""
    has_previous, has_current, has_next = (
        has_glob_match(spark, f"{registry_dir}/{query_id}/{batch_id + offset}")
        for offset in (-1, 0, 1)
    )
    is_first = batch_id == 0 and not has_glob_match(spark, f"{registry_dir}/*/0")
    if has_next or not (has_previous or has_current or is_first):
        raise CheckpointMismatchError(
            f"batch {batch_id} of query {query_id} does not continue {registry_dir}; "
            "restore the stream's progress folder, or load into a new folder"
        )
    if not has_current:
        make_marker(spark, f"{registry_dir}/{query_id}/{batch_id}")


class IngestionLog:
    """A deduplicated log of a stream's rows, partitioned by the batch in which each first arrived.

    Rows are duplicates if they match on the layout's key and any additional `dedup_columns`.
    `numbered` names an extra column holding a unique sequence number that increases across batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout,
        dedup_columns: tuple[str, ...] = (),
        numbered: str | None = None,
    ):
        self.layout = layout
        self.identity = [layout.key, *dedup_columns]
        self.numbered = numbered
        self.table = StoredTable(
            spark,
            location,
            layout.extended(**{numbered: BIGINT}) if numbered else layout,
        )

    def admit(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Deduplicate rows within the batch and against earlier batches, then store and return the new ones."""
        if not self.table.holds(label):
            new_df = batch_df.select(*self.layout.columns).distinct()
            if self.table.writes():
                history_df = self.table.read()
                for column in self.identity[1:]:
                    history_df = history_df.filter(
                        F.col(column).between(
                            *map(
                                F.lit,
                                batch_df.agg(F.min(column), F.max(column)).first(),
                            )
                        )
                    )
                new_df = new_df.join(
                    filter_by_batch_keys(history_df, batch_df, self.layout.key),
                    self.identity,
                    "left_anti",
                )
            metadata = {}
            if self.numbered:
                high_water_mark = KeyHighWaterMark(self.table, self.numbered)
                new_df = new_df.withColumn(
                    self.numbered, generate_surrogate_key(high_water_mark.last())
                )
                metadata = high_water_mark.note()
            self.table.replace_partitions(new_df, label, label, notes=metadata)
        return self.table.partition(label)

    def partners(self, df: DataFrame, label: str) -> DataFrame:
        """Return the batch's new rows, plus enough earlier rows to cover every logged join key that `df` references."""
        new_df = self.table.partition(label)
        if self._is_first(label):
            return new_df
        return new_df.unionByName(
            earlier_partners(df, new_df, self.earlier(label), self.layout.key)
        )

    def earlier(self, label: str) -> DataFrame:
        """Return the logged rows of every batch except `label`."""
        return self.table.read(lambda name: name != label)

    def _is_first(self, label: str) -> bool:
        return self.table.writes()[0].label == label
