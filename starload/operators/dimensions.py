"""A persisted SCD Type 2 dimension, loaded one snapshot at a time."""

import re
from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName
from starload.operators.groups import hot_keys_for_join, skew_aware_lookup
from starload.operators.history import dimension_history, lookup_as_of, number_versions
from starload.operators.joins import JoinType, lookup
from starload.operators.keys import (
    KeyHighWaterMark,
    close_key_gaps,
    generate_surrogate_key,
)
from starload.operators.scd2 import (
    DEFAULT_SOURCE_ID,
    Dimension,
    LoadRun,
    SnapshotMerger,
)
from starload.sources.extracts import filter_by_extract_date, get_latest_extract_date
from starload.sources.layouts import TEXT
from starload.sources.stored import StoredTable

_CURRENT_PARTITION = "current"


class StaleLoadError(ValueError):
    """Raised when a load is dated earlier than one that is already stored."""


def list_load_dates(table: StoredTable) -> list[date]:
    """Return the load dates in a table's write labels, oldest first. A rollback to a date discards all later ones."""
    load_dates = []
    for write in table.writes():
        if re.fullmatch(r"\d{4}-\d\d-\d\d", write.label):
            load_date = date.fromisoformat(write.label)
            while load_dates and load_dates[-1] >= load_date:
                load_dates.pop()
            load_dates.append(load_date)
    return [load_date for load_date in load_dates if load_date > date.min]


def last_load(table: StoredTable) -> date | None:
    """Return the date of a table's latest completed load, or None if there is none."""
    return max(list_load_dates(table), default=None)


def plan_load_rollback(
    table: StoredTable, load_date: date
) -> tuple[set[str], str | None]:
    """Return the partitions written since a load began and the write label that rolls it back.

    Returns an empty set and None unless it is the latest load.
    """
    *_, previous, latest = [date.min, date.min, *list_load_dates(table)]
    if latest != load_date:
        return set(), None
    start_index = [write.label for write in table.writes()].index(load_date.isoformat())
    return {
        name for write in table.writes()[start_index:] for name in write.partitions
    }, previous.isoformat()


def refuse_stale_load(table: StoredTable, run: LoadRun) -> None:
    """Raise `StaleLoadError` if the table already contains a later load."""
    latest = last_load(table)
    if latest is not None and run.load_date < latest:
        raise StaleLoadError(
            f"cannot load {run.load_date} into {table.layout.name}, which holds {latest}"
        )


class StoredDimension:
    """A dimension table with one partition for current versions and one per load for the versions it closed.

    A load joins and rewrites only the current versions, without reading older history.
    Current and newly closed versions are committed together in one atomic write.
    """

    def __init__(self, spark: SparkSession, folder: str, dimension: Dimension):
        self.dimension = dimension
        self.table = StoredTable(
            spark, f"{folder}/{dimension.name}", dimension.layout.extended(action=TEXT)
        )
        self._keys = KeyHighWaterMark(self.table, dimension.surrogate_key)

    @property
    def last_load(self) -> date | None:
        return last_load(self.table)

    def read(self) -> DataFrame:
        """Return all versions."""
        return self.table.read().drop("action")

    def current(self) -> DataFrame:
        """Return the current versions without scanning history."""
        return self.table.partition(_CURRENT_PARTITION).drop("action")

    def last_merge(self) -> DataFrame:
        """Return the versions that the latest load processed or opened, each with the `action` taken."""
        closed_partitions = [
            f"closed-{write.number:06d}" for write in self.table.writes()[-1:]
        ]
        return self.table.partition(_CURRENT_PARTITION, *closed_partitions)

    def with_current_key(
        self, df: DataFrame, how: JoinType = "inner", sampled: DataFrame | None = None
    ) -> DataFrame:
        """Add the current surrogate key of each row's member. Hot keys are detected from `sampled`, if given."""
        key = self.dimension.business_key
        keys = self.current().select(key, self.dimension.surrogate_key)
        return skew_aware_lookup(
            df,
            keys,
            key,
            [] if sampled is None else hot_keys_for_join(keys, sampled, key),
            how,
        )

    def with_key_as_of(
        self, df: DataFrame, as_of_date: ColumnOrName, how: JoinType = "inner"
    ) -> DataFrame:
        """Add the surrogate key of the version in effect on each row's `as_of_date`."""
        key = self.dimension.business_key
        surrogate_key = self.dimension.surrogate_key
        periods = self.read().select(
            key, surrogate_key, "eff_start_date", "eff_end_date"
        )
        joined = lookup_as_of(
            df, number_versions(periods, self.dimension), key, as_of_date, how
        )
        return joined.select(*df.columns, surrogate_key)

    def merge(
        self,
        snapshot: DataFrame,
        run: LoadRun,
        *,
        reopen: bool = True,
        needed_keys: DataFrame | None = None,
        one_per_key: bool = False,
    ) -> None:
        """Merge a snapshot as described in `SnapshotMerger.merge`. The merge is idempotent."""
        refuse_stale_load(self.table, run)
        dimension = self.dimension
        last_key = self._keys.last()
        merged = self._merger.merge(
            self.current(),
            snapshot,
            run,
            last_key,
            reopen=reopen,
            needed_keys=needed_keys,
            one_per_key=one_per_key,
        )
        if run.gapless_keys:
            merged = close_key_gaps(
                merged, dimension.surrogate_key, [dimension.business_key], last_key
            )
        self._store(merged, run.label)

    def merge_extracts(
        self,
        extracts: DataFrame,
        load_dates: Iterable[date],
        source_id: str = DEFAULT_SOURCE_ID,
    ) -> None:
        """Merge each extract that is newer than the latest stored load, oldest first."""
        latest = self.last_load
        for load_date in sorted(load_dates):
            if latest is None or load_date > latest:
                self.merge(
                    filter_by_extract_date(extracts, load_date),
                    LoadRun(load_date, source_id),
                )

    def reopen(self, snapshot: DataFrame, run: LoadRun) -> None:
        """Complete an expire-only load by opening new versions for its changed members.

        Members that already have a current version are left unchanged, so a rerun opens no new versions.
        """
        refuse_stale_load(self.table, run)
        key = self.dimension.business_key
        current = self.current()
        expired_in_load = self.read().filter(F.col("eff_end_date") == run.load_date)
        keys_to_reopen = (
            expired_in_load.select(key).distinct().join(current, key, "left_anti")
        )
        updates = lookup(snapshot.distinct(), keys_to_reopen, key, "left_semi")
        new_versions = self._merger.merge(
            current.limit(0), updates, run, self._keys.last()
        )
        unchanged = current.withColumn("action", F.lit("unchanged"))
        self._store(
            unchanged.unionByName(new_versions.withColumn("action", F.lit("reopened"))),
            run.label,
        )

    def backfill(self, extracts: DataFrame, source_id: str = DEFAULT_SOURCE_ID) -> None:
        """Backfill an empty dimension from all historical extracts in one pass. Later loads merge incrementally."""
        if self.table.writes():
            raise ValueError(
                f"{self.dimension.name} already holds keys that a backfill would reassign"
            )
        latest = get_latest_extract_date(extracts)
        if latest is not None:
            metadata_cols = {
                self.dimension.surrogate_key: generate_surrogate_key(0),
                "source_id": F.lit(source_id),
                "date_to_warehouse": F.col("eff_start_date").cast("timestamp_ntz"),
                "action": F.lit("backfilled"),
            }
            self._store(
                dimension_history(extracts, self.dimension).withColumns(metadata_cols),
                latest.isoformat(),
            )

    def undo(self, load_date: date) -> DataFrame:
        """Roll back the latest load if it is dated `load_date`.

        Returns the affected versions, with `action` set to 'removed' or 'reopened'.
        """
        dimension = self.dimension
        if dimension.overwritten or dimension.infers_members:
            raise ValueError(
                f"{dimension.name} changes versions in place, which can't be undone"
            )
        partitions, label = plan_load_rollback(self.table, load_date)
        versions = self.table.partition(*partitions)
        opened = F.col("eff_start_date") == load_date
        closed = F.col("eff_end_date") == load_date
        if label:
            reset = {
                dimension.current_flag: "Y",
                "eff_end_date": None,
                "end_reason": None,
                "action": "reopened",
            }
            reset_cols = reset.keys() & versions.columns
            restored_cols = {
                name: F.when(closed, reset[name]).otherwise(F.col(name))
                for name in reset_cols
            }
            self._store(
                versions.filter(~opened).withColumns(restored_cols), label, partitions
            )
        return versions.filter(opened | closed).withColumn(
            "action", F.when(opened, "removed").otherwise("reopened")
        )

    @cached_property
    def _merger(self) -> SnapshotMerger:
        return SnapshotMerger(self.dimension)

    def _store(
        self, versions: DataFrame, label: str, to_clear: Iterable[str] = ()
    ) -> None:
        is_current = F.col(self.dimension.current_flag) == "Y"
        partition = F.when(is_current, _CURRENT_PARTITION).otherwise(
            f"closed-{self.table.next_number()}"
        )
        self.table.replace_partitions(
            versions,
            label,
            partition,
            [_CURRENT_PARTITION, *to_clear],
            self._keys.note(),
        )
