"""Type 2 slowly changing dimensions (SCD2): merge a snapshot into the current versions.

A version is valid from `eff_start_date` (inclusive) to `eff_end_date` (exclusive).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import (
    any_of,
    is_distinct_from,
    first_matching_label,
    yes_no_flag,
)
from starload.functions.dates import timestamp_ntz_literal
from starload.functions.text import row_hash
from starload.operators.keys import generate_surrogate_key
from starload.sources.layouts import BIGINT, DATE, TEXT, TIMESTAMP, Layout

DEFAULT_SOURCE_ID = "STORE_DB"

_RUN_METADATA_SCHEMA = "struct<fresh_key: bigint, load_date: date, source_id: string, load_time: timestamp_ntz>"


@dataclass(frozen=True)
class LoadRun:
    """Audit metadata for the rows written by one load. `load_time` defaults to midnight on `load_date`.

    With `gapless_keys`, new surrogate keys are consecutive, which requires sorting the new rows.
    """

    load_date: date
    source_id: str = DEFAULT_SOURCE_ID
    load_time: datetime | None = None
    gapless_keys: bool = False

    @classmethod
    def on(
        cls,
        load_date: date | None,
        source_id: str = DEFAULT_SOURCE_ID,
        gapless_keys: bool = False,
    ) -> "LoadRun":
        """Create a run for `load_date`, or for today if it is None."""
        return cls(load_date or date.today(), source_id, gapless_keys=gapless_keys)

    @property
    def label(self) -> str:
        return self.load_date.isoformat()

    @property
    def timestamp(self) -> Column:
        return timestamp_ntz_literal(self.load_time or self.load_date)


class ChangeDetection(Enum):
    """Strategy for detecting changes in the tracked columns."""

    HASH = "one hash of all tracked columns, to which null and empty text look alike"
    COMPARE = "column by column, where a null on either side is no change"
    NULL_SAFE = "column by column, where null differs from every value"


@dataclass(frozen=True)
class Dimension:
    """An SCD2 dimension that uses its source table's id as the business key.

    `attributes` maps each dimension column to its source column; a change in a `tracked` column creates
    a new version. `overwritten` attributes are updated in place (type 1), retaining their first value and
    an update count. `closes_absent` treats snapshots as complete and closes the versions of missing
    members. `infers_members` allows inferred members (placeholders) for early-arriving facts.
    """

    name: str
    source: Layout
    surrogate_key: str
    current_flag: str
    attributes: Mapping[str, str]
    tracked: tuple[str, ...]
    detection: ChangeDetection
    overwritten: tuple[str, ...] = ()
    closes_absent: bool = False
    infers_members: bool = False

    @property
    def business_key(self) -> str:
        return self.source.key

    @property
    def value_columns(self) -> list[str]:
        """The columns populated from the snapshot when a version is created."""
        return (
            [*self.attributes, "row_hash"]
            if self.detection is ChangeDetection.HASH
            else [*self.attributes]
        )

    @property
    def layout(self) -> Layout:
        types = {
            name: self.source.types[source_col]
            for name, source_col in self.attributes.items()
        }
        columns = {
            self.surrogate_key: BIGINT,
            self.business_key: self.source.types[self.business_key],
        }
        columns |= {name: types.get(name, TEXT) for name in self.value_columns}
        columns |= {
            self.current_flag: TEXT,
            "eff_start_date": DATE,
            "eff_end_date": DATE,
        }
        columns |= {"source_id": TEXT, "date_to_warehouse": TIMESTAMP}
        if self.overwritten:
            columns |= {f"first_{name}": types[name] for name in self.overwritten} | {
                "overwrite_count": BIGINT
            }
        if self.closes_absent:
            columns |= {"end_reason": TEXT}
        if self.infers_members:
            columns |= {"is_inferred": TEXT, "inferred_on": DATE, "resolved_on": DATE}
        return Layout(self.name, columns, not_null=(self.surrogate_key,))

    def members(self, source_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the business key, attributes and `extra_cols`, renaming attributes to their dimension names."""
        selected = source_df.select(
            self.business_key, *self.attributes.values(), *extra_cols
        )
        return selected.toDF(self.business_key, *self.attributes, *extra_cols)

    def with_hash(self, members: DataFrame) -> DataFrame:
        """Add `row_hash` if the dimension uses hash-based change detection."""
        if self.detection is not ChangeDetection.HASH:
            return members
        return members.withColumn("row_hash", row_hash(self.tracked))


class SnapshotMerger:
    """Merges snapshots into one dimension. Reuse an instance across loads, as its expressions are slow to build."""

    def __init__(self, dimension: Dimension):
        self.dimension = dimension
        self._action = _action(dimension)
        updates = _column_updates(dimension)
        self._columns = [
            update.otherwise(F.col(f"old.{name}")).alias(name)
            for name, update in updates.items()
        ]

    def merge(
        self,
        current: DataFrame,
        snapshot: DataFrame,
        run: LoadRun,
        last_key: int,
        *,
        reopen: bool = True,
        needed_keys: DataFrame | None = None,
        one_per_key: bool = False,
    ) -> DataFrame:
        """Merge a source snapshot into the current versions using a single join.

        Returns the existing versions after the merge, plus any new ones. `action` is 'inserted',
        'inferred' or 'reopened' for new versions, and 'expired', 'deleted', 'resolved', 'overwritten',
        'unchanged' or 'absent' for existing ones. If `reopen` is False, changed members are expired
        without a replacement. Unknown keys in `needed_keys` are added as inferred members.
        Set `one_per_key` to skip deduplication and conflict checks when snapshot keys are known to be unique.
        """
        dimension = self.dimension
        key = self.dimension.business_key
        members = (
            dimension.members(snapshot)
            if one_per_key
            else deduplicate_snapshot(snapshot, dimension)
        )
        incoming = dimension.with_hash(members).withColumn("in_snapshot", F.lit(True))
        joined = current.alias("old").join(incoming.alias("new"), key, "full")
        if needed_keys is not None:
            if not dimension.infers_members:
                raise ValueError(f"{dimension.name} has no room for placeholders")
            joined = joined.join(
                needed_keys.select(key).dropna().distinct(), key, "full"
            )

        classified = joined.withColumn("action", self._action)
        if reopen:
            expire_and_reopen = F.when(
                F.col("action") == "expired", F.lit(["expired", "reopened"])
            )
            classified = classified.withColumn(
                "action", F.explode(expire_and_reopen.otherwise(F.array("action")))
            )

        metadata = F.struct(
            generate_surrogate_key(last_key),
            F.lit(run.load_date),
            F.lit(run.source_id),
            run.timestamp,
        )
        return classified.withColumn("run", metadata.cast(_RUN_METADATA_SCHEMA)).select(
            key, *self._columns, "action"
        )


def deduplicate_snapshot(snapshot: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate a snapshot by business key. Fail on null keys or conflicting rows, which would corrupt history."""
    key = F.col(dimension.business_key)
    values = F.struct(*dimension.attributes)
    min_max = (
        dimension.members(snapshot)
        .groupBy(key)
        .agg(F.min(values).alias("low"), F.max(values).alias("high"))
    )
    message = F.format_string(
        f"the snapshot for {dimension.name} has a null or conflicting key: %s", key
    )
    validated = F.when(
        key.isNull() | is_distinct_from("low", "high"), F.raise_error(message)
    ).otherwise(F.col("low"))
    return min_max.select(key, validated.alias("member")).select(key, "member.*")


def _has_changed(dimension: Dimension) -> Column:
    compare_cols = (
        ["row_hash"]
        if dimension.detection is ChangeDetection.HASH
        else dimension.tracked
    )
    if dimension.detection is ChangeDetection.NULL_SAFE:
        return any_of(
            is_distinct_from(f"old.{name}", f"new.{name}") for name in compare_cols
        )
    return any_of(F.col(f"old.{name}") != F.col(f"new.{name}") for name in compare_cols)


def _action(dimension: Dimension) -> Column:
    is_new = F.isnull(dimension.surrogate_key)
    is_absent = F.isnull("in_snapshot")
    return first_matching_label(
        {
            "inferred": is_new & is_absent,
            "inserted": is_new,
            "deleted" if dimension.closes_absent else "absent": is_absent,
            "resolved": (
                F.col("is_inferred") == "Y"
                if dimension.infers_members
                else F.lit(False)
            ),
            "expired": _has_changed(dimension),
            "overwritten": any_of(
                is_distinct_from(f"old.{name}", f"new.{name}")
                for name in dimension.overwritten
            ),
            "unchanged": F.lit(True),
        }
    )


def _column_updates(dimension: Dimension) -> dict[str, Column]:
    """Build a CASE WHEN expression per column, giving its new value for each action that updates it."""
    action = F.col("action")
    load_date = F.col("run.load_date")
    opens_version = action.isin("inserted", "inferred", "reopened")
    closes_version = action.isin("expired", "deleted")
    uses_new_values = opens_version | (action == "resolved")

    updates = {dimension.surrogate_key: F.when(opens_version, F.col("run.fresh_key"))}
    updates |= {
        name: F.when(uses_new_values, F.col(f"new.{name}"))
        for name in dimension.value_columns
    }
    updates |= {
        dimension.current_flag: F.when(opens_version, "Y").when(closes_version, "N"),
        "eff_start_date": F.when(opens_version, load_date),
        "eff_end_date": F.when(closes_version, load_date),
        "source_id": F.when(opens_version, F.col("run.source_id")),
        "date_to_warehouse": F.when(opens_version, F.col("run.load_time")),
    }
    for name in dimension.overwritten:
        updates[f"first_{name}"] = updates[name]
        updates[name] = updates[name].when(
            action == "overwritten", F.col(f"new.{name}")
        )
    if dimension.overwritten:
        updates["overwrite_count"] = F.when(opens_version, 0).when(
            action == "overwritten", F.col("overwrite_count") + 1
        )
    if dimension.closes_absent:
        updates["end_reason"] = F.when(action == "expired", "changed").when(
            action == "deleted", "deleted"
        )
    if dimension.infers_members:
        updates["is_inferred"] = F.when(
            uses_new_values, yes_no_flag(action == "inferred")
        )
        updates["inferred_on"] = F.when(action == "inferred", load_date).when(
            opens_version, None
        )
        updates["resolved_on"] = F.when(action == "resolved", load_date).when(
            opens_version, None
        )
    return updates
