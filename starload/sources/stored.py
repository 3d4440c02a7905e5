"""Parquet tables with atomic commits, so an interrupted job cannot leave them empty or partially written.

Spark's overwrite mode deletes the old files before writing the new ones, and cannot read from the
table it is overwriting. Each write therefore goes to a new folder, which becomes visible only
once its commit marker exists::

    customer_dim/
        000001_2024-07-01_5f0c2a9e/part=current/
        000002_2025-01-01_b81d33c7/part=current/
        000002_2025-01-01_b81d33c7/part=closed-000002/

A table consists of the latest committed version of each partition. Files are never renamed or deleted,
so this is also safe on object stores. Concurrent writers to the same table are not supported.
"""

import logging
import re
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starload.sources.folders import glob_paths, ensure_folder, make_marker
from starload.sources.layouts import Layout, infer_layout
from starload.sources.manifests import (
    files_in,
    get_published_file_patterns,
    write_manifest,
)

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_FINISHED"
_METADATA_PREFIX = "_note."
_PARTITION_COLUMN = "part"
_PARTITION_PREFIX = f"{_PARTITION_COLUMN}="
_DEFAULT_PARTITION = "all"


class Write(NamedTuple):
    """A committed write. `label` identifies the load or batch, and `notes` holds metadata for the next write."""

    number: int
    label: str
    folder: str
    partitions: list[str]
    notes: dict[str, str]

    @classmethod
    def at(cls, folder: str, entries: list[str]) -> "Write":
        number, label, _attempt_id = folder.rpartition("/")[2].split("_")
        partitions = [
            name.removeprefix(_PARTITION_PREFIX)
            for name in entries
            if name.startswith(_PARTITION_PREFIX)
        ]
        notes = dict(
            name.removeprefix(_METADATA_PREFIX).split(".", 1)
            for name in entries
            if name.startswith(_METADATA_PREFIX)
        )
        return cls(int(number), label, folder, partitions, notes)


class StoredTable:
    """A versioned Parquet table, read and written with the schema declared by its layout."""

    def __init__(self, spark: SparkSession, location: str, layout: Layout):
        self.spark = spark
        self.location = location
        self.layout = layout
        self._seen_writes: list[Write] = []

    def writes(self) -> list[Write]:
        """Return committed writes, oldest first. Commits are immutable, so later calls only look for newer ones."""
        writes = self._seen_writes or self._find_writes("*")
        while writes and (new_writes := self._find_writes(_next_write_number(writes))):
            writes = writes + new_writes
        self._seen_writes = writes
        return writes

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(write.label == label for write in self.writes())

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        writes = self.writes()
        return writes[-1].label if writes else None

    def last_note(self, name: str) -> str | None:
        """Return the named metadata value from the latest commit, or None if it is not set."""
        writes = self.writes()
        return writes[-1].notes.get(name) if writes else None

    def next_number(self) -> str:
        """Return the next write's sequence number, zero-padded so that derived names sort chronologically."""
        return _next_write_number(self.writes())

    def partitions(self) -> dict[str, str]:
        """Map each partition name to the path of its latest committed version."""
        return {
            name: f"{write.folder}/{_PARTITION_PREFIX}{name}"
            for write in self.writes()
            for name in write.partitions
        }

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted partition folders, which a retention job can delete between loads."""
        active_paths = set(self.partitions().values())
        partition_paths = glob_paths(
            self.spark, f"{self.location}/*/{_PARTITION_PREFIX}*"
        )
        return [path for path in partition_paths if path not in active_paths]

    def read(
        self, partition_filter: Callable[[str], bool] = lambda name: True
    ) -> DataFrame:
        """Read the partitions whose names match the filter. A table with no commits reads as empty."""
        folders = [
            folder
            for name, folder in self.partitions().items()
            if partition_filter(name)
        ]
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<{self.layout.schema.simpleString()}>)) LIMIT 0"
            )
        return self.spark.read.schema(self.layout.schema).parquet(*folders)

    def partition(self, *names: str) -> DataFrame:
        """Read the named partitions."""
        return self.read(lambda name: name in names)

    def replace(self, df: DataFrame, label: str = _DEFAULT_PARTITION) -> None:
        """Overwrite the entire table with `df`."""
        self.replace_partitions(
            df, label, _DEFAULT_PARTITION, emptied=self.partitions()
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df` as a partition named `label`, unless that batch is already committed."""
        if not self.holds(label):
            self.replace_partitions(df, label, label)

    def replace_partitions(
        self,
        df: DataFrame,
        label: str,
        partition: Column | str,
        emptied: Iterable[str] = (),
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically overwrite the target partitions, leaving the files of all others untouched.

        `partition` is either a single name for all rows or an expression giving each row's partition name.
        Partitions listed in `emptied` are overwritten even if they receive no rows.
        """
        if not re.fullmatch(r"[A-Za-z0-9.-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, points and hyphens: {label!r}"
            )
        folder = f"{self.location}/{self.next_number()}_{label}_{uuid4().hex[:8]}"
        start_time = time.monotonic()
        if isinstance(partition, str):
            self.layout.conform(df).write.parquet(
                f"{folder}/{_PARTITION_PREFIX}{partition}"
            )
        else:
            output_df = self.layout.conform(df).withColumn(_PARTITION_COLUMN, partition)
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        for name in emptied:
            ensure_folder(self.spark, f"{folder}/{_PARTITION_PREFIX}{name}")
        for name, value in (notes or {}).items():
            ensure_folder(self.spark, f"{folder}/{_METADATA_PREFIX}{name}.{value}")
        make_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")
        logger.info("stored %s in %.1f s", folder, time.monotonic() - start_time)

    def _find_writes(self, number_pattern: str) -> list[Write]:
        entries_by_folder = defaultdict(list)
        for path in glob_paths(
            self.spark,
            f"{self.location}/{number_pattern}_*/{{{_COMMIT_MARKER},{_METADATA_PREFIX}*,{_PARTITION_PREFIX}*}}",
        ):
            folder, _, name = path.rpartition("/")
            entries_by_folder[folder].append(name)
        return sorted(
            Write.at(folder, names)
            for folder, names in entries_by_folder.items()
            if _COMMIT_MARKER in names
        )


def _next_write_number(writes: list[Write]) -> str:
    return f"{writes[-1].number + 1 if writes else 1:06d}"


def find_unused_folders(spark: SparkSession, folder: str) -> list[str]:
    """List unused partition folders of tables up to two levels below `folder`, excluding any still in a manifest."""
    markers = [
        marker
        for table_glob in ("*", "*/*")
        for marker in glob_paths(spark, f"{folder}/{table_glob}/*/{_COMMIT_MARKER}")
    ]
    locations = sorted({marker.rsplit("/", 2)[0] for marker in markers})
    tables = [
        StoredTable(spark, location, Layout("unread", {})) for location in locations
    ]
    published_patterns = get_published_file_patterns(spark, folder)
    return [
        path
        for table in tables
        for path in table.unused_folders()
        if files_in(path) not in published_patterns
    ]


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the named table in `folder` with `df`, write its manifest, and read the table back."""
    table = StoredTable(df.sparkSession, f"{folder}/{name}", infer_layout(name, df))
    table.replace(df)
    write_manifest(
        table.spark,
        folder,
        name,
        {name: (table.layout.schema, table.partitions().values())},
    )
    return table.read()
