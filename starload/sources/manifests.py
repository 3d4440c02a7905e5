"""Versioned manifests that list each table's current data files for external readers.

Each publish adds a numbered manifest to `<folder>/published/<name>/`, with one JSON line per table:

    {"version": 2, "table": "sales_star", "columns": [...], "schema": "...", "files": [".../*.parquet"]}

Readers use the highest version. Manifests are written atomically and reference only complete, immutable files.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload.sources.folders import glob_paths, has_glob_match, read_text, write_text


def write_manifest(
    spark: SparkSession,
    folder: str,
    name: str,
    tables: Mapping[str, tuple[StructType, Iterable[str]]],
) -> None:
    """Publish the tables' schemas and data folders in a single new manifest version. No-op if nothing has changed."""
    entries = []
    for table, (schema, folders) in tables.items():
        patterns = [
            pattern
            for pattern in map(files_in, folders)
            if has_glob_match(spark, pattern)
        ]
        entries.append(
            {
                "table": table,
                "columns": schema.names,
                "schema": schema.toDDL(),
                "files": patterns,
            }
        )
    latest = read_manifest(spark, folder, name)
    version = latest[0]["version"] if latest else 0
    if latest != [{"version": version} | entry for entry in entries]:
        lines = [
            json.dumps({"version": version + 1} | entry) + "\n" for entry in entries
        ]
        write_text(
            spark, f"{folder}/published/{name}/{version + 1:06d}.json", "".join(lines)
        )


def read_manifest(spark: SparkSession, folder: str, name: str) -> list[dict]:
    """Return the entries of the latest manifest, or an empty list if no manifest exists."""
    manifests = glob_paths(spark, f"{folder}/published/{name}/*.json")
    return [
        json.loads(line)
        for manifest in manifests[-1:]
        for line in read_text(spark, manifest).splitlines()
    ]


def read_published_tables(
    spark: SparkSession, folder: str, name: str
) -> dict[str, DataFrame]:
    """Read the published tables as an external reader would, using the files and schemas in the latest manifest."""
    entries = read_manifest(spark, folder, name)
    return {
        entry["table"]: spark.read.schema(entry["schema"]).parquet(
            *_get_entry_folders(entry)
        )
        for entry in entries
    }


def register_views(spark: SparkSession, folder: str, name: str, database: str) -> None:
    """Create or replace a view for each published table in the given database of the session catalog."""
    for entry in read_manifest(spark, folder, name):
        schema = StructType.fromDDL(entry["schema"])
        scans = [
            f"SELECT {', '.join(schema.names)} FROM parquet.`{path}`"
            for path in _get_entry_folders(entry)
        ]
        null_cols = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        query = " UNION ALL ".join(scans) or f"SELECT {null_cols} WHERE false"
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{entry['table']}` AS {query}")


def get_published_file_patterns(spark: SparkSession, folder: str) -> set[str]:
    """Return the file patterns referenced by the latest version of each manifest under `folder`."""
    names = [
        path.rpartition("/")[2] for path in glob_paths(spark, f"{folder}/published/*")
    ]
    return {
        pattern
        for name in names
        for entry in read_manifest(spark, folder, name)
        for pattern in entry["files"]
    }


def files_in(folder: str) -> str:
    """Return the glob pattern that manifests use for a folder's Parquet files."""
    return f"{folder}/*.parquet"


def _get_entry_folders(entry: Mapping) -> list[str]:
    return [pattern.rpartition("/")[0] for pattern in entry["files"]]
