"""Test helpers for writing source data and comparing Spark results with DuckDB."""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starload import specifications
from starload.sources import stored
from starload.sources.extracts import TABLES


class SimulatedStop(RuntimeError):
    """Raised to simulate a killed job."""


def write_source(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append a Parquet file to every source table in the folder. Omitted columns are null; omitted tables get an empty file."""
    for name, layout in TABLES.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(tables.pop(name, [])), to_arrow_schema(layout.schema)
        )
        pq.write_table(
            arrow_table,
            table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return in_order(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, ignoring float values because they are subject to rounding differences."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def open_source(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def ask(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the source tables and shared SQL definitions, and return sorted rows."""
    return in_order(
        open_source(folder).sql(specifications.with_common_terms(sql)).fetchall()
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        in_order(actual), in_order(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_matches_sql(job: Callable, result_df: DataFrame, folder: str) -> None:
    """Assert that a job's output schema and rows match its SQL specification."""
    expected = open_source(folder).sql(specifications.load_fixed_columns_sql(job))
    if specifications.load_result_sql(job):
        assert result_df.columns == list(expected.columns)
    actual_types = dict(result_df.dtypes)
    for name, expected_type in zip(expected.columns, expected.types, strict=True):
        assert _normalize_type(actual_types[name]) == _normalize_type(
            expected_type
        ), f"{name} is {actual_types[name]} and should be {expected_type}"
    assert_same_rows(
        collect_sorted_rows(result_df, *expected.columns), expected.fetchall()
    )


def _normalize_type(column_type: object) -> str:
    """Normalize a type name across Spark and DuckDB, which widen integers and decimals by different rules."""
    name = re.sub(r"decimal\(\d+,", "decimal(", str(column_type).lower())
    return (
        "integer"
        if "int" in name
        else {"varchar": "string", "timestamp_ntz": "timestamp"}.get(name, name)
    )


def fail_before_commit(monkeypatch, table_name: str) -> None:
    """Make the next write to a table fail after its data files are written but before the commit marker is created."""
    original_make_marker = stored.make_marker

    def fail_once(spark, marker_path: str) -> None:
        if (
            Path(marker_path).parents[1].name == table_name
            and Path(marker_path).parents[2].name != "arrivals"
        ):
            monkeypatch.setattr(stored, "make_marker", original_make_marker)
            raise SimulatedStop(table_name)
        original_make_marker(spark, marker_path)

    monkeypatch.setattr(stored, "make_marker", fail_once)


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every Parquet part file under the folder."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*.parquet")}
