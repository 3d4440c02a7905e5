"""Tests for warehouse operations: scheduled loads, integrity checks, SQL queries, repair and retention."""

import json
import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest

from starload.operators.calendar import Calendar
from starload.operators.scd2 import LoadRun
from starload.plans import operations
from starload.plans.facts import invoice_fact, sales_fact_append
from starload.plans.warehouse import IntegrityError, Warehouse
from starload.reports.sales import aggregate_sales_by, sales_star
from starload.sources.extracts import Extracts
from starload.sources.layouts import ARTIST
from tests.awkward_store import LOAD_DATES
from tests.support import (
    SimulatedStop,
    ask,
    get_parquet_mtimes,
    in_order,
    collect_sorted_rows,
    fail_before_commit,
)


@pytest.fixture(scope="module")
def loaded(spark, awkward_store, tmp_path_factory) -> str:
    """Return the path of a warehouse built by two incremental loads, each covering two extracts."""
    warehouse_path = str(tmp_path_factory.mktemp("warehouse"))
    for load_date in (LOAD_DATES[1], LOAD_DATES[3]):
        operations.warehouse_increment(spark, awkward_store, warehouse_path, load_date)
    return warehouse_path


@pytest.fixture
def own_copy(loaded, tmp_path) -> str:
    return str(shutil.copytree(loaded, tmp_path / "warehouse"))


def test_star_schema_query_returns_all_sales(spark, awkward_store, loaded):
    query = """SELECT invoice_line_id, FULL_DATE, a.artist_id, c.customer_id
               FROM SALES_FACT JOIN date_dim ON date_key = date_dim_key
               JOIN artist_dim a USING (artist_key) JOIN customer_dim c USING (customer_key)"""
    expected = ask(
        awkward_store,
        "SELECT invoice_line_id, invoice_day, artist_id, customer_id FROM sales",
    )
    assert (
        collect_sorted_rows(operations.warehouse_sql(spark, loaded, query)) == expected
    )


def test_load_history_reconciles_with_table_row_counts(spark, loaded):
    history_df = operations.warehouse_history(spark, loaded)
    assert set(collect_sorted_rows(history_df, "load_date")) == {
        (LOAD_DATES[1],),
        (LOAD_DATES[3],),
    }
    totals = collect_sorted_rows(history_df.groupBy("table_name").sum("rows_added"))
    assert set(totals) < set(
        collect_sorted_rows(operations.warehouse_check(spark, loaded))
    )


def test_check_detects_dimension_member_without_current_version(spark, own_copy):
    artist_dim = Warehouse(spark, own_copy).artists
    updates = [
        (
            artist_dim.current().dropna(subset="artist_name").first().artist_id,
            "another name",
        )
    ]
    artist_dim.merge(
        spark.createDataFrame(updates, ARTIST.schema),
        LoadRun(date(2025, 1, 1)),
        reopen=False,
    )
    with pytest.raises(IntegrityError, match="'current_count': 0"):
        operations.warehouse_check(spark, own_copy)


def test_check_raises_when_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        operations.warehouse_check(spark, str(tmp_path))


def test_removing_unused_folders_preserves_table_data(spark, loaded, tmp_path):
    unused_paths = {
        Path(urlparse(uri).path)
        for (uri,) in collect_sorted_rows(
            operations.warehouse_unused_folders(spark, loaded)
        )
    }
    assert unused_paths

    def ignore_unused(parent: str, names: list[str]) -> list[str]:
        return [name for name in names if Path(parent, name) in unused_paths]

    vacuumed_tables = Warehouse(
        spark, str(shutil.copytree(loaded, tmp_path / "trimmed", ignore=ignore_unused))
    ).tables()
    for name, df in Warehouse(spark, loaded).tables().items():
        assert collect_sorted_rows(vacuumed_tables[name]) == collect_sorted_rows(df)


def test_deduplication_keeps_first_fact_per_invoice_line(
    spark, awkward_store, tmp_path
):
    sales_fact_append(spark, awkward_store, str(tmp_path))
    sales = Warehouse(spark, str(tmp_path)).sales
    facts_with_duplicates = sales.read().orderBy("sales_key", ascending=False).collect()
    first_fact_by_line = {fact.invoice_line_id: fact for fact in facts_with_duplicates}
    assert len(first_fact_by_line) < len(facts_with_duplicates)

    with pytest.raises(IntegrityError, match="has 2 facts"):
        operations.warehouse_check(spark, str(tmp_path))
    operations.warehouse_drop_repeated_facts(spark, str(tmp_path))
    assert sorted(sales.read().collect()) == sorted(first_fact_by_line.values())
    operations.warehouse_check(spark, str(tmp_path))
    mtimes = get_parquet_mtimes(tmp_path)
    operations.warehouse_drop_repeated_facts(spark, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes


def test_later_jobs_reuse_configured_calendar_and_time_grain(
    spark, awkward_store, tmp_path
):
    leap_year = Calendar(date(2024, 1, 1), 366)
    Warehouse(spark, str(tmp_path), leap_year, "second").run_dimension_steps()
    sql = """SELECT invoice_id, strftime(invoice_date, '%H:%M:%S')
             FROM dated_invoices WHERE customer_id IS NOT NULL AND year_num = 2024"""
    facts_df = invoice_fact(spark, awkward_store, str(tmp_path))
    assert collect_sorted_rows(facts_df, "invoice_id", "time_24_hr") == ask(
        awkward_store, sql
    )
    assert Warehouse(spark, str(tmp_path)).calendar == leap_year


def read_published_with_duckdb(
    warehouse_path: str | Path, name: str
) -> dict[str, list[tuple]]:
    """Read the published tables with DuckDB, using only the latest manifest to locate their files."""
    entries = map(
        json.loads,
        max(Path(warehouse_path, "published", name).glob("*.json"))
        .read_text()
        .splitlines(),
    )
    tables = {}
    for entry in entries:
        rows = (
            duckdb.read_parquet(entry["files"]).select(*entry["columns"]).fetchall()
            if entry["files"]
            else []
        )
        tables[entry["table"].upper()] = in_order(rows)
    return tables


def collect_warehouse_tables(spark, warehouse_path: str) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(df)
        for name, df in Warehouse(spark, warehouse_path).tables().items()
    }


def test_external_readers_see_each_published_row_once(spark, own_copy):
    manifests = sorted(Path(own_copy).glob("published/warehouse/*.json"))
    assert len(manifests) == 2 and read_published_with_duckdb(
        own_copy, "warehouse"
    ) == collect_warehouse_tables(spark, own_copy)
    spark.sql("CREATE DATABASE published")
    for _ in range(2):
        operations.warehouse_publish(spark, own_copy, "published")
    assert len(list(Path(own_copy).glob("published/warehouse/*.json"))) == 3
    for name, rows in read_published_with_duckdb(own_copy, "warehouse").items():
        assert collect_sorted_rows(spark.table(f"published.{name}")) == rows


def test_sales_star_rerun_does_not_duplicate_sales(spark, awkward_store, tmp_path):
    for _ in range(2):
        denormalized_df = sales_star(spark, awkward_store, str(tmp_path))
    assert read_published_with_duckdb(tmp_path, "sales_star") == {
        "SALES_STAR": collect_sorted_rows(denormalized_df)
    }
    assert collect_sorted_rows(denormalized_df, "invoice_line_id") == ask(
        awkward_store, "SELECT invoice_line_id FROM sales"
    )


def test_compaction_preserves_facts_and_enables_partition_pruning(
    spark, awkward_store, own_copy, monkeypatch
):
    sales = Warehouse(spark, own_copy).sales
    original_rows = collect_sorted_rows(sales.read())
    fail_before_commit(monkeypatch, "sales_fact")
    with pytest.raises(SimulatedStop):
        sales.compact()
    assert collect_sorted_rows(sales.read()) == original_rows

    operations.warehouse_compact(spark, own_copy)
    [(last_sale_date,)] = ask(awkward_store, "SELECT max(invoice_day) FROM sales")
    month_df = sales.sold_between(last_sale_date.replace(day=1), last_sale_date)
    assert {Path(file).parent.name for file in month_df.inputFiles()} == {
        f"part=month-{last_sale_date:%Y%m}"
    }
    assert 0 < month_df.count() < len(original_rows)
    operations.warehouse_increment(spark, awkward_store, own_copy, date(2030, 1, 1))
    assert collect_sorted_rows(sales.read()) == original_rows


def test_fact_table_report_matches_extract_report(spark, awkward_store, loaded):
    expected_df = aggregate_sales_by(
        Extracts(spark, awkward_store), ["date_key", "is_weekend"]
    )
    actual_df = operations.warehouse_sales_by(spark, loaded, ("date_key", "is_weekend"))
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_rollback_restores_previous_state_and_allows_reload(
    spark, awkward_store, tmp_path, monkeypatch
):
    warehouse_path = str(tmp_path)
    operations.warehouse_increment(spark, awkward_store, warehouse_path, LOAD_DATES[1])
    original_tables = collect_warehouse_tables(spark, warehouse_path)
    counts = operations.warehouse_increment(
        spark, awkward_store, warehouse_path, LOAD_DATES[3]
    ).collect()
    operations.warehouse_compact(spark, warehouse_path)

    fail_before_commit(monkeypatch, "artist_dim")
    with pytest.raises(SimulatedStop):
        operations.warehouse_undo(spark, warehouse_path, LOAD_DATES[3])
    Warehouse(spark, warehouse_path).verify()
    with pytest.raises(IntegrityError, match="unfinished"):
        operations.warehouse_publish(spark, warehouse_path)
    operations.warehouse_undo(spark, warehouse_path, LOAD_DATES[3])
    assert operations.warehouse_undo(spark, warehouse_path, LOAD_DATES[3]).isEmpty()
    assert read_published_with_duckdb(warehouse_path, "warehouse") == original_tables
    assert (
        operations.warehouse_increment(
            spark, awkward_store, warehouse_path, LOAD_DATES[3]
        ).collect()
        == counts
    )
