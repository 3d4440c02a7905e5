"""End-to-end tests for warehouse loads: fact eligibility, failure recovery, reruns and incremental extracts."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pytest

from starload.jobs import JOBS
from starload.operators.dimensions import StaleLoadError
from starload.operators.scd2 import LoadRun
from starload.plans.facts import rekey_as_of_sale, sales_fact_append
from starload.plans.increments import (
    get_pending_runs,
    find_open_sales,
    load_increment,
    load_new_sales,
)
from starload.plans.warehouse import Warehouse
from starload.sources.extracts import Extracts
from tests.awkward_store import LOAD_DATES, generate_edge_case_tables
from tests.support import (
    SimulatedStop,
    assert_matches_sql,
    get_parquet_mtimes,
    collect_sorted_rows,
    fail_before_commit,
    write_source,
)

FIRST, SECOND = date(2024, 1, 1), date(2025, 1, 1)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> Extracts:
    """Build extracts where line 1 is on time, 2 has a late artist, 3 a late invoice, 4 is late and 5-8 never load."""
    sold_at = datetime(2006, 1, 15, 23, 59, 59)
    invoices = [
        (1, 1, sold_at, FIRST),
        (2, 1, sold_at, SECOND),
        (3, 1, datetime(1999, 12, 31), FIRST),
    ]
    invoices += [(4, 7, sold_at, FIRST), (5, 1, None, FIRST)]
    lines = [
        (1, 100, FIRST),
        (1, 200, FIRST),
        (2, 100, FIRST),
        (1, 100, SECOND),
        (1, 999, FIRST),
    ]
    lines += [(invoice_id, 100, FIRST) for invoice_id in (3, 4, 5)]
    source_path = write_source(
        tmp_path_factory.mktemp("source"),
        albums=[{"album_id": 100, "artist_id": 10}, {"album_id": 200, "artist_id": 20}],
        artist_extracts=[
            {"artist_id": key, "extract_date": day}
            for key, day in [(10, FIRST), (10, SECOND), (20, SECOND)]
        ],
        customer_extracts=[
            {"customer_id": 1, "city": str(day), "extract_date": day}
            for day in (FIRST, SECOND)
        ],
        invoices=[
            {
                "invoice_id": key,
                "customer_id": customer_id,
                "invoice_date": ts,
                "total": Decimal(3),
                "extract_date": day,
            }
            for key, customer_id, ts, day in invoices
        ],
        invoice_lines=[
            {
                "invoice_line_id": key,
                "invoice_id": invoice_id,
                "track_id": track_id,
                "extract_date": day,
            }
            for key, (invoice_id, track_id, day) in enumerate(lines, start=1)
        ],
    )
    return Extracts(spark, source_path)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def collect_warehouse_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {name: collect_sorted_rows(df) for name, df in warehouse.tables().items()}


@pytest.mark.parametrize("stopped_table", ["customer_dim", "sales_fact"])
def test_failed_load_resumes_and_rerun_is_idempotent(
    spark, source, tmp_path, monkeypatch, stopped_table
):
    def run_load(load_date: date) -> Warehouse:
        reopened_warehouse = Warehouse(spark, str(tmp_path))
        load_increment(source, reopened_warehouse, LoadRun(load_date))
        return reopened_warehouse

    warehouse = run_load(FIRST)
    assert collect_sorted_rows(warehouse.sales.waiting(), "invoice_line_id") == [
        (2,),
        (3,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    fail_before_commit(monkeypatch, stopped_table)
    with pytest.raises(SimulatedStop):
        run_load(SECOND)
    tables_at_failure = collect_warehouse_tables(warehouse)
    assert get_pending_runs(source, warehouse) == [LoadRun(SECOND)]

    final_tables = collect_warehouse_tables(run_load(SECOND))
    mtimes = get_parquet_mtimes(tmp_path)
    assert all(
        set(tables_at_failure[name]) <= set(final_tables[name])
        for name in ("ARTIST_DIM", "SALES_FACT")
    )
    facts_df = (
        warehouse.describe(warehouse.sales.read())
        .orderBy("sales_key")
        .select("invoice_line_id", "customer_start")
    )
    assert tuple(facts_df.first()) == (1, FIRST)
    assert collect_sorted_rows(facts_df) == [
        (1, FIRST),
        (2, SECOND),
        (3, SECOND),
        (4, SECOND),
    ]
    run_load(SECOND).verify()
    assert get_parquet_mtimes(tmp_path) == mtimes
    with pytest.raises(StaleLoadError):
        run_load(FIRST)


def test_invoice_line_is_deferred_until_its_album_arrives(spark, tmp_path):
    tables = {
        "artist_extracts": {"artist_id": 10},
        "customer_extracts": {"customer_id": 1},
        "invoices": {
            "invoice_id": 1,
            "customer_id": 1,
            "invoice_date": datetime(2006, 1, 15),
        },
        "invoice_lines": {"invoice_line_id": 5, "invoice_id": 1, "track_id": 100},
    }
    source_path = write_source(
        tmp_path,
        **{name: [row | {"extract_date": FIRST}] for name, row in tables.items()}
    )
    source = Extracts(spark, source_path)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_increment(source, warehouse, LoadRun(FIRST))
    assert find_open_sales(source, warehouse, LoadRun(SECOND)).invoices.isEmpty()

    write_source(tmp_path, albums=[{"album_id": 100, "artist_id": 10}])
    load_increment(source, warehouse, LoadRun(SECOND))
    assert collect_sorted_rows(warehouse.sales.read(), "invoice_line_id") == [(5,)]


def test_facts_cannot_be_loaded_before_dimensions(source, warehouse):
    with pytest.raises(ValueError, match="dimensions must hold"):
        load_new_sales(source, warehouse, LoadRun(FIRST))


def test_rekeying_is_atomic_and_changes_only_dimension_keys(
    source, warehouse, monkeypatch
):
    for run in get_pending_runs(source, warehouse):
        load_increment(source, warehouse, run)
    original_df = warehouse.sales.read()
    fail_before_commit(monkeypatch, "sales_fact")
    with pytest.raises(SimulatedStop):
        rekey_as_of_sale(warehouse)
    assert collect_sorted_rows(warehouse.sales.read()) == collect_sorted_rows(
        original_df
    )

    rekey_as_of_sale(warehouse)
    assert collect_sorted_rows(
        warehouse.sales.read().drop("customer_key")
    ) == collect_sorted_rows(original_df.drop("customer_key"))
    assert (
        collect_sorted_rows(
            warehouse.describe(warehouse.sales.read()), "customer_start"
        )
        == [(FIRST,)] * 4
    )


def test_surrogate_keys_are_unique_across_tasks_and_increase_across_loads(
    spark, small_store, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    facts_df = sales_fact_append(spark, small_store, warehouse.folder)
    keys = [key for _, key in collect_sorted_rows(facts_df, "load_date", "sales_key")]
    assert all(
        previous_key < next_key for previous_key, next_key in pairwise([0, *keys])
    )
    warehouse.verify()


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_repeated_loads",
        "inferred_dimension_members",
        "artist_dim_null_safe",
        "customer_dim_with_deletes",
        "customer_dim_rep_overwrite",
        "customer_latest_upsert",
        "artist_month_summary_upsert",
    ],
)
def test_job_loads_new_extracts_and_rerun_is_idempotent(spark, tmp_path, name):
    job = JOBS[name]
    source = tmp_path / "source"
    target = tmp_path / "target"
    batches = [defaultdict(list), defaultdict(list)]
    for table, rows in generate_edge_case_tables(seed=1).items():
        for row in rows:
            batches[row.get("extract_date", date.min) > LOAD_DATES[1]][table].append(
                row
            )
    for batch in batches:
        job(spark, write_source(source, **batch), str(target))

    mtimes = get_parquet_mtimes(target)
    assert_matches_sql(job, job(spark, str(source), str(target)), str(source))
    assert get_parquet_mtimes(target) == mtimes
