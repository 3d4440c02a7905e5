"""Incremental loads after other load types, and per-run cost as history grows."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starload.operators import joins
from starload.operators.scd2 import LoadRun
from starload.plans.increments import load_increment
from starload.plans.warehouse import Warehouse
from starload.reports.sales import latest_sales
from starload.sources.extracts import Extracts
from tests.support import ask, get_parquet_mtimes, collect_sorted_rows, write_source

SALE_TIMESTAMP = datetime(2006, 1, 15)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def test_rows_processed_per_run_stay_constant_over_twenty_equal_batches(
    spark, tmp_path, monkeypatch
):
    """Missing albums, missing invoices, late invoices and late customers each affect 20% of a batch's lines."""
    invoices, lines = [], []
    for key in range(20 * 50):
        batch, scenario = divmod(key, 50)[0], key % 5
        header = {
            "invoice_id": key,
            "customer_id": batch + (scenario == 3),
            "invoice_date": SALE_TIMESTAMP,
        }
        invoices += [header | {"extract_date": day(batch + (scenario == 2))}] * (
            scenario != 1
        )
        lines.append(
            {
                "invoice_line_id": key,
                "invoice_id": key,
                "track_id": min(scenario, 1),
                "extract_date": day(batch),
            }
        )
    source_dir = write_source(
        tmp_path / "source",
        albums=[{"album_id": 1, "artist_id": 10}],
        artist_extracts=[{"artist_id": 10, "extract_date": day(0)}],
        customer_extracts=[
            {"customer_id": batch, "extract_date": day(batch)} for batch in range(21)
        ],
        invoices=invoices,
        invoice_lines=lines,
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    input_counts = []
    output_counts = []
    original_resolve = warehouse.resolve

    def count_inputs(lines_df, invoices_df, *args):
        input_counts.append(
            lines_df.select("invoice_id")
            .union(invoices_df.select("invoice_id"))
            .count()
        )
        return original_resolve(lines_df, invoices_df, *args)

    monkeypatch.setattr(warehouse, "resolve", count_inputs)
    for batch in range(20):
        load_increment(Extracts(spark, source_dir), warehouse, LoadRun(day(batch)))
        [batch_dir] = (tmp_path / "warehouse" / "sales_fact").glob(f"*_{day(batch)}_*")
        output_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in get_parquet_mtimes(batch_dir)
            )
        )
    assert len(set(input_counts[1:])) == len(set(output_counts[2:])) == 1

    write_source(tmp_path / "source", albums=[{"album_id": 0, "artist_id": 10}])
    for batch in (20, 21):
        load_increment(Extracts(spark, source_dir), warehouse, LoadRun(day(batch)))
    assert collect_sorted_rows(warehouse.sales.read(), "invoice_line_id") == [
        (key,) for key in range(1_000) if key % 5 != 1
    ]


@pytest.mark.parametrize("threshold", [0, joins.BROADCAST_ROWS])
def test_broadcast_threshold_does_not_affect_filtered_history(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", threshold)
    batch_df = spark.sql("SELECT * FROM VALUES (2L), (2L), (7L), (NULL) batch(id)")
    assert collect_sorted_rows(
        joins.filter_by_batch_keys(spark.range(10), batch_df, "id")
    ) == [(2,), (7,)]


def test_load_date_defaults_to_today(spark, awkward_store, tmp_path):
    start_date = date.today()
    latest_sales(spark, awkward_store, str(tmp_path))
    assert start_date <= Warehouse(spark, str(tmp_path)).sales.last_load <= date.today()


def test_time_dimension_persists_second_grain(spark, tmp_path):
    Warehouse(spark, str(tmp_path), time_grain="second").run_dimension_steps()
    assert (
        Warehouse(spark, str(tmp_path)).times.read().agg(F.max("second_num")).first()[0]
        == 59
    )
