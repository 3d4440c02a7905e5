"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from starload.plans.model import CUSTOMER_DIM
from starload.plans.operations import warehouse_check
from starload.sources.extracts import Extracts
from starload.sources.stored import StoredTable
from starload.streaming import customers
from starload.streaming.customers import stream_customer_scd2
from starload.streaming.feeds import run_stream
from starload.streaming.sales import (
    stream_daily_sales,
    stream_purchase_sessions,
    stream_sales_fact,
)
from starload.streaming.staging import stream_landed_to_stage
from tests.awkward_store import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    fail_before_commit,
    write_source,
)


@pytest.mark.parametrize(
    ("job", "streamed", "stopped_table"),
    [
        (stream_landed_to_stage, ["landed_records"], "invoice"),
        (stream_customer_scd2, ["customer_extracts"], "streamed_customer_dim"),
        (stream_sales_fact, ["invoices", "invoice_lines"], "sales_fact"),
        (stream_daily_sales, ["invoices"], "daily_sales"),
        (stream_purchase_sessions, ["invoices"], "purchase_sessions"),
    ],
)
def test_stream_handles_out_of_order_data_and_restart(
    spark, tmp_path, monkeypatch, job, streamed, stopped_table
):
    tables = generate_edge_case_tables(seed=2)
    target = str(tmp_path / "target")
    source = write_source(
        tmp_path / "source", **{name: tables[name] for name in tables.keys() - streamed}
    )
    for batch_index in range(3):
        write_source(
            tmp_path / "source",
            **{name: tables[name][batch_index::3] for name in streamed},
        )
        if batch_index == 1:
            fail_before_commit(monkeypatch, stopped_table)
            with pytest.raises(StreamingQueryException, match="SimulatedStop"):
                job(spark, source, target)
        else:
            assert_matches_sql(job, job(spark, source, target), source)

    without_checkpoint = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(StreamingQueryException, match="CheckpointMismatchError"):
        job(spark, source, str(without_checkpoint))


def test_pending_sale_is_loaded_when_late_customer_arrives(spark, tmp_path):
    extract_fields = {"extract_date": date(2024, 1, 1)}
    target = str(tmp_path / "target")
    source = write_source(
        tmp_path / "source",
        albums=[{"album_id": 100, "artist_id": 10}],
        artist_extracts=[{"artist_id": 10} | extract_fields],
        invoices=[
            {"invoice_id": 1, "customer_id": 7, "invoice_date": datetime(2023, 5, 1)}
        ],
        invoice_lines=[{"invoice_line_id": 5, "invoice_id": 1, "track_id": 100}],
    )
    assert stream_sales_fact(spark, source, target).isEmpty()
    write_source(
        tmp_path / "source", customer_extracts=[{"customer_id": 7} | extract_fields]
    )
    assert collect_sorted_rows(
        stream_sales_fact(spark, source, target), "invoice_line_id", "date_dim_key"
    ) == [(5, 20230501)]
    assert dict(warehouse_check(spark, target).collect())["SALES_FACT"] == 1


def test_in_order_extracts_do_not_replay_log(spark, tmp_path, monkeypatch):
    original_fn = customers._keyed_versions
    row_counts = []
    monkeypatch.setattr(
        customers,
        "_keyed_versions",
        lambda df: row_counts.append(df.count()) or original_fn(df),
    )
    for day in range(1, 5):
        rows = [
            {
                "customer_id": key,
                "city": str(day // key),
                "extract_date": date(2024, 1, day),
            }
            for key in (1, 2, 9)
        ]
        source = write_source(tmp_path / "source", customer_extracts=rows)
        versions_df = stream_customer_scd2(spark, source, str(tmp_path / "target"))
    assert row_counts == [3, 6, 6, 6]
    assert_matches_sql(stream_customer_scd2, versions_df, source)


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    for genre_id in range(3):
        source = write_source(tmp_path / "source", genres=[{"genre_id": genre_id}])
    row_counts = {}
    stream_df = Extracts(spark, source).stream("genres", batch_bytes=1)
    run_stream(
        stream_df,
        lambda batch_df, label: row_counts.update({label: batch_df.count()}),
        str(tmp_path),
        "genres",
    )
    assert row_counts == {"batch-0": 1, "batch-1": 1, "batch-2": 1}


def test_late_invoice_merges_sessions_across_year_boundary(spark, tmp_path):
    midnight = datetime(2024, 1, 1)
    session_gap = timedelta(minutes=30)

    def ingest_invoices(**event_times: datetime) -> list[tuple]:
        invoices = [
            {"invoice_id": ord(key), "customer_id": 1, "invoice_date": ts}
            for key, ts in event_times.items()
        ]
        source = write_source(tmp_path / "source", invoices=invoices)
        sessions_df = stream_purchase_sessions(spark, source, str(tmp_path / "target"))
        return collect_sorted_rows(
            sessions_df, "session_start", "session_end", "invoice_count"
        )

    assert len(ingest_invoices(a=midnight - session_gap, b=midnight + session_gap)) == 2
    just_past_gap = midnight + 2 * session_gap + timedelta(microseconds=1)
    expected = [
        (midnight - session_gap, midnight + session_gap, 3),
        (just_past_gap, just_past_gap, 1),
    ]
    assert ingest_invoices(c=midnight) == expected[:1]
    assert ingest_invoices(c=midnight, d=just_past_gap) == expected
    assert ingest_invoices(d=just_past_gap) == expected


def test_late_extracts_rebuild_history_and_preserve_surrogate_keys(spark, tmp_path):
    target = str(tmp_path / "target")
    table = StoredTable(spark, f"{target}/streamed_customer_dim", CUSTOMER_DIM.layout)

    def ingest_extracts(cities: dict[int, str]) -> list[tuple]:
        rows = [
            {"customer_id": 1, "city": city, "extract_date": date(2024, 1, day)}
            for day, city in cities.items()
        ]
        stream_customer_scd2(
            spark, write_source(tmp_path / "source", customer_extracts=rows), target
        )
        return collect_sorted_rows(
            table.read(), "eff_start_date", "city", "is_active", "customer_key"
        )

    [(*_, original_key)] = ingest_extracts({2: "x", 4: "x"})
    versions = ingest_extracts({1: "x", 3: "y"})
    expected = [(1, "x", "N"), (3, "y", "N"), (4, "x", "Y")]
    assert [
        (start.day, city, active_flag) for start, city, active_flag, _ in versions
    ] == expected
    keys = {key for *_, key in versions}
    assert len(keys) == 3 and original_key in keys
