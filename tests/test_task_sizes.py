"""Tests that task count scales with row count and task size stays bounded, even with few shuffle partitions."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starload import session
from starload.learning import recommendations
from starload.mining import baskets
from starload.plans import facts
from starload.plans.maintenance import drop_duplicate_facts, find_duplicate_lines
from starload.plans.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_source,
)

LINES, TASK_ROWS = 2_400, 200
DAY = date(2024, 1, 1)


@pytest.fixture(scope="module")
def store(tmp_path_factory) -> str:
    """Write a source with one four-line invoice per customer. Each block of 20 invoices shares the same tracks."""
    extract_fields = {"extract_date": DAY}
    track_ids = range(LINES // 20)
    invoice_ids = range(LINES // 4)
    invoice_fields = {"invoice_date": datetime(2023, 1, 1)} | extract_fields
    return write_source(
        tmp_path_factory.mktemp("even"),
        albums=[
            {"album_id": track_id, "artist_id": track_id} for track_id in track_ids
        ],
        artist_extracts=[
            {"artist_id": track_id} | extract_fields for track_id in track_ids
        ],
        customer_extracts=[
            {"customer_id": invoice_id} | extract_fields for invoice_id in invoice_ids
        ],
        invoices=[
            {"invoice_id": invoice_id, "customer_id": invoice_id} | invoice_fields
            for invoice_id in invoice_ids
        ],
        invoice_lines=[
            {
                "invoice_line_id": line,
                "invoice_id": line // 4,
                "track_id": line // 80 * 4 + line % 4,
            }
            | extract_fields
            for line in range(LINES)
        ],
    )


@pytest.fixture
def written(monkeypatch, configure) -> list[tuple[set[str], int]]:
    """Record the columns and row count of each task's output file in a session with too few shuffle partitions."""
    file_stats = []
    original_write = DataFrameWriter.parquet

    def write_and_record_stats(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        for file in Path(path.removeprefix("file:")).rglob("part-*.parquet"):
            file_stats.append(
                (set(pq.read_schema(file).names), pq.read_metadata(file).num_rows)
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_stats)
    monkeypatch.setattr(session, "ROWS_PER_TASK", TASK_ROWS, raising=False)
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    # Read each file in its own task, regardless of the core count.
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    return file_stats


def get_written_row_counts(
    file_stats: list[tuple[set[str], int]], *columns: str
) -> list[int]:
    return [
        row_count
        for file_columns, row_count in file_stats
        if file_columns.issuperset(columns)
    ]


def test_sized_session_inherits_config_without_modifying_parent(spark, configure):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    original_conf = spark.conf.getAll
    sized_session = session.get_sized_session(spark, 1_000 * session.ROWS_PER_TASK)
    assert session.get_shuffle_partitions(sized_session) == 1_000
    assert sized_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert sized_session.conf.get("spark.sql.files.maxPartitionBytes") == str(2**20)
    assert spark.conf.getAll == original_conf
    assert session.get_sized_session(spark, session.ROWS_PER_TASK) is spark


def test_gapless_append_and_deduplication_bound_staging_writes_and_task_size(
    spark, store, written, tmp_path
):
    facts.sales_fact_append(spark, store, str(tmp_path), gapless_keys=True)
    assert sum(get_written_row_counts(written, "invoice_line_id")) == 2 * 2 * LINES
    warehouse = Warehouse(spark, str(tmp_path))
    assert list(find_duplicate_lines(warehouse).values()) == [2] * 5
    deduplicated_df = drop_duplicate_facts(warehouse)
    assert collect_sorted_rows(
        deduplicated_df, "invoice_line_id", "sales_key", "copies_removed"
    ) == [(n, n + 1, 1) for n in range(LINES)]
    assert collect_sorted_rows(warehouse.sales.read()) == collect_sorted_rows(
        deduplicated_df, *warehouse.sales.layout.columns
    )
    assert max(get_written_row_counts(written, "invoice_line_id")) < 2 * TASK_ROWS


def test_recommendations_with_hot_keys_are_independent_of_task_size(
    spark, store, written, monkeypatch
):
    monkeypatch.setattr(
        recommendations, "hot_keys", lambda _df, _key: [0, 77], raising=False
    )
    monkeypatch.setattr(recommendations, "_EVIDENCE_PER_SHARE", 25, raising=False)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2 * TASK_ROWS)
    recommendations_df = recommendations.artist_recommendations(spark, store)
    assert recommendations_df.sparkSession is spark
    assert (
        max(get_written_row_counts(written, "invoice_id", "artist_id")) < 3 * TASK_ROWS
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10**9)
    assert collect_sorted_rows(recommendations_df) == collect_sorted_rows(
        recommendations.artist_recommendations(spark, store)
    )


def test_artist_pair_counting_bounds_task_size(spark, store, written):
    assert_matches_sql(
        baskets.artist_pair_lift, baskets.artist_pair_lift(spark, store), store
    )
    assert max(get_written_row_counts(written, "basket")) < 2 * TASK_ROWS
    pairs_per_file = get_written_row_counts(written, "item_1", "basket_count")
    assert max(pairs_per_file) < sum(pairs_per_file) / 4


def test_frequent_itemset_mining_bounds_task_size(spark, store, written):
    assert_matches_sql(
        baskets.frequent_track_sets, baskets.frequent_track_sets(spark, store), store
    )
    assert max(get_written_row_counts(written, "basket")) < 3 * TASK_ROWS


def test_artist_edge_weighting_bounds_task_size(spark, store, written):
    ranks_df = baskets.artist_influence_rank(spark, store, iterations=1)
    num_artists = LINES // 20
    assert_same_rows(
        collect_sorted_rows(ranks_df),
        [(artist, 3, 1 / num_artists) for artist in range(num_artists)],
    )
    edges_per_file = get_written_row_counts(written, "neighbour", "weight")
    assert max(edges_per_file) < sum(edges_per_file) / 4


@pytest.mark.parametrize("copies", [1, 3_000])
def test_surrogate_key_assignment_bounds_task_size(spark, written, tmp_path, copies):
    lines = [
        {"invoice_line_id": line, "invoice_id": line % 7 or None, "extract_date": DAY}
        for line in range(LINES)
    ]
    source_path = write_source(tmp_path, invoice_lines=lines + lines[:1] * copies)
    assert_matches_sql(
        facts.surrogate_keys, facts.surrogate_keys(spark, source_path), source_path
    )
    assert max(get_written_row_counts(written, "sales_key")) < 2 * TASK_ROWS
