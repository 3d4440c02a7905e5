"""Check sketches, approximate quantiles and samples against exact results."""

from datetime import date
from math import sqrt

import pytest

from starload.plans.sampling import customer_sample_extract, is_sampled
from starload.reports.estimates import (
    approx_buyers_rollup,
    approx_heavy_tracks,
    approx_invoice_percentiles,
)
from starload.sources.extracts import TABLES
from tests.support import ask, collect_sorted_rows, write_source


def test_buyer_estimates_are_within_five_percent(spark, large_store):
    exact_counts = ask(
        large_store,
        """SELECT artist_id, year_num, count(DISTINCT customer_id) AS buyers
           FROM credited_lines JOIN dated_invoices USING (invoice_id)
           GROUP BY artist_id, ROLLUP (year_num) HAVING buyers > 0""",
    )
    estimates = collect_sorted_rows(approx_buyers_rollup(spark, large_store))
    for (*expected_group, buyer_count), (*actual_group, estimate) in zip(
        exact_counts, estimates, strict=True
    ):
        assert (
            actual_group == expected_group
            and abs(estimate - buyer_count) <= 0.05 * buyer_count
        )


@pytest.mark.parametrize("store", ["large_store", "awkward_store"])
def test_percentiles_are_observed_totals_within_rank_tolerance(spark, request, store):
    source_dir = request.getfixturevalue(store)
    sql = "SELECT billing_country, year_num, list(total) FROM dated_invoices WHERE total IS NOT NULL GROUP BY ALL"
    for (*_, totals), row in zip(
        ask(source_dir, sql),
        collect_sorted_rows(approx_invoice_percentiles(spark, source_dir)),
        strict=True,
    ):
        for quantile, estimate in zip([0.5, 0.9, 0.99], row[3:], strict=True):
            assert estimate in totals
            assert sum(total < estimate for total in totals) <= (
                quantile + 0.005
            ) * len(totals)
            assert sum(total <= estimate for total in totals) >= (
                quantile - 0.005
            ) * len(totals)


@pytest.fixture
def long_tail_store(tmp_path) -> str:
    """Write one batch with far more tracks than sketch counters, including tracks at both frequency thresholds."""
    tracks = [-1] * 30_000 + [-2] * 200 + [-3] * 99
    tracks += range(100_000 - len(tracks))
    day = date(2024, 1, 1)
    lines = [
        {"invoice_line_id": line, "track_id": track, "extract_date": day}
        for line, track in enumerate(tracks)
    ]
    return write_source(tmp_path, invoice_lines=lines)


@pytest.mark.parametrize(
    "store", ["small_store", "large_store", "awkward_store", "long_tail_store"]
)
def test_heavy_hitters_include_all_frequent_tracks_and_exclude_rare_tracks(
    spark, request, store
):
    source_dir = request.getfixturevalue(store)
    sql = """SELECT extract_date, track_id, count(*), sum(count(*)) OVER (PARTITION BY extract_date)
             FROM single_lines WHERE track_id IS NOT NULL GROUP BY extract_date, track_id"""
    exact_counts = {
        (day, track): (line_count, total)
        for day, track, line_count, total in ask(source_dir, sql)
    }
    for day, track, estimate, batch_size in collect_sorted_rows(
        approx_heavy_tracks(spark, source_dir)
    ):
        line_count, total = exact_counts.pop((day, track))
        assert (
            batch_size == total
            and 1_000 * abs(estimate - line_count) <= total <= 1_000 * line_count
        )
    assert all(500 * line_count < total for line_count, total in exact_counts.values())


def test_sampling_is_unbiased_deterministic_and_stable_as_customers_are_added(spark):
    def sample_ids(
        start: int, end: int, seed: int = 0, share: float = 0.1
    ) -> set[tuple]:
        return set(
            collect_sorted_rows(
                spark.range(start, end).filter(is_sampled("id", share, seed))
            )
        )

    samples = [sample_ids(0, 20_000), sample_ids(20_000, 40_000)]
    assert all(abs(len(sample) - 2_000) <= 1.2 * sqrt(20_000) for sample in samples)
    assert (
        sample_ids(0, 40_000)
        == samples[0] | samples[1]
        != sample_ids(0, 40_000, seed=1)
    )
    assert (len(sample_ids(0, 99, share=0)), len(sample_ids(0, 99, share=1))) == (0, 99)


def test_sample_includes_all_rows_for_sampled_customers(spark, awkward_store, tmp_path):
    counts_sql = """SELECT customer_id,
                       (SELECT count(*) FROM customer_rows r WHERE r.customer_id = c.customer_id),
                       (SELECT count(*) FROM single_invoices i WHERE i.customer_id = c.customer_id),
                       (SELECT count(*) FROM single_lines JOIN single_invoices i USING (invoice_id)
                        WHERE i.customer_id = c.customer_id)
                FROM latest_customers c"""
    sample_counts = collect_sorted_rows(
        customer_sample_extract(spark, awkward_store, str(tmp_path), share=0.5)
    )
    assert set() < set(sample_counts) < set(ask(awkward_store, counts_sql))
    for column_index, table in enumerate(
        ["customer_extracts", "invoices", "invoice_lines"], start=1
    ):
        written_df = spark.read.parquet(str(tmp_path / f"{table}.parquet"))
        assert written_df.schema == TABLES[table].schema
        assert written_df.count() == sum(row[column_index] for row in sample_counts)


def test_sample_extract_is_idempotent_and_rejects_rerun_with_different_seed(
    spark, small_store, tmp_path
):
    first_run, second_run = (
        collect_sorted_rows(customer_sample_extract(spark, small_store, str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run
    with pytest.raises(FileExistsError):
        customer_sample_extract(spark, small_store, str(tmp_path), seed=1)
