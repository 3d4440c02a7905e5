"""Evaluate the ML models on held-out sales and small edge-case datasets."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from starload.learning.anomalies import unusual_invoices
from starload.learning.forecast import daily_sales_forecast
from starload.learning.recommendations import artist_recommendations
from starload.learning.repeat_purchase import repeat_purchase_scores
from starload.learning.segments import assign_segments, customer_segments
from tests.awkward_store import generate_edge_case_tables
from tests.support import (
    ask,
    assert_same_rows,
    get_parquet_mtimes,
    collect_sorted_rows,
    write_source,
)


def get_purchased_artists(source_dir: str, predicate: str) -> dict[int, set[int]]:
    artists_by_customer = defaultdict(set)
    sql = f"SELECT DISTINCT customer_id, artist_id FROM credited_lines JOIN invoices USING (invoice_id) WHERE {predicate}"
    for customer, artist in ask(source_dir, f"{sql} AND customer_id IS NOT NULL"):
        artists_by_customer[customer].add(artist)
    return artists_by_customer


def collect_recommendations(spark, source_dir: str) -> dict[int, list[int]]:
    recommendations = defaultdict(list)
    last_score = {}
    for customer, rank, artist, score in collect_sorted_rows(
        artist_recommendations(spark, source_dir)
    ):
        recommendations[customer].append(artist)
        assert rank == len(recommendations[customer]) and 0 < score <= last_score.get(
            customer, 1e9
        )
        last_score[customer] = score
    return recommendations


@pytest.mark.parametrize("store", ["small_store", "awkward_store"])
def test_recommends_up_to_ten_unpurchased_artists_per_buyer(spark, request, store):
    source_dir = request.getfixturevalue(store)
    purchases = get_purchased_artists(source_dir, "invoice_date < '2024-07-01'")
    recommendations = collect_recommendations(spark, source_dir)
    candidates = set().union(*purchases.values())
    assert recommendations.keys() <= purchases.keys()
    for customer, artists in purchases.items():
        assert len(set(recommendations[customer]) & (candidates - artists)) == len(
            recommendations[customer]
        )
        assert len(recommendations[customer]) == min(10, len(candidates - artists))


@pytest.mark.parametrize(
    ("store", "margin"), [("medium_store", 1.0), ("large_store", 1.5)]
)
def test_recommendations_beat_popularity_baseline(spark, request, store, margin):
    source_dir = request.getfixturevalue(store)
    train_purchases = get_purchased_artists(source_dir, "invoice_date < '2024-07-01'")
    holdout_purchases = get_purchased_artists(
        source_dir, "invoice_date >= '2024-07-01'"
    )
    buyer_counts = Counter(
        artist for artists in train_purchases.values() for artist in artists
    )
    artists_by_popularity = sorted(
        buyer_counts, key=lambda artist: (-buyer_counts[artist], artist)
    )
    baseline = {
        customer: list(
            islice(
                (artist for artist in artists_by_popularity if artist not in artists),
                10,
            )
        )
        for customer, artists in train_purchases.items()
    }

    def count_hits(recommendations: dict[int, list[int]]) -> int:
        return sum(
            len(holdout_purchases[customer].intersection(artists))
            for customer, artists in recommendations.items()
        )

    assert count_hits(
        collect_recommendations(spark, source_dir)
    ) >= margin * count_hits(baseline)


@pytest.mark.parametrize("store", ["small_store", "medium_store", "large_store"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, request, tmp_path, store
):
    result_df = customer_segments(spark, request.getfixturevalue(store), str(tmp_path))
    rows = np.array(collect_sorted_rows(result_df.drop("customer_id")), dtype=float)
    log_features = np.log1p(rows[:, :3].clip(min=0))
    segments = rows[:, 3]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((points - points[segments == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    assert (
        distances[segments.astype(int), np.arange(len(points))].sum()
        <= 0.4 * (points**2).sum()
    )

    model_df = spark.read.parquet(
        *map(str, get_parquet_mtimes(tmp_path / "segment_model"))
    )
    assert collect_sorted_rows(
        assign_segments(result_df.drop("segment"), model_df)
    ) == collect_sorted_rows(result_df)


@pytest.mark.parametrize(
    ("totals", "used"),
    [([7], 1), ([-1, 0, 5] * 4, 2), ([1] * 500 + [2, 3, 4, 5, 6], 5)],
)
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, totals, used
):
    invoices = [
        {
            "invoice_id": key,
            "customer_id": key,
            "invoice_date": datetime(2024, 5, 1),
            "total": Decimal(total),
        }
        for key, total in enumerate(totals)
    ]
    segments_df = (
        customer_segments(spark, write_source(tmp_path, invoices=invoices))
        .select("segment")
        .distinct()
    )
    assert collect_sorted_rows(segments_df) == [(segment,) for segment in range(used)]


def test_repeat_purchase_scores_meet_auc_and_brier_score_thresholds(
    spark, medium_store
):
    scores = collect_sorted_rows(
        repeat_purchase_scores(spark, medium_store), "bought_again", "probability"
    )
    labels, probabilities = (np.array(column) for column in zip(*scores, strict=True))
    ranks = pd.Series(probabilities).rank().to_numpy()
    roc_auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert roc_auc >= 0.8
    assert ((probabilities - labels) ** 2).mean() <= 0.8 * labels.var()


@pytest.mark.parametrize(
    ("store", "error_share"), [("medium_store", 1.0), ("large_store", 0.5)]
)
def test_forecast_beats_per_country_daily_mean_baseline(
    spark, request, store, error_share
):
    source_dir = request.getfixturevalue(store)
    history_sql = (
        "FROM dated_invoices WHERE invoice_day BETWEEN '2022-01-01' AND '2024-09-30'"
    )
    daily_means = dict(
        ask(
            source_dir,
            f"SELECT billing_country, count(*) / 1004 {history_sql} GROUP BY ALL",
        )
    )
    rows = collect_sorted_rows(daily_sales_forecast(spark, source_dir))
    squared_error = sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
    assert squared_error < error_share * sum(
        (daily_means[country] - actual) ** 2 for country, _, actual, _ in rows
    )


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (artist_recommendations, datetime(2024, 7, 1), []),
        (repeat_purchase_scores, datetime(2024, 7, 1), ["bought_again"]),
        (daily_sales_forecast, datetime(2024, 10, 1), ["actual_invoices"]),
    ],
)
def test_predictions_are_finite_and_have_no_future_data_leakage(
    spark, awkward_store, tmp_path, job, cutoff, outcome
):
    tables = generate_edge_case_tables(seed=0)
    tables["invoices"] = [
        row
        for row in tables["invoices"]
        if row["invoice_date"] and row["invoice_date"] < cutoff
    ]
    predictions = collect_sorted_rows(job(spark, awkward_store).drop(*outcome))
    assert predictions and all(0 <= row[-1] < np.inf for row in predictions)
    assert_same_rows(
        collect_sorted_rows(
            job(spark, write_source(tmp_path, **tables)).drop(*outcome)
        ),
        predictions,
    )


def test_flags_injected_anomalies_but_not_typical_customer_purchases(spark, tmp_path):
    rng, invoices, lines = Random(0), [], []

    def add_invoice(
        customer: int,
        total: int = 8,
        quantity: int = 1,
        hour: int = 18,
        city: str = "Home",
    ) -> int:
        key = len(invoices)
        timestamp = datetime(2024, 1, 1, hour) + timedelta(days=rng.randrange(300))
        amount = Decimal(total * rng.randint(70, 130)) / 100
        invoices.append(
            {
                "invoice_id": key,
                "customer_id": customer,
                "invoice_date": timestamp,
                "total": amount,
                "billing_city": city,
            }
        )
        lines.append({"invoice_line_id": key, "invoice_id": key, "quantity": quantity})
        return key

    for _ in range(40):
        for customer in range(1, 30):
            add_invoice(customer)
        add_invoice(0, total=900, quantity=80, hour=9, city="Depot")
    add_invoice(5, city=" NEW HOME ")
    anomalies = [
        (add_invoice(1, total=900), "amount"),
        (add_invoice(2, quantity=80), "quantity"),
        (add_invoice(3, hour=2), "timing"),
        (add_invoice(4, city="Far Away"), "place"),
    ]
    customers = [
        {"customer_id": 5, "city": "New Home", "extract_date": date(2024, 1, 1)}
    ]
    source_dir = write_source(
        tmp_path,
        invoices=invoices * 2,
        invoice_lines=lines,
        customer_extracts=customers,
    )
    assert (
        collect_sorted_rows(
            unusual_invoices(spark, source_dir), "invoice_id", "reasons"
        )
        == anomalies
    )


def test_detects_anomalies_injected_into_sample_dataset(spark, medium_store, tmp_path):
    table_names = ("invoices", "invoice_lines", "customer_extracts")
    tables = {
        name: pq.read_table(f"{medium_store}/{name}.parquet").to_pylist()
        for name in table_names
    }
    sql = """SELECT count(*) AS invoices, customer_id, max(invoice_date) FROM dated_invoices
             WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING invoices >= 20"""
    *frequent_buyers, (reseller_invoice_count, reseller_id, _) = ask(medium_store, sql)
    anomalies = {}
    for key, (_, customer, latest_date) in enumerate(frequent_buyers, start=10**15):
        reason = anomalies[key] = ("amount", "quantity", "timing", "place")[key % 4]
        overrides = {
            "amount": {"total": Decimal(2_000)},
            "timing": {"invoice_date": latest_date + timedelta(days=730)},
            "place": {"billing_city": "Far Away"},
        }
        base_invoice = {
            "invoice_id": key,
            "customer_id": customer,
            "invoice_date": latest_date + timedelta(days=1),
        }
        tables["invoices"].append(base_invoice | overrides.get(reason, {}))
        tables["invoice_lines"].append(
            {"invoice_id": key, "quantity": 60 if reason == "quantity" else 1}
        )

    flagged = unusual_invoices(spark, write_source(tmp_path, **tables)).collect()
    true_positives = Counter(
        anomalies[row.invoice_id]
        for row in flagged
        if anomalies.get(row.invoice_id) in row.reasons.split(",")
    )
    assert all(
        true_positives[reason] >= 0.8 * count
        for reason, count in Counter(anomalies.values()).items()
    ), true_positives
    false_positives = Counter(
        row.customer_id for row in flagged if row.invoice_id not in anomalies
    )
    assert false_positives[
        reseller_id
    ] <= 0.02 * reseller_invoice_count and false_positives.total() <= 0.02 * len(
        tables["invoices"]
    )


def test_rejects_model_with_empty_segment(spark, small_store, monkeypatch):
    monkeypatch.setattr("starload.learning.segments._ATTEMPTS", 1)
    monkeypatch.setattr(
        "pyspark.ml.clustering.ClusteringSummary.clusterSizes", [9, 9, 9, 9, 0]
    )
    with pytest.raises(RuntimeError, match="left a segment empty"):
        customer_segments(spark, small_store)


def test_anomaly_scores_are_finite_for_edge_case_invoices(spark, awkward_store):
    scores = collect_sorted_rows(
        unusual_invoices(spark, awkward_store, max_chance=1), "score"
    )
    assert scores and all(0 <= score < np.inf for (score,) in scores)
