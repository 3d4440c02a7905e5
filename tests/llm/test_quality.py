"""Tests for the quality classifier on held-out labels, and for the quality rules against a reference implementation."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from starload.llm import queries
from starload.llm.quality_classifier import (
    drop_low_quality,
    risk_gradient,
    score_quality,
)
from starload.llm.quality_rules import QualityRules, apply_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    open_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def read_quality_labels(corpus_dir: str) -> dict[int, int]:
    return dict(
        open_corpus(corpus_dir).sql("SELECT doc_id, quality FROM labels").fetchall()
    )


def generate_quality_samples(num_good: int, num_bad: int) -> list[str]:
    """Generate clean texts followed by synthetic low-quality texts."""
    rng = Random(num_good)
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    texts = [
        generate_text(rng, rng.randint(60, 200)) for _ in range(num_good + num_bad)
    ]
    return texts[:num_good] + [
        rng.choice(corruptions)(text) for text in texts[num_good:]
    ]


@pytest.mark.parametrize("store", ["small_store", "medium_store", "large_store"])
def test_classifier_detects_low_quality_text_without_negative_labels(
    spark, request, store
):
    corpus_dir = request.getfixturevalue(store)
    labels = read_quality_labels(corpus_dir)
    predictions = queries.quality_classifier(spark, corpus_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.predicted
                for row in predictions
                if row.held_out and labels.get(row.doc_id) == 1
            ]
        )
        >= 0.98
    )
    assert (
        np.mean([row.predicted for row in predictions if labels.get(row.doc_id) == 0])
        <= 0.1
    )


@pytest.mark.parametrize(("good", "bad"), [(300, 700), (900, 100), (1_000, 0)])
def test_estimated_class_prior_matches_corpus(spark, caplog, good, bad):
    caplog.set_level("INFO", "starload.llm")
    docs_df = with_conflicting_columns(
        documents(spark, generate_quality_samples(good, bad))
    )
    filtered_df = drop_low_quality(
        docs_df, spark.range(0, good, 2).toDF("doc_id"), min_score=0.3, sample_rows=800
    )
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(doc_id,) for doc_id in range(good)]
    assert caplog.records[-1].args[0] == pytest.approx(good / 10, abs=4)


def test_detects_low_quality_text_from_vocabulary_alone(spark):
    rng = Random(0)
    good_words = generate_text(Random(1), 40).split()
    vocabularies = [good_words] * 1_500 + [[word[::-1] for word in good_words]] * 500
    docs_df = documents(
        spark, [" ".join(rng.choices(words, k=80)) for words in vocabularies]
    )
    filtered_df = drop_low_quality(
        docs_df, spark.range(0, 1_500, 2).toDF("doc_id"), min_score=0.3
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(1_500)
    ]


def test_gradient_reverses_when_negative_class_risk_is_below_zero():
    positives = np.array([[1.0]])
    unlabelled = np.array([[-1.0]])
    weights = np.array([1.0])
    gradient, reversed_gradient = (
        risk_gradient(weights, positives, unlabelled, prior) for prior in (0.1, 0.9)
    )
    assert gradient < 0 < reversed_gradient


def test_scores_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(0), 400_000),
        "same",
        "same",
        "no id",
    ]
    docs_df = documents(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    scores = score_quality(
        docs_df, docs_df.filter("doc_id > 8 OR doc_id IS NULL")
    ).collect()
    assert len(scores) == len(texts) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1]
    assert {
        score for _, score in score_quality(docs_df, docs_df.limit(0)).collect()
    } == {0.5}
    assert score_quality(docs_df.limit(0), docs_df).collect() == []


def test_sample_corpus_metrics_match_sql_spec(spark, medium_store):
    assert_matches_sql(spark, queries.quality_rules, medium_store)


def test_rules_keep_only_high_quality_documents(spark, medium_store):
    labels = read_quality_labels(medium_store)
    labelled_rows = [
        row
        for row in queries.quality_rules(spark, medium_store).collect()
        if row.doc_id in labels
    ]
    assert all(
        row.kept == (labels[row.doc_id] == 1 and not row.base_failed)
        for row in labelled_rows
    )


def reference_quality_metrics(text: str) -> tuple:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_counts = (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, "#*$%&|<>")),
    )
    return (
        *base_counts,
        len(lines) - len(set(lines)),
        repeated_words,
        len(words) < 50 or 2 * repeated_words > len(words),
    )


def test_metrics_and_log_ratios_match_reference(spark):
    half_repeated = " ".join(["a"] * 25 + list(map(str, range(25))))
    texts = [
        *generate_quality_samples(20, 5),
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c a b c",
        "x\n \n \nx\nx\r\nx",
        half_repeated,
    ]
    texts += ["x", "x", generate_text(Random(0), 30_000)]
    docs_df = documents(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    actual = apply_rules(
        with_conflicting_columns(docs_df),
        spark.range(10).toDF("doc_id"),
        QualityRules(bucket_bits=22),
    ).collect()

    trigrams = [
        list(zip(data, data[1:], data[2:]))
        for data in [(text or "").encode() for text in texts]
    ]
    raw_counts, trusted_counts = (
        Counter(trigram for doc_trigrams in subset for trigram in doc_trigrams)
        for subset in (trigrams, trigrams[:10])
    )
    scale = trusted_counts.total() / raw_counts.total()
    for row, text, doc_trigrams in zip(actual, texts, trigrams, strict=True):
        log_ratio = sum(
            math.log((trusted_counts[trigram] + 1) / (raw_counts[trigram] * scale + 1))
            for trigram in doc_trigrams
        ) / max(1, len(doc_trigrams))
        assert row[-8:-2] == reference_quality_metrics(text or "")
        assert row.log_ratio == pytest.approx(log_ratio, abs=0.02) and row.kept == (
            not row.base_failed and log_ratio >= -0.25
        )


def test_only_base_rules_apply_without_trusted_text(spark):
    docs_df = documents(spark, generate_quality_samples(1, 1))
    assert (
        collect_sorted_rows(apply_rules(docs_df, docs_df.limit(0)), "kept", "log_ratio")
        == [(True, 0.0)] * 2
    )
    assert apply_rules(docs_df.limit(0), docs_df).collect() == []
