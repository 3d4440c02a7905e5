"""Tests for both exact deduplication code paths and the error bound of the Misra-Gries summary."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from starload.llm import queries
from starload.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    results = []
    for text, ids in ids_by_text.items():
        canonical_id = min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        results += [
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        ]
    return in_order(results)


def test_sample_corpus_matches_reference_sql(spark, medium_store):
    assert_matches_sql(spark, queries.exact_dedup, medium_store)


@pytest.mark.parametrize("counters", [1, 3, 1_000])
def test_result_is_independent_of_heavy_hitter_split(spark, counters):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a \t\nb",
        "a\rb",
        " a b",
        "A b",
        "long " * 200_000,
        "long\n" * 200_000,
        *["hot"] * 15,
    ]
    rows = [
        *enumerate(texts, start=-3),
        (7, "twice"),
        (7, "twice"),
        (None, "hot"),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df, counters)
    ) == reference_exact_dedup(rows)


def test_misra_gries_respects_size_and_error_bounds(spark, configure):
    configure({"spark.sql.shuffle.partitions": "70"})
    items = Random(0).choices(range(300), [1 / rank for rank in range(1, 301)], k=3_000)
    counters = 19
    summary = dict(
        misra_gries(
            spark.createDataFrame(items, "int").repartition(9), counters
        ).collect()
    )
    assert len(summary) <= counters
    for item, count in Counter(items).items():
        assert count - len(items) / (counters + 1) <= summary.get(item, 0) <= count


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    docs_df = documents(
        spark, ["a", "a", "a", "b", "a", "c", None, ""], [1, 1, 2, 2, None, None, 5, 6]
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs_df)) == [
        (1, "a"),
        (2, "b"),
        (5, None),
        (None, "c"),
    ]


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
