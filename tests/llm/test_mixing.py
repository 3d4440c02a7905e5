"""Tests for source mixing: targets against a reference water-filling algorithm, and sampling properties."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from starload.llm import queries
from starload.llm.mixing import mix_sources
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    open_corpus,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_mixture_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, active_sources = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while active_sources:
        level = budget / sum(weights[source] for source in active_sources)
        targets |= {
            source: min(level * weights[source], 3 * sizes[source])
            for source in active_sources
        }
        capped_sources = {
            source
            for source in active_sources
            if level * weights[source] > 3 * sizes[source]
        }
        budget -= sum(targets[source] for source in capped_sources)
        active_sources = active_sources - capped_sources if capped_sources else set()
    return targets


def assert_mixture_matches_targets(
    report_df, rows: list[tuple], weights: dict | None = None, share: float = 1.0
) -> None:
    lengths_by_source = defaultdict(dict)
    report_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text, source in rows:
        lengths_by_source[source][doc_id] = len((text or "").encode().split())
    sizes = {
        source: sum(doc_lengths.values())
        for source, doc_lengths in lengths_by_source.items()
    }
    default_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((5, 2, 1)),
        )
    )
    assert len(report_by_id) == len(rows)
    for source, target in reference_mixture_targets(
        sizes, weights or default_weights, share * sum(sizes.values())
    ).items():
        for doc_id, size in lengths_by_source[source].items():
            row = report_by_id[doc_id]
            assert (row.size, row.source_size, row.target) == (
                size,
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * size and row.copies <= 3
            assert (
                abs(row.copies - target / sizes[source]) <= 1
                if size
                else row.copies == 0
            )
        sampled_words = sum(
            report_by_id[doc_id].taken for doc_id in lengths_by_source[source]
        )
        assert abs(sampled_words - target) <= 0.7 * max(
            lengths_by_source[source].values()
        )


def generate_skewed_sources() -> list[tuple]:
    rng = Random(0)
    sources = (
        ["hot"] * 600
        + ["B"] * 3
        + ["a"] * 150
        + [None] * 200
        + [""] * 40
        + ["\uffff"] * 90
        + ["😀"] * 120
    )
    rows = [("w " * int(rng.lognormvariate(3, 1)), source) for source in sources]
    rows += [
        *[(text, "odd") for text in EDGE_CASE_TEXTS],
        (None, "wordless"),
        ("w " * 50_000, "long"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def table(spark, rows: list[tuple]):
    ids, texts, sources = zip(*rows)
    return documents(spark, texts, ids, source=sources)


def test_sample_corpus_meets_targets(spark, medium_store):
    rows = (
        open_corpus(medium_store)
        .sql("SELECT doc_id, text, source FROM documents")
        .fetchall()
    )
    assert_mixture_matches_targets(queries.source_mix(spark, medium_store), rows)


def test_small_sources_are_capped_and_sampling_is_deterministic(spark):
    docs_df = table(spark, generate_skewed_sources())
    report_df = mix_sources(docs_df, (5, 2, 1)).report()
    assert_mixture_matches_targets(report_df, generate_skewed_sources())
    repartitioned_df = with_conflicting_columns(docs_df).repartition(5)
    mixed_df = mix_sources(repartitioned_df, (5, 2, 1)).documents()
    assert mixed_df.columns == repartitioned_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        dict(collect_sorted_rows(report_df, "doc_id", "copies"))
    )


@pytest.mark.parametrize("share", [0.2, 9.0])
def test_accepts_weights_by_source_name(spark, share):
    weights = {"hot": 1, None: 2.5, "B": 4, "absent": 9, "a": 0}
    report_df = mix_sources(
        table(spark, generate_skewed_sources()), weights, share
    ).report()
    assert_mixture_matches_targets(report_df, generate_skewed_sources(), weights, share)


def test_sampling_probability_is_proportional_to_length_within_stratum(spark):
    docs_df = documents(spark, ["w " * 64, "w " * 76] * 5_000, source=["only"] * 10_000)
    copies_by_size = dict(
        collect_sorted_rows(
            mix_sources(docs_df, [1], share=0.5).report().groupBy("size").sum("copies")
        )
    )
    assert sum(copies_by_size.values()) == round(
        0.5 * 5_000 * (64 + 76) ** 2 / (64**2 + 76**2)
    )
    assert copies_by_size[76] / copies_by_size[64] == pytest.approx(76 / 64, rel=0.06)


def test_includes_duplicate_rows_and_null_ids(spark):
    docs_df = documents(spark, ["a b"] * 4, [1, 1, None, None], source=[None] * 4)
    report_df = mix_sources(docs_df, [1], share=2).report()
    assert collect_sorted_rows(report_df, "doc_id", "taken") == [
        (1, 4),
        (1, 4),
        (None, 4),
        (None, 4),
    ]


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(documents(spark, [], source=[]), (5, 2, 1)).report().collect() == []
    )
