"""Tests for suffix sorting and span deduplication against brute-force references."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from starload.llm import queries
from starload.llm.span_dedup import remove_repeated_spans
from starload.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows


def reference_span_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    ranked_texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_span, results = {}, []
    for doc_id, rank, text in sorted(ranked_texts, key=lambda row: row[1]):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (
                first_rank_by_span.setdefault(text[start : start + min_length], rank)
                < rank
            ):
                removal_mask[start : start + min_length] = b"x" * min_length
        deduped = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", removal_mask)],
                deduped,
            )
        )
    return in_order(results)


def generate_random_suffixes(depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(depth)
    rows = rng.choice(
        np.array([0, 1, 255], np.uint8), (60, depth + 20), p=[0.92, 0.04, 0.04]
    )
    starts = rng.permutation(
        [row * rows.shape[1] + offset for row in range(60) for offset in range(20)]
    )
    return rows, starts, np.array([1, 2, 3, 33, 161, 1_000])


@pytest.mark.parametrize("depth", [1, 7, 50])
@pytest.mark.parametrize(
    "bases", [HASH_BASES, (1, *HASH_BASES)], ids=["sound", "colliding first"]
)
def test_suffixes_are_sorted_within_buckets(depth, bases):
    rows, starts, bucket_sizes = generate_random_suffixes(depth)
    suffix_array, ties = sort_suffixes(rows, starts, bucket_sizes, depth, bases)
    for input_starts, output_starts, bucket_ties in zip(
        *[
            np.split(values, bucket_sizes.cumsum()[:-1])
            for values in (starts, suffix_array, ties)
        ]
    ):
        prefixes = [rows.tobytes()[start : start + depth] for start in output_starts]
        assert sorted(output_starts) == sorted(input_starts) and prefixes == sorted(
            prefixes
        )
        assert bucket_ties.tolist() == [
            prefix == previous for prefix, previous in zip(prefixes, [None, *prefixes])
        ]


def test_unresolved_hash_collision_raises():
    with pytest.raises(RuntimeError, match="collided"):
        sort_suffixes(*generate_random_suffixes(50), 50, bases=[1])


@pytest.mark.parametrize(
    ("length", "block_bytes"),
    [(50, 1 << 20), (50, 16_000), (1, 1 << 20), (100, 1 << 20)],
)
def test_span_removal_matches_brute_force(spark, length, block_bytes):
    rng = Random(length)
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 15_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text[30_000:70_000]]
    texts += ["a" * 3_000, "ab" * 900, "b" + "a" * 800 + "b", "é" * 70, "x" + "é" * 27]
    texts += [f"{i}{passage[: 48 + i]}{i}" for i in range(5)]
    texts += [
        f"{generate_text(rng, 9)} {passage[rng.randrange(90) :]} {generate_text(rng, 5)}"
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [(None, passage), (None, "z" * 120), (None, "z" * 120)]
    rows += [
        (600, "q" * 130),
        (600, "q" * 130),
        (700, "w" * 30),
        (701, "w" * 30),
        (702, "w" * 60),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    result_rows = remove_repeated_spans(docs_df, length, block_bytes).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in result_rows
    ]
    assert in_order(actual) == reference_span_dedup(rows, length)


def test_sample_corpus_matches_brute_force_with_small_batches(
    spark, medium_store, monkeypatch
):
    monkeypatch.setattr("starload.llm.span_dedup._CONTEXTS_AT_ONCE", 1_000)
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_span_dedup(
            read_sample_texts(medium_store), 50
        )
    ]
    assert (
        collect_sorted_rows(queries.suffix_array_dedup(spark, medium_store)) == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "", "short"]])
def test_preserves_rows_when_no_text_reaches_min_span_length(spark, texts):
    assert remove_repeated_spans(documents(spark, texts)).count() == len(texts)
