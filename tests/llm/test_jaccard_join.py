"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

from itertools import combinations, pairwise
from random import Random

import pytest

from starload.llm import jaccard_join, queries
from starload.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from starload.llm.link_groups import find_components
from starload.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_shingle_sets(rows: list[tuple], shingle_size: int = 5) -> dict[int, set]:
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in rows
    }
    return {
        doc_id: {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for doc_id, words in words_by_doc.items()
    }


def reference_jaccard_pairs(
    shingle_sets: dict[int, set], threshold_percent: int = 80
) -> list[tuple]:
    return [
        (left_id, right_id, overlap / len(a | b))
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]


def reference_connected_components(
    rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    shingle_sets = reference_shingle_sets(rows, similarity.shingle_words)
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, _jaccard in reference_jaccard_pairs(
        shingle_sets, similarity.percent
    ):
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts derived from each other by small edits, so that many pairs fall near any similarity threshold."""
    rng, texts = Random(seed), []
    for num_words in (1, 4, 6, 9, 14, 25, 40, 60, 100, 200):
        variants = [generate_text(rng, num_words)]
        for _ in range(24):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(1, 2 + num_words // 20)
                )
            )
        texts += variants
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(1, 55, 7), SimilarityConfig(2, 100, 1)],
)
def test_components_match_brute_force(spark, similarity):
    long_text = generate_text(Random(1), 40_000)
    texts = [
        *generate_near_duplicates(similarity.percent),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É a",
        "é A",
        "é\ta",
        long_text,
        f"{long_text} more".upper(),
    ]
    components_df = find_similar_components(
        with_conflicting_columns(documents(spark, texts)), similarity
    )
    assert collect_sorted_rows(components_df) == reference_connected_components(
        list(enumerate(texts)), similarity
    )


def test_full_search_finds_all_components_without_leader_candidates(spark, monkeypatch):
    original_leader_candidates = jaccard_join._leader_candidates
    monkeypatch.setattr(
        jaccard_join,
        "_leader_candidates",
        lambda *args: original_leader_candidates(*args).limit(0),
    )
    exactly_at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    texts = [*generate_near_duplicates(2), *exactly_at_threshold]
    assert collect_sorted_rows(
        find_similar_components(documents(spark, texts))
    ) == reference_connected_components(list(enumerate(texts)))


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = list(dict.fromkeys(filter(None, generate_near_duplicates(4))))
    pairs_df, duplicates_df = find_similar_pairs(
        documents(spark, [*texts, texts[5].upper()])
    )
    actual = sorted((*sorted(pair), jaccard) for *pair, jaccard in pairs_df.collect())
    assert actual == reference_jaccard_pairs(reference_shingle_sets(enumerate(texts)))
    assert collect_sorted_rows(duplicates_df) == [(len(texts), 5)]


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    original_verify = jaccard_join._verified
    candidate_counts = []

    def count_candidates(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_candidates)
    rng = Random(3)
    base_text = generate_text(rng, 200)
    boilerplate = generate_text(rng, 60)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(600)]
    texts += [f"{boilerplate} {generate_text(rng, 12)}" for _ in range(600)]
    actual = collect_sorted_rows(
        find_similar_components(documents(spark, texts)), "component_id"
    )
    assert actual == [(0,)] * 600 + [(doc_id,) for doc_id in range(600, 1_200)]
    assert sum(candidate_counts) < 10 * 600


def test_duplicate_rows_add_no_verified_pairs(spark, monkeypatch):
    original_verify = jaccard_join._verified
    pair_counts = []

    def count_verified_pairs(*args):
        pairs_df = original_verify(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_verified", count_verified_pairs)
    base_text = generate_text(Random(5), 54)
    docs_df = documents(spark, [base_text, f"{base_text} more"] * 100, [1, 2] * 100)
    assert (
        collect_sorted_rows(find_similar_components(docs_df))
        == [(1, 50, 1)] * 100 + [(2, 51, 1)] * 100
    )
    assert sum(pair_counts) <= 2


def test_semi_join_keys_are_deduplicated_above_broadcast_threshold(spark, monkeypatch):
    original_lookup, max_key_counts = joins.lookup, []

    # Spark can't split a skewed partition on the right side of a semi-join, so a hot key there overloads one task.
    def record_max_key_count(df, lookup_df, on, how="inner"):
        if how == "left_semi":
            max_key_counts.append(
                max(row["count"] for row in lookup_df.groupBy(on).count().collect())
            )
        return original_lookup(df, lookup_df, on, how)

    for module in (joins, jaccard_join):
        monkeypatch.setattr(module, "lookup", record_max_key_count)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    leader_text = generate_text(Random(6), 54)
    profiles_df = documents(
        spark, [leader_text, *[f"{leader_text} {n}" for n in range(1, 100)]]
    ).toDF("doc_id", "words")
    candidates_df = spark.range(1, 100).selectExpr("id AS doc_id", "0L AS other_id")
    pairs_df = jaccard_join._verified(candidates_df, profiles_df, SimilarityConfig())
    assert collect_sorted_rows(pairs_df) == [
        (doc_id, 0, 50 / 51) for doc_id in range(1, 100)
    ]
    assert max_key_counts == [1, 1]


def test_sample_corpus_matches_brute_force(spark, medium_store):
    assert collect_sorted_rows(
        queries.jaccard_join(spark, medium_store)
    ) == reference_connected_components(read_sample_texts(medium_store))


def test_drop_near_duplicates_keeps_one_copy_and_null_ids(spark):
    docs_df = documents(
        spark, ["a b", "a b", "A  b", "a b", "", None], [1, 1, 2, None, 3, 4]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (1, "a b"),
        (3, ""),
        (4, None),
        (None, "a b"),
    ]


def test_empty_input_returns_no_components(spark):
    assert find_similar_components(documents(spark, [])).collect() == []


@pytest.mark.parametrize("links_per_task", [25, 1_000])
def test_components_are_independent_of_edge_partitioning(spark, links_per_task):
    chain = Random(0).sample(range(-10, 30), 40)
    star = range(100, 120)
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *[(star[-1], leaf) for leaf in star[:-1]]], "a long, b long"
    )
    expected = sorted(
        (node, min(component)) for component in (chain, star) for node in component
    )
    assert collect_sorted_rows(find_components(edges_df, links_per_task)) == expected
