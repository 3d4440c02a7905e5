"""Check the pair, graph and matching operators against brute-force results on inputs with very large groups."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations, product
from random import Random

import pytest

from starload.mining.baskets import approx_similar_artists, artist_influence_rank
from starload.operators import centrality, itemsets
from starload.operators.centrality import basket_pagerank
from starload.operators.components import connected_components
from starload.operators.itemsets import frequent_itemsets
from starload.operators.matching import find_near_duplicates
from starload.operators.pairs import TILE_SIZE, find_large_groups, tiled_pairs
from starload.operators.similarity import find_similar_sets
from starload.sources.folders import materialize
from tests.support import ask, assert_same_rows, collect_sorted_rows


def create_memberships_df(
    spark, sets: list[set[int]], schema: str = "basket long, item long"
):
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    return materialize(spark.createDataFrame(rows, schema))


def generate_random_baskets(num_large: int) -> list[set[int]]:
    rng = Random(num_large)
    items = range(-5, 2 * TILE_SIZE)
    small_baskets = [
        set(rng.choices(items[:25], k=rng.randint(1, 7))) for _ in range(300)
    ]
    return [
        *small_baskets,
        {1_000},
        *[set(rng.sample(items, TILE_SIZE + 1 + i)) for i in range(num_large)],
    ]


def group_pairs_by_key(pairs: list[tuple]) -> dict[int, set[int]]:
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


def reference_pagerank(baskets, iterations: int) -> list[tuple]:
    graph = defaultdict(Counter)
    for basket in baskets:
        for item, neighbour in permutations(basket, 2):
            graph[item][neighbour] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        contributions = {
            item: scores[item] / weights.total() for item, weights in graph.items()
        }
        scores = {
            item: 0.15 / len(graph)
            + 0.85
            * sum(contributions[source] * weight for source, weight in weights.items())
            for item, weights in graph.items()
        }
    return [(item, len(graph[item]), score) for item, score in scores.items()]


def reference_jaccard_pairs(sets: dict[int, set[int]]) -> set[tuple]:
    set_ids = sorted(set_id for set_id, members in sets.items() if len(members) >= 10)
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(set_ids, 2)
    ]
    return {
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in overlaps
        if overlap / union >= 0.3
    }


def test_tiled_pairs_yields_each_pair_once(spark):
    baskets = [set(range(3 * TILE_SIZE + 1)), {1, 2}, {7}]
    baskets_df = create_memberships_df(spark, baskets)
    expected = [
        (key, *pair)
        for key, items in enumerate(baskets)
        for pair in combinations(sorted(items), 2)
    ]
    assert (
        collect_sorted_rows(
            tiled_pairs(
                baskets_df,
                ["basket"],
                "item",
                find_large_groups(baskets_df, ["basket"]),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("giants", "min_baskets", "max_size"),
    [(0, 2, 4), (1, 3, 4), (6, 5, 3), (2, 1, 2), (66, 40, 2)],
)
def test_frequent_itemsets_are_exact(spark, giants, min_baskets, max_size):
    baskets = generate_random_baskets(giants)
    levels = frequent_itemsets(
        create_memberships_df(spark, baskets), min_baskets, max_size
    )
    assert len(levels) == max_size
    for size, itemsets_df in enumerate(levels, start=1):
        counts = Counter(
            items for basket in baskets for items in combinations(sorted(basket), size)
        )
        assert collect_sorted_rows(itemsets_df) == sorted(
            (list(items), count)
            for items, count in counts.items()
            if count >= min_baskets
        )


def test_full_catalogue_basket_is_counted_without_pair_expansion(spark):
    small_baskets_df = create_memberships_df(spark, [{1, 2, 3}, {1, 2}])
    baskets_df = materialize(
        small_baskets_df.union(spark.range(100_000).selectExpr("-1L", "id"))
    )
    _, pairs_df, triples_df = frequent_itemsets(baskets_df, min_baskets=2, max_size=3)
    assert collect_sorted_rows(pairs_df) == [([1, 2], 3), ([1, 3], 2), ([2, 3], 2)]
    assert collect_sorted_rows(triples_df) == [([1, 2, 3], 2)]
    ranks_df = basket_pagerank(baskets_df, iterations=1, damping=0.85)
    assert_same_rows(
        collect_sorted_rows(ranks_df.groupBy("neighbour_count").sum("score")),
        [(99_999, 1.0)],
    )


def test_many_large_baskets_give_exact_results_without_materializing_pairs(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_and_capture(df):
        materialized_dfs.append(materialized_df := materialize(df))
        return materialized_df

    for module in (centrality, itemsets):
        monkeypatch.setattr(module, "materialize", materialize_and_capture)
    rng = Random(0)
    baskets = [
        set(rng.sample(range(3_000), 200)) | {-1 - i % 3, -4 - i % 2}
        for i in range(200)
    ]
    baskets_df = create_memberships_df(spark, baskets)

    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    _, pairs_df, _ = frequent_itemsets(baskets_df, min_baskets=15, max_size=3)
    assert collect_sorted_rows(pairs_df) == sorted(
        (list(pair), count) for pair, count in counts.items() if count >= 15
    )
    assert_same_rows(
        collect_sorted_rows(basket_pagerank(baskets_df, 1, 0.85)),
        reference_pagerank(baskets, 1),
    )
    assert max(df.count() for df in materialized_dfs) <= sum(map(len, baskets))


@pytest.mark.parametrize("giants", [0, 3, 11])
def test_pagerank_matches_reference_with_and_without_large_baskets(spark, giants):
    baskets = generate_random_baskets(giants)
    assert_same_rows(
        collect_sorted_rows(
            basket_pagerank(create_memberships_df(spark, baskets), 3, 0.85)
        ),
        reference_pagerank(baskets, 3),
    )


def test_artist_influence_matches_pagerank_after_twenty_iterations(spark, small_store):
    baskets = group_pairs_by_key(
        ask(small_store, "SELECT * FROM artist_baskets")
    ).values()
    assert_same_rows(
        collect_sorted_rows(artist_influence_rank(spark, small_store)),
        reference_pagerank(baskets, 20),
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = range(-500, 1_500)
    star = range(10_000, 13_000)
    pair = (2**63 - 1, 5_000)
    edges = [
        *pairwise(chain),
        *[(star[-1], leaf) for leaf in star],
        pair,
        pair[::-1],
        (7_000, 7_000),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, pair)
        for node in nodes
    ]
    assert collect_sorted_rows(components_df, "node", "component", "size") == sorted(
        expected
    )


def test_near_duplicates_are_all_pairs_within_edit_distance_one(spark):
    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(map(str.__ne__, shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    names = [
        "".join(letters)
        for length in range(5)
        for letters in product("a😀😁", repeat=length)
    ]
    records = list(
        enumerate(
            [("here", name) for name in names + ["a"] * 300 + ["aa"] * 270]
            + [("there", "a")]
        )
    )
    expected = [
        (id_a, id_b, int(name_a != name_b))
        for (id_a, (city_a, name_a)), (id_b, (city_b, name_b)) in combinations(
            records, 2
        )
        if city_a == city_b
        and (name_a == name_b or is_one_edit_apart(*sorted([name_a, name_b], key=len)))
    ]
    df = spark.createDataFrame(
        [(key, *values) for key, values in records], "id long, city string, name string"
    )
    assert (
        collect_sorted_rows(find_near_duplicates(df, "id", "name", ["city"]))
        == expected
    )


def test_finds_similar_sets_at_jaccard_threshold_with_high_frequency_elements(spark):
    frequent_elements = {-1, -2, -3}
    sets = []
    for start in range(0, 20_000, 100):
        shared = frequent_elements | set(range(start, start + 3))
        sets += [
            shared | set(range(start + offset, start + offset + 7))
            for offset in (10, 20)
        ]
    sets += [set(range(9))] * 2
    expected = reference_jaccard_pairs(dict(enumerate(sets)))
    assert {jaccard for *_, jaccard in expected} == {0.3}

    actual = collect_sorted_rows(
        find_similar_sets(
            create_memberships_df(spark, sets, "owner long, element long"), 10, 0.3
        )
    )
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
    assert set(actual) <= expected


@pytest.mark.parametrize("store", ["medium_store", "awkward_store"])
def test_similar_artists_have_high_recall_and_no_false_positives(spark, request, store):
    source_dir = request.getfixturevalue(store)
    sql = "SELECT artist_id, customer_id FROM credited_lines JOIN invoices USING (invoice_id) WHERE customer_id NOTNULL"
    expected = reference_jaccard_pairs(group_pairs_by_key(ask(source_dir, sql)))
    actual = collect_sorted_rows(approx_similar_artists(spark, source_dir))
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 0
    assert set(actual) <= expected
