"""Tests for running totals, surrogate keys, allocation and validity period audits against plain Python results."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest

from starload.operators.allocation import allocate_units
from starload.operators.keys import find_key_violations, with_gapless_keys
from starload.operators.ordered import (
    group_sum,
    max_before,
    rows_before,
    sum_before,
    with_running,
)
from starload.operators.periods import audit_versions
from tests.support import in_order, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_slices(configure):
    """Prevent AQE from coalescing these small inputs into a single partition."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_aggregates_are_exact_when_group_spans_partitions(spark):
    rng = Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{rng.randrange(300)}"]),
            sort_key,
            rng.choice([None, -4, 1, 9]),
        )
        for sort_key in range(5_000)
    ]
    rows_by_group = defaultdict(list)
    for group, sort_key, value in rows:
        rows_by_group[group].append((sort_key, value))
    expected = []
    for group, group_rows in rows_by_group.items():
        total = (
            sum(value or 0 for _, value in group_rows)
            if any(value for _, value in group_rows)
            else None
        )
        preceding = []
        for position, (sort_key, value) in enumerate(group_rows):
            expected.append(
                (
                    group,
                    sort_key,
                    value,
                    position,
                    sum(preceding),
                    max(preceding, default=None),
                    total,
                )
            )
            preceding += [] if value is None else [value]

    measures = {
        "n": rows_before(),
        "sum": sum_before("value"),
        "max": max_before("value"),
        "all": group_sum("value"),
    }
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "kind string, place long, value long"
    )
    assert collect_sorted_rows(
        with_running(df, measures, ["place"], ["kind"])
    ) == in_order(expected)


@pytest.mark.parametrize("partitions", [1, 13])
def test_gapless_keys_are_independent_of_input_partitioning(spark, partitions):
    ids = [-(2**63), *range(0, 9_000, 3), 2**63 - 1]
    df = spark.createDataFrame(
        [(key,) for key in reversed(ids)], "id long"
    ).repartition(partitions)
    assert collect_sorted_rows(
        with_gapless_keys(df, "key", ["id"], after=41), "key", "id"
    ) == list(enumerate(ids, start=42))


@pytest.mark.parametrize(
    ("stored", "pointers", "faults"),
    [
        ([1, 63, 64, 2**40], [63, 63, 2**40], []),
        ([1, 1, 3], [2], [("t", 1, 2), ("t", 2, 0)]),
        ([1], [65], [("t", 65, 0)]),
        ([1], [None], [("t", None, 0)]),
    ],
)
def test_key_violations_are_detected_among_adjacent_valid_keys(
    spark, stored, pointers, faults
):
    key_dfs = [
        spark.createDataFrame([("t", key) for key in keys], "t string, key long")
        for keys in (stored, pointers)
    ]
    assert in_order(map(tuple, find_key_violations(*key_dfs, at_most=5))) == faults


@pytest.mark.parametrize("hot_groups", [[], [0, 1, 4]])
def test_allocation_is_exact_for_maximum_weights_and_totals(spark, hot_groups):
    rng = Random(1)
    choices = [0, 0, 1, 3, 99, (10**10 - 1) * 2**63]
    weights = {
        group: rng.choices(choices, k=2_000 if group == 0 else rng.randint(1, 5))
        for group in range(200)
    }
    units = {group: [10**10 - 1, -100, 1, 0, None][group % 5] for group in weights}

    expected = []
    for group, raw_weights in weights.items():
        effective_weights = raw_weights if any(raw_weights) else [1] * len(raw_weights)
        quotas = [
            divmod(abs(units[group] or 0) * weight, sum(effective_weights))
            for weight in effective_weights
        ]
        unallocated = abs(units[group] or 0) - sum(
            base_share for base_share, _ in quotas
        )
        rounded_up = set(
            sorted(
                range(len(effective_weights)), key=lambda member: -quotas[member][1]
            )[:unallocated]
        )
        for member, (base_share, _) in enumerate(quotas):
            share = base_share + (member in rounded_up)
            expected.append(
                (
                    member,
                    group,
                    units[group] and (share if units[group] > 0 else -share),
                )
            )

    rows = [
        (group, member, Decimal(weight))
        for group in weights
        for member, weight in enumerate(weights[group])
    ]
    members_df = spark.createDataFrame(
        rows, "team long, member long, weight decimal(31,0)"
    )
    totals_df = spark.createDataFrame(list(units.items()), "team long, units long")
    assert collect_sorted_rows(
        allocate_units(members_df, totals_df, "team", "member", hot_groups)
    ) == in_order(expected)


def test_version_audit_matches_brute_force_overlap_and_gap_counts(spark):
    rng, base_date = Random(2), date(2024, 1, 1)
    histories = {
        key: [
            (rng.randrange(30), rng.choice([None, *range(30)]))
            for _ in range(rng.randint(1, 7))
        ]
        for key in range(300)
    }
    expected = []
    for key, periods in histories.items():
        covered_days = [
            set(range(start, 99 if end is None else end)) for start, end in periods
        ]
        starts = [start for start, _ in periods]
        overlap_count = sum(
            bool(left & right) for left, right in combinations(covered_days, 2)
        )
        gap_days = set(range(min(starts), max(starts))).difference(*covered_days)
        expected.append(
            (
                key,
                len(periods),
                sum(end is None for _, end in periods),
                overlap_count,
                len(gap_days),
            )
        )

    rows = [
        (
            key,
            base_date + timedelta(start),
            None if end is None else base_date + timedelta(end),
        )
        for key, periods in histories.items()
        for start, end in periods
    ]
    versions_df = spark.createDataFrame(
        rows, "product long, valid_from date, valid_to date"
    )
    assert (
        collect_sorted_rows(
            audit_versions(versions_df, "product", "valid_from", "valid_to")
        )
        == expected
    )
