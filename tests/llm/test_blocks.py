"""Tests for partitioning documents into evenly sized blocks."""

from collections import Counter
from random import Random

import pytest

from starload.llm.blocks import partition_into_blocks
from starload.operators import joins
from tests.llm.corpora import documents, generate_text
from tests.support import in_order, collect_sorted_rows


@pytest.mark.parametrize(
    ("hot_id", "hot_text", "broadcast_rows"),
    [(7, "again and again", 10), (None, None, 0)],
)
def test_blocks_stay_balanced_with_skewed_duplicates(
    spark, configure, monkeypatch, hot_id, hot_text, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = Random(0)
    texts = [generate_text(rng, 3) for _ in range(2_000)]
    docs_df = documents(
        spark, texts + [hot_text] * 1_001, [*range(2_000), *[hot_id] * 1_001]
    )

    blocks = partition_into_blocks(docs_df, block_bytes=3_000)
    actual = collect_sorted_rows(blocks.rows, "doc_id", "text", "repeat", "block")

    expected = [(doc_id, text, 0) for doc_id, text in enumerate(texts)]
    expected += [
        (hot_id, hot_text or "", duplicate_index) for duplicate_index in range(1_001)
    ]
    assert [row[:3] for row in actual] == in_order(expected)
    assert (
        max(Counter(row[3] for row in actual).values()) < 2 * len(actual) / blocks.count
    )


def test_blocks_are_independent_of_input_partitioning(spark):
    docs_df = documents(spark, ["a", "b", "c"] * 20, [1, 1, None] * 20)
    assert collect_sorted_rows(
        partition_into_blocks(docs_df).rows
    ) == collect_sorted_rows(partition_into_blocks(docs_df.repartition(5)).rows)
