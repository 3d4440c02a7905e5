"""Tests for the corpus pipeline stages run in sequence."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from starload.llm import queries
from starload.llm.byte_bpe import decode
from starload.sources.folders import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_injected_documents_are_removed_at_expected_stages(spark, small_store):
    sample_df = queries.read_table(spark, small_store, "documents")
    trusted_doc = (
        sample_df.join(queries.read_trusted_ids(spark, small_store), "doc_id")
        .orderBy("n_chars", ascending=False)
        .first()
    )
    # The low-quality text and the duplicates are synthetic test data.
    low_quality, duplicate, near_duplicate = (
        trusted_doc.text.replace(" ", "### "),
        trusted_doc.text.replace(" ", "  ", 3),
        f"{trusted_doc.text} More.",
    )
    injected = {9_001: low_quality, 9_002: duplicate, 9_003: near_duplicate}
    edge_cases = [*EDGE_CASE_TEXTS, generate_text(Random(0), 50_000)]
    extra_df = documents(
        spark,
        [*injected.values(), trusted_doc.text, *edge_cases],
        [*injected, trusted_doc.doc_id, None, *range(-len(edge_cases), -1)],
    )
    docs_df = input_df = with_conflicting_columns(
        sample_df.unionByName(extra_df, allowMissingColumns=True)
    )

    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, small_store))
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        )
    assert [
        sorted(id_counts.keys() & injected) for id_counts in id_counts_by_stage.values()
    ] == [[9_002, 9_003], [9_003], [], [], []]
    assert (
        id_counts_by_stage["quality_classifier"][trusted_doc.doc_id],
        id_counts_by_stage["jaccard_join"][trusted_doc.doc_id],
    ) == (2, 1)
    assert (
        id_counts_by_stage["source_mix"].keys()
        < id_counts_by_stage["jaccard_join"].keys()
        and max(id_counts_by_stage["source_mix"].values()) == 3
    )
    assert id_counts_by_stage["byte_bpe"] == id_counts_by_stage["source_mix"]


def test_output_decodes_to_distinct_corpus_documents(spark, small_store):
    result_df = corpus_pipeline.run(spark, small_store)
    texts = dict(read_sample_texts(small_store))
    decoded = dict(
        collect_sorted_rows(
            result_df.select(
                "doc_id", decode("token_ids", queries.tokenizer_file(queries.RANK_FILE))
            )
        )
    )
    assert len(set(decoded.values())) == len(decoded) > len(texts) / 3
    assert all(text.decode() == texts[doc_id] for doc_id, text in decoded.items())


@pytest.mark.parametrize("stage", [stage for _name, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_empty_output(spark, small_store, stage):
    assert stage(spark, documents(spark, [], source=[]), small_store).collect() == []


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.source_mix, queries.url_filter]
)
def test_dataframe_only_operators_avoid_python_execution(
    spark, small_store, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    materialize(query(spark, small_store))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))
