"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes a session, the previous stage's output and the source directory. All stages except the last
preserve the input columns, regardless of their names, and empty input yields empty output. Texts are never
truncated. See the operators' docstrings for details on nulls, tie-breaking and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.byte_bpe import encode
from starload.llm.exact_dedup import drop_exact_duplicates
from starload.llm.jaccard_join import drop_near_duplicates
from starload.llm.mixing import mix_sources
from starload.llm.quality_classifier import drop_low_quality
from starload.llm.queries import (
    MIN_QUALITY_SCORE,
    RANK_FILE,
    SOURCE_WEIGHTS,
    held_out,
    read_table,
    tokenizer_file,
    read_trusted_ids,
)
from starload.sources.folders import materialize_step


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Null text is scored as empty, and duplicate rows are kept or dropped together."""
    return drop_low_quality(
        docs, read_trusted_ids(spark, sf_dir).filter(~held_out()), MIN_QUALITY_SCORE
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping one row with the lowest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words or a null id are retained."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, with up to three copies of a row under the same id. Drop rows with no words."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, into `doc_id`, `n_tokens` and `token_ids`. Null text has no tokens."""
    encoded = encode(docs, tokenizer_file(RANK_FILE))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("source_mix", source_mix),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = materialize_step(spark, stage, spark, docs, sf_dir)
    return docs
