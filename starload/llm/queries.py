"""Queries that run each corpus operator on a full source table with production settings.

The source directory contains `documents.parquet` (doc_id, text, lang, source), `labels.parquet` (doc_id, quality)
and `pages.parquet` (page_id, url). Tokenizer files are loaded from the directory set in `TOKENIZER_DIR`.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.byte_bpe import Codec, with_codec
from starload.llm.exact_dedup import find_exact_duplicates
from starload.llm.jaccard_join import find_similar_components
from starload.llm.language_id import identify_languages, sample_references
from starload.llm.mixing import mix_sources
from starload.llm.quality_classifier import score_quality
from starload.llm.quality_rules import apply_rules
from starload.llm.span_dedup import remove_repeated_spans
from starload.llm.token_counts import count_tokens
from starload.llm.url_filter import classify_urls, build_rule_table

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096
PIECE_MODEL = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"

# Site-specific rules, which take precedence over the URL patterns.
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

# Block URLs with no prose content: gambling hosts, admin and checkout pages, and downloads.
URL_PATTERNS = dict.fromkeys(
    (
        "casino.*",
        "poker.*",
        "*/wp-admin/",
        "*/wp-login.php",
        "*/cgi-bin/",
        "*/checkout/",
        "*/*.exe$",
        "*/*.zip$",
    ),
    "block",
)


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table_name}.parquet")


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in `tokenizer_dir`, falling back to `TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def held_out() -> Column:
    """Flag the 20% of ids whose labels are held out from training. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_trusted_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_table(spark, source_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def quality_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality, using only trusted documents outside the holdout set as positives."""
    docs_df = read_table(spark, source_dir, "documents")
    scores_df = score_quality(
        docs_df, read_trusted_ids(spark, source_dir).filter(~held_out())
    )
    prediction = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores_df.select(
        "doc_id", held_out().alias("held_out"), "score", prediction.alias("predicted")
    )


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, source_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that occur in earlier documents."""
    return remove_repeated_spans(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix with source weights 5, 2, 1."""
    return mix_sources(
        read_table(spark, source_dir, "documents"), SOURCE_WEIGHTS
    ).report()


def url_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page using a matching site `rule`, falling back to a URL `pattern`."""
    pages_df = read_table(spark, source_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        pages_df, build_rule_table(spark, SITE_RULES, URL_PATTERNS)
    )
    is_site_rule = F.col("rule").isin(list(SITE_RULES))
    rule = F.when(is_site_rule, F.col("rule"))
    pattern = F.when(~is_site_rule, F.col("rule"))
    return classified_df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, training only on documents outside the holdout set."""
    docs_df = read_table(spark, source_dir, "documents")
    predictions_df = identify_languages(
        docs_df, sample_references(docs_df.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents into connected components using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_similar_components(read_table(spark, source_dir, "documents"))


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents that exceed the context window."""
    counts_df = count_tokens(
        read_table(spark, source_dir, "documents"),
        tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def byte_bpe(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    docs_df = read_table(spark, source_dir, "documents").select("doc_id", "text")
    output_schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return with_codec(
        docs_df, tokenizer_file(RANK_FILE, tokenizer_dir), _round_trip, output_schema
    ).drop("text")


def _round_trip(codec: Codec, texts: pa.Array) -> dict:
    encoded = codec.encode(texts)
    return {
        "n_tokens": encoded.value_lengths(),
        "ids_sha256": [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in encoded
        ],
        "decoded_sha256": [
            hashlib.sha256(text).hexdigest()
            for text in codec.decode(encoded).to_pylist()
        ],
    }


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the length, repetition and trusted-text similarity checks."""
    docs_df = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return apply_rules(docs_df, read_trusted_ids(spark, source_dir)).drop("text")
