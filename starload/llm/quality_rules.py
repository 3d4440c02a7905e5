"""Quality rules based on length and repetition thresholds and a hashed n-gram likelihood ratio.

Byte n-grams are hashed into buckets and counted over all trusted documents and over the whole corpus.
A document's per-n-gram log-likelihood ratio between these two multinomials is near or above 0 if it
resembles trusted text, and strongly negative if its n-grams occur only in the raw corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starload.llm.batches import (
    byte_view,
    lengths_to_offsets,
    iter_text_slices,
    valid_utf8_text,
    valid_window_mask,
    with_text_columns,
)
from starload.llm.selection import with_membership_flag
from starload.llm.words import Words

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"

_RESULT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, log_ratio double"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and n-gram model settings. `min_log_ratio` is in nats per n-gram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    repeat_window: int = 3
    min_log_ratio: float = -0.25
    gram_bytes: int = 3
    bucket_bits: int = 18


def apply_rules(
    docs_df: DataFrame, trusted_ids_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each full `text` and a `kept` flag. `trusted_ids_df` lists the trusted `doc_id`s.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line), `n_repeat_words` (words in windows that occur more than once in the text) and
    `log_ratio`. `base_failed` is true if there are too few words or too many repeated words. A document that passes
    both checks is kept if its log ratio is at least the threshold. Null and empty texts get zero metrics and fail.
    Without trusted text, all log ratios are 0. All rows are counted and returned, including duplicates and rows
    with a null id. Other columns are preserved, but existing columns with an output name are replaced.
    """
    broadcast_log_ratios = docs_df.sparkSession.sparkContext.broadcast(
        fit_log_ratios(docs_df, trusted_ids_df, rules)
    )
    return with_text_columns(
        docs_df,
        lambda: partial(_evaluate_rules, rules, broadcast_log_ratios.value),
        _RESULT_SCHEMA,
    )


def fit_log_ratios(
    docs_df: DataFrame, trusted_ids_df: DataFrame, rules: QualityRules
) -> np.ndarray:
    """Compute the log ratio of each bucket's probability in trusted text to its probability in the full corpus."""
    num_buckets = 1 << rules.bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {
            False: np.zeros(num_buckets + 1, np.int64),
            True: np.zeros(num_buckets + 1, np.int64),
        }
        for batch in batches:
            for is_trusted, bucket_counts in counts.items():
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["trusted"], is_trusted))
                ):
                    bucket_counts += np.bincount(
                        ngram_buckets(*byte_view(texts), rules),
                        minlength=num_buckets + 1,
                    )
        raw_counts = counts[False] + counts[True]
        nonempty_buckets = np.flatnonzero(raw_counts[:num_buckets])
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets,
                "trusted": counts[True][nonempty_buckets],
                "raw": raw_counts[nonempty_buckets],
            }
        )

    flagged_df = with_membership_flag(
        docs_df.select("doc_id", valid_utf8_text().alias("text")),
        trusted_ids_df,
        "trusted",
    )
    partial_counts_df = flagged_df.drop("doc_id").mapInArrow(
        count_ngrams, "bucket bigint, trusted bigint, raw bigint"
    )
    buckets, trusted_counts, raw_counts = map(
        np.asarray,
        partial_counts_df.groupBy("bucket").sum("trusted", "raw").toArrow().columns,
    )
    # Scale raw counts to the trusted total, then apply add-one smoothing to both to limit the impact of rare n-grams.
    expected_counts = raw_counts * (trusted_counts.sum() / max(1, raw_counts.sum()))
    log_ratios = np.zeros(num_buckets + 1)
    log_ratios[buckets] = np.log((trusted_counts + 1) / (expected_counts + 1))
    return log_ratios


def ngram_buckets(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> np.ndarray:
    """Hash the n-gram at each byte to a bucket. N-grams that overrun their text map to one past the last bucket."""
    padded = np.pad(data, (0, rules.gram_bytes))
    hashes = np.zeros(len(data), np.uint32)
    for shift in range(rules.gram_bytes):
        hashes += padded[shift : shift + len(data)]
        hashes *= np.uint32(0x9E3779B1)
    hashes >>= np.uint32(32 - rules.bucket_bits)
    hashes[~valid_window_mask(offsets, rules.gram_bytes)] = 1 << rules.bucket_bits
    return hashes


def _evaluate_rules(
    rules: QualityRules, log_ratios: np.ndarray, texts: pa.Array
) -> dict:
    words = Words(texts)
    repeat_counts = words.sum_by_text(words.in_repeated_window(rules.repeat_window))
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_counts > rules.max_repeat_percent * words.counts
    )
    vocab_bytes, vocab_offsets = byte_view(words.vocabulary)
    symbol_counts = np.diff(
        lengths_to_offsets(np.isin(vocab_bytes, list(SYMBOLS)))[vocab_offsets]
    )

    data, offsets = byte_view(texts)
    ngram_log_ratios = log_ratios.take(ngram_buckets(data, offsets, rules))
    log_ratio_sums = np.array(
        [ngram_log_ratios[start:end].sum() for start, end in zip(offsets, offsets[1:])]
    )
    log_ratio = log_ratio_sums / np.maximum(1, np.diff(offsets) - rules.gram_bytes + 1)
    return {
        "n_words": words.counts,
        "word_chars": words.sum_by_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": words.sum_by_text(symbol_counts[words.ids]),
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (log_ratio >= rules.min_log_ratio),
        "log_ratio": log_ratio,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))
