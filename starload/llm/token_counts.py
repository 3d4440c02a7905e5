"""Token counting for SentencePiece BPE models, without materializing each document's token ids.

A piece can't span a byte pair that appears in no vocabulary piece, so texts are split at those
boundaries into pre-tokens, which tokenize independently. Piece counts are computed once per distinct
pre-token in the corpus and joined to each document's pre-token frequencies. The most frequent
pre-tokens are broadcast instead, since they would be the join's hot keys and most of its rows.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starload.llm.batches import (
    byte_view,
    to_binary_array,
    lengths_to_offsets,
    iter_text_slices,
    valid_utf8_text,
    with_text_columns,
)
from starload.operators.joins import lookup
from starload.sources.folders import materialize

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PROFILE_SCHEMA = "n_bytes bigint, n_tokens bigint, rare array<struct<pre_token: binary, frequency: bigint>>"

# The model is a serialized protobuf, so appended fields override earlier ones. These bytes encode
# normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }.
_PRESERVE_WHITESPACE_PROTO = bytes.fromhex("1a04 1800 2000")

# Longer pre-tokens rarely repeat, so they are tokenized locally and never shuffled or broadcast.
_LONG_PRE_TOKEN_BYTES = 48


class PieceCounter:
    """Wraps a byte-fallback BPE model, exposing pre-tokenization and piece counting as separate steps."""

    def __init__(self, model: bytes):
        self._normaliser = SentencePieceProcessor(model_proto=model)
        self._encoder = encoder = SentencePieceProcessor(
            model_proto=model + _PRESERVE_WHITESPACE_PROTO
        )
        non_byte_ids = [
            piece_id
            for piece_id in range(len(encoder))
            if not encoder.is_byte(piece_id)
        ]
        if len(non_byte_ids) == len(encoder):
            raise ValueError(
                "the model needs byte fallback, or else unknown characters merge across pre-tokens"
            )
        self._joinable = np.zeros((256, 256), bool)
        # Never split before a UTF-8 continuation byte, so characters stay intact.
        self._joinable[:, 0x80:0xC0] = True
        data, offsets = byte_view(
            pc.replace_substring(
                pa.array(encoder.id_to_piece(non_byte_ids)), _SPACE_MARK, " "
            )
        )
        interior_idx = np.setdiff1d(np.arange(len(data)), offsets, assume_unique=True)
        self._joinable[data[interior_idx - 1], data[interior_idx]] = True

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as one ordered array, and each text's offsets into it."""
        normalised = [
            self._normaliser.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = byte_view(pa.array(normalised, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        encoded = self._encoder.encode(
            pre_tokens.cast(pa.string()).to_pylist(), num_threads=1
        )
        return np.fromiter(map(len, encoded), np.int64, len(pre_tokens))


def count_tokens(
    docs: DataFrame, model_file: str, max_broadcast_pre_tokens: int = 1 << 18
) -> DataFrame:
    """Return each row's `doc_id` with the byte length (`n_bytes`) and token count (`n_tokens`) of its full `text`.

    BOS and EOS tokens are not counted, and special token names are treated as plain text. Null and empty texts
    count as 0. Duplicate rows and rows with a null id each get their own count. Other columns are ignored, and
    an empty input returns no rows. Executors don't need access to the model file. `max_broadcast_pre_tokens`
    limits how many pre-tokens (up to 48 bytes each) are broadcast and does not affect the result.
    """
    sc = docs.sparkSession.sparkContext
    model_broadcast = sc.broadcast(Path(model_file).read_bytes())

    @F.arrow_udf("bigint")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            pa.array, map(PieceCounter(model_broadcast.value).count_pieces, batches)
        )

    def find_broadcast_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_broadcast.value)
        return (
            _find_repeated_pre_tokens(counter, texts)
            for batch in batches
            for texts in iter_text_slices(batch[0])
        )

    candidates = docs.select(valid_utf8_text()).mapInArrow(
        find_broadcast_candidates, "pre_token binary, uses bigint"
    )
    frequent = _top_pre_tokens(candidates, max_broadcast_pre_tokens).withColumn(
        "pieces", count_pieces("pre_token")
    )
    frequent_broadcast = sc.broadcast(frequent.toArrow().combine_chunks())

    def create_profiler():
        return partial(
            _profile_texts,
            PieceCounter(model_broadcast.value),
            frequent_broadcast.value,
        )

    profiles = with_text_columns(
        docs.select("doc_id", "text"), create_profiler, _PROFILE_SCHEMA
    ).drop("text")
    profiles = materialize(profiles.withColumn("row", F.monotonically_increasing_id()))
    rare_pre_tokens = profiles.select("row", F.inline("rare"))
    piece_counts = (
        rare_pre_tokens.select("pre_token")
        .distinct()
        .withColumn("pieces", count_pieces("pre_token"))
    )
    by_row = lookup(rare_pre_tokens, piece_counts, "pre_token").groupBy("row")
    rare_totals = by_row.agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rest"))
    n_tokens = (F.col("n_tokens") + F.zeroifnull("rest")).alias("n_tokens")
    return profiles.join(rare_totals, "row", "left").select(
        "doc_id", "n_bytes", n_tokens
    )


def _top_pre_tokens(frequencies: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent pre-tokens. A histogram cutoff avoids collecting them in one task."""
    bucket = F.floor(16 * F.log2(F.sum("uses"))).alias("level")
    bucketed = materialize(frequencies.groupBy("pre_token").agg(bucket))
    for bucket, count in sorted(
        bucketed.groupBy("level").count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return bucketed.filter(F.col("level") > bucket).select("pre_token")
    return bucketed.select("pre_token")


def _find_repeated_pre_tokens(counter: PieceCounter, texts: pa.Array) -> pa.RecordBatch:
    """Return the short pre-tokens that occur more than once in a slice. Only these are broadcast candidates."""
    pre_tokens, _offsets = counter.pre_tokens(texts)
    frequencies = np.bincount(pre_tokens.indices.to_numpy())
    is_candidate = (frequencies > 1) & (
        pc.binary_length(pre_tokens.dictionary).to_numpy() <= _LONG_PRE_TOKEN_BYTES
    )
    return pa.record_batch(
        {"pre_token": pre_tokens.dictionary, "uses": frequencies}
    ).filter(pa.array(is_candidate))


def _profile_texts(counter: PieceCounter, frequent: pa.Table, texts: pa.Array) -> dict:
    """Compute each text's token count for frequent and long pre-tokens, and the frequencies of the remaining ones."""
    pre_tokens, offsets = counter.pre_tokens(texts)
    distinct = pre_tokens.dictionary
    pre_token_ids = pre_tokens.indices.to_numpy()
    piece_counts = (
        frequent["pieces"]
        .take(pc.index_in(distinct, frequent["pre_token"]))
        .fill_null(0)
        .to_numpy()
        .copy()
    )
    long_ids = np.flatnonzero(
        pc.binary_length(distinct).to_numpy() > _LONG_PRE_TOKEN_BYTES
    )
    piece_counts[long_ids] = counter.count_pieces(distinct.take(long_ids))

    known_counts = piece_counts[pre_token_ids]
    rare_idx = np.flatnonzero(known_counts == 0)
    text_idx = np.searchsorted(offsets, rare_idx, "right") - 1
    packed_keys, frequencies = np.unique(
        text_idx << 32 | pre_token_ids[rare_idx], return_counts=True
    )
    rare_pre_tokens = pa.StructArray.from_arrays(
        [distinct.take(packed_keys & 0xFFFFFFFF), frequencies],
        ["pre_token", "frequency"],
    )
    rare_offsets = lengths_to_offsets(
        np.bincount(packed_keys >> 32, minlength=len(texts))
    ).astype(np.int32)
    return {
        "n_bytes": pc.binary_length(texts),
        "n_tokens": np.diff(lengths_to_offsets(known_counts)[offsets]),
        "rare": pa.ListArray.from_arrays(rare_offsets, rare_pre_tokens),
    }
