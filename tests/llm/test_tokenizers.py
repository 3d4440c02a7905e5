"""Tests for token counts and byte-level BPE against SentencePiece and tiktoken."""

import hashlib
import sys
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starload.llm import queries
from starload.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    Encoder,
    decode,
    encode,
    prepare_vocabulary,
    read_ranks,
)
from starload.llm.queries import PIECE_MODEL, RANK_FILE, tokenizer_file
from starload.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "a" * 30_001,
    " " * 999,
    "=-" * 700,
    generate_text(Random(0), 3_000).replace(" ", ""),
]
TEXTS += [generate_text(Random(1), 400_000)]
IDS = [None, 1, *range(1, len(TEXTS) - 1)]

FRAGMENTS = st.sampled_from(["the", "ing", " ", "..", "0", "é", "--"])
ANY_TEXT = st.text() | st.text("ab \n\u2581") | st.lists(FRAGMENTS).map("".join)


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def counter(pieces) -> PieceCounter:
    return PieceCounter(pieces.serialized_model_proto())


def build_tiktoken_encoding(
    rank_file: str = RANK_FILE, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = read_ranks(tokenizer_file(rank_file))
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request) -> tuple[Encoder, tiktoken.Encoding]:
    return Encoder(
        prepare_vocabulary(read_ranks(tokenizer_file(request.param)))
    ), build_tiktoken_encoding(request.param, "(?s).+")


@settings(deadline=None, max_examples=300)
@given(ANY_TEXT)
def test_pre_token_counts_sum_to_sentencepiece_count(pieces, counter, text):
    pre_tokens, _offsets = counter.pre_tokens(pa.array([text]))
    assert counter.count_pieces(pre_tokens.dictionary_decode()).sum() == len(
        pieces.encode(text)
    )


@pytest.mark.parametrize("broadcast", [0, 300])
def test_counts_match_sentencepiece_for_both_join_strategies(spark, pieces, broadcast):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, TEXTS, IDS)),
        tokenizer_file(PIECE_MODEL),
        broadcast,
    )
    texts = [text or "" for text in TEXTS]
    assert collect_sorted_rows(counts_df) == in_order(
        zip(IDS, [len(text.encode()) for text in texts], map(len, pieces.encode(texts)))
    )


def test_sample_corpus_counts_match_sentencepiece(spark, pieces, medium_store):
    counts = [
        (doc_id, len(text.encode()), len(pieces.encode(text)))
        for doc_id, text in read_sample_texts(medium_store)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, medium_store)) == [
        (*row, row[2] > 4096) for row in counts
    ]


@settings(deadline=None, max_examples=500)
@given(ANY_TEXT)
def test_backtracking_encoder_matches_merge_based_bpe(encoders, text):
    encoder, reference_encoder = encoders
    assert encoder.ids_of(
        text.encode().decode("latin-1")
    ) == reference_encoder.encode_ordinary(text)


def test_pre_tokenization_matches_tiktoken_for_all_letters_digits_and_whitespace():
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The contraction is a single pre-token after a letter or digit; any other character is grouped with the apostrophe.
    texts = [
        "'s ".join(characters[start : start + 50]) + "'s"
        for start in range(0, len(characters), 50)
    ]
    codec = Codec(
        prepare_vocabulary(read_ranks(tokenizer_file(RANK_FILE))), SPLIT_PATTERN
    )
    actual = codec.encode(pa.array(texts)).to_pylist()
    expected = map(build_tiktoken_encoding().encode_ordinary, texts)
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, actual, expected, strict=True)
        if actual_ids != expected_ids
    ] == []


def test_token_ids_match_tiktoken_and_round_trip(spark):
    rank_file = tokenizer_file(RANK_FILE)
    reference_encoder = build_tiktoken_encoding()
    encoded_df = encode(
        with_conflicting_columns(documents(spark, TEXTS, IDS)), rank_file
    )
    expected = [
        (doc_id, reference_encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in zip(IDS, TEXTS)
    ]
    assert collect_sorted_rows(
        encoded_df.select("doc_id", "token_ids", decode("token_ids", rank_file))
    ) == in_order(expected)


def test_sample_corpus_encoding_matches_tiktoken(spark, medium_store):
    reference_encoder = build_tiktoken_encoding()
    expected = []
    for doc_id, text in read_sample_texts(medium_store):
        token_ids = np.array(reference_encoder.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                hashlib.sha256(token_ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.byte_bpe(spark, medium_store)) == expected


def test_invalid_token_ids_decode_to_null(spark):
    rows = [(None,), ([64, None],), ([64, 10**6],), ([-1],), ([],), ([64, 65],)]
    token_ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = (
        token_ids_df.coalesce(1)
        .select(decode("ids", tokenizer_file(RANK_FILE)))
        .collect()
    )
    assert [text for (text,) in decoded] == [None, None, None, None, b"", b"ab"]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        prepare_vocabulary({b"a": 0})


def test_empty_input_returns_no_tokens(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_file(PIECE_MODEL)).collect() == []
    )
    assert encode(documents(spark, []), tokenizer_file(RANK_FILE)).collect() == []
