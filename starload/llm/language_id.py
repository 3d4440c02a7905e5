"""Language identification using cross-parsing entropy.

Each text is split into phrases, where a phrase is the longest match in a language's reference text. A suffix
automaton of the reference finds the matches in one step per byte. Cross-entropy is estimated as the phrase count
times the bits needed to index into the reference, and the language with the lowest estimate is predicted.
Based on Ziv and Merhav, "A measure of relative entropy between individual sequences" (1993).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.batches import (
    byte_view,
    lengths_to_offsets,
    valid_utf8_text,
    with_text_columns,
)
from starload.sources.folders import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_PASSAGE_CHARS = 256
# Texts are split into chunks of this size for vectorized parsing. Each chunk starts a new phrase.
CHUNK_BYTES = 256


@dataclass(frozen=True)
class Parser:
    """Transition table for a reference text's suffix automaton. A byte that ends a match starts the next one.

    `symbols` maps bytes to columns. Each `moves` entry is twice the next row's offset, plus 1 if a new phrase starts.
    """

    symbols: np.ndarray
    moves: np.ndarray
    bits_per_phrase: float

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix. Zero bytes are treated as padding."""
        state = np.zeros(chunks.shape[1], np.int32)
        phrase_counts = np.ones(chunks.shape[1], np.int32)
        for row in chunks:
            transition = self.moves.take(state + self.symbols.take(row))
            phrase_counts += transition & 1
            state = transition >> 1
        return phrase_counts


def sample_references(
    labelled_df: DataFrame,
    reference_bytes: int = 1 << 16,
    total_bytes: int = 1 << 20,
    seed: int = 0,
) -> dict[str, bytes]:
    """Build a reference text for each `lang` by sampling distinct passages from anywhere in its documents.

    Each reference is capped at `reference_bytes` or an equal share of `total_bytes`, whichever is smaller.
    Rows with a null language or no letters are ignored. Empty input produces no references.
    """
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text"), "doc_id"
    )
    valid_df = valid_df.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    lang_counts_df = materialize(valid_df.groupBy("lang").count())
    byte_quota = min(reference_bytes, total_bytes // max(1, lang_counts_df.count()))
    if byte_quota < _PASSAGE_CHARS:
        raise ValueError(
            f"{byte_quota} bytes for each language are too few; raise total_bytes or reference_bytes"
        )

    # Oversample to fill the quota, since short texts produce short passages.
    sample_size = 4 * byte_quota // _PASSAGE_CHARS
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.col("count")) < sample_size
    )
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages_df = (
        valid_df.join(F.broadcast(lang_counts_df), "lang")
        .filter(is_sampled)
        .select("lang", F.explode(passages).alias("text"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "text"), "text")
    )
    sample = (
        passages_df.distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= sample_size)
        .toArrow()
    )
    by_language = (
        sample.sort_by("place")
        .group_by("lang", use_threads=False)
        .aggregate([("text", "list")])
    )
    data, offsets = normalise_texts(
        pc.binary_join(by_language["text_list"].combine_chunks(), " ")
    )
    references = [
        data[start:end][:byte_quota].tobytes()
        for start, end in zip(offsets, offsets[1:])
    ]
    return dict(zip(by_language["lang"].to_pylist(), references))


def identify_languages(
    docs_df: DataFrame, references: Mapping[str, bytes]
) -> DataFrame:
    """Add `lang_pred`, the language with the lowest cross-entropy over the full `text`, and its `score`.

    The score is that language's normalised likelihood, from 0 to 1. Ties are broken by language name. Rows get
    `und` and a score of 0 if the text is null or has no letters, or if there are no references. All rows,
    including duplicates, and all other columns are preserved. Existing columns with an output name are replaced.
    """
    parser_tables = {
        language: vars(build_parser(references[language]))
        for language in sorted(references)
    }
    broadcast_tables = docs_df.sparkSession.sparkContext.broadcast(parser_tables)

    def build_predictor():
        return partial(
            _predict_languages,
            {
                language: Parser(**table)
                for language, table in broadcast_tables.value.items()
            },
        )

    return with_text_columns(docs_df, build_predictor, "lang_pred string, score double")


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of non-letter ASCII to one space. Return the bytes and offsets."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    is_separator = (data < ord("a")) | ((data > ord("z")) & (data < 0x80))
    is_redundant = is_separator & np.roll(is_separator, 1)
    is_redundant[offsets[offsets < len(data)]] = False
    return np.where(is_separator, _SPACE, data)[
        ~is_redundant
    ], offsets - np.searchsorted(np.flatnonzero(is_redundant), offsets)


def build_parser(reference: bytes) -> Parser:
    """Build a parser from the suffix automaton of a normalised reference text."""
    alphabet = sorted(set(reference))
    padding_symbol = len(alphabet)
    unknown_symbol = len(alphabet) + 1
    width = len(alphabet) + 2
    symbols = np.full(256, unknown_symbol, np.int32)
    symbols[alphabet], symbols[0] = np.arange(len(alphabet)), padding_symbol

    transitions = _build_suffix_automaton(
        symbols[np.frombuffer(reference, np.uint8)].tolist()
    )
    targets = np.zeros((len(transitions), width), np.int32)
    edges = [
        (state, symbol, target)
        for state, outgoing in enumerate(transitions)
        for symbol, target in outgoing.items()
    ]
    state, symbol, target = np.array(edges, np.int32).reshape(-1, 3).T
    targets[state, symbol] = target
    moves = np.where(targets > 0, 2 * width * targets, 2 * width * targets[0] + 1)
    moves[:, padding_symbol] = 0
    return Parser(symbols, moves.ravel(), float(np.log2(max(2, len(reference)))))


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 correspond exactly to the substrings of `symbols`."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = suffix_link[last] = transitions[state][symbol]
        if max_length[next_state] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            max_length.append(max_length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == next_state:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


def _predict_languages(parsers: Mapping[str, Parser], texts: pa.Array) -> dict:
    if not parsers:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    data, offsets = normalise_texts(texts)
    chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // CHUNK_BYTES))
    padded = np.zeros(chunk_offsets[-1] * CHUNK_BYTES, np.uint8)
    for dest, start, end in zip(
        (chunk_offsets * CHUNK_BYTES).tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        padded[dest : dest + end - start] = data[start:end]
    chunks = np.ascontiguousarray(padded.reshape(-1, CHUNK_BYTES).T)

    def estimate_cross_entropy(parser: Parser) -> np.ndarray:
        return parser.bits_per_phrase * np.diff(
            lengths_to_offsets(parser.count_phrases(chunks))[chunk_offsets]
        )

    bits = np.array([estimate_cross_entropy(parser) for parser in parsers.values()])
    has_letter = pc.match_substring_regex(texts, _LETTER)
    return {
        "lang_pred": pc.if_else(
            has_letter, pa.array(list(parsers)).take(bits.argmin(axis=0)), UNDETERMINED
        ),
        "score": pc.if_else(
            has_letter, 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0), 0.0
        ),
    }
