"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*:
encoding the pair's bytes yields the same two tokens. Merges therefore don't need to be replayed. An
Aho-Corasick automaton finds the longest token at each position. The encoder accepts it if it is
compatible with the previous token, otherwise tries shorter ones, and backtracks if none fits. It
backtracks from each position at most once.
"""

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName
from starload.llm.batches import byte_view, with_text_columns

# Pre-tokenization pattern: contractions, words, numbers, other characters and whitespace, each encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16. tiktoken treats them as unassigned when splitting text.
_NEW_UNICODE_LETTERS = """0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEW_UNICODE_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
_NEW_UNICODE_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)", r"\\x{\1}", f"{_NEW_UNICODE_LETTERS} {_NEW_UNICODE_DIGITS}"
    )
    + "]"
)
_NONCHARACTER = "\uffff"

_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 1 << 17
_MAX_CACHED_CHARS = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Encoding lookup tables built from a rank file. Tokens are Latin-1 strings, one character per byte.

    `halves` maps a token to the pair merged to produce it, and `shorter` to its longest prefix reachable by merging.
    `automaton` matches the tokens reachable by merging and yields (rank, length) pairs.
    """

    ranks: dict[str, int]
    halves: dict[int, tuple[int, int]]
    shorter: dict[int, tuple[int, int]]
    automaton: ahocorasick.Automaton


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def prepare_vocabulary(byte_ranks: dict[bytes, int]) -> Vocabulary:
    """Build a vocabulary by recovering each token's merge from the ranks. All 256 bytes must be tokens."""
    ranks = {token.decode("latin-1"): rank for token, rank in byte_ranks.items()}
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    halves = {
        rank: pair
        for token, rank in ranks.items()
        if (pair := _find_last_merge(token, ranks))
    }
    if any(
        half in halves and half > rank for rank, pair in halves.items() for half in pair
    ):
        raise ValueError("the ranks are not in the order of merging")

    reachable = {
        token: rank
        for token, rank in ranks.items()
        if len(token) == 1 or rank in halves
    }
    automaton, shorter = ahocorasick.Automaton(), {}
    for token, rank in reachable.items():
        automaton.add_word(token, (rank, len(token)))
        prefixes = (
            (reachable[token[:end]], end)
            for end in range(len(token) - 1, 0, -1)
            if token[:end] in reachable
        )
        shorter[rank] = next(prefixes, (_NO_TOKEN, 0))
    automaton.make_automaton()
    return Vocabulary(ranks, halves, shorter, automaton)


def _find_last_merge(token: str, ranks: dict[str, int]) -> tuple[int, int] | None:
    """Merge a token's bytes in rank order and return the final pair, or None if no merge produces the token."""
    parts = list(token)
    while len(parts) > 2:
        rank, index = min(
            [
                (ranks.get(parts[i] + parts[i + 1], inf), i)
                for i in range(len(parts) - 1)
            ]
        )
        if rank == inf:
            return None
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


class Encoder(dict):
    """A bounded cache that maps split-pattern matches to packed 32-bit token ids, encoding them on a miss."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary
        self._remembered_chars = 0
        merges = {pair: rank for rank, pair in vocabulary.halves.items()}
        self.compatible = lru_cache(_MAX_CACHED_PAIRS)(
            partial(_is_compatible_pair, vocabulary.halves, merges)
        )

    def __missing__(self, match: str) -> bytes:
        self._remembered_chars += len(match)
        if self._remembered_chars > _MAX_CACHED_CHARS:
            self.clear()
            self._remembered_chars = len(match)
        packed = self[match] = array(
            "i", self.ids_of(match.encode().decode("latin-1"))
        ).tobytes()
        return packed

    def ids_of(self, piece: str) -> list[int]:
        """Encode bytes, given as a Latin-1 string, into token ids."""
        vocabulary = self._vocabulary
        is_compatible = self.compatible
        if piece in vocabulary.ranks:
            return [vocabulary.ranks[piece]]
        size, shorter = len(piece), vocabulary.shorter
        longest_matches = [(_NO_TOKEN, 0)] * (size + 1)
        for end_index, match in vocabulary.automaton.iter(piece):
            longest_matches[end_index + 1 - match[1]] = match

        tokens = []
        starts = []
        dead_ends = set()
        position = 0
        token, length = longest_matches[0]
        while position < size:
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position = starts.pop()
                token, length = shorter[tokens.pop()]
            elif position + length in dead_ends or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                token, length = shorter[token]
            else:
                tokens.append(token)
                starts.append(position)
                position += length
                token, length = longest_matches[position]
        return tokens


def _is_compatible_pair(halves: dict, merges: dict, left: int, right: int) -> bool:
    """Undo the merges at the token boundary, latest first, checking that no merge across it would apply earlier."""
    rank_limit = inf
    while merges.get((left, right), inf) >= rank_limit:
        if left in halves and (left > right or right not in halves):
            rank_limit, left = left, halves[left][1]
        elif right in halves:
            # Rank ties go to the leftmost merge, which here is the one across the boundary.
            rank_limit, right = right + 1, halves[right][0]
        else:
            return True
    return False


class Decoder:
    """Decodes lists of token ids to bytes. A null list, null id or unknown id yields null."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._known = pa.array(ranks.values(), pa.int64())
        self._spellings = pa.array(ranks.keys(), pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        tokens = self._spellings.take(pc.index_in(id_lists.flatten(), self._known))
        offsets = (
            np.append(0, pc.list_value_length(id_lists).fill_null(0))
            .cumsum()
            .astype(np.int32)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


class Codec:
    """Per-task encoder and decoder for slices of texts."""

    def __init__(self, vocabulary: Vocabulary, split_pattern: str):
        self._packed_ids = Encoder(vocabulary).__getitem__
        self._pattern = regex.compile(split_pattern)
        self.decode = Decoder(
            {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = map(
            self._split,
            texts.to_pylist(),
            pc.match_substring_regex(texts, _NEW_UNICODE_PATTERN).to_pylist(),
        )
        packed = [b"".join(map(self._packed_ids, matches)) for matches in pieces]
        data, offsets = byte_view(pa.array(packed, pa.large_binary()))
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view(np.int32)
        )

    def _split(self, text: str, has_new_unicode: bool) -> list[str]:
        if not has_new_unicode:
            return self._pattern.findall(text, concurrent=False)
        masked = pc.replace_substring_regex(
            text, _NEW_UNICODE_PATTERN, _NONCHARACTER
        ).as_py()
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def with_codec(
    docs: DataFrame,
    rank_file: str,
    func: Callable[[Codec, pa.Array], Mapping],
    schema_ddl: str,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the columns returned by `func(codec, texts)`, so token ids can be processed without leaving the task."""
    tables = docs.sparkSession.sparkContext.broadcast(
        vars(prepare_vocabulary(read_ranks(rank_file)))
    )
    return with_text_columns(
        docs,
        lambda: partial(func, Codec(Vocabulary(**tables.value), split_pattern)),
        schema_ddl,
    )


def encode(
    docs: DataFrame, rank_file: str, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the full `text` into a `token_ids` column, treating special tokens as ordinary text.

    Null and empty texts yield no ids, and runtime is linear even for text with no split points. All rows,
    including duplicates, are returned with their other columns; an existing `token_ids` is replaced. No shuffle
    is needed, and executors don't need access to the rank file. The split pattern must have no capturing
    groups, and uses the Unicode 16 letter and digit classes to match tiktoken.
    """

    def encode_texts(codec: Codec, texts: pa.Array) -> dict:
        return {"token_ids": codec.encode(texts)}

    return with_codec(
        docs, rank_file, encode_texts, "token_ids array<int>", split_pattern
    )


def decode(token_ids: ColumnOrName, rank_file: str) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
    decoder = Decoder(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            decoder(batch[start : start + 512])
            for batch in batches
            for start in range(0, len(batch), 512)
        )

    return decode_batches(token_ids)
