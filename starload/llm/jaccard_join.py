"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are counted across the corpus, and each document's shingles are sorted rarest first. Two
similar documents must share one shingle within a short prefix of their lists, two if the prefixes are
extended by one, and so on. A longer prefix reads more postings but leaves fewer candidates to verify,
so each document uses the length with the lowest estimated cost. Based on Wang, Li and Feng, "Can we
beat the prefix filtering?" (2012).

Near-duplicate clusters are not expanded into all their pairs. Documents are first compared with a
single leader per prefix shingle, which connects such a cluster in linear work. The full search that
follows only needs to compare different components, and misses no edge that could change them.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import (
    expand_runs,
    limit_arrow_batch_size,
    lengths_to_offsets,
    run_starts,
    mix64,
)
from starload.llm.blocks import (
    BLOCK_BYTES,
    partition_into_blocks,
    slots_to_owners,
    hashes_to_slots,
)
from starload.llm.link_groups import find_components
from starload.llm.selection import filter_and_deduplicate
from starload.llm.words import Words
from starload.operators.joins import broadcast_if_small, lookup, filter_by_batch_keys
from starload.sources.folders import materialize

_SHINGLE_DTYPE = np.dtype([("key", np.uint32), ("documents", np.uint32)])
_PROFILE_SCHEMA = """doc_id bigint, size bigint, matches bigint, prefix array<struct<token: bigint, rest: bigint>>,
    words string, digest binary"""
_PAIR_COLUMNS = ("doc_id", "other_id")

# Cost of verifying one shingle of a candidate, relative to reading one posting.
_VERIFY_COST = 0.25


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are similar if their `shingle_words`-word shingle sets have a Jaccard index of at least `percent`%.

    `max_matches` caps the overlap required of an extended prefix. It affects performance only, not results.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 4

    def __post_init__(self):
        if not (
            self.shingle_words > 0 and 0 < self.percent <= 100 and self.max_matches > 0
        ):
            raise ValueError(f"invalid {self}")

    def slack(self, overlap, total_size):
        """Return a margin that is non-negative if two sets with this overlap and combined size meet the threshold."""
        return (100 + self.percent) * overlap - self.percent * total_size


def find_similar_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component) for each row.

    Texts are compared in full, with A-Z lowercased. A text shorter than a shingle counts as one shingle. Null
    texts and texts with no words match nothing. Neither do rows with a null id, whose component is null. Rows
    with the same id are one node. Other columns are ignored, and empty input returns no rows. Shingles are
    counted and ordered by a 64-bit hash, and every match is verified against the actual words.
    """
    profiles = _build_profiles(docs, similarity, block_bytes)
    distinct, duplicate_pairs = _collapse_duplicates(profiles)
    leader_pairs = _verified(
        _leader_candidates(distinct, similarity), profiles, similarity
    )
    clusters = find_components(
        leader_pairs.select(*_PAIR_COLUMNS).union(duplicate_pairs)
    )
    candidates = _cross_component_candidates(
        _with_component(distinct, clusters), similarity
    )
    components = find_components(
        _verified(candidates, profiles, similarity)
        .select(*_PAIR_COLUMNS)
        .union(clusters)
    )
    labeled = _with_component(profiles.select("doc_id", "size"), components)
    return labeled.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the exact duplicates those texts represent.

    Input is handled as in `find_similar_components`. A pair has `doc_id`, `other_id` and `jaccard`, where each id
    is the smallest for its word sequence. A duplicate has its own `doc_id` and that canonical id as `other_id`.
    Near-duplicate clusters produce quadratically many pairs; `find_similar_components` avoids enumerating them.
    """
    profiles = _build_profiles(docs, similarity, block_bytes)
    distinct, duplicate_pairs = _collapse_duplicates(profiles)
    candidates = _cross_component_candidates(
        distinct.withColumn("component", F.col("doc_id")), similarity
    )
    return _verified(candidates, profiles, similarity).distinct(), duplicate_pairs


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each similarity component, unchanged. Identical rows appear once."""
    keep_flags = find_similar_components(docs, similarity).select(
        "doc_id", F.equal_null("doc_id", "component_id")
    )
    return filter_and_deduplicate(docs, F.col("doc_id"), keep_flags)


@dataclass(frozen=True)
class _PrefixBuilder:
    """Per-block operations for computing document prefixes."""

    similarity: SimilarityConfig
    owner_count: int

    def count_shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _rows, tokens = self._shingles(
            Words(pc.ascii_lower(block["text"].combine_chunks()))
        )
        slots, doc_counts = np.unique(
            hashes_to_slots(tokens, self.owner_count), return_counts=True
        )
        return slots_to_owners(slots), np.rec.fromarrays(
            [slots, doc_counts], dtype=_SHINGLE_DTYPE
        )

    def profile(self, block: pa.Table, frequencies: np.ndarray) -> pa.Table:
        """Compute each document's size and prefix. `rest` counts the shingles from a token to the end of the list.

        Tokens unique to one document are omitted. A document whose shortest prefix contains only such
        tokens can't match, and gets no prefix, `words` or `digest`. These are also omitted for duplicate
        rows, which share the matches of their first occurrence.
        """
        words = Words(pc.ascii_lower(block["text"].combine_chunks()))
        rows, tokens = self._shingles(words)
        doc_freq = frequencies.view(np.uint32)[
            np.unique(hashes_to_slots(tokens, self.owner_count), return_inverse=True)[1]
        ]
        sizes = np.bincount(rows, minlength=len(block))

        shared_idx = np.flatnonzero(doc_freq > 1)
        shared_idx = shared_idx[
            np.lexsort((tokens[shared_idx], doc_freq[shared_idx], rows[shared_idx]))
        ]
        shared_counts = np.bincount(rows[shared_idx], minlength=len(block))
        row, position = expand_runs(shared_counts)
        rest = shared_counts[row] - position

        min_overlap = -(-sizes * self.similarity.percent // 100)
        can_match = (
            (shared_counts >= min_overlap)
            & (sizes > 0)
            & (block["repeat"].to_numpy() == 0)
        )
        extension = min_overlap[row] - rest
        matches = self._cheapest_matches(
            row, extension, doc_freq[shared_idx] - 1, sizes, min_overlap
        )
        in_prefix = can_match[row] & (extension < self.similarity.max_matches)

        entries = pa.StructArray.from_arrays(
            [tokens[shared_idx][in_prefix].view(np.int64), rest[in_prefix]],
            ["token", "rest"],
        )
        offsets = lengths_to_offsets(
            np.bincount(row[in_prefix], minlength=len(block))
        ).astype(np.int32)
        normalized_texts = pc.if_else(can_match, words.joined(), None)
        digests = [
            text and hashlib.sha256(text).digest()
            for text in normalized_texts.cast(pa.binary()).to_pylist()
        ]
        columns = {
            "size": sizes,
            "matches": matches,
            "prefix": pa.ListArray.from_arrays(offsets, entries),
        }
        columns |= {"words": normalized_texts, "digest": pa.array(digests, pa.binary())}
        return pa.table({"doc_id": block["doc_id"], **columns})

    def _cheapest_matches(
        self, row, extension, posting_counts, sizes, min_overlap
    ) -> np.ndarray:
        """Choose each document's lowest-cost required prefix overlap. Each extra match adds one token to the prefix."""
        costs = []
        for matches in range(1, self.similarity.max_matches + 1):
            postings_read = np.bincount(
                row, posting_counts * (extension < matches), len(sizes)
            )
            # Each candidate accounts for `matches` of the postings read, which bounds the candidate count.
            cost = postings_read + _VERIFY_COST * sizes * (postings_read // matches)
            costs.append(np.where(matches <= min_overlap, cost, np.inf))
        return np.argmin(costs, axis=0) + 1

    def _shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each distinct shingle in each text."""
        width = self.similarity.shingle_words
        word_hashes = np.pad(words.hashes(), (0, width))
        rows, position = expand_runs(
            np.maximum(words.counts - width + 1, words.counts > 0)
        )
        starts = words.offsets[rows] + position
        word_counts = words.counts[rows]
        tokens = np.zeros(len(rows), np.uint64)
        for offset in range(width):
            tokens = mix64(
                tokens + word_hashes[starts + offset] * (offset < word_counts)
            )
        row_starts = run_starts(rows)
        for start, end in zip(
            row_starts.tolist(), [*row_starts[1:].tolist(), len(rows)]
        ):
            tokens[start:end].sort()
        distinct_idx = run_starts(rows, tokens)
        return rows[distinct_idx], tokens[distinct_idx]


def _document_frequencies(shingles: np.ndarray) -> np.ndarray:
    """Return the document frequency of each shingle.

    Shingles that collide in a slot are counted together, which changes their rank consistently across documents.
    """
    _keys, key_idx = np.unique(shingles["key"], return_inverse=True)
    return np.minimum(
        np.bincount(key_idx, shingles["documents"]), np.iinfo(np.uint32).max
    ).astype(np.uint32)[key_idx]


def _build_profiles(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    blocks = partition_into_blocks(docs, block_bytes)
    prefix_builder = _PrefixBuilder(similarity, blocks.count)
    frequencies = blocks.ask(
        prefix_builder.count_shingles, _SHINGLE_DTYPE, _document_frequencies
    )
    return materialize(
        blocks.apply(prefix_builder.profile, _PROFILE_SCHEMA, frequencies)
    )


def _collapse_duplicates(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the matchable profiles deduplicated by word sequence, and the (duplicate id, canonical id) pairs."""
    matchable = profiles.dropna(subset=["doc_id", "digest"]).drop("words")
    ids = matchable.select("doc_id", "digest")
    canonical_ids = ids.groupBy("digest").agg(F.min("doc_id").alias("other_id"))
    duplicates = materialize(
        lookup(ids, canonical_ids, "digest").filter("doc_id != other_id")
    )
    distinct = matchable.join(
        broadcast_if_small(duplicates, duplicates.count()),
        ["doc_id", "digest"],
        "left_anti",
    )
    return distinct, duplicates.select(*_PAIR_COLUMNS)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    component_lookup = broadcast_if_small(
        components.withColumnRenamed("node", "doc_id"), components.count()
    )
    return lookup(df, component_lookup, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _build_postings(
    profiles: DataFrame, similarity: SimilarityConfig, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Build the probe tokens and the inverted index from document prefixes.

    The larger document of a pair probes for the smaller. An indexed document needs more overlap than it would
    with an even smaller one, so a shorter prefix is indexed, extended to cover any required number of matches.
    """
    entries = profiles.select(
        "doc_id", "size", "matches", *extra_cols, F.inline("prefix")
    )
    probes = entries.filter(
        100 * (F.col("rest") + F.col("matches") - 1)
        >= similarity.percent * F.col("size")
    )
    index = (
        profiles.filter(
            similarity.slack(F.get("prefix", 0)["rest"], 2 * F.col("size")) >= 0
        )
        .select("doc_id", "size", *extra_cols, F.inline("prefix"))
        .filter(
            similarity.slack(
                F.col("rest") + similarity.max_matches - 1, 2 * F.col("size")
            )
            >= 0
        )
    )
    column_mapping = {"doc_id": "other_id"} | {
        name: f"other_{name}" for name in ("size", "rest", *extra_cols)
    }
    return probes, index.withColumnsRenamed(column_mapping)


def _leader_candidates(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each probe only with its token's leader: the indexed document with the most slack from that token on."""
    probes, index = _build_postings(profiles, similarity)
    slack = similarity.slack(F.col("other_rest"), F.col("other_size"))
    leaders = index.groupBy("token").agg(
        F.max(F.struct(slack, "other_id", "other_size", "other_rest")).alias("leader")
    )
    return _filter_by_prefix_overlap(
        lookup(probes, leaders.select("token", "leader.*"), "token"), similarity
    )


def _cross_component_candidates(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs that span different components.

    A component's postings are joined only if their similarity upper bound meets the threshold.
    """
    probes, index = _build_postings(profiles, similarity, "component")
    component_bounds = index.groupBy("token", "other_component").agg(
        F.min("other_size").alias("least_size"),
        F.max(similarity.slack(F.col("other_rest"), F.col("other_size"))).alias("room"),
    )
    size = F.col("size")
    prior_matches = F.col("matches") - 1
    viable_probes = lookup(probes, component_bounds, "token").filter(
        (F.col("component") != F.col("other_component"))
        & (F.col("least_size") <= size)
        & (F.col("room") + similarity.slack(prior_matches, size) >= 0)
        & (
            similarity.slack(F.col("rest") + prior_matches, size + F.col("least_size"))
            >= 0
        )
    )
    hits = lookup(viable_probes, index, ["token", "other_component"])
    return _filter_by_prefix_overlap(
        hits.filter("other_size < size OR other_size = size AND other_id < doc_id"),
        similarity,
    )


def _filter_by_prefix_overlap(
    hits: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs sharing the probe's required number of tokens, counting only those that pass the positional filter."""
    max_overlap = F.least("rest", "other_rest") + F.col("matches") - 1
    can_match = (
        similarity.slack(
            F.least(max_overlap, "size", "other_size"),
            F.col("size") + F.col("other_size"),
        )
        >= 0
    )
    valid_hits = hits.filter(can_match & (F.col("doc_id") != F.col("other_id")))
    hit_counts = valid_hits.groupBy("doc_id", "other_id", "matches").count()
    return hit_counts.filter("count >= matches").select("doc_id", "other_id")


def _verified(
    candidates: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact `jaccard` computed from the words."""

    def to_shingles(text: pa.Scalar) -> set:
        words = text.as_py().split(b" ")
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(similarity.shingle_words, len(words)))
                ]
            )
        )

    def score_pair(left: set, right: set) -> float | None:
        overlap = len(left & right)
        total_size = len(left) + len(right)
        return (
            overlap / (total_size - overlap)
            if similarity.slack(overlap, total_size) >= 0
            else None
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = map(
                score_pair,
                map(to_shingles, batch["doc_id_words"]),
                map(to_shingles, batch["other_id_words"]),
            )
            yield batch.select(_PAIR_COLUMNS).append_column(
                "jaccard", pa.array(scores, pa.float64())
            ).drop_null()

    limit_arrow_batch_size(candidates.sparkSession)
    pairs = with_texts = materialize(candidates)
    texts = profiles.dropna(subset="words").select(
        "doc_id", F.col("words").cast("binary")
    )
    for key in _PAIR_COLUMNS:
        with_texts = lookup(
            with_texts,
            filter_by_batch_keys(texts.toDF(key, f"{key}_words"), pairs, key),
            key,
        )
    return with_texts.mapInArrow(
        verify_batches, "doc_id bigint, other_id bigint, jaccard double"
    )
