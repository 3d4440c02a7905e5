"""Exact substring deduplication across documents, using a bucketed suffix array.

A *window* is the first `min_length` bytes of a suffix. Its *anchor* is its minimizer: the substring of about
half that length with the smallest hash, so equal windows have the same anchor at the same offset. Adjacent
windows usually share an anchor and are shuffled together as one short *context*.

1. Count anchors across the corpus. A window whose anchor occurs in only one document can't be a duplicate.
2. Shuffle the remaining contexts to their anchor's owner, which sorts their suffixes (`suffix_sort`). Equal
   windows end up adjacent, and each is flagged if it also occurs under a smaller document id. To handle skew,
   the windows of a hot anchor are partitioned individually by their own hash.
3. Remove the duplicate windows from the documents in each block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from starload.llm.batches import (
    byte_view,
    to_binary_array,
    expand_runs,
    lengths_to_offsets,
    run_starts,
    mix64,
    valid_window_mask,
)
from starload.llm.blocks import (
    BLOCK_BYTES,
    partition_into_blocks,
    slots_to_owners,
    hashes_to_slots,
)
from starload.llm.suffix_sort import HASH_BASES, powers, sort_suffixes

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
_ANCHOR_DTYPE = np.dtype(
    [("key", np.uint32), ("occurrences", np.uint32), ("in_several", bool)]
)
_UNIQUE, _SHARED, _HOT = range(3)
_MAX_DOC_ID = np.iinfo(np.int64).max

# Batch sizes for hashing bytes and for expanding or sorting contexts.
_CHUNK_BYTES = 1 << 15
_CONTEXTS_AT_ONCE = 1 << 15


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` (byte offsets, end
    exclusive) and `kept_bytes`, which may contain partial characters. Substrings are matched byte for byte
    against the original input and never cross document boundaries. Null texts are treated as empty, and long
    texts are not truncated. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Other columns are ignored, and an empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    blocks = partition_into_blocks(docs, block_bytes)
    finder = _RepeatedSpanFinder(
        min_length, blocks.count, hot_occurrences=block_bytes // 32
    )
    routes = blocks.ask(finder.count_anchors, _ANCHOR_DTYPE, finder.route_anchors)
    repeat_masks = blocks.ask(
        finder.send_contexts, finder.context_type, finder.find_repeats, routes
    )
    return blocks.apply(finder.cut_spans, _RESULT_SCHEMA, routes, repeat_masks)


@dataclass(frozen=True)
class _Runs:
    """Runs of consecutive windows in a block that share an anchor, located `lead` bytes after the run's start."""

    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    slot: np.ndarray

    def __getitem__(self, index) -> "_Runs":
        return _Runs(
            self.start[index], self.windows[index], self.lead[index], self.slot[index]
        )


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    """The per-block and per-owner stages of span deduplication."""

    length: int
    owner_count: int
    hot_occurrences: int

    @property
    def reach(self) -> int:
        """The maximum number of windows per run. Each takes one bit of the result bitmask."""
        return min(32, (self.length + 1) // 2)

    @property
    def context_type(self) -> np.dtype:
        header_fields = [
            ("doc_id", np.int64),
            ("key", np.uint32),
            ("windows", np.uint8),
            ("lead", np.uint8),
        ]
        return np.dtype([*header_fields, ("text", np.uint8, self.length + self.reach)])

    def count_anchors(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_view(block["text"].combine_chunks())
        runs = self._runs(data, offsets)
        runs = runs[np.argsort(runs.slot)]
        slot_starts = run_starts(runs.slot)
        row_idx = np.searchsorted(offsets, runs.start, "right")
        anchors = np.empty(len(slot_starts), _ANCHOR_DTYPE)
        anchors["key"] = runs.slot[slot_starts]
        anchors["occurrences"] = np.diff(slot_starts, append=len(row_idx))
        anchors["in_several"] = np.minimum.reduceat(
            row_idx, slot_starts
        ) != np.maximum.reduceat(row_idx, slot_starts)
        return slots_to_owners(runs.slot[slot_starts]), anchors

    def route_anchors(self, anchors: np.ndarray) -> np.ndarray:
        _keys, inverse = np.unique(anchors["key"], return_inverse=True)
        is_shared = np.bincount(inverse, 1 + anchors["in_several"]) > 1
        is_hot = np.bincount(inverse, anchors["occurrences"]) > self.hot_occurrences
        return np.select([~is_shared, ~is_hot], [_UNIQUE, _SHARED], _HOT).astype(
            np.uint8
        )[inverse]

    def send_contexts(
        self, block: pa.Table, routes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._contexts(block, routes)[:2]

    def find_repeats(self, contexts: np.ndarray) -> np.ndarray:
        """Return a bitmask per context, marking the windows that also occur under a smaller document id."""
        _unique_idx, distinct, inverse = _deduplicate_contexts(contexts)
        masks = np.zeros(len(distinct), np.uint32)
        anchor_order = np.argsort(distinct["key"])
        anchor_starts = run_starts(distinct["key"][anchor_order])
        for batch_idx in np.split(
            anchor_order,
            anchor_starts[run_starts(anchor_starts // _CONTEXTS_AT_ONCE)][1:],
        ):
            masks[batch_idx] = self._repeated_windows(distinct[batch_idx])
        return np.where(
            contexts["doc_id"] > distinct["doc_id"][inverse],
            _full_bit_mask(contexts["windows"]),
            masks[inverse],
        )

    def cut_spans(
        self, block: pa.Table, routes: np.ndarray, repeat_masks: np.ndarray
    ) -> pa.Table:
        data, offsets = byte_view(block["text"].combine_chunks())
        _owners, contexts, run_batches = self._contexts(block, routes)
        is_repeated = np.zeros(len(data), bool)
        for runs, doc_ids, idx in run_batches:
            masks = np.where(
                doc_ids > contexts["doc_id"][idx],
                _full_bit_mask(runs.windows),
                repeat_masks.view(np.uint32)[idx],
            )
            set_bits = np.flatnonzero(
                np.unpackbits(masks.astype("<u4").view(np.uint8), bitorder="little")
            )
            is_repeated[runs.start[set_bits // 32] + set_bits % 32] = True

        is_removed = ~_sliding_min(
            np.pad(~is_repeated, (self.length - 1, 0), constant_values=True),
            self.length,
        )
        bounds = np.union1d(run_starts(is_removed), offsets)
        starts = bounds[:-1][is_removed[bounds[:-1]]]
        ends = bounds[1:][is_removed[bounds[:-1]]]
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept_bytes": to_binary_array(
                    data[~is_removed],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> _Runs:
        """Group a block's windows by anchor position, breaking hash ties by the leftmost position."""
        ngram_size = self.length - self.reach + 1
        buffer_size = _CHUNK_BYTES + self.length
        base_powers = powers(HASH_BASES[0], buffer_size + 1)
        inverse_powers = powers(pow(HASH_BASES[0], -1, 1 << 64), buffer_size)
        position_mask = np.uint64((1 << buffer_size.bit_length()) - 1)
        is_valid_window = valid_window_mask(offsets, self.length)
        chunk_runs = [(*[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64))]
        for chunk_start in range(0, len(data) - self.length + 1, _CHUNK_BYTES):
            chunk = data[chunk_start : chunk_start + buffer_size - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * inverse_powers[: len(chunk)], out=prefix_sums[1:])
            hashes = (
                prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
            ) * base_powers[ngram_size : len(chunk) + 1]
            minimizers = _sliding_min(
                hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
                self.reach,
            )
            windows = np.flatnonzero(
                is_valid_window[chunk_start : chunk_start + len(minimizers)]
            )
            run_offsets = run_starts(minimizers[windows])
            starts = windows[run_offsets]
            anchor_pos = (minimizers[starts] & position_mask).astype(np.int64)
            slots = hashes_to_slots(mix64(hashes[anchor_pos]), self.owner_count)
            chunk_runs.append(
                (
                    chunk_start + starts,
                    np.diff(run_offsets, append=len(windows)),
                    anchor_pos - starts,
                    slots,
                )
            )
        return _Runs(*map(np.concatenate, zip(*chunk_runs)))

    def _candidates(
        self, padded: np.ndarray, runs: _Runs, routes: np.ndarray
    ) -> Iterator[_Runs]:
        """Yield batches of runs whose anchor occurs in other documents. Hot anchors get one run per window."""
        run_routes = routes[np.unique(runs.slot, return_inverse=True)[1]]
        shared_runs = runs[run_routes == _SHARED]
        hot_runs = runs[run_routes == _HOT]
        for batch_start in range(0, len(shared_runs.start), _CONTEXTS_AT_ONCE):
            yield shared_runs[batch_start : batch_start + _CONTEXTS_AT_ONCE]
        batch_size = _CONTEXTS_AT_ONCE // self.reach
        for batch_start in range(0, len(hot_runs.start), batch_size):
            run_idx, window_idx = expand_runs(
                hot_runs.windows[batch_start : batch_start + batch_size]
            )
            starts = hot_runs.start[batch_start + run_idx] + window_idx
            hashes = sliding_window_view(padded, self.length)[starts] @ powers(
                HASH_BASES[0], self.length
            )
            yield _Runs(
                starts,
                np.ones_like(starts),
                np.zeros_like(starts),
                hashes_to_slots(mix64(hashes), self.owner_count),
            )

    def _contexts(
        self, block: pa.Table, routes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Return a block's context owners, its distinct contexts, and (runs, doc ids, context indices) per batch."""
        data, offsets = byte_view(block["text"].combine_chunks())
        block_doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        width = self.length + self.reach
        padded = np.pad(data, (0, width))
        context_batches = [np.empty(0, self.context_type)]
        slots = [np.empty(0, np.uint64)]
        run_batches = []
        for runs in self._candidates(padded, self._runs(data, offsets), routes):
            doc_ids = block_doc_ids[np.searchsorted(offsets, runs.start, "right") - 1]
            in_context = np.arange(width) < (runs.windows + self.length - 1)[:, None]
            text = sliding_window_view(padded, width)[runs.start] * in_context
            contexts = np.rec.fromarrays(
                [doc_ids, runs.slot, runs.windows, runs.lead, text],
                dtype=self.context_type,
            )
            unique_idx, distinct, inverse = _deduplicate_contexts(contexts)
            run_batches.append(
                (runs, doc_ids, inverse + sum(map(len, context_batches)))
            )
            context_batches.append(distinct)
            slots.append(runs.slot[unique_idx])

        unique_idx, distinct, inverse = _deduplicate_contexts(
            np.concatenate(context_batches)
        )
        owners = slots_to_owners(np.concatenate(slots)[unique_idx])
        order = np.argsort(owners, kind="stable")
        sorted_inverse = np.argsort(order)[inverse]
        return (
            owners[order],
            distinct[order],
            [
                (runs, doc_ids, sorted_inverse[idx])
                for runs, doc_ids, idx in run_batches
            ],
        )

    def _repeated_windows(self, contexts: np.ndarray) -> np.ndarray:
        """Compute duplicate-window bitmasks by sorting suffixes, bucketed by anchor and offset from the anchor."""
        context_idx, window_idx = expand_runs(contexts["windows"])
        buckets = (
            contexts["key"].astype(np.int64)[context_idx] * self.reach
            + contexts["lead"][context_idx]
            - window_idx
        )
        order = np.argsort(buckets)
        bucket_sizes = np.diff(run_starts(buckets[order]), append=len(order))
        rows = np.ascontiguousarray(contexts["text"])
        suffix_array, ties = sort_suffixes(
            rows,
            (context_idx * rows.shape[1] + window_idx)[order],
            bucket_sizes,
            self.length,
        )

        context_idx, window_idx = np.divmod(suffix_array, rows.shape[1])
        doc_ids = contexts["doc_id"][context_idx]
        is_repeated = (
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(~ties))[np.cumsum(~ties) - 1]
        )
        return np.bincount(
            context_idx[is_repeated], 1 << window_idx[is_repeated], len(contexts)
        ).astype(np.uint32)


def _deduplicate_contexts(
    contexts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return representative indices, the distinct contexts (each with its smallest doc id), and inverse indices."""
    dedup_keys = np.column_stack([contexts["text"], contexts["windows"]])
    encoded = to_binary_array(
        dedup_keys, np.arange(len(dedup_keys) + 1) * dedup_keys.shape[1]
    ).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    unique_idx[inverse] = np.arange(len(inverse))
    np.minimum.at(min_doc_ids, inverse, contexts["doc_id"].copy())
    distinct = contexts[unique_idx]
    distinct["doc_id"] = min_doc_ids
    return unique_idx, distinct, inverse


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _full_bit_mask(window_counts: np.ndarray) -> np.ndarray:
    return ((1 << window_counts.astype(np.int64)) - 1).astype(np.uint32)
