"""Word tokenization of a text slice into integer arrays. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starload.llm.batches import lengths_to_offsets, valid_window_mask

WORD = r"[^\x20\x09-\x0D]+"


class Words:
    """The dictionary-encoded words of `texts`, in order. Word i is `vocabulary[ids[i]]`, from text `text_of[i]`."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(pc.binary_length(word_lists.flatten()), 0)
        self.strings = word_lists.flatten().filter(is_nonempty)
        encoded = self.strings.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.text_of = (
            pc.list_parent_indices(word_lists)
            .filter(is_nonempty)
            .to_numpy()
            .astype(np.int64)
        )
        self.counts = np.bincount(self.text_of, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def in_repeated_window(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        starts = np.flatnonzero(valid_window_mask(self.offsets, ngram_size))
        group_ids = self.text_of[starts]
        # Group n-grams by prefix, extending one word at a time and pruning any whose prefix is unique.
        for offset in range(ngram_size):
            prefix_keys = group_ids * len(self.vocabulary) + self.ids[starts + offset]
            group_ids = (
                pa.array(prefix_keys)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
            is_repeated = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        is_covered = np.zeros(len(self.ids), bool)
        for offset in range(ngram_size):
            is_covered[starts + offset] = True
        return is_covered

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.offsets, self.strings), " "
        )
