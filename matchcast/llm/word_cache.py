"""A cache of token ids that avoids re-encoding repeated words."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchcast.llm.batches import TokenizedTexts, hash_texts, list_sizes, to_list_array

CACHE_BYTES = 64 * 1024 * 1024

_WORDS_PER_CALL = 10_000


class WordCache:
    """A word-to-token-id cache backed by flat arrays, cleared once it exceeds `capacity` bytes.

    `encode` maps each word to a list of 32-bit token ids. Lookups use binary search on sorted
    hashes, then compare the full word to guard against hash collisions.
    """

    def __init__(
        self, encode: Callable[[Sequence[str]], pa.Array], capacity: int = CACHE_BYTES
    ):
        self._encode = encode
        self._capacity = capacity
        self._clear()

    def ids_of(self, words: TokenizedTexts, num_texts: int) -> pa.ListArray:
        """Return the concatenated token ids of the words in each of the `num_texts` texts."""
        if (
            self._words.nbytes + self._ids.nbytes + 12 * len(self._words)
            > self._capacity
        ):
            self._clear()
        entry_indices = self._entries(words.vocabulary)
        ids_per_word = self._ids.take(entry_indices).take(words.codes)
        sizes = np.bincount(words.owners, list_sizes(ids_per_word), num_texts).astype(
            np.int64
        )
        return to_list_array(ids_per_word.flatten(), sizes)

    def _clear(self) -> None:
        self._words = pa.array([""], pa.string())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = hash_texts(self._words)
        self._entry_of_hash = np.zeros(1, np.int32)

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        hashes = hash_texts(vocabulary)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        entry_indices = np.empty(len(order), np.int32)
        entry_indices[order] = self._entry_of_hash.take(positions, mode="clip")
        is_mismatch = pc.not_equal(self._words.take(entry_indices), vocabulary)
        is_miss = is_mismatch.to_numpy(zero_copy_only=False)[order]
        miss_indices = order[is_miss]
        entry_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))

        new_words = vocabulary.take(miss_indices)
        encoded = [
            self._encode(
                new_words[start : start + _WORDS_PER_CALL].to_numpy(
                    zero_copy_only=False
                )
            )
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[miss_indices])
        self._entry_of_hash = np.insert(
            self._entry_of_hash, positions[is_miss], entry_indices[miss_indices]
        )
        return entry_indices
