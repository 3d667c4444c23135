"""Word shingle sets, stored as sorted 64-bit hashes, and their MinHash signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchcast.llm.batches import (
    hash_texts,
    sizes_to_offsets,
    mix_bits,
    chunk_ranges,
    split_words,
)

# Small enough for a chunk of hashes to stay in the CPU cache across all permutations.
_HASHES_PER_PASS = 65_536


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than `words_per_shingle` words yields a single shingle of all its words.
    A text with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(
        len(words.codes) + (len(texts) + 1) * words_per_shingle, np.uint64
    )
    positions = np.arange(len(words.codes)) + words.owners * words_per_shingle
    padded[positions] = hash_texts(words.vocabulary)[words.codes]
    hashes = np.zeros(len(padded) - words_per_shingle, np.uint64)
    for shift in range(words_per_shingle):
        hashes = mix_bits(hashes + padded[shift : shift + len(hashes)])

    starts = sizes_to_offsets(word_counts + words_per_shingle)[:-1]
    sizes = np.maximum(word_counts - words_per_shingle + 1, word_counts > 0)
    signed = hashes.view(np.int64)
    return [
        _sorted_unique(signed[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    ]


def set_digests(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit digest of each set."""
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def min_hashes(sets: list[np.ndarray], num_perm: int, seed: int) -> np.ndarray:
    """Return one MinHash signature row of `num_perm` 32-bit values per set, or zeros if empty."""
    multipliers = (
        np.random.default_rng(seed).integers(0, 2**32, num_perm, np.uint32) | 1
    )
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    minima = np.zeros((num_perm, len(non_empty)), np.uint32)
    for start, stop in chunk_ranges(sizes[non_empty], _HASHES_PER_PASS):
        hashes = (
            np.concatenate([sets[row] for row in non_empty[start:stop]]).astype(
                np.uint32
            )
            | 1
        )
        offsets = sizes_to_offsets(sizes[non_empty[start:stop]])[:-1]
        permuted = np.empty_like(hashes)
        for multiplier, min_row in zip(multipliers, minima[:, start:stop], strict=True):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), offsets, out=min_row
            )
    signatures = np.zeros((len(sets), num_perm), np.uint32)
    signatures[non_empty] = minima.T
    return signatures


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
