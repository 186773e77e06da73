"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subtide.llm.words import hash_words, run_starts, mix64

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_RANK_SHIFT = 48
_ELEMENTS_PER_BATCH = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    sets = []
    for words in hash_words(pc.ascii_lower(texts)):
        num_shingles = max(len(words) - width + 1, 1)
        shingles = words[:num_shingles]
        for offset in range(1, min(width, len(words))):
            shingles = (
                shingles * np.uint64(_GOLDEN_GAMMA)
                + words[offset : offset + num_shingles]
            )
        shingles = np.sort(shingles)
        sets.append(shingles[run_starts(shingles)])
    return sets


def compute_signatures(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Return one SuperMinHash signature of length ``size`` per set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity. Each
    element generates its own permutation of the slots and assigns the j-th slot a candidate value
    of j plus a random fraction. Each slot keeps the minimum. Because an element uses each rank only
    once, slots are distributed more evenly than with independent hashes, which reduces variance.
    """
    signatures = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        first, last = set_ids[batch][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], elements[batch], set_ids[batch] - first
        )
    return signatures


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update signatures in place using vectorized Fisher-Yates shuffles, one rank at a time."""
    size = signatures.shape[1]
    slots = np.tile(np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements))
    offsets = np.arange(len(elements)) * size
    for rank in range(size):
        # Early stopping: a signature is final once all of its slots hold lower ranks.
        is_active = (signatures.max(axis=1) >> _RANK_SHIFT >= rank)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]
        if not len(elements):
            return
        hashes = mix64(elements + np.uint64(_GOLDEN_GAMMA * (rank + 1) % 2**64))
        swap_indices = (
            offsets + rank + ((hashes & 0xFFFFFF) * (size - rank) >> 24).view(np.int64)
        )
        selected_slots = slots[swap_indices]
        slots[swap_indices] = slots[offsets + rank]
        candidates = hashes >> (64 - _RANK_SHIFT) | np.uint64(rank << _RANK_SHIFT)
        np.minimum.at(
            signatures.reshape(-1), set_ids * size + selected_slots, candidates
        )


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return each signature's LSH buckets: a signed 64-bit hash of each band's index and values."""
    buckets = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    for values in np.hsplit(signatures, signatures.shape[1] // bands):
        buckets = mix64(mix64(buckets) ^ values)
    return buckets.view(np.int64)
