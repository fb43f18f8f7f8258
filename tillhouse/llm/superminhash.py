"""Vectorized SuperMinHash signatures (Ertl, 2017) for batches of sets.

Each element visits the signature slots in its own random permutation, generating a candidate value
between ``j`` and ``j + 1`` for the slot at rank ``j``. This lowers the variance, as one element is
unlikely to supply the minimum for many slots. It also allows early termination: once all of a set's
slots are filled, no later rank can produce a smaller value.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.words import HASH_MULTIPLIER, mix64

_EMPTY_SLOT = np.iinfo(np.uint64).max
_HALF_WORD_BITS = np.uint64(32)


def compute_signatures(
    set_ids: np.ndarray, elements: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """Return an ``(n_sets, size)`` signature matrix for 64-bit ``elements`` grouped by ``set_ids``."""
    signatures = np.full((n_sets, size), _EMPTY_SLOT)
    # Unvisited slots per element, allocated only for elements still active after rank 0.
    unvisited = offsets = None
    for rank in range(size):
        hashes = mix64(
            elements + np.uint64((rank + 1) * int(HASH_MULTIPLIER) % (1 << 64))
        )
        swap_idx = rank + (
            (hashes >> _HALF_WORD_BITS) * np.uint64(size - rank) >> _HALF_WORD_BITS
        ).view(np.int64)
        if rank == 0:
            slot = swap_idx
        else:
            slot = unvisited[offsets + swap_idx]
            unvisited[offsets + swap_idx] = unvisited[offsets + rank]
        value = (
            hashes << _HALF_WORD_BITS >> _HALF_WORD_BITS
            | np.uint64(rank) << _HALF_WORD_BITS
        )
        np.minimum.at(signatures.ravel(), set_ids * size + slot, value)

        active = np.flatnonzero((signatures.max(axis=1) == _EMPTY_SLOT)[set_ids])
        if not len(active):
            break
        set_ids = set_ids[active]
        elements = elements[active]
        if rank == 0:
            offsets = np.arange(len(active)) * size
            unvisited = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(active)
            )
            unvisited[offsets + swap_idx[active]] = 0
        else:
            offsets = offsets[active]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Keys from different bands collide only by chance."""
    bands = signatures.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(bands), 1))
    for row in range(bands.shape[2]):
        keys = mix64(keys * HASH_MULTIPLIER + bands[:, :, row])
    return keys
