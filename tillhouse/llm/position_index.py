"""A bit-sliced position index for finding words at edit distance one.

For each position and letter, a bitset records which words have that letter there. A query is
scanned from left to right while four bitsets are maintained: the words that match exactly so far,
and those that match with one substitution, one insertion or one deletion. The last two look up a
position offset by one. Each step is a few AND and OR operations that process 64 words at a time.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.words import concat_ranges

_ONE, _ALL = np.uint64(1), np.uint64(2**64 - 1)
_LANES_PER_BATCH = 1 << 16


class PositionIndex:
    """An index over words of ``width`` letters, or ``width + 1`` where ``is_long`` is set.

    Each row of ``letters`` holds one word as ``width + 1`` character codes.
    """

    def __init__(self, letters: np.ndarray, is_long: np.ndarray) -> None:
        alphabet, self._letters = np.unique(letters, return_inverse=True)
        self._is_long = is_long
        self._width = letters.shape[1] - 1
        word_idx = np.arange(len(letters))
        slot = word_idx >> 6
        bit = _ONE << (word_idx & 63).astype(np.uint64)
        self._sets = np.zeros((self._width + 1, len(alphabet), slot[-1] + 1), np.uint64)
        for position, bitsets in enumerate(self._sets):
            np.bitwise_or.at(bitsets, (self._letters[:, position], slot), bit)
        self._long = np.zeros(slot[-1] + 1, np.uint64)
        np.bitwise_or.at(self._long, slot[is_long], bit[is_long])

    def near(
        self, starts: np.ndarray, ends: np.ndarray, at_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match count and first match within ``starts[i]:ends[i]`` for each word ``i``.

        Two short words match if they differ by one substitution, and a short and a long word if
        they differ by one insertion. An insertion after the end of the short word counts only where
        ``at_end`` is set. The first match is undefined where the count is 0.
        """
        first_slot = starts >> 6
        n_slots = ((ends - 1) >> 6) - first_slot + 1
        counts, first_matches = np.empty((2, len(starts)), np.int64)
        step = max(_LANES_PER_BATCH // int(n_slots.max()), 1)
        for batch in np.split(np.arange(len(starts)), range(step, len(starts), step)):
            # Each lane pairs one query with one 64-bit slot of the bitsets.
            query = np.repeat(batch, n_slots[batch])
            slot = concat_ranges(first_slot[batch], n_slots[batch])
            in_range = _high_bits_mask(starts[query] - 64 * slot) & ~_high_bits_mask(
                ends[query] - 64 * slot
            )
            matches = self._one_edit(query, slot, in_range, at_end[query])
            lowest_match = 64 * slot + np.bitwise_count(~matches & (matches - _ONE))
            offsets = np.cumsum(n_slots[batch]) - n_slots[batch]
            counts[batch] = np.add.reduceat(
                np.bitwise_count(matches), offsets, dtype=np.int64
            )
            first_matches[batch] = np.minimum.reduceat(
                np.where(matches, lowest_match, len(starts)), offsets
            )
        return counts, first_matches

    def _one_edit(
        self, query: np.ndarray, slot: np.ndarray, exact: np.ndarray, at_end: np.ndarray
    ) -> np.ndarray:
        substituted = inserted = deleted = np.zeros_like(exact)
        for position in range(self._width):
            letter = self._letters[query, position]
            has_letter = self._sets[position, letter, slot]
            mismatched = exact & ~has_letter
            exact = exact & has_letter
            substituted = (substituted & has_letter) | mismatched
            inserted = (inserted | mismatched) & self._sets[position + 1, letter, slot]
            deleted = (
                deleted & self._sets[max(position - 1, 0), letter, slot]
            ) | mismatched
        deleted &= self._sets[self._width - 1, self._letters[query, self._width], slot]
        inserted = inserted | exact * at_end
        deleted = deleted | exact * at_end
        long_mask = self._long[slot]
        return np.where(
            self._is_long[query],
            deleted & ~long_mask,
            (substituted & ~long_mask) | (inserted & long_mask),
        )


def _high_bits_mask(start_bit: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with every bit at or above ``start_bit`` set."""
    return np.where(
        start_bit < 64, _ALL << start_bit.clip(0, 63).astype(np.uint64), np.uint64(0)
    )
