"""Vectorized tokenization of text batches into NumPy arrays of word offsets and hashes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that flags the byte values matching a regular expression."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that flags positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def numbered(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes, assigned in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def lookup_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in ``sorted_keys`` and return the indices of the matches in each array."""
    if not len(sorted_keys):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    key_indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    match_indices = np.flatnonzero(sorted_keys[key_indices] == values)
    return match_indices, key_indices[match_indices]


class HashSet:
    """Sorted distinct hashes with a bitmap prefilter that cheaply rejects most non-members."""

    _BITS = np.uint64((1 << 20) - 1)

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._maybe = np.zeros(int(self._BITS) + 1, bool)
        self._maybe[hashes & self._BITS] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching hashes in ``values`` and in the set."""
        candidates = np.flatnonzero(self._maybe[(values & self._BITS).view(np.int64)])
        match_indices, hash_indices = lookup_sorted(values[candidates], self.hashes)
        return candidates[match_indices], hash_indices


class Words:
    """A batch of texts tokenized into maximal runs of ``word_bytes``, indexed across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``row[i]``. Text ``r`` has
    ``counts[r]`` words, starting at word ``first[r]``.
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = NOT_SPACE) -> None:
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def leading_bytes(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Pack ``counts[i]`` bytes (at most eight) from each ``starts[i]`` into an integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _BYTE_MASKS[np.minimum(counts, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.leading_bytes(self.starts, lengths)
            + lengths.view(np.uint64) * HASH_MULTIPLIER
        )
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = self.leading_bytes(
                self.starts[remaining] + offset, lengths[remaining] - offset
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunks)
            remaining = remaining[lengths[remaining] > offset + 8]
        hashes[remaining] = [
            xxhash.xxh3_64_intdigest(word)
            for word in self.spans(remaining, remaining + 1)
        ]
        return hashes

    def codes(self) -> np.ndarray:
        """Return a zero-based code per word. Codes are equal if and only if the bytes are equal."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return numbered(words_and_separators.take(2 * np.arange(len(self))))

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - size + 1, 0))

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word.

        Hashes of n-grams that extend past the end of a text are not meaningful.
        """
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        ngram_hashes = self.hashes.copy()
        for offset in range(1, size):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes += padded[offset : offset + len(self)]
        return mix64(ngram_hashes)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes from word ``starts[i]`` (inclusive) to word ``ends[i]`` (exclusive)."""
        data = self.data
        end_offsets = self.ends[ends - 1].tolist()
        return [
            data[start:end]
            for start, end in zip(self.starts[starts].tolist(), end_offsets)
        ]

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximal runs of words selected by ``mask``, as half-open spans."""
        indices = np.flatnonzero(mask)
        starts = run_starts(indices - np.arange(len(indices)), self.row[indices])
        return indices[starts], indices[starts] + np.diff(starts, append=len(indices))
