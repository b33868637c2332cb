"""Wu-Manber (1994) multi-pattern matching over sequences of word ids."""

import numpy as np

from grantscope.llm.batches import (
    GOLDEN_GAMMA,
    expand_ranges,
    sizes_to_offsets,
    chunk_by_size,
)

_BLOCK_WORDS = 3
# Split the text into lanes whose cursors advance in lockstep, so NumPy can vectorize each step.
_LANE_WORDS = 128


class WuManber:
    """Matcher holding the shift table and suffix buckets for ``patterns``, a matrix with one pattern per row."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        n_patterns, self.length = patterns.shape
        self._block = min(_BLOCK_WORDS, self.length)
        self._table_bits = min(22, max(8, (8 * patterns.size).bit_length()))

        # The shift aligns the window's last block with its rightmost occurrence in any pattern.
        self._shifts = np.full(
            2**self._table_bits, self.length - self._block + 1, np.int16
        )
        words = patterns.ravel()
        row_starts = np.arange(n_patterns) * self.length
        for end in range(self._block - 1, self.length):
            self._shifts[self._block_hashes(words, row_starts + end)] = (
                self.length - 1 - end
            )

        suffix_hashes = self._block_hashes(words, row_starts + self.length - 1)
        self._bucket_members = np.argsort(suffix_hashes).astype(np.int32)
        self._bucket_starts = sizes_to_offsets(
            np.bincount(suffix_hashes, minlength=len(self._shifts))
        ).astype(np.int32)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row index of every match, including overlapping matches."""
        ends = self._possible_ends(text)
        buckets = self._block_hashes(text, ends)
        offsets = self._bucket_starts[buckets]
        sizes = self._bucket_starts[buckets + 1] - offsets
        matches = [np.empty((2, 0), np.int64)]
        for chunk in chunk_by_size(sizes, 2**20):
            starts = np.repeat(ends[chunk] - self.length + 1, sizes[chunk])
            rows = self._bucket_members[expand_ranges(offsets[chunk], sizes[chunk])]
            for column in range(self.length):
                is_match = text[starts + column] == self.patterns[rows, column]
                starts, rows = starts[is_match], rows[is_match]
            matches.append(np.stack([starts, rows]))
        starts, rows = np.concatenate(matches, axis=1)
        return starts, rows

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return candidate match end positions, where the shift is zero."""
        cursors = np.arange(self.length - 1, len(text), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(text))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(text, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + shifts.clip(min=1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(ends)

    def _block_hashes(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + words[ends - offset].astype(np.uint64)) * GOLDEN_GAMMA
        return (hashes >> np.uint64(64 - self._table_bits)).view(np.int64)
