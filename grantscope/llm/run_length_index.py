"""A run-length encoded Burrows-Wheeler transform (BWT) of one shard's passages, sampled at run boundaries.

See Gagie, Navarro and Prezza (2020). Repetitive text has few runs, and the suffix array samples at
their boundaries are enough to recover the source and length of a match for every position.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from grantscope.llm.batches import sizes_to_offsets

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1


@dataclass(frozen=True)
class RunLengthIndex:
    """The BWT runs, each with the text positions of its first and last rows.

    ``symbols`` holds the text. Each passage is followed by a unique separator so that matches cannot
    cross passage boundaries. ``passage_starts`` holds the offset of each passage.
    """

    symbols: np.ndarray
    passage_starts: np.ndarray
    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, passages: Sequence[bytes]) -> "RunLengthIndex":
        """Build the suffix array, run-length encode the BWT, and retain only the samples at run boundaries."""
        offsets = sizes_to_offsets([len(passage) for passage in passages])
        separators = np.arange(len(passages))
        byte_symbols = np.frombuffer(b"".join(passages), np.uint8).astype(
            np.int32
        ) + len(passages)
        symbols = np.insert(byte_symbols, offsets[1:], separators)
        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        run_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        run_lengths = np.diff(run_starts, append=len(symbols))
        samples = suffix_array[run_starts], suffix_array[run_starts + run_lengths - 1]
        return cls(
            symbols, offsets[:-1] + separators, bwt[run_starts], run_lengths, *samples
        )

    def matching_statistics(
        self, runs_at_once: int = 2**14
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(positions, sources, lengths)`` in text order: each suffix's longest match among smaller suffixes.

        That match is the preceding suffix array entry. Within a run, it is the previous position's match
        without its first symbol. At a run head, it is the last sample of the previous run, so symbols
        only need to be compared at run heads.
        """
        order = np.argsort(self.first_samples)
        run_heads = self.first_samples[order]
        run_sources = self.last_samples[order - 1]
        head_gaps = np.diff(run_heads, append=len(self.symbols))
        padded = np.pad(self.symbols, (0, len(self.symbols) + 8))
        for offset in range(0, len(run_heads), runs_at_once):
            heads, sources, gaps = (
                values[offset : offset + runs_at_once]
                for values in (run_heads, run_sources, head_gaps)
            )
            positions = np.arange(heads[0], heads[-1] + gaps[-1])
            match_ends = heads + _common_prefix_lengths(padded, heads, sources)
            yield positions, positions + np.repeat(sources - heads, gaps), np.repeat(
                match_ends, gaps
            ) - positions

    def repeated_starts(self, length: int) -> np.ndarray:
        """Return a boolean mask of the positions whose next ``length`` symbols also start at an earlier position."""
        all_positions = np.arange(len(self.symbols))
        roots = all_positions.copy()
        for positions, sources, lengths in self.matching_statistics():
            roots[positions] = np.where(lengths >= length, sources, positions)
        # Long matches link all occurrences of a substring; use pointer jumping to find the root of each chain.
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        first_occurrences = all_positions.copy()
        np.minimum.at(first_occurrences, roots, all_positions)
        return first_occurrences[roots] < all_positions


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"An index holds at most {MAX_SYMBOLS} symbols, not {size}")
    position_bits = size.bit_length()
    positions = np.arange(size)
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = int(ranks.max()).bit_length() or 1
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = keys & (2**position_bits - 1)
        keys >>= position_bits
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        ranks[order] = sizes_to_offsets(is_new_rank)
        prefix_length *= ranks_per_key


def _common_prefix_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of positions, comparing in doubling strides."""
    lengths = np.zeros(len(left), np.int64)
    pending = np.flatnonzero(left != right)
    offset = 0
    stride = 8
    while len(pending):
        windows = sliding_window_view(padded, stride)
        mismatches = windows[left[pending] + offset] != windows[right[pending] + offset]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[pending] = offset + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset += stride
        stride = offset
    return lengths
