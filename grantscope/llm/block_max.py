"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from grantscope.llm.batches import expand_ranges, sizes_to_offsets

# Bounds and scores sum the same values in different orders, so inflate bounds to allow for rounding error.
_ROUNDING_FACTOR = 1 + 1e-9


class BlockMaxIndex:
    """Inverted index that splits posting lists into blocks of consecutive examples, each with its maximum weight."""

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 64,
    ) -> None:
        """Build the index from parallel arrays of example IDs, term IDs and positive weights."""
        # Group examples by their highest-weight term to tighten the per-block upper bounds.
        weight_order = np.lexsort((terms, -weights, example_ids))
        unique_ids, first_indices = np.unique(
            example_ids[weight_order], return_index=True
        )
        example_order = np.argsort(terms[weight_order][first_indices], kind="stable")
        self._examples = unique_ids[example_order]
        positions = np.argsort(example_order)[np.searchsorted(unique_ids, example_ids)]

        self._block_size = block_size
        self._blocks = -(-len(unique_ids) // block_size)
        cells = terms * self._blocks + positions // block_size
        order = np.argsort(cells, kind="stable")
        self._slots = positions[order] % block_size
        self._weights = weights[order]
        # Store only non-empty (term, block) cells, so a large vocabulary needs no more space than its postings.
        self._cells, sizes = np.unique(cells, return_counts=True)
        self._cell_starts = sizes_to_offsets(sizes)
        self._term_starts = np.searchsorted(
            self._cells, np.arange(term_count + 1) * self._blocks
        )
        self._maxima = np.maximum.reduceat(self._weights, self._cell_starts[:-1])

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` examples by positive dot product, breaking ties by lowest ID.

        Blocks are scored in descending order of upper bound until no remaining block can reach the k-th best score.
        """
        sizes = self._term_starts[terms + 1] - self._term_starts[terms]
        cells = expand_ranges(self._term_starts[terms], sizes)
        weights = np.repeat(weights, sizes)
        bounds = (
            np.bincount(
                self._cells[cells] % self._blocks, weights * self._maxima[cells]
            )
            * _ROUNDING_FACTOR
        )
        pending_blocks = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = np.finfo(float).tiny
        batch_size = 8
        while len(pending_blocks):
            current_blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            dot_products = self._products(cells, weights, current_blocks)
            rows, slots = np.nonzero(dot_products >= threshold)
            top_ids = np.concatenate(
                [
                    top_ids,
                    self._examples[current_blocks[rows] * self._block_size + slots],
                ]
            )
            scores = np.concatenate([scores, dot_products[rows, slots]])
            top_indices = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
            if len(top_ids) == k:
                threshold = scores[-1]
                pending_blocks = pending_blocks[bounds[pending_blocks] >= threshold]
            batch_size *= 4
        return top_ids, scores

    def _products(
        self, cells: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute dot products for all examples in ``blocks`` from the query's weighted cells, one row per block."""
        block_to_row = np.full(self._blocks, -1)
        block_to_row[blocks] = np.arange(len(blocks))
        rows = block_to_row[self._cells[cells] % self._blocks]
        starts = self._cell_starts[cells]
        sizes = np.where(rows >= 0, self._cell_starts[cells + 1] - starts, 0)
        postings = expand_ranges(starts, sizes)
        output_indices = (
            np.repeat(rows, sizes) * self._block_size + self._slots[postings]
        )
        sums = np.bincount(
            output_indices,
            np.repeat(weights, sizes) * self._weights[postings],
            len(blocks) * self._block_size,
        )
        return sums.reshape(len(blocks), self._block_size)
