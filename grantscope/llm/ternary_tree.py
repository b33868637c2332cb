"""A ternary search tree (Bentley and Sedgewick, 1997) over integer sequences, stored in parallel lists.

Each node represents one distinct prefix. Its ``equal`` link points to the prefixes that are one symbol
longer, which form a binary search tree through their ``lower`` and ``higher`` links. Node 0 is the empty
prefix, so 0 also serves as the null link. All operations are iterative, so long sequences cannot overflow the stack.
"""

from collections.abc import Iterator, Sequence

ROOT = 0


class TernaryTree:
    """A tree built from sorted, distinct sequences. ``last_cells`` holds the terminal node of each sequence."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.symbols = [None]
        self.lower = [0]
        self.equal = [0]
        self.higher = [0]
        self.last_cells = [ROOT] * len(sequences)
        for index in iter_medians_first(len(sequences)):
            self.last_cells[index] = self._insert(sequences[index])

    def _insert(self, sequence: Sequence[int]) -> int:
        symbols, node = self.symbols, ROOT
        for symbol in sequence:
            links, prev_node = self.equal, node
            while (node := links[prev_node]) and symbols[node] != symbol:
                links = self.lower if symbol < symbols[node] else self.higher
                prev_node = node
            if not node:
                node = links[prev_node] = len(symbols)
                symbols.append(symbol)
                for child_links in (self.lower, self.equal, self.higher):
                    child_links.append(0)
        return node

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield ``(node, parent)`` for each non-root node, parents first. The parent is the prefix one symbol shorter."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node:
                yield node, parent
                stack += [
                    (self.higher[node], parent),
                    (self.equal[node], node),
                    (self.lower[node], parent),
                ]


def iter_medians_first(count: int) -> Iterator[int]:
    """Yield the indices below ``count``, each range's median before its halves, so that insertion stays balanced."""
    ranges = [(0, count)]
    while ranges:
        start, stop = ranges.pop()
        if start < stop:
            yield (median := (start + stop) // 2)
            ranges += [(start, median), (median + 1, stop)]
