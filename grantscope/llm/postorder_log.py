"""Merkle trees stored as append-only logs in postorder, so every node follows its last child.

Each group of ``fan_out`` siblings, or fewer at the end of a level, has the SHA-256 of their hexadecimal
digests as its parent, until one node remains. Postorder is the order in which nodes are completed, and
a node's position can be computed from the sizes of the subtrees before and below it. Tasks can
therefore write different ranges of one log in parallel, and a proof can locate its siblings without
any pointers.

``tree`` is the numeric id of a tree, ``place`` is a node's index within its level, and ``leaves`` is
the leaf count of the whole tree.
"""

import hashlib
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grantscope.llm.batches import rows_to_batches, batches_to_rows
from grantscope.primitives.joins import join_skewed
from grantscope.primitives.planning import large
from grantscope.workspace import Stage

DIGEST_LENGTH = 64
_NODES_ARROW_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("tree", "leaves", "level", "place", "position")
        ),
        ("digest", pa.string()),
        ("is_root", pa.bool_()),
    ]
)
NODES_SCHEMA = from_arrow_schema(_NODES_ARROW_SCHEMA)


@dataclass(frozen=True)
class Layout:
    """Position arithmetic for logs whose trees have at most ``height`` levels above their leaves."""

    fan_out: int
    height: int

    @classmethod
    def fitting(cls, max_leaves: int, fan_out: int) -> "Layout":
        """Return the smallest layout that fits trees of up to ``max_leaves`` leaves."""
        if fan_out < 2:
            raise ValueError("A node needs room for at least two children")
        return cls(
            fan_out,
            next(height for height in range(64) if fan_out**height >= max_leaves),
        )

    @property
    def widths(self) -> list[int]:
        """The number of leaves covered by a full node at each level."""
        return [self.fan_out**level for level in range(self.height + 1)]

    def position(self, width: Column, node_index: Column, leaf_count: Column) -> Column:
        """Return a node's log position: after the full subtrees to its left, and last in its own subtree."""
        first_leaf = node_index * width
        covered_leaves = F.least(width, leaf_count - first_leaf)
        preceding_counts = (
            _div(first_leaf, F.lit(level_width)) for level_width in self.widths
        )
        subtree_counts = (
            F.when(
                width >= level_width,
                _div(covered_leaves + (level_width - 1), F.lit(level_width)),
            ).otherwise(0)
            for level_width in self.widths
        )
        return reduce(operator.add, [*preceding_counts, *subtree_counts]) - 1

    def append(
        self, leaves: DataFrame, write: Stage, levels_per_tier: int
    ) -> list[DataFrame]:
        """Build logs from the ``digest`` values of ``leaves``, and ``write`` one :data:`NODES_SCHEMA` table per tier.

        For each aligned block of a level, a task appends the ``levels_per_tier`` levels above it. The
        block roots are the next tier's input, so each task reads only its own blocks.
        """
        block_size = self.fan_out**levels_per_tier
        tiers = []
        is_block_start = F.col("place") % block_size == 0
        start_position = F.when(
            is_block_start, self.position(F.lit(1), F.col("place"), F.col("leaves"))
        )
        nodes = leaves.withColumn("position", start_position)
        for base in range(0, max(self.height, 1), levels_per_tier):
            blocks = nodes.repartition(
                "tree", _div(F.col("place"), F.lit(block_size))
            ).sortWithinPartitions("tree", "place")
            inputs = blocks.select("tree", "leaves", "place", "position", "digest")
            tiers.append(
                write(
                    inputs.mapInArrow(
                        partial(
                            _build_node_batches,
                            self.fan_out,
                            base,
                            base + levels_per_tier,
                        ),
                        NODES_SCHEMA,
                    )
                )
            )
            nodes = tiers[-1].where(
                (F.col("level") == base + levels_per_tier) & ~F.col("is_root")
            )
        return tiers

    def steps(self, tree_id: Column, leaf_count: Column, leaf_index: Column) -> Column:
        """Return each sibling group (``run``) and the ``slot`` in it from leaf to root, for :meth:`with_siblings`."""

        def build_step(width: Column) -> Column:
            node_index = _div(leaf_index, width)
            slot = node_index % self.fan_out
            fields = {
                "tree": tree_id,
                "leaves": leaf_count,
                "width": width,
                "first": node_index - slot,
            }
            group = F.struct(
                *(value.cast("long").alias(name) for name, value in fields.items())
            )
            return F.struct(group.alias("run"), slot.cast("int").alias("slot"))

        widths = F.array(*(F.lit(width).cast("long") for width in self.widths))
        return F.transform(
            F.filter(widths, lambda width: width < leaf_count), build_step
        )

    def with_siblings(self, steps: DataFrame, log: DataFrame) -> DataFrame:
        """Add ``siblings``, the concatenated digests of each row's sibling group (``run``), fetching each group once."""
        group = F.col("run")
        last_index = F.least(
            group["first"] + self.fan_out - 1, _div(group["leaves"] - 1, group["width"])
        )
        members = (
            steps.select("run")
            .distinct()
            .withColumn("place", F.explode(F.sequence(group["first"], last_index)))
        )
        position = self.position(group["width"], F.col("place"), group["leaves"])
        sorted_siblings = F.sort_array(F.collect_list(F.struct("position", "digest")))
        sibling_groups = (
            large(members.select("run", "run.tree", position.alias("position")))
            .join(log, ["tree", "position"])
            .groupBy("run")
            .agg(F.concat_ws("", sorted_siblings["digest"]).alias("siblings"))
        )
        return join_skewed(large(steps), sibling_groups, ["run"])


def build_proof_step(siblings: Column, slot: Column) -> Column:
    """Build one Merkle proof step: the sibling digests ``before`` and ``after`` the one at ``slot``."""
    before = F.substring(siblings, 1, slot * DIGEST_LENGTH)
    return F.struct(
        before.alias("before"),
        F.substr(siblings, (slot + 1) * DIGEST_LENGTH + 1).alias("after"),
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf's digest and an array of :func:`build_proof_step` steps."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(
            F.concat(step["before"], digest, step["after"]), 256
        ),
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _build_node_batches(
    fan_out: int, base: int, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return rows_to_batches(
        _iter_completed_nodes(fan_out, base, top, batches_to_rows(batches)),
        _NODES_ARROW_SCHEMA,
    )


def _iter_completed_nodes(
    fan_out: int, base: int, top: int, inputs: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the nodes up to level ``top`` from whole blocks of level ``base``, buffering one sibling group per level.

    Only the first leaf of a block has an input position; later positions are incremented from it.
    """
    pending_siblings = {level: [] for level in range(base, top)}
    position = None
    for tree_id, leaf_count, node_index, input_position, digest in inputs:
        level, position = base, (
            position + 1 if input_position is None else input_position
        )
        is_last = (node_index + 1) * fan_out**base >= leaf_count
        if not base:
            yield tree_id, leaf_count, level, node_index, position, digest, leaf_count == 1
        while level < top and fan_out**level < leaf_count:
            siblings = pending_siblings[level]
            siblings.append(digest)
            if len(siblings) < fan_out and not is_last:
                break
            digest = hashlib.sha256("".join(siblings).encode()).hexdigest()
            siblings.clear()
            level, node_index, position = level + 1, node_index // fan_out, position + 1
            yield tree_id, leaf_count, level, node_index, position, digest, fan_out**level >= leaf_count
