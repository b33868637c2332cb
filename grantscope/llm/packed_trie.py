"""Prefix-compressed conversation storage, which uses the prefix trie to store each shared prefix once.

A node's turn is stored with the smallest ``conv_id`` among its members. Every other conversation references
its prefix from one with a smaller id, which may in turn reference the start of that prefix from another.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.prefix_trie import PrefixTrie
from grantscope.primitives.joins import join_skewed, union_by_name
from grantscope.primitives.planning import large
from grantscope.workspace import checkpoint_with_counts, stage


@dataclass(frozen=True)
class PackedTrie:
    """Prefix-compressed conversations, as two ordinary tables that can be written and read back.

    ``openings`` gives each ``conv_id`` the number of turns in its shared prefix (``borrowed``) and the
    conversation they come from (``lender``, null if there are none). ``turns`` holds the ``role`` and ``text``
    of its remaining turns, where ``turn`` is the 1-based position in the full conversation.
    """

    openings: DataFrame
    turns: DataFrame

    def unpacked(self) -> DataFrame:
        """Reconstruct all turns of all conversations, with the same columns as ``turns``."""
        stored_starts = self.openings.selectExpr(
            "conv_id AS lender", "borrowed + 1 AS first"
        )
        turn_refs = join_skewed(self._loans(), stored_starts, ["lender"]).select(
            "conv_id",
            "lender",
            F.explode(F.sequence("first", "borrowed")).alias("turn"),
        )
        prefix_turns = join_skewed(
            large(turn_refs),
            self.turns.withColumnRenamed("conv_id", "lender"),
            ["lender", "turn"],
        )
        return self.turns.unionByName(prefix_turns.drop("lender"))

    def _loans(self) -> DataFrame:
        """Return each conversation's direct and transitive ``lender`` references, with the last turn ``borrowed``.

        Each reference contributes at least one turn, so there are no more references than turns. The
        transitive closure is computed by path doubling: every iteration doubles the hops covered.
        """
        direct_refs, counts = checkpoint_with_counts(
            self.openings.where("borrowed > 0").withColumn("hops", F.lit(1))
        )
        refs = [direct_refs]
        max_hops = 1
        frontier_size = counts["rows"]
        while frontier_size:
            frontier = (
                refs[-1]
                .where(F.col("hops") == max_hops)
                .selectExpr("conv_id", "lender AS via")
            )
            extensions = (
                union_by_name(refs)
                .withColumnRenamed("conv_id", "via")
                .withColumn("hops", F.col("hops") + max_hops)
            )
            new_refs = join_skewed(frontier, extensions, ["via"]).drop("via")
            max_hops = 2 * max_hops
            new_refs, counts = checkpoint_with_counts(
                new_refs, far=F.col("hops") == max_hops
            )
            refs.append(new_refs)
            frontier_size = counts["far"]
        return union_by_name(refs).drop("hops")


def pack_trie(turns: DataFrame, trie: PrefixTrie) -> PackedTrie:
    """Keep one turn per node of ``trie``, built from ``turns`` by :func:`~grantscope.llm.prefix_trie.build_prefix_trie`.

    The total text size shrinks by exactly the root's ``saved_bytes``. As in the trie, a null role or text
    becomes empty, and tied and repeated turns are all kept. Rows without a ``conv_id`` are dropped, as are
    extra columns. Long texts are not truncated. A conversation without turns appears only in ``openings``.
    Empty input produces empty tables.
    """
    owners = trie.nodes.groupBy("conv_id").agg(
        F.min_by("parent_conv_id", "depth").alias("lender"),
        F.expr("greatest(min(depth) - 1, 0) AS borrowed"),
    )
    terminal_members = trie.ends.selectExpr(
        "explode(members) AS member", "conv_id AS lender", "depth AS borrowed"
    )
    fully_shared = terminal_members.where("member != lender").withColumnRenamed(
        "member", "conv_id"
    )
    prefix_refs = stage(
        union_by_name([owners, fully_shared]).withColumn(
            "lender", F.expr("if(borrowed > 0, lender, NULL)")
        )
    )

    content_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    normalized_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", *content_columns
    ).dropna(subset="conv_id")
    turn_number = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
        .cast("long")
    )
    suffix_turns = (
        normalized_turns.withColumn("turn", turn_number)
        .join(large(prefix_refs), "conv_id")
        .where("turn > borrowed")
    )
    return PackedTrie(
        prefix_refs, suffix_turns.select("conv_id", "turn", "role", "text")
    )
