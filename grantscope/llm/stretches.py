"""Split very long conversations into segments, so that no single row or tree has to hold an entire conversation.

A segment is keyed by ``conv_id`` and ``start``, the number of preceding turns. All segments except a
conversation's last are full, and the last may be empty. Segments with the same prefix of turns share an ``anchor``
and form a subtrie. Its root has the same members, and therefore the same key, as the parent trie node it extends.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.primitives.joins import join_skewed, union_by_name
from grantscope.primitives.ranking import with_group_position
from grantscope.workspace import Stage

SEGMENT_KEY = ["conv_id", "start"]
# Default anchor and descendant totals for conversations that are not split.
UNSPLIT_DEFAULTS = {"anchor": "", "leaves_below": 0, "saved_below": 0}


def with_segment_starts(
    turns: DataFrame,
    long_conversations: DataFrame,
    turns_per_segment: int,
    stage_temp: Stage,
) -> DataFrame:
    """Add the segment ``start`` to each sortable ``turn`` of ``long_conversations``, which must have a turn ``count``."""
    ranked_turns = with_group_position(
        join_skewed(turns, long_conversations, ["conv_id"], "left_semi"),
        ["conv_id"],
        ["turn"],
        stage_temp,
    )
    segmented_turns = ranked_turns.selectExpr(
        "conv_id", "turn", f"place - place % {turns_per_segment} AS start"
    )
    last_segments = long_conversations.selectExpr(
        "conv_id", f"count - count % {turns_per_segment} AS start"
    )
    return union_by_name(
        [
            join_skewed(turns, long_conversations, ["conv_id"], "left_anti"),
            segmented_turns,
            last_segments,
        ]
    )


def compute_prefix_anchors(segments: DataFrame, turns_per_segment: int) -> DataFrame:
    """Return each segment of a split conversation with its ``anchor``, a 128-bit hash of all preceding ``turn_ids``."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hash_columns = {
        name: F.xxhash64(F.lit(name), "start", "turn_ids") for name in ("high", "low")
    }
    anchor = F.concat_ws(
        ":", *(F.bit_xor(name).over(preceding_window) for name in hash_columns)
    )
    hashed = segments.where(
        f"start > 0 OR size(turn_ids) = {turns_per_segment}"
    ).withColumns(hash_columns)
    return hashed.select(*SEGMENT_KEY, anchor.alias("anchor"))


def with_descendant_totals(anchored_segments: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the total leaf count and saved bytes of later segments' subtries, given their ``roots``.

    Each subtrie is attributed only to its smallest member, so summing over a node's members counts it once.
    One leaf per subtrie is excluded because it replaces the node that the subtrie extends.
    """
    following_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return anchored_segments.join(
        roots.withColumnRenamed("depth", "start"), SEGMENT_KEY, "left"
    ).select(
        *anchored_segments.columns,
        F.sum(F.col("n_leaves") - 1).over(following_window).alias("leaves_below"),
        F.sum("saved_bytes").over(following_window).alias("saved_below"),
    )


def merge_subtries(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Merge all tries into one by moving the children of subtrie ``roots`` to the parent trie node with the same key."""
    child_counts = roots.selectExpr("conv_id", "depth", "n_children AS grafts")
    joined = nodes.where("depth = 0 OR parent_conv_id IS NOT NULL").join(
        child_counts, ["conv_id", "depth"], "left"
    )
    return joined.withColumn("n_children", F.coalesce("grafts", "n_children")).select(
        *nodes.columns
    )
