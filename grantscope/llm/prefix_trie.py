"""Build a prefix trie of conversations to find shared prefixes and the bytes saved by deduplicating them.

1. Turns are dictionary-encoded as integer ids, so no text is sorted or held in a tree.
2. Conversations are sorted by these ids and range-partitioned into shards of bounded size. A frequent
   prefix or a large group of identical conversations is thus spread over as many shards as it needs.
3. Each shard builds a ternary search tree and aggregates its nodes bottom-up.
4. Only nodes on the path of a shard's first or last conversation can occur in another shard. These
   *boundary* nodes are merged; all others are already final.

Very long conversations are processed in segments; see :mod:`~grantscope.llm.stretches`.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grantscope.llm.batches import rows_to_batches, batches_to_rows
from grantscope.llm.stretches import (
    SEGMENT_KEY,
    UNSPLIT_DEFAULTS,
    compute_prefix_anchors,
    merge_subtries,
    with_segment_starts,
    with_descendant_totals,
)
from grantscope.llm.ternary_tree import ROOT, TernaryTree
from grantscope.primitives.joins import join_skewed, union_by_name, total
from grantscope.primitives.planning import large
from grantscope.workspace import Stage, ship_package, stage, staging

# A node is keyed by its smallest member id and its depth: it represents the first `depth` turns of that conversation.
NODE_KEY = ("conv_id", "depth")

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_LOCAL_NODES_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "shard",
                *NODE_KEY,
                "parent_conv_id",
                *_SUM_COLUMNS,
                "turn_bytes",
            )
        ),
        ("members", pa.list_(pa.int64())),
        # Digests of the turn ids on the path from the root. Only boundary nodes have a prefix digest.
        ("prefix", pa.binary()),
        ("parent_prefix", pa.binary()),
    ]
)


class _Segment(NamedTuple):
    rank: int
    conv_id: int
    start: int
    anchor: str
    turn_ids: list[int]
    sizes: list[int]
    leaves_below: int
    saved_below: int


@dataclass(frozen=True)
class PrefixTrie:
    """The ``nodes`` of a trie, and the conversations that end at each.

    Each node has its :data:`NODE_KEY`, its parent's ``parent_conv_id``, the number of conversations with
    its prefix (``n_convs``), ``n_children``, and the size of its last text (``turn_bytes``). ``n_leaves`` and
    ``saved_bytes``, the bytes saved by storing each turn once, cover its subtree, including the node itself.

    ``ends`` lists the sorted ``members`` that consist of exactly a node's turns and are therefore duplicates
    of each other. A long list is split across several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = 2**17,
    stretch_turns: int = 2**16,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, a table with an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. Regardless
    of conversation length, a task holds a tree of about ``shard_turns`` turns at a time, and a row holds at
    most ``stretch_turns``. Neither setting affects the result.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated as empty.
    Texts are compared in full by SHA-256. A duplicate row counts as another turn. Rows without a ``conv_id``
    are dropped. With no conversations there are no nodes, not even the root. Other columns are
    ignored.
    """
    ship_package(turns.sparkSession)
    build_tries = partial(_build_tries_by_anchor, shard_turns, stretch_turns)
    with staging(turns.sparkSession) as stage_temp:
        segments = stage_temp(
            _encode_segments(turns, conversations, stretch_turns, stage_temp)
        )
        if segments.where("start > 0").isEmpty():
            return build_tries(segments, stage)
        anchors = stage_temp(compute_prefix_anchors(segments, stretch_turns))
        subtries = build_tries(
            segments.join(anchors.where("start > 0"), SEGMENT_KEY), stage_temp
        )
        subtrie_roots = stage(subtries.nodes.where("parent_conv_id IS NULL"))
        aggregated = build_tries(
            segments.join(
                stage_temp(with_descendant_totals(anchors, subtrie_roots)),
                SEGMENT_KEY,
                "left",
            ).fillna(UNSPLIT_DEFAULTS),
            stage,
        )
    return PrefixTrie(merge_subtries(aggregated.nodes, subtrie_roots), aggregated.ends)


def _build_tries_by_anchor(
    shard_turns: int, stretch_turns: int, stretches: DataFrame, store: Stage
) -> PrefixTrie:
    """Build one trie per anchor, and return them all in the same tables."""
    sort_keys = ["anchor", "turn_ids", "conv_id"]
    default_columns = {
        name: F.lit(value)
        for name, value in UNSPLIT_DEFAULTS.items()
        if name not in stretches.columns
    }
    partitioned = (
        stretches.withColumns(default_columns)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    ranked = partitioned.withColumn("rank", F.monotonically_increasing_id()).select(
        *_Segment._fields
    )
    local_nodes = store(
        ranked.mapInArrow(
            partial(_build_local_nodes, shard_turns),
            from_arrow_schema(_LOCAL_NODES_SCHEMA),
        )
    )

    boundary_nodes = store(
        _merge_boundary_nodes(local_nodes.where("prefix IS NOT NULL").drop("members"))
    )
    nodes = union_by_name([local_nodes.where("prefix IS NULL"), boundary_nodes])
    parents = boundary_nodes.selectExpr(
        "prefix AS parent_prefix", "conv_id AS parent_conv_id"
    )
    boundary_children = nodes.where("parent_prefix IS NOT NULL").drop("parent_conv_id")
    nodes = union_by_name(
        [
            nodes.where("parent_prefix IS NULL"),
            join_skewed(boundary_children, parents, ["parent_prefix"]),
        ]
    )

    is_partial_segment = f"parent_conv_id IS NULL OR depth % {stretch_turns} > 0"
    ends = (
        local_nodes.where("members IS NOT NULL")
        .where(is_partial_segment)
        .select(*NODE_KEY, "members", "prefix")
    )
    boundary_ends = join_skewed(
        ends.drop("conv_id"), boundary_nodes.select("prefix", "conv_id"), ["prefix"]
    )
    ends = union_by_name([ends.where("prefix IS NULL"), boundary_ends]).drop("prefix")
    return PrefixTrie(
        nodes.select(*NODE_KEY, "parent_conv_id", *_SUM_COLUMNS, "turn_bytes"), ends
    )


def _encode_segments(
    turns: DataFrame,
    conversations: DataFrame | None,
    stretch_turns: int,
    stage_temp: Stage,
) -> DataFrame:
    """Return one row per segment, with its ordered ``turn_ids`` and the byte ``sizes`` of their texts."""
    conv_id = F.col("conv_id").cast("long")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    digest = F.expr("unhex(sha2(concat(octet_length(role), ':', role, text), 256))")
    normalized_turns = (
        turns.select(conv_id, "turn", role, text)
        .dropna(subset="conv_id")
        .withColumn("digest", digest)
    )
    normalized_turns = normalized_turns.withColumn("slot", F.struct("conv_id", "turn"))
    hashed = stage_temp(
        normalized_turns.select("slot", "digest", F.octet_length("text").alias("size"))
    )
    dictionary = stage_temp(
        hashed.select("digest")
        .distinct()
        .withColumn("turn_id", F.monotonically_increasing_id())
    )
    encoded = _with_tie_breaks(
        join_skewed(large(hashed), dictionary, ["digest"]),
        hashed,
        normalized_turns,
        stage_temp,
    )
    rows = encoded.select(
        "slot.conv_id",
        F.struct("slot.turn", "tie_break", "turn_id", "size").alias("turn"),
    )
    rows = rows.withColumn("start", F.lit(0).cast("long"))
    long_conversations = stage_temp(
        hashed.groupBy("slot.conv_id").count().where(F.col("count") >= stretch_turns)
    )
    if not long_conversations.isEmpty():
        rows = with_segment_starts(
            stage_temp(rows), long_conversations, stretch_turns, stage_temp
        )
    if conversations is not None:
        rows = union_by_name([rows, conversations.select(conv_id).dropna()])
    segments = (
        rows.fillna(0, "start")
        .groupBy(*SEGMENT_KEY)
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    return segments.selectExpr(
        *SEGMENT_KEY, "turns.turn_id AS turn_ids", "turns.size AS sizes"
    )


def _with_tie_breaks(
    encoded: DataFrame,
    hashed: DataFrame,
    normalized_turns: DataFrame,
    stage_temp: Stage,
) -> DataFrame:
    """Add a ``tie_break`` to order distinct turns with the same turn number. Only their texts are shuffled."""
    tied_slots = stage_temp(
        hashed.select("slot", "digest")
        .distinct()
        .groupBy("slot")
        .count()
        .where("count > 1")
    )
    if tied_slots.isEmpty():
        return encoded.withColumn("tie_break", F.lit(0))
    tied_turns = (
        join_skewed(normalized_turns, tied_slots, ["slot"], "left_semi")
        .select("slot", "digest", "role", "text")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("slot").orderBy("role", "text"))
    return join_skewed(
        encoded,
        tied_turns.select("slot", "digest", rank.alias("tie_break")),
        ["slot", "digest"],
        "left",
    )


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Sum each boundary node's per-shard aggregates, correcting for double counting by adjacent shards.

    A node that also occurs in the previous shard was already counted as a child there, and its first member
    in this shard also saves its text. A node that also occurs in the next shard is either not a leaf or is
    counted as one there. Each kind forms a single path from the root, so a running sum from the deepest
    node upwards propagates the corrections to all ancestors.
    """
    shard_ranges = partial_nodes.groupBy("prefix").agg(
        F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard")
    )
    in_previous_shard = F.col("shard") > F.col("first_shard")
    in_next_shard = F.col("shard") < F.col("last_shard")

    def sum_along_path(on_path: Column, amount: Column) -> Column:
        bottom_up_window = Window.partitionBy("shard").orderBy(F.desc("depth"))
        return F.when(
            on_path, F.sum(F.when(on_path, amount)).over(bottom_up_window)
        ).otherwise(0)

    corrected_columns = {
        "n_children": F.col("n_children")
        - (sum_along_path(in_previous_shard, F.lit(1)) > 1).cast("long"),
        "n_leaves": F.col("n_leaves")
        - sum_along_path(in_next_shard, (F.col("n_children") == 0).cast("long")),
        "saved_bytes": F.col("saved_bytes")
        + sum_along_path(in_previous_shard, F.col("turn_bytes")),
    }
    return (
        join_skewed(partial_nodes, shard_ranges, ["prefix"])
        .withColumns(corrected_columns)
        .groupBy("prefix", "parent_prefix", "depth", "turn_bytes")
        .agg(F.min("conv_id").alias("conv_id"), *map(total, _SUM_COLUMNS))
    )


def _build_local_nodes(
    shard_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard, shard_size = [], 0
    for segment in map(_Segment._make, batches_to_rows(batches)):
        if shard and (shard_size >= shard_turns or segment.anchor != shard[0].anchor):
            yield from rows_to_batches(_iter_shard_nodes(shard), _LOCAL_NODES_SCHEMA)
            shard, shard_size = [], 0
        shard.append(segment)
        shard_size += 1 + len(segment.turn_ids)
    if shard:
        yield from rows_to_batches(_iter_shard_nodes(shard), _LOCAL_NODES_SCHEMA)


def _iter_shard_nodes(stretches: list[_Segment]) -> Iterator[tuple]:
    """Yield ``_LOCAL_NODES_SCHEMA`` rows for one anchor's sorted segments. The first segment's rank is the shard id."""
    sequences = []
    segment_groups = []
    size_by_turn_id = {None: 0}
    for (turn_ids, sizes), group in groupby(stretches, attrgetter("turn_ids", "sizes")):
        sequences.append(turn_ids)
        segment_groups.append(list(group))
        size_by_turn_id.update(zip(turn_ids, sizes, strict=True))
    tree = TernaryTree(sequences)
    parents = {ROOT: None}
    depths = {ROOT: stretches[0].start}
    for node, parent in tree.walk():
        parents[node], depths[node] = parent, depths[parent] + 1

    terminal_conv_ids = {node: [] for node in tree.last_cells}
    conv_counts, child_counts, leaf_counts, saved_bytes = (
        [0] * len(parents) for _ in _SUM_COLUMNS
    )
    for node, group in zip(tree.last_cells, segment_groups, strict=True):
        for segment in group:
            terminal_conv_ids[node].append(segment.conv_id)
            leaf_counts[node] += segment.leaves_below
            saved_bytes[node] += segment.saved_below
    min_conv_ids = {node: ids[0] for node, ids in terminal_conv_ids.items()}
    for node, parent in reversed(parents.items()):
        conv_counts[node] += len(terminal_conv_ids.get(node, ()))
        leaf_counts[node] += not child_counts[node]
        saved_bytes[node] += (conv_counts[node] - 1) * size_by_turn_id[
            tree.symbols[node]
        ]
        if parent is not None:
            min_conv_ids[parent] = min(
                min_conv_ids[node], min_conv_ids.get(parent, min_conv_ids[node])
            )
            conv_counts[parent] += conv_counts[node]
            child_counts[parent] += 1
            leaf_counts[parent] += leaf_counts[node]
            saved_bytes[parent] += saved_bytes[node]

    shard_id = stretches[0].rank
    prefixes = _hash_boundary_prefixes(tree, parents, stretches[0].anchor)
    for node, parent in parents.items():
        key_fields = min_conv_ids[node], depths[node], min_conv_ids.get(parent)
        metrics = (
            conv_counts[node],
            child_counts[node],
            leaf_counts[node],
            saved_bytes[node],
            size_by_turn_id[tree.symbols[node]],
        )
        yield shard_id, *key_fields, *metrics, terminal_conv_ids.get(
            node
        ), prefixes.get(node), prefixes.get(parent)


def _hash_boundary_prefixes(
    tree: TernaryTree, parents: dict[int, int | None], anchor: str
) -> dict[int, bytes]:
    """Return a prefix digest, consistent across shards, for each node of the first and last sequences."""
    prefixes = {ROOT: anchor.encode()}
    for node in (tree.last_cells[0], tree.last_cells[-1]):
        path = []
        while node not in prefixes:
            path.append(node)
            node = parents[node]
        for node in reversed(path):
            prefixes[node] = hashlib.sha256(
                prefixes[parents[node]] + tree.symbols[node].to_bytes(8)
            ).digest()
    return prefixes
