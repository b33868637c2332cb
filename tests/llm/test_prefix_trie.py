"""All chat turns in this module are synthetic test data."""

import hashlib
import math
import random
from collections import defaultdict

import pytest

from grantscope.llm import queries, sql
from grantscope.llm.frames import hash_ordered_chunks
from grantscope.llm.prefix_trie import build_prefix_trie
from grantscope.llm.ternary_tree import ROOT, TernaryTree
from grantscope.session import preferring
from grantscope.workspace import ship_package
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    query_arrow_tables,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force(rows, extra_ids=()):
    """Return the expected row for each trie node, followed by the IDs of the conversations that end at that node."""
    conversations = {
        conv_id: [] for conv_id in {*extra_ids, *(row[0] for row in rows)} - {None}
    }
    for conv_id, turn, role, text in rows:
        conversations.get(conv_id, []).append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    sequences = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in sorted(conversations.items())
    }
    members = defaultdict(list)
    for conv_id, sequence in sequences.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv_id)

    def count_children(node):
        return sum(other[:-1] == node for other in members if other)

    def count_bytes(node):
        return len(node[-1][1].encode()) if node else 0

    def build_node_row(node):
        subtree = [other for other in members if other[: len(node)] == node]
        return (
            *(
                members[node][0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(members[node]),
            ),
            *(
                count_children(node),
                sum(not count_children(other) for other in subtree),
            ),
            *(
                sum(
                    (len(members[other]) - 1) * count_bytes(other) for other in subtree
                ),
                count_bytes(node),
            ),
            [conv_id for conv_id in members[node] if sequences[conv_id] == node],
        )

    return sorted(map(build_node_row, members))


def collect_trie_nodes(trie):
    terminal_ids = defaultdict(list)
    for conv_id, depth, members in sorted(trie.ends.collect()):
        terminal_ids[conv_id, depth] += members
    return [(*node, terminal_ids[node[:2]]) for node in sorted(trie.nodes.collect())]


def test_small_trie_matches_hand_computed_nodes(spark):
    conversations = {
        5: ["hi", "héllo", "bye"],
        3: ["hi", "héllo"],
        9: ["hi", "héllo"],
        4: ["hi", "go"],
        2: ["bye"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    assert collect_trie_nodes(
        build_prefix_trie(
            spark.createDataFrame(rows, SCHEMA), spark.range(1, 3).toDF("conv_id")
        )
    ) == [
        (1, 0, None, 6, 2, 3, 18, 0, [1]),
        (2, 1, 1, 1, 0, 1, 0, 3, [2]),
        (3, 1, 1, 4, 2, 2, 18, 2, []),
        (3, 2, 3, 3, 1, 1, 12, 6, [3, 9]),
        (4, 2, 3, 1, 0, 1, 0, 2, [4]),
        (5, 3, 3, 1, 0, 1, 0, 3, [5]),
    ]


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 2**17])
def test_edge_case_rows_match_brute_force_for_any_shard_size(spark, shard_turns):
    rng = random.Random(shard_turns)
    # The boundary between role and text must be preserved: ("ab", "c") and ("a", "bc") are different turns.
    turns = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "é😀"),
        ("", "é😀"),
        ("a", None),
        ("a", ""),
    ]
    rows = [
        (conv_id, rng.choice([None, -1, 0, 1, 2, 2]), *rng.choice(turns))
        for conv_id in [None, *range(-10, 140)]
        for _ in range(rng.randrange(5))
    ]
    rows += [
        (conv_id, 0, "user", generate_text(1, 50_000) + suffix)
        for conv_id, suffix in [(200, "a"), (201, "a"), (202, "b")]
    ]
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "slot", "size", "turn_id", "depth"
    )
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in [None, *range(-10, 140), 0]], "conv_id long"
    )
    with preferring(spark, MANY_PARTITIONS):
        assert collect_trie_nodes(
            build_prefix_trie(turns_df, ids_df, shard_turns)
        ) == brute_force(rows, range(-10, 140))


def test_duplicate_conversations_are_distributed_across_shards(spark):
    rows = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id in range(600)
        for turn in range(2 + (conv_id == 77))
    ]
    with preferring(spark, MANY_PARTITIONS):
        trie = build_prefix_trie(spark.createDataFrame(rows, SCHEMA), shard_turns=90)
    assert collect_trie_nodes(trie) == brute_force(rows)
    assert max(len(row.members) for row in trie.ends.collect()) <= 30


@pytest.mark.parametrize(("shard_turns", "stretch_turns"), [(9, 3), (2**17, 1)])
def test_chunked_conversations_match_brute_force(spark, shard_turns, stretch_turns):
    rng = random.Random(stretch_turns)
    # Most turns are identical, so conversations diverge, end and duplicate each other before, at and after chunk boundaries.
    rows = [
        (
            conv_id,
            min(turn, 7) or None,
            "user",
            rng.choice(["é", "é", "é", "é", "other", None]),
        )
        for conv_id in range(90)
        for turn in range(rng.randrange(11))
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    ids_df = spark.range(90).toDF("conv_id")
    with preferring(spark, MANY_PARTITIONS):
        assert collect_trie_nodes(
            build_prefix_trie(turns_df, ids_df, shard_turns, stretch_turns)
        ) == brute_force(rows, range(90))


@pytest.mark.parametrize("stretch_turns", [2**16, 500])
def test_very_long_conversations_do_not_hit_recursion_limit(spark, stretch_turns):
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'ab' AS text"
    )
    nodes = build_prefix_trie(
        turns_df.where("turn > 0"), shard_turns=1000, stretch_turns=stretch_turns
    ).nodes
    assert nodes.count() == 20_001
    assert nodes.where("depth = 0").first() == (0, 0, None, 2, 1, 1, 2 * 19_999, 0)
    assert nodes.where("depth = 20000").first() == (1, 20_000, 0, 1, 0, 1, 0, 2)


def test_empty_table(spark):
    assert queries.shared_prefixes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_median_insertion_keeps_tree_balanced():
    sequences = sorted({(i // 50, i) for i in range(5000)})
    tree = TernaryTree(sequences)

    def compute_height(node):
        return node and 1 + max(
            compute_height(links[node])
            for links in (tree.lower, tree.equal, tree.higher)
        )

    assert compute_height(tree.equal[ROOT]) <= math.log2(len(sequences)) + 2
    parents = dict(tree.walk())
    assert [
        (tree.symbols[parents[node]], tree.symbols[node]) for node in tree.last_cells
    ] == sequences


def test_chunks_are_hashed_in_order_across_batches(spark):
    ship_package(spark)
    chunks_df = spark.range(100, 0, -1).selectExpr(
        "id % 2 AS key", "id AS piece", "string(id) AS text"
    )
    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        digests = dict(hash_ordered_chunks(chunks_df, ["key"], ",").collect())
    texts = {start % 2: ",".join(map(str, range(start, 101, 2))) for start in (1, 2)}
    assert digests == {
        key: hashlib.sha256(text.encode()).hexdigest() for key, text in texts.items()
    }


def test_query_matches_sql(spark, sample_folder):
    conversations = read_sample_table(sample_folder, "conversations")
    # Truncate each sample turn to its first character to produce shared prefixes and duplicate conversations.
    turns = query_arrow_tables(
        "SELECT * REPLACE (text[:1] AS text) FROM given WHERE turn < conv_id % 4",
        given=conversations,
    )
    actual = queries.shared_prefixes(
        spark.createDataFrame(turns), spark.createDataFrame(conversations)
    ).toArrow()
    assert_same_rows(
        actual,
        query_arrow_tables(
            sql.statement("shared_prefixes"), turns=turns, conversations=conversations
        ),
    )
    assert max(actual["saved_tokens"].to_pylist()) > 0
