"""All chat turns in this module are synthetic test data."""

import random
from os.path import commonprefix

from grantscope.llm.packed_trie import pack_trie
from grantscope.llm.prefix_trie import build_prefix_trie
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.llm.test_prefix_trie import SCHEMA


def test_packing_round_trips_and_matches_trie_saved_bytes(spark):
    rng = random.Random(1)
    long_text = generate_text(1, 20_000)
    choices = [("a", "é😀"), (None, "x"), ("", "x"), ("a", None)]
    rows = [
        (conv_id, rng.choice([None, 0, 1, 1]), *rng.choice(choices))
        for conv_id in [None, *range(-5, 80)]
        for _ in range(rng.randrange(5))
    ]
    # Each conversation extends the previous one by a turn, so the last resolves through a chain of ten prefix references.
    rows += [
        (100 + size, turn, "user", "on" if turn else long_text)
        for size in range(12)
        for turn in range(size)
    ]
    conversations = {conv_id: [] for conv_id in [*range(-5, 80), *range(101, 112)]}
    for conv_id, turn, role, text in rows:
        conversations.get(conv_id, []).append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    conversations = {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }

    def find_longest_shared_prefix(conv_id):
        prefix_lengths = {
            other_id: len(
                commonprefix([conversations[other_id], conversations[conv_id]])
            )
            for other_id in conversations
            if other_id < conv_id
        }
        max_length = max(prefix_lengths.values(), default=0)
        return (
            conv_id,
            max(prefix_lengths, key=prefix_lengths.get) if max_length else None,
            max_length,
        )

    turns = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "lender", "borrowed"
    )
    trie = build_prefix_trie(turns, spark.range(-5, 80).toDF("conv_id"), shard_turns=40)
    packed = pack_trie(turns, trie)
    assert sorted(packed.openings.collect()) == list(
        map(find_longest_shared_prefix, conversations)
    )
    expected = [
        (conv_id, position, *turn)
        for conv_id in conversations
        for position, turn in enumerate(conversations[conv_id], 1)
    ]
    assert sorted(packed.unpacked().collect()) == expected
    original_bytes, packed_bytes = (
        sum(len(row[3].encode()) for row in table)
        for table in (expected, packed.turns.collect())
    )
    assert (
        original_bytes - packed_bytes
        == trie.nodes.where("depth = 0").first().saved_bytes
    )


def test_empty_table_packs_to_empty_tables(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    packed = pack_trie(empty_df, build_prefix_trie(empty_df))
    assert packed.openings.isEmpty() and packed.unpacked().isEmpty()
